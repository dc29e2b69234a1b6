"""Token counts against the tokenizers library on whole texts."""

import os

import pytest
from tokenizers import Tokenizer

from reviewflow.llm.pieces import PieceEncoder, packed
from reviewflow.llm.token_counts import count_spliced, token_counts


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(tokenizer_dir, odd_texts, name):
    path = os.path.join(tokenizer_dir, name)
    library, pieces = Tokenizer.from_file(path), PieceEncoder(open(path, encoding="utf-8").read())
    for text in odd_texts:
        assert pieces.ids(text) == packed(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_spliced_counts_equal_whole_counts(tokenizer_dir, odd_texts):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    long = ["".join(odd_texts[k : k + 60]) for k in range(0, 360, 60)] + odd_texts[:7]
    for text in long:
        for chunk, overlap in ((40, 8), (333, 30), (5000, 100)):
            assert count_spliced(library, text, chunk, overlap) == len(library.encode(text, add_special_tokens=False).ids), (repr(text[:80]), chunk)


def test_rows(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = [(1, "Hello world", 1), (1, "Hello world", 1), (None, "é", 1), (3, None, 1), (4, "word " * 9000, 1)]
    got = sorted(map(tuple, token_counts(spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int"), path).collect()), key=str)
    assert got == sorted([(1, 11, 2), (1, 11, 2), (None, 2, 1), (3, 0, 0), (4, 45000, 9001)], key=str)
    assert token_counts(spark.createDataFrame([], "doc_id bigint, text string"), path).count() == 0
