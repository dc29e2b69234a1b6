"""Token files return exactly what was encoded."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewflow.llm.token_files import pack, read_token_files, unpack, write_token_files


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 25, 31, 32])
def test_packing_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype(np.uint32)
    data = pack(ids, bits)
    assert len(data) == (1001 * bits + 7) // 8
    for start, stop in ((0, 1001), (0, 0), (5, 6), (333, 900), (1000, 1001)):
        assert (unpack(data, bits, start, stop) == ids[start:stop]).all()


def test_files_hold_the_ids_in_order(spark, scratch, tokenizer_dir, odd_texts):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = [(k * 7 % 1009, t, "x") for k, t in enumerate(odd_texts)] + [(5000, None, "x")]
    write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string, file string"), f"{scratch}/ids", path, end_id=1)
    got = {r.doc_id: r for r in read_token_files(spark, f"{scratch}/ids").collect()}
    start = 0
    for doc, text, _ in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        row = got.pop(doc)
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    assert not got


def test_repeated_null_and_missing_rows(spark, scratch, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    write_token_files(spark.createDataFrame([(2, "a"), (2, "a"), (None, None)], "doc_id bigint, text string"), f"{scratch}/a", path, end_id=1)
    assert sorted(((r.start, r.n_tokens) for r in read_token_files(spark, f"{scratch}/a").collect())) == [(0, 1), (1, 2), (3, 2)]
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), f"{scratch}/b", path)
    assert read_token_files(spark, f"{scratch}/b").count() == 0
