"""The transducer against an independent BPE library, and exact round trips."""

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from reviewflow.llm import bpe as bpe_module
from reviewflow.llm.bpe import PATTERN, ByteBpe, Transducer, encoded


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def both(request, tokenizer_dir):
    bpe = ByteBpe(open(os.path.join(tokenizer_dir, request.param), "rb").read())
    return bpe, tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})


def test_ids_and_round_trip(both, odd_texts):
    bpe, library = both
    rng = random.Random(1)
    texts = odd_texts + ["".join(chr(rng.choice([rng.randrange(97, 123), rng.randrange(0xC0, 0x250)])) for _ in range(rng.randrange(40))) for _ in range(1500)]
    for text in texts:
        ids = np.frombuffer(bpe.encode(text), dtype="<u4").tolist()
        assert ids == library.encode_ordinary(text), repr(text)
        assert bpe.decode(ids) == text.encode()
        assert "".join(bpe.stream(ids)) == text


def test_transducer_equals_merging_for_any_ranks():
    rng = random.Random(5)
    for _ in range(60):
        tokens = [b"a", b"b", b"c"]
        for _ in range(rng.randrange(14)):
            new = rng.choice(tokens) + rng.choice(tokens)
            if new not in tokens:
                tokens.append(new)
        machine = Transducer({t: k for k, t in enumerate(tokens)})
        for _ in range(60):
            word = bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 25)))
            if word not in machine.ranks:
                assert machine.encode(word) == [machine.ranks[t] for t in machine.merge(word)], (tokens, word)


def test_rows(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    rows = [(1, "Hello é", 1), (1, "Hello é", 1), (None, "", 1), (3, None, 1)]
    got = encoded(spark.createDataFrame(rows, "doc_id bigint, text string, ids int"), path).collect()
    assert sorted((str(r.doc_id), r.decoded_sha256) for r in got) == sorted((str(d), hashlib.sha256((t or "").encode()).hexdigest()) for d, t, _ in rows)
    assert encoded(spark.createDataFrame([], "doc_id bigint, text string"), path).count() == 0


def test_documents_are_decoded_as_a_stream(monkeypatch):
    ranks = b"\n".join(base64.b64encode(bytes([k])) + b" %d" % k for k in range(256))  # each byte is a token, so characters are cut
    text, seen = "é🙂日本" * 50, []
    whole = ByteBpe.stream

    def stream(self, ids, *at_once):
        seen.append(len(ids))
        return whole(self, ids, *at_once)

    monkeypatch.setattr(ByteBpe, "stream", stream)
    monkeypatch.setattr(bpe_module, "DECODED_AT_ONCE", 7)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text_key": [1], "text": [text]})
    rows = [r for part in bpe_module._round_trip(ranks)(iter([batch])) for r in part.to_pylist()]
    assert seen == [len(text.encode())]
    assert rows[0]["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
