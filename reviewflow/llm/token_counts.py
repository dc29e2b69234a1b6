"""Token counts of whole documents, huge ones encoded in overlapping chunks that are spliced exactly."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewflow.llm.pieces import SPACE, encoder
from reviewflow.llm.stages import keyed
from reviewflow.llm.texts import slices
from reviewflow.tables import read_table

CHUNK, OVERLAP = 16_384, 512  # characters


def _borders(offsets: list[tuple[int, int]], text: str, start: int, low: int) -> dict[int, int]:
    """Places from `low` on where a token ends before white space, with the tokens up to there.

    `text` is the whole document, the offsets count from `start`. Such a place is stable: the
    tokenizer splits there whatever stands around it, so nothing before it can change what follows.
    """
    found = {}
    for k in range(len(offsets) - 1, 0, -1):
        at = start + offsets[k][0]
        if at < low:
            break
        if start + offsets[k - 1][1] == at and text[at] in SPACE and text[at - 1] not in SPACE:
            found[at] = k
    return found


def count_spliced(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a huge text, of which never more than a chunk is encoded at once.

    Neighbouring chunks overlap. They are spliced at a stable token border that both encodings have;
    if there is none, the overlap and the chunk double until there is one or the text ends.
    """
    total, start, before, size = 0, 0, 0, chunk
    current = tokenizer.encode(text[:size], add_special_tokens=False).offsets
    while start + size < len(text):
        end, back, step = start + size, overlap, chunk
        while True:
            low = max(end - back, start + 1)
            following = tokenizer.encode(text[low : low + step], add_special_tokens=False).offsets
            mine, theirs = _borders(current, text, start, low), _borders(following, text, low, low)
            common = [at for at in mine if at in theirs and at < end - 1]
            if common:
                break
            if low == start + 1:  # nothing to splice at: take a longer chunk from the same start
                size = 2 * size
                current = tokenizer.encode(text[start : start + size], add_special_tokens=False).offsets
                end = start + size
                if end >= len(text):
                    return total + len(current) - before
                back = overlap
                continue
            back, step = back * 2, max(step, back * 4)
        at = min(common)
        total += mine[at] - before
        current, start, size, before = following, low, step, theirs[at]
    return total + len(current) - before


def _counted(spec: str, chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(spec)
        for part in slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            counts = [count_spliced(tokens.library, t, chunk, overlap) if len(t) > chunk else len(tokens.ids(t)) // 4 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    return run


def token_counts(docs: DataFrame, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Count each document's tokens as the tokenizers library does, without added special tokens.

    Takes columns doc_id and text and the path of a tokenizer's .json file, which the session's own
    process reads; returns (doc_id, n_bytes, n_tokens), one row per input row. Null texts are empty.
    Strings of special tokens inside a text count as the library's default has it. Texts above
    `chunk` characters are encoded in overlapping chunks.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    return keyed(docs).mapInArrow(_counted(spec, chunk, overlap), "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, base_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)
