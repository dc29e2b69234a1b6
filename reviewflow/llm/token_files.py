"""Token ids of a corpus in files of fixed-width packed integers.

Each id takes the fewest bits that hold every id of the vocabulary. A file row is a block: whole
documents in ascending id order, their ids packed one after another, with the documents' offsets in
the block. So numpy unpacks a block, or any stretch of it, in a few vector operations, and a reader
needs only the blocks that hold the documents it wants.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewflow.llm.pieces import encoder
from reviewflow.llm.stages import keyed
from reviewflow.llm.texts import slices
from reviewflow.session import new_work_dir
from reviewflow.tables import read_table

BLOCKS = "file int, block int, before bigint, n_ids bigint, bits int, doc_ids array<bigint>, offsets array<bigint>, packed binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive little-endian numbers of `bits` bits."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(spread.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids number start to stop of packed data, read without touching the others."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, dtype=f"<u{bits // 8}", count=stop - start, offset=start * bits // 8).astype(np.uint32)
    first = start * bits // 8
    raw = np.frombuffer(data, dtype=np.uint8)[first : (stop * bits + 7) // 8]
    raw = np.concatenate([raw, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    at = np.arange(start, stop, dtype=np.int64) * bits - first * 8
    value = np.zeros(len(at), dtype=np.uint64)
    for k in range(5):
        value |= raw[(at >> 3) + k] << np.uint64(8 * k)
    return ((value >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.uint32)


def _blocks(spec: str, end_id: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(spec)
        size = tokens.library.get_vocab_size(with_added_tokens=True)
        bits = max(1, (size - 1).bit_length())
        end = b"" if end_id is None else end_id.to_bytes(4, "little")
        file, block, before = TaskContext.get().partitionId(), 0, 0
        for part in slices(batches):
            ids = [tokens.ids(t or "") + end for t in part.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])])
            row = {
                "file": file, "block": block, "before": before, "n_ids": int(offsets[-1]), "bits": bits,
                "doc_ids": part.column("doc_id").to_pylist(), "offsets": offsets.tolist(),
                "packed": pack(np.frombuffer(b"".join(ids), dtype="<u4"), bits),
            }
            block, before = block + 1, before + row["n_ids"]
            yield pa.RecordBatch.from_pylist([row], schema=_SCHEMA)

    return run


_SCHEMA = pa.schema(
    [("file", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("packed", pa.binary())]
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None) -> None:
    """Encode all documents and write their ids to `path` in ascending doc_id order.

    Takes columns doc_id and text and the path of a tokenizer's .json file, which the session's own
    process reads. `end_id` is appended to every document. Null texts are empty, null ids come first,
    and rows that repeat an id follow each other.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = keyed(docs).repartitionByRange(parts, "doc_id", "text_key").sortWithinPartitions("doc_id", "text_key")
    ordered.mapInArrow(_blocks(spec, end_id), BLOCKS).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row["packed"], row["bits"], 0, row["n_ids"]).astype("<u4")
            offsets = np.array(row["offsets"])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()), pa.array(offsets[:-1] + row["start"]), pa.array(np.diff(offsets)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32))),
                    pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])], pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids", "ids_crc32"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: (doc_id, start, n_tokens, ids, ids_crc32), one row per document.

    start counts the ids of all documents before it; ids_crc32 is taken over the ids as little-endian
    unsigned 32-bit integers. Only one number per file is added up to place the blocks.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.groupBy("file").agg(F.sum("n_ids").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    placed = blocks.join(F.broadcast(files), "file").withColumn("start", F.col("before") + F.col("file_start"))
    return placed.select("start", "n_ids", "bits", "doc_ids", "offsets", "packed").mapInArrow(_read, "doc_id bigint, start bigint, n_tokens bigint, ids array<int>, ids_crc32 bigint")


def token_file_index(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and index what the files hold."""
    path = f"{new_work_dir(spark, 'token-files')}/ids"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, base_dir, "documents"), path, tokenizer, end_id=1)
    return read_token_files(spark, path).drop("ids")
