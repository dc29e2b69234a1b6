"""Digests over long lists, computed as streams."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 8192  # numbers joined into one row


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, numbers = batch.column("key").to_pylist(), batch.column("value").to_pylist()
        new = [0, *(k for k in range(1, len(keys)) if keys[k] != keys[k - 1]), len(keys)]
        cuts = np.unique([cut for low, high in zip(new, new[1:]) for cut in range(low, high, PIECE)])
        ends = [*cuts[1:], len(keys)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(cuts)), pa.array([numbers[k] for k in cuts], pa.int64()), pa.array([",".join(map(str, numbers[a:b])) for a, b in zip(cuts, ends)], pa.string())],
            ["key", "first", "piece"],
        )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, state = None, None
    for batch in batches:
        keys, found = [], []
        for k, piece in zip(batch.column("key").to_pylist(), batch.column("piece").to_pylist()):
            if state is not None and k == key:
                state.update(b"," + piece.encode())
                continue
            if state is not None:
                keys.append(key)
                found.append(state.hexdigest())
            key, state = k, hashlib.sha256(piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(found, pa.string())], ["key", "digest"])
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.string()), pa.array([state.hexdigest()])], ["key", "digest"])


def joined_digests(rows: DataFrame) -> DataFrame:
    """For each key, the SHA-256 of its values in ascending order, in decimal and joined by commas.

    Takes (key string, value bigint), both never null; returns (key, digest). Values are sorted over
    the cluster in ranges and joined there. A digest needs its bytes in order, so one task reads the
    joined pieces of a key, one after the other, however many there are.
    """
    order = ["key", "value"]
    pieces = rows.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_pieces, "key string, first bigint, piece string")
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_digests, "key string, digest string")
