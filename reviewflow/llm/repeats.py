"""Repeated byte strings across all documents, found with suffix arrays over shards of related text.

A 100-byte string is filed under the smallest hash among its 24-byte grams, so equal strings are
always filed together wherever they occur. Neighbouring strings mostly share that gram: a document
falls into segments of about 40 string starts each. Segments that repeat as a whole are settled by
their hash. What remains are different segments under the same gram; their bytes are dealt to shards,
and a suffix array per shard finds the strings they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewflow.llm.stages import keyed, saved, whole_rows
from reviewflow.llm.suffix_arrays import common_prefixes, suffix_array
from reviewflow.llm.texts import Texts, byte_windows, covered, mix, slices
from reviewflow.tables import read_table

GRAM = 24
LONGEST = 4096  # string starts in one segment
SHARD_BYTES = 1 << 20
SHARD_SEGMENTS = 4096  # of one gram; more are spread over several shards
_ROW = ["doc_id", "text_key"]


def _segments(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts under one gram: first start, number of starts, gram, hash of the bytes,
    and whether the gram comes twice, so that the segment may repeat a string of its own."""
    n = len(texts.data) - length + 1
    if n <= 0:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64), none.astype(bool)
    windows = texts.windows()
    grams = windows.every(GRAM)
    low, have, width = grams, 1, length - GRAM + 1
    while have * 2 <= width:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    low = np.minimum(low[: len(low) - (width - have)], low[width - have :])
    ends = texts.offset[1:]
    fits = ~covered(np.maximum(ends - length + 1, 0), np.minimum(ends, length - 1), len(texts.data))[:n]
    turn = np.ones(n + 1, dtype=bool)
    turn[1:-1] = (low[1:] != low[:-1]) | ~fits[1:] | ~fits[:-1]
    start = np.flatnonzero(fits & turn[:-1])
    count = np.flatnonzero(fits & turn[1:]) + 1 - start
    # Uniform text is one long run; its pieces are equal and so settled by their hash.
    pieces = -(-count // LONGEST)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start, count = np.repeat(start, pieces) + number * LONGEST, np.minimum(np.repeat(count, pieces) - number * LONGEST, LONGEST)
    held = count + width - 1
    begin = np.cumsum(held) - held
    found = grams[np.repeat(start - begin, held) + np.arange(held.sum())] == np.repeat(low[start], held)
    twice = np.add.reduceat(found, begin, dtype=np.int64) > 1 if len(start) else np.zeros(0, dtype=bool)
    return start, count, mix(low[start]), windows.at(start, count + length - 1), twice


def _ranks(*columns: np.ndarray) -> np.ndarray:
    """Dense ranks of rows by several columns, the first one foremost; equal rows share a rank."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), dtype=bool)
    for c in columns:
        new[1:] |= c[order][1:] != c[order][:-1]
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.cumsum(new)
    return out


def _column(part, name: str) -> np.ndarray:
    return part.column(name).to_numpy(zero_copy_only=False) if isinstance(part, pa.RecordBatch) else part.column(name).to_numpy()


def _filed(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = Texts(part.column("text"))
            start, count, gram, segment, twice = _segments(texts, length)
            doc = np.searchsorted(texts.offset, start, side="right") - 1
            ids, keys, start = _column(part, "doc_id")[doc], _column(part, "text_key")[doc], start - texts.offset[doc]
            # Of equal segments in the slice only the earliest stays open.
            rank = _ranks(ids, keys, start)
            order = np.lexsort((rank, segment))
            new = np.ones(len(order), dtype=bool)
            new[1:] = segment[order][1:] != segment[order][:-1]
            first = rank[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else rank
            settled = np.zeros(len(order), dtype=bool)
            settled[order] = rank[order] > first
            gram = np.where(settled, segment + rank.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), gram)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(segment.view(np.int64)), pa.array(ids), pa.array(keys), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(settled), pa.array(twice)],
                ["gram", "segment", *_ROW, "start", "count", "settled", "twice"],
            )

    return run


def _bodies(length: int, shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = Texts(part.column("text"))
            fresh = part.column("fresh")
            doc = np.repeat(np.arange(part.num_rows), fresh.value_lengths().to_numpy())
            spans = fresh.flatten()
            start, count = (spans.field(name).to_numpy() for name in ("start", "count"))
            low = texts.offset[doc] + start
            cuts = [texts.data[a:b].tobytes() for a, b in zip(low, low + count + length - 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(spans.field("file").to_numpy() % shards), spans.field("wide"), pa.array(_column(part, "doc_id")[doc]), pa.array(_column(part, "text_key")[doc]), pa.array(start), pa.array(count), pa.array(cuts, pa.binary())],
                ["shard", "wide", *_ROW, "start", "count", "body"],
            )

    return run


def _shard(length: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        bodies = table.column("body").to_pylist()
        count, start = _column(table, "count").astype(np.int64), _column(table, "start").astype(np.int64)
        # No UTF-8 byte is 255, so raising all by one leaves 0 to end each segment.
        text = np.frombuffer(b"\xff".join(bodies) + b"\xff", dtype=np.uint8) + np.uint8(1)
        low = np.concatenate([[0], np.cumsum(np.fromiter(map(len, bodies), np.int64, len(bodies)) + 1)[:-1]])
        order = suffix_array(text, len(text))
        prefix = common_prefixes(text, order, low, low + count, length)
        segment = np.full(len(text), -1, dtype=np.int64)
        owned = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        segment[owned] = np.repeat(np.arange(len(low)), count)
        mine = segment[order] >= 0
        at, string = order[mine], np.cumsum(prefix[mine] < length) - 1
        rank = _ranks(_column(table, "doc_id"), _column(table, "text_key"), start)
        when = (rank[segment[at]] << 32) + at - low[segment[at]]
        begin = np.flatnonzero(np.append(True, string[1:] != string[:-1]))
        earliest = np.minimum.reduceat(when, begin)[string]
        again = np.zeros(len(text) + 1, dtype=bool)
        again[at[when > earliest]] = True
        edge = np.flatnonzero(again[owned] & ~(again[owned - 1] & (owned > low[segment[owned]])))
        last = np.flatnonzero(again[owned] & ~(again[owned + 1] & (segment[np.minimum(owned + 1, len(text) - 1)] == segment[owned])))
        first, runs = owned[edge], last - edge + 1
        # Strings whose gram is spread over several shards still have to meet those of the others.
        wide = _column(table, "wide")
        open_ = np.sort(at[(when == earliest) & wide[segment[at]]])
        code = byte_windows(text).at(open_, length) if len(open_) else open_.view(np.uint64)
        place = np.concatenate([first, open_])
        row = segment[place]
        return pa.table(
            {
                "doc_id": _column(table, "doc_id")[row], "text_key": _column(table, "text_key")[row],
                "start": (start[row] + place - low[row]).astype(np.int32), "count": np.concatenate([runs, np.ones(len(open_), np.int64)]).astype(np.int32),
                "string": pa.array(np.concatenate([np.zeros(len(first), np.int64), code.view(np.int64)]), mask=np.arange(len(place)) < len(first)),
            }
        )

    return run


def _merged(table: pa.Table) -> pa.Table:
    """Of each string that several shards hold, all but its earliest place."""
    table = table.combine_chunks()
    string, rank = _column(table, "string"), _ranks(*(_column(table, c) for c in (*_ROW, "start")))
    order = np.lexsort((rank, string))
    heads = order[np.append(True, string[order][1:] != string[order][:-1])]
    earliest = rank[heads[np.searchsorted(string[heads], string)]]
    return table.filter(pa.array(rank > earliest)).select([*_ROW, "start", "count"])


def repeated_strings(docs: DataFrame, length: int = 100, shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """Where strings of `length` bytes start that also start earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the same one. Takes columns
    doc_id and text; returns (doc_id, text_key, spans), one row per document with such starts, where
    spans lists structs (start, count): `count` neighbouring starts from byte `start` on. Rows with a
    null doc_id take no part; rows that repeat id and text are one document.
    """
    docs = keyed(docs).filter("doc_id IS NOT NULL")
    filed = docs.mapInArrow(_filed(length), "gram bigint, segment bigint, doc_id bigint, text_key int, start int, count int, settled boolean, twice boolean").repartition("gram")
    equal, near = Window.partitionBy("gram", "segment"), Window.partitionBy("gram")
    when = F.struct(*_ROW, "start")
    judged = (
        filed.withColumn("earliest", F.min(when).over(equal))
        .withColumn("number", F.row_number().over(near.orderBy("segment")))
        .withColumns({"variants": F.col("twice") | (F.min("segment").over(near) != F.max("segment").over(near)), "members": F.count("*").over(near)})
        .withColumn("again", F.col("settled") | (when > F.col("earliest")))
        .filter("again OR variants")
    )
    block = F.floor((F.col("number") - 1) / shard_segments)
    fresh = F.when(~F.col("again"), F.struct("start", "count", F.shiftrightunsigned(F.xxhash64("gram", block), 1).alias("file"), (F.col("members") > shard_segments).alias("wide")))
    spans = saved(
        judged.groupBy(*_ROW).agg(
            F.collect_list(F.when(F.col("again"), F.struct("start", "count"))).alias("spans"),
            F.collect_list(fresh).alias("fresh"),
            F.sum(F.when(~F.col("again"), F.col("count") + length)).alias("fresh_bytes"),
        ),
        "segments",
    )
    size = spans.agg(F.sum("fresh_bytes")).first()[0] or 0
    bodies = docs.join(spans.filter("fresh_bytes > 0").select(*_ROW, "fresh"), _ROW).mapInArrow(
        _bodies(length, size // SHARD_BYTES + 1), "shard bigint, wide boolean, doc_id bigint, text_key int, start int, count int, body binary"
    )
    found = saved(bodies.groupBy("shard").applyInArrow(_shard(length), "doc_id bigint, text_key int, start int, count int, string bigint"), "strings")
    spread = found.filter("string IS NOT NULL")
    ranges = spread.count() // 1_000_000 + 1
    merged = spread.groupBy(F.pmod("string", F.lit(ranges)).alias("range")).applyInArrow(_merged, "doc_id bigint, text_key int, start int, count int")
    inside = found.filter("string IS NULL").select(*_ROW, "start", "count").unionByName(merged).groupBy(*_ROW).agg(F.collect_list(F.struct("start", "count")).alias("inside"))
    none = F.array().cast("array<struct<start:int,count:int>>")
    return (
        spans.select(*_ROW, "spans").join(inside, _ROW, "full")
        .select(*_ROW, F.concat(F.coalesce("spans", none), F.coalesce("inside", none)).alias("spans"))
        .filter("size(spans) > 0")
    )


def _kept(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = Texts(part.column("text"))
            spans = part.column("spans").to_pylist()
            size, removed, runs, kept = np.diff(texts.offset), [], [], []
            for k in range(part.num_rows):
                data = texts.data[texts.offset[k] : texts.offset[k + 1]]
                if spans[k]:
                    gone = covered(np.array([s["start"] for s in spans[k]]), np.array([s["count"] + length - 1 for s in spans[k]]), len(data))
                    removed.append(int(gone.sum()))
                    runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                    data = data[~gone]
                else:
                    removed.append(0)
                    runs.append(0)
                kept.append(data.tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(size), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                [*_ROW, "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def without_repeated_strings(docs: DataFrame, length: int = 100, shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """Remove every byte covered by a `length`-byte string that also starts earlier.

    Takes columns doc_id and text; returns (doc_id, text_key, n_bytes, n_removed, n_spans, kept), one
    row per input row: the size of the text in UTF-8, the bytes removed, the maximal runs they form and
    the bytes that remain, which may split a character. Strings are judged on the input, not on what is
    left. A null text is empty; a row with a null doc_id stays whole. `length` must be at least 32.
    """
    if length < 32:
        raise ValueError("length must be at least 32")
    return keyed(docs).join(repeated_strings(docs, length, shard_segments), _ROW, "left").mapInArrow(
        _kept(length), "doc_id bigint, text_key int, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )


def trimmed(docs: DataFrame, length: int = 100) -> DataFrame:
    """The documents, with all their columns, without strings that occurred before.

    A character of which only some bytes are removed goes as a whole.
    """

    @F.arrow_udf(T.StringType())
    def remaining(text: pa.Array, spans: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([pa.nulls(len(text), pa.int64()), pa.nulls(len(text), pa.int32()), text, spans], [*_ROW, "text", "spans"])
        kept = [left for part in _kept(length)(iter([rows])) for left in part.column("kept").to_pylist()]
        return pa.array([None if old is None else left.decode("utf-8", "ignore") for old, left in zip(text.to_pylist(), kept)], pa.string())

    found = whole_rows(docs).join(repeated_strings(docs, length), _ROW, "left").select("row", remaining("row.text", "spans").alias("text"))
    return found.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def repeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the 100-byte strings that occurred before, as counts and a digest."""
    out = without_repeated_strings(read_table(spark, base_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
