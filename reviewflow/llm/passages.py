"""Repeated passages of words, found from anchors at difference-cover positions.

A difference cover modulo a period holds few places, yet any two offsets can be shifted by less than
the period so that both land on one of them. Two equal 50-word windows therefore share an equal
20-word anchor that starts at a covered position in both documents, though only 6 of 31 positions
are ever hashed. Anchors that two documents share are then extended to the whole windows around them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewflow.llm.stages import keyed
from reviewflow.llm.texts import Texts, Windows, Words, covered, slices
from reviewflow.tables import read_table

PERIOD = 31
COVER = [1, 5, 11, 24, 25, 27]  # every difference modulo 31 occurs between two of these

_HITS = "code bigint, doc_id bigint, text_key int, place int, settled boolean"


def _gathered(code: np.ndarray, ids: np.ndarray, keep_low: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Combine equal hashes within a slice before they are shuffled.

    Returns the order by hash, then for each row in that order the largest document id of its hash in
    the slice, and whether its fate is settled here. Only one row of a hash, from the document with the
    smallest id, stays open (with keep_low, all rows of that document).
    """
    order = np.lexsort((ids, code))
    code, ids = code[order], ids[order]
    new = np.ones(len(code), dtype=bool)
    new[1:] = code[1:] != code[:-1]
    group = np.cumsum(new) - 1
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(code))[: len(begin)] - 1
    low, high = ids[begin][group], ids[end][group]
    settled = (ids > low) if keep_low else ~new & (low != high)
    return order, high, settled, code


def _hits(part: pa.RecordBatch, doc: np.ndarray, place: np.ndarray, code: np.ndarray, keep_low: bool) -> pa.RecordBatch:
    ids = part.column("doc_id").to_numpy(zero_copy_only=False)
    keys = part.column("text_key").to_numpy(zero_copy_only=False)
    order, high, settled, code = _gathered(code, ids[doc], keep_low)
    doc, place = doc[order], place[order]
    spread = np.where(settled, code + np.arange(len(code), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), code)
    columns = {"code": spread.view(np.int64), "doc_id": ids[doc], "text_key": keys[doc], "place": place.astype(np.int32), "settled": settled}
    if not keep_low:
        columns["high"] = high
    return pa.RecordBatch.from_pydict({name: pa.array(column) for name, column in columns.items()})


def _anchors(length: int):
    width = length - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cover = np.zeros(PERIOD, dtype=bool)
        cover[COVER] = True
        for part in slices(batches):
            words = Words(Texts(part.column("text")))
            place = np.arange(len(words)) - words.first[:-1][words.doc]
            fits = (place + width <= words.counts()[words.doc]) & (words.counts()[words.doc] >= length) & cover[place % PERIOD]
            start = np.flatnonzero(fits)
            yield _hits(part, words.doc[start], place[start], Windows(words.code).at(start, width), keep_low=False)

    return run


def _extended(length: int):
    width = length - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(iter([batch.filter(batch.column("places").is_valid())])):
                words = Words(Texts(part.column("text")))
                places = part.column("places")
                doc = np.repeat(np.arange(part.num_rows), places.value_lengths().to_numpy())
                anchor = words.first[:-1][doc] + places.flatten().to_numpy()
                reach = length - width
                near = covered(np.maximum(anchor - reach, words.first[:-1][doc]), np.minimum(anchor - words.first[:-1][doc], reach) + 1, len(words))
                start = np.flatnonzero(near & (np.arange(len(words)) + length <= words.first[1:][words.doc]))
                yield _hits(part, words.doc[start], start - words.first[:-1][words.doc[start]], Windows(words.code).at(start, length), keep_low=True)

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = Texts(part.column("text"))
            starts = part.column("places").to_pylist()
            n_words, n_removed, kept = [], [], []
            for k in range(part.num_rows):
                words = texts.bytes_of(k).split()
                n_words.append(len(words))
                if starts[k]:
                    gone = covered(np.array(starts[k]), np.int64(length), len(words))
                    words = [w for w, out in zip(words, gone) if not out]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run


def without_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word inside a `length`-word window that also occurs in a document with a smaller id.

    Takes columns doc_id and text; returns (doc_id, n_words, n_removed, kept_text), one row per input
    row; kept words are joined by single spaces. Words are runs of anything but ASCII white space and
    are compared byte by byte through 64-bit hashes. Windows are judged on the input, not on what is
    left of it. `length` must be above 31.

    A null text has no words. Rows with a null doc_id keep all their words and take none from others.
    Rows that repeat a doc_id don't affect each other.

    A passage that many documents share is combined within each task's slice, so a third of all
    documents may hold it and still only one row per slice meets in the shuffle.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be above {PERIOD}")
    docs = keyed(docs)
    row = ["doc_id", "text_key"]
    anchors = docs.filter("doc_id IS NOT NULL").mapInArrow(_anchors(length), f"{_HITS}, high bigint")
    same = Window.partitionBy("code")
    low = F.min("doc_id").over(same).alias("low")
    shared = anchors.select("*", low, F.max("high").over(same).alias("highest")).filter("settled OR low < highest")
    places = lambda hits: hits.groupBy(*row).agg(F.collect_list("place").alias("places"))
    windows = docs.join(places(shared), row, "left").mapInArrow(_extended(length), _HITS)
    repeated = windows.select("*", low).filter("settled OR low < doc_id")
    return docs.join(places(repeated), row, "left").mapInArrow(_cut(length), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the 50-word passages that an earlier document holds, as counts and a digest."""
    out = without_repeated_passages(read_table(spark, base_dir, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
