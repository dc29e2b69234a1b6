"""Shards hold every row once, in near-equal sizes."""

import collections
import zlib

import pytest

from reviewflow.llm.sharding import range_number, shard_rows, write_shards

SCHEMA = "doc_id bigint, text string, shard int, size string"


@pytest.mark.parametrize("range_rows", [1_000_000, 10])
def test_sizes_are_near_equal_and_slots_have_no_gaps(spark, range_rows):
    rows = [(k * k, "é" * (k * 37 % 211) if k % 9 else None, 1, "") for k in range(900)]
    got = shard_rows(spark.createDataFrame(rows, SCHEMA), n_shards=7, range_rows=range_rows).collect()
    texts = {d: (t or "").encode() for d, t, *_ in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {d: (len(t) + 8, zlib.crc32(t)) for d, t in texts.items()}
    assert len(got) == len(rows)
    size, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(size) == list(range(7))
    assert max(size.values()) - min(size.values()) <= 2 * max(r.size for r in got)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_crowded_ranges_are_ranges_of_ids(spark):
    ids = [None] * 40 + list(range(600)) + [300] * 150
    rows = [(d, f"{k}" if k % 3 else "", 1, "") for k, d in enumerate(ids)]
    got = shard_rows(spark.createDataFrame(rows, SCHEMA), n_shards=5, ranges_per_shard=2, range_rows=20).collect()
    assert len(got) == len(rows)
    in_order = [-1 if r.doc_id is None else r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))]
    shards = [[-1 if r.doc_id is None else r.doc_id for r in got if r.shard == k] for k in range(5)]
    assert all(max(a) <= min(b) for a, b in zip(shards, shards[1:]))
    assert in_order == sorted(in_order)


def test_null_repeated_and_missing_rows(spark):
    rows = [(None, "a", 1, ""), (None, None, 1, ""), (3, "b", 1, ""), (3, "b", 1, "")]
    got = shard_rows(spark.createDataFrame(rows, SCHEMA), n_shards=2).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert shard_rows(spark.createDataFrame([], SCHEMA)).count() == 0


def test_written_shards_hold_all_documents(spark, scratch):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(50)], "doc_id bigint, text string")
    write_shards(docs, f"{scratch}/out", 3)
    back = spark.read.parquet(f"{scratch}/out")
    assert {r.doc_id for r in back.collect()} == set(range(50))
    assert back.select("shard").distinct().count() == 3


def test_range_number_counts_the_splitters_below(spark):
    import bisect

    for n in (0, 1, 2, 7, 50):
        cuts = [3 * k - 20 for k in range(n)]
        keys = list(range(-30, 140))
        got = spark.createDataFrame([(k,) for k in [None, *keys]], "doc_id bigint").select(range_number(cuts).alias("r")).collect()
        assert [r.r for r in got] == [-1, *(bisect.bisect_left(cuts, k) for k in keys)]


def test_written_shards_keep_a_column_named_shard(spark, scratch):
    docs = spark.createDataFrame([(k, f"text {k}", "mine", k) for k in range(20)], "doc_id bigint, text string, shard string, _id int")
    write_shards(docs, f"{scratch}/out", 2)
    back = spark.read.parquet(f"{scratch}/out")
    assert {(r.doc_id, r.shard, r._id) for r in back.collect()} == {(k, "mine", k) for k in range(20)}
    assert back.select("shard_1").distinct().count() == 2
