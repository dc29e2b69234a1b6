"""Shards of near-equal bytes: sampled splitters cut the key range, exact sums place the borders."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewflow.llm.stages import saved
from reviewflow.tables import read_table

ROW_BYTES = 8
SAMPLE = 20_000


def splitters(rows: DataFrame, n: int, sample: int = SAMPLE) -> list[int]:
    """At most n - 1 keys that cut `rows(doc_id, size)` into ranges of about equal size.

    Draws about `sample` keys in proportion to their size (a row larger than one draw's share counts
    several times) and takes the quantiles of the draws.
    """
    total = rows.agg(F.sum("size")).first()[0]
    if not total:
        return []
    share = F.col("size") * F.lit(sample / total)
    draws = (F.floor(share) + (F.rand(11) < share - F.floor(share)).cast("int")).cast("bigint")
    at = F.array(*(F.lit(k / n) for k in range(1, n)))
    cuts = rows.select("doc_id", draws.alias("draws")).filter("draws > 0 AND doc_id IS NOT NULL").agg(F.percentile("doc_id", at, F.col("draws")).alias("cuts")).first()[0]
    return sorted({int(c) for c in cuts or []})


def range_number(cuts: list[int], key: str = "doc_id") -> Column:
    """The number of splitters below a key; null keys have a range of their own before all others.

    Finds the key's block of splitters first, then its place inside, so n splitters take about
    2 * sqrt(n) comparisons.
    """
    cuts = sorted(set(cuts))
    step = math.isqrt(len(cuts)) + 1
    blocks = [cuts[k : k + step] for k in range(0, len(cuts), step)]
    known = lambda values, kind: F.from_json(F.lit(json.dumps(values)), kind)  # one literal, parsed once
    below = lambda array: F.size(F.filter(array, lambda cut: cut < F.col(key)))
    block = below(known([b[-1] for b in blocks], "array<bigint>"))
    inside = F.get(known(blocks, "array<array<bigint>>"), block)
    number = F.least(block * step + F.when(inside.isNull(), 0).otherwise(below(inside)), F.lit(len(cuts)))
    return F.when(F.col(key).isNull(), -1).otherwise(number)


def _more_splitters(rows: DataFrame, cuts: list[int], range_rows: int) -> list[int]:
    """Further keys that cut ranges of more than `range_rows` rows, and set ids with so many rows apart."""
    ranged = rows.withColumn("range", range_number(cuts))
    full = {r["range"]: r["count"] for r in ranged.filter("doc_id IS NOT NULL").groupBy("range").count().collect() if r["count"] > range_rows}
    if not full:
        return []
    crowded = ranged.filter(F.col("doc_id").isNotNull() & F.col("range").isin(list(full)))
    n = 2 * sum(full.values()) // range_rows + 1
    by_rows = splitters(crowded.select("doc_id", F.lit(1).alias("size")), n, max(SAMPLE, 100 * n))
    single = [r["doc_id"] for r in crowded.groupBy("doc_id").count().filter(F.col("count") > range_rows).collect()]
    return [*by_rows, *single, *(k - 1 for k in single if k > -(2**63))]


def shard_rows(docs: DataFrame, n_shards: int = 24, ranges_per_shard: int = 8, range_rows: int = 1_000_000) -> DataFrame:
    """Deal documents into shards of near-equal bytes, each a range of ids.

    Takes columns doc_id and text; returns (doc_id, size, text_crc32, shard, slot), one row per input
    row. size is the text's UTF-8 bytes plus 8; slot counts from 0 in each shard without gaps. A null
    text has no bytes; rows with a null id come first, rows that repeat an id side by side.

    Sampled splitters cut the ids into `ranges_per_shard` ranges per shard, and further ones cut ranges
    with more than `range_rows` rows. Only rows that share one id are subdivided by a hash, if they are
    more than that; so no task sorts many more, and shards stay ranges of ids. Sums over the ranges give each
    row its exact place in the running total of bytes, and that place decides the shard: sizes differ
    by no more than one document, however good the sample was.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), (F.octet_length(text).cast("bigint") + ROW_BYTES).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")), "shard-rows")
    cuts = splitters(rows, n_shards * ranges_per_shard)
    ranged = rows.withColumn("range", range_number([*cuts, *_more_splitters(rows, cuts, range_rows)]))
    one_id = F.min("doc_id").eqNullSafe(F.max("doc_id"))
    parts = ranged.groupBy("range").agg(F.when(one_id, F.floor(F.count("*") / range_rows) + 1).otherwise(1).alias("parts"))
    placed = saved(ranged.join(parts, "range").withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), "parts")).drop("parts"), "shard-ranges")
    piece = ["range", "part"]
    before = Window.orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy(*piece).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    total = F.sum("bytes").over(Window.partitionBy())
    sums = sums.select(*piece, F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"), total.alias("total"))
    within = Window.partitionBy(*piece).orderBy("doc_id", "text_crc32", "size")
    middle = F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    dealt = placed.join(sums, piece).select(
        "doc_id", "size", "text_crc32",
        F.least(F.floor(middle * n_shards / F.col("total")), F.lit(n_shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("row"),
    )
    dealt = saved(dealt, "shards")
    first = dealt.groupBy("shard").agg(F.min("row").alias("first"))
    return dealt.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, n_shards: int = 24) -> None:
    """Write the documents as one folder per shard (`shard=K`), each sorted by id.

    If the documents have a column `shard` of their own, it is kept and the folders are named `shard_1=K`,
    or with the next number that is free.
    """
    taken = {c.lower() for c in docs.columns}
    name = next(n for n in ("shard", *(f"shard_{k}" for k in range(1, len(taken) + 2))) if n not in taken)
    dealt = shard_rows(docs, n_shards).select(F.struct("doc_id", "text_crc32").alias("key"), "shard").dropDuplicates(["key"])
    text = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    rows = docs.select(F.struct("*").alias("row"), F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text_crc32")).alias("key"))
    placed = rows.join(dealt, "key").select("row.*", F.col("shard").alias(name))
    placed.repartitionByRange(n_shards, name).sortWithinPartitions(name, "doc_id").write.partitionBy(name).parquet(path)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    out = shard_rows(read_table(spark, base_dir, "documents"))
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
