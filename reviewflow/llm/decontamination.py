"""Benchmark items that appear inside documents, found by size-partitioned MinHash containment search.

A long document shares next to nothing with a short test item in Jaccard terms, so sketches of whole
documents can't find it. Here only the items are sketched: each keeps the shingles that are smallest
under a hash, as many as its size class needs, and documents are searched for those with all their
shingles. An item of which the document holds 80% can't hide more than a fifth of its shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewflow.llm.stages import saved, text_key
from reviewflow.tables import read_table

WIDTH = 5
PERCENT = 80
# Largest number of shingles of a size class -> shingles that its items' sketches keep.
SIZE_CLASSES = {100: 21, 1_000: 28, 2**31 - 1: 32}
BROADCAST_ROWS = 200_000


def _runs(width: int) -> Column:
    """Hashes of all runs of `width` words."""
    # Shifted copies side by side: the lambda touches only its own words, never the whole text.
    runs = F.greatest(F.size("words") - width + 1, F.lit(0))
    shifted = F.arrays_zip(*(F.slice("words", k + 1, runs).alias(f"w{k}") for k in range(width)))
    return F.transform(shifted, lambda run: F.xxhash64(run))


def _worded(texts: DataFrame, keep: list[str]) -> DataFrame:
    """The kept columns and `words`, the lower-cased runs of letters and digits of the column text."""
    split = texts.select(*keep, F.split(F.lower(F.col("text")), r"[^\p{L}\p{M}\p{N}]+").alias("words"))
    return split.select(*keep, F.array_remove("words", "").alias("words"))


def shingled(texts: DataFrame, keep: list[str], widths: list[int]) -> DataFrame:
    """The kept columns and `grams`, hashes of all runs of as many words as one of the widths."""
    grams = [_runs(width) for width in widths]
    return _worded(texts, keep).select(*keep, (F.concat(*grams) if len(grams) > 1 else grams[0]).alias("grams"))


def _item_shingles(items: DataFrame, width: int, least_words: int) -> DataFrame:
    """Distinct (item_id, gram, width); an item of fewer than `width` words is one shingle of its own length."""
    length = F.least(F.size("words"), F.lit(width))
    grams = _runs(width)
    for short in range(1, width):
        grams = F.when(length == short, _runs(short)).otherwise(grams)
    return _worded(items, ["item_id"]).filter(F.size("words") >= least_words).select("item_id", length.alias("width"), F.explode(grams).alias("gram")).distinct()


def _joined(rows: DataFrame, small: DataFrame, n_small: int, on: str | list[str]) -> DataFrame:
    """Join with a side that is broadcast only if its counted rows allow it."""
    return rows.join(F.broadcast(small) if n_small <= BROADCAST_ROWS else small, on)


def contained_items(docs: DataFrame, items: DataFrame, width: int = WIDTH, percent: int = PERCENT, least_words: int = 1) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds `percent` or more.

    Takes documents (doc_id, text) and items (item_id, text); returns (doc_id, text_key, item_id,
    n_shared, n_shingles), where n_shared of the item's n_shingles distinct `width`-word shingles are
    in the document. An item of fewer than `width` words is one shingle of its own length, so documents
    must hold all of it. Items of fewer than `least_words` words are left out. Texts that are null or without words match nothing; null ids take no part.
    Repeated items count once if id and text agree.

    Items are partitioned by size; the class says how many shingles the sketch keeps. In the class up
    to 100 shingles the sketch can't miss an item; beyond that the chance is below 0.2 ** 28. Every
    match is confirmed on all shingles.
    """
    grams = saved(_item_shingles(items.filter("item_id IS NOT NULL"), width, least_words), "item-shingles")
    widths = sorted(r["width"] for r in grams.select("width").distinct().collect()) or [width]
    one = Window.partitionBy("item_id")
    ranked = grams.withColumn("n_shingles", F.count("*").over(one)).withColumn("turn", F.row_number().over(one.orderBy(F.xxhash64("gram", F.lit(5)), "gram")))
    kept = F.lit(0)
    for most, size in sorted(SIZE_CLASSES.items(), reverse=True):
        kept = F.when(F.col("n_shingles") <= most, F.lit(size)).otherwise(kept)
    sketch = saved(ranked.filter(F.col("turn") <= kept).select("gram", "item_id"), "item-sketches")
    row = ["doc_id", "text_key"]
    # explode_outer, because explode adds a filter that works out all shingles a second time.
    found = shingled(docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", text_key().alias("text_key"), "text"), row, widths)
    hits = _joined(found.select(*row, F.explode_outer("grams").alias("gram")), sketch.groupBy("gram").agg(F.collect_set("item_id").alias("items")), sketch.count(), "gram")
    candidates = saved(hits.select(*row, F.explode("items").alias("item_id")).distinct(), "candidates")
    # Beyond the bound for broadcasts, Spark drops other documents by a Bloom filter before it shuffles.
    texts = _joined(docs.select("doc_id", text_key().alias("text_key"), "text"), candidates.groupBy(*row).agg(F.collect_set("item_id").alias("items")), candidates.count(), row)
    held = shingled(texts, [*row, "items"], widths).select(*row, "items", F.explode_outer(F.array_distinct("grams")).alias("gram"))
    shared = _joined(held, grams, grams.count(), "gram").filter(F.array_contains("items", F.col("item_id"))).groupBy(*row, "item_id").agg(F.count_distinct("gram").alias("n_shared"))
    sizes = grams.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    return shared.join(sizes, "item_id").filter(F.col("n_shared") * 100 >= F.col("n_shingles") * percent).select(*row, "item_id", "n_shared", "n_shingles")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items and how much of each they hold."""
    pairs = contained_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return pairs.select("doc_id", "item_id", "n_shared", "n_shingles", F.round(F.col("n_shared") / F.col("n_shingles"), 6).alias("containment"))
