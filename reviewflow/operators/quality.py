"""Checks on reviews before and after loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Length limits of the target table's columns, in characters.
LENGTH_RULES = [
    ("id_length", "id", 200),
    ("reviewer_length", "reviewerID", 200),
    ("asin_length", "asin", 100),
    ("title_length", "title", 1000),
    ("imurl_length", "imUrl", 2000),
]
REQUIRED = ["id", "asin", "reviewerID", "reviewDateTime", "overall"]
# Longest value the search index keeps as an exact keyword.
KEYWORD_LIMIT = 256
KEYWORD_FIELDS = ["asin", "reviewerID", "title", "description", "imUrl"]


def contract_check(rows: DataFrame) -> DataFrame:
    """Rows that would break the target table's NOT NULL, length or key rules.

    One aggregation per id counts each rule's offenders; rules with offenders
    are then unpivoted into (id, rule, rows).
    """
    counts = [F.sum((F.length(c) > limit).cast("int")).alias(rule) for rule, c, limit in LENGTH_RULES]
    any_null = None
    for c in REQUIRED:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    per_id = rows.groupBy("id").agg(
        *counts,
        F.sum(any_null.cast("int")).alias("required_null"),
        F.count(F.lit(1)).alias("n"),
    )
    rules = [rule for rule, _, _ in LENGTH_RULES] + ["required_null"]
    pairs = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("rows")) for r in rules]
    pairs.append(
        F.struct(
            F.lit("duplicate_id").alias("rule"),
            F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        )
    )
    return (
        per_id.select("id", F.inline(F.array(*pairs)))
        .filter(F.col("rows") > 0)
        .select("id", "rule", "rows")
    )


def search_documents(current: DataFrame) -> DataFrame:
    """Shape current reviews to the index mapping; ``_raw`` keyword copies only for short values."""
    raw = [F.when(F.length(c) <= KEYWORD_LIMIT, F.col(c)).alias(f"{c}_raw") for c in KEYWORD_FIELDS]
    return current.select(
        "id",
        "overall",
        "price",
        "asin",
        "reviewerID",
        "title",
        "description",
        "imUrl",
        "reviewDateTime",
        *raw,
    )


def fold_case(text):
    """Unicode simple lower case: one character maps to one character."""
    return F.lower(F.translate(text, "İΣ", "iσ"))


def id_collisions(pairs: DataFrame) -> DataFrame:
    """Ids that distinct (reviewerID, asin) pairs share, exactly or case-blind."""
    p = pairs.select("reviewerID", "asin").distinct()
    p = p.withColumn("id", F.concat("reviewerID", "asin")).withColumn("folded", fold_case(F.col("id")))
    g = p.groupBy("folded").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count_distinct("id").alias("n_ids")
    )
    return g.filter(F.col("n_pairs") >= 2).select(
        "folded", "n_pairs", "n_ids", (F.col("n_ids") < F.col("n_pairs")).alias("exact_clash")
    )


def stale_arrivals(arriving: DataFrame, stored: DataFrame) -> DataFrame:
    """Arriving reviews older than the stored version of the same id."""
    a = arriving.select("id", F.col("reviewDateTime").alias("arriving_time"), F.col("overall").alias("arriving_overall"))
    s = stored.select("id", F.col("reviewDateTime").alias("stored_time"), F.col("overall").alias("stored_overall"))
    return (
        a.join(s, "id", "inner")
        .filter(F.col("stored_time") > F.col("arriving_time"))
        .select("id", "stored_time", "arriving_time", "stored_overall", "arriving_overall")
    )
