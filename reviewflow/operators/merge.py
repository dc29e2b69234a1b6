"""Upsert semantics of the current review table.

Three ways to apply a batch of reviews, all keyed by review id:

* ``merge_by_review_time``: the winner per id is the latest review time, then
  the higher rating, then the greater reviewer id; on a full tie the arriving
  row beats the stored one. The rule is a maximum over a total order, so batch
  order, batch boundaries and replays cannot change the result.
* ``relational_merge``: the relational sink's rule. For a stored id every value
  column takes the batch's value, NULLs included, even when the stored review is
  newer; reviewerID and asin stay.
* ``document_merge``: the search index's rule. A field missing (NULL) from the
  new document keeps its stored value.

Each is one shuffle on ``id`` (an aggregation or a full outer join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.schemas import CURRENT_COLUMNS

VALUE_COLUMNS = ["overall", "reviewDateTime", "price", "description", "imUrl", "title"]
COMPARED_COLUMNS = ["reviewDateTime", "overall", "price", "description", "imUrl", "title"]
DOCUMENT_FIELDS = [c for c in CURRENT_COLUMNS if c != "id"]


def merge_by_review_time(stored: DataFrame, arriving: DataFrame, columns: list[str] = CURRENT_COLUMNS) -> DataFrame:
    """One row per id over stored and arriving rows, by review-time order; only the ``columns`` asked for."""
    order = ["reviewDateTime", "overall", "reviewerID"]
    rest = [c for c in ["asin", "price", "description", "imUrl", "title"] if c in columns]
    needed = ["id", *order, *rest]
    both = stored.select(*needed, F.lit(0).alias("_arriving")).unionByName(arriving.select(*needed, F.lit(1).alias("_arriving")))
    best = F.max(F.struct(*order, "_arriving", *rest)).alias("b")
    return both.groupBy("id").agg(best).select(*[F.col("id" if c == "id" else f"b.{c}").alias(c) for c in columns])


def upsert_matched(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows whose id comes again, carrying the batch's values."""
    t = target.select("id", "asin", "reviewerID")
    b = batch.select("id", *VALUE_COLUMNS)
    return t.join(b, "id", "inner").select(*CURRENT_COLUMNS)


def upsert_new(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows whose id is not stored yet."""
    return batch.join(target.select("id"), "id", "left_anti").select(*CURRENT_COLUMNS)


def relational_merge(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The whole table after updating matched ids and inserting new ones (arrival wins)."""
    t = target.select(*[F.col(c).alias(f"t_{c}") for c in CURRENT_COLUMNS], F.lit(True).alias("_t"))
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in CURRENT_COLUMNS], F.lit(True).alias("_b"))
    j = t.join(b, t["t_id"] == b["b_id"], "full_outer")
    in_batch = F.col("_b").isNotNull()
    in_target = F.col("_t").isNotNull()

    def pick(c: str):
        if c in ("id", "asin", "reviewerID"):
            return F.when(in_target, F.col(f"t_{c}")).otherwise(F.col(f"b_{c}")).alias(c)
        return F.when(in_batch, F.col(f"b_{c}")).otherwise(F.col(f"t_{c}")).alias(c)

    return j.select(*[pick(c) for c in CURRENT_COLUMNS])


def document_merge(documents: DataFrame, batch: DataFrame) -> DataFrame:
    """Field-level upsert: non-NULL batch values win, missing fields keep the stored value."""
    d = documents.select(*[F.col(c).alias(f"d_{c}") for c in CURRENT_COLUMNS])
    b = batch.select(*[F.col(c).alias(f"b_{c}") for c in CURRENT_COLUMNS])
    j = d.join(b, d["d_id"] == b["b_id"], "full_outer")
    return j.select(
        F.coalesce("b_id", "d_id").alias("id"),
        *[F.coalesce(f"b_{c}", f"d_{c}").alias(c) for c in DOCUMENT_FIELDS],
    )


def upsert_plan(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Dry run: per batch id, 'insert', 'same' or 'update' and the changed columns."""
    t = target.select("id", *[F.col(c).alias(f"t_{c}") for c in COMPARED_COLUMNS], F.lit(True).alias("_t"))
    j = batch.select("id", *COMPARED_COLUMNS).join(t, "id", "left")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"t_{c}")), F.lit(c)) for c in COMPARED_COLUMNS])
    )
    return j.select(
        "id",
        F.when(F.col("_t").isNull(), F.lit("insert"))
        .when(F.size(changed) == 0, F.lit("same"))
        .otherwise(F.lit("update"))
        .alias("action"),
        F.when(F.col("_t").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed"),
    )
