"""Places of rows in a sorted table, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.llm.stages import saved


def numbered(rows: DataFrame, group: Column | str, *order: str) -> DataFrame:
    """Number the rows of each group from 0, in the order of the given columns (nulls first).

    Adds `group` (a struct of the given column, so that null is a group too), `row` (the row's number
    in the whole sorted table), `number` (in its group), `members` (of its group) and `part`. Rows are
    sorted over the cluster in ranges. The group of a row is looked up per range, `part`, so a group
    that holds most rows is no more work for one task than any other.
    """
    keyed = rows.withColumn("group", F.struct(F.col(group) if isinstance(group, str) else group))
    placed = saved(
        keyed.repartitionByRange("group", *order)
        .sortWithinPartitions("group", *order)
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("at")),
        "sorted",
    )
    pieces = placed.groupBy("part", "group").agg(F.count("*").alias("held"), F.min("at").alias("first"))
    # One row per range.
    starts = pieces.groupBy("part").agg(F.sum("held").alias("start"))
    starts = starts.select("part", F.coalesce(F.sum("start").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    whole = Window.partitionBy("group")
    before = F.coalesce(F.sum("held").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pieces = pieces.select("part", "group", (before - F.col("first")).alias("shift"), F.sum("held").over(whole).alias("members"))
    return (
        placed.join(pieces, ["part", "group"])
        .join(F.broadcast(starts), "part")
        .withColumns({"row": F.col("start") + F.col("at"), "number": F.col("shift") + F.col("at")})
        .drop("start", "shift", "at")
    )
