"""Global row numbers without leaving the JVM.

``monotonically_increasing_id`` is the partition index shifted left by 33 bits
plus the row's position inside its partition. Counting rows per partition (one
small row per partition) and taking a running sum gives each partition's first
number; adding the position gives a dense 0-based index in the frame's order.
The layout must be fixed for numbers to be stable across recomputation, so
callers number a checkpointed frame or a file read, whose splits are fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION_BITS = 33


def with_row_index(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the row's 0-based position in the frame's partition order."""
    pos = df.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    counts = pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a window over all of them stays small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    offset = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), POSITION_BITS)
    return (
        pos.join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_start") + offset)
        .drop("_part", "_mono", "_start")
    )
