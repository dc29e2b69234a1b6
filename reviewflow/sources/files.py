"""Landed rating files.

A rating file is a headerless CSV of ``reviewerID,asin,overall,unixReviewTime``
lines. ``read_rating_lines`` keeps each line with its file and line number, for
jobs that quarantine bad lines; ``delimited_scan`` reads the files as typed CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewflow.functions.lines import java_trim
from reviewflow.schemas import RATING_CSV

BYTE_ORDER_MARK = "﻿"


def read_csv_files(
    spark: SparkSession, path: str, sep: str = ",", quote: str = '"'
) -> DataFrame:
    """Headerless delimited files with the fixed rating schema, from any Hadoop path."""
    return (
        spark.read.schema(RATING_CSV)
        .option("header", "false")
        .option("sep", sep)
        .option("quote", quote)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def strip_bom(line):
    """Drop a byte-order mark at the start of a line."""
    return F.regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")


def delimited_scan(lines: DataFrame) -> DataFrame:
    """Type file lines as quoted, headerless CSV with the rating schema.

    ``lines`` has ``path, line_no, line``. A field wrapped in double quotes may
    hold commas; a missing or empty field is NULL; a field that does not convert
    is NULL while the others keep their values; fields past the fourth are
    ignored. Lines empty after removing a carriage return give no row. A
    byte-order mark is removed only before a file's first field (line 1).
    """
    first = F.col("line_no") == 1
    text = F.regexp_replace(F.when(first, strip_bom(F.col("line"))).otherwise(F.col("line")), r"\r\z", "")
    # The CSV parser drops one byte-order mark at the start of any line it reads;
    # on later lines the mark is data, so it is doubled to survive that step.
    csv_text = F.when(~first & text.startswith(BYTE_ORDER_MARK), F.concat(F.lit(BYTE_ORDER_MARK), text)).otherwise(text)
    raw = T_STRING_FIELDS
    parsed = F.from_csv(csv_text, raw, {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    out = lines.select("path", "line_no", text.alias("_text"), parsed.alias("f")).filter(
        F.col("_text") != ""
    )

    def clean(name: str):
        value = F.col(f"f.{name}")
        return F.when(value != "", value)

    def typed(name: str, type_name: str):
        value = java_trim(F.col(f"f.{name}"))
        if type_name == "bigint":
            value = F.when(value.rlike(r"^[+-]?\d+$"), value)
        return F.when(value != "", value.try_cast(type_name))

    return out.select(
        "path",
        "line_no",
        clean("reviewerID").alias("reviewerID"),
        clean("asin").alias("asin"),
        typed("overall", "double").alias("overall"),
        typed("unixReviewTime", "bigint").alias("unixReviewTime"),
    )


# All four fields read as text first, so one bad field leaves the others intact.
T_STRING_FIELDS = "reviewerID STRING, asin STRING, overall STRING, unixReviewTime STRING"


def file_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream landed text files, oldest first, a bounded number of files per micro-batch.

    Only a line feed ends a line. A large file is read in several splits, so no
    task holds a whole file. Returns ``path, split, line, modified``, where
    ``split`` is the position in the file at which the line's split starts;
    ``number_lines`` turns a micro-batch of these rows into numbered lines.
    """
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .option("lineSep", "\n")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("modified"),
        )
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Numbered lines (``path, line_no, line, modified``) from one batch of ``path, split, line, modified``.

    A split is read in order by one task, so a line's number is its place in
    the split plus the lines of the file's earlier splits. Those counts are one
    row per split, which is small enough to broadcast.
    """
    placed = lines.withColumn("row", F.monotonically_increasing_id())
    splits = placed.groupBy("path", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(F.broadcast(starts), ["path", "split"]).select(
        "path", (F.col("row") + F.col("shift") + 1).alias("line_no"), "line", "modified"
    )
