"""Backfill of landed rating files into a month-partitioned review table.

Files are streamed oldest first, a bounded number per micro-batch. Each batch
judges its lines by the rating-line rules, quarantines the malformed ones with
path, line number and reason, and writes one review per id (latest review time
first, catalog attributes attached) into the Parquet table. Because the table
merges by review time, file order, batch sizes and repeated lines do not
change the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.operators.catalog import attach_catalog
from reviewflow.operators.dedup import latest_review
from reviewflow.operators.parse import judge_records
from reviewflow.sinks.current_table import CurrentTable
from reviewflow.sources.files import file_lines_stream, number_lines, strip_bom


class FileBackfill:
    """The ``foreachBatch`` body of the backfill stream over ``path, line_no, line`` rows."""

    def __init__(self, spark: SparkSession, work_path: str, table: CurrentTable, catalog_one: DataFrame):
        self.spark = spark
        self.work_path = work_path.rstrip("/")
        self.table = table
        self.catalog = catalog_one

    @property
    def quarantine_path(self) -> str:
        return f"{self.work_path}/quarantine"

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        prepared = lines.withColumn("text", strip_bom(F.col("line")))
        judged = judge_records(prepared, value_col="text", keep=["path", "line_no", "line"]).persist()
        try:
            if judged.isEmpty():
                return
            attempt = f"batch_id={int(batch_id)}/attempt={uuid.uuid4().hex}"
            rejects = judged.filter(F.col("reason").isNotNull()).select(
                "path", "line_no", "line", "reason", F.lit(batch_id).cast("bigint").alias("batch_id")
            )
            rejects.write.parquet(
                f"{self.quarantine_path}/{attempt}"
            )
            valid = judged.filter(F.col("reason").isNull()).select(
                "reviewerID", "asin", "overall", "unixReviewTime"
            )
            self.table.write_changes(attach_catalog(latest_review(valid), self.catalog), batch_id)
        finally:
            judged.unpersist()

    def read_quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.quarantine_path}/*/*").dropDuplicates(["path", "line_no"])


def start_file_backfill(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    catalog_one: DataFrame,
    checkpoint: str,
    files_per_batch: int = 8,
    trigger: dict | None = None,
):
    """Stream landed rating text files (oldest first, ``files_per_batch`` at a time) into a table.

    Returns the running query; ``FileBackfill.read_quarantine`` and
    ``CurrentTable.read_with_month`` read what it wrote.
    """
    table = CurrentTable(spark, table_path)
    try:
        table.create()
    except Exception as exc:
        if "already exists" not in str(exc).lower() and "PATH_ALREADY_EXISTS" not in str(exc):
            raise
    backfill = FileBackfill(spark, table_path, table, catalog_one.persist())
    lines = file_lines_stream(spark, landing_dir, max_files_per_trigger=files_per_batch)
    return (
        lines.writeStream.foreachBatch(lambda batch, batch_id: backfill(number_lines(batch), batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "60 seconds"}))
        .start()
    )
