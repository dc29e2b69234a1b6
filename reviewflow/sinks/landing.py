"""Land rating-file lines as one Parquet folder per landed file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def land_files(lines: DataFrame, path: str) -> str:
    """Write ``path, line_no, line, modified`` rows partitioned by their file path.

    Each landed file becomes one folder, so a file stream with
    ``maxFilesPerTrigger`` takes a bounded number of files per micro-batch.
    The rebalance hint lets adaptive execution split a very large landed file
    over several tasks (several Parquet files in its folder) instead of
    writing it from one task.

    File streams take the oldest files first, so every written file gets the
    time at which its landed file was modified. An object store keeps its own
    times; there the files come in the order in which they were written.
    """
    (
        lines.select("path", "line_no", "line", "modified")
        .hint("rebalance", "path")
        .sortWithinPartitions("path", "line_no")
        .write.partitionBy("path")
        .mode("errorifexists")
        .parquet(path)
    )
    _keep_times(lines.sparkSession, path)
    return path


def _keep_times(spark: SparkSession, path: str) -> None:
    """Set the modification time of each written file, one call per file as in listing the folder."""
    written = (
        spark.read.parquet(path)
        .groupBy(F.col("_metadata.file_path").alias("file"))
        .agg(F.max(F.unix_millis("modified")).alias("modified"))
    )
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for row in written.toLocalIterator():
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row.file))
        file.getFileSystem(conf).setTimes(file, row.modified, -1)
