"""Landed files are streamed oldest first, and their lines keep their numbers across splits."""

import os

import pytest

from pyspark.sql import functions as F

from reviewflow.schemas import FILE_LINE
from reviewflow.sinks.landing import land_files
from reviewflow.sources.files import file_lines_stream, number_lines
from tests.rows import ts


@pytest.fixture()
def small_splits(spark):
    sizes = {"spark.sql.files.maxPartitionBytes": "512", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def batches_of(lines, scratch, read):
    """What ``read`` returns for each micro-batch, in order."""
    seen = []
    query = (
        lines.writeStream.foreachBatch(lambda batch, _: seen.append(read(batch)))
        .option("checkpointLocation", os.path.join(scratch, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return seen


def test_lines_keep_their_numbers_across_splits(spark, scratch, small_splits):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up lines; some are empty or hold a carriage return, which ends no line.
    files = {
        "b-oldest.csv": [f"line {i}\rof many" if i % 7 else "" for i in range(500)],
        "c-middle.csv": ["only line"],
        "a-newest.csv": [str(i) for i in range(900)],
    }
    for age, (name, lines) in enumerate(files.items()):
        file = os.path.join(landing, name)
        with open(file, "w", newline="") as out:
            out.write("\n".join(lines) + "\n")
        os.utime(file, (1_000_000 + age, 1_000_000 + age))

    def read(batch):
        splits = batch.select("split").distinct().count()
        rows = number_lines(batch).orderBy("line_no").collect()
        return {os.path.basename(r.path) for r in rows}, [(r.line_no, r.line) for r in rows], splits

    seen = batches_of(file_lines_stream(spark, landing), scratch, read)
    assert [names for names, _, _ in seen] == [{name} for name in files]
    assert [rows for _, rows, _ in seen] == [list(enumerate(lines, 1)) for lines in files.values()]
    assert seen[0][2] > 1 and seen[2][2] > 1


def test_landed_files_stream_in_order_of_modification(spark, scratch):
    days = {"s3://in/z.csv": 1, "s3://in/a b.csv": 2, "s3://in/é=1.csv": 3, "s3://in/0.csv": 4}
    rows = [(path, n, f"line {n}", ts(2014, 1, day)) for path, day in days.items() for n in (1, 2)]
    landed = land_files(spark.createDataFrame(rows[::-1], FILE_LINE), os.path.join(scratch, "landed"))
    stream = spark.readStream.schema(FILE_LINE).option("maxFilesPerTrigger", 1).parquet(landed)
    seen = batches_of(stream, scratch, lambda batch: batch.agg(F.collect_set("path")).first()[0])
    assert seen == [[path] for path in days]
