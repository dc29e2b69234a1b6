"""Jobs over a data folder of named Parquet tables.

Each job is a function ``(spark, base_dir) -> DataFrame``. Where a job's result
can be stated in SQL, a constant ``<JOB>_SQL`` beside it states it for DuckDB
over the same tables registered as views under their names; the tests compare
the two.
"""
