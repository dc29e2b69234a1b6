"""reviewflow: a Spark-native review-ingest and rating-analytics library.

Ratings arrive as CSV-shaped lines on a topic or in landed files. The library
parses them into typed reviews, sets malformed records aside with a reason,
removes duplicates, enriches each review with catalog metadata and upserts the
result into a current review table (Parquet, a relational database or a search
index). On the current table it answers monthly questions: the best and worst
rated movies of a month and the movies whose average improved most.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so batch jobs and Structured Streaming ``foreachBatch`` sinks run
the same plans.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming", "sinks"]
