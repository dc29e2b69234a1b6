"""Intermediate tables in the shared folder: they cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewflow.session import new_work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame as Parquet under the shared checkpoint folder and read it back."""
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str = "text") -> Column:
    """Tells rows apart that share a document id but not the text."""
    return F.hash(F.col(text))


def keyed(docs: DataFrame) -> DataFrame:
    """The columns that the jobs need, under names that no further column can clash with."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_key().alias("text_key"), F.col("text").alias("text"))


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one column `row`, beside its id and text_key: no column of it can clash with others."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), text_key().alias("text_key"))


def with_keys(docs: DataFrame, named: DataFrame, how: str) -> DataFrame:
    """Documents whose id and text are (left_semi) or are not (left_anti) among the named (doc_id, text_key)."""
    named = named.select("doc_id", "text_key").distinct()
    return whole_rows(docs).join(named, ["doc_id", "text_key"], how).select("row.*")
