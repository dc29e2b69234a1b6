"""The relational sink: stage a batch, then update matched ids and insert new ones.

Spark loads the batch into a staging table with its JDBC writer (executors
write in parallel); the database then applies staging to the target in one
transaction, so a failure leaves the target as it was. The rows the
transaction produces are exactly ``reviewflow.operators.merge.relational_merge``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewflow.schemas import CURRENT_COLUMNS

# Column types of target and staging: key, NOT NULL and length limits.
TABLE_DDL = (
    "id VARCHAR(200) NOT NULL PRIMARY KEY, asin VARCHAR(100) NOT NULL, "
    "reviewerID VARCHAR(200) NOT NULL, reviewDateTime TIMESTAMP NOT NULL, overall DOUBLE NOT NULL, "
    "price DOUBLE, description CLOB, imUrl VARCHAR(2000), title VARCHAR(1000)"
)

UPDATE_MATCHED = (
    "UPDATE {target} SET overall = (SELECT s.overall FROM {stage} s WHERE s.id = {target}.id), "
    "reviewDateTime = (SELECT s.reviewDateTime FROM {stage} s WHERE s.id = {target}.id), "
    "price = (SELECT s.price FROM {stage} s WHERE s.id = {target}.id), "
    "description = (SELECT s.description FROM {stage} s WHERE s.id = {target}.id), "
    "imUrl = (SELECT s.imUrl FROM {stage} s WHERE s.id = {target}.id), "
    "title = (SELECT s.title FROM {stage} s WHERE s.id = {target}.id) "
    "WHERE id IN (SELECT id FROM {stage})"
)

INSERT_NEW = (
    "INSERT INTO {target} ({cols}) SELECT {cols} FROM {stage} s "
    "WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.id = s.id)"
)


def _connection(spark: SparkSession, url: str, props: dict[str, str]):
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, jprops)


def _ensure_table(conn, name: str) -> None:
    meta = conn.getMetaData()
    found = meta.getTables(None, None, name.upper(), None)
    exists = found.next()
    found.close()
    if not exists:
        stmt = conn.createStatement()
        stmt.executeUpdate(f"CREATE TABLE {name} ({TABLE_DDL})")
        stmt.close()


def jdbc_append(df: DataFrame, url: str, table: str, props: dict[str, str]) -> None:
    """Append rows to a table from the executors; failures propagate."""
    df.write.mode("append").jdbc(url, table, properties=props)


def stage_batch(batch: DataFrame, url: str, stage: str, props: dict[str, str]) -> None:
    """Empty the staging table, then load the batch into it from the executors."""
    (
        batch.select(*CURRENT_COLUMNS)
        .write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url, stage, properties=props)
    )


def relational_upsert(
    spark: SparkSession,
    batch: DataFrame,
    url: str,
    target: str = "reviews",
    stage: str = "reviews_stage",
    props: dict[str, str] | None = None,
) -> None:
    """Upsert one batch (one row per id) into ``target``; errors propagate.

    Both tables are created when missing. The update and the insert run in one
    transaction.
    """
    props = dict(props or {})
    conn = _connection(spark, url, props)
    try:
        _ensure_table(conn, target)
        _ensure_table(conn, stage)
    finally:
        conn.close()
    stage_batch(batch, url, stage, props)
    conn = _connection(spark, url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        cols = ", ".join(CURRENT_COLUMNS)
        stmt.executeUpdate(UPDATE_MATCHED.format(target=target, stage=stage))
        stmt.executeUpdate(INSERT_NEW.format(target=target, stage=stage, cols=cols))
        conn.commit()
        stmt.close()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def relational_sink(spark: SparkSession, url: str, target: str = "reviews", stage: str = "reviews_stage",
                    props: dict[str, str] | None = None):
    """A ``foreachBatch`` sink that upserts each batch (one row per id) into ``target``."""

    def sink(reviews: DataFrame, batch_id: int) -> None:
        relational_upsert(spark, reviews, url, target=target, stage=stage, props=props)

    return sink
