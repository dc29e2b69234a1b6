"""The search-index sink: upsert documents by id into an existing index.

The index mapping is closed, so documents carry only the mapped fields. The
index is never created by the job. Field-level merge semantics (a field absent
from the new document keeps its stored value) are those of
``reviewflow.operators.merge.document_merge``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewflow.schemas import CURRENT_COLUMNS

INDEX_FORMAT = "org.elasticsearch.spark.sql"


def index_options(nodes: str, port: int, resource: str) -> dict[str, str]:
    return {
        "es.nodes": nodes,
        "es.port": str(port),
        "es.resource": resource,
        "es.mapping.id": "id",
        "es.write.operation": "upsert",
        "es.index.auto.create": "no",
        "es.nodes.wan.only": "true",
    }


def index_documents(rows: DataFrame) -> DataFrame:
    """The mapped fields of each review, keyed by id."""
    return rows.select(*CURRENT_COLUMNS)


def index_upsert(rows: DataFrame, nodes: str, port: int, resource: str) -> None:
    """Write documents to the index with the connector's upsert operation."""
    index_documents(rows).write.format(INDEX_FORMAT).options(**index_options(nodes, port, resource)).mode(
        "append"
    ).save()


def index_sink(nodes: str, port: int, resource: str):
    """A ``foreachBatch`` sink that upserts each batch's documents by id."""

    def sink(reviews: DataFrame, batch_id: int) -> None:
        index_upsert(reviews, nodes, port, resource)

    return sink
