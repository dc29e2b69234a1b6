"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.llm.stages import saved


def _lowest(edges: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours."""
    ends = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of every node under its lowest neighbour.

    Edges run from the larger node `a` to the smaller node `b`.
    """
    if larger:
        low = _lowest(edges)
        moved = edges.join(low.withColumnRenamed("a", "b"), "b").select("a", F.col("low").alias("b"))
    else:
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        both = edges.join(low, "a")
        moved = both.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
    return moved.filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node in `edges(a, b)`: rows (node, component), named by its smallest node.

    Alternates two local rewrites until every component is a star around its smallest node. A node
    never gathers its neighbours: it only learns their minimum, which Spark combines before the
    shuffle. Self-loops and repeated edges don't matter; no edges give no rows.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    edges = saved(edges, "components")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("bigint")), F.sum(F.hash("b", "a").cast("bigint"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = saved(_star(_star(edges, larger=True), larger=False), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
