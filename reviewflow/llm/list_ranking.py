"""Running totals along a linked list whose elements are spread over the cluster."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.llm.stages import saved

BLOCK = 50_000


def _walk(names: list[str]):
    def run(table: pa.Table) -> pa.Table:
        ids, nexts = table.column("id").to_pylist(), table.column("next").to_pylist()
        weights = [table.column(name).to_pylist() for name in names]
        place = {node: k for k, node in enumerate(ids)}
        heads = set(ids) - set(nexts)
        order, before = [], [[] for _ in names]
        for node in heads:
            totals = [0] * len(names)
            while node is not None:
                k = place[node]
                order.append(node)
                for column, total in zip(before, totals):
                    column.append(total)
                totals = [total + weight[k] for total, weight in zip(totals, weights)]
                node = nexts[k]
        return pa.table({"id": pa.array(order, pa.int64()), **{name: pa.array(column, pa.int64()) for name, column in zip(names, before)}})

    return run


def totals_before(elements: DataFrame, weights: list[str], block: int = BLOCK) -> DataFrame:
    """For each element, the sum of every weight over the elements ahead of it in its list.

    Takes (id, next, weights), where `next` is null at the end of a list; returns (id, weights).

    Each round flips a coin per element. One with heads whose successor has tails takes it over: it
    adds the successor's weights to its own and points to what follows. No element is in two such
    pairs, so about a quarter of the list goes in each round, and all rounds together cost about four
    times the first. When `block` elements are left, one task walks them; the others then get their totals
    from the element that took them over, latest round first.
    """
    rows = saved(elements.select("id", "next", *weights), "list")
    rounds = []
    while rows.count() > block:
        coin = F.pmod(F.xxhash64("id", F.lit(len(rounds))), F.lit(2)) == 0
        taken = rows.filter(~coin).select(F.col("id").alias("taken"), F.col("next").alias("after"), *(F.col(w).alias(f"taken_{w}") for w in weights))
        step = saved(rows.filter(coin).join(taken, F.col("next") == F.col("taken"), "full"), "list-round")
        rounds.append(step.filter("id IS NOT NULL AND taken IS NOT NULL").select(F.col("taken"), "id", *weights))
        follows = F.when(F.col("taken").isNull(), F.col("next")).otherwise(F.col("after"))
        total = lambda w: F.coalesce(w, F.lit(0)) + F.coalesce(f"taken_{w}", F.lit(0))
        rows = step.select(F.coalesce("id", "taken").alias("id"), follows.alias("next"), *(total(w).alias(w) for w in weights))
    schema = ", ".join(f"{name} bigint" for name in ["id", *weights])
    found = rows.groupBy().applyInArrow(_walk(weights), schema)
    for taken in reversed(rounds):
        found = saved(found, "list-totals")
        ahead = found.select("id", *(F.col(w).alias(f"ahead_{w}") for w in weights))
        found = found.unionByName(taken.join(ahead, "id").select(F.col("taken").alias("id"), *((F.col(w) + F.col(f"ahead_{w}")).alias(w) for w in weights)))
    return found
