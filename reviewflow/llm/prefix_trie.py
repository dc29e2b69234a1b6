"""A trie of conversations that start alike, with subtree totals from an Euler tour.

Conversations that begin with the same turns share the path from the root. The tour walks around the
tree and meets every node twice, by an arc that enters it and one that leaves it. Once the tour is
ranked, any total over a subtree is the difference of two running totals: no recursion, no rounds by
depth, and a node with a million children is as cheap as a chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.llm.list_ranking import BLOCK, totals_before
from reviewflow.llm.ordering import numbered
from reviewflow.llm.stages import saved

TURN_BLOCK = 4096  # turns of one conversation that a task orders at once


def _prefixes(turns: DataFrame, cost: Column) -> DataFrame:
    """Each turn's depth, and hashes of all turns of its conversation up to it and up to the one before."""
    said = [F.coalesce(F.col(name), F.lit("")) for name in ("role", "text")]
    marked = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.xxhash64(*said).alias("mark"), F.xxhash64(F.lit(1), *said).alias("mark2"), F.coalesce(cost, F.lit(0)).cast("bigint").alias("cost"),
    )
    placed = numbered(marked, "conv_id", "turn", "mark", "mark2").select(
        "conv_id", (F.col("number") + 1).alias("depth"), F.floor(F.col("number") / TURN_BLOCK).alias("block"), "cost",
        F.xxhash64("number", "mark", "mark2").alias("a"), F.xxhash64(F.lit(2), "number", "mark2", "mark").alias("b"),
    )
    blocks = placed.groupBy("conv_id", "block").agg(F.expr("bit_xor(a)").alias("a"), F.expr("bit_xor(b)").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("conv_id", "block", F.expr("bit_xor(a)").over(earlier).alias("carried_a"), F.expr("bit_xor(b)").over(earlier).alias("carried_b")).filter("block > 0")
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    whole = placed.withColumns({"to_a": F.expr("bit_xor(a)").over(inside), "to_b": F.expr("bit_xor(b)").over(inside)}).join(carried, ["conv_id", "block"], "left")
    up_to = {k: F.col(f"to_{k}").bitwiseXOR(F.coalesce(f"carried_{k}", F.lit(0))) for k in "ab"}
    return whole.select(
        "conv_id", "depth", "cost",
        F.struct("depth", up_to["a"].alias("a"), up_to["b"].alias("b")).alias("node"),
        F.struct((F.col("depth") - 1).alias("depth"), up_to["a"].bitwiseXOR(F.col("a")).alias("a"), up_to["b"].bitwiseXOR(F.col("b")).alias("b")).alias("above"),
    )


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the tour with their successors. Node k is entered by arc 2k and left by arc 2k + 1.

    Siblings have neighbouring numbers, so leaving one leads to entering the next, except for the last
    one, which leads back to leaving the parent.
    """
    enter = nodes.select((F.col("row") * 2).alias("id"), F.coalesce(F.col("first_child") * 2, F.col("row") * 2 + 1).alias("next"), F.when(F.col("n_children") == 0, 1).otherwise(0).cast("bigint").alias("leaves"), "saved")
    lasts = nodes.filter("n_children > 0").select(F.col("last_child").alias("row"), (F.col("row") * 2 + 1).alias("up"))
    following = F.when(F.col("depth") > 0, F.coalesce("up", F.col("row") * 2 + 2))
    leave = nodes.select("row", "depth").join(lasts, "row", "left").select((F.col("row") * 2 + 1).alias("id"), following.alias("next"), F.lit(0).cast("bigint").alias("leaves"), F.lit(0).cast("bigint").alias("saved"))
    return enter.unionByName(leave)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, cost: Column | None = None, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """Build the trie of all conversations; returns its nodes and where each conversation ends.

    Takes turns (conv_id, turn, role, text) and, if some conversations have no turns, the ids of all
    (conv_id). `cost` is what a turn costs to process, by default the UTF-8 bytes of its text.

    Nodes are (node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved). A node stands
    for the first `depth` turns of conv_id, the smallest of the n_convs conversations that start with
    them. The root has depth 0 and no parent. n_leaves counts the nodes without children in the subtree,
    and `saved` is the cost that sharing the subtree's turns saves: each turn is needed once instead of
    once per conversation. Ends are (conv_id, node), one row per conversation.

    Turns are ordered by number, null first; turns with the same number by a hash. A null role or text
    counts as empty. Turns without a conv_id are left out. Without conversations there are no nodes.
    """
    prefixes = saved(_prefixes(turns, F.octet_length("text") if cost is None else cost), "prefixes")
    everyone = (turns if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))).filter("conv_id IS NOT NULL")
    root = F.struct(F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    starts = everyone.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct().select("conv_id", F.lit(0).cast("bigint").alias("cost"), root.alias("node"), F.lit(None).cast("struct<depth:bigint,a:bigint,b:bigint>").alias("above"))
    members = prefixes.select("conv_id", "cost", "node", "above").unionByName(starts)
    nodes = members.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("cost").alias("cost"), F.min("above").alias("above"))
    placed = saved(numbered(nodes, "above", "conv_id").select("row", "part", "node", "above", "conv_id", "n_convs", "cost"), "nodes")
    children = placed.filter("above IS NOT NULL").groupBy(F.col("above").alias("node")).agg(F.min("row").alias("first_child"), F.max("row").alias("last_child"), F.count("*").alias("n_children"))
    linked = saved(
        placed.join(children, "node", "left").select(
            "row", "part", "node", "above", "conv_id", F.col("node.depth").alias("depth"), "n_convs", "first_child", "last_child",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), ((F.col("n_convs") - 1) * F.col("cost")).alias("saved"),
        ),
        "linked-nodes",
    )
    arcs = totals_before(_tour(linked), ["leaves", "saved"], block)
    within = lambda name: (F.max(name) - F.min(name)).alias(name)
    subtrees = arcs.groupBy(F.shiftright("id", 1).alias("row")).agg(within("leaves").alias("n_leaves"), within("saved"))
    # Each range of nodes looks a parent up once, however many of its children are there.
    parents = linked.select("part", F.col("above").alias("node")).distinct().join(linked.select("node", F.col("conv_id").alias("parent_conv_id")), "node").withColumnRenamed("node", "above")
    found = linked.drop("saved").join(subtrees, "row").join(parents, ["part", "above"], "left")
    name = F.concat_ws(":", "node.depth", F.hex("node.a"), F.hex("node.b")).alias("node")
    ends = members.groupBy("conv_id").agg(F.max("node").alias("node"))
    return found.select(name, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"), ends.select("conv_id", name)
