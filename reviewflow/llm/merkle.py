"""A Merkle tree over a dataset's rows, and proofs that a presented row belongs to it.

Leaves are grouped (for instance by language) and ordered inside their group. Each group has a tree,
and the groups' roots are the leaves of one more tree above. Proofs are made for many leaves at once:
nodes that the leaves of a partition can compute themselves are never fetched, and what several
proofs share is derived once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewflow.llm.ordering import numbered
from reviewflow.llm.stages import saved

BLOCK_LEVELS = 12  # a task reduces up to 2 ** 12 neighbouring nodes at once
TOP = -1  # the tree above all groups
_NODE = "tree bigint, level int, at bigint, members bigint, digest string"


def row_digest(*values: Column) -> Column:
    """A leaf: the SHA-256 of the values, each as its UTF-8 length, a colon and itself; `-` if null."""
    told = []
    for value in values:
        text = value.cast("string")
        told.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*told).cast("binary"), 256)


def _hashed(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _reduced(levels: int):
    def run(table: pa.Table) -> pa.Table:
        """All nodes above a block of neighbouring nodes, up to the block's or the tree's root."""
        table = table.sort_by("at")
        tree, level, first, members = (table.column(name)[0].as_py() for name in ("tree", "level", "at", "members"))
        row, rows = table.column("digest").to_pylist(), []
        for _ in range(levels):
            if members == 1:
                break
            row = [_hashed(*row[k : k + 2]) for k in range(0, len(row), 2)]
            level, first, members = level + 1, first // 2, (members + 1) // 2
            rows += [(tree, level, first + k, members, digest) for k, digest in enumerate(row)]
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["tree", "level", "at", "members", "digest"])

    return run


def _nodes(leaves: DataFrame, levels: int) -> DataFrame:
    """All nodes of all trees: (tree, level, at, members), where `members` is the width of the level."""
    found = base = leaves.select("tree", F.lit(0).alias("level"), "at", "members", "digest")
    while not base.filter("members > 1").isEmpty():
        above = base.filter("members > 1").groupBy("tree", F.shiftright("at", levels).alias("block")).applyInArrow(_reduced(levels), _NODE)
        above = saved(above, "tree-nodes")
        top = base.agg(F.max("level")).first()[0] + levels
        found, base = found.unionByName(above), above.filter(F.col("level") == top)
    return found


def missing(known: np.ndarray, members: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level, the nodes that a set of leaves lacks to compute the root of a tree of `members` leaves."""
    level = 0
    while members > 1:
        other = known ^ 1
        yield level, np.setdiff1d(other[other < members], known)
        known, members, level = np.unique(known >> 1), (members + 1) // 2, level + 1


def _wanted(table: pa.Table) -> pa.Table:
    chunk, tree = table.column("chunk")[0].as_py(), table.column("tree").to_numpy()
    at, members = table.column("at").to_numpy(), table.column("members").to_numpy()
    rows = []
    for one in np.unique(tree):
        of = tree == one
        rows += [(chunk, one, level, node) for level, nodes in missing(np.unique(at[of]), int(members[of][0])) for node in nodes]
    columns = list(zip(*rows)) or [()] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int32(), pa.int64()])], ["chunk", "tree", "level", "at"])


def _climb(nodes: dict, tree: int, known: list[int], members: int) -> str:
    """Derive every node above the known leaves, once each; returns the root."""
    level = 0
    while members > 1:
        known = sorted({k // 2 for k in known})
        for k in known:
            pair = [nodes[tree, level, 2 * k]] + ([nodes[tree, level, 2 * k + 1]] if 2 * k + 1 < members else [])
            nodes[tree, level + 1, k] = _hashed(*pair)
        level, members = level + 1, (members + 1) // 2
    return nodes[tree, level, 0]


def _path(nodes: dict, tree: int, at: int, members: int) -> list[tuple[bool, str]]:
    """The siblings from a leaf to the root, each with whether it stands on the left; '' where there is none."""
    level, path = 0, []
    while members > 1:
        path.append((at % 2 == 1, nodes[tree, level, at ^ 1] if at ^ 1 < members else ""))
        at, members, level = at // 2, (members + 1) // 2, level + 1
    return path


def _proved(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    nodes, places = {}, {}
    for tree, level, at, members, digest in zip(*(fetched.column(c).to_pylist() for c in ("tree", "level", "at", "members", "digest"))):
        if level is None:
            places[tree] = (at, members)
        else:
            nodes[tree, level, at] = digest
    trees, ats, widths, own, shown = (leaves.column(c).to_pylist() for c in ("tree", "at", "members", "leaf", "presented"))
    known, subroots = {}, {}
    for tree, at, members, leaf in zip(trees, ats, widths, own):
        nodes[tree, 0, at] = leaf
        known.setdefault((tree, members), []).append(at)
    for (tree, members), at in known.items():
        subroots[tree] = nodes[TOP, 0, places[tree][0]] = _climb(nodes, tree, at, members)
    root = _climb(nodes, TOP, [places[tree][0] for tree in subroots], next(iter(places.values()))[1])
    above = {tree: _path(nodes, TOP, *places[tree]) for tree in subroots}
    proofs, folded = [], []
    for tree, at, members, leaf, digest in zip(trees, ats, widths, own, shown):
        path = _path(nodes, tree, at, members) + above[tree]
        proofs.append("".join(sibling for _, sibling in path))
        if digest == leaf:
            folded.append(root)
            continue
        for on_left, sibling in path:
            digest = _hashed(sibling, digest) if on_left else _hashed(digest, sibling)
        folded.append(digest)
    return pa.table(
        {"doc_id": leaves.column("doc_id"), "leaf": leaves.column("leaf"), "subroot": [subroots[t] for t in trees], "root": pa.array([root] * len(own)),
         "proof": proofs, "folded_root": folded, "verified": [f == root for f in folded]}
    )


def audited(rows: DataFrame, group: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the tree over all rows, prove each one's membership and check what was presented for it.

    Takes (doc_id, leaf, presented) and the group column; leaf and presented are digests by
    `row_digest`, never null. Returns (doc_id, leaf, subroot, root, proof, folded_root, verified), one
    row per input row. `proof` joins the siblings on the way to the root. `folded_root` is what they give
    together with the presented digest; `verified` says whether that is the root.

    A node is the digest of its two children's digests, or of one if a level has an odd number. Leaves
    stand in order of doc_id, then digest; groups in order of their value, null first. A null doc_id
    comes first. An empty table gives no rows.

    Each partition of up to 2 ** `levels` neighbouring leaves works out which nodes it lacks, fetches
    those in one join (at most two a level for each group that it touches), derives the rest and expands its
    leaves' proofs.
    """
    placed = numbered(rows.select("doc_id", "leaf", "presented", F.col(group).alias("kind")), "kind", "doc_id", "leaf")
    leaves = saved(
        placed.select("doc_id", "leaf", "presented", (F.col("row") - F.col("number")).alias("tree"), F.col("number").alias("at"), "members", F.shiftright("row", levels).alias("chunk")),
        "leaves",
    )
    nodes = _nodes(leaves.withColumn("digest", F.col("leaf")), levels)
    subroots = numbered(nodes.filter("members = 1").select("tree", "digest"), F.lit(0), "tree")
    tops = saved(subroots.select(F.col("tree").alias("below"), F.lit(TOP).cast("bigint").alias("tree"), F.col("number").alias("at"), "members", "digest"), "group-roots")
    places = leaves.select("chunk", F.col("tree").alias("below")).distinct().join(tops, "below")
    wanted = leaves.select("chunk", "tree", "at", "members").unionByName(places.select("chunk", "tree", "at", "members")).groupBy("chunk").applyInArrow(_wanted, "chunk bigint, tree bigint, level int, at bigint")
    every = nodes.unionByName(_nodes(tops, levels))
    fetched = wanted.join(every, ["tree", "level", "at"]).select("chunk", "tree", "level", "at", "members", "digest")
    known = places.select("chunk", F.col("below").alias("tree"), F.lit(None).cast("int").alias("level"), "at", "members", "digest")
    fetched = saved(fetched.unionByName(known), "fetched-nodes")
    return leaves.groupBy("chunk").cogroup(fetched.groupBy("chunk")).applyInArrow(
        _proved, "doc_id bigint, leaf string, subroot string, root string, proof string, folded_root string, verified boolean"
    )
