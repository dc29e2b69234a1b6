"""The prefix trie and its subtree totals against a trie built in plain Python."""

import collections
import hashlib
import random

import pytest

from reviewflow.llm import prefix_trie as trie
from reviewflow.llm.digests import joined_digests
from reviewflow.llm.list_ranking import totals_before

SCHEMA = "conv_id bigint, turn int, role string, text string, `group` string, row int"


def brute(rows, ids=()):
    convs = {c: [] for c in ids}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, children, leaves, saved = collections.defaultdict(list), collections.Counter(), collections.Counter(), collections.Counter()
    for c, turns in convs.items():
        path = tuple(t[2:] for t in sorted(turns))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children.update(path[:-1] for path in members if path)
    for path, convs in members.items():
        for d in range(len(path) + 1):
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
            leaves[path[:d]] += not children[path]
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p]) for p, m in members.items()}


def chats(n):
    """Made-up chat turns: most conversations open alike, a third of them are one conversation."""
    rng = random.Random(n)
    rows = []
    for c in range(n):
        path = ["same"] * 6 if c % 3 == 0 else ["hello"] + [rng.choice("abé") for _ in range(rng.randrange(12))]
        rows += [(c * 7, k, "user" if k % 2 else None, text, "x", 1) for k, text in enumerate(path)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("turn_block, block", [(4096, 50_000), (3, 40)])
def test_nodes_equal_brute_force(spark, monkeypatch, turn_block, block):
    monkeypatch.setattr(trie, "TURN_BLOCK", turn_block)
    rows = chats(150)
    nodes, ends = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), block=block)
    got = nodes.drop("node").collect()
    assert {tuple(r) for r in got} == brute(rows)
    assert len(got) == len(brute(rows))
    assert ends.join(nodes.select("node"), "node").count() == 150


def test_null_turns_and_conversations_without_turns(spark):
    # Made-up chat turns with nulls, repeated turn numbers and a repeated row.
    rows = [(1, None, None, None, "x", 1), (1, 0, "user", "b", "x", 1), (2, None, "", "", "x", 1), (2, 0, "user", "b", "x", 1), (2, 1, "user", "c", "x", 1), (2, 1, "user", "c", "x", 1), (None, 0, "user", "z", "x", 1)]
    ids = spark.createDataFrame([(1,), (9,), (None,)], "conv_id bigint")
    nodes, ends = trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert {tuple(r) for r in nodes.drop("node").collect()} == brute(rows, [9])
    assert {r.conv_id for r in ends.collect()} == {1, 2, 9}


def test_empty_table_has_no_nodes(spark):
    nodes, ends = trie.prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0


def test_running_totals_of_several_lists(spark):
    order = list(range(500))
    random.Random(4).shuffle(order)
    ends = {order[99], order[499]}
    following = {a: None if a in ends else b for a, b in zip(order, [*order[1:], None])}
    got = totals_before(spark.createDataFrame([(a, b, a) for a, b in following.items()], "id bigint, next bigint, w bigint"), ["w"], block=30)
    want, total = {}, 0
    for node in order:
        want[node] = total
        total = 0 if node in ends else total + node
    assert {r.id: r.w for r in got.collect()} == want


def test_digests_of_long_lists(spark):
    values = {"long": list(range(-3, 30_000)), "short": [5], "twice": [10, 9, 9]}
    rows = [(k, v) for k, vs in values.items() for v in vs]
    got = joined_digests(spark.createDataFrame(rows, "key string, value bigint").repartition(7)).collect()
    assert {r.key: r.digest for r in got} == {k: hashlib.sha256(",".join(map(str, sorted(v))).encode()).hexdigest() for k, v in values.items()}
    assert len(got) == 3
