"""Near-duplicate groups against all pairs compared by brute force."""

import random

from reviewflow.llm import near_dedup
from reviewflow.llm.near_dedup import near_duplicates

SCHEMA = "doc_id bigint, text string, node string, bands int"


def brute(rows, width, percent):
    sets = {}
    for doc, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    parent = {d: d for d in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            inter = len(sets[a] & sets[b])
            if a < b and inter and 100 * inter >= percent * (len(sets[a]) + len(sets[b]) - inter):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {(d, len(s), root(d), root(d) == d) for d, s in sets.items()}


def corpus(seed):
    rng = random.Random(seed)
    words = [f"W{k}" for k in range(300)]
    rows = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 30, 150]))]
        for _ in range(rng.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) * 3 + 1, rng.choice([" ", "\n", "\t "]).join(copy), "x", 1))
    rows += [(1000, None, None, None), (1001, "", "x", 1), (1002, " \n ", "x", 1), (1003, "one two", "x", 1), (1004, "ONE  two", "x", 1), (1005, "two one", "x", 1), (1006, "a b Été", "x", 1)]
    return rows


def test_groups_equal_brute_force(spark):
    rows = corpus(1)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=3, percent=85).drop("text_key").collect()
    assert {tuple(r) for r in got} == brute(rows, 3, 85)
    assert len(got) == len(rows)


def test_crowded_bands_lose_no_link(spark):
    rng = random.Random(9)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for k in range(260):
        copy = list(base)
        for _ in range(rng.randrange(0, 9)):
            copy[rng.randrange(120)] = f"x{rng.randrange(40 if k % 2 else 10**6)}"
        rows.append((k, " ".join(copy), "x", 1))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=3, percent=85).drop("text_key").collect()
    assert {tuple(r) for r in got} == brute(rows, 3, 85)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(5, "a b c d e f", "x", 1), (5, "a b c d e f", "x", 1), (None, "a b c d e f", "x", 1), (2, "A b c d e f", "x", 1), (5, "other", "x", 1)]
    got = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, SCHEMA)).drop("text_key").collect()), key=str)
    assert got == sorted([(5, 2, 2, False), (5, 2, 2, False), (None, 2, None, True), (2, 2, 2, True), (5, 1, 5, True)], key=str)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_large_group_of_copies_costs_about_one_comparison_each(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{k}" for k in range(400)]
    rows = []
    for k in range(1000):
        copy = list(base)
        for _ in range(rng.randrange(0, 6)):
            copy[rng.randrange(400)] = f"x{rng.randrange(10**6)}"
        rows.append((k, " ".join(copy), "x", 1))
    pairs, links = [], near_dedup._links
    monkeypatch.setattr(near_dedup, "_links", lambda found, *rest: pairs.append(found.count()) or links(found, *rest))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=3, percent=85).collect()
    assert {r.component_id for r in got} == {0}
    assert sum(pairs) < 1500
