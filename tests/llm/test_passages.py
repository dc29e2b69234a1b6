"""Repeated passages against a brute-force search over all windows."""

import random

from reviewflow.llm.passages import COVER, PERIOD, without_repeated_passages

SCHEMA = "doc_id bigint, text string, places int"


def brute(rows, length):
    first = {}
    words = {doc: (text or "").encode().split() for doc, text, _ in rows}
    for doc, w in words.items():
        for k in range(len(w) - length + 1):
            key = tuple(w[k : k + length])
            first[key] = min(doc, first.get(key, doc))
    out = set()
    for doc, w in words.items():
        gone = set()
        for k in range(len(w) - length + 1):
            if first[tuple(w[k : k + length])] < doc:
                gone.update(range(k, k + length))
        out.add((doc, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return out


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equals_brute_force(spark):
    rng = random.Random(3)
    fresh = lambda n: [f"é{rng.randrange(10**6)}" for _ in range(n)]
    shared = [fresh(n) for n in (49, 50, 51, 75, 200)]
    rows = []
    for k in range(60):
        words = fresh(rng.randrange(0, 40))
        for _ in range(rng.randrange(0, 4)):
            passage = rng.choice(shared)
            low = rng.randrange(0, 3)
            words += passage[low:] + fresh(rng.randrange(0, 20))
        rows.append((rng.randrange(10**6), " ".join(words), 1))
    rows += [(-5, None, None), (-4, "", 1), (-3, "same " * 120, 1), (-2, "same " * 60 + "\nend", 1), (-1, " ".join(fresh(3)), 1)]
    got = without_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {tuple(r) for r in got} == brute(rows, 50)
    assert len(got) == len(rows)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(60)))
    rows = [(4, text, 1), (4, text, 1), (None, text, 1), (9, text, 1), (4, "short", 1)]
    got = sorted(((r.doc_id, r.n_words, r.n_removed) for r in without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == sorted([(4, 60, 0), (4, 60, 0), (None, 60, 0), (9, 60, 60), (4, 1, 0)], key=str)
    assert without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
