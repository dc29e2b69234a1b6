"""Estimated similarity of fingerprints against exact shingle sets."""

import random

from reviewflow.llm.fingerprints import fingerprint, likeness

SCHEMA = "doc_id bigint, text string, other string, next int"


def jaccard(a, b):
    sets = []
    for text in (a, b):
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1]) if sets[0] | sets[1] else 1.0


def marked(spark, rows):
    marks = spark.createDataFrame(rows, SCHEMA).select("doc_id", "text", "other", fingerprint("text").alias("a"), fingerprint("other").alias("b"))
    return marks.withColumn("near", likeness("a", "b")).collect()


def test_likeness_follows_the_exact_similarity(spark):
    rng = random.Random(3)
    rows = []
    for k in range(150):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([60, 300, 3000]))]
        edited = list(words)
        for _ in range(rng.randrange(0, len(words) // 8)):
            edited[rng.randrange(len(words))] = f"é{rng.randrange(10**6)}"
        rows.append((k, " ".join(words), " ".join(edited).upper(), 1))
    errors = [r.near - jaccard(r.text.lower(), r.other.lower()) for r in marked(spark, rows)]
    assert abs(sum(errors)) / len(errors) < 0.01
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.035


def test_few_words_none_and_nulls(spark):
    long = "word other " * 700_000
    rows = [(1, "one two", "ONE\ttwo", 1), (2, "one", "two", 1), (3, None, " \n", 1), (4, "", "a b", 1), (5, long, long, 1), (5, long, "x", 1)]
    got = marked(spark, rows)
    assert [round(r.near, 1) for r in got] == [1, 0, 1, 0, 1, 0]
    assert {len(r.a) for r in got} == {0, 256}
    assert got[0].a == got[0].b
    assert marked(spark, []) == []
