"""Roots and proofs against a tree built level by level in plain Python."""

import hashlib

import pytest

from pyspark.sql import functions as F

from reviewflow.llm.merkle import audited, row_digest

SCHEMA = "doc_id bigint, lang string, text string, part int, `group` int"


def H(*digests):
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def leaf(*values):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(row):
    """The root of a list of digests, and each one's siblings as (on the left, digest)."""
    paths, at = [[] for _ in row], list(range(len(row)))
    while len(row) > 1:
        for k, place in enumerate(at):
            other = place ^ 1
            paths[k].append((place % 2, row[other] if other < len(row) else ""))
            at[k] = place // 2
        row = [H(*row[k : k + 2]) for k in range(0, len(row), 2)]
    return row[0], paths


def brute(rows, shown):
    langs = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(((r[0], leaf(*r[:3])) for r in rows if r[1] == lang), key=lambda x: (x[0] is not None, x)) for lang in langs]
    trees = [climb([d for _, d in g]) for g in groups]
    root, above = climb([t[0] for t in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, above):
        for (doc, digest), path in zip(group, paths):
            folded = shown(doc, digest)
            for left, other in path + top:
                folded = H(other, folded) if left else H(folded, other)
            out.append((doc, digest, subroot, root, "".join(d for _, d in path + top), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [12, 2])
def test_proofs_equal_brute_force(spark, levels):
    langs = ["en"] * 60 + ["de"] * 5 + [None] * 3 + ["é", "", "zz", "zz"]
    rows = [(k * 3 % 71, lang, None if k % 9 == 0 else "text é" * k, 1, 2) for k, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    shown = docs.withColumn("presented", F.when(F.col("doc_id") % 5 == 0, F.sha2(F.lit("other").cast("binary"), 256)).otherwise(F.col("leaf")))
    got = sorted((tuple(r) for r in audited(shown, "lang", levels).collect()), key=str)
    assert got == brute(rows, lambda doc, digest: H("other") if doc % 5 == 0 else digest)
    assert {r[0] for r in got if not r[6]} == {r[0] for r in rows if r[0] % 5 == 0}


def test_lone_repeated_and_missing_rows(spark):
    for rows in ([(4, "en", "x", 1, 1)], [(4, "en", "x", 1, 1)] * 3 + [(None, None, None, None, None)], []):
        docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
        got = sorted((tuple(r) for r in audited(docs.withColumn("presented", F.col("leaf")), "lang").collect()), key=str)
        assert got == (brute(rows, lambda doc, digest: digest) if rows else [])
