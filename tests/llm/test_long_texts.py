"""Texts of more than a megabyte, which fill a slice of their own, beside short ones."""

from reviewflow.llm.decontamination import contained_items
from reviewflow.llm.near_dedup import near_duplicates
from reviewflow.llm.passages import without_repeated_passages
from reviewflow.llm.quality import ledger
from reviewflow.llm.sharding import shard_rows

WORDS = [f"word{k}" for k in range(150_000)]
ITEM = "one two three four five six"


def test_long_texts_give_the_same_results_as_short_ones(spark):
    long = " ".join(WORDS)
    assert len(long) > 1 << 20
    rows = [(1, long), (2, long + " more"), (3, " ".join(WORDS[-60:]) + " end"), (4, f"{long} {ITEM}"), (5, "short"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)
    assert {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()} == {(1, 1), (2, 1), (3, 3), (4, 1), (5, 5), (6, 6)}
    removed = {r.doc_id: r.n_removed for r in without_repeated_passages(docs).collect()}
    assert removed == {1: 0, 2: 150_000, 3: 60, 4: 150_000, 5: 0, 6: 0}
    assert {r.doc_id: r.n_words for r in ledger(docs).collect()} == {1: 150_000, 2: 150_001, 3: 61, 4: 150_006, 5: 1, 6: 0}
    assert {r.doc_id: r.size for r in shard_rows(docs, 3).collect()} == {d: len(t or "") + 8 for d, t in rows}
    items = spark.createDataFrame([(9, ITEM)], "item_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in contained_items(docs, items).collect()] == [(4, 9)]
