"""The corpus pipeline: what each stage drops or changes, on documents made up for the test."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewflow.llm.bpe import ByteBpe

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def made(spark, scratch):
    rng = random.Random(6)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(n))
    item, passage, base = fresh(30), fresh(40), fresh(200)
    texts = {1: fresh(80), 2: base, 3: base + " more", 4: fresh(60) + " " + item + " " + fresh(60), 5: fresh(90) + " " + passage, 6: fresh(90) + " " + passage, 7: "too short", 8: None, 9: "* " * 90}
    rows = [(k, t, None if k == 1 else "en", "s", t and len(t)) for k, t in texts.items()] + [(None, fresh(70), "en", "s", None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, texts, passage


def test_stages(spark, made, tokenizer_dir):
    folder, texts, passage = made
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.collect()})
    assert left == [{None, 1, 2, 3, 4, 5, 6}, {None, 1, 2, 4, 5, 6}, {None, 1, 2, 4, 5, 6}, {None, 1, 2, 5, 6}]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert kept[5] == texts[5] and passage not in kept[6] and texts[6].startswith(kept[6])
    bpe = ByteBpe(open(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"), "rb").read())
    ids = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, folder).collect()}
    assert {d: bpe.decode(np.array(i).tolist()).decode() for d, i in ids.items()} == kept


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(3, text), (3, text), (3, text + " more"), (4, text), (3, "another text of the same id"), (8, "a text that comes only once"), (None, text), (None, text)]
    docs = spark.createDataFrame([(d, t, "en", "s", len(t)) for d, t in rows], SCHEMA)
    left = corpus_pipeline.near_dedup(spark, docs, "")
    assert left.columns == docs.columns
    got = [(r.doc_id, r.text) for r in left.collect()]
    assert sorted(d for d, _ in got if d is not None) == [3, 3, 8] and len(got) == 5
    assert (3, "another text of the same id") in got


CLASHING = ["text_key", "_id", "_key", "col1", "shard", "row", "found", "failed", "spans", "n_words", "component"]


def test_stages_keep_extra_columns_with_any_name(spark, made, tokenizer_dir):
    folder, texts, _ = made
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("*", *(F.lit(name).alias(name) for name in CLASHING))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        assert all(r[name] == name for r in docs.collect() for name in CLASHING)
    assert {r.doc_id for r in docs.collect()} == {None, 1, 2, 5, 6}
    assert corpus_pipeline.token_ids(spark, docs, folder).count() == 5


def test_stages_take_an_empty_table(spark, made, tokenizer_dir):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, made[0])
        assert docs.count() == 0


def test_one_word_items_drop_no_documents(spark, scratch):
    item = "one two three four five"
    spark.createDataFrame([(1, "the"), (2, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "the cat", "en", "s", 7), (2, f"the {item} six", "en", "s", 31)], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.decontamination(spark, docs, scratch).collect()] == [1]
