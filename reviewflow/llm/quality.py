"""Quality rules kept in a ledger: measured once per document, judged by versioned policies.

The ledger holds each document's measurements and one bit per rule that it fails. A policy is a mask
of rules, so changing it, or asking what one rule costs, reads the ledger and never the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewflow.llm.stages import keyed
from reviewflow.llm.texts import Texts, Windows, Words, by_group, slices
from reviewflow.tables import read_table

# Rule name -> when a document fails it, over the measurements; the bit is the rule's position.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "upper_case": "2 * n_upper > word_chars",
}
BASE = ("few_words", "repeated_words")
# Policies by version: the rules that reject a document.
POLICIES = {1: BASE, 2: tuple(RULES)}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper"]
_SYMBOLS = b"#*$%&|<>"


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def _in_doc(mark: np.ndarray, texts: Texts) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(mark)])
    return sums[texts.offset[1:]] - sums[texts.offset[:-1]]


def _again(doc: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row: whether its code comes more than once in its document, and whether it came before."""
    order = by_group(doc, code)
    same = np.zeros(len(doc) + 1, dtype=bool)
    same[1:-1] = (doc[order][1:] == doc[order][:-1]) & (code[order][1:] == code[order][:-1])
    twice, later = np.empty(len(doc), dtype=bool), np.empty(len(doc), dtype=bool)
    twice[order], later[order] = same[1:] | same[:-1], same[:-1]
    return twice, later


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """All measurements of a slice of texts."""
    words = Words(texts)
    data = texts.data
    symbol = np.zeros(256, dtype=bool)
    symbol[list(_SYMBOLS)] = True
    space = np.zeros(256, dtype=bool)
    space[[9, 10, 11, 12, 13, 32]] = True

    start = np.flatnonzero(np.arange(len(words)) + 3 <= words.first[1:][words.doc])
    twice, _ = _again(words.doc[start], Windows(words.code).at(start, 3))
    repeated = np.zeros(len(words) + 2, dtype=bool)
    for shift in range(3):
        repeated[start[twice] + shift] = True

    breaks = data == 10
    edges = np.unique(np.concatenate([texts.offset, np.flatnonzero(breaks) + 1]))
    low = edges[:-1]
    high = edges[1:] - breaks[edges[1:] - 1] if len(low) else low
    holds = np.searchsorted(words.start, high) > np.searchsorted(words.start, low)
    low, high = low[holds], high[holds]
    line_doc = np.searchsorted(texts.offset, low, side="right") - 1
    _, later = _again(line_doc, texts.windows().at(low, high - low))
    count = lambda doc, of=None: np.bincount(doc if of is None else doc[of], minlength=len(texts))
    return {
        "n_words": words.counts(),
        "word_chars": _in_doc(~space[data] & ((data & 0xC0) != 0x80), texts),
        "n_symbols": _in_doc(symbol[data], texts),
        "n_dup_lines": count(line_doc, later),
        "n_repeat_words": count(words.doc, repeated[: len(words)]),
        "n_lines": count(line_doc),
        "n_upper": _in_doc((data >= 65) & (data <= 90), texts),
    }


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measured(text: pa.Array) -> pa.Array:
    """All measurements of a text column, as one struct."""
    found = [measure(Texts(part.column("text"))) for part in slices(iter([pa.RecordBatch.from_arrays([text], ["text"])]))]
    whole = [np.concatenate([np.zeros(0, np.int64), *(f[name] for f in found)]).astype(np.int64) for name in MEASURES]
    return pa.StructArray.from_arrays([pa.array(column) for column in whole], MEASURES)


def _with_failed(rows: DataFrame) -> DataFrame:
    bits = [F.when(F.expr(test), F.lit(1 << k)).otherwise(F.lit(0)).cast("bigint") for k, test in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return rows.withColumn("failed", failed)


def ledger(docs: DataFrame) -> DataFrame:
    """Measure every document and note the rules it fails.

    Takes columns doc_id and text; returns (doc_id, text_key, measurements, failed), one row per
    input row, where bit k of `failed` is set if the document fails the k-th rule. A null or empty
    text measures zero everywhere and fails few_words only. Null and repeated ids pass through.
    """
    return _with_failed(keyed(docs).select("doc_id", "text_key", measured("text").alias("found")).select("doc_id", "text_key", "found.*"))


def passing(docs: DataFrame, rules: tuple[str, ...] = POLICIES[2]) -> DataFrame:
    """The documents that fail none of the rules, with all their columns."""
    judged = docs.select(F.struct("*").alias("row"), measured("text").alias("found")).select("row", "found.*")
    return _with_failed(judged).filter(~fails(rules)).select("row.*")


def fails(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails any of the rules."""
    return F.col("failed").bitwiseAND(F.lit(mask(rules)).cast("bigint")) != 0


def ablation(ledger: DataFrame, rules: tuple[str, ...] = POLICIES[2]) -> DataFrame:
    """What each rule of a policy costs: documents failing it, and documents that it alone rejects.

    Documents with the same failure bits are counted together first, so the rules are compared on at
    most one row per combination of bits.
    """
    whole = mask(rules)
    combos = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(whole).cast("bigint")).alias("failed")).agg(F.count("*").alias("n"))
    named = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("bigint").alias("bit")) for r in rules))).alias("r")
    return combos.select("failed", "n", named).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_failed_alone"),
    )


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the current policy."""
    rows = ledger(read_table(spark, base_dir, "documents"))
    return rows.select("doc_id", *MEASURES[:5], fails(BASE).alias("base_failed"), (~fails(POLICIES[2])).alias("kept"), "failed")
