"""Quality measurements against plain Python, and policies over the ledger."""

import collections
import random
import re

from reviewflow.llm.quality import ablation, ledger

SCHEMA = "doc_id bigint, text string, failed string"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = collections.Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
    hit = {k + j for k in range(len(words) - 2) if grams[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


def test_measures_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", "\n", " ", "a", "a b a b a b a", "x\nx\nx \n\nx", "é ç à *** <b>\r\n", "\n\nend\n", "end\n"]
    for _ in range(80):
        texts.append("".join(rng.choice(["a", "b ", "é ", "\n", "ab\n", "* ", "\t", "ñandú "]) for _ in range(rng.randrange(150))))
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    got = ledger(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {k: plain(t) for k, t, _ in rows}


def test_ablation_counts_what_one_rule_rejects(spark):
    good = " ".join(f"word{k}" for k in range(60))
    rows = [(1, good, ""), (1, good, ""), (2, "few words", ""), (None, "ab " * 60, ""), (4, None, ""), (5, good + " ####### ###", "")]
    found = {r.rule: (r.n_failed, r.n_failed_alone) for r in ablation(ledger(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert found["few_words"] == (2, 2)
    assert found["repeated_words"] == (1, 1)
    assert found["symbols"] == (1, 1)
    assert ledger(spark.createDataFrame([], SCHEMA)).count() == 0
