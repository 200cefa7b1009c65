"""Measurements, verdicts and ablations against direct computation."""

import re
from collections import Counter

import pytest

from martlens.llm.quality_rules import ablation, apply_policy, rule_ledger
from tests.llm.corpus import COLUMNS, documents, frame


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize("seed", [0, 1])
def test_measurements(spark, seed):
    rows = documents(seed)
    cycle = " ".join("abcdefghij") + " "
    rows += [(10**6, cycle * 9, None, None, None), (10**6 + 1, "a " * 8, None, None, None), (10**6 + 2, "a " * 9, None, None, None),
             (10**6 + 3, "w1 w2 w3 w4 w5 w6 w7 w8 x w1 w2 w3 w4 w5 w6 w7 w8 | <#>", None, None, None)]
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = {r[0]: tuple(r[1:]) for r in rule_ledger(frame(spark, rows)).select(names).collect()}
    assert got == {r[0]: expected(r[1]) for r in rows}
    assert sum(v[4] > 0 for v in got.values()) >= 4


def test_policies_and_ablation(spark):
    clean = " ".join(f"word{i}" for i in range(40))
    texts = [clean, "short", clean.replace("word", "#word"), "hey! " + clean + "!" * 40, "a b #" , None]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)]
    ledger = rule_ledger(frame(spark, rows))
    kept = lambda version: [r[0] for r in apply_policy(ledger, version).where("kept").orderBy("doc_id").collect()]
    assert kept("v1") == [0, 2, 3]
    assert kept("v2") == [0]
    cost = {r["rule"]: (r["rejected"], r["rejected_alone"]) for r in ablation(ledger).collect()}
    assert cost["few_words"] == (3, 2)
    assert cost["symbols"] == (2, 1)
    assert cost["shouting"] == (1, 1)


def test_empty_table(spark):
    ledger = rule_ledger(spark.createDataFrame([], COLUMNS))
    assert ledger.count() == 0 and ablation(ledger).count() == 0
