"""Ranks and scores against scoring every document for every item."""

import math
import re
from collections import Counter

import pytest

from martlens.llm import lexical_search as module
from martlens.llm.lexical_search import lexical_search, search
from tests.llm.corpus import COLUMNS, documents, frame

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, k):
    counts = [(d, Counter(words(t))) for d, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            m, score = 50 + 50 * sum(c.values()) * n_docs // max(total, 1), 0
            for w in set(words(text)) & set(c):
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
            if score > 0:
                scored.append((-score, doc))
        out += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scored)[:k])]
    return sorted(out)


@pytest.mark.parametrize("k,bucket,at_once", [(3, 4, 5), (50, 4096, 1 << 15)])
def test_equals_scoring_everything(spark, monkeypatch, k, bucket, at_once):
    monkeypatch.setattr(module, "BUCKET", bucket)
    monkeypatch.setattr(module, "WORDS_AT_ONCE", at_once)
    rows = documents(5, 120)
    rows += rows[20:40]  # repeated rows tie
    items = [(i, r[1]) for i, r in enumerate(rows[::7])] + [(50, "nowhere"), (51, "é漢字 É's 12"), (52, None), (53, "")]
    items_frame = spark.createDataFrame(items, "item_id bigint, text string").selectExpr("*", "1 AS doc_id", "2 AS query")
    got = sorted(map(tuple, search(frame(spark, rows), items_frame, k).collect()))
    assert got == expected([(r[0], r[1]) for r in rows], items, k)


def test_whole_tables(spark, sf001):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert sorted(map(tuple, lexical_search(spark, sf001).collect())) == expected(docs, items, 50)


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], COLUMNS), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search(none, items).count() == 0
    assert search(frame(spark, documents(1)), items.limit(0)).count() == 0
