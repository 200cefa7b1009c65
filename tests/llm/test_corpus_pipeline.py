"""The stages in a row, on documents with odd rows and extra columns."""

import random

from corpus_pipeline import STAGES, run
from tests.llm.corpus import documents, frame


def test_stages_pass_documents_on(spark, tmp_path):
    rows = documents(6, 80)
    docs = frame(spark, rows)
    columns, ids = docs.columns, {r[0] for r in rows}
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns, name
        kept = {r["doc_id"] for r in docs.collect()}
        assert kept and kept <= ids, name
        ids = kept
    packed = STAGES[-1][1](spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == ids
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r["doc_id"] for r in run(spark, str(tmp_path)).collect()} == ids


def test_clean_documents_stay(spark):
    clean = {i: " ".join(f"w{i}x{k}" for k in range(200)) for i in range(9)}
    docs = frame(spark, [(i, t, "en", "a", len(t)) for i, t in clean.items()])
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, "")
    assert {r["doc_id"]: r["text"] for r in docs.collect()} == clean


def test_rows_that_share_an_id(spark):
    a, b, c, d = (" ".join(f"{k}{i}x{i * i}" for i in range(200)) for k in "abcd")
    docs = frame(spark, [(i, t, "en", "a", len(t)) for i, t in [(5, a), (5, a), (5, b), (7, b), (6, c)]])
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, "")
    assert sorted((r["doc_id"], r["text"]) for r in docs.collect()) == [(5, a), (5, b), (6, c)]
    twice = frame(spark, [(9, t, "en", "a", len(t)) for t in (c, d + d)])
    assert {r["text"] for r in dict(STAGES)["repeated strings"](spark, twice, "").collect()} == {c, ""}


def test_shared_passages_go_and_clean_documents_stay(spark):
    rng = random.Random(8)
    # Made up for the test: words about as long as those of natural text.
    words = lambda n: " ".join("".join(rng.choices("abcdefghijklmno", k=rng.randint(3, 8))) for _ in range(n))
    passages = [words(n) for n in range(51, 61)]
    holding = {i: f"{words(60)} {passages[i % 10]} {words(60)}" for i in range(30)}
    clean = {i: words(150) for i in range(30, 50)}
    docs = frame(spark, [(i, t, "en", "a", len(t)) for i, t in (holding | clean).items()])
    left = {r["doc_id"]: r["text"] for r in dict(STAGES)["repeated strings"](spark, docs, "").collect()}
    assert {i: left[i] for i in clean} == clean
    assert not any(p in left[i] for i in holding for p in passages)
    assert all(len(left[i]) <= len(holding[i]) - len(passages[i % 10]) for i in holding)
