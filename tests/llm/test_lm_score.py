"""Gradients, lanes, word counts against direct computation, and held-out likelihood."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martlens.llm.lm_score import _words, lm_score, score_documents, word_keys
from martlens.llm.recurrent import Network
from tests.conftest import data_dir
from tests.llm.corpus import COLUMNS, documents, frame


def test_gradient():
    rng = np.random.default_rng(0)
    network = Network(np.full(6, 1 / 6), hidden=4)
    network.weights = [rng.normal(size=w.shape) * 0.5 for w in network.weights]
    token, before, fresh = rng.integers(0, 6, (5, 3)), rng.integers(0, 6, (5, 3)), rng.random((5, 3)) < 0.3
    state, real = rng.normal(size=(3, 4)), np.ones((5, 3), bool)

    def loss():
        weights, totals = network._output(network._forward(before, fresh, state)[1])
        chance = weights / totals[:, None]
        return -np.log(chance[np.arange(15), token.ravel()]).mean()

    slopes, _ = network.gradient(token, before, fresh, real, state)
    for w, g in zip(network.weights, slopes):
        for at in [tuple(rng.integers(0, n) for n in w.shape) for _ in range(8)]:
            old, step = w[at], 1e-2
            w[at] = old + step
            up = loss()
            w[at] = old - step
            down = loss()
            w[at] = old
            assert (up - down) / (2 * step) == pytest.approx(g[at], rel=2e-2, abs=1e-4)


def test_members_of_a_class_depend_on_the_text():
    rng = np.random.default_rng(3)
    class_of = np.array([0, 1, 2, 3, 3, 3])
    network = Network(np.full(4, 1 / 4), hidden=4, class_of=class_of, part=np.full(6, 1 / 3))
    # Member 3 follows 1 and member 4 follows 2.
    texts = [np.append(np.array([[1, 3], [2, 4]])[rng.integers(0, 2, 40)].ravel(), 0) for _ in range(400)]
    for _ in range(5):
        network.train(texts, rate=0.03)
    right, wrong = network.score([np.array([1, 3, 2, 4, 0]), np.array([1, 4, 2, 3, 0])])
    assert right > wrong + 1
    every = [np.array([1, k]) for k in range(6)]
    assert sum(10 ** (network.score(every) - network.score([np.array([1])] * 6))) == pytest.approx(1, rel=1e-3)


def test_rows_that_share_an_id_are_scored_alone(spark):
    common = " ".join(f"w{i}" for i in range(70))
    # So many different words that the rarest are looked up by a join.
    many = [(i, " ".join(f"x{i}y{k}" for k in range(700)), "en", "a", 0) for i in range(100)]
    docs = spark.createDataFrame([*many, (500, "never seen " + common, "en", "a", 0), (501, "never seen " + common, "en", "a", 0), (501, "never seen " + common, "en", "a", 0)], COLUMNS)
    got = [tuple(r)[1:] for r in score_documents(docs, F.col("doc_id") < 500).where("doc_id >= 500").collect()]
    assert len(got) == 3 and all(g == pytest.approx(got[0], rel=1e-6) for g in got)


def test_exchanged_words_change_the_score(spark):
    common = " ".join(f"w{i}" for i in range(100))
    texts = [f"{common} {common} w1 xab w2 yab"] * 300 + ["w1 xab w2 yab", "w1 yab w2 xab"]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in enumerate(texts)], COLUMNS)
    score = {r["doc_id"]: r["score"] for r in score_documents(docs, F.col("doc_id") < 300).collect()}
    assert abs(score[300] - score[301]) > 1e-4


def test_score_does_not_depend_on_lanes():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 6, n) for n in [1, 500, 33, 32, 31, *rng.integers(1, 90, 300)]]
    network = Network(np.full(6, 1 / 6), hidden=4)
    network.train(texts, rate=0.05)
    together = network.score(texts)
    assert together == pytest.approx([network.score([t])[0] for t in texts], rel=1e-4)
    assert (together < 0).all()


def test_word_counts(spark):
    rows = documents(2)
    split = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")) + [None] for r in rows}
    seen = Counter(w for d, words in split.items() if d % 3 for w in words)
    total = sum(seen.values())
    for r in score_documents(frame(spark, rows), F.col("doc_id") % 3 != 0).collect():
        words = split[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in seen for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in words))
        assert r["score"] < 0


def test_words_of_a_batch_match_a_plain_split():
    # Made up for this test: white space of all kinds, and bytes that are not UTF-8.
    texts = [b"", b" \n", b" A b\t\x0bB  ", b"\x1cx \xc2\x85 \xff\xfe", "\u00c4 a\u00a0b \u2003".encode(), b"a\r\n\x0ca"]
    keys, token, starts = _words(pa.record_batch({"text": [t + b" " for t in texts]}))
    want = [[*t.lower().split(), b""] for t in texts]
    assert np.diff(starts).tolist() == [len(words) for words in want]
    assert keys[token].tolist() == word_keys(pa.array([w for words in want for w in words])).tolist()
    assert len(set(keys.tolist())) == len(keys) == len({w for words in want for w in words})


def test_model_beats_counts_on_held_out_documents(spark):
    scored = lm_score(spark, os.path.join(data_dir(), "sf0.01")).where("held_out")
    base, model, better, n = scored.agg(F.sum("base_score"), F.sum("score"), F.count_if(F.col("score") > F.col("base_score")), F.count(F.lit(1))).first()
    print(base, model, better, n)
    assert model > 0.97 * base and better > 0.8 * n


def test_empty_tables(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert score_documents(empty, F.lit(True)).count() == 0
    assert score_documents(frame(spark, documents(0)), F.lit(False)).count() == 60
