"""Links, groups and recall against the cosine of all pairs."""

import numpy as np
import pytest

from martlens.llm.vector_dedup import similar_vectors
from tests.llm.corpus import components

COLUMNS = "vec_id bigint, embedding array<float>, label int"


def vectors(seed, n=250):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, 16))
    rows = [centres[rng.integers(20)] + rng.normal(size=16) * rng.choice([0.05, 0.2, 1]) for _ in range(n)]
    rows += [rows[3]] * 30 + [2 * rows[5], -rows[5]]
    return [np.float32(r).tolist() for r in rows]


@pytest.mark.parametrize("seed,tile_rows", [(0, 2048), (1, 10)])
def test_matches_all_pairs(spark, seed, tile_rows):
    good = vectors(seed)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    df = spark.createDataFrame([(7 * i, v, None) for i, v in enumerate(good + odd)], COLUMNS)
    got = {r["vec_id"] // 7: r for r in similar_vectors(df, tile_rows=tile_rows).collect()}
    unit = np.array(good) / np.linalg.norm(good, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    true = linked.sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(good))])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum() and true.sum() > 1000
    exact = similar_vectors(df, nearest=len(good), shared=1, tile_rows=tile_rows)
    root = components(len(good), lambda i, j: linked[i, j])
    want = {7 * i: (int(true[i]), 7 * root[i], root[i] == i) for i in range(len(good))}
    want |= {7 * i: (0, 7 * i, True) for i in range(len(good), len(good + odd))}
    assert {r[0]: tuple(r[1:]) for r in exact.collect()} == want


def test_tight_group_of_different_vectors(spark):
    rng = np.random.default_rng(2)
    tight = rng.normal(size=16) + 0.15 * rng.normal(size=(1000, 16))
    rows = np.float32(rng.permutation(np.vstack([tight, rng.normal(size=(2000, 16))])))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum() - len(rows)
    df = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(rows)], COLUMNS)
    found = sum(r["n_links"] for r in similar_vectors(df).collect())
    assert true > 500_000 and 0.98 * true <= found <= true + 10


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], COLUMNS)).count() == 0
