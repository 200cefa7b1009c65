"""Packing: every token once, no sequence over capacity, no conflicts, tightest compatible bin."""

import random
from collections import Counter, defaultdict

import pytest

from martlens.llm.packing import best_fit, pack
from tests.llm.corpus import COLUMNS, documents, frame


def slow_best_fit(sizes, clusters, sources, capacity, per_source):
    bins, out = [], []
    for item in zip(sizes, clusters, sources):
        fits = [(capacity - sum(s for s, *_ in b) - item[0], k) for k, b in enumerate(bins)
                if sum(s for s, *_ in b) + item[0] <= capacity and item[1] not in {c for _, c, _ in b}
                and sum(item[2] == s for *_, s in b) < per_source]
        if fits:
            k = min(fits)[1]
        else:
            k = len(bins)
            bins.append([])
        bins[k].append(item)
        out.append(k)
    return out


def test_takes_the_tightest_compatible_bin():
    rng = random.Random(1)
    for per_source in (1, 2, 3):
        items = sorted(((rng.randint(1, 50), rng.randint(0, 30), min(rng.randint(0, 9), 4)) for _ in range(200)), reverse=True)
        sizes, clusters, sources = map(list, zip(*items))
        assert best_fit(sizes, clusters, sources, 100, per_source) == slow_best_fit(sizes, clusters, sources, 100, per_source)


@pytest.mark.parametrize("capacity,group_rows", [(50, 20_000), (7, 20)])
def test_every_token_is_packed_once(spark, capacity, group_rows):
    rows = documents(4)
    words = {r[0]: (r[1] or "").encode().lower().split() for r in rows}
    source = {r[0]: r[3] for r in rows}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for s, p, d, first, n in pack(frame(spark, rows), capacity, 2, group_rows).collect():
        pieces[d].append((first, n))
        sequences[s].append((p, d, n))
    for d, w in words.items():
        at = 0
        for first, n in sorted(pieces[d]):
            assert first == at and n > 0
            at += n
        assert at == len(w) + 1
    for held in sequences.values():
        assert sorted(p for p, *_ in held) == list(range(len(held)))
        assert sum(n for *_, n in held) <= capacity
        assert len({tuple(words[d]) for _, d, _ in held}) == len(held)
        assert max(Counter(source[d] for _, d, _ in held).values()) <= 2


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], COLUMNS)).count() == 0
