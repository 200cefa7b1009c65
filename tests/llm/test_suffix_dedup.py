"""Long repeats against a table of all windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from martlens.llm.suffix_dedup import remove_repeats, repeated_positions
from tests.llm.corpus import COLUMNS, documents, frame


def expected(rows, length):
    data = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i:i + length] for t in data.values() for i in range(len(t) - length + 1))
    out = {}
    for d, t in data.items():
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        left = bytes(c for c, g in zip(t, gone) if not g)
        out[d] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest())
    return out


@pytest.mark.parametrize("seed,group_rows", [(0, 2000), (1, 2000), (2, 1), (3, 1)])
def test_matches_direct_computation(spark, seed, group_rows):
    rows = documents(seed)
    got = {r[0]: tuple(r[1:]) for r in remove_repeats(frame(spark, rows), group_rows=group_rows).drop("kept_text").collect()}
    want = expected(rows, 400)
    assert got == want
    assert sum(v[2] for v in want.values()) > 5


def test_index_finds_all_positions():
    rng = random.Random(5)
    for size, letters in ((0, "a"), (1, "a"), (50, "a"), (3000, "ab"), (3000, "abcdefgh")):
        base = "".join(rng.choices(letters, k=size))
        data = (base + base[size // 3:size // 2] * 3 + base[:size // 5]).encode()
        for length in (9, 40, 120):
            seen = Counter(data[i:i + length] for i in range(len(data) - length + 1))
            want = [i <= len(data) - length and seen[data[i:i + length]] > 1 for i in range(len(data))]
            if data:
                assert repeated_positions(data, length).tolist() == want


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], COLUMNS)).count() == 0


def test_removal_shows_in_its_own_column(spark):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choices("abcdefghijklmno", k=6)) for _ in range(n))
    passage = words(80)
    texts = [f"{words(70)} {passage} {words(70)}" for _ in range(4)] + [words(200) for _ in range(4)]
    got = {r["doc_id"]: r for r in remove_repeats(frame(spark, [(i, t, "en", "a", 0) for i, t in enumerate(texts)])).collect()}
    assert [got[i]["n_bytes"] for i in got] == [len(texts[i]) for i in got]
    assert all(got[i]["n_removed"] >= len(passage) and passage not in got[i]["kept_text"] for i in range(4))
    assert all(got[i]["n_removed"] == 0 and got[i]["kept_text"] == texts[i] for i in range(4, 8))
