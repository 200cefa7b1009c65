"""Fingerprints and groups against a comparison of all pairs."""

import numpy as np
import pytest
import xxhash

from martlens.llm.simhash import close_pairs, near_duplicates
from tests.llm.corpus import COLUMNS, components, documents, frame


def direct(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("seed,block_rows", [(0, 500_000), (1, 2)])
def test_matches_direct_computation(spark, seed, block_rows):
    rows = sorted(documents(seed), key=lambda r: r[0])
    prints = [direct(r[1]) for r in rows]
    root = components(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    want = {r[0]: (f"{p:016x}", rows[k][0]) for r, p, k in zip(rows, prints, root)}
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(frame(spark, rows), block_rows=block_rows).collect()}
    assert got == want


def test_tiles_lose_no_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (400, 3), dtype=np.uint64)).sum(1, dtype=np.uint64)
    codes = np.unique(np.concatenate([base, rng.choice(base, 400) ^ flips]))
    want = {(i, j) for i in range(len(codes)) for j in range(i) if int(codes[i] ^ codes[j]).bit_count() <= 3}
    found = [tuple(sorted(map(int, p), reverse=True)) for i, j in close_pairs(codes, codes, 3, True) for p in zip(i, j)]
    assert len(found) == len(set(found)) and set(found) == want
    half = len(codes) // 2
    across = {(int(i), int(j)) for a, b in close_pairs(codes[:half], codes[half:], 3, False) for i, j in zip(a, b)}
    assert across == {(j, i - half) for i, j in want if j < half <= i}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], COLUMNS)).count() == 0
