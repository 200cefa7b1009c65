"""Near-duplicate documents by exact comparison of 64-bit similarity fingerprints.

All pairs of distinct fingerprints are compared in tiles. A tile holds
fingerprints whose four 16-bit quarters have the same numbers of set bits. Two
fingerprints differ in at least as many bits as those numbers do, so pairs of
tiles that lie further apart than the radius are skipped without loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.common import batch_of, read_table, rows, stars, stored, texts
from martlens.llm.components import connected_components

PAIRS_AT_ONCE = 1 << 20
LINKS_AT_ONCE = 1 << 21


def fingerprint(text: bytes, width: int = 3) -> int:
    """The majority of every bit over the hashes of all shingles of ``width`` words.

    Fewer words than ``width`` make one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:n].tolist()
    stops = (ends[-n:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 15):
        shingles = [joined[a:b] for a, b in zip(starts[at:at + (1 << 15)], stops[at:at + (1 << 15)])]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), ">u8", len(shingles))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, print): the fingerprint of every text as a signed 64-bit number."""
    schema = pa.schema([("doc_id", pa.int64()), ("print", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, width) for (t,) in rows(batch, "text")], np.uint64)
            yield batch_of(schema, batch.column("doc_id"), pa.array(prints.view(np.int64)))

    return texts(docs).mapInArrow(run, "doc_id bigint, print bigint")


def _tiles(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by bit counts of the quarters: the order, each tile's counts, and tile limits."""
    counts = np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int16)
    code = counts @ np.array([17**3, 17**2, 17, 1])
    order = np.argsort(code, kind="stable")
    first = np.flatnonzero(np.diff(code[order], prepend=-1))
    return order, counts[order[first]], np.append(first, len(prints))


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs at most ``radius`` bits apart; of one set with itself if ``same``."""
    if not len(left) or not len(right):
        return
    a_order, a_counts, a_at = _tiles(left)
    b_order, b_counts, b_at = (a_order, a_counts, a_at) if same else _tiles(right)
    sizes = np.diff(b_at)
    a, b = left[a_order], right[b_order]
    for k, counts in enumerate(a_counts):
        near = np.abs(b_counts - counts).sum(1) <= radius
        if same:
            near[:k] = False
        tiles = np.flatnonzero(near)
        if not len(tiles):
            continue
        n = sizes[tiles]
        cols = np.repeat(b_at[tiles] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        step = max(1, PAIRS_AT_ONCE // len(cols))
        for top in range(a_at[k], a_at[k + 1], step):
            mine = np.arange(top, min(top + step, a_at[k + 1]))
            for part in range(0, len(cols), PAIRS_AT_ONCE):
                those = cols[part:part + PAIRS_AT_ONCE]
                i, j = np.nonzero(np.bitwise_count(a[mine][:, None] ^ b[those][None, :]) <= radius)
                if same:
                    i, j = i[ahead := mine[i] < those[j]], j[ahead]
                if len(i):
                    yield a_order[mine[i]], b_order[those[j]]


def print_links(prints: DataFrame, radius: int, block_rows: int) -> DataFrame:
    """(node, other): links that connect all fingerprints within ``radius`` bits.

    ``prints`` holds distinct fingerprints with one integer ``node`` each. They
    are dealt into blocks by hash, and every pair of blocks is one group, so
    groups are equally large whatever the texts. A group keeps only as many
    links as connect its fingerprints.
    """
    blocks = max(8, -(-prints.count() // block_rows))
    mine = F.pmod(F.xxhash64("print"), F.lit(blocks)).cast("int")
    dealt = prints.withColumn("block", mine).withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.select("node", "print", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    schema = pa.schema([("node", pa.int64()), ("other", pa.int64())])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key)
        node, code, block = (table.column(c).to_numpy() for c in ("node", "print", "block"))
        code, a = np.ascontiguousarray(code).view(np.uint64), block == low
        b = a if low == high else ~a
        mine, theirs = node[a], node[b]
        ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        held = 0
        for i, j in close_pairs(code[a], code[b], radius, low == high):
            ends[0].append(mine[i])
            ends[1].append(theirs[j])
            held += len(i)
            if held > LINKS_AT_ONCE:
                x, y = stars(np.concatenate(ends[0]), np.concatenate(ends[1]))
                ends, held = ([x], [y]), len(x)
        x, y = stars(np.concatenate(ends[0]), np.concatenate(ends[1]))
        return pa.table([x, y], schema=schema)

    return dealt.groupBy("low", "high").applyInArrow(compare, "node bigint, other bigint")


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 3, block_rows: int = 500_000) -> DataFrame:
    """(doc_id, fingerprint, component_id), one row per document.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest doc_id that links reach, so the
    document itself if it has none. Null, empty and blank texts have
    fingerprint 0 and are linked like others. Equal fingerprints are compared
    once, through the smallest doc_id that has them.
    """
    prints = stored(fingerprints(docs, width))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    groups = connected_components(print_links(stored(distinct), radius, block_rows))
    # Stored, so that the join can split the documents of a frequent fingerprint over tasks.
    found = stored(distinct.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id")))
    return prints.join(found, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document of ``documents`` belongs to."""
    return near_duplicates(read_table(spark, root, "documents"))
