"""Removal of long byte strings that occur more than once in a corpus.

Strings are matched in a run-length index: the Burrows-Wheeler transform of a
text, kept as runs, with a suffix position and the length of its match sampled
at every run end. Inside a run the match of a position is one byte shorter
than that of the position before, so one pass over the text extends the
samples to all positions. Repetitive text has few runs and so few samples.

The corpus is divided so that equal strings meet in one index. Every window of
``length`` bytes belongs to its anchor, the 32 bytes in it with the smallest
hash; equal windows have equal anchors. Neighbouring windows with the same
anchor travel as one stretch of text, and only stretches whose anchor occurs
again are indexed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.common import and_row, batch_of, read_table, rows, stored, texts, with_row

GRAM = 32
PLACE_BITS = 22
BLOCK_BYTES = 1 << 16
INDEX_BYTES = 60_000  # positions then take 16 bits, and three ranks make one number
SEPARATOR = 0xFF  # never part of UTF-8


def _words(data: bytes, order: str) -> np.ndarray:
    """The 8 bytes from every position as one number, zeros after the end."""
    padded = data + bytes(16)
    out = np.empty(len(data), f"{order}u8")
    for shift in range(min(8, len(data))):
        part = out[shift::8]
        part[:] = np.frombuffer(padded, f"{order}u8", len(part), shift)
    return out.astype(np.uint64, copy=False)


def _anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``length`` bytes the hash and the place of its anchor."""
    word = _words(data, "<")
    n = len(data) - GRAM + 1
    gram = np.zeros(n, np.uint64)
    for k, factor in enumerate((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)):
        gram ^= gram >> np.uint64(31)
        gram += word[8 * k:8 * k + n] * np.uint64(factor)
    gram ^= gram >> np.uint64(32)
    gram *= np.uint64(0xD6E8FEB86659FD93)
    low = gram >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(n, dtype=np.uint64)
    width, reach = length - GRAM + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[:reach - width], low[width - reach:])
    place = (low & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    return gram.view(np.int64), place


def stretches(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, start and size of the stretches that hold all windows of ``length`` bytes.

    ``data`` is texts put together, which end at ``ends``; windows that span
    two texts are left out.
    """
    found = [(np.zeros(0, np.int64),) * 3]
    for base in range(0, len(data) - length + 1, BLOCK_BYTES):
        gram, place = _anchors(data[base:base + BLOCK_BYTES + length - 1], length)
        # Windows that start in the last bytes of a text span two texts.
        at = np.arange(len(place)) + base
        text = np.searchsorted(ends, at[[0, -1]], side="right")
        for end in ends[text[0]:text[1] + 1].tolist():
            place[max(0, end - length + 1 - base):max(0, end - base)] = -1
        start = np.flatnonzero(np.diff(place, prepend=-2))
        size = np.diff(start, append=len(place)) + length - 1
        inside = place[start] >= 0
        start, size = start[inside], size[inside]
        found.append((gram[place[start]], start + base, size))
    return tuple(np.concatenate(x) for x in zip(*found))


def _ranked(key: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, bool]:
    """Sorted positions, each position's rank with ties equal, and whether there are no ties.

    ``key`` leaves its lowest ``bits`` free for the position, so plain numbers are sorted.
    """
    key = np.sort(key | np.arange(len(key), dtype=np.uint64))
    order = (key & np.uint64((1 << bits) - 1)).view(np.int64)
    key >>= np.uint64(bits)
    rank, place = np.empty(len(key), np.uint64), np.zeros(len(key), np.uint64)
    np.cumsum(key[1:] != key[:-1], out=place[1:])
    rank[order] = place
    return order, rank, int(place[-1:].sum()) >= len(key) - 1


def _agreement(a: np.ndarray, b: np.ndarray, ranks: list[tuple[int, int, np.ndarray]], word: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` agree in."""
    n, same = len(word), np.zeros(len(a), np.int64)
    for size, times, rank in reversed(ranks):
        for _ in range(times):
            inside = np.maximum(a, b) + same < n
            x, y = np.minimum(a + same, n - 1), np.minimum(b + same, n - 1)
            same += size * (inside & (rank[x] == rank[y]))
    for size in (4, 2, 1):
        inside = np.maximum(a, b) + same + size <= n
        x, y = np.minimum(a + same, n - 1), np.minimum(b + same, n - 1)
        cut = np.uint64(64 - 8 * size)
        same += size * (inside & (word[x] >> cut == word[y] >> cut))
    return same


def repeated_positions(data: bytes, length: int) -> np.ndarray:
    """For every position whether its next ``length`` bytes also start elsewhere in ``data``."""
    n = len(data)
    word = _words(data, ">")
    # Suffixes in order: ranks by the first bytes, put together to ranks by several times as many.
    bits = (n + 1).bit_length()
    step, joined = (64 - bits) // 8, 64 // bits - 1
    order, rank, unique = _ranked(word >> np.uint64(64 - 8 * step) << np.uint64(bits), bits)
    ranks = []
    while not unique:
        ranks.append((step, joined - 1, rank))
        key = rank + np.uint64(1)
        for k in range(1, joined):
            key <<= np.uint64(bits)
            key[:max(0, n - k * step)] += rank[k * step:] + np.uint64(1)
        order, rank, unique = _ranked(key << np.uint64(bits), bits)
        step *= joined
    # The transform, and the rows at which its runs begin.
    before = np.frombuffer(data, np.uint8).astype(np.int16)[order - 1]
    before[order == 0] = -1
    head = np.flatnonzero(np.diff(before, prepend=-2))
    # Samples: each run head's suffix and how far it agrees with the row above.
    # Only agreements of ``length`` or more matter, and those show in the ranks.
    _, _, rank = max((r for r in ranks if r[0] <= length), key=lambda r: r[0], default=(0, 0, np.arange(n)))
    long = (rank[order[head - 1]] == rank[order[head]]) & (head > 0)
    same = np.zeros(len(head), np.int64)
    same[long] = _agreement(order[head[long] - 1], order[head[long]], ranks, word)
    # One pass in text order carries the samples on, a byte shorter at each position.
    sample, last = np.zeros(n, np.int64), np.zeros(n, np.int64)
    sample[order[head]], last[order[head]] = same, order[head]
    last = np.maximum.accumulate(last)
    match = sample[last] - (np.arange(n) - last)
    found = np.zeros(n, bool)
    row = np.flatnonzero(match[order] >= length)
    found[order[row]] = found[order[row - 1]] = True
    return found


def _ranges(flags: np.ndarray) -> list[tuple[int, int]]:
    """The (start, end) of every run of true flags."""
    edge = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0)).tolist()
    return list(zip(edge[::2], edge[1::2]))


def _candidates(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, body, doc_id, start, size) of all stretches whose anchor occurs again."""
    schema = pa.schema([("anchor", pa.int64()), ("body", pa.binary()), ("doc_id", pa.int64()), ("start", pa.int64()), ("size", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("text").to_pylist()
            data, ends = b"".join(parts), np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
            anchor, start, size = stretches(data, ends, length)
            text = np.searchsorted(ends, start, side="right")
            body = [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(start.tolist(), (start + size).tolist())]
            start -= np.concatenate([[0], ends])[text]
            yield batch_of(schema, pa.array(anchor), body, batch.column("doc_id").take(pa.array(text)), pa.array(start), pa.array(size.astype(np.int32)))

    found = texts(docs).mapInArrow(run, "anchor bigint, body binary, doc_id bigint, start bigint, size int")
    # Stored, so that the join can split the rows of a frequent anchor over tasks.
    again = stored(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    return found.join(again, "anchor")


def _bodies(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """(anchor, body, text): the bytes of every distinct stretch, cut from one document that has it."""
    schema = pa.schema([("anchor", pa.int64()), ("body", pa.binary()), ("text", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [(c["anchor"], c["body"], text[c["start"]:c["start"] + c["size"]])
                   for text, cuts in rows(batch, "text", "cuts") for c in cuts]
            yield batch_of(schema, *(zip(*out) if out else [[]] * 3))

    cuts = distinct.groupBy("at.doc_id").agg(F.collect_list(F.struct("anchor", "body", "at.start", "at.size")).alias("cuts"))
    whole = texts(docs).where(F.length("text") > 0)
    return whole.join(cuts, "doc_id").mapInArrow(run, "anchor bigint, body binary, text binary")


def _indexed(bodies: DataFrame, length: int) -> DataFrame:
    """(body, first, last): windows of the stretches that also start elsewhere, from run-length indexes."""
    schema = pa.schema([("body", pa.binary()), ("first", pa.int32()), ("last", pa.int32())])

    def search(held: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        found = repeated_positions(b"".join(text + bytes([SEPARATOR]) for _, text in held), length)
        at, out = 0, []
        for body, text in held:
            out += [(body, a, b) for a, b in _ranges(found[at:at + len(text) - length + 1])]
            at += len(text) + 1
        return batch_of(schema, *(zip(*out) if out else [[]] * 3))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        stream = (row for batch in batches for row in rows(batch, "anchor", "body", "text"))
        for _, group in groupby(stream, lambda row: row[0]):
            group = [row[1:] for row in group]
            more = sum(len(text) + 1 for _, text in group)
            if held and size + more > INDEX_BYTES:
                yield search(held)
                held, size = [], 0
            held, size = held + group, size + more
        if held:
            yield search(held)

    return bodies.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "body binary, first int, last int")


def _counted(bodies: DataFrame, length: int) -> DataFrame:
    """The same windows for anchors with very many different stretches, by a count of every window.

    An index would have to hold all stretches of an anchor. Here each window is
    a row of its own, so the rows spread over all tasks.
    """
    schema = pa.schema([("body", pa.binary()), ("first", pa.int32()), ("window", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, text in rows(batch, "body", "text"):
                n = len(text) - length + 1
                yield batch_of(schema, [body] * n, range(n), [xxhash.xxh3_128_digest(text[i:i + length]) for i in range(n)])

    windows = bodies.mapInArrow(run, "body binary, first int, window binary")
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    return windows.join(again, "window").select("body", "first", (F.col("first") + 1).alias("last"))


def remove_repeats(docs: DataFrame, length: int = 400, group_rows: int = 2000, carry: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_text, kept_sha256), one row per document.

    Removes every byte covered by a string of ``length`` bytes that also starts
    anywhere else, in the same document or another, overlaps included. Strings
    never span documents and are judged on the input. Null texts are empty;
    texts shorter than ``length`` stay whole. What remains may begin or end
    within a character; ``kept_text`` shows such bytes as U+FFFD, while the
    counts and the hash are of the bytes. Texts must be valid UTF-8 and doc_id
    unique. ``carry`` adds the document's other columns as ``row``.
    """
    candidates = stored(_candidates(docs, length))
    distinct = stored(candidates.groupBy("anchor", "body").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "size")).alias("at")))
    sizes = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("bodies"))
    # A stretch that is alone with its anchor has no other text to be compared with.
    several = distinct.join(sizes.where("bodies > 1"), "anchor")
    bodies = stored(_bodies(docs, several))
    large = sizes.where(F.col("bodies") > group_rows).select("anchor")
    partly = _indexed(bodies.join(large, "anchor", "left_anti"), length).union(
        _counted(bodies.join(large, "anchor", "left_semi"), length))
    whole = distinct.where("n > 1").select("body", F.lit(0).alias("first"), (F.col("at.size") - length + 1).alias("last"))
    spans = (
        candidates.select("body", "doc_id", "start").join(whole.union(partly), "body")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("last") + length - 1).alias("b"))).alias("spans"))
    )
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept_text", pa.string()), ("kept_sha256", pa.string())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, gone in rows(batch, "doc_id", "text", "spans"):
                kept, end, n_spans = [], 0, 0
                for a, b in sorted((s["a"], s["b"]) for s in gone or ()):
                    if a > end or not n_spans:
                        kept.append(text[end:a])
                        n_spans += 1
                    end = max(end, b)
                left = b"".join(kept) + text[end:]
                out.append((doc_id, len(text), len(text) - len(left), n_spans, left.decode("utf-8", "replace"), hashlib.sha256(left).hexdigest()))
            yield with_row(batch, batch_of(schema, *(zip(*out) if out else [[]] * 6)))

    whole = texts(docs, carry).join(spans, "doc_id", "left")
    return whole.mapInArrow(cut, and_row(
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_text string, kept_sha256 string", whole))


def suffix_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated long strings leaves of every document of ``documents``."""
    return remove_repeats(read_table(spark, root, "documents")).drop("kept_text")
