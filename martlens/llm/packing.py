"""Packing of documents into training sequences of fixed capacity.

Best fit: the longest document goes first, and each goes into the fullest bin
that still has room. Bins are kept in order of the room they have left and
carry a bitmap of the duplicate clusters and one of the sources they hold. If
the tightest bin already holds a copy of the document, or as many documents of
its source as allowed, the search goes on to the next tightest.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.common import batch_of, read_table


def best_fit(sizes: list[int], clusters: list[int], sources: list[int], capacity: int, per_source: int) -> list[int]:
    """The bin of each item; items come in the order in which they are packed.

    No bin gets two items of one cluster or more than ``per_source`` of one
    source. Clusters and sources are small whole numbers, the places of their
    bits; a source has ``per_source`` neighbouring bits, which fill up in turn.
    """
    room: list[tuple[int, int]] = []
    held_clusters: list[int] = []
    held_sources: list[int] = []
    out = []
    full = (1 << per_source) - 1
    for size, cluster, source in zip(sizes, clusters, sources):
        at = bisect_left(room, (size, -1))
        while at < len(room):
            k = room[at][1]
            if not held_clusters[k] >> cluster & 1 and held_sources[k] >> per_source * source & full != full:
                left = room.pop(at)[0] - size
                break
            at += 1
        else:
            k, left = len(held_clusters), capacity - size
            held_clusters.append(0)
            held_sources.append(0)
        taken = held_sources[k] >> per_source * source & full
        held_clusters[k] |= 1 << cluster
        held_sources[k] |= taken + 1 << per_source * source
        if left:
            insort(room, (left, k))
        out.append(k)
    return out


def _measured(docs: DataFrame) -> DataFrame:
    """(doc_id, source, words, cluster): the words of every text and a hash of their sequence."""
    schema = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("words", pa.int64()), ("cluster", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, cluster = [], []
            for text in batch.column("text").to_pylist():
                parts = text.lower().split()
                words.append(len(parts))
                cluster.append(xxhash.xxh64_intdigest(b" ".join(parts)) - (1 << 63))
            yield batch_of(schema, batch.column("doc_id"), batch.column("source"), words, cluster)

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    return docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), text).mapInArrow(
        run, "doc_id bigint, source string, words bigint, cluster bigint")


def pack(docs: DataFrame, capacity: int = 4096, per_source: int = 4, group_rows: int = 20_000) -> DataFrame:
    """(sequence_id, position, doc_id, first_token, n_tokens): where each piece of each document goes.

    Tokens are words, and one end token per document. A document longer than
    ``capacity`` is cut into full sequences and a rest, which is packed like a
    document; null and empty texts are one token. Documents with the same words
    are copies and never share a sequence, and at most ``per_source`` documents
    of a source do, a null source being one of its own. Documents are dealt by
    hash into groups of about ``group_rows``, each packed by itself.
    """
    measured = _measured(docs).withColumn("tokens", F.col("words") + 1)
    groups = max(1, -(-docs.count() // group_rows))
    dealt = measured.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.assign(rest=part.tokens % capacity, full=part.tokens // capacity)
        rest = part[part.rest > 0].sort_values(["rest", "doc_id"], ascending=[False, True])
        # Frequent sources first, so that their bits stay low.
        source = rest.source.map({s: k for k, s in enumerate(rest.source.value_counts().index)})
        cluster = rest.cluster.map({c: k for k, c in enumerate(rest.cluster.value_counts().index)})
        bins = best_fit(rest.rest.tolist(), cluster.tolist(), source.tolist(), capacity, per_source)
        packed = pd.DataFrame({"bin": bins, "doc_id": rest.doc_id.to_numpy(), "first_token": (rest.full * capacity).to_numpy(), "n_tokens": rest.rest.to_numpy()})
        long = part.loc[part.index.repeat(part.full), ["doc_id"]]
        whole = pd.DataFrame({"bin": range(max(bins, default=-1) + 1, max(bins, default=-1) + 1 + len(long)), "doc_id": long.doc_id.to_numpy(),
                              "first_token": long.groupby(level=0).cumcount().to_numpy() * capacity, "n_tokens": capacity})
        out = pd.concat([packed, whole])
        out["position"] = out.groupby("bin").cumcount()
        out["sequence_id"] = out.bin * groups + int(part.group.iloc[0])
        return out[["sequence_id", "position", "doc_id", "first_token", "n_tokens"]].astype("int64")

    return dealt.groupBy("group").applyInPandas(
        run, "sequence_id bigint, position bigint, doc_id bigint, first_token bigint, n_tokens bigint")


def best_fit_packing(spark: SparkSession, root: str) -> DataFrame:
    """The training sequences that all documents of ``documents`` are packed into."""
    return pack(read_table(spark, root, "documents"))
