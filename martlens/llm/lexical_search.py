"""Ranked search for words: the best documents for each of a set of queries, exactly.

A document is a vector of impacts, what each word adds to its score, and the
score of a query is the sum over its words. Vectors are ordered by length and
dealt into buckets. By the Cauchy-Schwarz inequality no vector scores more than
its length times that of the query, so a bucket whose longest vector stays
below the last place of a query's current best is skipped. Inside a bucket the
coordinates of the query's heaviest words bound each score more tightly, and
only what is left is scored, in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.llm.common import batch_of, read_table, rows, stored, texts

# What stands between words: all ASCII characters but letters and digits.
BLANKED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
WORDS_AT_ONCE = 1 << 15
BUCKET = 4096


def words(text: bytes) -> list[bytes]:
    """The words of a text, with A-Z in lower case."""
    return text.translate(BLANKED).lower().split()


def _counted(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """(doc_id, n, word, times): words of every document, and which words of the vocabulary it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("word", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {word: i for i, word in enumerate(shared.value)}
        for batch in batches:
            out = []
            for doc_id, text in rows(batch, "doc_id", "text"):
                found = words(text)
                times = Counter(filter(None.__ne__, map(number.get, found)))
                out.append((doc_id, len(found), list(times), list(times.values())))
            if out:
                yield batch_of(schema, *zip(*out))

    return stored(texts(docs).mapInArrow(run, "doc_id bigint, n bigint, word array<int>, times array<int>"))


class Best:
    """The k best documents of every query so far, by score and then by smaller id."""

    def __init__(self, n: int, k: int, least: np.ndarray):
        self.k, self.least = k, least.copy()
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in range(n)]

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.found[query][0], ids]), np.concatenate([self.found[query][1], scores])
        order = np.lexsort((ids, -scores))[:self.k]
        self.found[query] = ids[order], scores[order]
        if len(order) == self.k:
            self.least[query] = max(self.least[query], scores[order[-1]])


def _search(vectors: DataFrame, queries: list[list[int]], k: int, least: np.ndarray) -> DataFrame:
    """(query, doc_id, score) of the k best of every task that score at least ``least`` and more than 0."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, least))
    schema = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, least = shared.value
        best = Best(len(queries), k, least)
        for batch in batches:
            for at in range(0, len(batch), BUCKET):
                _search_bucket(batch.slice(at, BUCKET), queries, best)
        for query, (ids, scores) in enumerate(best.found):
            if len(ids):
                yield batch_of(schema, np.full(len(ids), query), ids, scores)

    return vectors.mapInArrow(run, "query int, doc_id bigint, score bigint")


def _search_bucket(bucket: pa.RecordBatch, queries: list[list[int]], best: Best) -> None:
    """Score what can be among the best in a bucket of vectors."""
    ids, length = bucket.column("doc_id").to_numpy(), bucket.column("length").to_numpy()
    longest = length.max()
    # The bound is in floating point; a millionth more than makes up for its error.
    can = [q for q, own in enumerate(queries) if longest * math.sqrt(len(own)) * 1.000001 >= max(best.least[q], 1)]
    if not can:
        return
    lists, impacts = bucket.column("word"), bucket.column("impact").flatten().to_numpy()
    coordinate = lists.flatten().to_numpy()
    owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
    order = np.argsort(coordinate, kind="stable")
    coordinate, owner, impacts = coordinate[order], owner[order], impacts[order]
    present, starts = np.unique(coordinate, return_index=True)
    ends = dict(zip(present.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(coordinate)])))
    heaviest = {word: int(impacts[a:b].max()) for word, (a, b) in ends.items()}
    for query in can:
        own = sorted((w for w in queries[query] if w in ends), key=heaviest.__getitem__, reverse=True)
        # The first half of the words exactly; the others add no more than what is left of the length.
        focus = own[:(len(own) + 1) // 2]
        sums, squares = np.zeros(len(ids), np.int64), np.zeros(len(ids))
        for word in focus:
            a, b = ends[word]
            sums[owner[a:b]] += impacts[a:b]
            squares[owner[a:b]] += impacts[a:b].astype(np.float64) ** 2
        rest = np.sqrt(np.maximum(length**2 * 1.000001 - squares, 0) * (len(own) - len(focus)))
        left = np.minimum(rest, sum(heaviest[w] for w in own[len(focus):])) + sums >= max(best.least[query], 1) - 1
        for word in own[len(focus):] if left.any() else ():
            a, b = ends[word]
            sums[owner[a:b]] += impacts[a:b]
        left &= sums >= max(best.least[query], 1)
        if left.any():
            best.add(query, ids[left], sums[left])


def _query_blocks(items: DataFrame) -> Iterator[tuple[list, dict[bytes, int], list[list[int]]]]:
    """The queries, at most about ``WORDS_AT_ONCE`` different words at a time: (ids, numbers of words, words of each query)."""
    ids, number, queries = [], {}, []
    for item_id, text in texts(items.select(F.col("item_id").alias("doc_id"), "text")).toLocalIterator():
        own = set(words(bytes(text)))
        if own:
            ids.append(item_id)
            queries.append([number.setdefault(word, len(number)) for word in sorted(own)])
        if len(number) >= WORDS_AT_ONCE:
            yield ids, number, queries
            ids, number, queries = [], {}, []
    if ids:
        yield ids, number, queries


def search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents with the highest scores above 0 for every item.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII. N documents have words, L in all; a document of n words has
    m = 50 + 50 n N div L. A word that df documents have weighs
    floor(1000 ln((2 N + 2) / (2 df + 1))), and one found tf times adds that
    times 10^9 tf div (1000 tf + 20 m). Equal scores rank by doc_id. Items with
    no word, or null, find nothing; rows that share an id are items or documents
    of their own. All documents are searched for a block of items at a time.
    """
    spark = docs.sparkSession
    found = None
    for ids, number, queries in _query_blocks(items):
        counted = _counted(docs, list(number))
        total, n_docs = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
        weight = np.zeros(len(number), np.int64)
        for word, df in counted.select(F.explode("word").alias("word")).groupBy("word").count().collect():
            weight[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        vectors = _vectors(counted, weight, total, n_docs)
        # The longest vectors come first; their scores spare most others.
        cut = vectors.agg(F.percentile_approx("length", 31 / 32)).first()[0] or 0.0
        least = np.zeros(len(queries), np.int64)
        head = _ranked(_search(vectors.where(F.col("length") >= cut), queries, k, least), k).where(F.col("rank") == k)
        for row in head.collect():
            least[row["query"]] = row["score"]
        best = _ranked(_search(vectors, queries, k, least), k)
        names = spark.createDataFrame(list(enumerate(ids)), "query int, item_id bigint")
        block = best.join(names, "query").select("item_id", "rank", "doc_id", "score")
        found = block if found is None else found.union(block)
    return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint") if found is None else found


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _vectors(counted: DataFrame, weight: np.ndarray, total: int, n_docs: int) -> DataFrame:
    """(doc_id, length, word, impact) of documents with words of the queries, in sorted ranges of length, the longest first."""
    shared = counted.sparkSession.sparkContext.broadcast(weight)
    schema = pa.schema([("doc_id", pa.int64()), ("length", pa.float64()), ("word", pa.list_(pa.int32())), ("impact", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("word")
            word, tf = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
            size = np.diff(lists.offsets.to_numpy())
            m = np.repeat(50 + 50 * batch.column("n").to_numpy() * n_docs // max(total, 1), size)
            impact = shared.value[word] * (10**9 * tf // (1000 * tf + 20 * m))
            length = np.sqrt(np.bincount(np.repeat(np.arange(len(batch)), size), impact.astype(np.float64) ** 2, len(batch)))
            yield batch_of(schema, batch.column("doc_id"), length, lists, pa.ListArray.from_arrays(lists.offsets, pa.array(impact)))

    made = counted.where(F.size("word") > 0).mapInArrow(run, "doc_id bigint, length double, word array<int>, impact array<bigint>")
    return stored(made.repartitionByRange(F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"), "doc_id"))


def lexical_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents of ``documents`` that have most in common with each item of ``benchmark``."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
