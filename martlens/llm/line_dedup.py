"""Removal of lines that many documents repeat, from levelled sorted runs of line hashes.

An index of lines grows with the corpus: each batch of documents adds one
sorted run of (line hash, documents, latest document), and runs of a level are
merged into one of the next level as soon as there are enough of them. Batches
arrive newest first. A batch first anti-joins the runs, so lines that are
already known to be repeated, which are the frequent ones, are not added again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlens.llm.common import and_row, batch_of, new_path, read_table, rows, stored, texts, with_row
from martlens.sources.by_key import ordered_buckets, read_by_key, write_by_key

BLANKS = b" \t\n\v\f\r"


def _keys(lines: list[bytes], least: int) -> list[bytes | None]:
    """A 128-bit hash of every line's key; None where the key is too short to count."""
    out = []
    for line in lines:
        key = line.strip(BLANKS)
        long = len(key) >= least and (len(key) >= 4 * least or len(key.decode("utf-8", "replace")) >= least)
        out.append(xxhash.xxh3_128_digest(key) if long else None)
    return out


def line_hashes(docs: DataFrame, least: int) -> DataFrame:
    """(line, doc_id): the distinct long lines of every document, as hashes of their keys."""
    schema = pa.schema([("line", pa.binary()), ("doc_id", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line, doc = [], []
            for doc_id, text in rows(batch, "doc_id", "text"):
                found = set(_keys(text.lower().split(b"\n"), least)) - {None}
                line.extend(found)
                doc.extend([doc_id] * len(found))
            yield batch_of(schema, line, doc)

    return texts(docs).mapInArrow(run, "line binary, doc_id bigint")


class LineRuns:
    """The index: for every level the folders of its sorted runs (line, docs, last_doc).

    Runs are stored in sorted buckets, as many as there are shuffle partitions,
    so joining them neither moves nor sorts their lines.
    """

    schema = T.StructType().add("line", T.BinaryType()).add("docs", T.LongType()).add("last_doc", T.LongType())

    def __init__(self, spark: SparkSession, least: int = 20, min_docs: int = 3, fanout: int = 4):
        self.spark, self.least, self.min_docs, self.fanout = spark, least, min_docs, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]

    def runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def _merged(self, runs: list[str]) -> DataFrame:
        """The runs as one. They are read as plain files, since Spark can mistake a union of bucketed scans for grouped."""
        lines = self.spark.read.schema(self.schema).parquet(*runs)
        return lines.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def add(self, batch: DataFrame) -> None:
        """Index a batch of documents, all with smaller ids than those indexed before."""
        new = line_hashes(batch, self.least).groupBy("line").agg(
            F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last_doc"))
        for path in self.runs():
            run = read_by_key(self.spark, self.schema, "line", self.buckets, path)
            new = new.join(run.where(F.col("docs") >= self.min_docs).hint("merge"), "line", "left_anti")
        self._put(0, new)

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        path = new_path(self.spark)
        with ordered_buckets(self.spark):
            write_by_key(run, "line", self.buckets, path, grouped=True)
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._merged(full))

    def repeated(self) -> DataFrame:
        """(line, last_doc) of the lines found in at least ``min_docs`` documents."""
        return self._merged(self.runs()).where(F.col("docs") >= self.min_docs).select("line", "last_doc")


def _batches(docs: DataFrame, n: int) -> list[DataFrame]:
    """The documents cut into ``n`` ranges of ids, the latest ids first."""
    cuts = docs.select(F.percentile_approx("doc_id", [i / n for i in range(1, n)])).first()[0] or []
    cuts = sorted(set(cuts), reverse=True)
    if not cuts:
        return [docs]
    inner = [docs.where((F.col("doc_id") > low) & (F.col("doc_id") <= high)) for high, low in zip(cuts, cuts[1:])]
    return [docs.where(F.col("doc_id") > cuts[0]), *inner, docs.where(F.col("doc_id") <= cuts[-1])]


def dedup_lines(docs: DataFrame, least: int = 20, min_docs: int = 3, batches: int = 4, carry: bool = False) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_text, kept_sha256), one row per document.

    Lines are compared without surrounding ASCII blanks and with A-Z in lower
    case. A line of at least ``least`` characters found in at least
    ``min_docs`` documents stays only in the document with the largest id.
    Null and empty texts are one empty line, which stays. Repeats within the
    keeping document stay too. Rows that share a doc_id count as documents of
    their own but keep and lose the same lines. ``carry`` adds the document's
    other columns as ``row``.
    """
    index = LineRuns(docs.sparkSession, least, min_docs)
    for batch in _batches(docs.select("doc_id", "text"), batches):
        index.add(batch)
    lost = (
        line_hashes(docs, least).join(stored(index.repeated()), "line").where("doc_id < last_doc")
        .groupBy("doc_id").agg(F.collect_set("line").alias("lost"))
    )
    schema = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("n_dropped", pa.int64()),
                        ("kept_text", pa.binary()), ("kept_sha256", pa.string())])

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            out = []
            for doc_id, text, gone in rows(batch, "doc_id", "text", "lost"):
                lines, n = text.split(b"\n"), text.count(b"\n") + 1
                if gone:
                    gone = set(gone)
                    lines = [x for x, key in zip(lines, _keys(text.lower().split(b"\n"), least)) if key not in gone]
                    text = b"\n".join(lines)
                out.append((doc_id, n, n - len(lines), text, hashlib.sha256(text).hexdigest()))
            yield with_row(batch, batch_of(schema, *(zip(*out) if out else [[]] * 5)))

    whole = texts(docs, carry).join(lost, "doc_id", "left")
    types = and_row("doc_id bigint, n_lines bigint, n_dropped bigint, kept_text binary, kept_sha256 string", whole)
    return whole.mapInArrow(cut, types).withColumn("kept_text", F.col("kept_text").cast("string"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated lines leaves of every document of ``documents``."""
    return dedup_lines(read_table(spark, root, "documents")).drop("kept_text")
