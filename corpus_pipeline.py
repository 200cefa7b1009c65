"""From raw documents to packed training sequences, in stages that can be rerun one by one.

Each stage takes the documents that the one before it kept and returns
documents again; the last returns the training sequences. What a stage returns
is written before the next one starts, so a lost executor costs no more than
part of a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.common import read_table, stored, with_text
from martlens.llm.line_dedup import dedup_lines
from martlens.llm.packing import pack
from martlens.llm.quality_rules import apply_policy, rule_ledger
from martlens.llm.simhash import near_duplicates
from martlens.llm.suffix_dedup import remove_repeats


def _numbered(docs: DataFrame) -> DataFrame:
    """(doc_id, text, original): a number of its own for every row, as rows can share a doc_id.

    ``original`` holds the other columns. Stored, so that the numbers stay the same.
    """
    others = F.struct(*(c for c in docs.columns if c != "text"))
    return stored(docs.select(F.monotonically_increasing_id().alias("doc_id"), "text", others.alias("original")))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that fail no rule of the current quality policy."""
    return apply_policy(rule_ledger(docs, carry=True)).where("kept").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that later documents repeat."""
    return with_text(docs, dedup_lines(docs, carry=True))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row, of those with the smallest id, of every group of near copies."""
    numbered = _numbered(docs)
    ids = numbered.select("doc_id", F.col("original.doc_id").alias("id"))
    first = near_duplicates(numbered).join(ids, "doc_id").groupBy("component_id").agg(F.min(F.struct("id", "doc_id")).alias("first"))
    kept = numbered.join(first.select("first.doc_id"), "doc_id", "left_semi")
    return kept.select(*(F.col("text") if c == "text" else F.col("original")[c].alias(c) for c in docs.columns))


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the strings of 250 bytes or more that occur more than once.

    Passages of over 50 words are at least as long.
    """
    left = remove_repeats(_numbered(docs), length=250, carry=True)
    return with_text(docs, left.withColumn("row", F.col("row.original")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where every piece of every document goes in the training sequences."""
    return pack(docs)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("repeated strings", drop_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
