"""Helpers the corpus operations share: tables, stored intermediates, Arrow rows."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession) -> str:
    """The folder all executors share, as ``spark.checkpoint.dir`` names it.

    Only a session whose executors run in this process may go without the
    setting; it then gets a folder of its own.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
    return sc.getCheckpointDir().rstrip("/")


def new_path(spark: SparkSession) -> str:
    """A path in the shared folder that nothing uses yet."""
    return f"{work_dir(spark)}/stored-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from files that outlive any executor.
    """
    path = new_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, carry: bool = False) -> DataFrame:
    """Just the id and the text as UTF-8 bytes (null: empty), so no other column can clash.

    ``carry`` adds all columns but the text as one column ``row``.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    return docs.select("doc_id", text, *([F.struct(*(c for c in docs.columns if c != "text")).alias("row")] if carry else []))


def with_row(batch: pa.RecordBatch, made: pa.RecordBatch) -> pa.RecordBatch:
    """``made``, which has one row per row of ``batch``, with the column ``row`` if ``batch`` has it."""
    return made.append_column("row", batch.column("row")) if "row" in batch.schema.names else made


def and_row(types: str, docs: DataFrame) -> T.StructType:
    """The columns ``types`` and those that ``docs`` carries in ``row``."""
    return T.StructType(T.StructType.fromDDL(types).fields + [f for f in docs.schema.fields if f.name == "row"])


def with_text(docs: DataFrame, result: DataFrame) -> DataFrame:
    """The columns of ``docs``, taken from the rows of a result that carries them, with its ``kept_text``."""
    new = {"text": F.col("kept_text").alias("text"), "n_chars": F.length("kept_text").cast("bigint").alias("n_chars")}
    return result.select(*(new.get(c, F.col("row")[c].alias(c)) for c in docs.columns))


def rows(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """The rows of a batch as tuples, converted column by column."""
    return zip(*(batch.column(n).to_pylist() for n in names))


def batch_of(schema: pa.Schema, *columns: Iterable) -> pa.RecordBatch:
    """A record batch from columns in the order of ``schema``."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by as few as connect the same nodes: (node, smallest node it reaches)."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    u, v = ends[: len(left)], ends[len(left):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[u], label[v])
        if (label[u] == low).all() and (label[v] == low).all():
            break
        np.minimum.at(label, label[u], low)
        np.minimum.at(label, label[v], low)
        while (label[label] != label).any():
            label = label[label]
    other = label != np.arange(len(nodes))
    return nodes[other], nodes[label[other]]
