"""Read the star tables with their declared schemas.

A root folder holds one Parquet file or folder per table, named after it
(``order_dim.parquet`` or ``order_dim``). Declaring the schema keeps Spark
from sampling files to infer it and makes type drift an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlens.schema import SCHEMAS, STAR_TABLES, Star


def table_path(root: str, name: str) -> str:
    """Location of a table under a root folder."""
    root = root.rstrip("/")
    return f"{root}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Path of a table for a file stream source.

    Written as a one-name glob, which a stream source accepts whether the
    table is a single Parquet file or a folder that later files are added to.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str, path: str | None = None) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path or table_path(root, name))


def read_star(spark: SparkSession, root: str) -> Star:
    """Read the four star tables found under ``root``."""
    return Star(*(read_table(spark, root, name) for name in STAR_TABLES))


def read_order_import(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw text batch of orders received after the load."""
    return read_table(spark, root, "order_import")


def register_views(spark: SparkSession, star: Star) -> None:
    """Expose the star tables to SQL under their own names."""
    for name, df in star.tables().items():
        df.createOrReplaceTempView(name)
