"""Spark session settings and the shared folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the analyses are planned for: adaptive execution re-plans joins and
# partition counts from measured sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Tables stored in sorted buckets are not sorted again before a join.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def build_session(app: str = "martlens", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (the UI stays off)."""
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for stored intermediates and published tables, which all executors share.

    The checkpoint folder that the cluster names. Only a session whose
    executors run in this process may go without one; it uses the SQL warehouse.
    """
    sc = spark.sparkContext
    if folder := sc.getCheckpointDir():
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str = "stored") -> DataFrame:
    """Write ``df`` once to the shared folder, below ``purpose``, and read it back.

    For results that are read several times; the files outlive lost executors.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
