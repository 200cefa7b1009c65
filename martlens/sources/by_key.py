"""Tables stored in buckets by a key, so that joins and totals by that key move no rows.

Rows are dealt to buckets by a hash of the key and sorted by it within each.
Tables with as many buckets have equal keys in the same bucket. Spark learns of
the buckets through its catalogue only, so a table is declared there for as
long as it takes to open it; the files stay.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


ORDERED = "spark.sql.legacy.bucketedTableScan.outputOrdering"


@contextmanager
def ordered_buckets(spark: SparkSession) -> Iterator[None]:
    """Plans made inside take buckets as sorted, as they were written, and don't sort them again."""
    before = spark.conf.get(ORDERED)
    spark.conf.set(ORDERED, "true")
    try:
        yield
    finally:
        spark.conf.set(ORDERED, before)


def write_by_key(df: DataFrame, key: str, buckets: int, path: str, grouped: bool = False) -> None:
    """Write ``df`` to the new folder ``path``, one file for each bucket that has rows.

    With ``grouped``, the rows come from a grouping or join by ``key`` and are
    not dealt out again.
    """
    name = f"by_key_{uuid.uuid4().hex}"
    dealt = df if grouped else df.repartition(buckets, key)
    dealt.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")


def read_by_key(spark: SparkSession, schema: T.StructType, key: str, buckets: int, path: str) -> DataFrame:
    """The table that :func:`write_by_key` wrote with the same arguments.

    Don't group a union of such tables by the key as it is: where Spark 4.1 reads
    bare bucketed scans one after the other, it still takes them for grouped and
    leaves equal keys apart. Read the files as plain Parquet for that.
    """
    name = f"by_key_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return df
