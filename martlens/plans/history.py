"""Every version of each order, with the time span in which it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlens.plans.conform import conform_order_import
from martlens.plans.dashboard import one_per_key


def order_versions(orders: DataFrame, batch: DataFrame) -> DataFrame:
    """(order_key, order_no, order_ts, priority, valid_from, valid_to): the versions of every order.

    The first version is the order table's row, valid from any time on, or else the
    order's first row in the raw ``batch``. Every later row of the batch with other
    values starts a new version when it arrives. Rows that don't convert are
    ignored, and so are rows of one order that arrive together but differ.
    """
    values = F.struct("order_no", "order_ts", "priority")
    arrived = (
        conform_order_import(batch).where("NOT violation").groupBy("order_key", F.col("received_at").alias("valid_from"))
        .agg(F.min(values).alias("values"), F.max(values).alias("_other"))
        .where(F.col("values").eqNullSafe(F.col("_other"))).drop("_other")
    )
    first = one_per_key(orders, "order_key").select("order_key", F.lit(None).cast("timestamp_ntz").alias("valid_from"), values.alias("values"))
    # An order has one row for each time at which it was sent again.
    in_time = Window.partitionBy("order_key").orderBy(F.col("valid_from").asc_nulls_first())
    rows = first.unionByName(arrived)
    changed = rows.withColumn("_place", F.row_number().over(in_time)).withColumn("_before", F.lag("values").over(in_time))
    versions = changed.where((F.col("_place") == 1) | ~F.col("values").eqNullSafe(F.col("_before")))
    return versions.select("order_key", "values.*", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def as_of(versions: DataFrame, time: dt.datetime) -> DataFrame:
    """The order table as it was at ``time``: one row for each order known by then."""
    at = F.lit(time).cast("timestamp_ntz")
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(held).drop("valid_from", "valid_to")


ORDER_VERSIONS_SQL = r"""
WITH p AS (
  SELECT order_priority AS priority, received_at,
         TRY_CAST(nullif(regexp_extract(ordid, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS order_key,
         TRY_CAST(nullif(regexp_extract(order_id, '^\s*(-?[0-9]+)\s*$', 1), '') AS BIGINT) AS order_no,
         CAST(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2})?')
              THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d')
                        ELSE try_strptime(order_date, '%Y-%m-%d %H:%M') END END AS TIMESTAMP) AS order_ts
  FROM order_import),
arrived AS (
  SELECT order_key, any_value((order_no, order_ts, priority)) AS v, received_at AS valid_from FROM p
  WHERE order_key IS NOT NULL AND order_no IS NOT NULL AND order_ts IS NOT NULL AND coalesce(length(priority), 0) <= 30
  GROUP BY order_key, received_at HAVING count(DISTINCT (order_no, order_ts, priority)) = 1),
held AS (
  SELECT DISTINCT ON (order_key) order_key, (order_no, order_ts, priority) AS v, NULL::TIMESTAMP AS valid_from
  FROM order_dim ORDER BY order_key, order_no NULLS LAST, order_ts NULLS LAST, priority NULLS LAST),
steps AS (
  SELECT *, row_number() OVER w AS place, lag(v) OVER w AS before FROM (SELECT * FROM held UNION ALL SELECT * FROM arrived)
  WINDOW w AS (PARTITION BY order_key ORDER BY valid_from NULLS FIRST))
SELECT order_key, v[1] AS order_no, v[2] AS order_ts, v[3] AS priority, valid_from,
       lead(valid_from) OVER (PARTITION BY order_key ORDER BY valid_from NULLS FIRST) AS valid_to
FROM steps WHERE place = 1 OR v IS DISTINCT FROM before
"""
