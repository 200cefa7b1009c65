"""Distinct customers of any span of months, from one small sketch a month.

Counts of distinct customers can't be added up over months, but sketches can be
merged. Stored once, they answer for any span without reading the sales lines.
With the default size an estimate's standard error is about 0.8 %.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlens.functions.columns import PLACEHOLDER
from martlens.plans.customers import dated_lines
from martlens.schema import Star


def monthly_sketches(star: Star, size: int = 14) -> DataFrame:
    """(month, customers): a sketch of 2^``size`` bytes of the customers who ordered in each month.

    Lines of orders without a known date are left out.
    """
    known = dated_lines(star).where(F.col("order_ts") != F.lit(PLACEHOLDER).cast("timestamp_ntz"))
    return known.groupBy(F.trunc("order_ts", "month").alias("month")).agg(F.hll_sketch_agg("customer_key", size).alias("customers"))


def customers_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(customers), one row: about how many customers ordered from the month of ``first`` to that of ``last``."""
    span = F.col("month").between(F.trunc(F.lit(first), "month"), F.lit(last))
    merged = sketches.where(span).agg(F.hll_union_agg("customers").alias("merged"))
    return merged.select(F.coalesce(F.hll_sketch_estimate("merged"), F.lit(0)).alias("customers"))


def active_customers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """(month, customers, customers_in_span): customers of every month, and of the ``months`` months up to it.

    Months run from the first to the last with sales, those without included.
    """
    bounds = sketches.agg(F.min("month").alias("low"), F.max("month").alias("high"))
    every = bounds.where("low IS NOT NULL").select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("month"), "high")
    # A month's sketch counts for itself and for the months after it.
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    spans = (
        sketches.select(F.col("month").alias("of"), "customers", later.alias("ahead"))
        .groupBy(F.add_months("of", F.col("ahead")).alias("month"))
        .agg(F.hll_union_agg("customers").alias("merged"), F.max(F.when(F.col("ahead") == 0, F.col("customers"))).alias("own"))
    )
    count = lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))
    return every.join(spans, "month", "left").select("month", count("own").alias("customers"), count("merged").alias("customers_in_span")).orderBy("month")
