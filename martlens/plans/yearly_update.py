"""Yearly sales brought up to date after a load from what the load changed.

Totals are kept with the number of lines behind them. Two loads are compared
order by order: lines count up in the new load and down in the old one, and
what doesn't cancel out is added to the totals. Sums are exact, so the result is
that of adding up the new load from scratch. With both loads stored by order
key (see :mod:`martlens.plans.by_order`) the comparison moves no rows, and only
changed orders reach the totals.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlens.functions.columns import MONEY
from martlens.plans.customers import dated_lines
from martlens.schema import Star

SUMS = ("sales", "lines", "lines_with_sales")


def needed(star: Star) -> Star:
    """The star with the columns of orders and sales lines that yearly sales are made from."""
    return replace(star, order_dim=star.order_dim.select("order_key", "order_ts"), sales_fact=star.sales_fact.select("order_key", "customer_key", "sales"))


def _summed(rows: DataFrame, *keys: str | Column) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(c).cast(MONEY if c == "sales" else "bigint").alias(c) for c in SUMS))


def _entries(star: Star, sign: int = 1) -> DataFrame:
    """Every dated sales line as an entry that adds it to the totals or, with ``sign`` -1, takes it off."""
    # Under a name of its own the key stays known as what the union of two loads is stored by. This needs the
    # joins below the union: Spark reads a union of bare bucketed scans one after the other, yet takes it for grouped.
    return dated_lines(star).select(
        F.col("order_key").alias("of_order"), "customer_key", F.year("order_ts").alias("year"), (F.col("sales") * sign).cast(MONEY).alias("sales"),
        F.lit(sign).alias("lines"), F.when(F.col("sales").isNotNull(), sign).otherwise(0).alias("lines_with_sales"))


def yearly_totals(star: Star) -> DataFrame:
    """(customer_key, year, sales, lines, lines_with_sales): totals in the form that can be updated."""
    return _summed(_entries(star), "customer_key", "year")


def yearly_changes(before: Star, after: Star) -> DataFrame:
    """What to add to the totals of ``before`` to get those of ``after``, in the same columns."""
    by_order = _summed(_entries(after).unionByName(_entries(before, -1)), "of_order", "customer_key", "year")
    changed = (F.col("lines") != 0) | (F.col("lines_with_sales") != 0) | (F.col("sales") != 0)
    return _summed(by_order.where(changed), "customer_key", "year")


def updated_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """The totals after the changes, without customer-years that have no line left."""
    return _summed(totals.unionByName(changes), "customer_key", "year").where("lines != 0")


def yearly_sales(totals: DataFrame) -> DataFrame:
    """(customer_key, year, sales), as ``customer_year_sales`` has them; NULL sales where no line has any."""
    return totals.select("customer_key", "year", F.when(F.col("lines_with_sales") != 0, F.col("sales")).alias("sales"))
