"""Fits against numpy, order versions at a given time, and running values over ranges."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from martlens.operators.ranking import in_ranges, with_running
from martlens.plans import history, sql_functions
from martlens.schema import ORDER_DIM, ORDER_IMPORT
from martlens.sources.star import read_star


def next_year(series: dict[int, float], first: int, last: int) -> list[float]:
    """A trend and a level for each month of the year, fitted together."""
    t = np.arange(first, last + 1)
    wanted = np.arange(last + 1, last + 13)
    columns = lambda t: np.column_stack([t - first, *((t % 12 == m).astype(float) for m in range(12))])
    fit = np.linalg.lstsq(columns(t), np.array([series.get(m, 0.0) for m in t]), rcond=None)[0]
    return (columns(wanted) @ fit).tolist()


def test_orders_at_any_time(spark):
    day = lambda d: dt.datetime(2013, 1, d)
    orders = spark.createDataFrame([(1, 1, day(1), "a"), (2, 2, day(1), None)], ORDER_DIM)
    # Made up for the test: a correction, the same again, a way back, a conflict, and an order that is new.
    batch = [("1", "1", "2013-01-01", "b", day(2)), ("1", "1", "2013-01-01", "b", day(3)), ("1", "1", "2013-01-01", "a", day(4)),
             ("2", "2", "2013-01-01", "x", day(2)), ("2", "2", "2013-01-01", "y", day(2)), ("3", "3", "2013-01-01", "a", day(3))]
    versions = history.order_versions(orders, spark.createDataFrame(batch, ORDER_IMPORT))
    at = lambda time: {r["order_key"]: r["priority"] for r in history.as_of(versions, time).collect()}
    assert at(dt.datetime(2000, 1, 1)) == {1: "a", 2: None}
    assert at(day(2)) == {1: "b", 2: None}
    assert at(day(3)) == {1: "b", 2: None, 3: "a"}
    assert at(day(9)) == {1: "a", 2: None, 3: "a"}
    assert versions.count() == 5


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_running_values_over_ranges(spark, partitions):
    rng, rows = random.Random(3), []
    for group in "aaaaaaab":  # one group has most rows
        rows += [(group, rng.randint(0, 40), rng.randint(-9, 9)) for _ in range(60)]
    rows = [(g, i, v) for i, (g, _, v) in enumerate(rows)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        ranges = in_ranges(spark.createDataFrame(rows, "g string, i int, v int"), ["g"], ["i"])
        for name, merge in (("sum", sum), ("min", min), ("max", max)):
            from pyspark.sql import functions as F
            got = {r["i"]: r["x"] for r in with_running(ranges, ["g"], name, x=F.col("v")).collect()}
            assert got == {i: merge(w for h, j, w in rows if h == g and j <= i) for g, i, _ in rows}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_large_n_is_not_numbered_in_one_task(spark, sf001):
    star = read_star(spark, sf001)
    for call, whole in ((sql_functions.sql_customer_top_products, 1000), (sql_functions.sql_mode_top_products, "%")):
        top = call(spark, star, whole, 5000)
        plan = top._jdf.queryExecution().optimizedPlan().toString()
        shares = [line for line in plan.splitlines() if "Window [row_number()" in line]
        assert len(shares) == 2 and "pmod" in shares[1] or "_w0" in shares[1], plan
        every = call(spark, star, whole, 10**6).collect()
        assert top.collect() == every[:5000]
