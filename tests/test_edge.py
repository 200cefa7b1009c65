"""Analyses on a hand-built star whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from martlens.plans import customers
from martlens.streaming.order_import import decide_batch
from tests.edge_star import edge_star


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def d(text):
    return dt.date.fromisoformat(text)


def test_busiest_customers(star):
    assert rows(customers.busiest_customer_lines(star)) == [(10, 1)] * 3
    assert rows(customers.busiest_customer_orders(star)) == [(20, 2), (20, 3)]


def test_customer_years(star):
    cum = {(r[0], r[1]): r[3] for r in rows(customers.cumulative_sales(star))}
    assert cum[(20, 2009)] == Decimal("2000") and cum[(20, 2010)] == Decimal("5000")
    run = {(r[0], r[1]): r[3] for r in rows(customers.running_sales(star))}
    assert run == cum
    assert [r[0] for r in rows(customers.customers_in_year(star, 2009))] == [10, 20, 30]
    assert [r[0] for r in rows(customers.customers_only_in_year(star, 2009))] == [10, 30]


def test_tiles_with_fewer_rows_than_tiles(star):
    assert rows(customers.customer_tiles(star, 10)) == [
        (10, Decimal("2499.9999"), 3),
        (20, Decimal("5000"), 4),
        (30, Decimal("-50"), 1),
        (40, Decimal("0"), 2),
    ]


def test_customer_retention_by_year(spark, star):
    # Customer 10 also buys in 2011, skipping 2010: that is not retention.
    extra = spark.createDataFrame(
        [(5, 1, 5, 10, Decimal("7"), 0.0, 1.0, 1.0, 1.0, 0.5)], star.sales_fact.schema
    )
    grown = replace(star, sales_fact=star.sales_fact.union(extra))
    got = [tuple(r) for r in customers.customer_retention_by_year(grown).collect()]
    assert [g[:3] for g in got] == [(2009, 3, 1), (2010, 1, 0), (2011, 2, None)]
    assert got[0][3] == pytest.approx(100.0 / 3)
    assert got[1][3] == 0 and got[2][3] is None


def test_shares(star):
    got = {(r[0], r[1]): r for r in customers.sales_shares(star).collect()}
    assert got[(20, 2009)]["pct_of_customer"] == pytest.approx(40.0)
    assert got[(20, 2010)]["pct_of_customer"] == pytest.approx(60.0)
    assert got[(40, 2011)]["pct_of_customer"] is None
    total = sum(r["pct_of_total"] for r in got.values())
    assert total == pytest.approx(100.0)


def test_stream_decisions_per_delivery(spark):
    schema = T.StructType(
        [
            T.StructField("ordid", T.StringType()),
            T.StructField("order_key", T.LongType()),
            T.StructField("order_no", T.LongType()),
            T.StructField("order_ts", T.TimestampNTZType()),
            T.StructField("priority", T.StringType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("violation", T.BooleanType()),
            T.StructField("_row", T.LongType()),
        ]
    )
    day = dt.datetime(2012, 1, 1)
    t1, t2, t3 = (dt.datetime(2013, 1, 1, h) for h in (1, 2, 3))
    rows = spark.createDataFrame(
        [
            # key 7: conflicting first delivery, then two agreeing copies, then a late copy
            ("7", 7, 70, day, "LOW", t1, False, 0),
            ("7", 7, 71, day, "LOW", t1, False, 1),
            ("7", 7, 70, day, "LOW", t2, False, 2),
            (" 7", 7, 70, day, "LOW", t2, False, 3),
            ("7", 7, 70, day, "LOW", t3, False, 4),
            # keys 1 and 9 are already in the order table
            ("1", 1, 10, day, "LOW", t1, False, 5),
            ("9", 9, 90, day, "LOW", t1, False, 6),
            # key 8: invalid values; then no key at all
            ("8", 8, None, None, "LOW", t1, True, 7),
            ("x", None, 50, day, "LOW", t1, True, 8),
        ],
        schema,
    )
    orders = spark.createDataFrame([(1,), (9,)], "order_key bigint")
    got = {r["ordid"] + str(r["received_at"].hour) + str(r["order_no"]): (r["accepted"], r["reason"])
           for r in decide_batch(rows, orders).collect()}
    assert len(got) == 9
    assert got["7170"] == (False, "conflicting rows for the key")
    assert got["7171"] == (False, "conflicting rows for the key")
    assert got["7270"] == (True, None)
    assert got[" 7270"] == (False, "repeated delivery")
    assert got["7370"] == (False, "key already in the order table")
    assert got["1110"] == (False, "key already in the order table")
    assert got["9190"] == (False, "key already in the order table")
    assert got["81None"] == (False, "invalid values")
    assert got["x150"] == (False, "invalid values")


def test_customer_lines_and_count(star):
    found, count = customers.customer_line_count(star, 10)
    assert found.count() == 3
    assert rows(count) == [(10, 3)]
    _, none = customers.customer_line_count(star, 99)
    assert rows(none) == [(99, 0)]


def test_customer_top_products(star):
    got = rows(customers.customer_top_products(star, 10, 3))
    assert [(r[0], r[2]) for r in got] == [(1, 50.0), (2, 15.0)]
