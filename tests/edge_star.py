"""A tiny star built by hand, with the awkward rows the analyses must handle:
a repeated order number, a priority with a trailing space and another case,
an order at 10:30, NULL labels, a NULL profit, a zero-sales customer, a
negative line and a shipment without lines.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from martlens.schema import ORDER_DIM, PRODUCT_DIM, SALES_FACT, SHIPMENT_DIM, Star


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


ORDERS = [
    (1, 1, ts("2009-01-01 00:00"), "HIGH"),
    (2, 2, ts("2009-01-03 00:00"), "high "),
    (3, 2, ts("2010-01-03 00:00"), "LOW"),
    (4, 3, ts("2009-01-04 10:30"), None),
    (5, 5, ts("2011-06-01 00:00"), "LOW"),
]

PRODUCTS = [(1, "Tools", "Saws"), (2, "Tools", "Drills"), (3, None, None)]

SHIPMENTS = [
    (1, 1, "AIR", ts("2009-01-02 00:00")),
    (2, 2, "AIR", ts("2009-01-05 00:00")),
    (3, 2, "EXPRESS AIR", ts("2010-01-04 00:00")),
    (4, 3, None, ts("2009-01-05 00:00")),
    (5, 5, "TRUCK", ts("2011-06-01 00:00")),
    (6, 5, "RAIL", ts("2011-06-03 00:00")),
]

LINES = [
    (1, 1, 1, 10, Decimal("1000"), 0.1, 50.0, 100.0, 10.0, 0.5),
    (1, 2, 1, 10, Decimal("999.9999"), 0.0, 10.0, -100.0, 10.0, None),
    (1, 2, 1, 10, Decimal("500"), 0.0, 5.0, 0.0, 5.0, 0.25),
    (2, 1, 2, 20, Decimal("2000"), 0.0, 40.0, 300.0, 20.0, 0.5),
    (3, 2, 3, 20, Decimal("3000"), None, 30.0, -200.0, 30.0, 0.25),
    (4, 3, 4, 30, Decimal("-50"), 0.0, 30.0, None, None, None),
    (5, 1, 5, 40, Decimal("0"), 0.0, None, 0.0, 5.0, 0.5),
]


def edge_star(spark: SparkSession) -> Star:
    return Star(
        spark.createDataFrame(ORDERS, ORDER_DIM),
        spark.createDataFrame(PRODUCTS, PRODUCT_DIM),
        spark.createDataFrame(SHIPMENTS, SHIPMENT_DIM),
        spark.createDataFrame(LINES, SALES_FACT),
    )


def empty_star(spark: SparkSession) -> Star:
    return Star(
        spark.createDataFrame([], ORDER_DIM),
        spark.createDataFrame([], PRODUCT_DIM),
        spark.createDataFrame([], SHIPMENT_DIM),
        spark.createDataFrame([], SALES_FACT),
    )
