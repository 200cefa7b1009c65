"""Declared schemas of the star tables and the raw order batch.

Tables are always read with these schemas, never inferred, so that a changed
source file fails loudly instead of silently changing a type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

ORDER_DIM = T.StructType(
    [
        T.StructField("order_key", T.LongType()),
        T.StructField("order_no", T.LongType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("priority", T.StringType()),
    ]
)

PRODUCT_DIM = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
    ]
)

SHIPMENT_DIM = T.StructType(
    [
        T.StructField("ship_key", T.LongType()),
        T.StructField("order_no", T.LongType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("ship_ts", T.TimestampNTZType()),
    ]
)

SALES_FACT = T.StructType(
    [
        T.StructField("order_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("ship_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("sales", T.DecimalType(19, 4)),
        T.StructField("discount", T.DoubleType()),
        T.StructField("quantity", T.DoubleType()),
        T.StructField("profit", T.DoubleType()),
        T.StructField("shipping_cost", T.DoubleType()),
        T.StructField("base_margin", T.DoubleType()),
    ]
)

ORDER_IMPORT = T.StructType(
    [
        T.StructField("ordid", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_priority", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

SCHEMAS = {
    "order_dim": ORDER_DIM,
    "product_dim": PRODUCT_DIM,
    "shipment_dim": SHIPMENT_DIM,
    "sales_fact": SALES_FACT,
    "order_import": ORDER_IMPORT,
}

# The four tables of the star, dimensions first: the order in which they load.
STAR_TABLES = ("order_dim", "product_dim", "shipment_dim", "sales_fact")

# Columns the target tables declare NOT NULL.
REQUIRED = {
    "order_dim": ("order_key", "order_no", "order_ts"),
    "product_dim": ("product_key",),
    "shipment_dim": ("ship_key", "order_no", "ship_ts"),
    "sales_fact": ("order_key", "product_key", "ship_key", "customer_key", "sales"),
}

# Primary key of each dimension.
PRIMARY_KEYS = {
    "order_dim": "order_key",
    "product_dim": "product_key",
    "shipment_dim": "ship_key",
}

# Foreign keys of the fact: (fact column, parent table, parent column).
FOREIGN_KEYS = (
    ("order_key", "order_dim", "order_key"),
    ("product_key", "product_dim", "product_key"),
    ("ship_key", "shipment_dim", "ship_key"),
)

# Longest text the target tables hold (VARCHAR(30)).
MAX_TEXT_LENGTH = 30

# Range of the target timestamp type (minute precision).
MIN_TIMESTAMP = "1900-01-01 00:00:00"
MAX_TIMESTAMP = "2079-06-06 23:59:00"


def text_columns(table: str) -> tuple[str, ...]:
    """Names of the string columns of a star table."""
    return tuple(
        f.name for f in SCHEMAS[table].fields if isinstance(f.dataType, T.StringType)
    )


@dataclass(frozen=True)
class Star:
    """The four tables of the star schema as DataFrames."""

    order_dim: DataFrame
    product_dim: DataFrame
    shipment_dim: DataFrame
    sales_fact: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}
