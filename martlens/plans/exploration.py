"""Run the whole exploration and write every analysis result as its own table.

customer_year_sales, which six analyses read, is written first and read back,
so its join and aggregation run once and later plans start from a stored
table instead of a long lineage. Every other result is written next to it in
the same run folder; the run's summary lists each table with its row count.
The analyses are independent Spark jobs, so several are submitted at once and
share the cluster's cores.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martlens.plans import conform, cube, customers, lines, orders, overview, products, quality, recommendations, returns
from martlens.plans import segments, shipping, timing, trends
from martlens.schema import Star
from martlens.sources.values import literal_rows

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("analysis", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
    ]
)


def analyses(cys: DataFrame) -> dict[str, Callable[[Star], DataFrame]]:
    """Every analysis with its default arguments, reading the stored yearly sales."""
    return {
        "overview": overview.overview,
        "duplicate_orders": orders.duplicate_orders,
        "number_duplicates": orders.number_duplicates,
        "largest_orders_page": lines.largest_orders_page,
        "largest_orders": lines.largest_orders,
        "largest_orders_with_ties": lines.largest_orders_with_ties,
        "shipping_lag": shipping.shipping_lag,
        "ship_mode_costs": shipping.ship_mode_costs,
        "ship_mode_lag_profile": shipping.ship_mode_lag_profile,
        "shipment_backlog_by_month": shipping.shipment_backlog_by_month,
        "category_margins": products.category_margins,
        "category_year_margins": products.category_year_margins,
        "unprofitable_subcategories": products.unprofitable_subcategories,
        "products_bought_together": products.products_bought_together,
        "product_recommendations": recommendations.product_recommendations,
        "discount_effect": trends.discount_effect,
        "sales_forecast": trends.sales_forecast,
        "sales_cube": cube.sales_cube,
        "return_rate_by_category": returns.return_rate_by_category,
        "returns_matched_to_sales": returns.returns_matched_to_sales,
        "reorder_time": timing.reorder_time,
        "unusual_sales_days": timing.unusual_sales_days,
        "days_without_orders": orders.days_without_orders,
        "calendar_gaps": orders.calendar_gaps,
        "busiest_customer_lines": customers.busiest_customer_lines,
        "busiest_customer_orders": customers.busiest_customer_orders,
        "priority_order_totals": lines.priority_order_totals,
        "cumulative_sales": lambda star: customers.cumulative_sales(star, cys),
        "running_sales": lambda star: customers.running_sales(star, cys),
        "customers_in_year": lambda star: customers.customers_in_year(star, cys=cys),
        "customers_only_in_year": lambda star: customers.customers_only_in_year(star, cys=cys),
        "customer_top_products": customers.customer_top_products,
        "mode_top_products": shipping.mode_top_products,
        "top_products_per_mode": shipping.top_products_per_mode,
        "orders_by_year": orders.orders_by_year,
        "customer_lines_by_year": customers.customer_lines_by_year,
        "customer_tiles": lambda star: customers.customer_tiles(star, cys=cys),
        "approx_customer_count": customers.approx_customer_count,
        "approx_customer_sales_deciles": lambda star: customers.approx_customer_sales_deciles(star, cys=cys),
        "customer_retention_by_year": customers.customer_retention_by_year,
        "customer_segments": segments.customer_segments,
        "sales_shares": lambda star: customers.sales_shares(star, cys),
        "order_number_groups": orders.order_number_groups,
        "order_number_islands": orders.order_number_islands,
        "order_number_gaps": orders.order_number_gaps,
        "customer_lines": customers.customer_lines,
        "customer_line_count": lambda star: customers.customer_line_count(star)[1],
        "sales_histogram": lines.sales_histogram,
        "order_profitability": lines.order_profitability,
        "most_profitable_products": lines.most_profitable_products,
        "priority_shares": orders.priority_shares,
        "conform_types": lambda star: conform.conform_types(star.order_dim),
        "check_columns": quality.check_columns,
        "check_primary_key": quality.check_primary_key,
        "check_foreign_key": quality.check_foreign_key,
    }


def exploration_run(spark: SparkSession, star: Star, target: str, parallelism: int = 4) -> DataFrame:
    """Write every analysis of ``star`` under a fresh run folder in ``target``.

    Returns one row per written table: analysis, rows and path. Up to
    ``parallelism`` analyses run at the same time. Most join the sales lines to
    their orders, which moves no rows if the star is stored by order key (see
    :mod:`martlens.plans.by_order`).
    """
    run = f"{target.rstrip('/')}/{uuid.uuid4().hex}"

    def store(name: str, df: DataFrame) -> tuple[str, int, str]:
        path = f"{run}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count(), path

    first = store("customer_year_sales", customers.year_totals(star))
    cys = spark.read.parquet(first[2])
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(lambda n=name, a=analysis: store(n, a(star)))
                   for name, analysis in analyses(cys).items()]
        written = [first, *(f.result() for f in futures)]
    return literal_rows(spark, written, SUMMARY_SCHEMA)
