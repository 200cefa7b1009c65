"""Ready-to-run jobs: each reads the star under a root folder and returns one
analysis with its default arguments.

Every function takes (spark, root), where root holds one Parquet table per
name (``order_dim``, ``product_dim``, ``shipment_dim``, ``sales_fact`` and,
for the batch jobs, ``order_import``). Jobs that write (loads, appends,
streams, the exploration run) write under the cluster-shared folder named by
the session (see :func:`martlens.session.shared_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.plans import by_order, cleaning, conform, cube, customers, dashboard, exploration, history, lines, orders, overview as overview_plan
from martlens.plans import products, quality, recommendations, refresh, returns, segments, shipping, sketches, sql_functions, timing, trends, yearly_update
from martlens.schema import Star
from martlens.session import new_run_dir, shared_dir, stored
from martlens.sources.star import read_order_import, read_star, stream_path, table_path
from martlens.streaming import fact_totals, order_import


def _with_yearly_sales(spark: SparkSession, root: str) -> tuple[Star, DataFrame]:
    """The star, and the view customer_year_sales that the yearly analyses read."""
    star = read_star(spark, root)
    return star, customers.register_customer_year_sales(spark, star)


def customer_year_sales(spark: SparkSession, root: str) -> DataFrame:
    _, yearly = _with_yearly_sales(spark, root)
    return yearly.orderBy(F.col("customer_key").asc_nulls_first(), "year")


def cumulative_sales(spark: SparkSession, root: str) -> DataFrame:
    return customers.cumulative_sales(*_with_yearly_sales(spark, root))


def running_sales(spark: SparkSession, root: str) -> DataFrame:
    return customers.running_sales(*_with_yearly_sales(spark, root))


def customers_in_year(spark: SparkSession, root: str) -> DataFrame:
    return customers.customers_in_year(read_star(spark, root))


def customers_only_in_year(spark: SparkSession, root: str) -> DataFrame:
    star, yearly = _with_yearly_sales(spark, root)
    return customers.customers_only_in_year(star, cys=yearly)


def customer_top_products(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_top_products(read_star(spark, root))


def sql_customer_top_products(spark: SparkSession, root: str) -> DataFrame:
    return sql_functions.sql_customer_top_products(spark, read_star(spark, root))


def busiest_customer_lines(spark: SparkSession, root: str) -> DataFrame:
    return customers.busiest_customer_lines(read_star(spark, root))


def busiest_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    return customers.busiest_customer_orders(read_star(spark, root))


def customer_lines(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_lines(read_star(spark, root))


def customer_line_count(spark: SparkSession, root: str) -> DataFrame:
    """How many lines the customer has; the lines themselves are the view customer_lines."""
    lines_of, count = customers.customer_line_count(read_star(spark, root))
    lines_of.createOrReplaceTempView("customer_lines")
    return count


def customer_lines_by_year(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_lines_by_year(read_star(spark, root))


def customer_tiles(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_tiles(read_star(spark, root))


def customer_retention_by_year(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_retention_by_year(read_star(spark, root))


def sales_shares(spark: SparkSession, root: str) -> DataFrame:
    return customers.sales_shares(*_with_yearly_sales(spark, root))


def approx_customer_count(spark: SparkSession, root: str) -> DataFrame:
    return customers.approx_customer_count(read_star(spark, root))


def approx_customer_sales_deciles(spark: SparkSession, root: str) -> DataFrame:
    return customers.approx_customer_sales_deciles(read_star(spark, root))


def overview(spark: SparkSession, root: str) -> DataFrame:
    return overview_plan.overview(read_star(spark, root))


def duplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.duplicate_orders(read_star(spark, root))


def number_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return orders.number_duplicates(read_star(spark, root))


def days_without_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.days_without_orders(read_star(spark, root))


def calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    return orders.calendar_gaps(read_star(spark, root))


def order_number_groups(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_number_groups(read_star(spark, root))


def order_number_islands(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_number_islands(read_star(spark, root))


def order_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_number_gaps(read_star(spark, root))


def orders_by_year(spark: SparkSession, root: str) -> DataFrame:
    return orders.orders_by_year(read_star(spark, root))


def priority_shares(spark: SparkSession, root: str) -> DataFrame:
    return orders.priority_shares(read_star(spark, root))


def largest_orders_page(spark: SparkSession, root: str) -> DataFrame:
    return lines.largest_orders_page(read_star(spark, root))


def largest_orders(spark: SparkSession, root: str) -> DataFrame:
    return lines.largest_orders(read_star(spark, root))


def largest_orders_with_ties(spark: SparkSession, root: str) -> DataFrame:
    return lines.largest_orders_with_ties(read_star(spark, root))


def order_profitability(spark: SparkSession, root: str) -> DataFrame:
    return lines.order_profitability(read_star(spark, root))


def sales_histogram(spark: SparkSession, root: str) -> DataFrame:
    return lines.sales_histogram(read_star(spark, root))


def most_profitable_products(spark: SparkSession, root: str) -> DataFrame:
    return lines.most_profitable_products(read_star(spark, root))


def priority_order_totals(spark: SparkSession, root: str) -> DataFrame:
    return lines.priority_order_totals(read_star(spark, root))


def category_margins(spark: SparkSession, root: str) -> DataFrame:
    return products.category_margins(read_star(spark, root))


def category_year_margins(spark: SparkSession, root: str) -> DataFrame:
    return products.category_year_margins(read_star(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return products.products_bought_together(read_star(spark, root))


def unprofitable_subcategories(spark: SparkSession, root: str) -> DataFrame:
    return products.unprofitable_subcategories(read_star(spark, root))


def shipping_lag(spark: SparkSession, root: str) -> DataFrame:
    return shipping.shipping_lag(read_star(spark, root))


def ship_mode_costs(spark: SparkSession, root: str) -> DataFrame:
    return shipping.ship_mode_costs(read_star(spark, root))


def ship_mode_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    return shipping.ship_mode_lag_profile(read_star(spark, root))


def shipment_backlog_by_month(spark: SparkSession, root: str) -> DataFrame:
    return shipping.shipment_backlog_by_month(read_star(spark, root))


def mode_top_products(spark: SparkSession, root: str) -> DataFrame:
    return shipping.mode_top_products(read_star(spark, root))


def sql_mode_top_products(spark: SparkSession, root: str) -> DataFrame:
    return sql_functions.sql_mode_top_products(spark, read_star(spark, root))


def top_products_per_mode(spark: SparkSession, root: str) -> DataFrame:
    return shipping.top_products_per_mode(read_star(spark, root))


def check_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_columns(read_star(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_key(read_star(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_key(read_star(spark, root))


def load_star(spark: SparkSession, root: str) -> DataFrame:
    """Validate the star under root and publish it as ``star`` in the shared folder, in place of the one before."""
    return quality.load_star(spark, root, f"{shared_dir(spark)}/star")


def clean_star(spark: SparkSession, root: str) -> DataFrame:
    """Write root's star so that the load accepts it; return what was kept and set aside."""
    return cleaning.clean_star(spark, read_star(spark, root), new_run_dir(spark, "clean_star"))


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Converted order rows; the view conform_types_report has the number of those with a violation."""
    rows = stored(conform.conform_types(read_star(spark, root).order_dim))
    rows.agg(F.count_if("violation").alias("violations")).createOrReplaceTempView("conform_types_report")
    return rows


def conform_order_import(spark: SparkSession, root: str) -> DataFrame:
    return conform.conform_order_import(read_order_import(spark, root))


def append_order_batch(spark: SparkSession, root: str) -> DataFrame:
    """Append the raw batch under root to a fresh order table built on root's orders."""
    run = new_run_dir(spark, "order_batch")
    table = conform.OrderTable(base=table_path(root, "order_dim"), appended=f"{run}/appended")
    return conform.append_order_batch(
        spark, read_order_import(spark, root), table, f"{run}/rejected", f"{run}/classified"
    )


def apply_order_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Correct an order table built on root's orders by the raw batch under root."""
    run = new_run_dir(spark, "order_corrections")
    table = conform.OrderTable(table_path(root, "order_dim"), f"{run}/appended", f"{run}/changes")
    return conform.apply_order_corrections(spark, read_order_import(spark, root), table)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return segments.customer_segments(read_star(spark, root))


def dashboard_extract(spark: SparkSession, root: str) -> DataFrame:
    """Write all sales lines with their details as one table for dashboards, and return it."""
    return stored(dashboard.dashboard_extract(read_star(spark, root)), "dashboard")


def exploration_run(spark: SparkSession, root: str) -> DataFrame:
    """Write every analysis of the star under root as its own table."""
    star = by_order.ordered_star(read_star(spark, root), new_run_dir(spark, "by_order"))
    return exploration.exploration_run(spark, star, new_run_dir(spark, "exploration"))


def fact_stream_customer_year_sales(spark: SparkSession, root: str) -> DataFrame:
    """Stream root's sales lines into customer-year totals; return the final totals."""
    run = new_run_dir(spark, "fact_stream")
    query = fact_totals.start_customer_year_totals(
        spark,
        stream_path(root, "sales_fact"),
        read_star(spark, root).order_dim,
        f"{run}/totals",
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return fact_totals.current_totals(spark, f"{run}/totals")


def order_import_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream root's raw order batch into the order table; return the appended orders."""
    run = new_run_dir(spark, "order_stream")
    table = conform.OrderTable(base=table_path(root, "order_dim"), appended=f"{run}/appended")
    query = order_import.start_order_import(
        spark, stream_path(root, "order_import"), table, f"{run}/decisions", f"{run}/checkpoint")
    query.awaitTermination()
    order_import.finish_order_import(spark, table, f"{run}/decisions", f"{run}/checkpoint")
    return order_import.appended_orders(spark, f"{run}/decisions")


def refresh_star(spark: SparkSession, root: str) -> DataFrame:
    """Take root's order batch into the star published in the shared folder, and renew all that is made from it."""
    return refresh.refresh_star(spark, root, f"{shared_dir(spark)}/star", new_run_dir(spark, "refresh"))


def orders_as_of(spark: SparkSession, root: str) -> DataFrame:
    """All versions of the orders under root; ``history.as_of`` reads the order table as of any time from them."""
    return history.order_versions(read_star(spark, root).order_dim, read_order_import(spark, root))


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Write sales by category, year and ship mode with all subtotals, and return them."""
    return stored(cube.sales_cube(read_star(spark, root)), "sales_cube")


def returns_matched_to_sales(spark: SparkSession, root: str) -> DataFrame:
    return returns.returns_matched_to_sales(read_star(spark, root))


def return_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    return returns.return_rate_by_category(read_star(spark, root))


def reorder_time(spark: SparkSession, root: str) -> DataFrame:
    return timing.reorder_time(read_star(spark, root))


def unusual_sales_days(spark: SparkSession, root: str) -> DataFrame:
    return timing.unusual_sales_days(read_star(spark, root))


def discount_effect(spark: SparkSession, root: str) -> DataFrame:
    return trends.discount_effect(read_star(spark, root))


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    return trends.sales_forecast(read_star(spark, root))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommendations.product_recommendations(read_star(spark, root))


def star_by_order(spark: SparkSession, root: str) -> DataFrame:
    """Store orders and sales lines by order key, and return every order with its totals from there."""
    star = read_star(spark, root)
    return by_order.order_totals(by_order.ordered_star(star, new_run_dir(spark, "by_order")))


def yearly_sales_update(spark: SparkSession, root: str) -> DataFrame:
    """Bring yearly sales of the staged star up to date with its corrected and cleaned load."""
    run, staged = new_run_dir(spark, "yearly_sales"), read_star(spark, root)
    buckets = by_order.bucket_count(staged)
    before = by_order.store_by_order(yearly_update.needed(staged), f"{run}/before", buckets)
    totals = stored(yearly_update.yearly_totals(before))
    table = conform.OrderTable(table_path(root, "order_dim"), f"{run}/appended", f"{run}/changes")
    conform.apply_order_corrections(spark, read_order_import(spark, root), table)
    cleaning.clean_star(spark, Star(table.read(spark), staged.product_dim, staged.shipment_dim, staged.sales_fact), f"{run}/cleaned")
    after = by_order.store_by_order(yearly_update.needed(read_star(spark, f"{run}/cleaned/clean")), f"{run}/after", buckets)
    return yearly_update.yearly_sales(yearly_update.updated_totals(totals, yearly_update.yearly_changes(before, after)))


def customer_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Store a sketch of each month's customers; return those active in every month and in the year up to it."""
    return sketches.active_customers(stored(sketches.monthly_sketches(read_star(spark, root)), "customer_sketches"))
