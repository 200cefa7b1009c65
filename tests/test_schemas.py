"""Every job returns the columns and types that its readers rely on."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from martlens import jobs

COLUMNS = {
    "append_order_batch": "order_key bigint, order_no bigint, order_ts timestamp_ntz, priority string",
    "apply_order_corrections": "order_key bigint, order_no bigint, order_ts timestamp_ntz, priority string, received_at timestamp_ntz",
    "approx_customer_count": "customers double",
    "approx_customer_sales_deciles": "decile int, cutoff decimal(38,4)",
    "busiest_customer_lines": "customer_key bigint, order_key bigint",
    "busiest_customer_orders": "customer_key bigint, order_key bigint",
    "calendar_gaps": "day date",
    "category_margins": "category string, sales decimal(38,4), profit double, margin double",
    "check_columns": "table_name string, column_name string, required boolean, null_count bigint, too_long bigint",
    "check_foreign_key": "fk string, key_value bigint, lines bigint",
    "check_primary_key": "table_name string, key_value bigint, n bigint",
    "clean_star": "table_name string, rows_read bigint, rows_kept bigint, null_required bigint, repeated_key bigint, missing_parent bigint",
    "conform_order_import": "ordid string, order_key bigint, order_no bigint, order_ts timestamp_ntz, priority string, received_at timestamp_ntz, violation boolean",
    "conform_types": "order_key bigint, order_no bigint, order_ts timestamp_ntz, priority string, violation boolean",
    "cumulative_sales": "customer_key bigint, year int, sales decimal(38,4), running_sales decimal(38,4)",
    "customer_line_count": "customer_key bigint, lines bigint",
    "customer_lines": "order_key bigint, customer_key bigint",
    "customer_lines_by_year": "customer_key bigint, count_2009 bigint, count_2010 bigint, count_2011 bigint, count_2012 bigint",
    "customer_segments": "customer_key bigint, orders bigint, sales decimal(38,4), last_order date, segment int",
    "customer_sketches": "month date, customers bigint, customers_in_span bigint",
    "customer_tiles": "customer_key bigint, sales decimal(38,4), tile int",
    "customer_top_products": "product_key bigint, customer_key bigint, quantity double, sales decimal(38,4), profit double",
    "customer_year_sales": "customer_key bigint, year int, sales decimal(38,4)",
    "customers_in_year": "customer_key bigint, year int, sales decimal(38,4)",
    "customers_only_in_year": "customer_key bigint, year int, sales decimal(38,4)",
    "dashboard_extract": "order_key bigint, product_key bigint, ship_key bigint, customer_key bigint, sales decimal(19,4), discount double, quantity double, profit double, shipping_cost double, base_margin double, order_no bigint, order_ts timestamp_ntz, priority string, category string, sub_category string, ship_mode string, ship_ts timestamp_ntz",
    "days_without_orders": "day date, order_no bigint",
    "discount_effect": "category string, lines bigint, effect double",
    "duplicate_orders": "order_no bigint, n bigint",
    "fact_stream_customer_year_sales": "customer_key bigint, year int, sales decimal(38,4)",
    "largest_orders": "order_key bigint, max_quantity double",
    "largest_orders_page": "order_key bigint, max_quantity double",
    "largest_orders_with_ties": "order_key bigint, max_quantity double",
    "load_star": "table_name string, check string, violations bigint",
    "mode_top_products": "product_key bigint, ship_mode string, quantity double, sales decimal(38,4), profit double",
    "most_profitable_products": "product_key bigint, profit double",
    "number_duplicates": "order_key bigint, order_no bigint, order_ts timestamp_ntz, priority string, row_num bigint",
    "order_import_stream": "order_key bigint, order_no bigint, order_ts timestamp_ntz, priority string, received_at timestamp_ntz",
    "order_number_gaps": "gap_start bigint, gap_end bigint",
    "order_number_groups": "range_start bigint, range_end bigint",
    "order_number_islands": "range_start bigint, range_end bigint",
    "order_profitability": "order_key bigint, profit double, label string",
    "orders_as_of": "order_key bigint, order_no bigint, order_ts timestamp_ntz, priority string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    "orders_by_year": "count_2009 bigint, count_2010 bigint, count_2011 bigint, count_2012 bigint",
    "overview": "first_order_ts timestamp_ntz, last_order_ts timestamp_ntz, order_rows bigint, max_order_key bigint, product_rows bigint, max_product_key bigint, shipment_rows bigint, max_ship_key bigint, customers bigint, total_sales decimal(38,4), total_profit double, total_shipping_cost double, avg_margin double",
    "priority_order_totals": "order_key bigint, sales decimal(38,4), profit double",
    "priority_shares": "priority string, total_orders bigint, n bigint, pct double",
    "product_recommendations": "customer_key bigint, rank int, product_key bigint, score double",
    "products_bought_together": "product_a bigint, product_b bigint, orders bigint, orders_a bigint, orders_b bigint, lift double",
    "refresh_star": "table_name string, rows_staged bigint, orders_corrected bigint, orders_appended bigint, rows_published bigint",
    "reorder_time": "days int, at_risk bigint, reordered bigint, still_waiting double",
    "return_rate_by_category": "category string, year int, lines bigint, returns bigint, return_rate double",
    "returns_matched_to_sales": "customer_key bigint, product_key bigint, return_order bigint, sale_order bigint, quantity decimal(38,4)",
    "running_sales": "customer_key bigint, year int, sales decimal(38,4), running_sales decimal(38,4)",
    "sales_cube": "category string, year int, ship_mode string, all_categories boolean, all_years boolean, all_modes boolean, lines bigint, orders bigint, customers bigint, sales decimal(38,4), profit double",
    "sales_forecast": "category string, month date, sales double",
    "sales_histogram": "n bigint, band bigint",
    "sales_shares": "customer_key bigint, year int, sales decimal(38,4), total_sales decimal(38,4), customer_sales decimal(38,4), pct_of_total double, pct_of_customer double",
    "ship_mode_costs": "ship_mode string, sales decimal(38,4), profit double, avg_discount double, avg_margin double, shipping_cost double, cost_to_sales double, cost_to_profit double",
    "shipment_backlog_by_month": "month date, orders bigint, unshipped bigint",
    "shipping_lag": "order_no bigint, order_ts timestamp_ntz, ship_ts timestamp_ntz, lag_days int",
    "sql_customer_top_products": "product_key bigint, customer_key bigint, quantity double, sales decimal(38,4), profit double",
    "sql_mode_top_products": "product_key bigint, ship_mode string, quantity double, sales decimal(38,4), profit double",
    "star_by_order": "order_key bigint, order_no bigint, order_ts timestamp_ntz, priority string, lines bigint, sales decimal(38,4), profit double",
    "top_products_per_mode": "ship_mode string, product_key bigint, profit double",
    "unprofitable_subcategories": "sub_category string, sales decimal(38,4), profit double, margin double",
    "unusual_sales_days": "day date, sales decimal(38,4), usual double, deviation double",
    "yearly_sales_update": "customer_key bigint, year int, sales decimal(38,4)",
}


@pytest.mark.parametrize("name", sorted(COLUMNS))
def test_columns_and_types(spark, odd_dir, name):
    wanted = T.StructType.fromDDL(COLUMNS[name])
    got = getattr(jobs, name)(spark, odd_dir).schema
    assert [(f.name, f.dataType) for f in got] == [(f.name, f.dataType) for f in wanted]
