"""SQL surface: the star tables and customer_year_sales as views, and two
parameterised table functions callable from Spark SQL.

``customer_top_products(customer, n)`` and ``mode_top_products(pattern, n)``
are SQL table functions. A table function cannot take LIMIT from a
parameter, so the body keeps ``row_number() <= n``, first within each of 64
shares of the products and then among what is left, so that no task numbers all
rows however large n is. The pattern form can be called laterally with a column
as its pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlens.plans.customers import CUSTOMER_TOP_PRODUCTS_SQL, register_customer_year_sales
from martlens.plans.shipping import MODE_TOP_PRODUCTS_SQL
from martlens.schema import Star
from martlens.sources.star import register_views

CUSTOMER_TOP_PRODUCTS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION customer_top_products(customer BIGINT, n INT)
RETURNS TABLE (product_key BIGINT, customer_key BIGINT, quantity DOUBLE,
               sales DECIMAL(38,4), profit DOUBLE)
RETURN
SELECT product_key, customer_key, quantity, sales, profit FROM (
  SELECT product_key, customer_key, quantity, sales, profit,
         row_number() OVER (ORDER BY quantity DESC NULLS LAST, product_key ASC NULLS FIRST) AS rn
  FROM (
    SELECT *, row_number() OVER (PARTITION BY pmod(hash(product_key), 64)
                                 ORDER BY quantity DESC NULLS LAST, product_key ASC NULLS FIRST) AS rn_in_share
    FROM (
      SELECT product_key, customer_key,
             CAST(sum(CAST(quantity AS DECIMAL(28,4))) AS DOUBLE) AS quantity,
             CAST(sum(sales) AS DECIMAL(38,4)) AS sales,
             CAST(sum(CAST(profit AS DECIMAL(28,4))) AS DOUBLE) AS profit
      FROM sales_fact
      WHERE customer_key = customer_top_products.customer
      GROUP BY product_key, customer_key))
  WHERE rn_in_share <= customer_top_products.n)
WHERE rn <= customer_top_products.n
"""

MODE_TOP_PRODUCTS_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION mode_top_products(pattern STRING, n INT)
RETURNS TABLE (product_key BIGINT, ship_mode STRING, quantity DOUBLE,
               sales DECIMAL(38,4), profit DOUBLE)
RETURN
SELECT product_key, ship_mode, quantity, sales, profit FROM (
  SELECT product_key, ship_mode, quantity, sales, profit,
         row_number() OVER (ORDER BY profit DESC NULLS LAST, product_key ASC NULLS LAST,
                                     ship_mode ASC) AS rn
  FROM (
    SELECT *, row_number() OVER (PARTITION BY pmod(hash(product_key), 64)
                                 ORDER BY profit DESC NULLS LAST, product_key ASC NULLS LAST, ship_mode ASC) AS rn_in_share
    FROM (
      SELECT f.product_key, min(s.ship_mode) AS ship_mode,
             CAST(sum(CAST(f.quantity AS DECIMAL(28,4))) AS DOUBLE) AS quantity,
             CAST(sum(f.sales) AS DECIMAL(38,4)) AS sales,
             CAST(sum(CAST(f.profit AS DECIMAL(28,4))) AS DOUBLE) AS profit
      FROM shipment_dim s LEFT JOIN sales_fact f ON f.ship_key = s.ship_key
      WHERE ilike(s.ship_mode, mode_top_products.pattern, '\\')
      GROUP BY f.product_key, upper(rtrim(s.ship_mode))))
  WHERE rn_in_share <= mode_top_products.n)
WHERE rn <= mode_top_products.n
"""


def register_sql(spark: SparkSession, star: Star) -> None:
    """Register the star tables, customer_year_sales and the table functions."""
    register_views(spark, star)
    register_customer_year_sales(spark, star)
    spark.sql(CUSTOMER_TOP_PRODUCTS_FUNCTION)
    spark.sql(MODE_TOP_PRODUCTS_FUNCTION)


def sql_customer_top_products(spark: SparkSession, star: Star, customer: int = 1000, n: int = 3) -> DataFrame:
    """customer_top_products called through its SQL table function."""
    register_sql(spark, star)
    return spark.sql(
        "SELECT * FROM customer_top_products(:customer, :n)", args={"customer": customer, "n": n}
    )


def sql_mode_top_products(spark: SparkSession, star: Star, pattern: str = "%air", n: int = 3) -> DataFrame:
    """mode_top_products called through its SQL table function."""
    register_sql(spark, star)
    return spark.sql(
        "SELECT * FROM mode_top_products(:pattern, :n)", args={"pattern": pattern, "n": n}
    )


# Each call returns exactly the rows of the DataFrame analysis with the same arguments.
SQL_CUSTOMER_TOP_PRODUCTS_SQL = CUSTOMER_TOP_PRODUCTS_SQL
SQL_MODE_TOP_PRODUCTS_SQL = MODE_TOP_PRODUCTS_SQL
