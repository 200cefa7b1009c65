"""Customer analyses: yearly sales, running totals, cohorts, shares, tiles,
busiest customers and one customer's lines and products.

There is no customer dimension; the customer id lives only on the sales lines.
One customer may place a large share of all lines, so every aggregation by
customer is combined map-side before the shuffle (Spark's partial
aggregation), and joins on the customer key use semi-joins whose small side
Spark broadcasts only when it measures it small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlens.functions.columns import MONEY, PLACEHOLDER, exact_sum, in_year, measure_sum, percent
from martlens.operators.ranking import global_row_number, tiles, top_n, top_with_ties
from martlens.schema import Star
from martlens.session import stored

DEFAULT_YEARS = (2009, 2010, 2011, 2012)
DEFAULT_CUSTOMER = 1000


def dated_lines(star: Star, year: int | None = None) -> DataFrame:
    """Sales lines joined to every order row with their order key.

    A repeated order row counts a line again; lines without an order drop out.
    With ``year``, only orders of that year are read, filtered at the scan.
    """
    orders = star.order_dim.select("order_key", "order_ts")
    if year is not None:
        orders = orders.where(in_year("order_ts", year))
    lines = star.sales_fact.select("customer_key", "order_key", "sales")
    return lines.join(orders, "order_key")


def year_totals(star: Star, year: int | None = None) -> DataFrame:
    """Unsorted customer_year_sales rows, optionally for one year only."""
    return (
        dated_lines(star, year)
        .groupBy("customer_key", F.year("order_ts").alias("year"))
        .agg(exact_sum("sales").alias("sales"))
    )


def customer_year_sales(star: Star) -> DataFrame:
    """Exact sales per customer and calendar year of the order.

    The shared input of the other customer analyses; NULL customer is one group.
    """
    return year_totals(star).orderBy(F.col("customer_key").asc_nulls_first(), "year")


def register_customer_year_sales(spark: SparkSession, star: Star, name: str = "customer_year_sales") -> DataFrame:
    """Expose customer_year_sales as a temporary view for SQL and other analyses."""
    df = year_totals(star)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def _yearly(star: Star, cys: DataFrame | None) -> DataFrame:
    return cys if cys is not None else year_totals(star)


def cumulative_sales(star: Star, cys: DataFrame | None = None) -> DataFrame:
    """Each customer-year with the customer's sales in all years up to it.

    A window over years per customer: after the yearly aggregation a customer
    holds only a handful of rows, so even the largest customer is cheap.
    """
    w = (
        Window.partitionBy("customer_key")
        .orderBy("year")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _yearly(star, cys)
        .withColumn("running_sales", F.sum("sales").over(w).cast(MONEY))
        .orderBy(F.col("customer_key").asc_nulls_first(), "year")
    )


def running_sales(star: Star, cys: DataFrame | None = None) -> DataFrame:
    """Running sum of sales per customer in year order, as a row frame."""
    w = (
        Window.partitionBy("customer_key")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _yearly(star, cys).withColumn("running_sales", F.sum("sales").over(w).cast(MONEY))


def customers_in_year(star: Star, year: int = 2009, cys: DataFrame | None = None) -> DataFrame:
    """The year's customer_year_sales row of every customer active in it.

    This is what a test "has a row in that year and none whose *own* year
    differs" keeps, so it reads only that year's orders, or rows of ``cys``.
    """
    return (
        (year_totals(star, year) if cys is None else cys)
        .where(F.col("customer_key").isNotNull() & (F.col("year") == year))
        .orderBy("customer_key")
    )


def customers_only_in_year(star: Star, year: int = 2009, cys: DataFrame | None = None) -> DataFrame:
    """Customers all of whose dated lines fall in ``year``, with that year's sales."""
    per_customer = (
        _yearly(star, cys)
        .where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.any_value("sales").alias("sales"),
        )
    )
    return (
        per_customer.where((F.col("first_year") == year) & (F.col("last_year") == year))
        .select("customer_key", F.lit(year).cast("int").alias("year"), "sales")
        .orderBy("customer_key")
    )


def customer_retention_by_year(star: Star) -> DataFrame:
    """Per order year: active customers, how many also buy the next year, and the share.

    A customer is active in a year when one of its sales lines joins an order
    of that year. Each line marks its (customer, year) as active and
    (customer, year - 1) as "buys next year"; one aggregation by (customer,
    year) then meets both marks, combining map-side, so the lines are read
    once, shuffled once as distinct pairs, and no self-join is needed. The
    last year's retained customers are not known yet, so they are NULL. Lines
    without a customer or with a placeholder order date are left out.
    """
    active = (
        dated_lines(star)
        .where(F.col("customer_key").isNotNull() & (F.col("order_ts") != PLACEHOLDER))
        .select("customer_key", F.year("order_ts").alias("year"))
    )
    marks = active.select(
        "customer_key",
        F.explode(
            F.array(
                F.struct(F.col("year").alias("year"), F.lit(True).alias("here"), F.lit(False).alias("later")),
                F.struct((F.col("year") - 1).alias("year"), F.lit(False).alias("here"), F.lit(True).alias("later")),
            )
        ).alias("_m"),
    ).select("customer_key", "_m.*")
    per_pair = marks.groupBy("customer_key", "year").agg(
        F.bool_or("here").alias("_here"), F.bool_or("later").alias("_later")
    )
    counts = per_pair.where("_here").groupBy("year").agg(F.count(F.lit(1)).alias("customers"), F.count_if("_later").alias("_retained"))
    # One row per year, so a window over all of them is cheap.
    last = F.max("year").over(Window.partitionBy())
    return (
        counts.withColumn("retained", F.when(F.col("year") < last, F.col("_retained")))
        .select("year", "customers", "retained", percent(F.col("retained"), F.col("customers")).alias("retained_pct"))
        .orderBy("year")
    )


def sales_shares(star: Star, cys: DataFrame | None = None) -> DataFrame:
    """Each customer-year as a percentage of all sales and of the customer's own.

    The grand total is a one-row aggregate joined by broadcast; the customer
    total is a window per customer over its few yearly rows.
    """
    yearly = _yearly(star, cys)
    total = yearly.agg(F.sum("sales").cast(MONEY).alias("total_sales"))
    per_customer = Window.partitionBy("customer_key")
    return (
        yearly.withColumn("customer_sales", F.sum("sales").over(per_customer).cast(MONEY))
        .crossJoin(F.broadcast(total))
        .select(
            "customer_key",
            "year",
            "sales",
            "total_sales",
            "customer_sales",
            percent(F.col("sales"), F.col("total_sales")).alias("pct_of_total"),
            percent(F.col("sales"), F.col("customer_sales")).alias("pct_of_customer"),
        )
        .orderBy(F.col("customer_key").asc_nulls_first(), "year")
    )


def lifetime_sales(star: Star, cys: DataFrame | None = None) -> DataFrame:
    """Exact sales per customer over all its dated lines (NULL customer one group)."""
    return (dated_lines(star) if cys is None else cys).groupBy("customer_key").agg(exact_sum("sales").alias("sales"))


def customer_tiles(star: Star, n: int = 10, cys: DataFrame | None = None) -> DataFrame:
    """Split customers into n near-equal tiles by lifetime sales; tile 1 spends least.

    Customers are ordered by sales (NULL first), then key, and numbered with
    the distributed global row number; tiles follow from the number and the
    customer count exactly as NTILE(n) assigns them.
    """
    numbered = global_row_number(lifetime_sales(star, cys), "sales", ["customer_key"])
    count = numbered.agg(F.max("row_num").alias("_n"))
    return (
        numbered.crossJoin(F.broadcast(count))
        .select("customer_key", "sales", tiles(F.col("row_num"), F.col("_n"), n).alias("tile"))
        .orderBy(F.col("customer_key").asc_nulls_first())
    )


def approx_customer_count(star: Star, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers with sales lines."""
    return star.sales_fact.agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("customers")
    )


def approx_customer_sales_deciles(star: Star, accuracy: int = 10000, cys: DataFrame | None = None) -> DataFrame:
    """Approximate decile cut-offs 1..9 of customer lifetime sales.

    The quantile sketch has rank error at most N / accuracy; customers with
    NULL sales are left out. No rows when no customer has sales.
    """
    probs = F.array(*(F.lit(d / 10) for d in range(1, 10)))
    sketch = (
        lifetime_sales(star, cys)
        .where(F.col("sales").isNotNull())
        .agg(F.percentile_approx("sales", probs, accuracy).alias("_cuts"))
    )
    return sketch.select(F.posexplode("_cuts").alias("_pos", "_cut")).select(
        (F.col("_pos") + 1).cast("int").alias("decile"),
        F.col("_cut").cast(MONEY).alias("cutoff"),
    )


def _busiest(counts: DataFrame, n: int) -> DataFrame:
    """Customers whose count ranks within the first n, ties kept."""
    ranked = top_with_ties(counts, "_count", n)
    return ranked.where(F.col("customer_key").isNotNull()).select("customer_key")


def busiest_customer_lines(star: Star, n: int = 1) -> DataFrame:
    """Every sales line of the customers tied for the most lines (repeats kept)."""
    fact = star.sales_fact
    # The ranking reads the counts twice, for its threshold and to filter.
    counts = stored(fact.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_count")))
    chosen = _busiest(counts, n)
    return fact.join(chosen, "customer_key", "left_semi").select("customer_key", "order_key")


def busiest_customer_orders(star: Star, n: int = 1) -> DataFrame:
    """Distinct orders of the customers tied for the most distinct orders."""
    pairs = stored(
        star.sales_fact.select("customer_key", "order_key")
        .where(F.col("customer_key").isNotNull() & F.col("order_key").isNotNull())
        .distinct()
    )
    counts = pairs.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_count"))
    chosen = _busiest(counts, n)
    return pairs.join(chosen, "customer_key", "left_semi").orderBy("customer_key", "order_key")


def customer_lines(star: Star, customer: int = DEFAULT_CUSTOMER) -> DataFrame:
    """Every sales line of one customer as (order_key, customer_key)."""
    return star.sales_fact.where(F.col("customer_key") == F.lit(customer)).select(
        "order_key", "customer_key"
    )


def customer_line_count(star: Star, customer: int = DEFAULT_CUSTOMER) -> tuple[DataFrame, DataFrame]:
    """A customer's lines and, as a one-row DataFrame, how many there are.

    Returns (lines, count); count has customer_key and lines, 0 when none.
    """
    lines = customer_lines(star, customer)
    count = lines.agg(
        F.lit(customer).cast("bigint").alias("customer_key"),
        F.count(F.lit(1)).alias("lines"),
    )
    return lines, count


def customer_top_products(star: Star, customer: int = DEFAULT_CUSTOMER, n: int = 3) -> DataFrame:
    """One customer's first n products by total quantity, with totals."""
    totals = (
        star.sales_fact.where(F.col("customer_key") == F.lit(customer))
        .groupBy("product_key", "customer_key")
        .agg(
            measure_sum("quantity").alias("quantity"),
            exact_sum("sales").alias("sales"),
            measure_sum("profit").alias("profit"),
        )
    )
    order = [F.col("quantity").desc_nulls_last(), F.col("product_key").asc_nulls_first()]
    return top_n(totals, order, n).select("product_key", "customer_key", "quantity", "sales", "profit")


def customer_lines_by_year(star: Star, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Dated sales lines per customer in each listed year, zeros for empty cells.

    A conditional count per year in one aggregation: no pivot value scan, and
    customers active only in other years keep an all-zero row.
    """
    counts = [
        F.count_if(in_year("order_ts", y)).cast("bigint").alias(f"count_{y}") for y in years
    ]
    return (
        dated_lines(star)
        .groupBy("customer_key")
        .agg(*counts)
        .orderBy(F.col("customer_key").asc_nulls_first())
    )


CUSTOMER_YEAR_SALES_SQL = """
SELECT f.customer_key, CAST(year(o.order_ts) AS INTEGER) AS year,
       CAST(sum(f.sales) AS DECIMAL(38,4)) AS sales
FROM sales_fact f JOIN order_dim o ON f.order_key = o.order_key
GROUP BY f.customer_key, year(o.order_ts)
ORDER BY customer_key NULLS FIRST, year
"""

CUSTOMER_RETENTION_BY_YEAR_SQL = """
WITH a AS (
  SELECT DISTINCT f.customer_key, CAST(year(o.order_ts) AS INTEGER) AS year
  FROM sales_fact f JOIN order_dim o ON f.order_key = o.order_key
  WHERE f.customer_key IS NOT NULL AND o.order_ts <> TIMESTAMP '1900-01-01 00:00:00')
SELECT a.year, count(*) AS customers,
       CASE WHEN a.year < (SELECT max(year) FROM a) THEN count(b.customer_key) END AS retained,
       CASE WHEN a.year < (SELECT max(year) FROM a) THEN count(b.customer_key) * 100.0 / count(*) END AS retained_pct
FROM a LEFT JOIN a b ON b.customer_key = a.customer_key AND b.year = a.year + 1
GROUP BY a.year ORDER BY a.year
"""

CUMULATIVE_SALES_SQL = """
WITH cys AS (
  SELECT f.customer_key, CAST(year(o.order_ts) AS INTEGER) AS year,
         CAST(sum(f.sales) AS DECIMAL(38,4)) AS sales
  FROM sales_fact f JOIN order_dim o ON f.order_key = o.order_key
  GROUP BY f.customer_key, year(o.order_ts))
SELECT a.customer_key, a.year, a.sales,
       (SELECT CAST(sum(b.sales) AS DECIMAL(38,4)) FROM cys b
        WHERE b.customer_key IS NOT DISTINCT FROM a.customer_key AND b.year <= a.year) AS running_sales
FROM cys a
ORDER BY a.customer_key NULLS FIRST, a.year
"""

CUSTOMERS_IN_YEAR_SQL = """
SELECT f.customer_key, CAST(year(o.order_ts) AS INTEGER) AS year,
       CAST(sum(f.sales) AS DECIMAL(38,4)) AS sales
FROM sales_fact f JOIN order_dim o ON f.order_key = o.order_key
WHERE year(o.order_ts) = 2009 AND f.customer_key IS NOT NULL
GROUP BY f.customer_key, year(o.order_ts)
ORDER BY customer_key
"""

CUSTOMERS_ONLY_IN_YEAR_SQL = """
WITH cys AS (
  SELECT f.customer_key, CAST(year(o.order_ts) AS INTEGER) AS year,
         CAST(sum(f.sales) AS DECIMAL(38,4)) AS sales
  FROM sales_fact f JOIN order_dim o ON f.order_key = o.order_key
  GROUP BY f.customer_key, year(o.order_ts))
SELECT y.customer_key, y.year, y.sales FROM cys y
WHERE y.year = 2009 AND y.customer_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cys m WHERE m.customer_key = y.customer_key AND m.year <> 2009)
ORDER BY y.customer_key
"""

SALES_SHARES_SQL = """
WITH cys AS (
  SELECT f.customer_key, CAST(year(o.order_ts) AS INTEGER) AS year,
         CAST(sum(f.sales) AS DECIMAL(38,4)) AS sales
  FROM sales_fact f JOIN order_dim o ON f.order_key = o.order_key
  GROUP BY f.customer_key, year(o.order_ts)),
t AS (SELECT *, CAST(sum(sales) OVER () AS DECIMAL(38,4)) AS total_sales,
             CAST(sum(sales) OVER (PARTITION BY customer_key) AS DECIMAL(38,4)) AS customer_sales
      FROM cys)
SELECT customer_key, year, sales, total_sales, customer_sales,
       CASE WHEN total_sales <> 0 THEN 100.0 * CAST(sales AS DOUBLE) / CAST(total_sales AS DOUBLE) END AS pct_of_total,
       CASE WHEN customer_sales <> 0 THEN 100.0 * CAST(sales AS DOUBLE) / CAST(customer_sales AS DOUBLE) END AS pct_of_customer
FROM t ORDER BY customer_key NULLS FIRST, year
"""

CUSTOMER_TILES_SQL = """
WITH c AS (
  SELECT f.customer_key, CAST(sum(f.sales) AS DECIMAL(38,4)) AS sales
  FROM sales_fact f JOIN order_dim o ON f.order_key = o.order_key
  GROUP BY f.customer_key)
SELECT customer_key, sales,
       CAST(ntile(10) OVER (ORDER BY sales ASC NULLS FIRST, customer_key ASC NULLS FIRST) AS INTEGER) AS tile
FROM c ORDER BY customer_key NULLS FIRST
"""

BUSIEST_CUSTOMER_LINES_SQL = """
WITH c AS (SELECT customer_key, count(*) AS n FROM sales_fact GROUP BY customer_key),
r AS (SELECT customer_key, rank() OVER (ORDER BY n DESC) AS rk FROM c)
SELECT f.customer_key, f.order_key FROM sales_fact f
WHERE f.customer_key IN (SELECT customer_key FROM r WHERE rk <= 1 AND customer_key IS NOT NULL)
"""

BUSIEST_CUSTOMER_ORDERS_SQL = """
WITH p AS (SELECT DISTINCT customer_key, order_key FROM sales_fact
           WHERE customer_key IS NOT NULL AND order_key IS NOT NULL),
c AS (SELECT customer_key, count(*) AS n FROM p GROUP BY customer_key),
r AS (SELECT customer_key, rank() OVER (ORDER BY n DESC) AS rk FROM c)
SELECT p.customer_key, p.order_key FROM p
WHERE p.customer_key IN (SELECT customer_key FROM r WHERE rk <= 1)
ORDER BY 1, 2
"""

CUSTOMER_LINES_SQL = """
SELECT order_key, customer_key FROM sales_fact WHERE customer_key = 1000
"""

CUSTOMER_LINE_COUNT_SQL = """
SELECT CAST(1000 AS BIGINT) AS customer_key, count(*) AS lines FROM sales_fact WHERE customer_key = 1000
"""

CUSTOMER_TOP_PRODUCTS_SQL = """
SELECT product_key, customer_key,
       CAST(sum(CAST(quantity AS DECIMAL(28,4))) AS DOUBLE) AS quantity,
       CAST(sum(sales) AS DECIMAL(38,4)) AS sales,
       CAST(sum(CAST(profit AS DECIMAL(28,4))) AS DOUBLE) AS profit
FROM sales_fact WHERE customer_key = 1000
GROUP BY product_key, customer_key
ORDER BY quantity DESC NULLS LAST, product_key ASC NULLS FIRST
LIMIT 3
"""

CUSTOMER_LINES_BY_YEAR_SQL = """
SELECT f.customer_key,
       count(*) FILTER (WHERE year(o.order_ts) = 2009) AS count_2009,
       count(*) FILTER (WHERE year(o.order_ts) = 2010) AS count_2010,
       count(*) FILTER (WHERE year(o.order_ts) = 2011) AS count_2011,
       count(*) FILTER (WHERE year(o.order_ts) = 2012) AS count_2012
FROM sales_fact f JOIN order_dim o ON f.order_key = o.order_key
GROUP BY f.customer_key ORDER BY f.customer_key NULLS FIRST
"""

RUNNING_SALES_SQL = """
WITH cys AS (
  SELECT f.customer_key, CAST(year(o.order_ts) AS INTEGER) AS year,
         CAST(sum(f.sales) AS DECIMAL(38,4)) AS sales
  FROM sales_fact f JOIN order_dim o ON f.order_key = o.order_key
  GROUP BY f.customer_key, year(o.order_ts))
SELECT customer_key, year, sales,
       CAST(sum(sales) OVER (PARTITION BY customer_key ORDER BY year
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS running_sales
FROM cys
"""
