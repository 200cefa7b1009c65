"""Keep customer-year sales totals current while sales lines arrive.

Sales lines are read as a file stream and joined to the (static) order table;
a streaming aggregation keeps one total per (customer, year) in the state
store. Each micro-batch writes the totals it changed, tagged with its batch
id, to a totals table. The current total of a key is its row with the highest
batch id. A micro-batch replayed after a failure writes the same totals with
the same batch id again, so replays never double-count, and the checkpoint
makes a restart resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlens.functions.columns import MONEY
from martlens.schema import SALES_FACT

TOTALS_COLUMNS = ["customer_key", "year", "sales"]


def _writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*TOTALS_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode(
            "append"
        ).parquet(sink)

    return write


def start_customer_year_totals(
    spark: SparkSession,
    lines_path: str,
    orders: DataFrame,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream of sales lines into the customer-year totals table.

    ``lines_path`` is a folder (or file) of sales-line Parquet files; files
    added later are picked up by the next run or trigger.
    """
    reader = spark.readStream.schema(SALES_FACT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(lines_path).select("customer_key", "order_key", "sales")
    dated = lines.join(
        orders.select("order_key", F.year("order_ts").alias("year")), "order_key"
    )
    totals = dated.groupBy("customer_key", "year").agg(F.sum("sales").cast(MONEY).alias("sales"))
    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_writer(sink))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The latest total of every (customer, year) in the totals table."""
    rows = spark.read.parquet(sink)
    latest = rows.groupBy("customer_key", "year").agg(
        F.max(F.struct("batch_id", "sales")).alias("_latest")
    )
    return latest.select("customer_key", "year", F.col("_latest.sales").alias("sales")).orderBy(
        F.col("customer_key").asc_nulls_first(), "year"
    )


# After the whole table has arrived the totals equal customer_year_sales.
FACT_STREAM_CUSTOMER_YEAR_SALES_SQL = """
SELECT f.customer_key, CAST(year(o.order_ts) AS INTEGER) AS year,
       CAST(sum(f.sales) AS DECIMAL(38,4)) AS sales
FROM sales_fact f JOIN order_dim o ON f.order_key = o.order_key
GROUP BY f.customer_key, year(o.order_ts)
ORDER BY customer_key NULLS FIRST, year
"""
