"""Append raw order rows to the order table as they arrive, once each.

The raw batch is read as a file stream and converted as by
:func:`martlens.plans.conform.conform_order_import`. Rows sharing an order key
and arrival time are one delivery; a delivery is appended when its copies
agree, its values convert and the order table does not hold its key yet. Later
deliveries of an appended key are rejected.

A delivery may be spread over files. Rows must arrive in order of
``received_at``, so a micro-batch holds back those with the latest time it has
seen, and the next one decides them. :func:`finish_order_import` decides what is
held back once the files so far are complete; the stream can go on with later files after
that, and be finished again. The result is therefore the same however
the rows are divided into files and micro-batches.

Deliveries and keys are found by aggregations that combine map-side, and rows
meet their delivery's decision through an equi-join, so one key holding a large
share of the rows is never gathered into one task. Every output of a
micro-batch is written under its batch id and overwritten when the batch is
replayed after a failure, so each decision lands exactly once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martlens.plans.conform import ORDER_FIELDS, OrderTable, conform_order_import, read_or_empty
from martlens.schema import ORDER_DIM, ORDER_IMPORT
from martlens.session import stored

DECISION_COLUMNS = [
    "ordid",
    "order_key",
    "order_no",
    "order_ts",
    "priority",
    "received_at",
    "accepted",
    "reason",
]

CONVERTED = T.StructType(
    [
        T.StructField("ordid", T.StringType()),
        *ORDER_DIM.fields,
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("violation", T.BooleanType()),
    ]
)


def decide_batch(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Attach the append decision to every converted row of whole deliveries.

    ``rows`` must carry a unique ``_row`` id; ``orders`` is the order table.
    """
    keyed = rows.where(F.col("order_key").isNotNull())
    deliveries = keyed.groupBy("order_key", "received_at").agg(
        F.count_distinct(F.struct("order_no", "order_ts", "priority")).alias("_variants"),
        F.bool_or("violation").alias("_bad"),
        F.min("_row").alias("_first_row"),
    )
    in_table = (
        orders.select("order_key").join(deliveries.select("order_key"), "order_key", "left_semi").distinct()
        .withColumn("_in_table", F.lit(True))
    )
    present = "key already in the order table"
    own = (
        F.when(F.col("_in_table"), present)
        .when(F.col("_variants") > 1, "conflicting rows for the key")
        .when(F.col("_bad"), "invalid values")
    )
    judged = deliveries.join(in_table, "order_key", "left").withColumn("_own", own)
    first_ok = judged.where(F.col("_own").isNull()).groupBy("order_key").agg(F.min("received_at").alias("_first_ok"))
    decided = judged.join(first_ok, "order_key", "left").select(
        "order_key",
        "received_at",
        "_first_row",
        F.when(F.col("received_at") > F.col("_first_ok"), present).otherwise(F.col("_own")).alias("_reason"),
    )
    accepted = F.col("_reason").isNull() & (F.col("_row") == F.col("_first_row"))
    reason = F.when(~accepted, F.coalesce("_reason", F.lit("repeated delivery")))
    unkeyed = rows.where(F.col("order_key").isNull()).select(
        *DECISION_COLUMNS[:6], F.lit(False).alias("accepted"), F.lit("invalid values").alias("reason")
    )
    return (
        keyed.join(decided, ["order_key", "received_at"])
        .select(*DECISION_COLUMNS[:6], accepted.alias("accepted"), reason.alias("reason"))
        .unionByName(unkeyed)
    )


def _decide(rows: DataFrame, table: OrderTable, sink: str, checkpoint: str, step: str, apart_from: str) -> None:
    """Write the decisions on ``rows`` and append the accepted orders to the table.

    A repeated step replaces what it wrote before. Orders that the steps below
    ``apart_from`` appended don't count as present.
    """
    others = table.read(rows.sparkSession, leave_out=f"/{_stream_id(checkpoint)}/{apart_from}/")
    decide_batch(rows, others).write.mode("overwrite").parquet(f"{sink}/{step}")
    _append_accepted(rows.sparkSession, table, sink, checkpoint, step)


def _stream_id(checkpoint: str) -> str:
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:16]


def _append_accepted(spark: SparkSession, table: OrderTable, sink: str, checkpoint: str, step: str) -> None:
    accepted = spark.read.parquet(f"{sink}/{step}").where("accepted").select(*ORDER_FIELDS)
    accepted.write.mode("overwrite").parquet(f"{table.appended}/{_stream_id(checkpoint)}/{step}")


def _finished(spark: SparkSession, table: OrderTable, sink: str, checkpoint: str, batch_id: int) -> bool:
    """Whether a finish has decided what a micro-batch held back; if so, makes sure that its orders are in the table."""
    step = f"after-{batch_id}/finish"
    if read_or_empty(spark, f"{sink}/{step}", ORDER_DIM).isEmpty():
        return False
    _append_accepted(spark, table, sink, checkpoint, step)
    return True


def _held(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """The rows that a micro-batch held back."""
    return read_or_empty(spark, f"{checkpoint}-held/batch-{batch_id}", CONVERTED)


def _batch_writer(spark: SparkSession, table: OrderTable, sink: str, checkpoint: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        if not _finished(spark, table, sink, checkpoint, batch_id - 1):
            batch = _held(spark, checkpoint, batch_id - 1).unionByName(batch)
        # Stored once with fixed row ids, so a retried task decides the same rows the same way.
        rows = stored(batch.withColumn("_row", F.monotonically_increasing_id()))
        newest = rows.agg(F.max("received_at")).first()[0]
        late = F.col("received_at") == F.lit(newest).cast("timestamp_ntz")
        step = f"after-{batch_id - 1}/batch"
        _decide(rows.where(~late), table, sink, checkpoint, step, apart_from=step)
        rows.where(late).drop("_row").write.mode("overwrite").parquet(f"{checkpoint}-held/batch-{batch_id}")

    return write


def start_order_import(
    spark: SparkSession,
    import_path: str,
    table: OrderTable,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream of raw order files into ``table``, with all decisions under ``sink``."""
    reader = spark.readStream.schema(ORDER_IMPORT).option("maxFilesPerTrigger", max_files_per_trigger)
    converted = conform_order_import(reader.parquet(import_path))
    writer = converted.writeStream.foreachBatch(_batch_writer(spark, table, sink, checkpoint)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def finish_order_import(spark: SparkSession, table: OrderTable, sink: str, checkpoint: str) -> None:
    """Decide the rows that the last micro-batch held back, once no more rows with their time will come.

    Call it while the stream is stopped. Each micro-batch's rows are decided once,
    however often this is called, and a later start of the stream leaves them as they are.
    """
    held = read_or_empty(spark, f"{checkpoint}-held", CONVERTED)
    # Every micro-batch takes up what the one before held back, so only the last one's rows are open.
    last = held.agg(F.max(F.regexp_extract("_metadata.file_path", r"batch-(\d+)/", 1).cast("bigint"))).first()[0]
    if last is None or _finished(spark, table, sink, checkpoint, last):
        return
    rows = stored(_held(spark, checkpoint, last).withColumn("_row", F.monotonically_increasing_id()))
    # A micro-batch that failed halfway may have decided these rows too; it will be repeated without them.
    _decide(rows, table, sink, checkpoint, f"after-{last}/finish", apart_from=f"after-{last}")


def decisions(spark: SparkSession, sink: str) -> DataFrame:
    """Every decided row, with the reason where it was not appended."""
    return spark.read.option("recursiveFileLookup", "true").parquet(sink)


def appended_orders(spark: SparkSession, sink: str) -> DataFrame:
    """Orders the stream appended, one per key, in arrival order."""
    return (
        decisions(spark, sink)
        .where("accepted")
        .select("order_key", "order_no", "order_ts", "priority", "received_at")
        .orderBy("received_at", "order_key")
    )


ORDER_IMPORT_STREAM_SQL = r"""
WITH p AS (
  SELECT order_priority, received_at,
         regexp_extract(ordid, '^\s*(-?[0-9]+)\s*$', 1) AS k,
         regexp_extract(order_id, '^\s*(-?[0-9]+)\s*$', 1) AS n,
         CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2})?')
              THEN CASE WHEN length(order_date) = 10 THEN try_strptime(order_date, '%Y-%m-%d')
                        ELSE try_strptime(order_date, '%Y-%m-%d %H:%M') END END AS ts
  FROM order_import),
conv AS (
  SELECT TRY_CAST(nullif(k, '') AS BIGINT) AS order_key, TRY_CAST(nullif(n, '') AS BIGINT) AS order_no,
         CAST(ts AS TIMESTAMP) AS order_ts, order_priority AS priority, received_at FROM p),
grp AS (
  SELECT order_key, received_at, count(DISTINCT (order_no, order_ts, priority)) AS variants,
         bool_or(order_no IS NULL OR order_ts IS NULL OR coalesce(length(priority) > 30, false)) AS bad
  FROM conv WHERE order_key IS NOT NULL GROUP BY order_key, received_at),
first_ok AS (
  SELECT order_key, min(received_at) AS received_at FROM grp
  WHERE variants = 1 AND NOT bad
    AND order_key NOT IN (SELECT order_key FROM order_dim WHERE order_key IS NOT NULL)
  GROUP BY order_key)
SELECT DISTINCT c.order_key, c.order_no, c.order_ts, c.priority, c.received_at
FROM conv c JOIN first_ok f ON c.order_key = f.order_key AND c.received_at = f.received_at
ORDER BY received_at, order_key
"""
