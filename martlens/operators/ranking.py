"""Ranking operators: pages, top-N, top-N with ties, top-N per group,
distributed global row numbers and exact tiles.

None of them sends all rows to one task. Top-N plans as Spark's
``TakeOrderedAndProject`` (each task keeps its best n); ties are found by a
threshold taken from those n rows; global row numbers come from sorted ranges
whose sizes are summed up in a table of one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlens.session import stored


def page(df: DataFrame, order: Sequence[Column], offset: int = 0, n: int = 3) -> DataFrame:
    """Skip ``offset`` rows of the ordering and return the next ``n``."""
    ordered = df.orderBy(*order)
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(n)


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first n rows of the ordering."""
    return df.orderBy(*order).limit(n)


def top_with_ties(df: DataFrame, value: str, n: int, descending: bool = True) -> DataFrame:
    """Rows whose ``value`` ranks within the first n, all ties kept (rank() <= n).

    NULLs rank last. The nth value is read off the top n rows, which each task
    pre-selects, and every row at least as good is kept; there is no window
    over all rows, so any number of ties stays distributed.
    """
    v = F.col(value)
    order = F.col("_v").desc_nulls_last() if descending else F.col("_v").asc_nulls_last()
    head = df.select(v.alias("_v")).orderBy(order).limit(n)
    cut = head.agg(
        (F.min("_v") if descending else F.max("_v")).alias("_cut"),
        F.count("_v").alias("_non_null"),
    )
    better = v >= F.col("_cut") if descending else v <= F.col("_cut")
    keep = (F.col("_non_null") < n) | better
    return (
        df.crossJoin(F.broadcast(cut))
        .where(F.coalesce(keep, F.lit(False)))
        .drop("_cut", "_non_null")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, name: str = "_rn"
) -> DataFrame:
    """The first n rows of each group by ``order``.

    Spark limits each group to n rows before the shuffle
    (``InferWindowGroupLimit``), so a large group does not travel whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n).drop(name)


def _placed(df: DataFrame, order: Sequence[str], partitions: int | None) -> DataFrame:
    """The rows in order, with ``_place``: the partition in the upper bits, the row's place in it in the lower 33.

    Values are compared in their own types. Rows are told apart by an id where
    ``order`` leaves ties, so copies of one value spread over partitions.
    """
    rows = stored(df.withColumn("_row", F.monotonically_increasing_id()))
    by = [*order, "_row"]
    ranges = rows.repartitionByRange(partitions, *by) if partitions else rows.repartitionByRange(*by)
    return stored(ranges.sortWithinPartitions(*by).drop("_row").withColumn("_place", F.monotonically_increasing_id()))


def global_row_number(
    df: DataFrame, value: str, tiebreak: Sequence[str] = (), name: str = "row_num", partitions: int | None = None
) -> DataFrame:
    """Number all rows 1..N by ``value`` ascending (NULLs first), then ``tiebreak``.

    Equivalent to ``row_number() OVER (ORDER BY value, *tiebreak)`` but without
    gathering the rows in one partition: rows are sorted in ranges, and each
    range starts after the number of rows in those before it. Rows equal in
    ``value`` and ``tiebreak`` get their numbers in any order.
    """
    placed = _placed(df, [value, *tiebreak], partitions).withColumn("_part", F.shiftright("_place", 33))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition, so a window over all of them and a broadcast are cheap.
    before = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_before"))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.join(F.broadcast(before), "_part")
        .withColumn(name, F.col("_before") + place + 1)
        .drop("_part", "_place", "_before")
    )


def group_row_number(
    df: DataFrame, group: str, order: Sequence[str], name: str = "row_num"
) -> DataFrame:
    """``row_number() OVER (PARTITION BY group ORDER BY *order)``, NULLs first.

    Rows are numbered globally by (group, *order) with :func:`global_row_number`
    and each group's first number is subtracted, so a group holding a large
    share of the rows is numbered by many tasks instead of one. NULL group
    values form one group.
    """
    numbered = global_row_number(df, group, order, name="_global")
    starts = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("_global").alias("_start"))
    return (
        numbered.join(starts, numbered[group].eqNullSafe(starts["_group"]))
        .withColumn(name, F.col("_global") - F.col("_start") + 1)
        .drop("_global", "_group", "_start")
    )


def tiles(row_num: Column, total: Column, n: int) -> Column:
    """NTILE(n) from a 1-based row number and the row count.

    With q, m = divmod(total, n), the first m tiles hold q + 1 rows and the
    rest q; with fewer rows than tiles, tile i holds row i.
    """
    q = F.floor(total / F.lit(n)).cast("bigint")
    m = total - q * F.lit(n)
    big = m * (q + 1)
    first = F.floor((row_num - 1) / (q + 1)) + 1
    rest = m + F.floor((row_num - 1 - big) / F.when(q > 0, q)) + 1
    return F.when(row_num <= big, first).otherwise(rest).cast("int")


def in_ranges(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows sorted by (*by, *order) in stored ranges, as :func:`with_running` takes them."""
    return _placed(df, [*by, *order], None).withColumn("_part", F.shiftright("_place", 33))


# How the values of two stretches of rows make one, for each aggregate that with_running takes.
_JOINED = {
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    "min": F.least,
    "max": F.greatest,
}


def with_running(ranges: DataFrame, by: Sequence[str], aggregate: str, **values: Column) -> DataFrame:
    """Adds, under each name, an aggregate over the rows of the same ``by`` up to and including this one.

    ``ranges`` comes from :func:`in_ranges`, and ``aggregate`` is sum, min or max.
    Every range works out its own part of a group. Only the first group of a
    range can have begun in an earlier one, so what is carried over is one row
    for each range at most, and a group with most of the rows is spread over
    many tasks.
    """
    merge, joined = getattr(F, aggregate), _JOINED[aggregate]
    totals = ranges.groupBy("_part", *by).agg(*(merge(v).alias(name) for name, v in values.items()))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        F.col("_part").alias("_into"), F.struct(*by).alias("_group"), F.count(F.lit(1)).over(earlier).alias("_ranges"),
        *(merge(name).over(earlier).alias(f"_before_{name}") for name in values),
    ).where("_ranges > 0").drop("_ranges")
    own = Window.partitionBy("_part", *by).orderBy("_place")
    within = ranges.select("*", *(merge(v).over(own).alias(f"_own_{name}") for name, v in values.items()))
    return (
        within.join(F.broadcast(before), (F.col("_part") == F.col("_into")) & F.struct(*by).eqNullSafe(F.col("_group")), "left")
        .select(*ranges.columns, *(joined(F.col(f"_before_{name}"), F.col(f"_own_{name}")).alias(name) for name in values))
    )
