"""Operators against brute-force Python versions on generated data.

Generated inputs carry NULLs, repeated values and negative numbers.
"""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlens.operators.ranking import _placed, global_row_number, group_row_number, tiles, top_with_ties

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
VALUES = st.lists(st.one_of(st.none(), st.integers(-30, 60)), min_size=0, max_size=60)
BEYOND_DOUBLES = 1 << 60
SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.LongType())])


def frame(spark, values):
    return spark.createDataFrame(list(enumerate(values)), SCHEMA).repartition(5)


def ntile(n_rows: int, n: int) -> list[int]:
    """NTILE(n) by definition: the first N mod n tiles get one extra row."""
    q, m = divmod(n_rows, n)
    out = []
    for tile in range(1, n + 1):
        size = q + 1 if tile <= m else q
        out.extend([tile] * size)
    return out


@SETTINGS
@given(values=VALUES, partitions=st.integers(1, 9))
def test_global_row_number_is_a_total_order(spark, values, partitions):
    got = global_row_number(frame(spark, values), "v", ["id"], partitions=partitions).collect()
    expected = sorted(enumerate(values), key=lambda p: (p[1] is not None, p[1] or 0, p[0]))
    assert sorted((r["row_num"], r["id"]) for r in got) == [(i + 1, p[0]) for i, p in enumerate(expected)]


@SETTINGS
@given(n_rows=st.integers(0, 40), n=st.integers(1, 12))
def test_tiles_match_ntile(spark, n_rows, n):
    df = spark.range(1, n_rows + 1).withColumn("total", F.lit(n_rows))
    got = [r[0] for r in df.select(tiles(F.col("id"), F.col("total"), n)).orderBy("id").collect()] if n_rows else []
    got = [r for r in got]
    assert got == ntile(n_rows, n)


def _ranges(sorted_values):
    runs = []
    for v in sorted_values:
        if runs and v == runs[-1][1] + 1:
            runs[-1][1] = v
        else:
            runs.append([v, v])
    return [tuple(r) for r in runs]


@SETTINGS
@given(values=VALUES, n=st.integers(1, 8))
def test_top_with_ties_equals_rank(spark, values, n):
    got = sorted(r["id"] for r in top_with_ties(frame(spark, values), "v", n).collect())

    def better(a, b):
        if a is None:
            return False
        return b is None or a > b

    rank = {i: 1 + sum(better(w, v) for w in values) for i, v in enumerate(values)}
    assert got == sorted(i for i, r in rank.items() if r <= n)


def test_copies_of_a_value_spread_over_partitions(spark):
    df = spark.createDataFrame([(7,)] * 3000 + [(i,) for i in range(1000)], "v bigint").repartition(5)
    placed = _placed(df, ["v"], 8).where("v = 7").select(F.shiftright("_place", 33)).distinct()
    assert placed.count() >= 4
    assert sorted(r["row_num"] for r in global_row_number(df, "v", partitions=8).collect()) == list(range(1, 4001))


@SETTINGS
@given(groups=st.lists(st.one_of(st.none(), st.integers(0, 4)), max_size=50))
def test_group_row_number_equals_partitioned_row_number(spark, groups):
    df = spark.createDataFrame(list(enumerate(groups)), SCHEMA)
    got = sorted((r["id"], r["row_num"]) for r in group_row_number(df, "v", ["id"]).collect())
    expected, seen = [], {}
    for i, g in enumerate(groups):
        seen[g] = seen.get(g, 0) + 1
        expected.append((i, seen[g]))
    assert got == expected
