"""Column expressions with the numeric, text and time rules of the analyses.

* Money is summed exactly as ``decimal(38,4)``. Float measures (profit,
  quantity, shipping cost, margins) are taken to four decimal places and
  summed as decimals too, so that a total never depends on how the rows were
  partitioned; the exact total is shown as a double.
* Ratios and percentages divide doubles and give NULL for a NULL operand or a
  zero divisor instead of failing the job.
* Text labels compare case-insensitively and ignore trailing spaces, as the
  source database's collation does; a group shows its smallest spelling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlens.schema import MAX_TEXT_LENGTH

MONEY = "decimal(38,4)"
# Precision used to sum a float measure exactly at four decimal places.
EXACT_MEASURE = "decimal(28,4)"
# Stands for an unknown order date.
PLACEHOLDER = dt.datetime(1900, 1, 1)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: str | Column) -> Column:
    """Exact sum of a money column as decimal(38,4); NULL when no value."""
    return F.sum(col(c)).cast(MONEY)


def measure_sum(c: str | Column) -> Column:
    """Sum of a float measure, each value taken to 4 decimals, summed exactly.

    Returned as a double; NULL when there is no non-null value.
    """
    return F.sum(col(c).cast(EXACT_MEASURE)).cast("double")


def measure_avg(c: str | Column) -> Column:
    """Mean of the non-null values of a float measure, from an exact sum."""
    return ratio(F.sum(col(c).cast(EXACT_MEASURE)), F.count(col(c)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; NULL for a NULL operand or zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as double; NULL for a NULL operand or zero divisor."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def label_key(c: str | Column) -> Column:
    """Grouping key of a text label: case folded, trailing spaces ignored."""
    return F.upper(F.rtrim(col(c)))


def label_display(c: str | Column) -> Column:
    """The spelling a label group shows: its smallest in code-point order."""
    return F.min(col(c))


def too_long(c: str | Column, limit: int = MAX_TEXT_LENGTH) -> Column:
    """True for text longer than the target column holds (characters)."""
    return F.char_length(col(c)) > F.lit(limit)


def year_start(year: int) -> Column:
    return F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")


def in_year(ts: str | Column, year: int) -> Column:
    """ts falls in the calendar year, written as a range so it reaches the scan."""
    ts = col(ts)
    return (ts >= year_start(year)) & (ts < year_start(year + 1))


def round_to_minute(ts: str | Column) -> Column:
    """Round a timestamp_ntz to the nearest minute; 30 seconds round up.

    Built from its fields so the value stays without time zone.
    """
    shifted = col(ts) + F.expr("INTERVAL 30 SECONDS")
    return F.make_timestamp_ntz(
        F.year(shifted),
        F.month(shifted),
        F.dayofmonth(shifted),
        F.hour(shifted),
        F.minute(shifted),
        F.lit(0),
    )


def parse_long_text(c: str | Column) -> Column:
    """Text to bigint: optional minus sign and decimal digits, white space trimmed.

    Anything else ('12.0', 'ORD-5', '') and values beyond 64 bits give NULL.
    """
    digits = F.regexp_extract(col(c), r"^\s*(-?[0-9]+)\s*$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def parse_minute_text(c: str | Column) -> Column:
    """Text 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm' to timestamp_ntz, else NULL.

    The shape is checked once by a pattern; the fields then sit at fixed
    positions. The date and time must exist on the calendar and clock.
    """
    text = col(c)
    shaped = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?\z")
    with_time = F.char_length(text) == 16

    def field(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    value = F.try_make_timestamp_ntz(
        field(1, 4),
        field(6, 2),
        field(9, 2),
        F.when(with_time, field(12, 2)).otherwise(F.lit(0)),
        F.when(with_time, field(15, 2)).otherwise(F.lit(0)),
        F.lit(0),
    )
    return F.when(shaped, value)
