"""Typing the text values of delivered feed lines.

Each parser returns null for a value that breaks its rule, so a line's
validity is a plain null check and the first failing rule is a CASE over
the parsed columns. Every parser trims surrounding spaces first. The
patterns gate the parsers so that lenient parsing never lets a malformed
value through, and the ``try_`` forms keep ANSI mode from failing the job
on a bad line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms of the typed feed values.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
HOUR_PATTERN = r"^[0-9]{8}_[0-9]{2}$"
MONTH_PATTERN = r"^[0-9]{6}01$"


def parse_integer(value: Column) -> Column:
    """A decimal integer that fits in a bigint, else null."""
    v = F.trim(value)
    return F.when(v.rlike(INTEGER_PATTERN), v.try_cast("bigint"))


def parse_coordinate(value: Column, limit: float) -> Column:
    """A dot-decimal number with absolute value at most ``limit``, else null."""
    v = F.trim(value)
    parsed = F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))
    return F.when(F.abs(parsed) <= F.lit(limit), parsed)


def parse_hour(value: Column) -> Column:
    """``yyyyMMdd_HH`` naming a real date and an hour 00-23, as timestamp_ntz."""
    v = F.trim(value)
    stamp = F.try_make_timestamp_ntz(
        F.substring(v, 1, 4).cast("int"),
        F.substring(v, 5, 2).cast("int"),
        F.substring(v, 7, 2).cast("int"),
        F.substring(v, 10, 2).cast("int"),
        F.lit(0),
        F.lit(0),
    )
    return F.when(v.rlike(HOUR_PATTERN), stamp)


def parse_month(value: Column) -> Column:
    """``yyyyMMdd`` naming the first day of a month, as a date."""
    v = F.trim(value)
    return F.when(v.rlike(MONTH_PATTERN), F.try_to_date(v, "yyyyMMdd"))
