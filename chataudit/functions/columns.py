"""Column expressions shared by the operators.

Time arithmetic is done on epoch milliseconds or microseconds so that day
and hour buckets are UTC whatever the session zone, and filters compare the
raw timestamp column so Parquet can prune on them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters treated as white space when trimming or testing for blanks.
WHITESPACE = " \t\n\r\f\u000b"

_BLANK_RE = r"^[ \t\n\r\f\u000B]*$"


def col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: "str | Column") -> Column:
    """True when NULL, empty or white space only."""
    c = col(c)
    return c.isNull() | c.rlike(_BLANK_RE)


def null_if_blank(c: "str | Column") -> Column:
    c = col(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def strip(c: "str | Column") -> Column:
    """Trim white space at both ends (Spark's ``trim`` only removes spaces)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def empty_if_null(c: "str | Column") -> Column:
    return F.coalesce(col(c), F.lit(""))


def epoch_ms(c: "str | Column") -> Column:
    return F.unix_millis(col(c))


def ts_lit(epoch_millis: int) -> Column:
    return F.timestamp_millis(F.lit(int(epoch_millis)))


def ts_between(c: "str | Column", from_ms: "int | None", to_ms: "int | None") -> Column:
    """Inclusive millisecond range on a raw timestamp column, in a pushable form."""
    cond = F.lit(True)
    c = col(c)
    if from_ms is not None:
        cond = cond & (c >= ts_lit(from_ms))
    if to_ms is not None:
        # ts <= to_ms at millisecond precision, sub-millisecond values included.
        cond = cond & (c < ts_lit(int(to_ms) + 1))
    return cond


def utc_day(c: "str | Column") -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(c: "str | Column") -> Column:
    """Timestamp truncated to the UTC hour."""
    micros = F.unix_micros(col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_hour_of_day(c: "str | Column") -> Column:
    return F.pmod(F.floor(F.unix_micros(col(c)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def month_key(c: "str | Column") -> Column:
    """Integer yyyyMM of a timestamp in UTC."""
    d = utc_day(c)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def floor_to(c: Column, step: int, origin: int = 0) -> Column:
    """Largest ``origin + k * step`` at or below ``c`` (longs)."""
    return c - F.pmod(c - F.lit(origin), F.lit(step))


def ceil_to(c: Column, step: int, origin: int = 0) -> Column:
    """Smallest ``origin + k * step`` at or above ``c`` (longs)."""
    return c + F.pmod(F.lit(origin) - c, F.lit(step))
