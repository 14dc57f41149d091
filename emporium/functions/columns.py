"""Column expressions used across layers; all are built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.schemas import MONEY


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_part(text: str | Column) -> Column:
    """Date of a 'yyyy-MM-dd HH:mm:ss' text; NULL when it is not a date."""
    return F.substring(col_of(text), 1, 10).try_cast("date")


def utc_date_of_millis(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col_of(ms) / F.lit(86_400_000)).cast("int"))


def utc_date_of_seconds(sec: str | Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col_of(sec) / F.lit(86_400)).cast("int"))


def millis_timestamp(ms: str | Column) -> Column:
    """Instant of epoch milliseconds, milliseconds kept."""
    return F.timestamp_millis(col_of(ms))


def epoch_seconds_of_text(text: str | Column) -> Column:
    """Epoch seconds of a UTC 'yyyy-MM-dd HH:mm:ss' text, independent of the session time zone."""
    t = col_of(text)
    day = F.unix_date(date_part(t)).cast("bigint")
    hh = F.substring(t, 12, 2).try_cast("bigint")
    mm = F.substring(t, 15, 2).try_cast("bigint")
    ss = F.substring(t, 18, 2).try_cast("bigint")
    return day * 86_400 + hh * 3_600 + mm * 60 + ss


def money(c: str | Column) -> Column:
    return col_of(c).try_cast(MONEY)


def money_or_zero(c: str | Column) -> Column:
    return F.coalesce(col_of(c).try_cast(MONEY), F.lit(0).cast(MONEY))


def money_sum(c: str | Column) -> Column:
    """Sum of money, NULL taken as 0, back in decimal(16,2)."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(MONEY)


def lit_date(day: str) -> Column:
    return F.lit(day).cast("date")


def as_text(c: str | Column) -> Column:
    return col_of(c).cast("string")


def null_if_empty(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def truncated_long(c: str | Column) -> Column:
    """Truncation toward zero to bigint, as an integer cast does."""
    return col_of(c).cast("bigint")


def round_half_up_2(c: str | Column) -> Column:
    """Rounded half up to two decimals, as a decimal(16,2)."""
    return F.round(col_of(c).cast("decimal(38,10)"), 2).cast(MONEY)
