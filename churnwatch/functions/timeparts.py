"""UTC calendar parts of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwatch.functions.text import col_of

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: str | Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    d = utc_date(ts)
    return F.make_date(F.year(d), F.month(d), F.lit(1))


def utc_floor(ts: str | Column, micros: int) -> Column:
    """Start of the UTC-aligned interval of ``micros`` length holding ``ts``."""
    u = F.unix_micros(col_of(ts))
    return F.timestamp_micros(F.floor(u / F.lit(micros)).cast("bigint") * F.lit(micros))


def month_start_instant(d: str | Column) -> Column:
    """UTC midnight of the first day of the month after date ``d``, as a timestamp."""
    nxt = F.add_months(F.trunc(col_of(d), "month"), 1)
    return F.timestamp_micros(F.unix_date(nxt).cast("bigint") * F.lit(MICROS_PER_DAY))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1e6)
