"""Scalar helpers for numbers, literals and hashing."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that comparisons such as ``>= 100`` stay false."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def fill_zero(c: str | Column) -> Column:
    """A missing amount (NULL or NaN) counts as 0.0."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def threshold_flag(c: str | Column, threshold: float = 100.0) -> Column:
    """1 when the value is at least ``threshold``; NULL and NaN give 0."""
    return F.when(nan_to_null(c) >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def to_datetime(value: str | datetime | date) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day)
    return datetime.fromisoformat(str(value))


def ntz(value: str | datetime | date) -> Column:
    """A TIMESTAMP_NTZ literal; independent of the session time zone."""
    return F.lit(to_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: str | datetime | date) -> Column:
    d = to_datetime(value).date()
    return F.lit(d.isoformat()).cast("date")


def trailing_bounds(as_of: str | datetime, days: int = 30) -> tuple[Column, Column]:
    """Inclusive ``[as_of - days, as_of]`` bounds as NTZ literals."""
    end = to_datetime(as_of)
    return ntz(end - timedelta(days=days)), ntz(end)


def in_trailing_window(ts: str | Column, as_of: str | datetime, days: int = 30,
                       include_future: bool = False) -> Column:
    """``as_of - days <= ts <= as_of``; ``include_future`` drops the upper bound."""
    lo, hi = trailing_bounds(as_of, days)
    cond = col(ts) >= lo
    return cond if include_future else cond & (col(ts) <= hi)


def md5_bucket(c: str | Column, buckets: int = 1000) -> Column:
    """Stable bucket: first 8 hex digits of MD5(utf-8 id) as unsigned int, mod ``buckets``."""
    return F.pmod(F.conv(F.substring(F.md5(col(c)), 1, 8), 16, 10).cast("long"), F.lit(buckets)).cast("long")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` that is NULL rather than an error when ``den`` is 0."""
    return F.try_divide(num, den)
