"""Calendar parts of wall-clock timestamps (no time zone shift)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurewright.functions.values import col


def day_of_week(ts: str | Column, sunday: int = 1) -> Column:
    """Weekday number; Sunday = 1 .. Saturday = 7 by default, or Sunday = 0 .. 6."""
    d = F.dayofweek(col(ts))
    return d if sunday == 1 else d - F.lit(1)


def is_weekend(ts: str | Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(col(ts)).isin(1, 7)


def calendar_parts(ts: str | Column) -> dict[str, Column]:
    t = col(ts)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day_of_month": F.dayofmonth(t),
        "day_of_week": day_of_week(t),
        "quarter": F.quarter(t),
        "hour": F.hour(t),
    }


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from ``start`` to ``end``."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))
