"""Calendar dates in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_A_DAY = 86_400


def utc_date(instant: str | Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / SECONDS_A_DAY).cast("int"))


def utc_month(instant: str | Column) -> Column:
    """The first day of the month."""
    return F.trunc(utc_date(instant), "month")
