"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hour, make_dt_interval, trunc


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18, 6)")


def millis_between(start: Column, end: Column) -> Column:
    return (seconds_between(start, end) * 1000).cast("double")


def truncate_to_hour(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return trunc(timestamp.cast("date"), "week")
