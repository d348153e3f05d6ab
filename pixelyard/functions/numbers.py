"""Helpers for treating NaN and infinity as missing values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Spark sorts NaN above infinity, so a range check suffices."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)
