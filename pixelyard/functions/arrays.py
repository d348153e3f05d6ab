"""Helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, array_size, lit, sequence, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it multiple times."""
    return transform(array(value), func)[0]


def chunks(values: Column, size: Column) -> Column:
    """Split a non-empty array into consecutive chunks of ``size`` elements."""
    return transform(
        sequence(lit(1), array_size(values), size),
        lambda start: F.slice(values, start, size),
    )


def array_sum(values: Column) -> Column:
    """Sum a numeric array in double precision."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
