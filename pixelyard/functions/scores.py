"""Convert per-class model scores to predicted class IDs and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    get,
    lit,
    sort_array,
    when,
)

from pixelyard.schemas import CAT, DOG


def argmax_class(scores: Column) -> Column:
    """Return the zero-based index of the first maximum score, or null if there are no scores. NaN ranks highest."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def class_label(
    class_id: Column, labels: Sequence[str] = (CAT,), default: str = DOG
) -> Column:
    """Return ``labels[class_id]``, or ``default`` if the ID is out of range. A null ID returns null."""
    return when(
        class_id.isNotNull(), coalesce(get(lit(list(labels)), class_id), lit(default))
    )


def decision_margin(scores: Column) -> Column:
    """Return the difference between the top two scores: 0 on a tie, null if there is only one class."""
    return array_max(scores) - get(sort_array(scores, asc=False), 1)
