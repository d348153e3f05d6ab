"""Helpers for configuring and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pixelyard.sources.table import Table
from pixelyard.sources.tracking import TrackingStore


def start(writer: DataStreamWriter, root: str, interval: str | None) -> StreamingQuery:
    """Start a streaming query from the checkpoint under ``root``.

    With an ``interval`` such as ``"10 seconds"``, the query keeps running on a processing-time trigger. Without one,
    it processes the available data and stops, which suits scheduled jobs.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        writer.option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame], object],
    *outputs: Table | TrackingStore,
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer. ``handler`` must be idempotent because batches are replayed after a failure.

    Small commits in ``outputs`` are compacted as needed, so each batch opens few files even in a long-running stream.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        handler(batch_df)
        for output in outputs:
            output.merge_recent()

    return stream_df.writeStream.foreachBatch(process_batch)
