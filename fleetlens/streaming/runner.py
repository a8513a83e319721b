"""Shared streaming helpers for running micro-batch handlers and reading the affected date partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import StreamingQueryProgress

from fleetlens.functions.times import utc_date
from fleetlens.jobs.run import Run
from fleetlens.operators.intervals import merge_intervals
from fleetlens.sinks.tables import Table

# Polling interval for query progress. Spark only retains progress for the last 100 batches.
_PROGRESS_SECONDS = 10


def consume(
    run: Run,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every_seconds: int | None = None,
    on_progress: Callable[[list[StreamingQueryProgress]], None] = lambda progress: None,
) -> None:
    """Pass each micro-batch and its ID to ``process_batch``, resuming from the warehouse's checkpoint for ``name``.

    ``on_progress`` is called periodically with recent progress, so it may see the same batch more than once.
    """
    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds} seconds"}
    )
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{run.warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        while not query.awaitTermination(_PROGRESS_SECONDS):
            on_progress(query.recentProgress)
    finally:
        query.stop()
        on_progress(query.recentProgress)


def log_progress(log: Table, name: str, progress: list[StreamingQueryProgress]) -> None:
    """Log the observed metrics, duration and state size once for each non-empty batch.

    Spark reports progress after a batch commits, so the last few entries may be lost if the application is killed.
    """
    last_entry = log.note("last_batch")
    entries = [
        {
            "stream": name,
            "batch_id": batch.batchId,
            **{
                key: value
                for _, row in sorted(batch.observedMetrics.items())
                for key, value in row.asDict().items()
            },
            "state_rows": sum(
                operator.numRowsTotal for operator in batch.stateOperators
            ),
            "milliseconds": batch.batchDuration,
        }
        for batch in progress
        if batch.numInputRows
        and (
            not last_entry
            or last_entry["stream"] != name
            or batch.batchId > last_entry["batch_id"]
        )
    ]
    if entries:
        log.append_unseen(
            log.spark.createDataFrame(pa.Table.from_pylist(entries)).coalesce(1)
        )
        log.set_note("last_batch", entries[-1])


def merge_time_spans(
    df: DataFrame, keys: Sequence[str], start: str, end: str, gap_seconds: int
) -> DataFrame:
    """Merge each key's time ranges into ``since``/``until`` spans that are more than ``gap_seconds`` apart.

    An extra 12 hours of tolerance keeps the number of spans per key small. An outlier timestamp from a bad clock
    gets its own span, so the days in between are not reprocessed.
    """
    intervals = df.select(*keys, F.col(start).alias("start"), F.col(end).alias("end"))
    merged = merge_intervals(intervals, keys, timedelta(hours=12, seconds=gap_seconds))
    return merged.withColumnsRenamed({"start": "since", "end": "until"})


def days_of_spans(spans: DataFrame) -> set[str]:
    """Return the UTC dates that overlap any ``since``/``until`` span."""
    date_ranges = spans.select(
        utc_date(F.col("since")).alias("since"), utc_date(F.col("until")).alias("until")
    ).distinct()
    days = date_ranges.select(F.explode(F.sequence("since", "until"))).distinct()
    return {day.isoformat() for (day,) in days.collect()}


def read_spans(table: Table, spans: DataFrame) -> DataFrame:
    """Read the partitions given by :func:`days_of_spans` from a table partitioned by UTC date."""
    return table.read(days_of_spans(spans) if table.has_files() else [])
