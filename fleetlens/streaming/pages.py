"""Streaming ingestion of raw audit feed pages into the controller and driver event tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import MINUTE, SECOND
from fleetlens.jobs.feeds import FEED_START, EventLoad
from fleetlens.jobs.run import Outcome, Run
from fleetlens.operators.columns import union_by_name
from fleetlens.sinks.tables import TableSpec
from fleetlens.sources.pages import read_valid_documents
from fleetlens.storage import run_with_metrics, scratch_tables
from fleetlens.streaming.runner import consume, log_progress


def stream_event_pages(
    run: Run,
    landing: str | None = None,
    controller_target: str = "controller_events",
    driver_target: str = "driver_events",
    start: datetime = FEED_START,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    memory_minutes: int = 24 * 60,
) -> Outcome:
    """Append events after ``start`` from pages arriving in ``landing`` (default: the configured source folder).

    The targets are backfilled from the stored feed on the first run, and again if they are emptied. Deduplication
    keeps the first copy of each event, ordered by file landing time and then fetch order. Spark's state store drops
    duplicates of UUIDs that landed in the last ``memory_minutes``. All other events go through an exact lookup, so
    neither state retention nor batch size affects the result. Each target's batches are logged to ``logs/<target>``
    and the stream's input metrics to ``logs/event_pages``. Returns the union of both targets.
    """
    if landing:
        run = replace(run, sources=run.sources.with_tables(backend_responses=landing))
    load = EventLoad(
        run,
        "event_pages",
        {"controller": controller_target, "driver": driver_target},
        start,
    )
    if load.ledger.is_blank:
        load.take_stored_feed()
        load.ledger.close()
    stream_name = f"{load.name}-{load.ledger.generation}"
    progress_log = run.table(TableSpec("logs/event_pages", ("stream", "batch_id")))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_tables(run.spark) as materialize:
            landed_micros = F.unix_micros("landed_on")
            batch, metrics = run_with_metrics(
                batch,
                materialize,
                oldest=F.min(landed_micros),
                newest=F.max(landed_micros),
            )
            if metrics.get("newest") is None:
                return
            max_landed_micros = max(
                metrics["newest"],
                progress_log.note("newest_landing") or metrics["newest"],
            )
            progress_log.set_note("newest_landing", max_landed_micros)
            # Pages and UUIDs are written by different tasks, so this flag lets each scan skip the other's files.
            pages = batch.filter("is_page").drop("is_page", "uuid")
            fresh_uuids = batch.filter("NOT is_page").select("uuid")
            # Stateful deduplication drops all rows behind the watermark, even unseen ones, so late pages bypass it.
            late_cutoff = max_landed_micros - memory_minutes * MINUTE + SECOND

            def drop_recent_duplicates(df: DataFrame) -> DataFrame:
                flagged = df.join(
                    fresh_uuids.withColumn("is_fresh", F.lit(True)), "uuid", "left"
                )
                return flagged.filter(
                    F.col("is_fresh") | (landed_micros <= late_cutoff)
                ).drop("is_fresh")

            uuids = fresh_uuids if metrics["oldest"] > late_cutoff else None
            load.take_pages(
                pages,
                drop_recent_duplicates,
                source=f"{stream_name}/{batch_id}",
                uuids=uuids,
            )
        load.ledger.close()

    responses = run.sources.stream("backend_responses", files_per_batch)
    pages = responses.withColumn("landed_on", F.col("_metadata.file_modification_time"))
    pages = pages.filter(F.col("endpoint") == "event_page")
    branches = {
        True: _observe_page_metrics(pages),
        False: _deduplicate_uuids(pages, memory_minutes),
    }
    stream = union_by_name(
        [df.withColumn("is_page", F.lit(is_page)) for is_page, df in branches.items()]
    )
    consume(
        run,
        stream_name,
        stream,
        process_batch,
        every_seconds,
        partial(log_progress, progress_log, stream_name),
    )
    return run.outcome("event pages", load.together())


def _observe_page_metrics(pages: DataFrame) -> DataFrame:
    total_bytes = F.zeroifnull(F.sum(F.octet_length("body")))
    return pages.observe(
        "received", F.count("*").alias("pages"), total_bytes.alias("page_bytes")
    )


def _deduplicate_uuids(pages: DataFrame, memory_minutes: int) -> DataFrame:
    """Deduplicate UUIDs within the watermark. Only UUIDs are returned, as Spark keeps an arbitrary copy, not the first."""
    documents = read_valid_documents(
        pages, "event_page", "items array<struct<uuid:string>>"
    )
    uuids = documents.select(
        F.explode(F.array_distinct("document.items.uuid")).alias("uuid"), "landed_on"
    ).dropna()
    fresh_uuids = uuids.withWatermark(
        "landed_on", f"{memory_minutes} minutes"
    ).dropDuplicatesWithinWatermark(["uuid"])
    return fresh_uuids.select("uuid").observe(
        "passed", F.count("*").alias("fresh_uuids")
    )
