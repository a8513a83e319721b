"""Streaming jobs for the GPS feed: ingestion, last known positions and sessionization."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import SECOND
from fleetlens.jobs.intake import Ledger
from fleetlens.jobs.layout import utc_date_partitioned_spec
from fleetlens.jobs.run import Outcome, Run
from fleetlens.operators.joins import null_safe_join
from fleetlens.periods import any_utc_date_range
from fleetlens.plans import tracks
from fleetlens.session import run_concurrently
from fleetlens.sinks.batches import LoggedTable
from fleetlens.sinks.tables import Table, TableSpec
from fleetlens.storage import Materializer, scratch_tables
from fleetlens.streaming.runner import (
    consume,
    days_of_spans,
    read_spans,
    merge_time_spans,
)

TRACKING_POINTS = utc_date_partitioned_spec("tracking_points", ("uuid",), "datetime")
LAST_POSITIONS = TableSpec("live/last_positions", ("driver",))
SIGNALS = utc_date_partitioned_spec("live/signals", ("uuid",), "datetime")
SESSIONS = utc_date_partitioned_spec(
    "live/tracking_sessions", ("driver", "device", "session_start"), "session_start"
)

_DEVICE_KEY = ["driver", "device"]


def load_tracking_points(
    run: Run,
    start: datetime,
    stop: datetime,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> Outcome:
    """Append GPS points with timestamps between ``start`` and ``stop`` (inclusive), skipping those already stored.

    Each batch's row count, fields and time range are logged to the ``logs/tracking_points`` table.
    """
    feed = run.sources.stream("tracking_points", files_per_batch)
    points = feed.filter(F.col("datetime").between(start, stop)).drop("location")
    target = LoggedTable(run.warehouse, TRACKING_POINTS, "datetime", points.schema)
    # Use a separate checkpoint per time range: files already read for one range may contain points in another.
    load_name = f"tracking_points/{start.timestamp()}-{stop.timestamp()}"
    ledger = Ledger(run, load_name, [target.table], append_only=True)
    stream_name = f"{load_name}-{ledger.generation}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not target.has_taken(f"{stream_name}/{batch_id}"):
            target.append(batch, run.at, f"{stream_name}/{batch_id}")
        ledger.close()

    consume(run, stream_name, points, process_batch, every_seconds)
    return run.outcome(TRACKING_POINTS.name, target.table.read(), log=target.log.path)


def stream_last_position(
    run: Run, files_per_batch: int | None = None, every_seconds: int | None = None
) -> Outcome:
    """Upsert each driver's latest position. A late or duplicate point never overwrites a newer one."""
    table = run.table(LAST_POSITIONS)
    feed = run.sources.stream("tracking_points", files_per_batch)

    def process_batch(batch: DataFrame, _: int) -> None:
        table.revise(
            tracks.get_latest_fixes(batch),
            lambda stored, new: tracks.get_latest_positions(stored.unionByName(new)),
        )

    table.create(tracks.get_latest_fixes(feed).schema)
    consume(run, "last_position", feed, process_batch, every_seconds)
    return run.outcome(table.spec.name, table.read())


def stream_tracking_sessions(
    run: Run,
    gap_seconds: int = 600,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> Outcome:
    """Maintain each device's sessions, split at inactivity gaps longer than ``gap_seconds``.

    For each device in a batch, the time spans covered by its points and their adjacent sessions are
    resessionized. A late point can therefore extend a session or merge two.
    """
    feed = run.sources.stream("tracking_points", files_per_batch)
    seen_signals = run.table(SIGNALS)
    sessions = run.table(SESSIONS)
    gap = timedelta(seconds=gap_seconds)

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_tables(run.spark) as materialize:
            incoming = materialize(tracks.signals(batch))
            new_signals = seen_signals.unseen(incoming)
            if not sessions.has_files():
                write_sessions = partial(
                    sessions.append, tracks.sessionize_signals(incoming, gap)
                )
            else:
                spans = _spans_to_resessionize(
                    incoming, sessions.read(), gap_seconds, materialize
                )
                span_signals = _join_to_spans(
                    read_spans(seen_signals, spans), spans, "datetime"
                ).unionByName(new_signals)
                write_sessions = partial(
                    _replace_sessions,
                    sessions,
                    spans,
                    tracks.sessionize_signals(span_signals, gap),
                )
            run_concurrently(
                run.spark, lambda: seen_signals.append(new_signals), write_sessions
            )

    seen_signals.create(tracks.signals(feed).schema)
    sessions.create(tracks.sessionize_signals(tracks.signals(feed), gap).schema)
    consume(run, "tracking_sessions", feed, process_batch, every_seconds)
    return run.outcome(sessions.spec.name, sessions.read())


def _spans_to_resessionize(
    incoming: DataFrame, sessions: DataFrame, gap_seconds: int, keep: Materializer
) -> DataFrame:
    """Return per-device spans covering the incoming points and all stored sessions within ``gap_seconds`` of them."""
    point_spans = keep(
        merge_time_spans(incoming, _DEVICE_KEY, "datetime", "datetime", gap_seconds)
    )
    start = F.col("session_start")
    end = F.col("session_end")
    gap = timedelta(seconds=gap_seconds)
    # Filter on literal dates so that predicate pushdown can skip the files of unrelated sessions.
    days = map(date.fromisoformat, days_of_spans(point_spans))
    candidates = sessions.filter(
        any_utc_date_range(
            days, lambda first, stop: (end >= first - gap) & (start <= stop + gap)
        )
    )
    distance_micros = F.greatest(
        F.unix_micros("since") - F.unix_micros(end),
        F.unix_micros(start) - F.unix_micros("until"),
    )
    affected = null_safe_join(
        candidates,
        point_spans,
        _DEVICE_KEY,
        distance_micros <= gap_seconds * SECOND,
        how="left_semi",
    )
    return keep(
        merge_time_spans(
            point_spans.union(affected.select(*_DEVICE_KEY, start, end)),
            _DEVICE_KEY,
            "since",
            "until",
            gap_seconds,
        )
    )


def _join_to_spans(
    rows: DataFrame, spans: DataFrame, time: str, how: str = "left_semi"
) -> DataFrame:
    return null_safe_join(
        rows,
        spans,
        _DEVICE_KEY,
        F.col(time).between(F.col("since"), F.col("until")),
        how=how,
    )


def _replace_sessions(sessions: Table, spans: DataFrame, recut: DataFrame) -> None:
    days = days_of_spans(spans)
    unaffected = _join_to_spans(
        sessions.read(days), spans, "session_start", how="left_anti"
    )
    sessions.replace_partitions(unaffected.unionByName(recut), days)
