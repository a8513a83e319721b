"""Nightly pipeline: run the fact loads, then the rollups that depend on them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.jobs import feeds, layout, loads, rollups, whereabouts
from fleetlens.jobs.changes import DeliveryChanges
from fleetlens.jobs.fleets import with_fleets_stored
from fleetlens.jobs.run import Outcome, Run
from fleetlens.plans.totals import (
    find_closed_month_adjustments,
    compute_control_totals,
    daily_totals,
    invalidate_changed_totals,
)
from fleetlens.session import run_concurrently
from fleetlens.sinks.keyed import KeyTable
from fleetlens.sinks.tables import Table

# Jobs within a phase are independent of each other; each phase depends on the previous one.
PHASES = (
    {"deliveries": loads.catch_up_deliveries, "shifts": loads.catch_up_shifts},
    {
        "hourly_deliveries": rollups.catch_up_hourly,
        "restaurant_weekly": rollups.catch_up_weekly,
    },
)
NIGHTLY_JOBS = tuple(name for phase in PHASES for name in phase)


def run_nightly(run: Run, jobs: Sequence[str] = NIGHTLY_JOBS) -> Outcome:
    """Run the given nightly jobs (default: all) in dependency order and return control totals per fleet and day.

    Loads pick up all unprocessed reports, including late-arriving ones, and rollups apply the signed changes.
    An interrupted run can be retried at any time. A retry with the same run timestamp returns the same totals.
    """
    metrics = _run_jobs(run, jobs)
    return run.outcome(
        "nightly run", compute_control_totals(*loads.read_loaded_facts(run)), **metrics
    )


def update_warehouse(run: Run) -> Outcome:
    """Incrementally update deliveries, shifts, events and rollups, and record the stored tables' daily totals.

    Each run loads all unprocessed responses, which covers missed runs and late-arriving data. Totals are stored
    by run date in the ``daily_totals`` table and recomputed only for the days that changed.
    """
    job_metrics, events_result = run_concurrently(
        run.spark,
        partial(_run_jobs, run, NIGHTLY_JOBS),
        partial(feeds.catch_up_events, run),
    )
    tables = [
        run.table(spec)
        for spec in (layout.DELIVERIES, layout.HOURLY_DELIVERIES, layout.SHIFTS)
    ]
    tables += [run.table(feeds.event_layout(kind)) for kind in ("controller", "driver")]
    history = run.table(layout.DAILY_TOTALS)
    totals = _current_totals(history, tables).select(
        F.lit(run.today).alias("run_date"), "*"
    )
    history.replace_partitions(totals, [str(run.today)])
    history.set_note("latest", str(run.today))
    for table in tables:
        table.set_note("changed_days", [])
    return run.outcome(
        "warehouse update", history.read(), **job_metrics, events=events_result.figures
    )


def _run_jobs(run: Run, jobs: Sequence[str]) -> dict[str, Any]:
    if unknown_jobs := sorted(set(jobs) - set(NIGHTLY_JOBS)):
        raise ValueError(f"Unknown nightly jobs: {', '.join(unknown_jobs)}")
    # Opening the shared tables completes their pending swaps, even if the interrupted load is not part of this run.
    DeliveryChanges(run)
    run, metrics = with_fleets_stored(run), {}
    for phase in PHASES:
        names = [name for name in phase if name in jobs]
        actions = [partial(phase[name], run) for name in names]
        if "deliveries" in metrics:
            # Build the key index in the same run as the full load, so later runs avoid a full table scan.
            key_index = KeyTable(run.warehouse, layout.DELIVERY_INDEX)
            actions.append(
                partial(
                    whereabouts.enter_stored, key_index, run.table(layout.DELIVERIES)
                )
            )
        results = run_concurrently(run.spark, *actions)
        metrics |= {name: result.figures for name, result in zip(names, results)}
    return metrics


def _current_totals(history: Table, tables: Sequence[Table]) -> DataFrame:
    """Return the previous run's totals, recomputed for the days that have since changed in each table."""
    last_run_date = history.note("latest")
    changed_days = [table.note("changed_days") for table in tables]
    if last_run_date not in history.stored_partitions() or None in changed_days:
        return daily_totals(*(table.read() for table in tables))

    def read_days(table: Table, days: list[str]) -> DataFrame:
        if table.spec != layout.HOURLY_DELIVERIES:
            return table.read(days)
        months = {f"{day[:-2]}01" for day in days}
        return table.read(months).filter(
            F.col("gastronomic_day").cast("string").isin(days)
        )

    totals = daily_totals(
        *map(read_days, tables, changed_days),
        invalidate_changed_totals(history.read([last_run_date]), changed_days),
    )
    # Change tracking does not cover rows with a null day.
    return totals.dropna(subset="day") if any(changed_days) else totals


def list_adjustments(run: Run, closing_date: date) -> Outcome:
    """List the drivers and restaurants whose months before the closing date were changed by the loaded reports.

    The source delivery table is assumed to reflect what was paid and invoiced.
    """
    return run.outcome(
        "adjustments",
        find_closed_month_adjustments(
            run.sources["deliveries"], run.deliveries(), closing_date
        ),
    )


def compact_keys(run: Run, max_small_files: int = 8) -> Outcome:
    """Compact the small files that each load appends to the key tables, so lookups open fewer files.

    The data is unchanged. Like a load, this requires exclusive write access. Returns the rewritten day partitions.
    """
    tables = [
        KeyTable(run.warehouse, spec)
        for spec in (layout.DELIVERY_INDEX, layout.SEEN_EVENTS)
    ]
    compacted_partitions = [
        (table.rows.spec.name, day)
        for table in tables
        for day in table.compact(max_small_files)
    ]
    partitions_df = run.spark.createDataFrame(
        compacted_partitions, "table string, day string"
    )
    return run.outcome(
        "key compaction", partitions_df, days_rewritten=len(compacted_partitions)
    )
