"""Load landed CSV reports into the delivery and shift fact tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.jobs import layout, whereabouts
from fleetlens.jobs.changes import DeliveryChanges
from fleetlens.jobs.fleets import follow_fleets, with_fleets_stored
from fleetlens.jobs.intake import Ledger, newly_landed, screened
from fleetlens.jobs.run import BadInput, Outcome, Run, raise_on_bad_input
from fleetlens.operators.columns import with_null_columns
from fleetlens.operators.merge import get_last_per_key, compute_signed_changes, upsert
from fleetlens.periods import DayRange
from fleetlens.plans import feeds
from fleetlens.plans.deliveries import (
    delivery_facts,
    delivery_records,
    legacy_view,
    wide_view,
)
from fleetlens.plans.demand import ROLLUP_INPUT_COLUMNS
from fleetlens.plans.fleets import with_fleet
from fleetlens.schemas import DELIVERY_COLUMNS, SHIFT_COLUMNS
from fleetlens.session import run_concurrently
from fleetlens.sinks.keyed import KeyTable
from fleetlens.sinks.tables import Table, TableSpec
from fleetlens.sources import reports, slices
from fleetlens.sources.reports import FETCH_ORDER, with_fetch_order
from fleetlens.storage import Materializer, run_with_metrics, scratch_tables

# A day's reports keep receiving late updates, so each nightly run refetches this many days.
LOOKBACK_DAYS = 2

_AUDIT_COLUMNS = {"inserted_at": "timestamp", "loaded_at": "timestamp"}

# Together with the key, these determine whether a row changed, its day partition and its contribution to the rollups.
_CHANGE_DETECTION_COLUMNS = {
    *FETCH_ORDER,
    *_AUDIT_COLUMNS,
    *ROLLUP_INPUT_COLUMNS,
    "fleet_backend_name",
}


@dataclass(frozen=True)
class _FactLoad:
    """Load configuration for one fact table.

    ``records`` parses ``columns`` from the responses and ``complete`` adds the derived columns; both also take the
    fleets. Set ``is_tracked`` when a timestamp correction can move a row to another day partition: the load then
    maintains a key index and publishes changes for the rollups. If ``reloads`` is set, a record is rewritten even
    if it was already loaded from the same report.
    """

    spec: TableSpec
    report: reports.ReportLayout
    columns: Sequence[str]
    records: Callable[[DataFrame, DataFrame], DataFrame]
    complete: Callable[[DataFrame, DataFrame], DataFrame]
    is_tracked: bool = False
    reloads: bool = True


_DELIVERIES = _FactLoad(
    layout.DELIVERIES,
    reports.DELIVERY_REPORT,
    list(DELIVERY_COLUMNS),
    delivery_records,
    delivery_facts,
    is_tracked=True,
)
_SHIFTS = _FactLoad(
    layout.SHIFTS,
    reports.SHIFT_REPORT,
    [*SHIFT_COLUMNS, "fleet_uuid"],
    lambda responses, fleets: reports.read_reports(responses, reports.SHIFT_REPORT),
    lambda shifts, fleets: with_fleet(shifts, fleets, "uuid"),
)


def load_deliveries(
    run: Run, days: DayRange | None = None, strict: bool = False
) -> Outcome:
    """Upsert delivery reports for the given days (default: the last two), flag test orders and add fleet data."""
    return _load_days(run, _DELIVERIES, days, strict)


def load_shifts(
    run: Run, days: DayRange | None = None, strict: bool = False
) -> Outcome:
    """Upsert shift reports for the given days (default: the last two) and add fleet data."""
    return _load_days(run, _SHIFTS, days, strict)


def catch_up_deliveries(run: Run) -> Outcome:
    """Load delivery reports not yet processed by an incremental run, regardless of the days they cover."""
    return _load_incremental(run, _DELIVERIES)


def catch_up_shifts(run: Run) -> Outcome:
    """Load shift reports not yet processed by an incremental run, regardless of the days they cover."""
    return _load_incremental(run, _SHIFTS)


def view_deliveries(
    run: Run, shape: Literal["legacy", "wide"] = "wide", target: str | None = None
) -> Outcome:
    """Return loaded deliveries in the 57- or 62-column schema of older dashboards; ``target`` exports them as CSV."""
    view = {"legacy": legacy_view, "wide": wide_view}[shape]
    view_df = view(delivery_facts(run.deliveries(), run.sources["fleets"]))
    return run.outcome(
        f"{shape} deliveries",
        view_df,
        export=target and run.warehouse.export_csv(target, view_df),
    )


def validate_reports(run: Run, strict: bool = False) -> Outcome:
    """Validate the header and field count of every landed CSV report without loading it."""
    validation_df = feeds.report_verdicts(run.sources["backend_responses"])
    if strict and (
        bad_row := validation_df.filter(F.col("verdict").startswith("bad_")).first()
    ):
        raise BadInput(
            f"{bad_row.verdict} in {bad_row.endpoint} {bad_row.response_id} ({bad_row.fleet_uuid}, {bad_row.slice_start})"
        )
    return run.outcome("report validation", validation_df)


def check_slices(
    run: Run, days: DayRange | None = None, fetcher: slices.SliceSource | None = None
) -> Outcome:
    """List the fetched, failed and missing report slices for the given days (default: the last two)."""
    expected_slices = slices.due_slices(
        run.sources["fleets"], days or DayRange.before(run.today, LOOKBACK_DAYS)
    )
    source = fetcher or slices.landed_source(run.sources["backend_responses"])
    return run.outcome(
        "slice coverage", feeds.compute_slice_coverage(expected_slices, source)
    )


def read_loaded_facts(run: Run) -> tuple[DataFrame, DataFrame]:
    """Return the current deliveries and shifts, with this run's merge action for each row."""
    return _with_action(run, _DELIVERIES), _with_action(run, _SHIFTS)


def _with_action(run: Run, load: _FactLoad) -> DataFrame:
    """Return a fact table with an ``action`` column: ``inserted``, ``updated`` or ``kept``.

    The action is derived from the audit timestamps, so a retry reports the same actions as the first attempt.
    """
    table = run.table(load.spec)
    if not table.note("opened"):
        return load.complete(
            run.sources[load.spec.name], run.sources["fleets"]
        ).withColumn("action", F.lit("kept"))
    action = F.when(F.col("inserted_at") == run.at, "inserted").when(
        F.col("loaded_at") == run.at, "updated"
    )
    return (
        table.read()
        .withColumn("action", action.otherwise("kept"))
        .drop(*_AUDIT_COLUMNS, *FETCH_ORDER)
    )


def _load_days(
    run: Run, load: _FactLoad, days: DayRange | None, strict: bool
) -> Outcome:
    slice_filter = slices.is_slice_of(
        load.report, days or DayRange.before(run.today, LOOKBACK_DAYS)
    )
    return _load(
        run, load, run.sources["backend_responses"].filter(slice_filter), strict
    )


def _load_incremental(run: Run, load: _FactLoad) -> Outcome:
    with newly_landed(
        run, Ledger(run, load.spec.name, [run.table(load.spec)]), load.report.endpoint
    ) as responses:
        # A report is only reprocessed after a restart, and rows stored by the interrupted job need no rewrite.
        return _load(run, replace(load, reloads=False), responses, strict=False)


def _load(
    run: Run, load: _FactLoad, responses: DataFrame | None, strict: bool
) -> Outcome:
    """Parse the reports once, quarantine rejected input and merge the latest record per key.

    Stored rows retain their fetch order, so an older report never overwrites newer data, even if it is loaded later.
    """
    table, fleets, counts = run.table(load.spec), run.sources["fleets"], {}
    is_initialized = table.exists() and table.note("opened") == table.identity()
    if responses is None and is_initialized:
        follow_fleets(with_fleets_stored(run), table)
    else:
        parsed_df = load.records(
            (
                run.sources["backend_responses"].limit(0)
                if responses is None
                else responses
            ),
            fleets,
        )
        with scratch_tables(run.spark) as materialize:
            parse = partial(
                screened, run, load.spec.name, parsed_df, reports.refused, materialize
            )
            (records, write_quarantine), run = run_concurrently(
                run.spark, parse, partial(with_fleets_stored, run)
            )
            latest_df = get_last_per_key(
                reports.filter_accepted(records), load.spec.keys, FETCH_ORDER
            )
            batch = latest_df.select(
                *load.columns, *FETCH_ORDER, F.lit(run.at).alias("loaded_at")
            )

            def merge_batch() -> dict[str, Any]:
                if strict:
                    raise_on_bad_input(load.spec.name, reports.refused(records))
                return (
                    _upsert_batch(run, load, table, batch, materialize)
                    if is_initialized
                    else _initial_load(run, load, table, batch)
                )

            counts, _ = run_concurrently(run.spark, merge_batch, write_quarantine)
    metrics = {action: counts.get(action, 0) for action in ("inserted", "updated")}
    return run.outcome(load.spec.name, _with_action(run, load), **metrics)


def _initial_load(
    run: Run, load: _FactLoad, table: Table, batch: DataFrame
) -> dict[str, Any]:
    """Write the full table, seeded from the source table of the same name or from externally written rows."""
    if not table.has_files():
        table.set_note("opened", None)
    seed_df = table.read() if table.note("opened") else run.sources[load.spec.name]
    if load.is_tracked:
        seed_df = seed_df.withColumnRenamed("fleet_backend_name", "fleet")
        DeliveryChanges(run).start_over()
        run.table(layout.DELIVERY_INDEX).set_note("opened", None)
    table.mark_changed(None)
    merged_df = upsert(
        with_fetch_order(with_null_columns(seed_df, _AUDIT_COLUMNS)),
        batch,
        load.spec.keys,
    )
    facts = load.complete(_with_inserted_at(merged_df, run), run.sources["fleets"])
    _, counts = run_with_metrics(
        facts, table.replace, **_count_actions(F.col("loaded_at") == run.at, run)
    )
    table.set_note("fleets_version", run.fleets_version)
    table.set_note("opened", table.identity())
    return counts


def _upsert_batch(
    run: Run, load: _FactLoad, table: Table, batch: DataFrame, materialize: Materializer
) -> dict[str, Any]:
    """Compute the batch's signed changes and rewrite the affected day partitions.

    A few corrections can touch every partition, so the diff reads only the key and change detection columns.
    """
    follow_fleets(run, table)
    days_agg = F.collect_set(table.partition())
    key_index = KeyTable(run.warehouse, layout.DELIVERY_INDEX, load.is_tracked)
    keys = load.spec.keys
    enriched_df = load.complete(batch, run.sources["fleets"])
    payload_cols = enriched_df.drop(*keys, *_CHANGE_DETECTION_COLUMNS).columns
    batch, metrics = run_with_metrics(
        enriched_df.drop(*payload_cols), materialize, days=days_agg
    )
    if not (days := set(metrics.get("days", ()))):
        return {}
    if load.is_tracked:
        days |= whereabouts.find_candidate_days(key_index, table, batch)
    changes = _with_inserted_at(
        compute_signed_changes(
            table.read(days).drop(*payload_cols), batch, keys, FETCH_ORDER, load.reloads
        ),
        run,
    )
    changes, metrics = run_with_metrics(
        changes, materialize, days=days_agg, **_count_actions(F.col("sign") > 0, run)
    )
    if days := metrics.get("days"):
        metadata = None
        if load.is_tracked:
            update_index = partial(
                key_index.append,
                whereabouts.build_index_rows(changes.filter("sign > 0")),
                days,
            )
            metadata, _ = run_concurrently(
                run.spark,
                partial(DeliveryChanges(run).publish, changes, days),
                update_index,
            )
        table.mark_changed(days)
        table.apply_changes(
            changes, days, enriched_df.select(*keys, *payload_cols), metadata
        )
    return metrics


def _with_inserted_at(merged_df: DataFrame, run: Run) -> DataFrame:
    inserted_at = F.when(F.col("action") == "inserted", run.at).otherwise(
        F.col("inserted_at")
    )
    return merged_df.withColumn("inserted_at", inserted_at).drop("action")


def _count_actions(is_loaded: Column, run: Run) -> dict[str, Column]:
    is_new = F.col("inserted_at").eqNullSafe(run.at)
    return {
        "inserted": F.count_if(is_loaded & is_new),
        "updated": F.count_if(is_loaded & ~is_new),
    }
