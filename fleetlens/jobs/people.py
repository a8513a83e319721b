"""Driver jobs: payroll and reconciliation across the ERP, backend and roster."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.jobs.run import Outcome, Run
from fleetlens.operators.columns import union_by_name
from fleetlens.operators.statistics import profile_missing_values
from fleetlens.periods import DayRange
from fleetlens.plans import payroll, people, reconciliation
from fleetlens.rules import UK_COMPANY_ID
from fleetlens.session import run_concurrently
from fleetlens.storage import scratch_tables

_BACKEND_TABLES = ("drivers", "app_users", "fleets")
_COMPARISONS = ("driver_sync_backend", "driver_sync_roster")


def run_payroll(
    run: Run, country: str, company: int, month: date, per_city: bool = False
) -> Outcome:
    """Export a country's payroll for the month containing the given date as CSV, and save its two input extracts."""
    name = f"payroll_{country}_{month:%Y-%m}"
    deliveries = run.deliveries()
    fleets = run.sources["fleets"].filter(F.col("country_code") == country)
    readers = {
        f"{name}_payees": lambda: payroll.get_payees(
            run.sources["erp_records"], company
        ),
        f"{name}_counts": lambda: payroll.compute_driver_totals(
            deliveries, fleets, DayRange.month_of(month)
        ),
    }
    payees, totals = _run_extracts(run, readers)
    payroll_df = payroll.build_payroll(totals, payees, per_city)
    agg_funcs = {
        "count": F.count,
        "sum": F.sum,
        "minimum": F.min,
        "maximum": F.max,
        "mean": F.avg,
    }
    summary = payroll_df.agg(
        *(
            agg_func("number_of_deliveries").alias(stat_name)
            for stat_name, agg_func in agg_funcs.items()
        )
    )
    export, stats = run_concurrently(
        run.spark, lambda: run.warehouse.export_csv(name, payroll_df), summary.first
    )
    return run.outcome(
        name, payroll_df, export=export, deliveries_per_driver=stats.asDict()
    )


def sync_backend(
    run: Run, company: int = UK_COMPANY_ID, offline: bool = False
) -> Outcome:
    """Reconcile a company's ERP drivers with the backend by username, then snapshot and export the result.

    Drivers without a fleet or login are listed in the history table ``orphan_drivers``.
    """
    erp, *tables = _run_extracts(
        run, _erp_reader(run, company) | _table_readers(run, *_BACKEND_TABLES), offline
    )
    with scratch_tables(run.spark) as materialize:
        backend_results = _compare_with_backend(
            run, erp, materialize(people.link_drivers(*tables))
        )
        return _publish(
            run, "driver_sync_backend", {"erp_drivers": erp} | backend_results
        )


def sync_roster(
    run: Run, company: int = UK_COMPANY_ID, offline: bool = False
) -> Outcome:
    """Reconcile a company's ERP drivers with the roster by salary ID, then snapshot and export the result."""
    erp, roster = _run_extracts(
        run, _erp_reader(run, company) | _roster_reader(run), offline
    )
    return _publish(
        run,
        "driver_sync_roster",
        {"erp_drivers": erp} | _compare_with_roster(run, erp, roster),
    )


def sync_drivers(
    run: Run, company: int = UK_COMPANY_ID, offline: bool = False
) -> Outcome:
    """Run both reconciliations on one set of extracts, and profile every extract, orphan list and result.

    The profile exposes unexpectedly empty columns and row count drops before they leave drivers unpaid.
    """
    readers = (
        _erp_reader(run, company)
        | _roster_reader(run)
        | _table_readers(run, *_BACKEND_TABLES)
    )
    erp, roster, drivers, users, fleets = _run_extracts(run, readers, offline)
    with scratch_tables(run.spark) as materialize:
        linked = materialize(people.link_drivers(drivers, users, fleets))
        backend_results, roster_results = run_concurrently(
            run.spark,
            partial(_compare_with_backend, run, erp, linked),
            partial(_compare_with_roster, run, erp, roster),
        )
        raw_tables = people.get_raw_backend_tables(linked, users, fleets)
        return _publish(
            run,
            "driver_sync",
            {"erp_drivers": erp} | raw_tables | backend_results | roster_results,
        )


def list_missing_in_erp(run: Run) -> Outcome:
    """Append today's roster employees and backend drivers missing from the ERP to their history tables."""
    tables = (
        run.sources[name]
        for name in ("erp_records", "roster_employees", "drivers", "app_users")
    )
    snapshots = run_concurrently(
        run.spark,
        *(
            partial(
                run.snapshot,
                f"{source}_missing_in_erp",
                missing_df.withColumn("run_date", F.lit(run.today)),
            )
            for source, missing_df in reconciliation.missing_in_erp(*tables).items()
        ),
    )
    return run.outcome(
        "drivers missing in the ERP", union_by_name(snapshots).drop("etl_timestamp")
    )


def extract_drivers(run: Run, offline: bool = False) -> Outcome:
    """Save full extracts of the backend's driver and fleet tables, and return the joined extracts."""
    readers = _table_readers(run, "drivers", "fleets")
    return run.outcome(
        "driver extract",
        people.join_drivers_to_fleets(*_run_extracts(run, readers, offline)),
    )


def _erp_reader(run: Run, company: int) -> dict[str, Callable[[], DataFrame]]:
    filters = people.active_supplier_filters(company)
    return {
        f"erp_drivers_{company}": lambda: people.erp_drivers(
            run.sources["erp_records"], filters
        )
    }


def _roster_reader(run: Run) -> dict[str, Callable[[], DataFrame]]:
    return {
        "roster_drivers": lambda: people.normalize_roster_drivers(
            run.sources["roster_employees"]
        )
    }


def _table_readers(run: Run, *names: str) -> dict[str, Callable[[], DataFrame]]:
    return {name: partial(run.sources.__getitem__, name) for name in names}


def _run_extracts(
    run: Run, readers: Mapping[str, Callable[[], DataFrame]], offline: bool = False
) -> list[DataFrame]:
    return run_concurrently(
        run.spark,
        *(
            partial(run.warehouse.extract, *named_reader, offline)
            for named_reader in readers.items()
        ),
    )


def _compare_with_backend(
    run: Run, erp: DataFrame, linked: DataFrame
) -> dict[str, DataFrame]:
    backend = people.backend_drivers(linked)
    snapshot, _ = run_concurrently(
        run.spark,
        lambda: run.snapshot(
            "driver_sync_backend", reconciliation.reconcile_with_backend(erp, backend)
        ),
        lambda: run.snapshot("orphan_drivers", people.orphan_drivers(linked)),
    )
    return {"backend_drivers": backend, "driver_sync_backend": snapshot}


def _compare_with_roster(
    run: Run, erp: DataFrame, roster: DataFrame
) -> dict[str, DataFrame]:
    snapshot = run.snapshot(
        "driver_sync_roster", reconciliation.reconcile_with_roster(erp, roster)
    )
    return {"roster_drivers": roster, "driver_sync_roster": snapshot}


def _publish(run: Run, name: str, tables: Mapping[str, DataFrame]) -> Outcome:
    """Export the reconciliation tables and snapshot a missing-value profile of all tables.

    The result contains ``tables[name]`` if present, otherwise the profile.
    """
    export_names = [table_name for table_name in _COMPARISONS if table_name in tables]
    profile, *exports = run_concurrently(
        run.spark,
        lambda: run.snapshot(f"{name}_profile", profile_missing_values(tables)),
        *(
            partial(run.warehouse.export_csv, table_name, tables[table_name])
            for table_name in export_names
        ),
    )
    null_stats_df = profile.select(
        "table_name", "column_name", "row_count", "null_count", "null_percent"
    )
    column_stats = null_stats_df.collect()
    return run.outcome(
        name,
        tables.get(name, null_stats_df),
        exports=dict(zip(export_names, exports)),
        row_counts={row.table_name: row.row_count for row in column_stats},
        missing_values={
            f"{row.table_name}.{row.column_name}": row.null_count
            for row in column_stats
        },
    )
