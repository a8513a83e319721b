"""Maintain the hourly and weekly rollup tables used by dashboards."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.jobs import layout
from fleetlens.jobs.changes import DeliveryChanges
from fleetlens.jobs.fleets import follow_fleets, with_fleets_stored
from fleetlens.jobs.intake import Ledger, newly_landed, get_quarantine_table, screened
from fleetlens.jobs.run import Outcome, Run, raise_on_bad_input
from fleetlens.operators.columns import union_by_name
from fleetlens.operators.merge import get_last_per_key, require_unique
from fleetlens.periods import ALL_DAYS, ONE_DAY, DayRange
from fleetlens.plans import demand, supply
from fleetlens.rules import MAX_SHIFT_HOURS
from fleetlens.session import run_concurrently
from fleetlens.sinks.tables import Table
from fleetlens.sources import reports
from fleetlens.storage import run_with_metrics, scratch_tables

DEMAND_LOOKBACK_DAYS = 3
SUPPLY_LOOKBACK_DAYS = 6


def build_hourly_deliveries(run: Run, days: DayRange = ALL_DAYS) -> Outcome:
    """Overwrite the given days (default: all) of the hourly demand table, leaving other days unchanged."""
    table = _before_partial_rebuild(
        run, run.table(layout.HOURLY_DELIVERIES), catch_up_hourly
    )
    hourly_df = demand.hourly_deliveries(run.deliveries(), run.sources["fleets"], days)
    table.replace_where(hourly_df, days.holds(F.col("gastronomic_day")))
    return run.outcome(table.spec.name, table.read())


def refresh_hourly_deliveries(
    run: Run, lookback: int = DEMAND_LOOKBACK_DAYS
) -> Outcome:
    """Recompute the last ``lookback`` days of the hourly demand table to include late-arriving deliveries."""
    days = DayRange.before(run.today, lookback)
    hourly_df = build_hourly_deliveries(run, days).rows
    return run.outcome(
        "hourly refresh",
        hourly_df.withColumn("refreshed", days.holds(F.col("gastronomic_day"))),
    )


def backfill_hourly_deliveries(run: Run, days: DayRange) -> Outcome:
    """Overwrite the entire hourly demand table with one period, excluding demo, test and staff drivers."""
    table = run.table(layout.HOURLY_DELIVERIES)
    fleets = run.sources["fleets"]
    require_unique(fleets, "backend_name")
    for metadata_key in ("version", "fleets_version"):
        table.set_note(metadata_key, None)
    table.replace(
        demand.count_hourly_real_driver_deliveries(run.deliveries(), fleets, days)
    )
    return run.outcome(table.spec.name, table.read())


def build_restaurant_weekly(run: Run, days: DayRange | None = None) -> Outcome:
    """Overwrite the restaurant rollup for the weeks containing the given days (default: the last complete week)."""
    table = _before_partial_rebuild(
        run, run.table(layout.RESTAURANT_WEEKLY), catch_up_weekly
    )
    days = days or DayRange.last_week(run.today)
    _overwrite_weeks(
        table,
        run.deliveries(),
        run.sources["fleets"],
        None if days == ALL_DAYS else days,
    )
    return run.outcome(table.spec.name, table.read())


def build_active_drivers(
    run: Run, days: DayRange | None = None, exact: bool = False, strict: bool = False
) -> Outcome:
    """Upsert worked driver-hours for the given days (default: the last six) from the landed shift reports.

    In ``strict`` mode, a bad report fails the job only if it can affect those days, regardless of when it landed.
    """
    table = _before_partial_rebuild(run, run.table(layout.ACTIVE_DRIVERS))
    days = days or DayRange.before(run.today, SUPPLY_LOOKBACK_DAYS)
    shifts_table = _catch_up_reported_shifts(run, table.spec.name)
    # Include long shifts that start before the range and extend into it.
    shift_start_days = DayRange(
        days.first - timedelta(hours=MAX_SHIFT_HOURS), days.last
    )
    if strict:
        # Reports are split at midnight, so a business day's shifts span two report dates.
        slice_start = F.col("slice_start")
        report_dates = DayRange(shift_start_days.first, shift_start_days.last + ONE_DAY)
        rejected_df = (
            get_quarantine_table(run, table.spec.name)
            .read()
            .filter(slice_start.isNull() | report_dates.holds_local(slice_start))
        )
        raise_on_bad_input(table.spec.name, rejected_df)
    shifts = shifts_table.read(set(map(str, shift_start_days)))
    table.upsert(
        supply.hourly_active_drivers(shifts, run.sources["fleets"], days, exact)
    )
    return run.outcome(table.spec.name, table.read())


def build_planned_drivers(
    run: Run, days: DayRange, exact: bool = False, strict: bool = False
) -> Outcome:
    """Upsert planned driver-hours for the given days from the roster export."""
    table = run.table(layout.PLANNED_DRIVERS)
    roster = run.sources["roster_shifts"]
    rejected_df = (
        supply.classify_roster(roster)
        .filter(F.col("problem").isNotNull())
        .select(*roster.columns, "problem")
    )
    hourly_df = supply.hourly_planned_drivers(roster, days, exact)
    run.with_quarantine(
        table.spec.name, rejected_df, lambda: table.upsert(hourly_df), strict
    )
    return run.outcome(table.spec.name, table.read())


def catch_up_fleet_days(run: Run) -> Outcome:
    """Incrementally update the delivery counts per fleet and day, which bound each fleet's hourly range."""
    table = run.table(layout.FLEET_DAYS)

    def apply_changes(changes: DataFrame, _: set[date]) -> tuple[DataFrame, set[str]]:
        return (
            demand.update_daily_fleet_counts(table.read(), changes),
            table.stored_partitions(),
        )

    DeliveryChanges(run).catch_up(
        table,
        lambda: demand.count_daily_fleet_deliveries(run.deliveries()),
        apply_changes,
    )
    return run.outcome(table.spec.name, table.read())


def catch_up_hourly(run: Run) -> Outcome:
    """Incrementally update the hourly demand table from the signed changes to the warehouse's deliveries."""
    run, change_feed = with_fleets_stored(run), DeliveryChanges(run)
    table = run.table(layout.HOURLY_DELIVERIES)
    fleet_days = run.table(layout.FLEET_DAYS)
    fleets = run.sources["fleets"]

    def apply_changes(
        changes: DataFrame, days: set[date]
    ) -> tuple[DataFrame, set[str]]:
        lifespans = demand.update_fleet_lifespans(fleet_days.read(), changes, days)
        lifespans, metrics = run_with_metrics(
            lifespans, materialize, months=F.flatten(F.collect_set("months"))
        )
        months = {*metrics.get("months", ()), *(day.replace(day=1) for day in days)}
        partitions = set(map(str, months))
        return (
            demand.update_hourly_demand(
                table.read(partitions), changes, lifespans, fleets, months
            ),
            partitions,
        )

    follow_fleets(run, table)
    catch_up_fleet_days(run)
    with scratch_tables(run.spark) as materialize:
        change_feed.catch_up(
            table,
            lambda: demand.hourly_deliveries(run.deliveries(), fleets),
            apply_changes,
        )
    return run.outcome(table.spec.name, table.read())


def catch_up_weekly(run: Run) -> Outcome:
    """Incrementally update the restaurant rollup from the signed changes to the warehouse's deliveries."""
    table = run.table(layout.RESTAURANT_WEEKLY)
    fleets = run.sources["fleets"]

    def apply_changes(
        changes: DataFrame, days: set[date]
    ) -> tuple[DataFrame, set[str]]:
        weeks = {str(_week_label(day)) for day in days}
        return (
            demand.update_restaurant_weekly(table.read(weeks), changes, fleets),
            weeks,
        )

    follow_fleets(with_fleets_stored(run), table)
    DeliveryChanges(run).catch_up(
        table, lambda: demand.restaurant_weekly(run.deliveries(), fleets), apply_changes
    )
    return run.outcome(table.spec.name, table.read())


def _before_partial_rebuild(
    run: Run, table: Table, catch_up: Callable[[Run], Outcome] | None = None
) -> Table:
    """Apply a table's pending changes first, so they are not double-counted in the rebuilt rows."""
    if table.note("version"):
        catch_up(run)
    elif table.note("fleets_version"):
        follow_fleets(with_fleets_stored(run), table)
    return table


def _catch_up_reported_shifts(run: Run, job: str) -> Table:
    """Load unprocessed responses and return the table holding the latest record for each shift."""
    table = run.table(layout.REPORTED_SHIFTS)

    def get_latest_records(*dfs: DataFrame) -> DataFrame:
        return get_last_per_key(
            union_by_name(dfs), table.spec.keys, reports.FETCH_ORDER
        )

    ledger = Ledger(run, table.spec.name, [table])
    report = reports.SHIFT_REPORT
    with newly_landed(run, ledger, report.endpoint) as responses, scratch_tables(
        run.spark
    ) as materialize:
        if responses is not None or ledger.is_blank:
            parsed_df = reports.read_reports(
                (
                    run.sources["backend_responses"].limit(0)
                    if responses is None
                    else responses
                ),
                report,
            )
            records, write_quarantine = screened(
                run, job, parsed_df, reports.refused, materialize
            )
            run_concurrently(
                run.spark,
                lambda: table.revise(
                    get_latest_records(reports.filter_accepted(records)),
                    get_latest_records,
                ),
                write_quarantine,
            )
    return table


def _week_label(day: date) -> int:
    return day.year * 100 + day.isocalendar().week


def _overwrite_weeks(
    table: Table, deliveries: DataFrame, fleets: DataFrame, days: Iterable[date] | None
) -> None:
    """Recompute the year-week partitions containing the given days, or all partitions if ``days`` is None."""
    if days is None:
        table.replace(demand.restaurant_weekly(deliveries, fleets))
        return
    # Labels combine calendar year and ISO week, so early January and late December can share a partition.
    week_labels = set(map(_week_label, days))
    years = (
        DayRange(date(year, 1, 1), date(year, 12, 31))
        for year in {label // 100 for label in week_labels}
    )
    affected_days = [
        day for year in years for day in year if _week_label(day) in week_labels
    ]
    weekly_df = demand.restaurant_weekly(
        deliveries.filter(F.col("gastronomic_day").isin(affected_days)), fleets
    )
    table.replace_partitions(weekly_df, set(map(str, week_labels)))
