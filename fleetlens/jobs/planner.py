"""Import the staff planner's shift and employee files."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.jobs.people import sync_roster
from fleetlens.jobs.rollups import build_planned_drivers
from fleetlens.jobs.run import Outcome, Run
from fleetlens.periods import DayRange
from fleetlens.plans.supply import audit_planned_shifts
from fleetlens.session import run_concurrently
from fleetlens.sources.reports import filter_accepted
from fleetlens.sources.roster import (
    EMPLOYEE_FILE_COLUMNS,
    SHIFT_FILE_COLUMNS,
    read_roster_export,
)


def import_planner_files(
    run: Run,
    shifts_file: str,
    employees_file: str,
    days: DayRange,
    strict: bool = False,
    separator: str = ";",
    line_end: str | None = None,
) -> Outcome:
    """Update a period's planned hours and the roster reconciliation from the planner's two files.

    Returns every imported shift with its import status and its ERP and roster matches by salary ID.
    Malformed records and rejected shifts are quarantined.
    """

    def import_file(name: str, path: str, required_cols: Collection[str]) -> DataFrame:
        reader = partial(
            read_roster_export, run.spark, path, required_cols, separator, line_end
        )
        records = run.warehouse.extract(name, reader)
        malformed_df = records.filter(F.col("problem").isNotNull()).select(
            "problem", "content"
        )
        return run.with_quarantine(
            name, malformed_df, lambda: filter_accepted(records), strict
        )

    shifts, employees = run_concurrently(
        run.spark,
        lambda: import_file("planner_shifts", shifts_file, SHIFT_FILE_COLUMNS).select(
            *SHIFT_FILE_COLUMNS
        ),
        lambda: import_file("planner_employees", employees_file, EMPLOYEE_FILE_COLUMNS),
    )
    import_run = replace(
        run,
        sources=run.sources.with_tables(
            roster_shifts=shifts, roster_employees=employees
        ),
    )
    build_planned_drivers(import_run, days, strict=strict)
    sync_result = sync_roster(import_run)
    return run.outcome(
        "planner import",
        audit_planned_shifts(shifts, sync_result.rows),
        **sync_result.figures,
    )
