"""Jobs that copy tables between the warehouse and relational databases."""

from __future__ import annotations

from typing import Literal

from fleetlens.jobs.run import Outcome, Run
from fleetlens.sinks.database import write_database
from fleetlens.sources.database import read_database


def extract_table(
    run: Run, table: str, url: str, split_by: str | None = None, offline: bool = False
) -> Outcome:
    """Save a full database table as an extract with the same name, reading ``split_by`` ranges in parallel."""
    df = run.warehouse.extract(
        table, lambda: read_database(run.spark, url, table, split_by), offline
    )
    return run.outcome(f"extract of {table}", df, row_count=df.count())


def publish_table(
    run: Run,
    table: str,
    url: str,
    target: str | None = None,
    mode: Literal["replace", "append"] = "replace",
) -> Outcome:
    """Copy a warehouse table to the dashboard database."""
    df = run.warehouse.read_named(table)
    if df is None:
        raise FileNotFoundError(f"The warehouse has no rows in a table named {table!r}")
    write_database(df, url, target or table, mode)
    return run.outcome(f"publication of {table}", df, row_count=df.count())
