"""Propagate fleet dimension changes to the tables that denormalize its columns.

The warehouse stores every version of the dimension it receives, and each table records the last version applied to
it. Versions are applied in order, and only partitions with changed rows are rewritten.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.jobs import layout
from fleetlens.jobs.changes import DeliveryChanges
from fleetlens.jobs.run import Outcome, Run
from fleetlens.operators.columns import create_empty_df, union_by_name
from fleetlens.operators.merge import require_unique
from fleetlens.plans.fleets import (
    FLEET_FIELDS,
    diff_fleets,
    build_fleet_inventory,
    refresh_fleet_columns,
)
from fleetlens.session import run_concurrently
from fleetlens.sinks.tables import Table
from fleetlens.storage import run_with_metrics

# Tables with denormalized fleet columns, mapped to their join key in the fleet dimension.
JOIN_KEY_BY_TABLE = {
    layout.DELIVERIES: "backend_name",
    layout.SHIFTS: "uuid",
    layout.HOURLY_DELIVERIES: "backend_name",
    layout.RESTAURANT_WEEKLY: "backend_name",
    layout.ACTIVE_DRIVERS: "uuid",
}
_KEY_FIELDS = ("backend_name", "uuid")


def propagate_fleets(run: Run) -> Outcome:
    """Sync the fleet columns in the fact and rollup tables with the full source dimension.

    Rows that match a fleet are updated with its values, including nulls; unmatched rows are unchanged. Reports how
    many fleets were added, changed and removed since the last successful run, with details in ``logs/fleets``. Returns
    the total and changed row counts per table and fleet.
    """
    previous_version, run = run.table(layout.FLEET_VERSIONS).note(
        "propagated"
    ) or 0, with_fleets_stored(run)
    diff_df = diff_fleets(
        _read_fleet_version(run, previous_version),
        _read_fleet_version(run, run.fleets_version),
    )
    tables = [table for table in map(run.table, JOIN_KEY_BY_TABLE) if table.exists()]
    change_counts, *rewrite_counts = run_concurrently(
        run.spark,
        diff_df.groupBy("edit").count().collect,
        *(partial(follow_fleets, run, table) for table in tables),
    )
    versions = set(map(str, range(previous_version + 1, run.fleets_version + 1)))
    log_dfs = [
        log.read(versions)
        for log in (_get_rewrite_log(run, table) for table in tables)
        if log.exists()
    ]
    rewrites_df = union_by_name(
        [create_empty_df(run.spark, "table_name string, changed_rows bigint"), *log_dfs]
    )
    inventory_df = build_fleet_inventory(
        {table.spec.name: table.read() for table in tables}, rewrites_df
    )
    run.table(layout.FLEET_VERSIONS).set_note("propagated", run.fleets_version)
    stats = dict.fromkeys(("added", "changed", "removed"), 0) | dict(change_counts)
    partition_counts = {
        table.spec.name: count for table, count in zip(tables, rewrite_counts)
    }
    return run.outcome(
        "fleet propagation",
        inventory_df,
        **stats,
        partitions_rewritten=partition_counts,
    )


def with_fleets_stored(run: Run) -> Run:
    """Return the run context with ``fleets_version`` set, storing a new version if the dimension has changed."""
    if run.fleets_version:
        return run
    versions_table = run.table(layout.FLEET_VERSIONS)
    fleets_df = run.sources["fleets"].select(*FLEET_FIELDS)
    fingerprint = str(
        fleets_df.agg(
            F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20)"))
        ).first()[0]
    )
    latest = versions_table.note("latest") or {"version": 0, "fingerprint": None}
    if fingerprint == latest["fingerprint"]:
        return replace(run, fleets_version=latest["version"])

    version = latest["version"] + 1

    def write_version(table: Table, df: DataFrame) -> None:
        table.replace_partitions(
            df.withColumn("version", F.lit(version)), [str(version)]
        )

    actions = [
        partial(write_version, versions_table, fleets_df),
        *(partial(require_unique, fleets_df, key) for key in _KEY_FIELDS),
    ]
    if latest["version"]:
        actions.append(
            partial(
                write_version,
                run.table(layout.FLEET_EDITS),
                diff_fleets(_read_fleet_version(run, version - 1), fleets_df),
            )
        )
    run_concurrently(run.spark, *actions)
    versions_table.set_note("latest", {"version": version, "fingerprint": fingerprint})
    return replace(run, fleets_version=version)


def follow_fleets(run: Run, table: Table) -> int:
    """Update a table to the run's ``fleets_version`` and return the number of partitions rewritten.

    A table with no recorded version is compared against the full dimension.
    """
    applied_version = table.note("fleets_version")
    rewrite_count = 0
    if table.has_files():
        for version in range(
            applied_version + 1 if applied_version else run.fleets_version,
            run.fleets_version + 1,
        ):
            updates_df = _read_fleet_version(run, version).subtract(
                _read_fleet_version(run, version - 1 if applied_version else 0)
            )
            rewrite_count += _apply_fleet_version(run, table, version, updates_df)
    table.set_note("fleets_version", run.fleets_version)
    return rewrite_count


def _apply_fleet_version(
    run: Run, table: Table, version: int, updates_df: DataFrame
) -> int:
    """Count the affected rows using only the fleet columns, log the counts, and rewrite the affected partitions."""
    join_key = JOIN_KEY_BY_TABLE[table.spec]
    log = _get_rewrite_log(run, table)
    affected_df = refresh_fleet_columns(
        table.read(_find_fleet_partitions(run, table, updates_df)), updates_df, join_key
    ).filter("is_edited")
    grouped = affected_df.groupBy(
        table.partition().alias("partition"), *(f"fleet_{key}" for key in _KEY_FIELDS)
    )
    counts_df = grouped.agg(F.count("*").alias("changed_rows"))
    _, metrics = run_with_metrics(
        counts_df.withColumns(
            {"table_name": F.lit(table.spec.name), "version": F.lit(version)}
        ),
        lambda df: log.replace_partitions(df, [str(version)]),
        partitions=F.collect_set("partition"),
    )
    if partitions := metrics.get("partitions", []):
        refreshed_df = refresh_fleet_columns(
            table.read(partitions), updates_df, join_key
        ).drop("is_edited")
        table.replace_partitions(
            refreshed_df, partitions, notes={"fleets_version": version}
        )
    return len(partitions)


def _find_fleet_partitions(
    run: Run, table: Table, fleets_df: DataFrame
) -> set[str] | None:
    """Return the fleets' partitions from the daily delivery counts, or None if the table cannot be pruned."""
    if table.spec != layout.DELIVERIES:
        return None
    fleet_days = run.table(layout.FLEET_DAYS)
    if not DeliveryChanges(run).is_current(fleet_days):
        return None
    matched_df = fleet_days.read().join(
        fleets_df, F.col("fleet") == F.col("backend_name"), "left_semi"
    )
    return {
        day.isoformat()
        for (day,) in matched_df.select("gastronomic_day").distinct().collect()
    }


def _read_fleet_version(run: Run, version: int) -> DataFrame:
    return run.table(layout.FLEET_VERSIONS).read([str(version)]).drop("version")


def _get_rewrite_log(run: Run, table: Table) -> Table:
    return run.table(
        replace(layout.FLEET_EDITS, name=f"logs/fleet_rewrites/{table.spec.name}")
    )
