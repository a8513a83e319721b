"""Reconcile rollups against a full recomputation from deliveries, and repair mismatched partitions.

Incremental rollups cannot detect lost files or manual edits, and rollups refreshed over a lookback window miss
reports that arrive after that window. This is the only job that scans all deliveries to detect such drift.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.jobs import layout, rollups
from fleetlens.jobs.run import Outcome, Run
from fleetlens.operators.columns import create_empty_df, union_by_name
from fleetlens.operators.merge import compare_row_counts
from fleetlens.plans import demand
from fleetlens.plans.fleets import FLEET_FIELDS
from fleetlens.session import run_concurrently
from fleetlens.sinks.tables import Table, TableSpec
from fleetlens.storage import materialize, run_with_metrics, scratch_tables

_FINDINGS_SCHEMA = "table_name string, partition string, expected_rows bigint, missing_rows bigint, surplus_rows bigint"
# Excluded from the comparison: rows of a deleted fleet correctly retain these values, but recomputing gives null.
_DENORMALIZED_FLEET_COLUMNS = [
    f"fleet_{field}" for field in FLEET_FIELDS if field != "backend_name"
]


class _Rollup(NamedTuple):
    spec: TableSpec
    recount: Callable[[DataFrame, DataFrame], DataFrame]
    catch_up: Callable[[Run], Outcome]


_ROLLUPS = (
    _Rollup(
        layout.FLEET_DAYS,
        lambda deliveries_df, _: demand.count_daily_fleet_deliveries(deliveries_df),
        rollups.catch_up_fleet_days,
    ),
    _Rollup(
        layout.HOURLY_DELIVERIES, demand.hourly_deliveries, rollups.catch_up_hourly
    ),
    _Rollup(
        layout.RESTAURANT_WEEKLY, demand.restaurant_weekly, rollups.catch_up_weekly
    ),
)


def audit_rollups(run: Run, repair: bool = False) -> Outcome:
    """Compare each stored delivery rollup with a full recomputation; ``repair`` overwrites mismatched partitions.

    Returns expected, missing and surplus row counts per table and partition. A row with an incorrect count is both
    missing and surplus. Incremental tables apply their pending changes first, so an interrupted nightly run is not
    reported as a mismatch. Like a load, this job must be the only writer to the tables. If interrupted, rerun it; it
    will report only the remaining mismatches. The recomputation covers all days and drivers, so a repair also adds
    the omitted rows to a table that was built for one period or backfilled without test drivers.
    """
    targets = [
        (rollup, table)
        for rollup in _ROLLUPS
        if (table := run.table(rollup.spec)).exists()
    ]
    for rollup, table in targets:
        if table.note("version"):
            rollup.catch_up(run)
    deliveries_df = run.deliveries()
    fleets_df = run.sources["fleets"]
    tasks = (
        partial(_audit_table, table, rollup.recount(deliveries_df, fleets_df), repair)
        for rollup, table in targets
    )
    results = run_concurrently(run.spark, *tasks)
    findings_df = union_by_name(
        [create_empty_df(run.spark, _FINDINGS_SCHEMA), *(df for df, _ in results)]
    )
    mismatch_counts = {
        table.spec.name: count for (_, table), (_, count) in zip(targets, results)
    }
    return run.outcome(
        "rollup audit",
        findings_df,
        partitions_differing=mismatch_counts,
        repaired=repair,
    )


def _audit_table(
    table: Table, expected: DataFrame, repair: bool
) -> tuple[DataFrame, int]:
    """Audit and optionally repair one table, returning its findings and the number of mismatched partitions."""
    count_diff = F.col("stored_copies") - F.col("expected_copies")
    partition = table.partition()
    with scratch_tables(table.spark) as write_scratch:
        comparison_df = compare_row_counts(
            table.read(), expected, ignored=_DENORMALIZED_FLEET_COLUMNS
        )
        comparison_df = write_scratch(comparison_df) if repair else comparison_df
        findings_df = comparison_df.groupBy(
            F.lit(table.spec.name).alias("table_name"), partition.alias("partition")
        ).agg(
            F.sum("expected_copies").alias("expected_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("surplus_rows"),
        )
        has_mismatch = F.col("missing_rows") + F.col("surplus_rows") > 0
        findings_df, metrics = run_with_metrics(
            findings_df,
            materialize,
            wrong=F.collect_set(F.when(has_mismatch, F.col("partition"))),
        )
        mismatched_partitions = metrics.get("wrong", [])
        if repair and mismatched_partitions:
            table.mark_changed(None)
            corrected_df = comparison_df.filter(
                partition.isin(mismatched_partitions) & (F.col("expected_copies") > 0)
            )
            table.replace_partitions(
                corrected_df.select(expected.columns), mismatched_partitions
            )
    if not table.spec.partition_by:
        findings_df = findings_df.withColumn("partition", F.lit(None).cast("string"))
    return findings_df, len(mismatched_partitions)
