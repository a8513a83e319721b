"""Tests for detecting and repairing rollups that are out of sync with the deliveries table."""

import shutil
from pathlib import Path

from fleetlens.jobs import layout, loads, nightly, rollups
from fleetlens.jobs.audit import audit_rollups
from fleetlens.operators.merge import compare_row_counts
from fleetlens.periods import ALL_DAYS
from tests.comparing import collect_tuples
from tests.samples import FLEETS, make_df
from tests.stopping import list_data_files, run_with_injected_crashes
from tests.test_incremental import (
    LATE_REPORT,
    NEXT_NIGHT,
    STORED,
    assert_rollups_equal_a_rebuild,
)

ROLLUPS = ("hourly_deliveries", "restaurant_weekly")


def collect_mismatches(result):
    return collect_tuples(result.rows.filter("missing_rows + surplus_rows > 0"))


def test_compare_row_counts_handles_nulls_and_duplicates(spark):
    schema = "key string, total int, note string"
    stored_df = make_df(
        spark, schema, [(None, 1, None), ("a", 2, "old"), *[("b", 3, "old")] * 2]
    )
    expected_df = make_df(
        spark, schema, [(None, 1, "new"), ("a", 5, "new"), ("b", 3, "new")]
    )
    assert set(
        collect_tuples(
            compare_row_counts(stored_df, expected_df, ignored=["note", "absent"])
        )
    ) == {
        (None, 1, None, 1, 1),
        ("a", 2, "old", 1, 0),
        ("a", 5, "new", 0, 1),
        ("b", 3, "old", 2, 1),
    }


def test_audit_returns_no_rows_without_rollups(make_run):
    assert audit_rollups(make_run(), repair=True).rows.collect() == []


def test_audit_detects_missing_and_duplicate_files_and_rewrites_only_affected_partitions(
    make_run, warehouse
):
    run = make_run(**STORED)
    nightly.run_nightly(run)
    shutil.rmtree(Path(warehouse.root, "hourly_deliveries/month=2015-12-01"))
    [part_file] = Path(warehouse.root).glob("restaurant_weekly/year_week=201605/part-*")
    shutil.copy(part_file, part_file.with_name("part-again.parquet"))
    files_before = list_data_files(warehouse.root, *ROLLUPS)

    assert collect_mismatches(audit_rollups(run)) == [
        ("hourly_deliveries", "2015-12-01", 31 * 24, 31 * 24, 0),
        ("restaurant_weekly", "201605", 1, 0, 1),
    ]
    assert list_data_files(warehouse.root, *ROLLUPS) == files_before

    _, crash_count = run_with_injected_crashes(
        lambda delay: audit_rollups(make_run(NEXT_NIGHT + delay), repair=True)
    )
    assert crash_count >= 2
    assert {
        file.parent.name
        for file in files_before - list_data_files(warehouse.root, *ROLLUPS)
    } == {"year_week=201605"}
    assert_rollups_equal_a_rebuild(run)


def test_audit_ignores_pending_changes_and_removed_fleets(make_run):
    nightly.run_nightly(make_run(**STORED))
    loads.catch_up_deliveries(make_run(NEXT_NIGHT, backend_responses=[LATE_REPORT]))
    run = make_run(NEXT_NIGHT, fleets=FLEETS[1:])
    assert collect_mismatches(audit_rollups(run, repair=True)) == []
    assert ("f-north",) in collect_tuples(
        run.table(layout.RESTAURANT_WEEKLY).read(), "fleet_uuid"
    )


def test_repair_backfills_late_reports_outside_refresh_window(make_run):
    run = make_run(backend_responses=[LATE_REPORT], **STORED)
    rollups.build_hourly_deliveries(run)
    rollups.build_restaurant_weekly(run, ALL_DAYS)
    loads.catch_up_deliveries(run)
    rollups.refresh_hourly_deliveries(run)
    assert ("hourly_deliveries", "2015-11-01", 0, 0, 24) in collect_mismatches(
        audit_rollups(run, repair=True)
    )
    assert_rollups_equal_a_rebuild(run)
