"""Tests for incremental rollup updates from signed changes and fleet dimension edits, compared with full rebuilds."""

import random
import shutil
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetlens.jobs import feeds, layout, loads, nightly, rollups
from fleetlens.jobs.fleets import propagate_fleets
from fleetlens.jobs.intake import Ledger
from fleetlens.operators.merge import apply_changes, compute_signed_changes
from fleetlens.periods import DayRange
from fleetlens.plans import demand
from fleetlens.plans.totals import daily_totals
from fleetlens.storage import materialize
from tests.comparing import assert_same_rows, collect_tuples
from tests.samples import (
    FLEETS,
    RUN_AT,
    make_delivery,
    delivery_report,
    make_event,
    event_page,
    make_df,
    make_response,
    make_shift,
    make_source_df,
)
from tests.stopping import list_data_files, run_with_injected_crashes, corrupt_files

NEXT_NIGHT = RUN_AT + timedelta(days=1)
FLEET_DEPENDENT_TABLES = (
    "deliveries",
    "shifts",
    "hourly_deliveries",
    "restaurant_weekly",
)
STORED = {
    "deliveries": [
        make_delivery("moves", "2015-11-30 10:00"),
        make_delivery("stays", "2016-01-20 10:00"),
        make_delivery("revised", "2016-02-02 10:00", fleet="south"),
        make_delivery("homeless", "2016-02-09 10:00", fleet="west"),
    ],
    "shifts": [
        make_shift("ada", "2016-01-20 10:00", None),
        make_shift("bo", "2016-02-02 10:00", None, fleet_uuid="f-south"),
    ],
    "audit_events": [make_event("old", "openDetails", "2016-01-20 10:00")],
}
LATE_REPORT = delivery_report(
    1,
    make_delivery("moves", "2016-01-12 10:00"),
    make_delivery(
        "revised", "2016-02-02 10:00", fleet="south", last_delivery_status="cancelled"
    ),
    make_delivery("after_a_pause", "2016-04-05 10:00", fleet="south"),
)


def assert_rollups_equal_a_rebuild(run):
    deliveries_df = run.deliveries()
    fleets_df = run.sources["fleets"]
    assert_same_rows(
        run.table(layout.HOURLY_DELIVERIES).read(),
        demand.hourly_deliveries(deliveries_df, fleets_df),
    )
    assert_same_rows(
        run.table(layout.RESTAURANT_WEEKLY).read(),
        demand.restaurant_weekly(deliveries_df, fleets_df),
    )


def test_signed_changes_retract_existing_row_unless_it_is_newer(spark):
    stored_df = make_df(
        spark,
        "key string, place int, note string",
        [("a", None, "x"), ("b", 9, "y"), ("c", 1, "z")],
    )
    batch_df = make_df(spark, "key string, place int", [("a", 5), ("b", 5), ("d", 5)])
    changes_df = compute_signed_changes(stored_df, batch_df, ["key"], ["place"])
    assert collect_tuples(changes_df.drop("action")) == [
        ("a", None, "x", -1),
        ("a", 5, "x", 1),
        ("d", 5, None, 1),
    ]
    assert collect_tuples(
        apply_changes(stored_df, changes_df, ["key"]), "key", "place"
    ) == [("a", 5), ("b", 9), ("c", 1), ("d", 5)]
    with pytest.raises(PySparkException, match="more than once"):
        compute_signed_changes(
            stored_df.union(stored_df), batch_df, ["key"], ["place"]
        ).drop("action").collect()


def test_incremental_rollups_match_full_rebuild_for_random_changes(spark):
    rng = random.Random(7)
    fleets_df = make_source_df(spark, "fleets", FLEETS)

    def make_random_delivery(index):
        created_at = f"{date(2015, 6, 1) + timedelta(9 * rng.randrange(40))} {rng.choice(['07', '21'])}:00"
        fleet = rng.choice([None, "south", *"abcdefghijkl"])
        status = rng.choice(["done", "cancelled"])
        return make_delivery(
            str(index), created_at, fleet=fleet, last_delivery_status=status
        )

    unchanged_df, deleted_df, inserted_df = (
        make_source_df(spark, "deliveries", map(make_random_delivery, range(count)))
        for count in (14, 9, 9)
    )
    before_df = unchanged_df.union(deleted_df)
    after_df = unchanged_df.union(inserted_df)
    changes_df = materialize(
        deleted_df.selectExpr("*", "-1 AS sign").union(
            inserted_df.selectExpr("*", "1 AS sign")
        )
    )
    daily_counts_df = demand.update_daily_fleet_counts(
        demand.count_daily_fleet_deliveries(before_df), changes_df
    )
    lifespans_df = materialize(
        demand.update_fleet_lifespans(
            daily_counts_df,
            changes_df,
            {*sum(collect_tuples(changes_df, "gastronomic_day"), ())},
        )
    )
    stored_df, rebuilt_df = (
        materialize(demand.hourly_deliveries(df, fleets_df))
        for df in (before_df, after_df)
    )

    month_expr = "trunc(gastronomic_day, 'month') AS month"
    affected_df = lifespans_df.selectExpr(
        "fleet_backend_name", "explode(months)"
    ).union(changes_df.selectExpr("fleet", month_expr))
    diff_df = (
        stored_df.exceptAll(rebuilt_df)
        .union(rebuilt_df.exceptAll(stored_df))
        .selectExpr("fleet_backend_name", month_expr)
    )
    assert set(collect_tuples(diff_df.distinct())) <= set(collect_tuples(affected_df))
    months = {month for _, month in collect_tuples(affected_df)}
    is_affected = F.trunc("gastronomic_day", "month").isin(months)
    updated_df = demand.update_hourly_demand(
        stored_df.filter(is_affected), changes_df, lifespans_df, fleets_df, months
    )
    assert (
        updated_df.exceptAll(rebuilt_df.filter(is_affected)).isEmpty()
        and updated_df.count() == rebuilt_df.filter(is_affected).count()
    )
    weekly_df = demand.update_restaurant_weekly(
        demand.restaurant_weekly(before_df, fleets_df), changes_df, fleets_df
    )
    assert_same_rows(weekly_df, demand.restaurant_weekly(after_df, fleets_df))


def test_nightly_run_skips_unchanged_partitions_and_recovers_from_crash_at_every_table(
    make_run,
):
    nightly.update_warehouse(make_run(**STORED))
    responses = [
        LATE_REPORT,
        make_response(2, "delivery_report", "not,a,report"),
        event_page(
            3,
            make_event("new", "openDetails", "2016-03-03 10:00"),
            make_event(None, "openDetails", "2016-03-03"),
        ),
    ]
    run = make_run()
    unchanged_files = [*Path(run.warehouse.root).glob("**/*=2016-01-20/part-*")]
    assert len(unchanged_files) == 5
    restore_files = corrupt_files(*unchanged_files)
    result, crash_count = run_with_injected_crashes(
        lambda delay: nightly.update_warehouse(
            make_run(NEXT_NIGHT + delay, backend_responses=responses)
        ),
        # A table's version is recorded mid-swap, so the swap is interrupted too.
        passing=("swapping", "unfiltered"),
    )
    restore_files()

    assert crash_count >= 6
    assert_rollups_equal_a_rebuild(run)
    specs = [layout.DELIVERIES, layout.HOURLY_DELIVERIES, layout.SHIFTS]
    specs += map(feeds.event_layout, ("controller", "driver"))
    expected_totals_df = daily_totals(*(run.table(spec).read() for spec in specs))
    assert_same_rows(
        result.rows.filter(F.col("run_date") == NEXT_NIGHT.date()).drop("run_date"),
        expected_totals_df,
    )
    assert collect_tuples(
        expected_totals_df.groupBy().sum("deliveries", "controller_events")
    ) == [(5, 2)]
    for name, problem in (("deliveries", "bad_header"), ("events", "missing_uuid")):
        assert collect_tuples(
            run.warehouse.read_named(f"quarantine/{name}"), "problem"
        ) == [(problem,)]
    assert collect_tuples(
        run.warehouse.read_named("logs/controller_events"), "load_no", "rows"
    ) == [(1, 1), (2, 1)]


def test_ledger_compaction_preserves_entries_across_crashes(
    spark, make_run, warehouse, monkeypatch
):
    monkeypatch.setattr("fleetlens.jobs.intake._MOST_BATCHES_READ", 2)
    run = make_run()

    def ingest_ids_below(upper_bound, delay):
        ledger = Ledger(run, "reader")
        _, new_ids = ledger.propose(spark.range(upper_bound), ["id"], None, F.col("id"))
        ledger.close()
        return new_ids

    for upper_bound in range(1, 7):
        assert run_with_injected_crashes(partial(ingest_ids_below, upper_bound))[0] == [
            upper_bound - 1
        ]
    corrupt_files(*Path(warehouse.root).glob("ledgers/reader/batch=[1-6]/part-*"))
    assert sorted(ingest_ids_below(8, None)) == [6, 7]


def test_partial_rebuild_does_not_double_count_pending_changes(make_run):
    nightly.run_nightly(make_run(**STORED))
    run = make_run(NEXT_NIGHT, backend_responses=[LATE_REPORT])
    loads.catch_up_deliveries(run)
    rollups.build_hourly_deliveries(run, DayRange.month_of(date(2016, 1, 1)))
    rollups.build_restaurant_weekly(run, DayRange.month_of(date(2016, 1, 1)))
    nightly.run_nightly(run)
    assert_rollups_equal_a_rebuild(run)


def test_deleted_fact_table_is_reloaded_from_all_reports(make_run):
    run = make_run(backend_responses=[LATE_REPORT], **STORED)
    loaded = collect_tuples(
        loads.catch_up_deliveries(run).rows, "delivery_uuid", "gastronomic_day"
    )
    shutil.rmtree(run.table(layout.DELIVERIES).path)
    assert (
        collect_tuples(
            loads.catch_up_deliveries(run).rows, "delivery_uuid", "gastronomic_day"
        )
        == loaded
    )


@pytest.mark.parametrize("lost", [["filters"], ["filters", "keys"]])
def test_moved_delivery_is_removed_from_old_partition_when_lookup_tables_are_missing(
    make_run, warehouse, lost
):
    nightly.run_nightly(make_run(**STORED))
    for directory in lost:
        shutil.rmtree(Path(warehouse.root, directory))
    run = make_run(NEXT_NIGHT, backend_responses=[LATE_REPORT])
    nightly.run_nightly(run)
    assert collect_tuples(
        run.deliveries().filter("delivery_uuid = 'moves'"), "gastronomic_day"
    ) == [(date(2016, 1, 12),)]
    assert_rollups_equal_a_rebuild(run)


def test_fleet_edits_rewrite_only_affected_partitions(make_run, warehouse):
    nightly.run_nightly(make_run(**STORED))
    original_files = list_data_files(warehouse.root, *FLEET_DEPENDENT_TABLES)
    unused_fleet = {"uuid": "f-spare", "backend_name": "spare"}
    nightly.run_nightly(make_run(NEXT_NIGHT, fleets=[*FLEETS, unused_fleet]))
    assert (
        propagate_fleets(make_run(fleets=[*FLEETS, unused_fleet]))
        .rows.filter("changed_rows > 0")
        .isEmpty()
    )
    assert list_data_files(warehouse.root, *FLEET_DEPENDENT_TABLES) == original_files

    # Remove the north fleet, set the south fleet's city to null (no rollup includes it), and add the west fleet.
    edited_fleets = [
        {**FLEETS[1], "city": None},
        FLEETS[2],
        unused_fleet,
        {"uuid": "f-west", "backend_name": "west"},
    ]
    restore_files = corrupt_files(
        *Path(warehouse.root).glob("deliveries/*=2016-01-20/part-*")
    )
    result, _ = run_with_injected_crashes(
        lambda delay: propagate_fleets(
            make_run(NEXT_NIGHT + delay, fleets=edited_fleets)
        )
    )
    restore_files()

    assert [result.figures[edit] for edit in ("added", "changed", "removed")] == [
        1,
        1,
        1,
    ]
    assert sorted(
        str(file.parent)
        for file in original_files
        - list_data_files(warehouse.root, *FLEET_DEPENDENT_TABLES)
    ) == [
        "deliveries/gastronomic_day=2016-02-02",
        "deliveries/gastronomic_day=2016-02-09",
        "hourly_deliveries/month=2016-02-01",
        "restaurant_weekly/year_week=201606",
        "shifts/day=2016-02-02",
    ]
    fact_summary_df = result.rows.filter("table_name IN ('deliveries', 'shifts')")
    assert collect_tuples(
        fact_summary_df,
        "table_name",
        "fleet_uuid",
        "fleet_city",
        "row_count",
        "changed_rows",
    ) == [
        ("deliveries", "f-north", "Norby", 2, 0),
        ("deliveries", "f-south", None, 1, 1),
        ("deliveries", "f-west", None, 1, 1),
        ("shifts", "f-north", "Norby", 1, 0),
        ("shifts", "f-south", None, 1, 1),
    ]
    assert collect_tuples(
        warehouse.read(layout.FLEET_EDITS), "version", "uuid", "edit"
    ) == [
        (2, "f-spare", "added"),
        (3, "f-north", "removed"),
        (3, "f-south", "changed"),
        (3, "f-west", "added"),
    ]
