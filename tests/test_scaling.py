"""Tests for physical plan properties that determine whether a query scales."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetlens.jobs.intake import Ledger, newly_landed
from fleetlens.jobs.run import Run
from fleetlens.operators import joins
from fleetlens.operators.costly import repartition_if_small
from fleetlens.periods import DayRange
from fleetlens.plans import demand, payroll
from fleetlens.plans.events import build_event_lifecycle
from fleetlens.plans.supply import hourly_planned_drivers
from fleetlens.queries import (
    deliveries,
    events,
    feeds,
    loads,
    people,
    statements,
    supply,
    tracks,
)
from fleetlens.rules import CONTROLLER_ACTIONS
from fleetlens.sources import reports, slices
from fleetlens.sources.catalog import Sources, read_tables
from tests.samples import RUN_AT, make_delivery, make_event, utc


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def explain(capsys):
    def get_query_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_query_plan


@pytest.mark.parametrize(
    "query",
    [
        deliveries.delivery_stage_times,
        deliveries.peak_open_deliveries,
        deliveries.value_counts,
        events.assignment_pairs,
        feeds.feed_page_summary,
        loads.report_problems,
        people.sync_field_conflicts,
        supply.shift_adherence,
        supply.shift_productivity,
        supply.supply_demand_hourly,
        tracks.position_at_acceptance,
        tracks.restaurant_geofence_counts,
        tracks.sensor_histograms,
        tracks.track_anomalies,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, folder, explain, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow",
        explain(query(spark, folder)),
    )


def test_day_range_filters_are_pushed_down(spark, folder, explain):
    tables = read_tables(spark, folder, "deliveries", "fleets")
    days = DayRange(date(2016, 1, 16), date(2016, 1, 31))
    for df in (
        demand.hourly_deliveries(*tables, days),
        payroll.compute_driver_totals(*tables, days),
        statements.stored_query_run(spark, folder),
    ):
        assert "GreaterThanOrEqual(gastronomic_day,2016-01-16)" in explain(df)


def test_slice_and_roster_time_filters_are_pushed_down(spark, folder, explain):
    responses_df, roster_df = read_tables(
        spark, folder, "backend_responses", "roster_shifts"
    )
    days = DayRange(date(2016, 3, 10), date(2016, 3, 11))
    slice_plan = explain(
        responses_df.where(slices.is_slice_of(reports.DELIVERY_REPORT, days))
    )
    assert (
        "GreaterThanOrEqual(slice_start,2016-03-10T08:00), LessThan(slice_start,2016-03-12T08:00)"
        in slice_plan
    )
    assert "GreaterThanOrEqual(start_date,2016-03-08T08:00)" in explain(
        hourly_planned_drivers(roster_df, days)
    )


def test_incremental_run_reads_bodies_only_from_days_with_new_responses(
    spark, folder, explain, warehouse
):
    sources = Sources(spark, folder)
    initial_sources = sources.landed_since(utc("2016-03-03"))
    first_run = Run(initial_sources, warehouse, RUN_AT)
    second_run = Run(sources, warehouse, utc("2016-03-20"))
    with newly_landed(first_run, Ledger(first_run, "reader"), "shift_report"):
        pass
    with newly_landed(
        second_run, Ledger(second_run, "reader"), "shift_report"
    ) as new_df:
        assert "LessThan(fetched_at,2016-03-0" in explain(new_df)
        late_df = (
            sources["backend_responses"]
            .subtract(initial_sources["backend_responses"])
            .where("endpoint = 'shift_report'")
        )
        assert new_df.count() == late_df.count() > 0


def test_repartitions_only_tables_with_fewer_splits_than_cores(spark, folder, explain):
    [responses_df] = read_tables(spark, folder, "backend_responses")
    assert "Exchange" in explain(repartition_if_small(responses_df, "response_id"))
    spark.conf.set("spark.sql.files.openCostInBytes", 100)
    try:
        assert "Exchange" not in explain(
            repartition_if_small(responses_df, "response_id")
        )
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_anomaly_checks_do_not_rescan_tracking_points(spark, folder, explain):
    assert "tracking_points.parquet" not in explain(
        tracks.track_anomalies(spark, folder)
    )


def test_lifecycle_rows_of_skewed_delivery_are_spread_across_partitions(make_run):
    names = [name.removesuffix("-clicked") for name in CONTROLLER_ACTIONS.values()]
    clicks = [
        make_event(f"{name}{n}", name, "2016-02-01") for name in names for n in range(4)
    ]
    sources = make_run(
        audit_events=clicks, deliveries=[make_delivery("d1", "2016-02-01")]
    ).sources
    lifecycles_df = build_event_lifecycle(
        sources["audit_events"], sources["deliveries"]
    )
    partition_sizes = [
        size
        for _, size in lifecycles_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4**6 > 2 * max(partition_sizes)


def test_hourly_deliveries_prunes_unused_columns(spark, folder, explain):
    plan = explain(
        demand.hourly_deliveries(*read_tables(spark, folder, "deliveries", "fleets"))
    )
    assert (
        max(schema.count(":") for schema in re.findall("ReadSchema: (.*)", plan)) == 8
    )


def test_filters_do_not_reparse_json_body(spark, folder, explain):
    assert explain(people.erp_drivers(spark, folder)).count("parseJson") == 1


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and lower the AQE thresholds so a few thousand rows count as skew."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, small_df: joins.skew_safe_join(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        ),
        lambda skewed_df, small_df: joins.find_unmatched_rows(
            skewed_df, "key", small_df, "key"
        ),
        lambda skewed_df, small_df: joins.left_join_skewed_right(
            small_df, skewed_df, "key"
        ),
        lambda skewed_df, small_df: joins.reconcile(
            small_df.toDF("other"), "other", skewed_df, "key"
        ),
    ],
)
def test_joins_support_aqe_skew_optimization(spark, as_on_a_cluster, explain, join):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = join(skewed_df, spark.range(100).toDF("key"))
    joined_df.collect()
    assert "skew=true" in explain(joined_df)
