"""Tests for queries with no exact SQL equivalent: approximations against exact values, and models on held-out days."""

import math
import re
import unicodedata
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.jobs import predictions
from fleetlens.jobs.run import Run
from fleetlens.models.forecast import forecast_week
from fleetlens.models.outcomes import with_features
from fleetlens.models.zones import cluster_delivery_zones
from fleetlens.plans.anomalies import detect_track_anomalies
from fleetlens.plans.demand import estimate_distinct_customers
from fleetlens.plans.feeds import estimate_upload_lag
from fleetlens.plans.reconciliation import fuzzy_match_names
from fleetlens.queries import demand, feeds, models, people, tracks
from fleetlens.sources.catalog import Sources
from tests.comparing import assert_same_rows, records, run_sql, collect_tuples
from tests.samples import make_delivery, make_df, local, make_point, make_source_df, utc


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.1")


def test_customer_estimates_are_within_five_percent(spark, folder):
    exact_sql = """
        SELECT fleet, date_trunc('week', gastronomic_day)::DATE AS week_start, count(*), count(DISTINCT customer)
        FROM (SELECT *, regexp_replace(customer_phone_number, '[ ,.-]', '', 'g') AS customer FROM deliveries)
        WHERE fleet IS NOT NULL AND customer <> '' GROUP BY ROLLUP (fleet, week_start)"""
    expected = [
        (
            fleet,
            week,
            row_count,
            pytest.approx(distinct_count, rel=0.05, abs=2),
            "week" if week else "fleet" if fleet else "all",
        )
        for fleet, week, row_count, distinct_count in (
            row.values() for row in records(run_sql(folder, exact_sql))
        )
    ]
    estimates_df = demand.approx_distinct_customers(spark, folder)
    assert (
        collect_tuples(
            estimates_df, "fleet", "week_start", "deliveries", "customers", "level"
        )
        == expected
    )


def test_customers_are_deduplicated_by_normalized_phone_number(spark):
    orders = [
        ("north_side", "2016-01-04", "+99 1-2"),
        ("north_side", "2016-01-11", "+99.1,2"),
        ("south", "2016-01-04", "+9912"),
        ("south", "2016-01-04", "(99)12"),
        ("south", "2016-01-04", " - "),
        ("south", "2016-01-04", None),
        (None, "2016-01-04", "7"),
    ]
    rows = [
        make_delivery("d", f"{day} 12:00", fleet=fleet, customer_phone_number=phone)
        for fleet, day, phone in orders
    ]
    assert collect_tuples(
        estimate_distinct_customers(make_source_df(spark, "deliveries", rows)).drop(
            "week_start"
        )
    ) == [
        ("all", None, 4, 2),
        ("fleet", "north_side", 2, 1),
        ("fleet", "south", 2, 2),
        ("week", "north_side", 1, 1),
        ("week", "north_side", 1, 1),
        ("week", "south", 2, 2),
    ]


def test_upload_lag_includes_negative_and_duplicate_lags_and_skips_null_timestamps(
    spark,
):
    arrival_time = utc("2016-01-01 00:00:01")
    points = [
        make_point("p", arrival_time - timedelta(seconds=lag), created_at=arrival_time)
        for lag in (-2.5, -2.5, 90)
    ]
    lags_df = estimate_upload_lag(
        make_source_df(spark, "tracking_points", [*points, make_point("q", None)]),
        make_source_df(spark, "audit_events", []),
    )
    assert collect_tuples(lags_df) == [
        ("tracking_points", arrival_time.date(), 3, -2.5, 90, 90)
    ]


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, folder):
    exact_sql = """
        SELECT feed, created_at::DATE, list_sort(list((epoch_us(created_at) - epoch_us(own)) / 1e6)) AS lags
        FROM (SELECT 'tracking_points' AS feed, created_at, datetime AS own FROM tracking_points
              UNION ALL SELECT 'audit_events', created_at, event_timestamp FROM audit_events)
        WHERE own IS NOT NULL GROUP BY ALL"""
    estimates = records(feeds.approx_upload_lag(spark, folder))
    for actual, expected in zip(
        estimates, records(run_sql(folder, exact_sql)), strict=True
    ):
        lags = expected["lags"]
        row_count = len(expected["lags"])
        assert actual["row_count"] == row_count
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * row_count), 1)
            max_rank = min(
                math.ceil((percentile + 0.5) / 100 * row_count) + 1, row_count
            )
            assert (
                lags[min_rank - 1]
                <= actual[f"p{percentile}_seconds"]
                <= lags[max_rank - 1]
            )


def test_fuzzy_name_matches_equal_cross_join_reference(spark, folder):
    erp_rows, backend_rows = (
        records(run_sql(folder, sql))
        for sql in (people.ERP_DRIVERS_SQL, people.BACKEND_DRIVERS_SQL)
    )

    def iter_unmatched(rows, source, other_rows, other_source):
        other_usernames = {
            row[f"backend_username_in_{other_source}"] for row in other_rows
        } - {None}
        for row in rows:
            decomposed = unicodedata.normalize(
                "NFKD", row[f"fullname_in_{source}"] or ""
            )
            words = re.findall(
                "[a-z]+",
                "".join(c for c in decomposed if not unicodedata.combining(c)).lower(),
            )
            if words and row[f"backend_username_in_{source}"] not in other_usernames:
                yield {"id": next(iter(row.values())), "name": " ".join(sorted(words))}

    cross_join_sql = """
        SELECT a.id, b.id, levenshtein(a.name, b.name) AS distance
        FROM (SELECT unnest($1) AS a), (SELECT unnest($2) AS b) WHERE distance <= 2 ORDER BY ALL"""
    query_params = [
        list(iter_unmatched(erp_rows, "erp", backend_rows, "backend")),
        list(iter_unmatched(backend_rows, "backend", erp_rows, "erp")),
    ]
    expected = duckdb.execute(cross_join_sql, query_params).fetchall()
    assert {distance for *_, distance in expected} == {0, 1, 2}
    assert (
        collect_tuples(
            people.driver_name_matches(spark, folder),
            "erp_id",
            "driver_uuid",
            "edit_distance",
        )
        == expected
    )


def test_fuzzy_match_considers_only_unmatched_drivers_with_names(spark):
    def make_drivers_df(key, suffix, *rows):
        schema = ", ".join(
            f"{name}_in_{suffix} string"
            for name in (key, "backend_username", "fullname", "fleetname")
        )
        return make_df(spark, schema, rows)

    unnamed_row = ("n", None, "1 2", None)
    matched_row = ("p", "bo", "Birch, Bo", None)
    erp_df = make_drivers_df(
        "erp_id",
        "erp",
        ("1", None, "Müller, Zoë", None),
        ("2", "z", "ZOE MUELLERS", "north"),
        unnamed_row,
        matched_row,
    )
    backend_df = make_drivers_df(
        "driver_uuid",
        "backend",
        ("a", None, "zoe muller", "north"),
        ("b", "Z", None, None),
        unnamed_row,
        matched_row,
    )
    matches = collect_tuples(
        fuzzy_match_names(erp_df, backend_df),
        "erp_id",
        "driver_uuid",
        "edit_distance",
        "same_fleet",
    )
    assert matches == [("1", "a", 0, False), ("2", "a", 2, True)]


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, folder):
    forecast_df = models.hourly_demand_forecast(spark, folder)
    week_pdf = forecast_df.toPandas()
    model_error, naive_error, zero_error = (
        np.linalg.norm(predicted - week_pdf.actual)
        for predicted in (week_pdf.forecast, week_pdf.week_before, 0)
    )
    assert model_error <= 0.9 * naive_error and model_error < zero_error
    assert (week_pdf.groupby("fleet").size() == 7 * 24).all() and (
        week_pdf.forecast >= 0
    ).all()

    history_df = Sources(spark, folder)["deliveries"].where(
        F.col("gastronomic_day") < models.FORECAST_FROM
    )
    assert_same_rows(
        forecast_week(history_df, models.FORECAST_FROM).drop("actual"),
        forecast_df.drop("actual"),
    )


def test_forecast_handles_single_delivery(spark):
    rows = [
        make_delivery("a", "2016-02-20 12:00"),
        make_delivery("long_ago", "2016-01-01 12:00", fleet="south"),
    ]
    forecast_df = forecast_week(
        make_source_df(spark, "deliveries", rows), models.FORECAST_FROM
    )
    totals_df = forecast_df.groupBy("fleet").agg(F.count("*"), F.sum("forecast"))
    assert collect_tuples(totals_df) == [("north_side", 168, pytest.approx(1, rel=0.5))]


def test_delivery_time_model_beats_median_baseline(spark, folder, warehouse):
    run = Run(Sources(spark, folder), warehouse, utc("2016-03-01"))
    result = predictions.train_delivery_time(run, models.SCORE_FROM)
    baseline_sql = """
        SELECT median(minutes) FILTER (gastronomic_day < '2016-02-16'),
               count(*) FILTER (gastronomic_day >= '2016-02-16')
        FROM (SELECT *, epoch(last_delivery_status_timestamp - accepted_timestamp) / 60 AS minutes FROM deliveries)
        WHERE last_delivery_status = 'done' AND minutes > 0 AND minutes <= 180"""
    median, held_out_count = records(run_sql(folder, baseline_sql))[0].values()
    scored_pdf = result.rows.toPandas()
    mae = (scored_pdf.predicted_minutes - scored_pdf.actual_minutes).abs().mean()
    assert len(scored_pdf) == held_out_count
    assert mae <= 0.85 * (median - scored_pdf.actual_minutes).abs().mean()
    assert result.figures["mae"] == pytest.approx(mae)
    assert Path(result.figures["model"]).is_dir()


def test_sla_risk_model_meets_auc_threshold(spark, folder):
    scored_pdf = models.sla_risk_model(spark, folder).toPandas()
    missed_scores, met_scores = (
        scored_pdf.miss_probability[scored_pdf.missed == label].to_numpy()
        for label in (True, False)
    )
    assert scored_pdf.miss_probability.between(0, 1).all()
    assert (missed_scores[:, None] > met_scores).mean() >= 0.75


@pytest.mark.parametrize("training_rows", [0, 1, 30])
def test_models_score_edge_case_rows_for_any_training_set_size(make_run, training_rows):
    def make_timed_delivery(uuid, day, minutes, **fields):
        accepted_at = local(f"{day} 12:00")
        delivered_at = accepted_at + timedelta(minutes=minutes)
        timestamps = {
            "accepted_timestamp": accepted_at,
            "last_delivery_status_timestamp": delivered_at,
        }
        return make_delivery(
            uuid, f"{day} 11:55", sla_met=minutes < 25, **timestamps, **fields
        )

    edge_case_fields = {
        "fleet": None,
        "distance_to_customer": float("nan"),
        "air_distance_to_customer": 1e300,
        "source_name": "new",
    }
    training_set = [
        make_timed_delivery(
            str(n), "2016-02-01", 10 + n, distance_to_customer=200.0 * n
        )
        for n in range(training_rows)
    ]
    run = make_run(
        deliveries=[
            *training_set,
            make_timed_delivery("quick", "2016-02-20", 5, **edge_case_fields),
            make_timed_delivery("slow", "2016-02-20", 90, **edge_case_fields),
        ]
    )
    quick_pred, slow_pred = (
        row[-1]
        for row in collect_tuples(
            predictions.train_delivery_time(run, models.SCORE_FROM).rows
        )
    )
    assert 0 < quick_pred == slow_pred <= 180
    quick_pred, slow_pred = (
        row[-1]
        for row in collect_tuples(
            predictions.train_sla_risk(run, models.SCORE_FROM).rows
        )
    )
    assert 0 <= quick_pred == slow_pred <= 1


def test_zones_are_compact_and_stable(spark, folder):
    deliveries_df = Sources(spark, folder)["deliveries"].select(
        "delivery_uuid", "customer_lat", "customer_lng"
    )
    clustered_pdf = (
        models.delivery_zones(spark, folder)
        .join(deliveries_df, "delivery_uuid")
        .toPandas()
    )
    geolocated_sql = "SELECT 1 FROM deliveries WHERE fleet IS NOT NULL AND abs(customer_lat) + abs(customer_lng) > 0"
    assert len(clustered_pdf) == run_sql(folder, geolocated_sql).num_rows
    for _, fleet_pdf in clustered_pdf.groupby("fleet"):
        scale = np.array([1, np.cos(np.radians(fleet_pdf.customer_lat.mean()))])
        coords = fleet_pdf[["customer_lat", "customer_lng"]] * scale
        centroids = coords.groupby(fleet_pdf.zone).transform("mean").to_numpy()
        assert np.allclose(
            centroids, fleet_pdf[["zone_lat", "zone_lng"]] * scale, rtol=0, atol=1e-9
        )
        assert set(fleet_pdf.zone) == {1, 2, 3, 4, 5}
        assigned_sq_dist = ((coords.to_numpy() - centroids) ** 2).sum(axis=1)
        nearest_sq_dist = (
            ((coords.to_numpy()[:, None] - np.unique(centroids, axis=0)) ** 2)
            .sum(axis=2)
            .min(axis=1)
        )
        assert (assigned_sq_dist <= nearest_sq_dist).mean() >= 0.95
        assert (
            assigned_sq_dist.sum()
            <= 0.5 * ((coords - coords.mean()) ** 2).to_numpy().sum()
        )


def test_zones_handle_address_skew_outliers_and_single_delivery_fleets(spark):
    street_locations = [("north_side", 52 + i / 1000, 13.0) for i in range(60)]
    invalid_locations = [
        ("north_side", 0.0, 0.0),
        ("north_side", math.nan, 13.0),
        ("south", None, 13.0),
        (None, 52.0, 13.0),
    ]
    locations = [
        *street_locations,
        *street_locations[:1] * 200,
        ("north_side", -30.0, 150.0),
        ("south", 50.0, 8.0),
        *invalid_locations,
    ]
    rows = [
        make_delivery(
            str(i), "2016-01-01", fleet=fleet, customer_lat=lat, customer_lng=lng
        )
        for i, (fleet, lat, lng) in enumerate(locations)
    ]
    clustered_df = cluster_delivery_zones(make_source_df(spark, "deliveries", rows))
    zones = collect_tuples(
        clustered_df.groupBy("fleet", "zone_lat", "zone_lng", "zone")
        .count()
        .drop("zone")
    )
    assert (zones[0], zones[-1]) == (("north_side", -30, 150, 1), ("south", 50, 8, 1))
    assert (len(zones), sum(size for *_, size in zones)) == (
        6,
        len(locations) - len(invalid_locations),
    )


def test_track_anomalies_are_classified_correctly(spark):
    def make_track(name, overrides=lambda step: {}, device="phone"):
        for step in range(40):
            base_fields = {
                "driver": name,
                "shift": f"{name} {device}",
                "device": device,
                "route": name,
                "speed": 4.0,
            }
            timestamp = utc("2016-02-01 10:00") + timedelta(seconds=100 * step)
            yield make_point(
                f"{name}{device}{step}",
                timestamp,
                **{**base_fields, "lat": 52 + step / 300, **overrides(step)},
            )

    points = [
        *make_track(
            "honest", lambda step: {"lat": 0.0, "lng": 0.0} if step == 5 else {}
        ),
        *make_track("frozen", lambda step: {"lat": 52.0}),
        *make_track("elsewhere", lambda step: {"lng": 14.0}),
        *make_track("jumpy", lambda step: {"lng": 13.0 + step % 2}),
        *make_track("blind", lambda step: {"lat": None}),
        *make_track("pair"),
        *make_track("pair", device="tablet"),
    ]
    deliveries = [
        make_delivery(
            f"{route}{stop}",
            "2016-02-01 10:00",
            route_id=route,
            customer_lat=52 + stop / 50,
            customer_lng=13.0,
        )
        for route in ("honest", "elsewhere")
        for stop in range(3)
    ]
    scored_df = detect_track_anomalies(
        make_source_df(spark, "tracking_points", points * 2),
        make_source_df(spark, "deliveries", deliveries),
    )
    assert collect_tuples(scored_df, "driver", "point_count", "verdict") == [
        ("blind", 40, "faulty"),
        ("elsewhere", 40, "faked"),
        ("frozen", 40, "faked"),
        ("honest", 40, "plausible"),
        ("jumpy", 40, "faulty"),
        ("pair", 40, "shared"),
        ("pair", 40, "shared"),
    ]


def test_few_normal_shifts_are_flagged_as_anomalous(spark, data_root):
    scored_pdf = tracks.track_anomalies(spark, str(data_root / "sf0.01")).toPandas()
    assert scored_pdf.score.between(0, 1).all()
    assert (scored_pdf.verdict == "plausible").mean() > 0.8


def test_forecast_trains_on_full_history(spark):
    rows = [
        make_delivery("recent", "2016-02-16 12:00"),
        *(make_delivery(str(n), "2015-02-17 20:00") for n in range(50)),
    ]
    forecast_df = forecast_week(
        make_source_df(spark, "deliveries", rows), date(2016, 2, 23)
    )
    assert collect_tuples(forecast_df.where("forecast > 0"), "hour") == [(12,), (20,)]


def test_distance_feature_is_monotonic_for_long_deliveries(spark):
    deliveries = [
        make_delivery(str(km), "2016-02-16", distance_to_customer=1000.0 * km)
        for km in (29, 31, 300)
    ]
    feature_rows = with_features(
        make_source_df(spark, "deliveries", deliveries), "distance_to_customer"
    ).collect()
    short, long, longest = (features[0] for _, features in sorted(feature_rows))
    assert short == 29 < long < longest
