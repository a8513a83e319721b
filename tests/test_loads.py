"""Tests for report loads, rollups and the nightly job, including incremental runs and failure recovery."""

import json
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from fleetlens import cli
from fleetlens.jobs import fetching, layout, loads, nightly, rollups
from fleetlens.jobs.run import BadInput
from fleetlens.periods import ALL_DAYS, DayRange
from fleetlens.plans import demand, supply
from fleetlens.plans.deliveries import wide_view
from fleetlens.sinks.tables import Table
from fleetlens.sources import slices
from tests.comparing import assert_same_rows, collect_tuples
from tests.samples import (
    FLEETS,
    RUN_AT,
    make_delivery,
    delivery_report,
    make_event,
    local,
    make_response,
    make_shift,
    shift_report,
)

NEXT_NIGHT = RUN_AT + timedelta(days=1)
MARCH_1 = DayRange(date(2016, 3, 1), date(2016, 3, 1))


def get_quarantine_reasons(run, table_name):
    return [
        reason
        for (reason,) in collect_tuples(
            run.warehouse.history(f"quarantine/{table_name}").read(), "problem"
        )
    ]


def test_delivery_load_upserts_flags_and_quarantines_rows(make_run):
    wrong_day = make_delivery(
        "new", "2016-03-02 03:00", gastronomic_day=date(2016, 3, 2), total="n/a"
    )
    run = make_run(
        deliveries=[
            make_delivery("kept", "2016-03-01 10:00", source_id="TEST"),
            make_delivery("old", "2016-03-01 11:00", total=5),
        ],
        backend_responses=[
            delivery_report(
                2,
                make_delivery("old", "2016-03-01 11:00", total=6),
                make_delivery("old", "2016-03-01 11:00"),
            ),
            delivery_report(
                1,
                make_delivery("old", "2016-03-01 11:00", total=7),
                wrong_day,
                make_delivery("", "2016-03-01"),
            ),
            delivery_report(
                3, make_delivery("trial", "2016-03-01 12:00"), fleet_uuid="f-trial"
            ),
            make_response(4, "delivery_report", None, http_status=500),
        ],
    )
    for _ in range(2):
        result = loads.load_deliveries(run, ALL_DAYS)
        assert result.figures == {"inserted": 1, "updated": 1}
        assert collect_tuples(
            result.rows,
            "delivery_uuid",
            "gastronomic_day",
            "cancellation_reason",
            "total",
            "action",
        ) == [
            ("kept", date(2016, 3, 1), "Test Order", None, "kept"),
            ("new", date(2016, 3, 1), "", None, "inserted"),
            ("old", date(2016, 3, 1), "", None, "updated"),
        ]
        assert get_quarantine_reasons(run, "deliveries") == [
            "failed",
            "missing_delivery_uuid",
        ]
    assert run.deliveries().count() == 3
    views = [
        loads.view_deliveries(run, view_name).rows for view_name in ("wide", "legacy")
    ]
    assert [(len(view.columns), view.count()) for view in views] == [(62, 3), (57, 3)]


def test_shift_load_defaults_to_two_days_and_applies_fleet_dimension_updates(make_run):
    reports = [
        shift_report(
            day,
            make_shift("ada", f"2016-03-{day} 10:00", None),
            slice_start=local(f"2016-03-{day}"),
        )
        for day in (11, 12, 13, 14)
    ]
    first = loads.load_shifts(
        make_run(
            shifts=[make_shift("bo", "2016-01-01 10:00", None)],
            backend_responses=reports,
        )
    )
    assert collect_tuples(first.rows.select(F.day("on_shift_timestamp"))) == [
        (1,),
        (12,),
        (13,),
    ]

    second = loads.load_shifts(
        make_run(
            NEXT_NIGHT,
            fleets=[{**FLEETS[0], "city": "Newby"}],
            backend_responses=reports,
        )
    )
    assert collect_tuples(
        second.rows.select(F.day("on_shift_timestamp"), "action", "fleet_city")
    ) == [
        (1, "kept", "Newby"),
        (12, "kept", "Newby"),
        (13, "updated", "Newby"),
        (14, "inserted", "Newby"),
    ]


def test_strict_load_raises_on_malformed_report_but_not_on_failed_request(make_run):
    failed = make_response(1, "shift_report", None, http_status=None)
    malformed = make_response(2, "shift_report", "a,b")
    run = make_run(backend_responses=[failed, malformed])
    with pytest.raises(BadInput, match="bad_header"):
        loads.load_shifts(run, ALL_DAYS, strict=True)
    assert not run.table(layout.SHIFTS).exists()
    with pytest.raises(BadInput, match="shift_report 2"):
        loads.validate_reports(run, strict=True)
    assert loads.load_shifts(
        make_run(backend_responses=[failed]), ALL_DAYS, strict=True
    ).rows.isEmpty()


def test_rollups_include_late_arriving_reports_after_interrupted_run(
    make_run, monkeypatch
):
    existing_deliveries = [
        make_delivery("moves", "2016-01-01 10:00"),
        make_delivery("stays", "2016-01-20 10:00"),
        make_delivery("revised", "2016-02-02 10:00", fleet="south"),
    ]
    initial_report = delivery_report(0, make_delivery("stays", "2016-01-20 10:00"))
    nightly.run_nightly(
        make_run(deliveries=existing_deliveries, backend_responses=[initial_report])
    )
    late_report = delivery_report(
        1,
        make_delivery("moves", "2016-01-12 10:00"),
        make_delivery(
            "revised",
            "2016-02-02 10:00",
            fleet="south",
            last_delivery_status="cancelled",
        ),
        make_delivery("after_a_pause", "2016-03-05 10:00", fleet="south"),
        fetched_at=RUN_AT - timedelta(weeks=1),
    )
    run = make_run(NEXT_NIGHT, backend_responses=[initial_report, late_report])
    unchanged_partition = Path(
        run.table(layout.DELIVERIES).path, "gastronomic_day=2016-01-20"
    )
    files_before = set(unchanged_partition.iterdir())

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_swap", Mock(side_effect=ConnectionError))
        nightly.run_nightly(run, ["deliveries"])
    nightly.run_nightly(run, ["deliveries"])
    totals = nightly.run_nightly(run).rows

    count_columns = [
        "deliveries",
        "delivered",
        "deliveries_inserted",
        "deliveries_updated",
    ]
    assert collect_tuples(totals.groupBy().sum(*count_columns)) == [(4, 3, 1, 2)]
    deliveries = wide_view(run.table(layout.DELIVERIES).read())
    fleets = run.sources["fleets"]
    assert_same_rows(
        run.table(layout.HOURLY_DELIVERIES).read(),
        demand.hourly_deliveries(deliveries, fleets),
    )
    assert_same_rows(
        run.table(layout.RESTAURANT_WEEKLY).read(),
        demand.restaurant_weekly(deliveries, fleets),
    )
    assert set(unchanged_partition.iterdir()) == files_before


def test_older_report_does_not_overwrite_newer_report(make_run):
    newer_report = shift_report(
        2, make_shift("ada", "2016-03-01 10:00", "2016-03-01 12:00")
    )
    older_report = shift_report(
        1,
        make_shift("ada", "2016-03-01 10:00", None),
        make_shift("bo", "2016-03-01 10:00", None),
    )
    loads.catch_up_shifts(make_run(backend_responses=[newer_report]))
    result = loads.catch_up_shifts(
        make_run(NEXT_NIGHT, backend_responses=[newer_report, older_report])
    )
    assert collect_tuples(
        result.rows, "driver_username", "off_shift_timestamp", "action"
    ) == [
        ("ada", local("2016-03-01 12:00"), "kept"),
        ("bo", None, "inserted"),
    ]


def test_update_without_new_data_only_writes_daily_totals(make_run):
    tables = {
        "deliveries": [
            make_delivery("a", "2016-03-01 10:00"),
            make_delivery("b", "2016-03-01 10:00", fleet=None),
        ],
        "audit_events": [make_event("e", "acceptRoute", "2016-03-03 12:00")],
        "backend_responses": [
            shift_report(1, make_shift("ada", "2016-03-02 07:00", None)),
            make_response(2, "shift_report", ""),
        ],
    }
    nightly.update_warehouse(make_run(**tables))
    run = make_run(NEXT_NIGHT, **tables)
    files_before = set(Path(run.warehouse.root).rglob("*.parquet"))
    totals = nightly.update_warehouse(run).rows
    assert {
        path.parts[-3]
        for path in files_before ^ set(Path(run.warehouse.root).rglob("*.parquet"))
    } == {"daily_totals"}
    daily_totals = [
        (date(2016, 3, 1), 2, 1, 1, 1, 1, 0, 0),
        (date(2016, 3, 3), 0, 0, 0, 0, 0, 0, 1),
    ]
    assert collect_tuples(totals) == [
        (run_at.date(), *row) for run_at in (RUN_AT, NEXT_NIGHT) for row in daily_totals
    ]


def test_fetch_is_idempotent_retries_failures_and_lands_loadable_reports(
    make_run, tmp_path
):
    def fetch(endpoint, fleet_uuid, slice_start):
        return 200, (tmp_path / f"{endpoint}-{fleet_uuid}.csv").read_text()

    def write_report(fleet_uuid, driver):
        body = shift_report(0, make_shift(driver, "2016-03-01 10:00", None))["body"]
        (tmp_path / f"shift_report-{fleet_uuid}.csv").write_text(body)

    write_report("f-north", "ada")
    for source in (slices.fetching_source(fetch, RUN_AT, connections=2), pytest.fail):
        assert fetching.fetch_reports(make_run(), source, MARCH_1).figures == {
            "fetched": 1,
            "failed": 50,
        }
    write_report("f-south", "bo")
    run = make_run(NEXT_NIGHT)
    retry_result = fetching.fetch_reports(
        run,
        slices.fetching_source(fetch, NEXT_NIGHT, connections=2),
        MARCH_1,
        retry=True,
    )
    assert retry_result.figures == {"fetched": 1, "failed": 49}
    run = fetching.with_landed_responses(run)
    assert run.sources["backend_responses"].count() == 51 + 50
    assert collect_tuples(loads.load_shifts(run, MARCH_1).rows, "driver_username") == [
        ("ada",),
        ("bo",),
    ]


def test_adjustments_only_include_changes_to_closed_months(make_run):
    def make_order(uuid, month_day, **fields):
        return make_delivery(
            uuid,
            f"2016-{month_day} 10:00",
            **{"total": 1.005, "distance_to_customer": 900.0, **fields},
        )

    unchanged = make_order("same", "01-10", restaurant_uuid="r")
    reported = [
        unchanged,
        make_order("moved", "02-10", driver_username=""),
        make_order("open", "03-01"),
    ]
    run = make_run(
        deliveries=[
            unchanged,
            make_order("moved", "02-10", total=float("nan"), restaurant_uuid=""),
        ],
        backend_responses=[delivery_report(1, *reported)],
    )
    loads.load_deliveries(run, ALL_DAYS)
    assert collect_tuples(nightly.list_adjustments(run, date(2016, 3, 1)).rows) == [
        ("driver", "", date(2016, 2, 1), 0, 1, 0, 900),
        ("driver", "ada", date(2016, 2, 1), 1, 0, 900, 0),
        ("restaurant", "", date(2016, 2, 1), 1, 1, 0, Decimal("1.01")),
    ]


def test_nightly_run_rejects_unknown_jobs(make_run):
    with pytest.raises(ValueError, match="payroll"):
        nightly.run_nightly(make_run(), ["payroll"])


def test_refresh_overwrites_only_its_date_range_and_clears_empty_days(make_run):
    def make_run_with_deliveries(*days):
        return make_run(
            deliveries=[
                make_delivery(str(n), f"2016-03-{day} 10:00")
                for n, day in enumerate(days)
            ]
        )

    rollups.build_hourly_deliveries(make_run_with_deliveries(10, 11, 13))
    corrected_run = make_run_with_deliveries(10, 10, 11, 11)
    for _ in range(2):
        hourly_df = rollups.refresh_hourly_deliveries(corrected_run).rows
        daily_df = hourly_df.groupBy(F.day("gastronomic_day"), "refreshed").agg(
            F.count("*"), F.sum("deliveries_created")
        )
        assert collect_tuples(daily_df) == [(10, False, 24, 1), (11, True, 24, 2)]


def test_backfill_raises_on_duplicate_fleet_name(make_run):
    with pytest.raises(ValueError, match="north_side"):
        rollups.backfill_hourly_deliveries(
            make_run(fleets=[FLEETS[0], {**FLEETS[0], "uuid": "twin"}]), MARCH_1
        )


def test_weekly_job_overwrites_both_year_week_keys_of_new_year_week(make_run):
    days = ("2015-12-27", "2015-12-31", "2016-01-01", "2016-01-04")
    rollups.build_restaurant_weekly(
        make_run(deliveries=[make_delivery(day, f"{day} 10:00") for day in days]),
        ALL_DAYS,
    )
    doubled = [
        make_delivery(day + suffix, f"{day} 10:00") for day in days for suffix in "ab"
    ]
    for _ in range(2):
        weekly_df = rollups.build_restaurant_weekly(
            make_run(RUN_AT.replace(month=1, day=8), deliveries=doubled)
        ).rows
        weeks = collect_tuples(weekly_df, "year", "week", "deliveries")
        assert weeks == [(2015, 52, 1), (2015, 53, 2), (2016, 1, 1), (2016, 53, 2)]


def test_active_drivers_are_upserted_for_six_days_by_default(make_run):
    open_report = shift_report(
        1,
        make_shift("ada", "2016-03-14 06:30", None),
        make_shift("", "2016-03-13 10:00", None),
    )
    run = make_run(backend_responses=[open_report])
    hourly_df = rollups.build_active_drivers(run).rows
    assert hourly_df.count() == 2 * 6 * 24
    assert collect_tuples(
        hourly_df.filter("total_active_drivers > 0"), "hour", "total_active_drivers"
    ) == [(6, 0.5), (7, 59 / 60)]
    assert get_quarantine_reasons(run, "hourly_active_drivers") == [
        "missing_driver_username"
    ]

    closed_report = shift_report(
        2, make_shift("ada", "2016-03-14 06:30", "2016-03-14 07:15")
    )
    hourly_df = rollups.build_active_drivers(
        make_run(NEXT_NIGHT, backend_responses=[open_report, closed_report])
    ).rows
    assert hourly_df.count() == 2 * 7 * 24
    assert collect_tuples(
        hourly_df.filter("total_active_drivers > 0"), "hour", "total_active_drivers"
    ) == [(6, 0.5), (7, 0.25)]
    assert get_quarantine_reasons(run, "hourly_active_drivers") == [
        "missing_driver_username"
    ]


def test_strict_active_drivers_build_validates_only_reports_in_date_range(make_run):
    run = make_run(
        backend_responses=[
            make_response(1, "shift_report", "a,b", slice_start=local("2015-01-05"))
        ]
    )
    assert (
        rollups.build_active_drivers(run, MARCH_1, strict=True).rows.count() == 2 * 24
    )
    with pytest.raises(BadInput, match="bad_header"):
        rollups.build_active_drivers(
            run, DayRange(date(2015, 1, 4), date(2015, 1, 4)), strict=True
        )


@pytest.mark.parametrize(("exact", "day_of_hour_8"), [(False, 1), (True, 2)])
def test_only_exact_mode_assigns_gastronomic_day_per_hour(
    make_run, exact, day_of_hour_8
):
    sources = make_run(
        shifts=[make_shift("ada", "2016-03-02 07:30", "2016-03-02 09:00")]
    ).sources
    days = DayRange(date(2016, 3, 1), date(2016, 3, 2))
    hourly_df = supply.hourly_active_drivers(
        sources["shifts"], sources["fleets"], days, exact
    )
    active_df = hourly_df.filter("total_active_drivers > 0")
    assert collect_tuples(active_df.select("hour", F.day("gastronomic_day"))) == [
        (7, 1),
        (8, day_of_hour_8),
    ]


def test_planned_drivers_are_classified_and_invalid_rows_quarantined(make_run):
    def make_roster_shift(group, salary_type, end=local("2016-03-01 10:30")):
        times = {"start_date": local("2016-03-01 10:00"), "end_date": end}
        return {"employee_group": group, "salary_type": salary_type, **times}

    run = make_run(
        roster_shifts=[
            *[make_roster_shift("Zuvo Drivers North", "1201")] * 2,
            make_roster_shift("Zuvo Team Leader North", "1201"),
            make_roster_shift("Zuvo Team Leader North", "Half Salary"),
            make_roster_shift("placeholder", None),
            make_roster_shift(None, "1"),
            make_roster_shift("Cooks", "1201"),
            make_roster_shift("Zuvo Drivers North", "7"),
            make_roster_shift("Zuvo Drivers South", "1201", end=None),
        ]
    )
    with pytest.raises(BadInput):
        rollups.build_planned_drivers(run, MARCH_1, strict=True)
    for exact, expected_hours in (
        (False, (2, 1, 3, 1, 4)),
        (True, (1, 0.5, 1.5, 0.5, 2)),
    ):
        hourly_df = rollups.build_planned_drivers(run, MARCH_1, exact).rows
        assert hourly_df.count() == 24
        assert [
            row[4:] for row in collect_tuples(hourly_df.filter("total_drivers > 0"))
        ] == [expected_hours]
    assert get_quarantine_reasons(run, "hourly_planned_drivers") == [
        "missing_time",
        "unknown_group",
        "unknown_salary_type",
    ]


def test_cli_runs_job_with_options(spark, data_root, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    path_args = ["--sources", str(data_root / "sf0.001"), "--warehouse", str(tmp_path)]
    cli.main(
        [
            "load-shifts",
            *path_args,
            "--at",
            "2016-03-14T09:00",
            "--days",
            "all",
            "--landed-since",
            "2016-03-03",
        ]
    )
    assert json.loads(capsys.readouterr().out)["inserted"] > 0
    with pytest.raises(SystemExit):
        cli.main(
            ["build-planned-drivers", *path_args, "--days", "2016-03-02..2016-03-01"]
        )
