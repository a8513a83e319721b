"""Tests for the tables, exports and metrics of the ERP mirror, payroll, reconciliation and directory jobs."""

import csv
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from fleetlens.jobs import database, directories, erp, people, planner
from fleetlens.jobs.run import BadInput
from fleetlens.periods import DayRange
from fleetlens.sources.catalog import Sources
from tests.comparing import collect_tuples
from tests.samples import (
    FLEETS,
    RUN_AT,
    make_delivery,
    make_erp_record,
    make_partner,
    make_response,
)

NEXT_NIGHT = RUN_AT + timedelta(days=1)
RAW_ID = bytes(range(16))
TEXT_ID = "00010203-0405-4607-8809-0a0b0c0d0e0f"


def exported(folder):
    rows = []
    for path in Path(folder).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def without_sources(run):
    return replace(run, sources=Sources(run.spark), at=NEXT_NIGHT)


def test_mirror_model_overwrites_table_and_replays_offline(make_run):
    field_types = {"state": "selection"}
    # The truncated JSON body is synthetic.
    bodies = [{"state": "paid"}, {"state": "open"}, '{"state": "cut o']
    run = make_run(
        erp_records=[
            make_erp_record(n, "bill", field_types, body)
            for n, body in enumerate(bodies, 1)
        ]
    )
    with pytest.raises(FileNotFoundError):
        erp.mirror_model(run, "bill", offline=True)
    assert collect_tuples(erp.mirror_model(run, "bill").rows) == [
        (1, "paid", RUN_AT),
        (2, "open", RUN_AT),
    ]
    assert collect_tuples(
        run.warehouse.history("quarantine/erp/bill").read(), "record_id"
    ) == [(3,)]
    replay_result = erp.mirror_model(
        without_sources(run), "bill", filters=[("state", "=", "open")], offline=True
    )
    assert collect_tuples(replay_result.rows) == [(2, "open", NEXT_NIGHT)]


def test_model_snapshots_support_schema_evolution(make_run):
    erp.mirror_model(
        make_run(erp_records=[make_erp_record(1, "bill", {"a": "char"}, {"a": "x"})]),
        "bill",
        mode="append",
    )
    evolved_record = make_erp_record(
        1, "bill", {"a": "char", "b": "integer"}, {"a": "y", "b": 2}
    )
    history_df = erp.mirror_model(
        make_run(NEXT_NIGHT, erp_records=[evolved_record]), "bill", mode="append"
    ).rows
    assert collect_tuples(history_df, "etl_timestamp", "a", "b") == [
        (RUN_AT, "x", None),
        (NEXT_NIGHT, "y", 2),
    ]


def test_mirror_all_models_preserves_snapshot_history(make_run):
    erp_records = [make_erp_record(1, "bill", {"a": "char"}, {"a": "x"})]
    erp.mirror_model(make_run(erp_records=erp_records), "bill", mode="append")
    run = make_run(NEXT_NIGHT, erp_records=erp_records)
    erp.mirror_all_models(run)
    with pytest.raises(FileExistsError, match="layout"):
        erp.mirror_model(run, "bill", target="erp_history/bill")
    assert collect_tuples(
        erp.mirror_model(run, "bill", mode="append").rows, "etl_timestamp"
    ) == [(RUN_AT,), (NEXT_NIGHT,)]


def test_unknown_models_with_unsafe_names_are_mirrored_without_path_traversal(
    make_run, tmp_path
):
    erp_records = [
        make_erp_record(
            1, "../../Odd", {"id": "integer", "a b.c": "many2one"}, {"id": 1}
        ),
        make_erp_record(1, "broken", {"x": "date"}, "nothing"),
        make_erp_record(1, "pictures", {"image": "binary"}, {}),
    ]
    assert collect_tuples(
        erp.mirror_all_models(make_run(erp_records=erp_records)).rows
    ) == [
        ("../../Odd", "a b.c", "bigint", 1, 0, 1),
        ("../../Odd", "a b.c_value", "string", 1, 0, 1),
        ("broken", "x", "date", 0, 0, 0),
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["warehouse"]


def test_payroll_selects_busiest_city_and_oldest_partner(make_run):
    fleet_drivers = [
        ("north_side", "ada"),
        ("south", "ada"),
        ("south", "ada"),
        ("south", ""),
    ]
    run = make_run(
        deliveries=[
            make_delivery(
                str(n),
                "2016-01-10 10:00",
                fleet=fleet,
                driver_username=name,
                distance_to_customer=1250,
            )
            for n, (fleet, name) in enumerate(fleet_drivers)
        ],
        erp_records=[
            make_partner(9, "ada"),
            make_partner(4, "ada", x_salary_id="07"),
            make_partner(2, "ada", active=False),
            make_partner(1, ""),
        ],
    )
    result = people.run_payroll(run, "UK", 3, date(2016, 1, 31))
    assert collect_tuples(
        result.rows, "driver_app_username", "fleet_city", "distance_km", "erp_id"
    ) == [
        ("", "Sudby", 1.0, None),
        ("ada", "Sudby", 2.0, 4),
    ]
    assert result.figures["deliveries_per_driver"] == {
        "count": 2,
        "sum": 3,
        "minimum": 1,
        "maximum": 2,
        "mean": 1.5,
    }
    assert sorted(
        row["salary_id_in_erp"] for row in exported(result.figures["export"])
    ) == ["", "07"]


def test_backend_sync_writes_snapshots_reports_metrics_and_replays_offline(make_run):
    run = make_run(
        fleets=[{**FLEETS[0], "uuid": TEXT_ID}],
        drivers=[
            {"uuid": RAW_ID, "fleet_uuid": RAW_ID, "user_ds_uuid": RAW_ID},
            {"uuid": bytes(16), "fleet_uuid": RAW_ID},
        ],
        app_users=[{"uuid": TEXT_ID, "username": "None"}],
        erp_records=[make_partner(1, False)],
    )
    result = people.sync_backend(run)
    assert collect_tuples(result.rows, "erp_id_in_erp", "fleetname_in_backend") == [
        (None, "north side"),
        (1, None),
    ]
    assert result.figures["row_counts"] == {
        "erp_drivers": 1,
        "backend_drivers": 1,
        "driver_sync_backend": 2,
    }
    assert result.figures["missing_values"]["driver_sync_backend.backend_username"] == 2
    assert len(exported(result.figures["exports"]["driver_sync_backend"])) == 2
    assert collect_tuples(
        run.warehouse.history("orphan_drivers").read(), "problem"
    ) == [("no_user",)]

    people.sync_backend(without_sources(run), offline=True)
    history_df = run.warehouse.history("driver_sync_backend").read()
    assert collect_tuples(history_df.groupBy("etl_timestamp").count()) == [
        (RUN_AT, 2),
        (NEXT_NIGHT, 2),
    ]


def test_roster_sync_compares_salary_ids_as_strings(make_run):
    run = make_run(
        erp_records=[make_partner(1, "ada", x_salary_id="7")],
        roster_employees=[
            {"salary_identifier": "07"},
            {"salary_identifier": "7", "employee_group_zuvo_drivers_north": 0.0},
            {"salary_identifier": "7", "employee_group_managers": 0.0},
        ],
    )
    people.sync_roster(run)
    replayed_df = people.sync_roster(without_sources(run), offline=True).rows
    matches = collect_tuples(
        replayed_df, "salary_id", "erp_id_in_erp", "fleetname_in_roster"
    )
    assert matches == [("07", None, None), ("7", 1, "north")]
    people.list_missing_in_erp(run)
    assert collect_tuples(
        run.warehouse.history("roster_missing_in_erp").read(), "match_key"
    ) == [("07",)]


def test_full_sync_profiles_raw_extracts_and_orphans_offline(make_run):
    run = make_run(
        drivers=[
            {"uuid": RAW_ID, "user_ds_uuid": RAW_ID},
            {"uuid": bytes(16), "user_ds_uuid": RAW_ID},
            {"uuid": b"x"},
        ],
        app_users=[{"uuid": TEXT_ID, "username": "None"}, {"uuid": "a controller"}],
        erp_records=[make_partner(1, "ada")],
        roster_employees=[],
    )
    people.sync_drivers(run)
    result = people.sync_drivers(without_sources(run), offline=True)
    expected_counts = {
        "drivers": 3,
        "drivers_without_fleet": 3,
        "drivers_without_user": 1,
        "fleets": 3,
        "users": 1,
    }
    expected_counts |= {
        "erp_drivers": 1,
        "driver_sync_backend": 1,
        "driver_sync_roster": 1,
    }
    assert result.figures["row_counts"] == expected_counts
    assert {
        ("drivers", "driver_uuid", 3, 1, 33),
        ("users", "backend_username", 1, 0, 0),
    } < set(collect_tuples(result.rows))
    assert run.warehouse.history("driver_sync_roster").read().count() == 2


def test_planner_import_maps_columns_by_header_and_accounts_for_every_shift(
    make_run, tmp_path
):
    shifts_path = tmp_path / "shifts.csv"
    employees_path = tmp_path / "employees.csv"
    shifts_path.write_bytes(
        b"Salary type;Salary identifier;start date;End date;Employee Group (role)\r\n"
        b"1201;7;2016-03-01 10:00;2016-03-01 12:00;Zuvo Drivers North\r\n"
        b"1;8;;;\r\n;;;;\r\n1201;7;soon;;Cooks\r\n1201;7\r\n"
    )
    employees_path.write_bytes(
        b"Last name;First name;Username;Salary identifier;Employee group: Managers\r\nAsh;Ada;;7;"
    )
    run = make_run(erp_records=[make_partner(4, "ada", x_salary_id="7")])
    day_range = DayRange(date(2016, 3, 1), date(2016, 3, 1))
    result_df = planner.import_planner_files(
        run, str(shifts_path), str(employees_path), day_range
    ).rows
    assert collect_tuples(
        result_df, "salary_identifier", "outcome", "erp_id_in_erp", "fullname_in_roster"
    ) == [
        (None, "rejected", None, None),
        ("7", "accepted", 4, "Ash, Ada"),
        ("8", "skipped", None, None),
    ]
    problems = collect_tuples(
        run.warehouse.read_named("quarantine/planner_shifts"), "problem"
    )
    assert problems == [("bad_width",), ("unreadable_start_date",)]
    assert collect_tuples(
        run.warehouse.read_named("hourly_planned_drivers")
        .groupBy()
        .sum("total_drivers")
    ) == [(2,)]
    with pytest.raises(BadInput):
        planner.import_planner_files(
            run, str(shifts_path), str(employees_path), day_range, strict=True
        )
    with pytest.raises(ValueError, match="lacks the columns"):
        planner.import_planner_files(
            run, str(employees_path), str(shifts_path), day_range
        )


def test_directory_exports_use_display_headers_and_quarantine_invalid_responses(
    make_run,
):
    address = {"raw_address": 'Back door,\r\n"ring twice"', "phone_number": "+99 1-2"}
    run = make_run(
        backend_responses=[
            make_response(
                1, "fleet_list", {"items": ["f-north", None, "f-lost", "f-north"]}
            ),
            make_response(
                2,
                "fleet_record",
                {"name": "old", "restaurants": ["r1", "r1", None], "drivers": ["d1"]},
            ),
            make_response(
                3, "fleet_record", {"name": "new", "restaurants": ["unknown"]}
            ),
            make_response(4, "fleet_record", {"error": "try again"}),
        ],
        restaurants=[
            {"uuid": "r1", "name": "Grill", "address": address},
            {"uuid": "unlisted"},
        ],
    )
    fleets = exported(directories.export_fleets(run).figures["export"])
    assert sorted((row["Fleet UUID"], row["Fleet Name"]) for row in fleets) == [
        ("f-lost", ""),
        ("f-north", "new"),
    ]
    assert collect_tuples(
        run.warehouse.history("quarantine/fleets").read(), "response_id", "problem"
    ) == [(4, "error")]

    drivers, restaurants = map(
        exported, directories.export_fleet_members(run).figures["exports"]
    )
    assert drivers == [
        {"Fleet Name": "new", "Fleet UUID": "f-north", "Driver UUID": "d1"}
    ]
    assert sorted(row["Restaurant UUID"] for row in restaurants) == ["r1", "unknown"]

    with pytest.raises(BadInput, match="unknown"):
        directories.export_restaurants(run, strict=True)
    [row] = exported(directories.export_restaurants(run).figures["export"])
    assert (row["Raw Address"], row["Phone number"]) == (
        address["raw_address"],
        "+9912",
    )


def test_database_extract_can_be_republished(make_run, monkeypatch):
    run, mock_write = make_run(), Mock()
    monkeypatch.setattr(database, "read_database", lambda *_: run.sources["fleets"])
    monkeypatch.setattr(database, "write_database", mock_write)
    with pytest.raises(FileNotFoundError):
        database.publish_table(run, "extracts/fleets", "jdbc:example")
    assert database.extract_table(run, "fleets", "jdbc:example").figures == {
        "row_count": len(FLEETS)
    }
    database.publish_table(run, "extracts/fleets", "jdbc:example", target="fleet")
    published_df, *write_args = mock_write.call_args.args
    assert collect_tuples(published_df) == collect_tuples(run.sources["fleets"])
    assert write_args == ["jdbc:example", "fleet", "replace"]


def test_published_table_excludes_internal_partition_column(make_run, monkeypatch):
    run = make_run()
    monkeypatch.setattr(database, "write_database", Mock())
    run.snapshot("names", run.sources["fleets"].select("city"))
    assert database.publish_table(run, "names", "jdbc:example").rows.columns == [
        "city",
        "etl_timestamp",
    ]
