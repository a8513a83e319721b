"""Tests for incremental loads of the audit feed and for the GPS export."""

import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from fleetlens.jobs import feeds
from fleetlens.schemas import SOURCE_SCHEMAS
from fleetlens.sinks.batches import LoggedTable
from fleetlens.sinks.tables import Table
from tests.comparing import collect_tuples
from tests.samples import (
    RUN_AT,
    make_arrow_table,
    make_event,
    event_page,
    make_point,
    make_response,
    utc,
)
from tests.stopping import corrupt_files

NEXT_NIGHT = RUN_AT + timedelta(days=1)


def test_loads_late_and_tied_events_and_keeps_first_occurrence(make_run):
    stored_events = [
        make_event("newest", "openDetails", "2016-02-10"),
        make_event("timeless", "openDetails", None),
    ]
    feeds.load_events(
        make_run(audit_events=stored_events * 2), "controller", source="stored"
    )
    responses = [
        event_page(
            1,
            make_event("tied", None, "2016-02-10"),
            make_event("late", "cancelDelivery", "2016-01-05"),
        ),
        event_page(
            2,
            make_event("newest", "openDetails", "2016-02-20"),
            make_event("timeless", "openDetails", "2016-02-20"),
        ),
        event_page(
            3,
            make_event("late", "openDetails", "2016-02-20"),
            make_event(None, "openDetails", "2016-02-20"),
        ),
        event_page(
            4,
            make_event("at_start", "openDetails", "2016-01-01"),
            make_event("route", "acceptRoute", "2016-02-20"),
        ),
        event_page(5),
        make_response(6, "event_page", {"error": "cursor expired"}),
    ]
    run = make_run(NEXT_NIGHT, backend_responses=responses)
    for expected_summary in (
        (2, 7, utc("2016-01-05"), utc("2016-02-10")),
        (0, 0, None, None),
    ):
        result = feeds.load_events(run, "controller")
        assert tuple(result.figures["appended"].values()) == expected_summary
        assert collect_tuples(
            result.rows, "uuid", "event_timestamp", "etl_timestamp"
        ) == [
            ("late", utc("2016-01-05"), NEXT_NIGHT),
            ("newest", utc("2016-02-10"), RUN_AT),
            ("tied", utc("2016-02-10"), NEXT_NIGHT),
        ]
    quarantine_df = run.warehouse.history("quarantine/controller_events").read()
    assert collect_tuples(quarantine_df, "problem") == [("error",), ("missing_uuid",)]


def test_earlier_start_backfills_skipped_events(make_run):
    run = make_run(audit_events=[make_event("old", "acceptRoute", "2015-12-20", "r1")])
    assert feeds.load_events(run, "driver", "stored").rows.isEmpty()
    backfilled_df = feeds.load_events(
        run, "driver", "stored", start=utc("2015-12-01")
    ).rows
    assert collect_tuples(backfilled_df, "uuid", "route_uuid") == [("old", "r1")]


def test_late_page_is_loaded_once_and_invalid_page_is_quarantined_once(make_run):
    responses = [
        event_page(5, make_event("prompt", "openDetails", "2016-03-01")),
        make_response(6, "event_page", {"error": "no"}),
    ]
    feeds.load_events(make_run(backend_responses=responses), "controller")
    duplicate_event = make_event("prompt", "acceptRoute", "2016-03-01")
    responses.append(
        event_page(1, make_event("late", "openDetails", "2016-02-20"), duplicate_event)
    )
    for days, expected_appended in ((7, 1), (8, 0)):
        run = make_run(RUN_AT + timedelta(days), backend_responses=responses)
        result = feeds.load_events(run, "controller")
        assert result.figures["appended"]["rows"] == expected_appended
    assert collect_tuples(result.rows, "uuid") == [("late",), ("prompt",)]
    assert run.warehouse.history("quarantine/controller_events").read().count() == 1
    assert feeds.load_events(run, "driver").rows.isEmpty()


def test_interrupted_load_resumes_and_writes_all_batches_in_one_append(
    make_run, monkeypatch
):
    run = make_run(
        audit_events=[
            make_event(f"e{day}", "openDetails", f"2016-02-0{day}")
            for day in range(1, 6)
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(LoggedTable, "commit", Mock(side_effect=ConnectionError))
        feeds.load_events(run, "controller", "stored", target="clicks")
    written_tables, append = [], Table.append
    monkeypatch.setattr(
        Table,
        "append",
        lambda table, df: written_tables.append(table.spec.name) or append(table, df),
    )
    result = feeds.load_events(
        run, "controller", "stored", target="clicks", batch_size=2
    )
    batch_log = collect_tuples(
        run.warehouse.read_named("logs/clicks"), "batch_no", "rows", "last_time"
    )
    assert [(row_count, last_time.day) for _, row_count, last_time in batch_log] == [
        (2, 2),
        (2, 4),
        (1, 5),
    ]
    assert collect_tuples(result.rows, "uuid") == [(f"e{day}",) for day in range(1, 6)]
    assert written_tables.count("clicks") == 1


def test_gps_export_includes_late_arriving_point(make_run):
    points = [
        make_point("early", utc("2016-01-01 10:00")),
        make_point("newest", utc("2016-01-08 10:00")),
    ]
    feeds.export_tracking_points(make_run(tracking_points=points))
    run = make_run(
        tracking_points=[*points, make_point("late", utc("2016-01-01 09:59:59"))]
    )
    assert [
        feeds.export_tracking_points(run).figures["appended"]["rows"] for _ in range(2)
    ] == [1, 0]


def test_gps_export_resumes_without_duplicates(make_run):
    initial_points = [
        make_point("a", utc("2016-01-01 10:00")),
        make_point("b", utc("2016-01-02 10:00")),
    ]
    feeds.export_tracking_points(make_run(tracking_points=initial_points * 2))
    run = make_run(
        tracking_points=[
            *initial_points,
            make_point("tied", utc("2016-01-02 10:00")),
            make_point("c", None, route=""),
        ]
    )
    assert feeds.export_tracking_points(run).figures["appended"]["rows"] == 2
    export_df = feeds.export_tracking_points(run, since=utc("2016-01-01")).rows
    assert collect_tuples(export_df, "uuid", "route") == [
        ("a", None),
        ("b", None),
        ("c", None),
        ("tied", None),
    ]
    headers = {
        path.read_text().splitlines()[0]
        for path in Path(run.warehouse.root, "exports").rglob("*.csv")
    }
    assert headers == {",".join(f'"{name}"' for name in feeds.GPS_EXPORT_COLUMNS)}


def test_gps_export_skips_fully_processed_files(make_run, tmp_path):
    def write_points(name, *points):
        pq.write_table(
            make_arrow_table(SOURCE_SCHEMAS["tracking_points"], points), feed_dir / name
        )
        return feed_dir / name

    def export_and_count(**options):
        return feeds.export_tracking_points(run, **options).figures["appended"]["rows"]

    feed_dir, run = tmp_path / "feed", make_run()
    feed_dir.mkdir()
    run = replace(run, sources=run.sources.with_tables(tracking_points=str(feed_dir)))
    first_file = write_points(
        "first [1].parquet",
        make_point("a", utc("2016-01-02 10:00")),
        make_point("b", utc("2016-01-09 10:00")),
    )
    assert [export_and_count(until=utc("2016-01-05")), export_and_count()] == [1, 1]
    corrupt_files(first_file)
    assert export_and_count() == export_and_count(until=utc("2016-01-20")) == 0
    write_points(
        "late.parquet",
        make_point("late", utc("2016-01-01 10:00")),
        make_point("a", utc("2016-01-02 10:00")),
    )
    assert [export_and_count(), export_and_count()] == [1, 0]
    assert collect_tuples(
        run.warehouse.read_named("exports/tracking_points"), "uuid"
    ) == [("a",), ("b",), ("late",)]


@pytest.fixture
def feed(make_run, tmp_path):
    """Provide a helper that writes a file of points to the GPS feed and returns a run that reads the feed."""

    def write_points(name, *points):
        (tmp_path / "feed").mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(SOURCE_SCHEMAS["tracking_points"], points),
            tmp_path / "feed" / f"{name}.parquet",
        )
        run = make_run()
        return replace(
            run, sources=run.sources.with_tables(tracking_points=str(tmp_path / "feed"))
        )

    return write_points


def test_gps_export_resumes_partially_processed_file_without_scanning_earlier_partitions(
    feed, monkeypatch
):
    run = feed(
        "all",
        *(
            make_point(uuid, utc(f"2016-01-{uuid}"))
            for uuid in ("02", "05", "05", "09")
        ),
    )
    feeds.export_tracking_points(run, until=utc("2016-01-05"))
    earlier_partition = Path(
        run.warehouse.root, "exports/tracking_points/day=2016-01-02"
    )
    load_calls, load = [], DataFrameReader.load
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda *args, **kwargs: load_calls.append(args) or load(*args, **kwargs),
    )
    assert feeds.export_tracking_points(run).figures["appended"]["rows"] == 2
    assert earlier_partition.is_dir() and str(earlier_partition) not in str(load_calls)
    assert collect_tuples(
        run.warehouse.read_named("exports/tracking_points"), "uuid"
    ) == [("02",), ("05",), ("09",)]


def test_resumed_gps_export_handles_duplicates_missing_values_and_late_files(feed):
    def export_and_count(until=None):
        return feeds.export_tracking_points(run, until=until and utc(until)).figures[
            "appended"
        ]["rows"]

    early = utc("2016-01-02")
    later = utc("2016-01-09")
    duplicates = [
        make_point("twice", early),
        make_point("twice", later),
        make_point("twice", early, created_at=None),
    ]
    run = feed(
        "odd",
        *duplicates,
        make_point("timeless", early, created_at=None),
        make_point(None, early),
        make_point("", early),
    )
    assert export_and_count("2016-01-05") == 3
    run = feed("late", make_point("late", early))
    # Points without a UUID are exported again by every run that reads their file.
    assert [export_and_count("2016-01-06"), export_and_count(), export_and_count()] == [
        3,
        3,
        0,
    ]
    export_df = run.warehouse.read_named("exports/tracking_points")
    assert collect_tuples(export_df.dropna(subset="uuid"), "uuid") == [
        ("late",),
        ("timeless",),
        ("twice",),
    ]


def test_target_is_reloaded_after_truncation_or_partition_loss(make_run):
    run = make_run(
        backend_responses=[
            event_page(
                1, *(make_event(day, None, f"2016-02-{day}") for day in ("01", "02"))
            )
        ]
    )
    table = run.table(feeds.event_layout("controller"))
    feeds.load_events(run, "controller")
    for delete_data in (
        lambda: table.replace(table.read([])),
        lambda: shutil.rmtree(f"{table.path}/day=2016-02-02"),
    ):
        delete_data()
        assert collect_tuples(feeds.load_events(run, "controller").rows, "uuid") == [
            ("01",),
            ("02",),
        ]
