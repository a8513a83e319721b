"""Tests for streaming ingestion of raw event pages, including parity with the two batch loads."""

import os
import random
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from fleetlens.jobs import feeds
from fleetlens.schemas import SOURCE_SCHEMAS
from fleetlens.sinks.keyed import KeyTable
from fleetlens.sinks.warehouse import Warehouse
from fleetlens.streaming.pages import stream_event_pages
from tests.comparing import assert_same_rows, collect_tuples
from tests.reading import count_rows_read
from tests.samples import (
    RUN_AT,
    make_arrow_table,
    make_event,
    event_page,
    make_response,
    utc,
)
from tests.stopping import run_with_injected_crashes


@pytest.fixture
def land(tmp_path):
    """Provide a helper that writes a response file with its mtime on a given March day and returns its directory."""

    def write_responses(day, *responses):
        file = tmp_path / "landing" / f"{responses[0]['response_id']}.parquet"
        file.parent.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(SOURCE_SCHEMAS["backend_responses"], responses), file
        )
        os.utime(
            file,
            (0, utc(f"2016-03-{day:02}").timestamp() + responses[0]["response_id"]),
        )
        return str(file.parent)

    return write_responses


def test_micro_batches_match_both_batch_loads(spark, make_run, land, tmp_path):
    rng = random.Random(9)

    def make_random_events(count):
        names = ["acceptRoute", "openDetails", None]
        times = [None, "2015-12-31", "2016-02-01", "2016-02-02"]
        return [
            make_event(f"e{rng.randrange(70)}", rng.choice(names), rng.choice(times))
            for _ in range(count)
        ]

    pages = [
        event_page(response_id, *make_random_events(15)) for response_id in range(6)
    ]
    landing_dir = [land(2, *pages[start : start + 2]) for start in (0, 2, 4)][0]
    run = make_run(
        audit_events={
            event["uuid"]: event for event in make_random_events(15)
        }.values(),
        backend_responses=pages,
    )
    stream_event_pages(run, landing_dir, files_per_batch=1)
    batch_run = replace(run, warehouse=Warehouse(spark, str(tmp_path / "other")))
    feeds.catch_up_events(batch_run)
    for name in ("controller_events", "driver_events"):
        streamed_df = run.warehouse.read_named(name)
        log_df = run.warehouse.read_named(f"logs/{name}")
        assert_same_rows(streamed_df, batch_run.warehouse.read_named(name))
        assert collect_tuples(log_df.selectExpr("count(*)", "sum(rows)")) == [
            (4, streamed_df.count())
        ]

    batch_log = collect_tuples(
        run.warehouse.read_named("logs/event_pages"),
        "batch_id",
        "pages",
        "fresh_uuids",
        "state_rows",
    )
    assert [row[:2] for row in batch_log] == [(0, 2), (1, 2), (2, 2)]
    assert sum(row[2] for row in batch_log) == batch_log[-1][3] <= 70


def test_micro_batch_reads_pages_and_uuids_separately(
    spark, make_run, land, monkeypatch
):
    reads = {}
    take_pages = feeds.EventLoad.take_pages
    look_up = KeyTable.look_up

    def spy_take_pages(load, pages, *args, **kwargs):
        reads["pages"] = count_rows_read(spark, pages.collect)
        return take_pages(load, pages, *args, **kwargs)

    def spy_look_up(table, keys_df):
        reads["uuid_files"] = {os.path.dirname(file) for file in keys_df.inputFiles()}
        return look_up(table, keys_df)

    monkeypatch.setattr(feeds.EventLoad, "take_pages", spy_take_pages)
    monkeypatch.setattr(KeyTable, "look_up", spy_look_up)
    clicks = [
        make_event(uuid, "openDetails", "2016-02-02")
        for uuid in ("stored", "new", "new", "", None)
    ]
    # These malformed items are synthetic.
    malformed_body = {
        "items": [
            None,
            5,
            {"uuid": 7, "timestamp": "2016-02-02T00:00:00+00:00", "metadata": []},
        ]
    }
    landing_dir = land(
        2,
        event_page(1, *clicks),
        event_page(2),
        make_response(3, "event_page", malformed_body),
    )
    run = make_run(audit_events=[make_event("stored", "acceptRoute", "2016-02-01")])
    loaded = collect_tuples(
        stream_event_pages(run, landing_dir).rows, "uuid", "response_id"
    )
    assert loaded == [("", 1), ("7", 3), ("new", 1), ("stored", None)]
    assert (
        collect_tuples(run.warehouse.read_named("quarantine/event_pages"), "problem")
        == [("missing_uuid",)] * 3
    )
    assert (reads["pages"], len(reads["uuid_files"])) == (3, 1)


def test_stream_is_exactly_once_despite_crashes_late_files_and_deleted_target(
    make_run, land
):
    def run_stream(delay=None):
        events_df = stream_event_pages(
            make_run(RUN_AT + delay if delay else RUN_AT, audit_events=stored_events),
            landing_dir,
        ).rows
        return collect_tuples(events_df, "uuid", "target", "response_id")

    stored_events = [make_event("stored", "openDetails", "2016-02-01")]
    on_time_event = make_event("prompt", "acceptRoute", "2016-03-01")
    landing_dir = land(20, event_page(5, on_time_event))
    run_stream()
    # This file lags the newest one by more than both the stream's state retention and Spark's default maxFileAge.
    late_page = event_page(
        1,
        make_event("late", None, "2016-02-03"),
        on_time_event,
        make_event(None, None, "2016-02-03"),
    )
    land(2, late_page, make_response(2, "event_page", '{"items": ['))
    expected = [
        ("late", "controller_events", 1),
        ("prompt", "driver_events", 5),
        ("stored", "controller_events", None),
    ]
    assert run_with_injected_crashes(run_stream)[0] == expected

    warehouse = make_run().warehouse
    assert collect_tuples(
        warehouse.read_named("quarantine/event_pages"), "problem"
    ) == [("missing_uuid",), ("unreadable",)]
    load_log = collect_tuples(
        warehouse.read_named("logs/controller_events"),
        "load_no",
        "rows",
        "fields",
        "last_time",
    )
    assert load_log == [
        (1, 1, 6, utc("2016-02-01")),
        (2, 0, 0, None),
        (3, 1, 6, utc("2016-02-03")),
    ]
    shutil.rmtree(f"{warehouse.root}/controller_events")
    assert run_stream() == expected
