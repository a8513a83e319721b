"""Test that each stream matches its batch SQL query over the full feed, despite out-of-order input and restarts."""

import random
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetlens.jobs.run import Run
from fleetlens.queries import streams
from fleetlens.schemas import SOURCE_SCHEMAS
from fleetlens.sinks.tables import Table
from fleetlens.sources.catalog import Sources
from fleetlens.streaming import deliveries, events, tracks
from fleetlens.streaming.runner import consume
from tests.comparing import assert_same_rows, run_sql, collect_tuples
from tests.samples import (
    FLEETS,
    RUN_AT,
    make_arrow_table,
    make_delivery,
    delivery_report,
    make_event,
    make_point,
    utc,
)
from tests.stopping import run_with_injected_crashes

MIDNIGHT = utc("2016-01-31")


class LandingZone:
    """A directory of source tables that tests append Parquet files to."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self._numbers = count()

    def add(self, name, rows):
        path = self.folder / f"{name}.parquet" / f"{next(self._numbers)}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(SOURCE_SCHEMAS[name], rows), path)


@pytest.fixture
def landing(spark, tmp_path):
    landing = LandingZone(tmp_path / "sources")
    landing.add("fleets", FLEETS)
    landing.add(
        "deliveries",
        [
            make_delivery("d1", "2016-01-30"),
            make_delivery("d2", "2016-01-30", fleet=None),
        ],
    )
    return landing


@pytest.fixture
def run(spark, landing, warehouse):
    return Run(Sources(spark, str(landing.folder)), warehouse, RUN_AT)


def random_time(dice, max_minutes):
    return (
        None
        if dice.random() < 0.05
        else MIDNIGHT + timedelta(minutes=dice.randint(-max_minutes, max_minutes))
    )


def any_events(dice):
    event_names = [
        "assignDelivery",
        "assignDelivery",
        "assignToDriver",
        "assignToDriver",
        "acceptRoute",
        None,
    ]
    for n in range(150):
        event_time = random_time(dice, 70)
        delivery_uuid = dice.choice(["d1", "d1", "d2", "d3", None])
        yield make_event(
            f"e{n}",
            dice.choice(event_names),
            event_time and event_time.isoformat(),
            delivery_uuid,
        )


def any_points(dice):
    for n in range(200):
        sender = {
            "driver": dice.choice(["ada", "ada", "bo", None]),
            "device": dice.choice(["x", None]),
        }
        readings = {
            "lat": dice.choice([52.0, 53.0, None]),
            "battery": dice.choice([None, float("nan"), dice.random()]),
        }
        yield make_point(f"p{n}", random_time(dice, 150), **sender, **readings)


def any_reports(dice):
    def make_random_delivery():
        created_at = f"2016-0{dice.choice(['1-31', '2-01', '2-02'])} {dice.choice(['07', '09'])}:30"
        return make_delivery(
            f"d{dice.randrange(12)}",
            created_at,
            last_delivery_status=dice.choice(["done", "assigned"]),
        )

    for n in range(24):
        fleet_uuid = dice.choice(["f-north", "f-trial", None])
        yield delivery_report(
            n, make_random_delivery(), make_random_delivery(), fleet_uuid=fleet_uuid
        )


load_january = partial(
    tracks.load_tracking_points, start=utc("2016-01-01"), stop=MIDNIGHT
)

STREAMS = {
    "hours": (
        deliveries.stream_hourly_deliveries,
        "backend_responses",
        streams.REPORTED_HOURLY_DELIVERIES_SQL,
    ),
    "split": (events.stream_event_split, "audit_events", streams.EVENT_SPLIT_SQL),
    "counts": (events.stream_event_counts, "audit_events", streams.EVENT_COUNTS_SQL),
    "matches": (
        events.stream_assignment_matches,
        "audit_events",
        streams.ASSIGNMENT_MATCHES_SQL,
    ),
    "load": (load_january, "tracking_points", streams.TRACKING_POINT_LOAD_SQL),
    "positions": (
        tracks.stream_last_position,
        "tracking_points",
        streams.LAST_POSITION_SQL,
    ),
    "sessions": (
        tracks.stream_tracking_sessions,
        "tracking_points",
        streams.TRACKING_SESSIONS_SQL,
    ),
}
FEED_GENERATORS = {
    "backend_responses": any_reports,
    "audit_events": any_events,
    "tracking_points": any_points,
}


def consume_without_committing(run, name, stream, handle, *options):
    def handle_then_fail(batch_df, batch_id):
        handle(batch_df, batch_id)
        raise ConnectionError("stopped before the checkpoint")

    consume(run, name, stream, handle_then_fail, *options)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_regardless_of_order_batching_and_restarts(
    run, landing, monkeypatch, name
):
    job, feed, sql = STREAMS[name]
    rng = random.Random(11)
    rows = list(FEED_GENERATORS[feed](rng))
    rows += rng.sample(rows, len(rows) // 3)
    rng.shuffle(rows)

    landing.add(feed, rows[0::3])
    job(run)
    landing.add(feed, rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="before the checkpoint"
    ):
        for module in (deliveries, events, tracks):
            patch.setattr(module, "consume", consume_without_committing)
        job(run)
    landing.add(feed, rows[2::3])
    assert_same_rows(job(run, files_per_batch=1).rows, run_sql(landing.folder, sql))


@pytest.mark.parametrize("name", STREAMS)
def test_empty_source_directory_produces_empty_table(run, landing, name):
    job, feed, _ = STREAMS[name]
    (landing.folder / f"{feed}.parquet").mkdir()
    assert job(run).rows.isEmpty()


def test_gps_load_logs_each_batch_exactly_once(run, landing):
    for day in (5, 6):
        landing.add(
            "tracking_points",
            [make_point(f"p{n}", utc(f"2016-01-0{n} 10:00")) for n in range(4, day + 1)]
            * 2,
        )
        run_with_injected_crashes(
            lambda delay: load_january(replace(run, at=RUN_AT + delay))
        )
    log_rows = collect_tuples(
        run.warehouse.read_named("logs/tracking_points"),
        "load_no",
        "rows",
        "fields",
        "first_time",
    )
    assert log_rows == [
        (1, 2, 7, utc("2016-01-04 10:00")),
        (2, 1, 7, utc("2016-01-06 10:00")),
    ]


def test_delivery_moved_to_new_day_is_removed_from_old_day_after_crash(
    run, landing, monkeypatch
):
    landing.add(
        "backend_responses",
        [delivery_report(1, make_delivery("d", "2016-01-10 10:00"))],
    )
    deliveries.stream_hourly_deliveries(run)
    landing.add(
        "backend_responses",
        [delivery_report(2, make_delivery("d", "2016-02-10 11:00"))],
    )
    original_swap = Table._swap

    def fail_live_deliveries_swap(table, partitions):
        if table.spec == deliveries.LIVE_DELIVERIES:
            raise ConnectionError("stopped between the tables")
        original_swap(table, partitions)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="between the tables"
    ):
        patch.setattr(Table, "_swap", fail_live_deliveries_swap)
        deliveries.stream_hourly_deliveries(run)
    assert [
        hour.hour
        for (hour,) in collect_tuples(
            deliveries.stream_hourly_deliveries(run).rows, "actual_datetime"
        )
    ] == [11]


def test_late_point_merges_two_sessions_across_midnight(run, landing):
    def make_points_at(*minute_offsets):
        return [
            make_point(f"p{offset}", MIDNIGHT + timedelta(minutes=offset))
            for offset in minute_offsets
        ]

    landing.add("tracking_points", make_points_at(-60, -20, -10, 10, 20, 60))
    assert tracks.stream_tracking_sessions(run).rows.count() == 4
    landing.add("tracking_points", make_points_at(0))
    sessions = collect_tuples(
        tracks.stream_tracking_sessions(run).rows, "session_start", "point_count"
    )
    assert [point_count for _, point_count in sessions] == [1, 5, 1]


def test_late_answer_matches_previous_day_request_and_preserves_existing_matches(
    run, landing
):
    controller_events = [
        make_event("long_before", "assignDelivery", "2016-01-30 23:50"),
        make_event("request", "assignDelivery", "2016-01-30 23:58"),
        make_event("prompt", "assignToDriver", "2016-01-30 23:58"),
    ]
    landing.add("audit_events", controller_events)
    events.stream_assignment_matches(run)
    landing.add(
        "audit_events", [make_event("late", "assignToDriver", "2016-01-31 00:03")]
    )
    matches = collect_tuples(
        events.stream_assignment_matches(run).rows, "request_uuid", "answer_uuid"
    )
    assert matches == [
        ("long_before", None),
        ("request", "late"),
        ("request", "prompt"),
    ]


@pytest.mark.parametrize("name", ["sessions", "matches"])
def test_outlier_timestamp_does_not_rewrite_intermediate_partitions(run, landing, name):
    job, feed, sql = STREAMS[name]

    def make_record(time):
        return (
            make_point(time, utc(time))
            if name == "sessions"
            else make_event(time, "assignDelivery", time)
        )

    landing.add(feed, [make_record("2016-01-10 12:00")])
    job(run)
    partition_files = set(
        Path(run.warehouse.root).glob("live/*/day=2016-01-10/*.parquet")
    )
    landing.add(
        feed, [make_record("1970-01-01 12:00"), make_record("2016-01-20 12:00")]
    )
    assert_same_rows(job(run).rows, run_sql(landing.folder, sql))
    assert partition_files and all(file.exists() for file in partition_files)
