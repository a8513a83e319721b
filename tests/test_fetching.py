"""Tests for the report request journal: crash recovery and multiple fetches with the same run timestamp."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlens.jobs import fetching, loads
from fleetlens.periods import DayRange
from fleetlens.sources.slices import SLICE_KEY, due_slices, fetching_source
from tests.comparing import collect_tuples
from tests.samples import RUN_AT, make_shift, shift_report
from tests.stopping import run_with_injected_crashes, corrupt_files

MARCH_1, MARCH_2 = (DayRange(date(2016, 3, day), date(2016, 3, day)) for day in (1, 2))


class FakeBackend:
    """Backend that returns two HTTP 200s per north fleet slice, a 500 per south fleet slice and nothing otherwise."""

    def __init__(self):
        self.asked = []

    def __call__(self, requests_df):
        self.asked.append(
            [request_id for (request_id,) in collect_tuples(requests_df, "request_id")]
        )
        statuses = "CASE fleet_uuid WHEN 'f-north' THEN array(200, 200) WHEN 'f-south' THEN array(500) END"
        return requests_df.select(
            "*", F.posexplode(F.expr(statuses)).alias("copy", "http_status")
        ).withColumns(
            {
                "response_id": F.expr("2 * request_id + copy"),
                "fetched_at": F.lit(RUN_AT),
                **dict.fromkeys(("request_cursor", "body"), F.lit("")),
            }
        )


def test_fetch_stores_and_logs_exactly_once_despite_crash_at_every_write(make_run):
    backend, run = FakeBackend(), make_run()
    result, crash_count = run_with_injected_crashes(
        lambda delay: fetching.fetch_reports(
            make_run(RUN_AT + delay), backend, MARCH_1, chunk_size=30
        )
    )
    assert crash_count >= 8 and result.figures == {
        "fetched": 25,
        "failed": 25,
        "missing": 1,
    }
    request_log_df, responses_df = (
        run.table(spec).read() for spec in (fetching.REQUESTS, fetching.RESPONSES)
    )
    assert collect_tuples(request_log_df, *SLICE_KEY) == collect_tuples(
        due_slices(run.sources["fleets"], MARCH_1)
    )
    [(journaled_at,)] = set(collect_tuples(responses_df, "etl_timestamp"))
    assert set(
        collect_tuples(request_log_df, "attempt", "fetch_no", "etl_timestamp")
    ) == {(1, 1, journaled_at)}
    assert (
        responses_df.count()
        == responses_df.select("response_id").distinct().count()
        == 75
    )
    # Each chunk is retried only once, after the crash that occurs before its responses are persisted.
    assert list(map(len, backend.asked)) == [30, 30, 21, 21]


def test_pending_fetch_completes_first_and_fetches_can_share_a_run_timestamp(make_run):
    backend, run = FakeBackend(), make_run()
    with pytest.raises(ZeroDivisionError):
        fetching.fetch_reports(run, lambda requests_df: 1 / 0, MARCH_1)
    assert fetching.fetch_reports(run, backend, MARCH_2).figures == {
        "fetched": 25,
        "failed": 25,
        "missing": 1,
    }
    assert fetching.fetch_reports(run, backend, MARCH_1, retry=True).figures == {
        "failed": 25,
        "missing": 1,
    }
    request_log_df = run.table(fetching.REQUESTS).read()
    assert collect_tuples(request_log_df.groupBy("fetch_no", "attempt").count()) == [
        (1, 1, 51),
        (2, 1, 51),
        (3, 2, 26),
    ]


def test_response_ids_are_clock_independent_and_loads_read_only_new_files(make_run):
    body = shift_report(0, make_shift("ada", "2016-03-01 10:00", None))["body"]
    source = fetching_source(lambda *request: (200, body), RUN_AT, connections=2)
    first_result = fetching.fetch_reports(make_run(), source, MARCH_1)
    assert (
        fetching.fetch_reports(make_run(), pytest.fail, MARCH_1, retry=True).figures
        == {}
    )
    run = fetching.with_landed_responses(make_run())
    assert collect_tuples(
        run.sources["backend_responses"], "response_id"
    ) == collect_tuples(first_result.rows, "request_id")
    assert loads.catch_up_shifts(run).figures == {"inserted": 1, "updated": 0}

    corrupt_files(*run.sources["backend_responses"].inputFiles())
    next_run = fetching.with_landed_responses(make_run(RUN_AT + timedelta(days=1)))
    assert loads.catch_up_shifts(next_run).figures == {"inserted": 0, "updated": 0}
    fetching.fetch_reports(next_run, source, MARCH_1)
    assert loads.catch_up_shifts(next_run).figures == {"inserted": 0, "updated": 1}
