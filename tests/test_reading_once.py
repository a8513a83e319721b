"""Check that loads avoid rescanning newly written or unchanged data."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetlens.jobs import layout, nightly
from fleetlens.operators.key_filters import (
    build_bloom_filters,
    find_candidate_partitions,
)
from fleetlens.sinks.batches import LoggedTable
from fleetlens.storage import Folder, materialize
from tests.comparing import collect_tuples
from tests.reading import count_rows_read
from tests.samples import (
    RUN_AT,
    make_delivery,
    delivery_report,
    make_event,
    event_page,
    make_df,
    make_shift,
    utc,
)
from tests.stopping import corrupt_files

ROWS = "uuid string, time timestamp, note string"


def make_logged_table(spark, warehouse, file_format="parquet"):
    spec = layout.utc_date_partitioned_spec("rows", ("uuid",), "time", file_format)
    return LoggedTable(warehouse, spec, "time", make_df(spark, ROWS, []).schema)


def test_daily_totals_scan_only_changed_partitions(make_run, warehouse):
    tables = {
        "deliveries": [
            make_delivery("revised", "2016-01-20 10:00"),
            make_delivery("moves", "2016-01-21 10:00"),
            make_delivery("stays", "2016-01-22 10:00"),
            make_delivery("dayless", "2016-01-23 10:00", gastronomic_day=None),
        ],
        "shifts": [make_shift("ada", "2016-01-20 10:00", None)],
        "audit_events": [make_event("old", "openDetails", "2016-01-20 10:00")],
    }
    initial_totals = nightly.update_warehouse(make_run(**tables)).rows
    assert collect_tuples(initial_totals.filter("day IS NULL"), "deliveries") == [(1,)]
    for table, day in (("controller_events", 20), ("shifts", 20), ("deliveries", 22)):
        corrupt_files(*Path(warehouse.root, table).glob(f"*=2016-01-{day}/part-*"))
    cancelled = make_delivery(
        "revised", "2016-01-20 10:00", last_delivery_status="cancelled"
    )
    responses = [
        delivery_report(1, cancelled, make_delivery("moves", "2016-01-20 11:00")),
        event_page(2, make_event("new", "acceptRoute", "2016-01-22 10:00")),
    ]
    run = make_run(RUN_AT + timedelta(days=1), backend_responses=responses)
    totals = (
        nightly.update_warehouse(run)
        .rows.filter(F.col("run_date") == run.today)
        .drop("run_date")
    )
    assert collect_tuples(totals) == [
        (date(2016, 1, 20), 2, 2, 1, 1, 1, 1, 0),
        (date(2016, 1, 22), 1, 1, 1, 0, 0, 0, 1),
    ]


def test_bloom_filters_are_built_in_single_pass(spark):
    keys = materialize(
        spark.range(5000).selectExpr("nullif(id, 7) AS key", "string(id % 5) AS day")
    )
    bloom_filters = build_bloom_filters(keys, "key", F.col("day"))
    assert count_rows_read(spark, bloom_filters.collect) == 5000
    assert find_candidate_partitions(
        bloom_filters, keys.filter("key IS NULL OR key = 4"), "key"
    ) == {"2", "4"}


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_commit_does_not_rescan_staged_rows(spark, warehouse, file_format):
    rows = [
        ("a", utc("2016-01-01"), "x"),
        ("a", utc("2016-01-01"), "y"),
        ("b", None, None),
        (None, None, "z"),
    ]
    target = make_logged_table(spark, warehouse, file_format)
    target.stage(make_df(spark, ROWS, [("abandoned", utc("2016-01-02"), None)]))
    staged = target.stage(make_df(spark, ROWS, rows))
    # The only row read is the log entry.
    assert count_rows_read(spark, lambda: target.commit(staged, RUN_AT)) == 1
    assert set(collect_tuples(target.table.read())) == set(rows)
    target.append(make_df(spark, ROWS, []), RUN_AT, "nothing")
    assert target.table.read().count() == 4
    assert collect_tuples(target.log.read(), "load_no", "rows", "fields") == [
        (1, 4, 3),
        (2, 0, 0),
    ]


def test_interrupted_commit_recovers_without_data_loss_or_duplicates(
    spark, warehouse, monkeypatch
):
    rows = [(f"e{day}", utc(f"2016-01-0{day}"), None) for day in range(1, 6)]
    target = make_logged_table(spark, warehouse)
    original_move_files = Folder.move_files
    staged = target.stage(make_df(spark, ROWS, rows))

    def move_then_fail(source, destination):
        original_move_files(source, destination)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move_files", move_then_fail)
        target.commit(staged, RUN_AT, size=2)
    assert target.table.read().count() == 1
    reopened = make_logged_table(spark, warehouse)
    assert collect_tuples(reopened.table.read()) == rows
    assert collect_tuples(reopened.log.read(), "batch_no", "rows") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]
