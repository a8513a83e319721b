"""Tests for upserts into day partitions with large files: staging, copying unchanged rows and crash recovery."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.jobs import layout, loads
from fleetlens.jobs.intake import Ledger, newly_landed
from fleetlens.jobs.run import Run
from fleetlens.operators.merge import apply_changes, compute_signed_changes
from fleetlens.sinks.tables import Table, TableSpec
from fleetlens.sinks.warehouse import Warehouse
from fleetlens.sources.catalog import Sources
from fleetlens.storage import Folder, materialize
from tests.comparing import collect_tuples
from tests.samples import RUN_AT, make_delivery, delivery_report

SPEC = TableSpec("facts", ("key",), "day")


@pytest.fixture
def instants_as_int96(spark):
    conf_key = "spark.sql.parquet.outputTimestampType"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "INT96")
    yield
    spark.conf.set(conf_key, original_value)


def test_upsert_does_not_stage_unchanged_rows_from_large_files(make_run, monkeypatch):
    monkeypatch.setattr("fleetlens.sinks.tables._LARGE_FILE_BYTES", 1, raising=False)
    existing_rows = [
        make_delivery(name, "2016-02-02 10:00", total=1.0)
        for name in ("moves", "revised", "stays")
    ]
    loads.catch_up_deliveries(make_run(deliveries=existing_rows))
    late_updates = [
        make_delivery("moves", "2016-02-05 10:00", total=2.0),
        make_delivery("revised", "2016-02-02 10:00", total=3.0),
    ]
    run = make_run(
        RUN_AT + timedelta(days=1),
        backend_responses=[delivery_report(1, *late_updates)],
    )
    result_df = loads.catch_up_deliveries(run).rows.selectExpr(
        "delivery_uuid", "day(gastronomic_day) AS day", "total"
    )
    assert collect_tuples(result_df) == [
        ("moves", 5, 2.0),
        ("revised", 2, 3.0),
        ("stays", 2, 1.0),
    ]
    assert collect_tuples(run.table(layout.DELIVERIES).staged(), "delivery_uuid") == [
        ("moves",),
        ("revised",),
    ]


@pytest.mark.parametrize("by_columns", [True, False])
def test_unchanged_rows_are_preserved_across_crashes(
    spark, tmp_path, monkeypatch, instants_as_int96, by_columns
):
    if not by_columns:
        monkeypatch.setattr("fleetlens.sinks.thinning.can_copy", lambda *_: False)

    def make_facts(ids_df, day_expr, place):
        text_expr = "if(id % 9 = 0, NULL, sha2(string(id), 256)) AS text"
        timestamp_exprs = (
            "timestamp_micros(id * 999999937) AS instant",
            "TIMESTAMP_NTZ '2016-03-13 02:30:00.5' AS local",
        )
        return ids_df.selectExpr(
            "id AS key",
            f"{day_expr} AS day",
            f"{place} AS place",
            text_expr,
            *timestamp_exprs,
        )

    def compute_checksum(df):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64(*sorted(df.columns)))).first()

    warehouse = Warehouse(spark, str(tmp_path / "a warehouse"))
    partitions = ["1", "2", "3", "4"]
    table = warehouse.table(SPEC)
    table.replace(
        make_facts(spark.range(100_010), "if(id < 70000, 1, if(id < 100000, 2, 3))", 0)
    )
    batch_df = make_facts(spark.range(0, 102_000, 1000), "if(id % 2000 = 0, 1, 4)", 1)
    changes_df = materialize(
        compute_signed_changes(table.read(), batch_df, ["key"], ["place"])
    )
    expected = compute_checksum(apply_changes(table.read(), changes_df, ["key"]))
    original_move_files = Folder.move_files

    def move_then_crash(source, target):
        original_move_files(source, target)
        raise ConnectionError

    for fault in (Table, "_start_swap", Mock(side_effect=ConnectionError)), (
        Folder,
        "move_files",
        move_then_crash,
    ):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(*fault)
            table.apply_changes(changes_df, partitions, notes={"version": 2})
    assert table.note("version") is None
    assert compute_checksum(warehouse.table(SPEC).read()) == expected
    assert table.note("version") == 2
    assert table.staged().count() == 102 + 9

    table.replace_partitions(table.read(["1"]).filter("place = 1"), ["1"])
    assert table.read(["1"]).count() == 51


def test_new_responses_from_one_input_split_are_parsed_in_parallel(
    spark, data_root, warehouse
):
    run = Run(Sources(spark, str(data_root / "sf0.1")), warehouse, RUN_AT)
    with newly_landed(run, Ledger(run, "reader"), "delivery_report") as responses_df:
        partition_sizes = [
            size
            for _, size in responses_df.groupBy(F.spark_partition_id())
            .agg(F.sum(F.length("body")))
            .collect()
        ]
    assert sum(partition_sizes) > 2 * max(partition_sizes)


def test_parquet_statistics_are_written_for_numeric_but_not_string_columns(
    spark, warehouse
):
    table = warehouse.table(SPEC)
    table.replace(
        spark.range(3).selectExpr(
            "id AS key", "nullif(string(id), '0') AS text", "1 AS day"
        )
    )
    [part_file] = Path(table.path).rglob("part-*")
    row_group = pq.read_metadata(part_file).row_group(0)
    assert row_group.column(0).statistics.max == 2
    assert not row_group.column(1).is_stats_set
    assert [
        collect_tuples(table.read().filter(predicate), "key")
        for predicate in ("text = '1'", "text IS NULL")
    ] == [[(1,)], [(0,)]]
