import random
import shutil
import subprocess
import sys
from datetime import timedelta
from pathlib import Path
from unittest.mock import MagicMock, Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetlens import storage
from fleetlens.jobs import layout, nightly
from fleetlens.operators import key_filters
from fleetlens.sinks.database import write_database
from fleetlens.sinks.documents import write_documents
from fleetlens.sinks.keyed import KeyTable
from fleetlens.sinks.tables import Table, TableSpec
from tests.comparing import records, collect_tuples
from tests.samples import RUN_AT, make_df, utc

SPEC = TableSpec("facts", ("key",), "day")


@pytest.fixture
def facts(spark):
    return lambda *rows: make_df(spark, "day int, key string, value string", rows)


@pytest.fixture
def table(warehouse, facts):
    table = warehouse.table(SPEC)
    table.replace(
        facts(
            (1, "a", "old"),
            (2, "b", "old"),
            (2, "c", "old"),
            (3, "d", "old"),
            (None, "e", "old"),
        )
    )
    return table


def test_upsert_rewrites_only_affected_partitions(table, facts):
    unaffected_files = set(Path(table.path, "day=1").iterdir())
    table.upsert(facts((2, "b", None), (4, "f", "new"), (None, "e", "new")))
    assert collect_tuples(table.read(), "key", "value") == [
        ("a", "old"),
        ("b", None),
        ("c", "old"),
        ("d", "old"),
        ("e", "new"),
        ("f", "new"),
    ]
    assert set(Path(table.path, "day=1").iterdir()) == unaffected_files


def test_replace_where_clears_matching_partitions_without_new_rows(spark, table, facts):
    for _ in range(2):
        table.replace_where(facts((2, "x", "new")), F.col("day").between(2, 3))
        assert collect_tuples(spark.read.parquet(table.path), "key") == [
            ("a",),
            ("e",),
            ("x",),
        ]


def test_opening_table_completes_interrupted_partition_swap(
    warehouse, table, facts, monkeypatch
):
    def interrupt_swap(self, partitions):
        facts().drop("day").write.parquet(f"{table.path}/day=2", mode="overwrite")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_swap", interrupt_swap)
        table.upsert(facts((2, "b", "new")))
    assert collect_tuples(warehouse.table(SPEC).read(["2"]), "key", "value") == [
        ("b", "new"),
        ("c", "old"),
    ]


def test_failed_or_interrupted_replace_loses_no_rows(
    warehouse, table, facts, monkeypatch
):
    with pytest.raises(PySparkException, match="broken"):
        table.replace(
            facts((1, "a", "new")).withColumn(
                "value", F.raise_error(F.lit("broken")).cast("int")
            )
        )
    assert collect_tuples(table.read(), "value") == [("old",)] * 5
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_overwrite", Mock(side_effect=ConnectionError))
        table.replace(table.read().filter("day = 1").withColumn("value", F.lit(7)))
    assert collect_tuples(warehouse.table(SPEC).read()) == [(1, "a", 7)]


def test_interrupted_note_write_preserves_previous_value(warehouse, monkeypatch):
    table = warehouse.table(SPEC)
    table.set_note("mood", "old")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage.Folder, "_rename", Mock(side_effect=ConnectionError))
        table.set_note("mood", "new")
    assert table.note("mood") == "old"


def test_lookup_reads_only_partitions_containing_requested_keys(warehouse, facts):
    table = KeyTable(warehouse, SPEC)
    table.append(facts(*((n % 20 or None, f"k{n}", "x") for n in range(200))))
    matched_df = table.look_up(
        facts((0, "k7", None), (0, "k7", None), (0, "k20", None), (0, None, None))
    )
    assert (collect_tuples(matched_df, "day", "key"), len(matched_df.inputFiles())) == (
        [(None, "k20"), (7, "k7")],
        2,
    )


@pytest.mark.parametrize("filters_are_shuffled", [False, True])
def test_rows_scanned_for_large_batch_lookup_do_not_grow_with_history(
    spark, warehouse, monkeypatch, filters_are_shuffled
):
    if filters_are_shuffled:
        monkeypatch.setattr(key_filters, "_MOST_HASHES_SENT", 100)
    else:
        monkeypatch.delattr(key_filters, "_by_stretch")

    def make_keys_df(start, stop):
        return spark.range(start, stop).selectExpr(
            "int(id DIV 5000) AS day", "md5(string(id)) AS key"
        )

    table = KeyTable(warehouse, SPEC)
    batch_df = make_keys_df(-3000, 7000).union(make_keys_df(27_000, 27_001))
    for history_df in (make_keys_df(0, 30_000), make_keys_df(30_000, 300_000)):
        table.append(history_df)
        matched_df = table.look_up(batch_df)
        assert (
            matched_df.count(),
            spark.read.parquet(*matched_df.inputFiles()).count(),
        ) == (7001, 15_000)
    assert table.days_with(make_keys_df(0, 300_000).filter("key LIKE '00%'")) == set(
        map(str, range(60))
    )


def test_append_ignores_uncommitted_task_files(table, facts):
    shutil.copytree(
        Path(table.path, "day=1"),
        Path(table.path, "_temporary/0/task_1_0001_m_000000/day=9"),
    )
    table.append_unseen(facts((1, "a", "again"), (1, "z", "new")))
    assert collect_tuples(table.read(["1", "9"]), "key", "value") == [
        ("a", "old"),
        ("z", "new"),
    ]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table, facts):
    table.append(facts((1, "z", "new")).withColumn("extra", F.lit(5)))
    assert collect_tuples(table.read(["1"]), "key", "extra") == [("a", None), ("z", 5)]
    with pytest.raises(TypeError, match="value"):
        table.append(facts((1, "y", "new")).withColumn("value", F.lit(5)))


def test_unmanaged_folder_is_never_overwritten(warehouse, facts):
    unrelated_file = Path(warehouse.root, "facts", "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("mine")
    with pytest.raises(FileExistsError):
        warehouse.table(SPEC).replace(facts((1, "a", "new")))
    assert unrelated_file.read_text() == "mine"


@pytest.mark.parametrize("name", ["", "/etc", "../sibling", "a/../..", "_state"])
def test_table_spec_rejects_unsafe_or_reserved_names(name):
    with pytest.raises(ValueError, match="inside the warehouse"):
        TableSpec(name)


def test_rerun_replaces_only_its_own_snapshot(warehouse, facts):
    tomorrow = RUN_AT + timedelta(days=1)
    warehouse.append_snapshot("history", facts((1, "a", "first")), RUN_AT)
    warehouse.append_snapshot("history", facts((1, "a", "second")), tomorrow)
    warehouse.append_snapshot("history", facts((1, "a", "third")), tomorrow)
    history_df = warehouse.history("history").read()
    assert collect_tuples(history_df, "etl_timestamp", "value") == [
        (RUN_AT, "first"),
        (tomorrow, "third"),
    ]


def test_offline_extract_reads_saved_copy_without_calling_source(warehouse, facts):
    with pytest.raises(FileNotFoundError):
        warehouse.extract("facts", pytest.fail, offline=True)
    warehouse.extract("facts", lambda: facts((1, "a", "saved")))
    assert collect_tuples(warehouse.extract("facts", pytest.fail, offline=True)) == [
        (1, "a", "saved")
    ]


def test_csv_table_round_trip_preserves_values(spark, warehouse):
    rng = random.Random(3)
    tokens = [
        "a",
        "é",
        " ",
        "\t",
        ",",
        ";",
        '"',
        "\\",
        "\r",
        "\n",
        "\r\n",
        "#",
        "\ufeff",
        "null",
    ]
    doubles = [
        None,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        float("inf"),
        float("-inf"),
        1456790400123.0,
    ]
    df = make_df(
        spark,
        "text string, number double, time timestamp, last string",
        [
            (text, rng.choice(doubles), utc("2016-03-13 07:00:00.000001"), text)
            for text in [
                None,
                *(
                    "".join(rng.choices(tokens, k=rng.randint(1, 5)))
                    for _ in range(3000)
                ),
            ]
        ]
        + [(None, None, None, None)],
    )
    table = warehouse.table(TableSpec("export", file_format="csv"))
    table.replace(df)
    assert records(table.read()) == records(df)


def test_documents_are_assembled_in_order_and_overwritten(spark, tmp_path):
    def make_parts_df(*rows):
        return make_df(spark, "path string, part_no int, text string", rows)

    folder = tmp_path / "my documents"
    assert (
        write_documents(
            make_parts_df(
                ("a/x.txt", 1, "é"), ("b.txt", 0, "b"), ("a/x.txt", 0, "caf")
            ),
            str(folder),
        )
        == 2
    )
    assert write_documents(make_parts_df(("b.txt", 0, "new")), str(folder)) == 1
    files = {
        str(path.relative_to(folder)): path.read_text()
        for path in folder.rglob("*")
        if path.is_file()
    }
    assert files == {"a/x.txt": "café", "b.txt": "new"}
    with pytest.raises(PySparkException, match="leaves the output folder"):
        write_documents(make_parts_df(("../x.txt", 0, "")), str(folder))


def test_scratch_tables_use_shared_folder_and_are_deleted_on_exit(spark, facts):
    with storage.scratch_tables(spark) as materialize:
        file = Path(
            materialize(facts((1, "a", "x"))).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists()
    assert not file.exists()
    assert (
        file.parents[2]
        == Path(storage.new_shared_path(spark).removeprefix("file:")).parent
    )


SHORT_LIVED_APP_SCRIPT = """
import sys
from fleetlens.session import build_session
from fleetlens.storage import materialize

copy = materialize(build_session(1, {"spark.checkpoint.dir": sys.argv[1]}).range(3))
print(copy.count(), *copy.inputFiles())
"""


def test_application_deletes_only_its_own_materialized_data_on_exit(tmp_path):
    (other_run_folder := tmp_path / "fleetlens-of-another-run").mkdir()
    command = [sys.executable, "-c", SHORT_LIVED_APP_SCRIPT, str(tmp_path)]
    project_root = Path(storage.__file__).parents[1]
    # The JVM inherits the output pipes, so this also waits for the JVM to exit.
    count, uri = subprocess.run(
        command, cwd=project_root, capture_output=True, text=True, timeout=300
    ).stdout.split()[-2:]
    folder = Path(uri.removeprefix("file://")).parent
    assert (count, folder.parent) == ("3", tmp_path)
    assert other_run_folder.exists() and not folder.exists()


def test_compaction_merges_small_files_and_preserves_all_rows(spark, make_run):
    run = make_run()
    table = KeyTable(run.warehouse, layout.SEEN_EVENTS)
    for uuids in ([None, *"abcdefgh"], ["a"], ["a"]):
        rows = [(uuid, RUN_AT if uuid == "a" else None) for uuid in uuids]
        table.append(make_df(spark, "uuid string, created_at timestamp", rows))
    files_before = set(table.rows.read().inputFiles())
    assert nightly.compact_keys(run, max_small_files=2).figures == {"days_rewritten": 1}
    files_after = set(table.rows.read().inputFiles())
    assert (
        len(files_before - files_after),
        len(files_after - files_before),
        table.filters.read().count(),
    ) == (3, 1, 2)
    assert sorted(row.uuid or "" for row in table.rows.read().collect()) == [
        "",
        *"aaabcdefgh",
    ]
    assert collect_tuples(
        table.look_up(make_df(spark, "uuid string", ["a", "h"])), "uuid"
    ) == [*zip("aaah")]
    assert nightly.compact_keys(run, max_small_files=2).rows.collect() == []


@pytest.mark.parametrize("loss", ["removed", "emptied"])
@pytest.mark.parametrize("mended_by", ["append", "compaction"])
def test_missing_key_filters_cause_no_false_negatives_and_are_rebuilt(
    spark, warehouse, loss, mended_by
):
    def make_keys_df(*uuids):
        rows = [(uuid, utc(f"2016-01-0{uuid} 10:00")) for uuid in uuids]
        return make_df(spark, "uuid string, created_at timestamp", rows)

    table = KeyTable(warehouse, layout.SEEN_EVENTS)
    table.append(make_keys_df("1", "2"))
    empty_df = spark.createDataFrame([], table.filters.read().schema)
    shutil.rmtree(table.filters.path)
    if loss == "emptied":
        empty_df.write.parquet(table.filters.path)
    assert collect_tuples(table.look_up(make_keys_df("1", "3")), "uuid") == [("1",)]

    if mended_by == "append":
        table.append(make_keys_df("3"))
    else:
        table.compact(max_small_files=8)
    assert table.days_with(make_keys_df("1")) == {"2016-01-01"}


def test_single_missing_filter_file_causes_no_false_negatives(warehouse, facts):
    table = KeyTable(warehouse, SPEC)
    table.append(facts((1, "a", None)))
    initial_filter_files = list(Path(table.filters.path).glob("part-*"))
    table.append(facts((2, "b", None)))
    for file in initial_filter_files:
        file.unlink()
    assert table.days_with(facts((0, "a", None))) == {"1", "2"}
    table.append(facts((3, "c", None)))
    assert table.days_with(facts((0, "a", None))) == {"1"}
    assert table.days_with(facts()) == set()


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    names = {"day=1", "a, b", "two\nlines", "100%25", "_hidden"}
    folder = storage.Folder(spark, str(tmp_path / "a folder"))
    assert folder.names() == []
    folder.create()
    assert folder.names() == []
    for name in names:
        (tmp_path / "a folder" / name).mkdir()
    assert sorted(folder.names()) == sorted(names)


def test_shared_path_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_shared_path(mock_spark)


def test_replacing_a_database_table_truncates_it():
    mock_df = MagicMock()
    write_database(mock_df, "jdbc:example", "hours", mode="replace")
    options = mock_df.write.format.return_value.options
    assert options.call_args.kwargs["truncate"] == "true"
    options.return_value.mode.assert_called_once_with("overwrite")
