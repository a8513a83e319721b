import csv
import gzip
import io
import random
from datetime import date
from decimal import Decimal
from unittest.mock import MagicMock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from fleetlens.periods import DayRange
from fleetlens.plans import feeds
from fleetlens.plans.people import normalize_roster_drivers
from fleetlens.sources import erp, pages, reports, slices
from fleetlens.sources.database import read_database
from fleetlens.sources.delimited import read_delimited
from fleetlens.sources.roster import read_roster_export
from fleetlens.sources.stored_query import run_stored_query
from tests.comparing import collect_tuples
from tests.samples import (
    FLEETS,
    RUN_AT,
    make_delivery,
    make_erp_record,
    make_df,
    local,
    make_response,
    make_shift,
    shift_report,
    make_source_df,
)

PAIRS_LAYOUT = reports.ReportLayout("pairs", {"a": "string", "b": "string"}, ())


def read_pairs(spark, bodies):
    responses = [
        make_response(response_id, "pairs", body)
        for response_id, body in enumerate(bodies)
    ]
    return reports.read_reports(
        make_source_df(spark, "backend_responses", responses), PAIRS_LAYOUT
    )


def test_bad_header_or_row_width_rejects_entire_report(spark):
    # The malformed reports are synthetic test data.
    problems_by_body = {
        "a,b\r\n1,2\r\n\r\n3,4": [None, None],
        '\n"a",b\n,\n': [None],
        "a,b": [],
        "a,b\r\n1,2\r\n3\r\n": ["bad_width"],
        "a,b\r\n1,2,\r\n": ["bad_width"],
        "a,b\r\n \r\n": ["bad_width"],
        "A,b\r\n1,2": ["bad_header"],
        "b,a\r\n1,2": ["bad_header"],
        "a,b,c\r\n1,2,3": ["bad_header"],
        "a,b \r\n1,2": ["bad_header"],
        "": ["bad_header"],
        None: ["bad_header"],
    }
    expected = [
        (response_id, problem)
        for response_id, problems in enumerate(problems_by_body.values())
        for problem in problems
    ]
    assert (
        collect_tuples(read_pairs(spark, problems_by_body), "response_id", "problem")
        == expected
    )


@settings(max_examples=4, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_report_parsing_matches_csv_module(spark, rng):
    tokens = ["x", "é", ",", ",", '"', '""', "\\", " ", "\r\n", "\n", "\r"]
    bodies = [
        "a,b\r\n" + "".join(rng.choices(tokens, k=rng.randrange(12)))
        for _ in range(1500)
    ]
    expected = []
    for response_id, body in enumerate(bodies):
        _, *rows = filter(None, csv.reader(io.StringIO(body, newline="")))
        if all(len(row) == 2 for row in rows):
            expected += [
                (response_id, position, *row) for position, row in enumerate(rows, 1)
            ]
    assert (
        collect_tuples(
            reports.filter_accepted(read_pairs(spark, bodies)),
            "response_id",
            "position",
            "a",
            "b",
        )
        == expected
    )


def test_very_long_fields_and_reports_are_not_truncated(spark):
    cell = 'a ""quoted"",\r\n' * 50_000
    rows = collect_tuples(
        read_pairs(spark, [f'a,b\r\n"{cell}",x\r\n' + "1,2\r\n" * 20_000]),
        "position",
        "a",
    )
    assert len(rows) == 20_001
    assert rows[0] == (1, cell.replace('""', '"'))


def test_shift_records_are_trimmed_cast_and_validated(spark):
    padded = {
        "driver_username": " ada\t",
        "on_shift_timestamp": " 2016-03-01T07:30:00+05:00",
        "no_of_breaks": "x",
    }
    missing_username = make_shift(" ", "2016-03-01", None)
    missing_timestamp = {"driver_username": "bo", "on_shift_timestamp": "None"}
    responses = [
        shift_report(1, padded, missing_username, missing_timestamp),
        shift_report(2, padded, http_status=None),
    ]
    df = reports.read_reports(
        make_source_df(spark, "backend_responses", responses), reports.SHIFT_REPORT
    )
    columns = ["driver_username", "on_shift_timestamp", "no_of_breaks", "app_version"]
    assert collect_tuples(reports.filter_accepted(df), *columns) == [
        ("ada", local("2016-03-01 07:30"), None, None)
    ]
    assert collect_tuples(
        reports.refused(df), "response_id", "position", "problem"
    ) == [
        (1, 2, "missing_driver_username"),
        (1, 3, "missing_on_shift_timestamp"),
        (2, None, "failed"),
    ]


def test_downloaded_files_can_be_read_as_responses(spark, tmp_path):
    (tmp_path / "good.csv").write_bytes(b'a,b\r\n1,"two\r\nlines"\r\n')
    (tmp_path / "bad.csv").write_bytes(b"a\r\n1\r\n")
    df = reports.read_reports(
        reports.read_response_files(spark, str(tmp_path), "pairs"), PAIRS_LAYOUT
    )
    assert collect_tuples(df, "problem", "b") == [
        (None, "two\r\nlines"),
        ("bad_header", None),
    ]


def test_page_summary_handles_malformed_and_failed_pages(spark):
    # The truncated and wrongly typed pages are synthetic test data.
    items = [{"uuid": "a", "timestamp": "soon"}, None, 3, {"client": None}]
    responses = [
        make_response(1, "event_page", {"items": items, "more": "true"}),
        make_response(2, "event_page", {"more": False}),
        make_response(3, "event_page", {"items": items, "error": None}),
        make_response(4, "event_page", '{"items": [{"uuid"'),
        make_response(5, "event_page", {"items": items}, http_status=503),
    ]
    responses_df = make_source_df(spark, "backend_responses", responses)
    assert collect_tuples(
        feeds.summarize_pages(responses_df),
        "response_id",
        "state",
        "record_count",
        "field_count",
        "has_more",
    ) == [
        (1, "ok", 4, 3, None),
        (2, "ok", 0, 0, False),
        (3, "error", None, None, None),
        (4, "unreadable", None, None, None),
        (5, "failed", None, None, None),
    ]
    problems = [
        row[-1]
        for row in collect_tuples(
            pages.read_event_items(responses_df), "response_id", "position", "problem"
        )
    ]
    assert problems == [None, *["missing_uuid"] * 3, "error", "unreadable", "failed"]


def test_page_must_be_single_json_object_but_may_have_duplicate_keys(spark):
    # The malformed pages are synthetic test data.
    state_by_body = {
        '{"items":[]},{"error":"x"}': "unreadable",
        '{"items":[]}] junk': "unreadable",
        '[{"items":[]}]': "unreadable",
        "": "unreadable",
        ' {"items":[{"uuid":"a","metadata":{"delivery":"1","delivery":"2"}}]}\n': "ok",
    }
    responses_df = make_source_df(
        spark,
        "backend_responses",
        [make_response(n, "event_page", body) for n, body in enumerate(state_by_body)],
    )
    assert collect_tuples(
        feeds.summarize_pages(responses_df), "response_id", "state"
    ) == list(enumerate(state_by_body.values()))
    assert collect_tuples(
        pages.read_event_items(responses_df).filter("uuid = 'a'"), "metadata.delivery"
    ) == [("2",)]


FIELD_TYPES = {
    "name": "char",
    "seats": "integer",
    "km": "float",
    "on": "boolean",
    "since": "date",
    "seen": "datetime",
    "owner": "many2one",
    "tag.ids": "many2many",
    "photo": "binary",
}


@pytest.fixture
def vehicles(spark):
    valid_values = [
        "Van",
        2,
        1.5,
        True,
        "2016-02-29",
        "2016-01-01 10:00:00",
        [7, "Ada"],
        [1, 2],
        "abc",
    ]
    invalid_values = [5, "2", "1.5", 1, "2015-02-29", "2016-01-01", 7, ["a"], None]
    bodies = [
        dict(zip(FIELD_TYPES, valid_values)),
        dict.fromkeys(FIELD_TYPES, False),
        dict(zip(FIELD_TYPES, invalid_values)),
        "[]",
    ]
    return make_source_df(
        spark,
        "erp_records",
        [
            make_erp_record(n, "car", FIELD_TYPES, body)
            for n, body in enumerate(bodies, 1)
        ],
    )


def test_erp_values_are_converted_by_their_field_types(vehicles):
    typed_df = erp.conform_to_schema(erp.read_records(vehicles, "car"), FIELD_TYPES)
    assert typed_df.columns == [
        "id",
        "name",
        "seats",
        "km",
        "on",
        "since",
        "seen",
        "owner",
        "owner_value",
        "tag.ids",
    ]
    assert collect_tuples(typed_df) == [
        (
            1,
            "Van",
            2,
            Decimal("1.5"),
            True,
            date(2016, 2, 29),
            local("2016-01-01 10:00"),
            7,
            "Ada",
            "[1, 2]",
        ),
        (2, "", -999999, None, False, None, None, -999999, "", "[]"),
        (3, None, None, None, None, None, None, -999999, "", None),
    ]
    nullable_df = erp.conform_to_schema(
        erp.read_records(vehicles, "car"), FIELD_TYPES, missing_int=None
    )
    assert collect_tuples(nullable_df, "id", "seats", "owner")[1] == (2, None, None)


@pytest.mark.parametrize(
    ("filters", "ids"),
    [
        ([("owner", "=", 7)], [1]),
        ([("on", "=", True), ("name", "like", "a")], [1]),
        ([("name", "like", "van")], []),
        ([("name", "ilike", "VAN")], [1]),
        ([("km", ">", 1)], [1]),
        ([("seats", "!=", 2)], [2, 3]),
        ([("id", "in", [2, 3, 4])], [2, 3]),
    ],
)
def test_erp_filters(vehicles, filters, ids):
    assert collect_tuples(erp.read_records(vehicles, "car", filters), "record_id") == [
        (record_id,) for record_id in ids
    ]


def test_unknown_erp_operator_is_rejected():
    with pytest.raises(ValueError, match="child_of"):
        erp.matches_filters([("owner", "child_of", 1)])


def test_model_fields_come_from_the_first_readable_metadata(spark):
    erp_records = [
        {**make_erp_record(1, "car", {}, {}), "field_types": "{"},
        make_erp_record(2, "car", {"a": "char"}, "unreadable"),
        make_erp_record(3, "car", {"b": "char"}, {}),
    ]
    assert erp.model_fields(make_source_df(spark, "erp_records", erp_records)) == {
        "car": {"a": "char"}
    }


def test_stored_queries_bind_values_as_parameters(make_run):
    # The SQL injection attempt is synthetic test data.
    name = "x' OR '1'='1"
    rows = [
        make_delivery(
            "d1",
            "2016-01-02",
            restaurant_name=name,
            assigned_timestamp="2016-01-02T08:30:00+01:00",
        )
    ]
    sources = make_run(deliveries=[*rows, make_delivery("d2", "2016-01-02")]).sources
    sql = "SELECT delivery_uuid, assigned_timestamp FROM {deliveries} WHERE IDENTIFIER(:column) = :name"
    result_df = run_stored_query(sources, sql, column="restaurant_name", name=name)
    assert collect_tuples(result_df) == [("d1", local("2016-01-02 08:30"))]
    with pytest.raises(PySparkException, match="name"):
        run_stored_query(sources, sql, column="restaurant_name")


def test_braces_in_sql_literals_and_comments_are_not_table_placeholders(make_run):
    sources = make_run(
        deliveries=[make_delivery(uuid, "2016-01-02") for uuid in ("12345", "1234")]
    ).sources
    sql = "SELECT '{x}' FROM {deliveries} -- it's not {here}\nWHERE delivery_uuid RLIKE '[0-9]{5}' /* {or} */"
    assert (
        collect_tuples(run_stored_query(sources, sql))
        == collect_tuples(run_stored_query(sources, "SELECT '{x}'"))
        == [("{x}",)]
    )


@pytest.mark.parametrize(
    ("today", "first", "last"),
    [
        ("1975-03-25", "1975-03-01", "1975-03-15"),
        ("2012-03-03", "2012-02-16", "2012-02-29"),
    ],
)
def test_last_half_month_handles_historical_dates_and_leap_years(today, first, last):
    assert DayRange.last_half_month(date.fromisoformat(today)) == DayRange(
        *map(date.fromisoformat, (first, last))
    )


def test_reads_delimited_text_with_header_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "staff.csv").write_bytes(b'First;Last\r\n Ada ;"O;""Hara"""\r\n;\r\n')
    df = read_delimited(
        spark, str(tmp_path), ["first", "last"], separator=";", line_end="\r\n"
    )
    assert collect_tuples(df) == [(None, None), (" Ada ", 'O;"Hara"')]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_single_file_with_quoted_line_breaks_is_read_in_parallel(
    spark, tmp_path, line_end
):
    rng = random.Random(3)
    quoted_values = (
        "".join(
            rng.choices(["a", "é", ";", '""', "\n", "\r\n", " "], k=rng.randrange(9))
        )
        for _ in range(1500)
    )
    fields = [
        rng.choice([f'"{text}"', f'"{text}"', '5" nail', "#", ""])
        for text in quoted_values
    ]
    fields[700] = '"' + "a long note;\n\n" * 500 + '"'
    records = [
        'a;"b\nb";c.c',
        *(";".join(fields[start : start + 3]) for start in range(0, 1500, 3)),
    ]
    text = line_end.join(record + line_end * (rng.random() < 0.1) for record in records)
    (tmp_path / "staff.csv").write_text(text, encoding="utf-8-sig", newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    try:
        df = read_delimited(spark, str(tmp_path), separator=";")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    header, *expected = filter(
        None, csv.reader(io.StringIO(text, newline=""), delimiter=";")
    )
    assert df.columns == header and len(df.inputFiles()) > 10
    assert sorted([cell or "" for cell in row] for row in df.collect()) == sorted(
        expected
    )


def test_files_may_differ_in_line_endings_and_compression_but_not_in_headers(
    spark, tmp_path
):
    (tmp_path / "one.csv.gz").write_bytes(gzip.compress(b"Salary type\r\n1201\r\n"))
    (tmp_path / "two.csv").write_bytes(b'\n"Salary type"\n1\n')
    assert collect_tuples(read_roster_export(spark, str(tmp_path)), "salary_type") == [
        ("1",),
        ("1201",),
    ]
    (tmp_path / "three.csv").write_bytes(b"City\nNorby\n")
    with pytest.raises(ValueError, match="different headers"):
        read_delimited(spark, str(tmp_path))


def test_roster_export_headers_are_mapped_to_column_names(spark, tmp_path):
    employees_path = tmp_path / "employees.csv"
    shifts_path = tmp_path / "shifts.csv"
    employees_path.write_bytes(
        b"First name;Last name;Username;Salary identifier;Employee group: Managers;"
        b"Employee group: Zuvo Drivers St. Ebb\r\nAda;Ash;ada;007;;7.5\r\nBo;Birch;bo;8;0;\r\n"
    )
    assert collect_tuples(
        normalize_roster_drivers(read_roster_export(spark, str(employees_path)))
    ) == [("007", "ada", "Ash, Ada", "st ebb")]

    shifts_path.write_bytes(
        b"start date;End date;Employee Group (role);Salary type\r\n2016-03-01 10:00;;Cooks;1201\r\n"
    )
    shifts_df = reports.filter_accepted(read_roster_export(spark, str(shifts_path)))
    assert shifts_df.columns == [
        "start_date",
        "end_date",
        "employee_group",
        "salary_type",
    ]
    assert collect_tuples(shifts_df) == [
        (local("2016-03-01 10:00"), None, "Cooks", "1201")
    ]


def test_slice_fetch_failure_is_recorded_as_failed_row(spark):
    def fetch(endpoint, fleet_uuid, slice_start):
        if slice_start.hour == 9:
            raise TimeoutError
        return (200, "") if fleet_uuid == "f-north" else (503, None)

    due_slices_df = slices.due_slices(
        make_source_df(spark, "fleets", FLEETS),
        DayRange(date(2016, 3, 12), date(2016, 3, 12)),
    )
    coverage_df = feeds.compute_slice_coverage(
        due_slices_df, slices.fetching_source(fetch, RUN_AT, connections=2)
    )
    assert collect_tuples(coverage_df.groupBy("endpoint", "state").count()) == [
        ("delivery_report", "failed", 25),
        ("delivery_report", "fetched", 23),
        ("shift_report", "failed", 2),
        ("shift_report", "fetched", 1),
    ]


def test_jdbc_read_is_partitioned_by_column_range(spark):
    mock_spark = MagicMock()
    options = mock_spark.read.format.return_value.options
    options.return_value.load.return_value = make_df(
        spark, "low int, high int", [(3, 900)]
    )
    read_database(mock_spark, "jdbc:example", "drivers", split_by="id", parts=4)
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": "3",
        "upperBound": "900",
        "numPartitions": 4,
    }
    assert {
        "dbtable": "drivers",
        **partition_options,
    }.items() <= options.call_args.kwargs.items()
