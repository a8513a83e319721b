import csv
import html
import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from fleetlens import cli
from fleetlens.jobs.statements import produce_statements
from fleetlens.periods import DayRange
from fleetlens.plans.statements import (
    LINES_PER_PART,
    RESTAURANT_DELIVERIES,
    RESTAURANT_PICKUPS,
    Blueprint,
)
from fleetlens.queries import statements as queries
from tests.comparing import records, run_sql, collect_tuples
from tests.samples import FLEETS, make_delivery, local


def read_output_files(result):
    folder = Path(result.figures["folder"])
    return {
        str(path.relative_to(folder)): path.read_bytes().decode()
        for path in folder.rglob("*")
        if path.is_file()
    }


def parse_table_cells(document):
    rows = re.findall("<tr><td>(.*?)</td></tr>", document, re.DOTALL)
    return [[html.unescape(cell) for cell in row.split("</td><td>")] for row in rows]


def test_documents_match_statement_lines_from_sql(spark, data_root):
    folder = data_root / "sf0.01"
    expected = defaultdict(list)
    for line in records(run_sql(folder, queries.DELIVERY_STATEMENTS_SQL)):
        cells = [str(cell or "") for cell in list(line.values())[6:]]
        expected[
            line["restaurant_name"],
            line["period_start"],
            line["period_stop"],
            line["fleet_city"],
        ].append(cells)

    documents = records(queries.statement_documents(spark, str(folder)))
    assert {
        tuple(doc.values())[:4]: parse_table_cells(doc["content"]) for doc in documents
    } == expected
    path_counts = Counter(doc["path"] for doc in documents)
    for doc in documents:
        assert doc["line_count"] == len(parse_table_cells(doc["content"]))
        assert doc["clash"] == (path_counts[doc["path"]] > 1)
        period = f"from_{doc['period_start']}_to_{doc['period_stop']}"
        assert re.fullmatch(
            rf"restaurant_deliveries/[a-z0-9-]+/([a-z0-9-]+)/\1_{period}\.html",
            doc["path"],
        )


def test_documents_with_colliding_paths_are_quarantined_and_not_written(make_run):
    # The name containing HTML markup is synthetic test data.
    names = ["<b>Fish & Co</b>", "Café", "cafe", "", None]
    deliveries = [
        make_delivery(str(n), "2016-02-20 10:00", restaurant_name=name)
        for n, name in enumerate(names)
    ]
    run = make_run(deliveries=deliveries)
    [(path, document)] = read_output_files(produce_statements(run)).items()
    assert (
        path
        == "restaurant_deliveries/norby/b-fish-co-b/b-fish-co-b_from_2016-02-16_to_2016-02-29.html"
    )
    assert (
        "<h1>&lt;b&gt;Fish &amp; Co&lt;/b&gt;</h1>\n<p>Norby</p>\n<p>From 2016-02-16 to 2016-02-29</p>"
        in document
    )
    headers = [
        "Gastronomic day",
        "Delivered",
        "Pickup day",
        "Pickup time",
        "Customer address",
        "Air distance",
    ]
    assert re.findall("<th>(.*?)</th>", document) == headers
    problems = collect_tuples(
        run.warehouse.history("quarantine/restaurant_deliveries").read(), "problem"
    )
    assert problems == [("path_clash",), ("path_clash",)]
    assert produce_statements(run, restaurant="cafe").figures["documents"] == 0


def test_long_names_are_truncated_to_unique_paths(make_run):
    names = ["x" * 220, "x" * 221, "x" * 300]
    deliveries = [
        make_delivery(name, "2016-02-20 10:00", restaurant_name=name) for name in names
    ]
    run = make_run(deliveries=deliveries, fleets=[{**FLEETS[0], "city": "y" * 256}])
    result = produce_statements(run, returning="documents")
    assert read_output_files(result) == dict(
        collect_tuples(result.rows, "path", "content")
    )
    assert [f"/{names[0]}/" in path for path in sorted(read_output_files(result))] == [
        False,
        False,
        True,
    ]


def test_multipart_statement_preserves_line_order_and_overwrites_previous_output(
    make_run,
):
    count = 2 * LINES_PER_PART
    deliveries = [
        make_delivery(f"{n:04}", "2016-02-20 10:00", customer_raw_address=str(n))
        for n in reversed(range(count))
    ]
    produce_statements(make_run(deliveries=deliveries[:1]))
    [document] = read_output_files(
        produce_statements(make_run(deliveries=deliveries))
    ).values()
    assert [cells[4] for cells in parse_table_cells(document)] == list(
        map(str, range(count))
    )
    assert (document.count("<html>"), document.count("</html>")) == (1, 1)


def test_writes_single_restaurant_statement_as_csv(make_run):
    pickup_time = local("2016-03-13 02:30:59")
    deliveries = [
        make_delivery(
            "a",
            "2016-03-12 23:00",
            start_route_timestamp=pickup_time,
            customer_raw_address='"Yard", 2',
        ),
        make_delivery("b", "2016-03-12 23:00", restaurant_name="Other"),
    ]
    period = DayRange(date(2016, 3, 12), date(2016, 3, 12))
    result = produce_statements(
        make_run(deliveries=deliveries), RESTAURANT_PICKUPS, period, "Grill", "csv"
    )
    [document] = read_output_files(result).values()
    heading, _, line = csv.reader(document.splitlines())
    assert heading == ["Grill", "Norby", "2016-03-12", "2016-03-12"]
    assert line == ["2016-03-12", "", "02:30", "", "Delivered", '"Yard", 2']


def test_builds_statement_spec_from_sql_file(make_run, tmp_path):
    sql_path = tmp_path / "rides.sql"
    sql_path.write_text(
        "SELECT delivery_uuid, driver_username, fleet, gastronomic_day, total FROM {deliveries}"
    )
    spec = cli.blueprint(
        f"{sql_path},split_by=driver_username,group_by=fleet,order_by=total+gastronomic_day"
    )
    deliveries = [
        make_delivery(str(n), "2016-02-20 10:00", total=total)
        for n, total in enumerate([None, 12.5, 3.0])
    ]
    [(path, document)] = read_output_files(
        produce_statements(make_run(deliveries=deliveries), spec)
    ).items()
    assert path == "rides/north-side/ada/ada_from_2016-02-16_to_2016-02-29.html"
    assert parse_table_cells(document) == [
        ["2016-02-20", total] for total in ("3.0", "12.5", "")
    ]


def test_sql_spec_binds_period_parameters_and_requires_no_day_or_id_column(make_run):
    sql = """SELECT fleet, 'All' AS fleet_city, driver_username, count(*) AS rides FROM {deliveries}
        WHERE gastronomic_day BETWEEN :period_start AND :period_stop GROUP BY ALL"""
    rides = [
        ("02-15", "ada"),
        ("02-16", None),
        ("02-20", "bo"),
        ("02-29", "cy"),
        ("02-29", "cy"),
    ]
    deliveries = [
        make_delivery(str(n), f"2016-{day} 10:00", driver_username=name)
        for n, (day, name) in enumerate(rides)
    ]
    spec = Blueprint.from_sql("rides", sql, split_by="fleet", order_by=["rides"])
    [document] = read_output_files(
        produce_statements(make_run(deliveries=deliveries), spec)
    ).values()
    assert parse_table_cells(document) == [["bo", "1"], ["", "1"], ["cy", "2"]]


def test_spec_supports_special_characters_in_column_names(make_run):
    sql = """SELECT fleet AS `Fleet no.`, 'All' AS `St. ``x```, count(*) AS `No. of orders`, round(sum(total) * 1.5)
        FROM {deliveries} GROUP BY ALL"""
    spec = Blueprint.from_sql(
        "rides",
        sql,
        split_by="Fleet no.",
        group_by="St. `x`",
        order_by=["No. of orders"],
    )
    run = make_run(deliveries=[make_delivery("a", "2016-02-20 10:00", total=2.0)])
    for returning in ("filed_lines", "documents"):
        result = produce_statements(
            run, spec, restaurant="north_side", returning=returning
        )
        assert result.rows.count() == 1
    [document] = read_output_files(result).values()
    assert (
        parse_table_cells(document) == [["1", "3.0"]]
        and "<th>No. of orders</th>" in document
    )


def test_rejects_future_periods_and_unknown_columns(make_run):
    with pytest.raises(ValueError, match="future"):
        produce_statements(
            make_run(), days=DayRange(date(2016, 3, 1), date(2016, 3, 15))
        )
    with pytest.raises(ValueError, match="lacks the columns region"):
        produce_statements(
            make_run(), replace(RESTAURANT_DELIVERIES, group_by="region")
        )
