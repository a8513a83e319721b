import re
import unicodedata
import uuid
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions import geo, numbers, parsing, predicates, text, times, variants
from fleetlens.functions.zones import local_to_utc
from fleetlens.periods import DayRange
from tests.samples import make_df, local, make_source_df, utc

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def apply(spark):
    """Provide a helper that evaluates a column function on a list of values of one type."""

    def evaluate(column_fn, data_type, values):
        df = make_df(spark, f"value {data_type}", [(value,) for value in values])
        return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()

    return evaluate


def test_business_day_starts_at_8am(apply):
    timestamps = [local("2016-01-02 07:59:59.999999"), local("2016-01-02 08:00"), None]
    assert apply(times.business_day, "timestamp_ntz", timestamps) == [
        date(2016, 1, 1),
        date(2016, 1, 2),
        None,
    ]


def test_business_hours_after_midnight_fall_on_next_calendar_date(apply):
    starts = apply(
        lambda hour: times.business_hour_start(F.lit(date(2016, 3, 12)), hour),
        "int",
        [8, 23, 2],
    )
    assert starts == [
        local("2016-03-12 08:00"),
        local("2016-03-12 23:00"),
        local("2016-03-13 02:00"),
    ]


def test_utc_date_and_hour_round_down_before_and_after_epoch(apply):
    timestamps = [utc("2016-01-01 00:30"), utc("1969-12-31 23:59:59.5")]
    assert apply(times.utc_date, "timestamp", timestamps) == [
        date(2016, 1, 1),
        date(1969, 12, 31),
    ]
    assert apply(times.utc_hour_start, "timestamp", timestamps) == [
        utc("2016-01-01"),
        utc("1969-12-31 23:00"),
    ]


@pytest.mark.parametrize(
    ("today", "first", "last"),
    [
        ("2016-01-01", "2015-12-16", "2015-12-31"),
        ("2016-01-15", "2015-12-16", "2015-12-31"),
        ("2016-01-20", "2016-01-01", "2016-01-15"),
        ("2016-03-03", "2016-02-16", "2016-02-29"),
    ],
)
def test_last_half_month(today, first, last):
    assert DayRange.last_half_month(date.fromisoformat(today)) == DayRange(
        *map(date.fromisoformat, (first, last))
    )


def test_period_columns_match_day_ranges(apply):
    days = list(DayRange(date(2015, 12, 1), date(2017, 1, 31)))
    half_months = apply(lambda day: F.array(*times.last_half_month(day)), "date", days)
    assert [DayRange(*bounds) for bounds in half_months] == list(
        map(DayRange.last_half_month, days)
    )
    assert apply(times.last_complete_week, "date", days) == [
        DayRange.last_week(day).first for day in days
    ]


def test_day_ranges():
    assert DayRange.before(date(2016, 3, 1), 3) == DayRange(
        date(2016, 2, 27), date(2016, 2, 29)
    )
    assert DayRange.month_of(date(2016, 2, 10)) == DayRange(
        date(2016, 2, 1), date(2016, 2, 29)
    )
    with pytest.raises(ValueError, match="reversed"):
        DayRange(date(2016, 1, 2), date(2016, 1, 1))


@pytest.mark.parametrize(
    ("start", "minutes", "on_clock_face", "true_overlap"),
    [
        ("10:15", 135, {10: 45, 11: 60, 12: 30}, [45, 60, 30]),
        ("22:30", 165, {22: 30, 23: 60, 0: 60, 1: 15}, [30, 60, 60, 15]),
        ("10:10", 30, {10: 50}, [30]),
        ("07:30", 90, {7: 30, 8: 60, 9: 0}, [30, 60]),
        ("10:00", 25 * 60, {10: 60, 11: 0}, [60] * 25),
    ],
)
def test_splits_shift_into_hourly_buckets(
    apply, start, minutes, on_clock_face, true_overlap
):
    shift_start = local(f"2016-03-12 {start}")
    intervals = [[shift_start, shift_start + timedelta(minutes=minutes)]]
    [buckets] = apply(
        lambda bounds: times.shift_hours(bounds[0], bounds[1]),
        "array<timestamp_ntz>",
        intervals,
    )
    assert {bucket["hour"]: bucket["minutes"] for bucket in buckets} == on_clock_face
    [buckets] = apply(
        lambda time: times.overlap_hours(time, F.lit(minutes)),
        "timestamp_ntz",
        [shift_start],
    )
    assert [bucket["minutes"] for bucket in buckets] == true_overlap
    assert buckets[-1]["actual_datetime"] == shift_start.replace(minute=0) + timedelta(
        hours=len(buckets) - 1
    )


def test_dst_transitions_use_earlier_offset_and_invalid_zones_return_null(spark):
    cases = {
        ("2016-03-27 02:30", "Europe/Berlin"): local("2016-03-27 01:30"),
        ("2016-10-30 02:30", "Europe/Berlin"): local("2016-10-30 00:30"),
        ("2016-01-01 12:00", "europe/berlin"): None,
        ("2016-01-01 12:00", "+01:00"): None,
        ("2016-01-01 12:00", None): None,
    }
    df = make_df(
        spark,
        "time timestamp_ntz, zone string",
        [(local(time), zone) for time, zone in cases],
    )
    assert [
        row[0] for row in df.select(local_to_utc(F.col("time"), "zone")).collect()
    ] == list(cases.values())


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            "bigint",
            {"-12": -12, "007": 7},
            ["", " 1", "1.0", "+1", "1\n", "9" * 19, "١"],
        ),
        ("double", {"-12": -12.0, "0.5": 0.5}, ["1,5", "1e3", "NaN", ".5", "9" * 400]),
        ("boolean", {"True": True, "False": False}, ["true", "1", "yes"]),
        (
            "timestamp_ntz",
            {"2016-01-02T08:30:00.5+01:00": local("2016-01-02 08:30:00.5")},
            [
                "2016",
                "2016-01-02T08:30:00",
                "2016-02-30T08:30:00+01:00",
                "2016-01-02T08:30:00.1234567+01:00",
            ],
        ),
        (
            "timestamp",
            {"2016-01-02T08:30:00+01:00": utc("2016-01-02 07:30")},
            ["2016-01-02T24:00:00+00:00", None],
        ),
    ],
)
def test_parses_valid_strings_and_returns_null_otherwise(
    apply, data_type, readable, unreadable
):
    parsed = apply(
        lambda value: parsing.parse(value, data_type),
        "string",
        [*readable, *unreadable],
    )
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


def test_out_of_range_epoch_millis_are_null(apply):
    timestamps = apply(parsing.from_epoch_millis, "double", [1500.9, -1, 5e12, NAN])
    assert timestamps == [utc("1970-01-01 00:00:01.5"), None, None, None]


def test_kilometre_rounding_and_formatting(apply):
    assert apply(
        numbers.whole_kilometres, "double", [500, 1500, 2500.0000000001, None]
    ) == [0, 2, 2, None]
    formatted = apply(
        numbers.format_km, "double", [150, 250, 349.99, 12000, -250, NAN, INF, None]
    )
    assert formatted == ["0.2 km", "0.3 km", "0.3 km", "12.0 km", "-0.3 km", "", "", ""]


def test_text_cleaning(apply):
    assert apply(text.strip, "string", ["\t a b\u00a0\n", "\u3000", "x", None]) == [
        "a b",
        "",
        "x",
        None,
    ]
    assert apply(text.clean_phone, "string", ["+99 (0)12-34.5,6"]) == ["+99(0)123456"]
    assert apply(text.escape_html, "string", ["<b>&amp;\"'", None]) == [
        "&lt;b&gt;&amp;amp;&quot;&#x27;",
        "",
    ]


def test_clean_fleet_name_removes_only_first_matching_prefix_variant(apply):
    labels = [
        "Zuvo Drivers North, Zuvo Drivers South",
        "zuvodrivers east, zuvo driver west",
        "Relief Drivers",
    ]
    expected = ["north, south", "east, zuvo driver west", "Relief Drivers"]
    assert apply(text.clean_fleet_name, "string", labels) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.binary(min_size=16, max_size=16), min_size=20, max_size=40))
def test_uuid_text_matches_standard_library(apply, ids):
    v4_uuids = apply(text.uuid_text, "binary", [*ids, b"short", None])
    assert v4_uuids == [
        *(str(uuid.UUID(bytes=raw, version=4)) for raw in ids),
        None,
        None,
    ]
    unmodified_uuids = apply(
        lambda raw: text.uuid_text(raw, force_v4=False), "binary", ids
    )
    assert unmodified_uuids == [str(uuid.UUID(bytes=raw)) for raw in ids]


def test_slug_matches_standard_library(apply):
    def slugify(name):
        unaccented = "".join(
            char
            for char in unicodedata.normalize("NFKD", name or "")
            if not unicodedata.combining(char)
        )
        return re.sub("[^a-z0-9]+", "-", unaccented.lower()).strip("-") or "unnamed"

    names = [
        "Café  Zoë!",
        "Łęgomierz",
        "Weißenlohe",
        "ﬁsh №１",
        "İnci",
        "../../up",
        "寿司",
        "",
        None,
    ]
    assert apply(text.slug, "string", names) == list(map(slugify, names))


def test_name_key_ignores_case_accents_and_word_order(apply):
    keys = apply(text.name_key, "string", ["Müller, ZOË", "zoe muller", "1 ?", None])
    assert keys == ["muller zoe", "muller zoe", None, None]


def test_json_extractors_return_null_on_type_mismatch(apply):
    def extract(extractor):
        values = ['"7"', "7", "7.5", "false", "null", '[7, "a"]', "[7, 8]", "[]"]
        return apply(lambda value: extractor(F.parse_json(value)), "string", values)

    assert extract(variants.json_text) == ["7", *[None] * 7]
    assert extract(variants.json_integer) == [None, 7, *[None] * 6]
    assert extract(variants.json_number) == [
        None,
        Decimal(7),
        Decimal("7.5"),
        *[None] * 5,
    ]
    assert extract(variants.json_boolean) == [None, None, None, False, *[None] * 4]
    assert extract(lambda value: variants.unwrap_to_one(value)[1]) == [
        *[None] * 5,
        "a",
        None,
        None,
    ]
    assert extract(variants.serialize_to_many) == [*[None] * 6, "[7, 8]", "[]"]


def test_parses_only_well_formed_json_objects(apply):
    bodies = ['{"a": "b"}', '{"a": "b"', '{"a": "b"} x', "[]", "null", "", None]
    parsed = apply(
        lambda body: variants.json_object(body, "struct<a string>"), "string", bodies
    )
    assert parsed == [{"a": "b"}, *[None] * 6]


def test_position_validation_and_great_circle_distance(apply):
    positions = [[52, 13], [0, 13], [0, 0], [91, 0], [NAN, 1], [None, 1]]
    is_valid = apply(
        lambda position: geo.is_valid_position(position[0], position[1]),
        "array<double>",
        positions,
    )
    assert is_valid == [True, True, False, False, False, None]
    trips = [[0, 179.5, 0, -179.5], [10, 20, -10, -160], [None, 0, 1, 1]]
    metres = apply(
        lambda trip: geo.great_circle_m(*(trip[i] for i in range(4))),
        "array<double>",
        trips,
    )
    assert metres == [pytest.approx(111_194.927), pytest.approx(20_015_086.8), None]


def test_delivered_and_test_order_predicates(spark):
    cases = [
        ({"last_delivery_status": "done", "driver_username": "Demo1"}, (True, True)),
        ({"last_delivery_status": "Done", "driver_username": "conTEST"}, (False, True)),
        (
            {
                "last_delivery_status": "cancelled",
                "cancellation_reason": "Order delivered",
            },
            (True, False),
        ),
        (
            {
                "last_delivery_status": "assigned",
                "cancellation_reason": "Order delivered",
            },
            (False, False),
        ),
        ({"driver_username": "xdemo"}, (False, False)),
        ({"source_id": "a-Test"}, (False, True)),
        ({"restaurant_name": "Automated Checks Kitchen"}, (False, True)),
    ]
    df = make_source_df(spark, "deliveries", [row for row, _ in cases])
    actual = df.select(predicates.is_delivered(), predicates.is_test_order()).collect()
    assert list(map(tuple, actual)) == [expected for _, expected in cases]
