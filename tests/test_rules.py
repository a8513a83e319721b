"""Edge-case tests for the business rules, with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import (
    deliveries,
    events,
    feeds,
    reconciliation,
    restaurants,
    service,
    shifts,
    supply,
    tracks,
)
from fleetlens.plans.fleets import with_fleet
from fleetlens.rules import CONTROLLER_ACTIONS
from tests.comparing import collect_tuples
from tests.samples import (
    FLEETS,
    make_delivery,
    delivery_report,
    make_event,
    make_df,
    local,
    make_partner,
    make_point,
    make_response,
    make_shift,
    make_source_df,
    utc,
)

NOON = utc("2016-02-01 12:00")
METRES_PER_DEGREE = 111_194.927


@pytest.fixture
def tables(spark):
    return lambda **rows_by_table: [
        make_source_df(spark, name, rows) for name, rows in rows_by_table.items()
    ]


def test_with_fleet_nulls_unmatched_values_unless_keep_unmatched(spark):
    df = make_df(
        spark,
        "fleet_uuid string, fleet_city string",
        [("f-gone", "Old"), ("f-trial", "Old")],
    )
    fleets_df = make_source_df(spark, "fleets", FLEETS)
    assert collect_tuples(
        with_fleet(df, fleets_df, "uuid"), "fleet_uuid", "fleet_city"
    ) == [("f-gone", None), ("f-trial", None)]
    preserved_df = with_fleet(df, fleets_df, "uuid", keep_unmatched=True)
    assert collect_tuples(preserved_df, "fleet_uuid", "fleet_city") == [
        ("f-gone", "Old"),
        ("f-trial", None),
    ]


def test_worked_hours_exclude_invalid_durations_and_include_open_shifts(tables):
    cases = {
        "longest": ("2016-03-12 10:00:01", "2016-03-14 10:00:59"),
        "too_long": ("2016-03-12 10:00:59", "2016-03-14 10:01:00"),
        "within_a_minute": ("2016-03-12 10:00:01", "2016-03-12 10:00:59"),
        "backward": ("2016-03-12 10:00", "2016-03-12 09:00"),
        "open": ("2016-03-12 06:20", None),
    }
    worked_hours_df = supply.compute_worked_hours(
        *tables(
            shifts=[
                make_shift("ada", *interval, fleet_uuid=name)
                for name, interval in cases.items()
            ]
        )
    )
    assert collect_tuples(
        worked_hours_df.groupBy("fleet_uuid").sum("worked_minutes")
    ) == [("longest", 48 * 60), ("open", 99)]


def test_adherence_matches_nearest_start_and_prefers_earlier_on_tie(tables):
    planned_shifts = [
        {"salary_identifier": "7", "start_date": local(f"2016-02-0{day} 12:00")}
        for day in (1, 2, 3, 4, 4)
    ]
    planned_shifts += [
        {**planned_shifts[0], "salary_identifier": salary_id}
        for salary_id in ("8", "0")
    ]
    starts = ["01 12:10", "02 12:10:00.5", "03 10:00", "03 14:00", "04 14:00:01"]
    partners = [
        make_partner(record_id, login, x_salary_id="7")
        for record_id, login in enumerate(["None", "ada", "bo"])
    ]
    worked_shifts = [make_shift("ada", f"2016-02-{start}", None) for start in starts]
    adherence_df = shifts.compute_shift_adherence(
        *tables(
            roster_shifts=planned_shifts, erp_records=partners, shifts=worked_shifts
        )
    )
    assert [row[-2:] for row in collect_tuples(adherence_df)] == [
        (600, "on_time"),
        (600.5, "late"),
        (-7200, "on_time"),
        (None, "no_show"),
        (None, "unlinked"),
    ]


def test_order_is_attributed_to_nested_shift_only_within_its_interval(tables):
    orders = [
        make_delivery(
            time,
            "2016-02-01",
            accepted_timestamp=local(f"2016-02-01 {time}"),
            distance_to_customer=metres,
        )
        for time, metres in [
            ("10:00", 1.0),
            ("11:00", 2.0),
            ("11:05", float("nan")),
            ("14:00", 8.0),
        ]
    ]
    intervals = [("10:00", "14:00"), ("11:00", "11:05")]
    worked_shifts = [
        make_shift("ada", f"2016-02-01 {start}", f"2016-02-01 {end}")
        for start, end in intervals
    ]
    productivity_df = shifts.compute_shift_productivity(
        *tables(deliveries=orders, shifts=worked_shifts)
    )
    assert collect_tuples(
        productivity_df, "deliveries", "distance_m", "deliveries_per_hour"
    ) == [(1, 2, 12), (2, 1, 0.5)]


def test_invoice_totals_round_each_order_half_up(tables):
    totals = [2.675, 1.005, -0.015, float("inf"), None]
    orders = [
        make_delivery(str(n), "2016-02-01 12:00", total=total, restaurant_name=None)
        for n, total in enumerate(totals)
    ]
    earlier_order = make_delivery("9", "2016-02-01 11:00", total=0.0)
    invoices_df = restaurants.compute_invoice_totals(
        *tables(deliveries=[earlier_order, *orders])
    )
    assert collect_tuples(invoices_df) == [
        (None, date(2016, 2, 1), None, 6, 2, Decimal("3.67"))
    ]


def test_level_column_distinguishes_null_fleet_from_subtotal(tables):
    orders = [
        make_delivery("a", "2016-02-01 12:00", fleet=None, sla_met=True),
        make_delivery("b", "2016-02-01 12:00"),
    ]
    levels_df = service.compute_service_levels(
        *tables(deliveries=orders, fleets=FLEETS)
    ).filter(F.col("fleet").isNull())
    assert collect_tuples(
        levels_df, "level", "country_code", "deliveries", "sla_share"
    ) == [
        ("all", None, 2, 1),
        ("country", None, 1, 1),
        ("country", "UK", 1, None),
        ("day", None, 1, 1),
        ("fleet", None, 1, 1),
    ]


def test_reverting_to_earlier_values_creates_new_version(tables):
    original, updated = (
        make_delivery("d", "2016-02-01 12:00", total=total) for total in (1.0, 2.0)
    )
    responses = [
        delivery_report(1, original, updated, updated),
        delivery_report(2, updated),
        delivery_report(3, original),
    ]
    history_df = deliveries.build_change_history(
        *tables(deliveries=[original], backend_responses=responses, fleets=FLEETS)
    )
    changed_at = responses[0]["fetched_at"]
    reverted_at = responses[2]["fetched_at"]
    assert collect_tuples(
        history_df, "version_no", "total", "valid_from", "valid_to"
    ) == [
        (1, 1, None, changed_at),
        (2, 2, changed_at, reverted_at),
        (3, 1, reverted_at, None),
    ]


def test_lifecycle_fans_out_on_repeated_clicks_but_not_duplicate_events(tables):
    names = [name.removesuffix("-clicked") for name in CONTROLLER_ACTIONS.values()]
    clicks = [
        make_event(f"{n}", name, None, "whole")
        for n, name in enumerate([*names, names[0], names[0], names[5]])
    ]
    clicks += [
        make_event(f"other{n}", name, None, "partial")
        for n, name in enumerate(names[1:] * 3)
    ]
    orders = [make_delivery(name, "2016-02-01") for name in ("whole", "partial")]
    lifecycles_df = events.build_event_lifecycle(
        *tables(audit_events=clicks * 2, deliveries=orders)
    )
    assert collect_tuples(lifecycles_df, "delivery_uuid") == [("whole",)] * 6


def test_pages_after_cursor_gap_or_in_cycle_have_no_chain_position(tables):
    links = [
        (None, "a", True),
        ("a", "b", True),
        ("a", "b", True),
        ("b", "lost", True),
        ("late", "c", True),
    ]
    links += [("c", "a", False), ("x", "y", True), ("y", "x", True), (None, None, True)]
    responses = [
        make_response(
            response_id,
            "event_page",
            {"cursor": next_cursor, "more": has_more},
            request_cursor=request_cursor,
        )
        for response_id, (request_cursor, next_cursor, has_more) in enumerate(links, 1)
    ]
    assert collect_tuples(
        feeds.resolve_cursor_chains(*tables(backend_responses=responses))
    ) == [
        (1, 1, 1, False),
        (2, 1, 2, False),
        (3, 1, 2, False),
        (4, 1, 3, True),
        *((response_id, None, None, False) for response_id in (5, 6, 7, 8)),
        (9, 9, 1, True),
    ]


def test_identities_link_only_on_valid_keys_of_same_type(tables):
    clusters_df = reconciliation.cluster_identities(
        *tables(
            erp_records=[
                make_partner(9, "ada", x_salary_id="7"),
                make_partner(10, "0", x_salary_id="7"),
                make_partner(11, "7"),
            ],
            app_users=[
                {"uuid": "a", "username": "ada"},
                {"uuid": "b", "username": "0"},
            ],
            roster_employees=[
                {"salary_identifier": salary_id} for salary_id in ("7", "7", "None")
            ],
        )
    )
    assert collect_tuples(
        clusters_df.groupBy("cluster_id", "cluster_size", "login_count").count()
    ) == [
        ("erp:10", 4, 1, 4),
        ("erp:11", 1, 0, 1),
        ("user:b", 1, 1, 1),
    ]


def test_route_distance_skips_impossible_legs_but_keeps_their_points(tables):
    gps_fixes = [
        (-10, 52.0),
        (0, 52.001),
        (0, 52.002),
        (1, 52.003),
        (30, None),
        (7200, 52.004),
    ]
    points = [
        make_point(f"p{n}", NOON + timedelta(seconds=offset), lat=lat, route="r")
        for n, (offset, lat) in enumerate(gps_fixes)
    ]
    routes_df = tracks.compute_route_distances(
        *tables(tracking_points=points * 2, deliveries=[])
    )
    assert collect_tuples(routes_df) == [
        ("r", 5, 2, pytest.approx(0.002 * METRES_PER_DEGREE), 0, None)
    ]


def test_acceptance_uses_latest_point_within_ten_minutes_and_max_uuid_on_tie(tables):
    times = ("11:59", "12:10", "12:11")
    clicks = [
        make_event(time, "acceptRoute", f"2016-02-01 {time}", driver_uuid="ada")
        for time in times
    ]
    points = [
        make_point("a", NOON),
        make_point("b", NOON),
        make_point("c", NOON, lat=0.0, lng=0.0),
        make_point("d", NOON, driver=None),
    ]
    click_without_driver = make_event("nobody", "acceptRoute", "2016-02-01 12:00")
    positions_df = tracks.get_position_at_acceptance(
        *tables(audit_events=[*clicks, click_without_driver], tracking_points=points)
    )
    assert [
        point_uuid
        for _, point_uuid in collect_tuples(positions_df, "event_uuid", "point_uuid")
    ] == [None, "b", None, None]
