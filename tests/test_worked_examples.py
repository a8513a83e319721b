"""Test the built-in queries against hand-computed results on small inputs with nulls, ties and duplicates."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from fleetlens.queries import (
    deliveries,
    demand,
    directories,
    events,
    feeds,
    payroll,
    people,
    roster,
    supply,
    tracks,
)
from tests.comparing import collect_tuples
from tests.samples import (
    FLEETS,
    SCHEMAS,
    make_arrow_table,
    make_delivery,
    make_event,
    event_page,
    local,
    make_partner,
    make_point,
    make_shift,
    utc,
)

RAW_ID = bytes(range(16))
TEXT_ID = "00010203-0405-4607-8809-0a0b0c0d0e0f"
NOON = utc("2016-02-01 12:00")
NORTH_GROUP_COLUMN = "employee_group_zuvo_drivers_north"
# Length of 0.001 degrees of latitude, in metres.
STEP_M = 111.19


@pytest.fixture
def given(spark, tmp_path):
    """Provide a function that writes source tables and returns a helper to query them and collect selected columns."""

    def run_query(query, columns="", where="true"):
        return collect_tuples(
            query(spark, str(tmp_path)).filter(where), *columns.split()
        )

    def write_tables(**tables):
        for name, rows in {"fleets": FLEETS, **tables}.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
            )
        return run_query

    return write_tables


def make_deliveries(*rows):
    """Build deliveries with sequential IDs from (creation time, field overrides) pairs."""
    return [
        make_delivery(f"d{n}", created_at, **fields)
        for n, (created_at, fields) in enumerate(rows, 1)
    ]


def test_backfill_counts_only_real_drivers_but_lifespans_cover_all_deliveries(given):
    excluded = [
        {"driver_username": name} for name in ("demo1", "contest", "zuvo.ops", None)
    ]
    excluded += [
        {"cancellation_reason": None},
        {"cancellation_reason": "Test Order"},
        {"fleet": None},
    ]
    run_query = given(
        deliveries=make_deliveries(
            *(("2016-02-27 10:00", fields) for fields in excluded),
            ("2016-02-29 03:00", {"driver_username": "Demo"}),
            (
                "2016-02-29 03:59",
                {
                    "last_delivery_status": "cancelled",
                    "cancellation_reason": "Order delivered",
                },
            ),
            ("2016-02-29 03:30", {"last_delivery_status": None}),
            ("2016-03-05 10:00", {}),
        )
    )
    hourly = run_query(demand.hourly_deliveries_backfill)
    assert len(hourly) == 3 * 24
    assert [row[1:8] for row in hourly if row[4]] == [
        (date(2016, 2, 28), 3, local("2016-02-29 03:00"), 3, 1, 1, 2)
    ]
    assert run_query(demand.fleet_lifespans) == [
        ("north_side", date(2016, 2, 27), date(2016, 3, 5))
    ]


def test_iso_weeks_and_half_months_across_year_boundary(given):
    run_query = given(
        deliveries=make_deliveries(
            ("2015-12-31 10:00", {"restaurant_uuid": "a"}),
            ("2016-01-01 10:00", {"restaurant_uuid": "a"}),
            ("2016-01-08 10:00", {"restaurant_uuid": "a", "source_id": "TEST"}),
            ("2016-01-16 07:00", {"restaurant_uuid": "b"}),
            ("2016-01-16 07:00", {"restaurant_uuid": None}),
        )
    )
    weekly = run_query(
        demand.restaurant_weekly_iso, "year week restaurant_uuid deliveries"
    )
    assert weekly == [(2015, 53, "a", 2), (2016, 2, None, 1), (2016, 2, "b", 1)]
    assert run_query(demand.restaurant_weekly_trend) == [
        ("a", date(2015, 12, 28), 2015, 53, 2, None, 2),
        ("a", date(2016, 1, 4), 2016, 1, 0, -2, 1),
        ("a", date(2016, 1, 11), 2016, 2, 0, 0, 2 / 3),
        ("b", date(2016, 1, 11), 2016, 2, 1, None, 1),
    ]
    assert run_query(demand.reporting_periods) == [
        (date(2015, 12, 31), 2015, 52, date(2015, 12, 1), date(2015, 12, 15), 0, 0),
        (date(2016, 1, 1), 2015, 52, date(2015, 12, 16), date(2015, 12, 31), 0, 1),
        (date(2016, 1, 8), 2015, 53, date(2015, 12, 16), date(2015, 12, 31), 2, 1),
        (date(2016, 1, 16), 2016, 1, date(2016, 1, 1), date(2016, 1, 15), 1, 4),
    ]


def test_joins_supply_and_demand_by_hour_and_merges_adjacent_shifts(given):
    planned = {
        "start_date": local("2016-02-01 10:45"),
        "end_date": local("2016-02-01 11:00"),
        "salary_type": "1201",
    }
    run_query = given(
        deliveries=make_deliveries(
            ("2016-02-01 10:10", {}),
            ("2016-02-01 13:00", {}),
            ("2016-02-01 10:10", {"fleet": None}),
        ),
        shifts=[
            make_shift("ada", "2016-02-01 10:30", "2016-02-01 11:00"),
            make_shift("ada", "2016-02-01 11:00", "2016-02-01 11:15"),
            make_shift("ada", "2016-02-01 11:10", None),
            make_shift("ada", "2016-02-01 11:45", "2016-02-01 12:00"),
            make_shift("bo", "2016-02-01 11:00", "2016-02-01 10:00"),
        ],
        roster_shifts=[
            {**planned, "employee_group": group}
            for group in ["Zuvo Drivers North"] * 2 + [None]
        ],
    )
    assert run_query(supply.supply_demand_hourly) == [
        ("north_side", local("2016-02-01 10:00"), 1, 1, 0.5, 0.5, 2),
        ("north_side", local("2016-02-01 11:00"), 0, 0, 0.5, 0, 0),
        ("north_side", local("2016-02-01 13:00"), 1, 1, 0, 0, None),
    ]
    assert run_query(supply.driver_work_spans, "shift_count span_hours rest_hours") == [
        (1, 0.25, 0.5),
        (2, 0.75, None),
    ]


def test_tied_drivers_share_rank_and_payroll_covers_every_city(given):
    rides = (
        [("ada", "north_side", 1250.0)] * 2
        + [("ada", "south", None)]
        + [(None, "south", 1750.0)] * 2
    )
    overrides = [
        dict(zip(("driver_username", "fleet", "distance_to_customer"), ride))
        for ride in rides
    ]
    run_query = given(
        fleets=[{**fleet, "country_code": "DE"} for fleet in FLEETS],
        deliveries=make_deliveries(
            *(
                ("2016-01-31 23:00", fields)
                for fields in [*overrides, {"driver_username": "demo"}]
            )
        ),
        erp_records=[
            make_partner(n, login, company_id=[5, "DE"])
            for n, login in ((7, "ada"), (3, "ada"), (1, False))
        ],
    )
    ranking = run_query(
        payroll.driver_monthly_ranking,
        "driver_username fleet_city distance_km delivery_rank",
    )
    assert ranking == [
        (None, "Sudby", 4, 1),
        ("ada", "Norby", 2, 1),
        ("ada", "Sudby", None, 3),
    ]
    payroll_rows = run_query(
        payroll.driver_payroll_by_city,
        "driver_app_username fleet_city number_of_deliveries erp_id",
    )
    assert payroll_rows == [
        (None, "Sudby", 2, None),
        ("ada", "Norby", 2, 3),
        ("ada", "Sudby", 1, 3),
    ]


def test_feed_resume_points_batch_union_and_heavy_senders(given):
    tied = [
        make_event("a", "openDetails", "2016-02-01 12:00"),
        make_event("b", None, "2016-02-01 12:00"),
    ]
    run_query = given(
        audit_events=[
            *tied,
            tied[0],
            make_event("c", "openDetails", None),
            make_event("r", "acceptRoute", "2015-12-20", "r1"),
        ],
        backend_responses=[
            event_page(
                9,
                make_event("a", "openDetails", None, client="web"),
                make_event(None, None, None),
            )
        ],
        tracking_points=[make_point("p", None, device=None)] * 1999
        + [make_point("q", None, driver="bo")],
    )
    assert run_query(feeds.feed_resume_points) == [
        ("controller_events", 3, NOON, 2, NOON),
        ("driver_events", 1, utc("2015-12-20"), 1, utc("2016-01-01")),
        ("tracking_points", 2, None, 0, utc("2016-01-01")),
    ]
    assert run_query(
        feeds.event_batches_union, "response_id item_no uuid client route_uuid"
    ) == [
        *((None, None, uuid, None, None) for uuid in "aabc"),
        (None, None, "r", None, "r1"),
        (9, 1, "a", "web", None),
        (9, 2, None, None, None),
    ]
    assert run_query(feeds.approx_heavy_senders) == [("driver", "ada", 1999)]


def test_joins_controller_events_to_deliveries(given):
    audit_events = [
        make_event(
            "ask2",
            "assignDelivery",
            "2016-02-01 09:03:01",
            fleet_controller_uuid="second",
        ),
        make_event("ask1", "assignDelivery", "2016-02-01 09:03:01"),
        make_event("give", "assignToDriver", "2016-02-01 08:00"),
        make_event("nameless", None, None),
        make_event("stray", "assignDelivery", "2016-02-01 09:00", "unknown"),
        make_event("route", "acceptRoute", "2016-02-01 09:00"),
    ]
    overrides = {"timezone": "Europe/Berlin", "source_id": "a-Test"}
    run_query = given(
        audit_events=audit_events * 2,
        deliveries=make_deliveries(
            ("2016-02-01 10:00", overrides), ("2016-02-01 10:00", {})
        ),
    )
    assert run_query(
        events.fleet_control_events,
        "event_uuid cancellation_reason created_at_hour fleet_display_name",
    ) == [
        (uuid, "Test Order", 10, "North")
        for uuid in ("ask1", "ask2", "give", "nameless")
    ]
    pairs = [("d1", "ask1", "give"), ("d1", "ask2", "give")]
    columns = "delivery_uuid event_uuid assign_to_driver_uuid"
    unpaired = [("d1", "give", None), ("d1", "nameless", None)]
    assert run_query(events.assignment_pairs, columns) == [
        *pairs,
        *unpaired,
        ("d2", None, None),
    ]
    assert run_query(events.assignment_pairs_only, columns) == [
        *pairs,
        ("d2", None, None),
    ]
    assert run_query(events.controller_reaction) == [
        (None, date(2016, 2, 1), 1, 181, 181, 1)
    ]


def test_reconciles_driver_across_erp_backend_and_roster(given):
    stored_id = "00010203-0405-0607-0809-0a0b0c0d0e0f"
    names = {"first_name": "Ada ", "last_name": "Ash"}
    run_query = given(
        fleets=[{**FLEETS[0], "uuid": TEXT_ID}, {**FLEETS[1], "uuid": stored_id}],
        drivers=[
            {
                "uuid": RAW_ID,
                "fleet_uuid": RAW_ID,
                "user_ds_uuid": RAW_ID,
                "phone_number": "+99 (0)1-2.3,4",
                **names,
            },
            {"uuid": b"short", "last_name": "Birch", "deleted_at": NOON},
        ],
        app_users=[{"uuid": TEXT_ID, "username": "ada"}],
        erp_records=[
            make_partner(
                1,
                "ada",
                display_name="ASH, ADA",
                x_salary_id="7",
                x_backend_uuid="?",
                job_position="Van DRIVER",
            ),
            make_partner(2, False),
        ],
        roster_employees=[{"salary_identifier": "7", **names}] * 2
        + [{"first_name": "Cy"}],
    )
    presence = run_query(people.reconcile_three_way, "presence erp_id_in_erp")
    assert presence == [("erp", 2), *[("erp+backend+roster", 1)] * 2, ("roster", None)]
    assert run_query(
        people.sync_field_conflicts, "field_name value_in_backend conflict"
    ) == [
        ("fleetname", "north side", "missing_in_erp"),
        ("fullname", "Ash, Ada", "case_only"),
        ("uuid", TEXT_ID, "different"),
    ]
    assert run_query(people.active_driver_exports) == [
        ("backend", TEXT_ID, "Ash, Ada ", "ada", None),
        ("erp", "1", "ASH, ADA", "ada", "7"),
        ("roster", None, None, None, None),
        *[("roster", "7", "Ada Ash", None, "7")] * 2,
    ]
    assert run_query(people.staged_driver_extract) == [(stored_id, "Ada  Ash", "south")]
    assert run_query(
        directories.driver_directory,
        "username name fleet_name phone_number driver_uuid",
    ) == [
        (None, None, "Not found", None, None),
        ("ada", "Ash, Ada ", "north_side", "+99(0)1234", TEXT_ID),
    ]


def test_zero_wage_counts_as_group_membership(given):
    member = {
        "salary_identifier": "0",
        "first_name": " ",
        "last_name": "",
        "username": "ada",
        NORTH_GROUP_COLUMN: 0.0,
    }
    sparse_row = {
        "first_name": "Bo",
        "last_name": "Birch",
        "username": "Bo",
        NORTH_GROUP_COLUMN: float("nan"),
    }
    run_query = given(
        roster_employees=[
            member,
            member,
            sparse_row,
            {"username": "", NORTH_GROUP_COLUMN: 7.0},
        ]
    )
    assert (
        run_query(roster.roster_dense_rows, "username last_name filled_cells")
        == [("ada", None, 4)] * 2
    )
    assert run_query(
        roster.roster_groups_long, "group_label wage is_member", "username = 'ada'"
    ) == [
        *[("managers", None, False)] * 2,
        *[("zuvo drivers north", 0, True)] * 2,
    ]
    assert run_query(roster.roster_group_members) == [
        ("zuvo drivers north", 4, ["Bo", "ada"])
    ]


def test_delivery_restaurants_endpoints_stage_times_and_value_counts(given):
    def make_row(restaurant_uuid, name, accepted_time, **fields):
        restaurant = {"restaurant_uuid": restaurant_uuid, "restaurant_name": name}
        return "2016-02-02 10:00", {
            **restaurant,
            "accepted_timestamp": local(f"2016-02-02 {accepted_time}"),
            **fields,
        }

    run_query = given(
        deliveries=make_deliveries(
            make_row(
                "r",
                "Grill",
                "10:01",
                customer_lat=52.001,
                customer_lng=13.0,
                payment_type="",
            ),
            make_row("r", "grill", "10:03", customer_lat=0.0, customer_lng=0.0),
            make_row("r", "grill", "09:59"),
            make_row(None, "Grill", "10:30", last_delivery_status="Done"),
        ),
        restaurants=[
            {"uuid": "r", "address": {"location": {"lat": 52.0, "lng": 13.0}}}
        ],
    )
    names = run_query(
        deliveries.distinct_restaurants,
        "restaurant_uuid restaurant_name names_for_uuid uuids_for_name",
    )
    assert names == [
        (None, "Grill", None, 1),
        ("r", "Grill", 2, 1),
        ("r", "grill", 2, 1),
    ]
    endpoints = run_query(
        deliveries.delivery_endpoints, "delivery_uuid pickup_lat straight_m"
    )
    assert endpoints == [
        ("d1", 52, pytest.approx(STEP_M, abs=0.01)),
        ("d2", 52, None),
        ("d3", 52, None),
        ("d4", None, None),
    ]
    stage_times = run_query(deliveries.delivery_stage_times)
    assert stage_times == [
        ("north_side", date(2016, 2, 1), "dispatch", 2, 120, 120, pytest.approx(168))
    ]
    payment_counts = run_query(
        deliveries.value_counts,
        "cell_value frequency share",
        "column_name = 'payment_type'",
    )
    assert payment_counts == [(None, 3, 0.75), ("", 1, 0.25)]


def test_newest_deliveries_breaks_ties_by_id(given):
    rows = [make_delivery(f"{n:02}", "2016-02-01") for n in range(25)] + [
        make_delivery("last", "2016-02-02")
    ]
    latest_ids = given(deliveries=rows)(deliveries.newest_deliveries, "delivery_uuid")
    assert latest_ids == [*((f"{n:02}",) for n in range(19)), ("last",)]


def test_track_queries_for_single_driver(given):
    points = [
        make_point("b", NOON, lat=52.002, battery=0.5),
        make_point("a", NOON, speed=0.0),
        make_point("c", utc("2016-02-01 11:59"), lat=52.001),
        make_point(
            "nowhere",
            None,
            lat=0.0,
            lng=0.0,
            ts_milisecond=NOON.timestamp() * 1000 + 1000.9,
        ),
        make_point("nobody", NOON, driver=None),
    ]
    dropoff = {
        "driver_uuid": "ada",
        "restaurant_uuid": "r",
        "customer_lat": 53.0,
        "customer_lng": 13.0,
    }
    run_query = given(
        tracking_points=points * 2,
        restaurants=[
            {
                "uuid": "r",
                "name": "Grill",
                "address": {"location": {"lat": 52.0, "lng": 13.0}},
            }
        ],
        deliveries=make_deliveries(
            *((f"2016-02-0{day} 03:00", dropoff) for day in (1, 1, 2))
        ),
    )
    centre_lat = pytest.approx(52.001, abs=1e-9)
    assert run_query(
        tracks.track_summary, "driver point_count located_count last_time centre_lat"
    ) == [("ada", 4, 3, utc("2016-02-01 12:00:01"), centre_lat)]
    [(point_count, path)] = run_query(tracks.track_path, "point_count path")
    assert point_count == 3
    assert [(point["lat"], point["battery"]) for point in path] == [
        (52.001, None),
        (52, None),
        (52.002, 0.5),
    ]
    hourly = run_query(tracks.track_path_hourly, "hour_start part_no point_count")
    assert hourly == [(utc("2016-02-01 11:00"), 1, 1), (NOON, 1, 2)]
    markers = run_query(tracks.driver_day_map, "marker marker_id lat")
    assert markers == [
        ("centre", "ada", centre_lat),
        ("dropoff", "d1", 53),
        ("dropoff", "d2", 53),
        ("pickup", "r", 52),
    ]
    assert run_query(
        tracks.restaurant_geofence_counts, "point_count standing_count driver_count"
    ) == [(2, 1, 1)]
