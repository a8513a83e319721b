"""Explicit schemas for the source tables and CSV reports."""

from __future__ import annotations

# Columns of the two CSV reports, in header order.
DELIVERY_COLUMNS = {
    "fleet": "string",
    "timezone": "string",
    "order_uuid": "string",
    "delivery_uuid": "string",
    "delivery_short_id": "string",
    "source_name": "string",
    "source_id": "string",
    "route_id": "string",
    "ordering_in_route": "bigint",
    "source_transaction_id": "string",
    "restaurant_uuid": "string",
    "restaurant_name": "string",
    "restaurant_city": "string",
    "restaurant_zipcode": "string",
    "restaurant_source_id": "string",
    "driver_username": "string",
    "battery_status": "double",
    "customer_phone_number": "string",
    "customer_street": "string",
    "customer_number": "string",
    "customer_zipcode": "string",
    "customer_city": "string",
    "customer_country": "string",
    "customer_raw_address": "string",
    "distance_to_customer": "double",
    "distance_traveled_to_customer": "bigint",
    "distance_to_restaurant": "bigint",
    "distance_traveled_to_restaurant": "bigint",
    "total": "double",
    "payment_type": "string",
    "delivery_fee": "bigint",
    "last_delivery_status": "string",
    "last_delivery_status_timestamp": "timestamp_ntz",
    "transaction_timestamp": "timestamp_ntz",
    "created_at_timestamp": "timestamp_ntz",
    "assigned_timestamp": "string",
    "fc_reaction_timestamp": "string",
    "assignment_accuracy": "string",
    "accepted_timestamp": "timestamp_ntz",
    "driver_reaction_timestamp": "string",
    "at_restaurant_timestamp": "timestamp_ntz",
    "start_route_timestamp": "timestamp_ntz",
    "real_pickup_timestamp": "timestamp_ntz",
    "requested_pickup_timestamp": "timestamp_ntz",
    "confirmed_pickup_timestamp": "timestamp_ntz",
    "requested_delivery_timestamp": "string",
    "expected_delivery_timestamp": "string",
    "waiting_time": "string",
    "pick_up_eta": "timestamp_ntz",
    "delivery_at_eta": "timestamp_ntz",
    "cancellation_reason": "string",
    "assigned_by": "string",
    "cancelled_by": "string",
    "reassigned_by": "string",
    "unassigned_by": "string",
    "gastronomic_day": "date",
    "driver_uuid": "string",
    "air_distance_to_customer": "double",
    "customer_lat": "double",
    "customer_lng": "double",
    "sla_met": "boolean",
}

SHIFT_COLUMNS = {
    "driver_username": "string",
    "on_shift_timestamp": "timestamp_ntz",
    "off_shift_timestamp": "timestamp_ntz",
    "backend_closed_shift": "boolean",
    "app_version": "string",
    "hours_worked": "string",
    "on_break_timestamp": "string",
    "off_break_timestamp": "string",
    "no_of_breaks": "bigint",
    "break_time": "string",
}


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# ``roster_employees`` is intentionally omitted: each new employee group adds a column to its schema.
SOURCE_SCHEMAS = {
    "deliveries": _to_ddl(DELIVERY_COLUMNS),
    "shifts": _to_ddl({**SHIFT_COLUMNS, "fleet_uuid": "string"}),
    "fleets": """
        uuid string, backend_name string, display_name string, country_code string,
        country_name string, city string""",
    "backend_responses": """
        response_id bigint, endpoint string, fetched_at timestamp, fleet_uuid string,
        slice_start timestamp_ntz, request_cursor string, http_status int, body string""",
    "audit_events": """
        uuid string, event string, event_timestamp timestamp, created_at timestamp,
        modified_at timestamp, deleted_at timestamp, user_uuid string, username string,
        driver_uuid string, fleet_controller_uuid string, metadata map<string,string>""",
    "tracking_points": """
        uuid string, driver string, device string, shift string, route string, datetime timestamp,
        ts_milisecond double, created_at timestamp, modified_at string, deleted_at timestamp,
        lat double, lng double, location struct<lat:double,lng:double>, accuracy double,
        altitude double, battery double, bearing double, gsm_signal double, speed double,
        location_provider string, network_type string, num_satelites string""",
    "drivers": """
        uuid binary, fleet_uuid binary, user_ds_uuid binary, first_name string, last_name string,
        phone_number string, created_at timestamp, modified_at timestamp, deleted_at timestamp""",
    "app_users": "uuid string, username string, driver string, roles array<string>",
    "restaurants": """
        uuid string, name string, dont_process boolean,
        address struct<country:string, city:string, zipcode:string, street:string, number:string,
                       formatted_address:string, raw_address:string, phone_number:string,
                       location:struct<lat:double,lng:double>>,
        created_at timestamp, deleted_at timestamp""",
    "erp_records": "record_id bigint, model string, field_types string, body string",
    "roster_shifts": """
        salary_identifier string, start_date timestamp_ntz, end_date timestamp_ntz,
        employee_group string, salary_type string""",
}
