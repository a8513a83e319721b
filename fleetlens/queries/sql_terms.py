"""Business terms in DuckDB's SQL, shared by the SQL forms of the queries."""

from __future__ import annotations

from collections.abc import Mapping

from fleetlens.schemas import DELIVERY_COLUMNS, SHIFT_COLUMNS

IS_DONE = "coalesce(last_delivery_status = 'done', false)"
IS_CANCELLED_AS_DELIVERED = "coalesce(last_delivery_status = 'cancelled' AND cancellation_reason = 'Order delivered', false)"
IS_DELIVERED = f"({IS_DONE} OR {IS_CANCELLED_AS_DELIVERED})"
IS_TEST_ORDER = """coalesce(
    restaurant_name = 'Automated Checks Kitchen' OR lower(driver_username) LIKE 'demo%'
    OR lower(driver_username) LIKE '%test%' OR lower(source_id) LIKE '%test%', false)"""
FLAGGED_STATUS = f"""
    if({IS_TEST_ORDER}, 'cancelled', last_delivery_status) AS last_delivery_status,
    if({IS_TEST_ORDER}, 'Test Order', cancellation_reason) AS cancellation_reason"""
IS_CONTROLLER_EVENT = "event IS DISTINCT FROM 'acceptRoute-clicked'"
RUN_TIME = "TIMESTAMPTZ '2016-03-14 09:00:00+00'"
HOURS = "(SELECT range::INT AS hour FROM range(24))"
DEDUPED_POINTS = "(SELECT DISTINCT ON (uuid) * FROM tracking_points)"


def strip_whitespace(text: str) -> str:
    return rf"regexp_replace({text}, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')"


def null_if_missing(text: str) -> str:
    return f"if(({text}) IN ('', '0', 'None', 'False'), NULL, {text})"


def finite_or_null(number: str) -> str:
    return f"if(isfinite({number}), {number}, NULL)"


def is_valid_location(lat: str, lng: str) -> str:
    return f"(abs({lat}) <= 90 AND abs({lng}) <= 180 AND NOT ({lat} = 0 AND {lng} = 0))"


def haversine_metres(lat: str, lng: str, other_lat: str, other_lng: str) -> str:
    return f"""(2 * 6371000 * asin(sqrt(pow(sin(radians({other_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians({other_lng} - {lng}) / 2), 2))))"""


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def utc_date(instant: str) -> str:
    return f"({instant} AT TIME ZONE 'UTC')::DATE"


def business_day(local_time: str) -> str:
    return f"({local_time} - INTERVAL 8 HOUR)::DATE"


def hour_start(day: str) -> str:
    return f"{day}::TIMESTAMP + to_hours(hour + if(hour < 8, 24, 0))"


def days(first: str, last: str) -> str:
    return f"(SELECT unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY))::DATE AS day)"


def strip_phone_separators(phone: str) -> str:
    return f"regexp_replace({phone}, '[ ,.-]', '', 'g')"


def uuid_v4(raw: str) -> str:
    return rf"""if(octet_length({raw}) = 16, regexp_replace(
        lower(hex({raw})), '(.{{8}})(.{{4}}).(...).(...)(.{{12}})',
        '\1-\2-4\3-' || '89ab'[(strpos('0123456789ABCDEF', hex({raw})[17]) - 1) % 4 + 1] || '\4-\5'), NULL)"""


def parse_or_null(text: str, data_type: str) -> str:
    """The value of readable text, else null."""
    time = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?[+-]\d\d:\d\d"
    form, value = {
        "string": ("(?s).*", text),
        "timestamp": (time, f"try_cast({text} AS TIMESTAMPTZ)"),
        "timestamp_ntz": (time, f"try_cast(left({text}, -6) AS TIMESTAMP)"),
        "date": (r"\d{4}-\d\d-\d\d", f"try_cast({text} AS DATE)"),
        "bigint": (r"-?\d+", f"try_cast({text} AS BIGINT)"),
        "double": (r"-?\d+(\.\d+)?", f"try_cast({text} AS DOUBLE)"),
        "boolean": ("True|False", f"({text}) = 'True'"),
    }[data_type]
    return f"if(regexp_full_match({text}, '{form}'), {value}, NULL)"


def validated_reports(endpoint: str, columns: Mapping[str, str]) -> str:
    """An endpoint's responses with their CSV ``records`` as lists of fields, and their ``verdict``."""
    return rf"""(
        SELECT *, CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN records[1] IS DISTINCT FROM {list(columns)} THEN 'bad_header'
            WHEN len(list_filter(records, lambda r: len(r) <> {len(columns)})) > 0 THEN 'bad_width'
            ELSE 'ok' END AS verdict
        FROM (
            SELECT *, list_transform(
                regexp_extract_all(body, '(?:[^"\r\n]|"[^"]*")+'),
                lambda line: list_transform(
                    regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1),
                    lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f))) AS records
            FROM backend_responses WHERE endpoint = '{endpoint}'))"""


def _typed_records(endpoint: str, columns: Mapping[str, str], cell: str) -> str:
    typed = ", ".join(
        f"{parse_or_null(f'cells[{place}]', data_type)} AS {name}"
        for place, (name, data_type) in enumerate(columns.items(), 1)
    )
    return f"""(
        SELECT response_id, fetched_at, fleet_uuid, place, {typed}
        FROM (
            SELECT response_id, fetched_at, fleet_uuid, generate_subscripts(records, 1) AS place,
                   list_transform(unnest(records), lambda f: {cell}) AS cells
            FROM {validated_reports(endpoint, columns)} WHERE verdict = 'ok')
        WHERE place > 1)"""


TYPED_DELIVERIES = _typed_records("delivery_report", DELIVERY_COLUMNS, "f")
TYPED_SHIFTS = _typed_records(
    "shift_report", SHIFT_COLUMNS, f"nullif({strip_whitespace('f')}, '')"
)
LATEST_FETCH_ORDER = "ORDER BY fetched_at DESC, response_id DESC, place DESC"

DELIVERY_RECORDS = f"""(
    SELECT * REPLACE ({business_day("created_at_timestamp")} AS gastronomic_day)
    FROM {TYPED_DELIVERIES} r
    WHERE delivery_uuid <> '' AND created_at_timestamp IS NOT NULL AND NOT EXISTS (
        FROM fleets WHERE uuid = r.fleet_uuid AND backend_name IN ('trial_kitchen', 'not_yet_live')))"""

REPORTED_DELIVERIES = f"""(
    SELECT {", ".join(DELIVERY_COLUMNS)} FROM {DELIVERY_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY delivery_uuid {LATEST_FETCH_ORDER}) = 1)"""

REPORTED_SHIFTS = f"""(
    SELECT {", ".join(SHIFT_COLUMNS)}, fleet_uuid
    FROM {TYPED_SHIFTS}
    WHERE driver_username IS NOT NULL AND on_shift_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY driver_username, on_shift_timestamp {LATEST_FETCH_ORDER}) = 1)"""

JSON_BODY = (
    "if(json_valid(body), if(json_type(body) = 'OBJECT', body, NULL), NULL)::JSON"
)


def valid_responses(endpoint: str) -> str:
    return f"""(
        SELECT * FROM (SELECT *, {JSON_BODY} AS doc FROM backend_responses)
        WHERE endpoint = '{endpoint}' AND http_status = 200 AND NOT list_contains(json_keys(doc), 'error'))"""


EVENT_ITEMS = f"""(
    SELECT response_id, fetched_at, place::INT AS place, item ->> 'uuid' AS uuid, item ->> 'event' AS event,
           {parse_or_null("item ->> 'timestamp'", "timestamp")} AS event_timestamp,
           {parse_or_null("item ->> 'created_at'", "timestamp")} AS created_at,
           {parse_or_null("item ->> 'modified_at'", "timestamp")} AS modified_at,
           {parse_or_null("item ->> 'deleted_at'", "timestamp")} AS deleted_at,
           item ->> 'user_uuid' AS user_uuid, item ->> 'username' AS username,
           item ->> 'driver_uuid' AS driver_uuid, item ->> 'fleet_controller_uuid' AS fleet_controller_uuid,
           item ->> 'client' AS client,
           item ->> '$.metadata.delivery' AS delivery_uuid, item ->> '$.metadata.route' AS route_uuid
    FROM (
        SELECT response_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM (SELECT *, json_extract(doc, '$.items[*]') AS items FROM {valid_responses("event_page")})))"""

STORED_EVENTS = """(
    SELECT * EXCLUDE (metadata), metadata['delivery'] AS delivery_uuid, metadata['route'] AS route_uuid
    FROM audit_events)"""
DEDUPED_EVENTS = f"(SELECT DISTINCT ON (uuid) * FROM {STORED_EVENTS})"

ERP_OBJECTS = f"(SELECT * FROM (SELECT *, {JSON_BODY} AS doc FROM erp_records) WHERE doc IS NOT NULL)"
PARTNERS = f"(SELECT * FROM {ERP_OBJECTS} WHERE model = 'res.partner')"
IS_ACTIVE = "(doc -> 'active')::VARCHAR = 'true'"
IS_ACTIVE_SUPPLIER = f"{IS_ACTIVE} AND (doc -> 'supplier')::VARCHAR = 'true'"


def erp_text(field: str) -> str:
    return f"if(json_type(doc -> '{field}') = 'VARCHAR', doc ->> '{field}', NULL)"


def erp_relation_part(field: str, part: int) -> str:
    """The id (part 0) or the label (part 1) of a relation, as text."""
    return f"""if(json_array_length(doc -> '{field}') = 2 AND json_type(doc -> '$.{field}[0]') LIKE '%BIGINT'
        AND json_type(doc -> '$.{field}[1]') = 'VARCHAR', doc ->> '$.{field}[{part}]', NULL)"""
