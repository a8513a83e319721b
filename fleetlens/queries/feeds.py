"""Incremental loads and health checks for the audit and GPS feeds."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.jobs.feeds import (
    FEED_START,
    GPS_EXPORT_COLUMNS,
    export_tracking_points,
    load_events,
)
from fleetlens.plans import feeds
from fleetlens.queries import sql_terms as sql
from fleetlens.queries.trial import STORED_AT, create_sandbox_run
from fleetlens.sources.catalog import read_tables

_DEDUPLICATED_EVENTS_SQL = f"""(
    SELECT * FROM (
        SELECT *, TIMESTAMPTZ '2016-03-01 09:00:00+00' AS etl_timestamp FROM {sql.STORED_EVENTS}
        UNION ALL BY NAME
        SELECT *, {sql.RUN_TIME} AS etl_timestamp FROM {sql.EVENT_ITEMS} WHERE uuid IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY etl_timestamp, fetched_at, response_id, place) = 1)"""


def controller_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load controller events from the stored feed, then from the landed pages, and return the table."""
    run = create_sandbox_run(spark, data_dir)
    load_events(replace(run, at=STORED_AT), "controller", source="stored")
    return load_events(run, "controller", source="pages").rows


CONTROLLER_EVENT_LOAD_SQL = f"""
    SELECT * EXCLUDE (route_uuid, response_id, fetched_at, place, client) FROM {_DEDUPLICATED_EVENTS_SQL}
    WHERE {sql.IS_CONTROLLER_EVENT} AND event_timestamp > TIMESTAMPTZ '2016-01-01 00:00:00+00'"""


def driver_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load route acceptance events from the stored feed, then from the landed pages, and return the table."""
    run = create_sandbox_run(spark, data_dir)
    load_events(replace(run, at=STORED_AT), "driver", source="stored")
    return load_events(run, "driver", source="pages").rows


DRIVER_EVENT_LOAD_SQL = f"""
    SELECT * EXCLUDE (delivery_uuid, response_id, fetched_at, place, client) FROM {_DEDUPLICATED_EVENTS_SQL}
    WHERE event = 'acceptRoute-clicked' AND created_at > TIMESTAMPTZ '2016-01-01 00:00:00+00'"""


def tracking_point_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the GPS feed to CSV in two incremental runs, split at 1 February, and read the output back."""
    run = create_sandbox_run(spark, data_dir)
    export_tracking_points(run, until=datetime(2016, 2, 1, tzinfo=UTC))
    return export_tracking_points(run).rows


_POINT_STRING_COLUMNS = "uuid driver device shift route modified_at location_provider network_type num_satelites".split()

TRACKING_POINT_EXPORT_SQL = f"""
    SELECT * REPLACE ({", ".join(f"nullif({name}, '') AS {name}" for name in _POINT_STRING_COLUMNS)})
    FROM (SELECT {", ".join(GPS_EXPORT_COLUMNS)} FROM {sql.DEDUPED_POINTS})"""


def feed_page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the status, record count, field count and time range of each landed audit feed page."""
    return feeds.summarize_pages(*read_tables(spark, data_dir, "backend_responses"))


FEED_PAGE_SUMMARY_SQL = f"""
    WITH states AS (
        SELECT response_id, CASE
            WHEN http_status IS DISTINCT FROM 200 THEN 'failed' WHEN {sql.JSON_BODY} IS NULL THEN 'unreadable'
            WHEN list_contains(json_keys(body), 'error') THEN 'error' ELSE 'ok' END AS state
        FROM backend_responses WHERE endpoint = 'event_page'),
    shapes AS (
        SELECT response_id, len(json_extract(doc, '$.items[*]')) AS record_count,
               len(list_distinct(flatten(json_keys(doc, '$.items[*]')))) AS field_count,
               if(json_type(doc -> 'more') = 'BOOLEAN', (doc ->> 'more') = 'true', NULL) AS has_more
        FROM {sql.valid_responses("event_page")}),
    spans AS (
        SELECT response_id, min(event_timestamp) AS first_time, max(event_timestamp) AS last_time
        FROM {sql.EVENT_ITEMS} GROUP BY response_id)
    SELECT response_id, state, record_count, field_count, first_time, last_time, has_more
    FROM states LEFT JOIN shapes USING (response_id) LEFT JOIN spans USING (response_id)"""


def feed_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's high-water mark and the timestamp its next load resumes from."""
    return feeds.compute_resume_points(
        *read_tables(spark, data_dir, "audit_events", "tracking_points"), FEED_START
    )


FEED_RESUME_POINTS_SQL = f"""
    WITH records AS (
        SELECT if({sql.IS_CONTROLLER_EVENT}, 'controller_events', 'driver_events') AS feed, uuid,
               if({sql.IS_CONTROLLER_EVENT}, event_timestamp, created_at) AS moment
        FROM audit_events
        UNION SELECT 'tracking_points', uuid, datetime FROM tracking_points)
    SELECT feed, count(uuid) AS record_count, max(moment) AS newest,
           count(*) FILTER (moment = latest) AS records_at_newest,
           greatest(max(moment), TIMESTAMPTZ '2016-01-01 00:00:00+00') AS resume_from
    FROM (VALUES ('controller_events'), ('driver_events'), ('tracking_points')) feeds(feed)
    LEFT JOIN (SELECT *, max(moment) OVER (PARTITION BY feed) AS latest FROM records) USING (feed)
    GROUP BY feed"""


def event_batches_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all audit feed batches by column name."""
    return feeds.union_event_batches(
        *read_tables(spark, data_dir, "audit_events", "backend_responses")
    )


EVENT_BATCHES_UNION_SQL = f"""
    SELECT * EXCLUDE (fetched_at) RENAME (place AS item_no) FROM {sql.EVENT_ITEMS}
    UNION ALL BY NAME FROM {sql.STORED_EVENTS}"""


def feed_cursor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each landed page's position in its cursor chain to detect pages orphaned by a pagination gap."""
    return feeds.resolve_cursor_chains(
        *read_tables(spark, data_dir, "backend_responses")
    )


FEED_CURSOR_CHAINS_SQL = f"""
    WITH RECURSIVE feed_pages AS MATERIALIZED (
        SELECT response_id, request_cursor, coalesce((doc -> 'more')::VARCHAR = 'true', false) AS more,
               if(more, {sql.erp_text("cursor")}, NULL) AS next_cursor
        FROM {sql.valid_responses("event_page")}),
    walks AS (
        SELECT response_id, next_cursor, response_id AS origin, 1 AS page_no
        FROM feed_pages WHERE request_cursor IS NULL
        UNION
        SELECT p.response_id, p.next_cursor, origin, page_no + 1
        FROM walks w JOIN feed_pages p ON p.request_cursor = w.next_cursor
        WHERE page_no < (SELECT count(*) FROM feed_pages))
    SELECT response_id, origin AS first_response_id, page_no,
           more AND NOT EXISTS (FROM feed_pages n WHERE n.request_cursor = p.next_cursor) AS is_dead_end
    FROM feed_pages p LEFT JOIN walks USING (response_id)
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY page_no, origin) = 1"""


def approx_upload_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate upload lag percentiles for GPS points and audit events."""
    return feeds.estimate_upload_lag(
        *read_tables(spark, data_dir, "tracking_points", "audit_events")
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drivers and devices that send a disproportionate share of GPS points (heavy hitters)."""
    return feeds.find_heavy_senders(*read_tables(spark, data_dir, "tracking_points"))


HEAVY_SENDERS_SQL = """
    SELECT sender_kind, sender_id, count(*) AS estimated_rows
    FROM (UNPIVOT (SELECT driver, device FROM tracking_points) ON driver, device INTO NAME sender_kind VALUE sender_id)
    GROUP BY ALL HAVING count(*) >= (SELECT count(*) // 500 FROM tracking_points)"""
