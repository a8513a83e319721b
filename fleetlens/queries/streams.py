"""Queries that run the streaming jobs on all available input and return their output tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.queries import sql_terms as sql
from fleetlens.queries.tracks import VALID_GPS_POINTS
from fleetlens.queries.trial import create_sandbox_run
from fleetlens.streaming import deliveries, events, tracks


def tracking_point_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated GPS points from 1 to 31 January and return the resulting table."""
    start = datetime(2016, 1, 1, tzinfo=UTC)
    stop = datetime(2016, 1, 31, tzinfo=UTC)
    return tracks.load_tracking_points(
        create_sandbox_run(spark, data_dir), start, stop
    ).rows


TRACKING_POINT_LOAD_SQL = f"""
    SELECT * EXCLUDE (location) FROM {sql.DEDUPED_POINTS}
    WHERE datetime BETWEEN TIMESTAMPTZ '2016-01-01 00:00:00+00' AND TIMESTAMPTZ '2016-01-31 00:00:00+00'"""


def stream_hourly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly demand from the delivery report stream, using the latest state of each delivery."""
    return deliveries.stream_hourly_deliveries(create_sandbox_run(spark, data_dir)).rows


REPORTED_HOURLY_DELIVERIES_SQL = f"""
    SELECT fleet AS fleet_backend_name, date_trunc('hour', created_at_timestamp) AS actual_datetime, gastronomic_day,
           count(*) AS deliveries_created, count(*) FILTER ({sql.IS_DONE} AND NOT is_test) AS deliveries_done,
           count(*) FILTER ({sql.IS_CANCELLED_AS_DELIVERED} AND NOT is_test) AS deliveries_cancelled_as_done,
           count(*) FILTER ({sql.IS_DELIVERED} AND NOT is_test) AS total_deliveries_done
    FROM (SELECT *, {sql.IS_TEST_ORDER} AS is_test FROM {sql.REPORTED_DELIVERIES}) GROUP BY ALL"""


def stream_event_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the audit stream to the controller, driver and quarantine tables, and return their union."""
    return events.stream_event_split(create_sandbox_run(spark, data_dir)).rows


EVENT_SPLIT_SQL = f"""
    SELECT uuid, if(subject_uuid IS NULL OR event_time IS NULL, 'rejected', kind) AS target, event, user_uuid,
           subject_uuid, event_time
    FROM (
        SELECT *, 'controller_events' AS kind, delivery_uuid AS subject_uuid, event_timestamp AS event_time
        FROM {sql.DEDUPED_EVENTS} WHERE {sql.IS_CONTROLLER_EVENT}
        UNION ALL
        SELECT *, 'driver_events', route_uuid, created_at FROM {sql.DEDUPED_EVENTS} WHERE event = 'acceptRoute-clicked')"""


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed controller events per fleet, hour and event type."""
    return events.stream_event_counts(create_sandbox_run(spark, data_dir)).rows


EVENT_COUNTS_SQL = f"""
    SELECT time_bucket(INTERVAL 1 HOUR, event_timestamp) AS hour_start, fleet, event, count(*) AS event_count
    FROM {sql.DEDUPED_EVENTS} LEFT JOIN deliveries USING (delivery_uuid)
    WHERE {sql.IS_CONTROLLER_EVENT} AND event_timestamp IS NOT NULL GROUP BY ALL"""


def stream_assignment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join assign-delivery clicks to the assign-to-driver clicks that follow within five minutes."""
    return events.stream_assignment_matches(create_sandbox_run(spark, data_dir)).rows


ASSIGNMENT_MATCHES_SQL = f"""
    WITH clicks AS (FROM {sql.DEDUPED_EVENTS} WHERE event_timestamp IS NOT NULL AND delivery_uuid IS NOT NULL)
    SELECT r.uuid AS request_uuid, a.uuid AS answer_uuid, r.delivery_uuid, r.fleet_controller_uuid,
           r.event_timestamp AS requested_at, a.event_timestamp AS answered_at
    FROM clicks r LEFT JOIN clicks a
           ON a.delivery_uuid = r.delivery_uuid AND a.event = 'assignToDriver-clicked'
          AND {sql.seconds_between("r.event_timestamp", "a.event_timestamp")} BETWEEN 0 AND 300
    WHERE r.event = 'assignDelivery-clicked'"""


def stream_last_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's last known position from the GPS stream."""
    return tracks.stream_last_position(create_sandbox_run(spark, data_dir)).rows


LAST_POSITION_SQL = f"""
    SELECT driver, uuid AS point_uuid, datetime, lat, lng, battery, speed, route, shift
    FROM {VALID_GPS_POINTS} WHERE driver IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY driver ORDER BY datetime DESC, uuid DESC) = 1"""


def stream_tracking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the GPS stream per driver and device, splitting on signal gaps."""
    return tracks.stream_tracking_sessions(create_sandbox_run(spark, data_dir)).rows


TRACKING_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, {sql.seconds_between("lag(datetime) OVER phone", "datetime")} > 600 AS after_silence
        FROM {sql.DEDUPED_POINTS} WHERE driver IS NOT NULL AND datetime IS NOT NULL
        WINDOW phone AS (PARTITION BY driver, device ORDER BY datetime))
    SELECT driver, device, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS point_count,
           min({sql.finite_or_null("battery")}) AS min_battery
    FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY driver, device ORDER BY datetime) AS session
          FROM marked)
    GROUP BY driver, device, session"""
