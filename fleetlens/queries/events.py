"""Queries for fleet controller actions on deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans import events
from fleetlens.queries import sql_terms as sql
from fleetlens.sources.catalog import read_tables


def fleet_control_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich controller events with delivery attributes for the fleet-control dashboard."""
    return events.enrich_controller_events(
        *read_tables(spark, data_dir, "audit_events", "deliveries", "fleets")
    )


FLEET_CONTROL_EVENTS_SQL = f"""
    WITH facts AS (
        SELECT deliveries.* REPLACE ({sql.FLAGGED_STATUS}), fleet AS fleet_backend_name,
               hour(created_at_timestamp)::INT AS created_at_hour, display_name AS fleet_display_name,
               country_code AS fleet_country_code, country_name AS fleet_country_name
        FROM deliveries LEFT JOIN fleets ON backend_name = fleet)
    SELECT uuid AS event_uuid, delivery_uuid, order_uuid, username, event, event_timestamp,
           {", ".join(events.DASHBOARD_ATTRIBUTES)}
    FROM {sql.DEDUPED_EVENTS} JOIN facts USING (delivery_uuid) WHERE {sql.IS_CONTROLLER_EVENT}"""


def event_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event lifecycle of deliveries that have all six controller event types."""
    return events.build_event_lifecycle(
        *read_tables(spark, data_dir, "audit_events", "deliveries")
    )


EVENT_LIFECYCLE_SQL = f"""
    WITH e AS {sql.DEDUPED_EVENTS}
    SELECT delivery_uuid, fleet, last_delivery_status, created_at_timestamp,
           a.uuid AS assign_delivery_uuid, a.event_timestamp AS assign_delivery_at,
           d.uuid AS assign_to_driver_uuid, d.event_timestamp AS assign_to_driver_at,
           p.uuid AS confirm_pickup_uuid, p.event_timestamp AS confirm_pickup_at,
           c.uuid AS cancel_uuid, c.event_timestamp AS cancel_at,
           r.uuid AS reassign_uuid, r.event_timestamp AS reassign_at,
           u.uuid AS unassign_uuid, u.event_timestamp AS unassign_at
    FROM deliveries
    JOIN e a USING (delivery_uuid) JOIN e d USING (delivery_uuid) JOIN e p USING (delivery_uuid)
    JOIN e c USING (delivery_uuid) JOIN e r USING (delivery_uuid) JOIN e u USING (delivery_uuid)
    WHERE a.event = 'assignDelivery-clicked' AND d.event = 'assignToDriver-clicked'
      AND p.event = 'confirmPickupTime-clicked' AND c.event = 'cancelDelivery-clicked'
      AND r.event = 'reassignDelivery-clicked' AND u.event = 'unassignDelivery-clicked'"""


def assignment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join deliveries to controller events, pairing assign-delivery with assign-to-driver clicks."""
    return events.build_assignment_pairs(
        *read_tables(spark, data_dir, "audit_events", "deliveries")
    )


def _build_assignment_pairs_sql(event_filter: str) -> str:
    return f"""
    WITH clicks AS (FROM {sql.DEDUPED_EVENTS} WHERE {sql.IS_CONTROLLER_EVENT})
    SELECT d.delivery_uuid, fleet, driver_username, e.uuid AS event_uuid, e.event, e.event_timestamp,
           a.uuid AS assign_to_driver_uuid, a.event_timestamp AS assign_to_driver_at
    FROM deliveries d
    LEFT JOIN clicks e ON e.delivery_uuid = d.delivery_uuid AND {event_filter}
    LEFT JOIN clicks a ON a.delivery_uuid = d.delivery_uuid
          AND e.event = 'assignDelivery-clicked' AND a.event = 'assignToDriver-clicked'"""


ASSIGNMENT_PAIRS_SQL = _build_assignment_pairs_sql("true")


def assignment_pairs_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivery with its assignment click pairs, excluding other controller events."""
    tables = read_tables(spark, data_dir, "audit_events", "deliveries")
    return events.build_assignment_pairs(*tables, only_assignments=True)


ASSIGNMENT_PAIRS_ONLY_SQL = _build_assignment_pairs_sql(
    "e.event = 'assignDelivery-clicked'"
)


def controller_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the time from delivery creation to first assignment by fleet controller and business day."""
    return events.compute_controller_reaction_times(
        *read_tables(spark, data_dir, "audit_events", "deliveries")
    )


CONTROLLER_REACTION_SQL = f"""
    WITH reactions AS (
        FROM {sql.DEDUPED_EVENTS} WHERE event = 'assignDelivery-clicked' AND event_timestamp IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY delivery_uuid ORDER BY event_timestamp, uuid) = 1),
    delays AS (
        SELECT fleet_controller_uuid, gastronomic_day,
               {sql.seconds_between("timezone(timezone, created_at_timestamp)", "event_timestamp")} AS delay
        FROM reactions JOIN deliveries USING (delivery_uuid)
        WHERE timezone IN (SELECT name FROM pg_timezone_names()))
    SELECT fleet_controller_uuid, gastronomic_day, count(*) AS deliveries, avg(delay) AS mean_seconds,
           max(delay) AS max_seconds, count(*) FILTER (delay > 180) AS slow_reactions
    FROM delays GROUP BY ALL"""
