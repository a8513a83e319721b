"""Audit events: fleet controller actions on deliveries.

The feed contains exact duplicates, so each plan deduplicates with ``distinct`` on only the columns it
needs. Partial aggregation drops duplicates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import floor_to_multiple
from fleetlens.functions.predicates import is_driver_event
from fleetlens.functions.times import SECOND, local_micros
from fleetlens.functions.zones import local_to_utc
from fleetlens.operators.columns import union_by_name
from fleetlens.operators.joins import (
    skew_safe_join,
    find_unmatched_rows,
    left_join_skewed_right,
)
from fleetlens.plans.deliveries import delivery_facts
from fleetlens.rules import ASSIGN_DELIVERY, ASSIGN_TO_DRIVER, CONTROLLER_ACTIONS
from fleetlens.storage import materialize

# Delivery attributes shown with each event on the fleet-control dashboard.
DASHBOARD_ATTRIBUTES = (
    "fleet_backend_name",
    "source_name",
    "restaurant_name",
    "restaurant_city",
    "driver_username",
    "customer_zipcode",
    "customer_raw_address",
    "distance_to_customer",
    "last_delivery_status",
    "last_delivery_status_timestamp",
    "created_at_timestamp",
    "accepted_timestamp",
    "at_restaurant_timestamp",
    "start_route_timestamp",
    "requested_pickup_timestamp",
    "confirmed_pickup_timestamp",
    "pick_up_eta",
    "delivery_at_eta",
    "cancellation_reason",
    "gastronomic_day",
    "air_distance_to_customer",
    "customer_lat",
    "customer_lng",
    "created_at_hour",
    "fleet_display_name",
    "fleet_country_code",
    "fleet_country_name",
)


def subject(entity_type: str) -> Column:
    """Return the ``delivery`` or ``route`` id from the event metadata, or null if it is absent."""
    return F.col("metadata")[entity_type]


def get_controller_clicks(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return deduplicated controller events with event and delivery ids, name, timestamp and ``extra_cols``."""
    return (
        events.filter(~is_driver_event())
        .select(
            F.col("uuid").alias("event_uuid"),
            subject("delivery").alias("delivery_uuid"),
            "event",
            "event_timestamp",
            *extra_cols,
        )
        .distinct()
    )


def enrich_controller_events(
    events: DataFrame, deliveries: DataFrame, fleets: DataFrame
) -> DataFrame:
    """Add delivery attributes to controller events, dropping events with no matching delivery."""
    joined = get_controller_clicks(events, "username").join(
        delivery_facts(deliveries, fleets), "delivery_uuid"
    )
    return joined.select(
        "event_uuid",
        "delivery_uuid",
        "order_uuid",
        "username",
        "event",
        "event_timestamp",
        *DASHBOARD_ATTRIBUTES,
    )


def build_event_lifecycle(events: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return every combination of one event per action for deliveries with all six controller actions.

    Few deliveries qualify, so an aggregation identifies them first and only their events are joined. This
    avoids a row explosion for deliveries with many clicks but a missing action.
    """
    is_action = F.col("event").isin(*CONTROLLER_ACTIONS.values())
    actions = events.filter(is_action).withColumn("delivery_uuid", subject("delivery"))
    qualifying_deliveries = (
        actions.groupBy("delivery_uuid")
        .agg(
            *(
                F.bool_or(F.col("event") == name).alias(prefix)
                for prefix, name in CONTROLLER_ACTIONS.items()
            )
        )
        .filter(F.least(*CONTROLLER_ACTIONS))
    )
    qualifying_actions = skew_safe_join(
        actions, qualifying_deliveries, "delivery_uuid", how="left_semi"
    )
    clicks = materialize(get_controller_clicks(qualifying_actions))

    lifecycles = deliveries.select(
        "delivery_uuid", "fleet", "last_delivery_status", "created_at_timestamp"
    )
    partition_cols = []
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for prefix, name in CONTROLLER_ACTIONS.items():
        action_clicks = clicks.filter(F.col("event") == name).select(
            "delivery_uuid",
            F.col("event_uuid").alias(f"{prefix}_uuid"),
            F.col("event_timestamp").alias(f"{prefix}_at"),
        )
        # Each join fans out a delivery's rows, so first repartition by the event ids joined so far to limit skew.
        repartitioned = (
            lifecycles.repartition(num_partitions, *partition_cols)
            if partition_cols
            else lifecycles
        )
        lifecycles = repartitioned.join(action_clicks, "delivery_uuid")
        partition_cols.append(f"{prefix}_uuid")
    return lifecycles


def build_assignment_pairs(
    events: DataFrame, deliveries: DataFrame, only_assignments: bool = False
) -> DataFrame:
    """Left-join deliveries to their controller events.

    Each assign-delivery click is paired with every assign-to-driver click of the same delivery.
    ``only_assignments`` excludes all other event types.
    """
    clicks = materialize(
        get_controller_clicks(events).filter(F.col("delivery_uuid").isNotNull())
    )
    is_request = F.col("event").eqNullSafe(ASSIGN_DELIVERY)
    driver_assignments = clicks.filter(F.col("event") == ASSIGN_TO_DRIVER).select(
        "delivery_uuid",
        F.col("event_uuid").alias("assign_to_driver_uuid"),
        F.col("event_timestamp").alias("assign_to_driver_at"),
    )
    selected_clicks = clicks.filter(is_request) if only_assignments else clicks
    event_rows = union_by_name(
        [
            left_join_skewed_right(
                selected_clicks.filter(is_request), driver_assignments, "delivery_uuid"
            ),
            selected_clicks.filter(~is_request),
        ]
    )
    delivery_attrs = deliveries.select("delivery_uuid", "fleet", "driver_username")
    unmatched_deliveries = find_unmatched_rows(
        delivery_attrs, "delivery_uuid", selected_clicks, "delivery_uuid"
    )
    return union_by_name(
        [delivery_attrs.join(event_rows, "delivery_uuid"), unmatched_deliveries]
    )


def match_assignment_clicks(clicks: DataFrame, within_seconds: int) -> DataFrame:
    """Left-join assign-delivery clicks to the assign-to-driver clicks at most ``within_seconds`` later.

    ``clicks`` is the output of :func:`get_controller_clicks` with ``fleet_controller_uuid``. The range join
    compares only the same or adjacent time buckets, which avoids comparing all pairs for a delivery with
    many clicks.
    """
    window_micros = within_seconds * SECOND
    time_bucket = floor_to_multiple(F.unix_micros("event_timestamp"), window_micros)
    requests = clicks.filter(F.col("event") == ASSIGN_DELIVERY).select(
        F.col("event_uuid").alias("request_uuid"),
        "delivery_uuid",
        "fleet_controller_uuid",
        F.col("event_timestamp").alias("requested_at"),
        time_bucket.alias("cell"),
    )
    driver_assignments = clicks.filter(F.col("event") == ASSIGN_TO_DRIVER).select(
        F.col("event_uuid").alias("answer_uuid"),
        F.col("delivery_uuid").alias("answered_delivery"),
        F.col("event_timestamp").alias("answered_at"),
        F.explode(F.array(time_bucket, time_bucket - window_micros)).alias(
            "answered_cell"
        ),
    )
    join_conditions = [
        F.col("delivery_uuid") == F.col("answered_delivery"),
        F.col("cell") == F.col("answered_cell"),
        (F.unix_micros("answered_at") - F.unix_micros("requested_at")).between(
            0, window_micros
        ),
    ]
    return requests.join(driver_assignments, join_conditions, "left").select(
        "request_uuid",
        "answer_uuid",
        "delivery_uuid",
        "fleet_controller_uuid",
        "requested_at",
        "answered_at",
    )


def route_events(events: DataFrame) -> DataFrame:
    """Return deduplicated events with their ``target`` table, subject id, event time and arrival time.

    Driver events use the arrival time as their event time because phone clocks are unreliable.
    """
    is_from_driver = is_driver_event()
    subject_uuid = F.when(is_from_driver, subject("route")).otherwise(
        subject("delivery")
    )
    event_time = F.when(is_from_driver, F.col("created_at")).otherwise(
        F.col("event_timestamp")
    )
    target = (
        F.when(subject_uuid.isNull() | event_time.isNull(), "rejected")
        .when(is_from_driver, "driver_events")
        .otherwise("controller_events")
    )
    return events.select(
        "uuid",
        target.alias("target"),
        "event",
        "user_uuid",
        subject_uuid.alias("subject_uuid"),
        event_time.alias("event_time"),
        "created_at",
    ).distinct()


def compute_controller_reaction_times(
    events: DataFrame, deliveries: DataFrame, slow_threshold_seconds: int = 180
) -> DataFrame:
    """Aggregate the time from delivery creation to the first assign click per controller and business day.

    Click timestamps are absolute, but creation timestamps are local to each delivery's time zone.
    """
    first_clicks = (
        events.filter(
            (F.col("event") == ASSIGN_DELIVERY) & F.col("event_timestamp").isNotNull()
        )
        .groupBy(subject("delivery").alias("delivery_uuid"))
        .agg(
            F.min(F.struct("event_timestamp", "uuid", "fleet_controller_uuid")).alias(
                "click"
            )
        )
    )
    created_micros = local_micros(
        local_to_utc(F.col("created_at_timestamp"), "timezone")
    )
    delay_seconds = (F.unix_micros("click.event_timestamp") - F.col("created")) / SECOND
    return (
        deliveries.select(
            "delivery_uuid", "gastronomic_day", created_micros.alias("created")
        )
        .filter(F.col("created").isNotNull())
        .join(first_clicks, "delivery_uuid")
        .groupBy("click.fleet_controller_uuid", "gastronomic_day")
        .agg(
            F.count("*").alias("deliveries"),
            F.avg(delay_seconds).alias("mean_seconds"),
            F.max(delay_seconds).alias("max_seconds"),
            F.count_if(delay_seconds > slow_threshold_seconds).alias("slow_reactions"),
        )
    )
