"""Build delivery facts, their legacy views and their change history from report records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import rules
from fleetlens.functions.predicates import is_test_order
from fleetlens.functions.times import business_day
from fleetlens.operators.columns import union_by_name
from fleetlens.operators.ordered import build_scd2_history
from fleetlens.plans.fleets import exclude_fleets, with_fleet
from fleetlens.schemas import DELIVERY_COLUMNS
from fleetlens.sources.reports import (
    DELIVERY_REPORT,
    FETCH_ORDER,
    filter_accepted,
    read_reports,
)
from fleetlens.storage import materialize

# Columns that are not part of the legacy dashboard schema.
_NEWER_COLUMNS = (
    "air_distance_to_customer",
    "customer_lat",
    "customer_lng",
    "sla_met",
    "created_at_hour",
)

TRACKED_COLUMNS = (
    "last_delivery_status",
    "cancellation_reason",
    "driver_username",
    "total",
)


def delivery_records(responses: DataFrame, fleets: DataFrame) -> DataFrame:
    """Parse delivery reports with :func:`read_reports`, excluding trial fleets.

    The backend reports the calendar date as the business day, so that column is recomputed.
    """
    records = read_reports(exclude_fleets(responses, fleets), DELIVERY_REPORT)
    return records.withColumn(
        "gastronomic_day", business_day(F.col("created_at_timestamp"))
    )


def flag_test_orders(deliveries: DataFrame) -> DataFrame:
    """Mark test orders as cancelled with the test reason, so that they are never counted as delivered."""
    overrides = {
        "last_delivery_status": rules.STATUS_CANCELLED,
        "cancellation_reason": rules.REASON_TEST,
    }
    return deliveries.withColumns(
        {
            name: F.when(is_test_order(), value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def delivery_facts(deliveries: DataFrame, fleets: DataFrame) -> DataFrame:
    """Build warehouse delivery facts by flagging test orders and adding the creation hour and fleet attributes."""
    facts = (
        flag_test_orders(deliveries)
        .withColumn("created_at_hour", F.hour("created_at_timestamp"))
        .withColumnRenamed("fleet", "fleet_backend_name")
    )
    return with_fleet(facts, fleets, "backend_name")


def wide_view(facts: DataFrame) -> DataFrame:
    """Project warehouse facts to the 61 original report columns, plus ``created_at_hour``."""
    return facts.withColumnRenamed("fleet_backend_name", "fleet").selectExpr(
        *DELIVERY_COLUMNS, "created_at_hour"
    )


def legacy_view(facts: DataFrame) -> DataFrame:
    """Project warehouse facts to the 57 columns that legacy dashboards read."""
    return wide_view(facts).drop(*_NEWER_COLUMNS)


def build_change_history(
    stored: DataFrame, responses: DataFrame, fleets: DataFrame
) -> DataFrame:
    """Build the SCD2 history of each delivery's status, reason, driver and total, which upserts overwrite.

    The stored row has no fetch time and is the first snapshot; report records follow in fetch order.
    """
    columns = ["delivery_uuid", *TRACKED_COLUMNS]
    reported = materialize(
        filter_accepted(delivery_records(responses, fleets)).select(
            *columns, *FETCH_ORDER
        )
    )
    snapshots = union_by_name([reported, stored.select(columns)])
    return build_scd2_history(
        snapshots, "delivery_uuid", TRACKED_COLUMNS, FETCH_ORDER[0], FETCH_ORDER[1:]
    )
