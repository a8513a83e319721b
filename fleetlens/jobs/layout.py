"""Warehouse table definitions.

Fact tables are partitioned by day, so a load rewrites only the affected days. The hourly rollups have 24 rows
per fleet and day regardless of volume, and are partitioned by month to avoid small files.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from fleetlens.functions.times import business_day, utc_date
from fleetlens.sinks.tables import TableSpec


def month_partitioned_spec(
    name: str, keys: tuple[str, ...], date_col: str
) -> TableSpec:
    """Return the spec for a table partitioned by the month of a date column."""
    return TableSpec(name, keys, "month", lambda: F.trunc(date_col, "month"))


def utc_date_partitioned_spec(
    name: str, keys: tuple[str, ...], timestamp_col: str, file_format: str = "parquet"
) -> TableSpec:
    """Return the spec for a table partitioned by the UTC date of a timestamp column."""
    return TableSpec(
        name, keys, "day", lambda: utc_date(F.col(timestamp_col)), file_format
    )


DELIVERIES = TableSpec("deliveries", ("delivery_uuid",), "gastronomic_day")
SHIFTS = TableSpec(
    "shifts",
    ("driver_username", "on_shift_timestamp"),
    "day",
    lambda: business_day(F.col("on_shift_timestamp")),
)
REPORTED_SHIFTS = replace(SHIFTS, name="reported_shifts")

DELIVERY_INDEX = replace(DELIVERIES, name="keys/deliveries")
SEEN_EVENTS = utc_date_partitioned_spec("keys/events", ("uuid",), "created_at")
FLEET_DAYS = TableSpec("keys/fleet_days")

DELIVERY_CHANGES = TableSpec(
    "changes/deliveries", partition_by="version", rebalanced=False
)
FLEET_VERSIONS = replace(DELIVERY_CHANGES, name="dimensions/fleets")
FLEET_EDITS = replace(DELIVERY_CHANGES, name="logs/fleets")

HOURLY_DELIVERIES = month_partitioned_spec(
    "hourly_deliveries",
    ("fleet_backend_name", "gastronomic_day", "hour"),
    "gastronomic_day",
)
ACTIVE_DRIVERS = month_partitioned_spec(
    "hourly_active_drivers",
    ("gastronomic_day", "hour", "fleet_uuid"),
    "gastronomic_day",
)
PLANNED_DRIVERS = month_partitioned_spec(
    "hourly_planned_drivers", ("gastronomic_date", "hour", "fleet"), "gastronomic_date"
)
RESTAURANT_WEEKLY = TableSpec(
    "restaurant_weekly",
    partition_by="year_week",
    derive=lambda: F.col("year") * 100 + F.col("week"),
)

DAILY_TOTALS = TableSpec("daily_totals", ("run_date", "day"), "run_date")

GPS_EXPORT = utc_date_partitioned_spec(
    "exports/tracking_points", ("uuid",), "created_at", "csv"
)
