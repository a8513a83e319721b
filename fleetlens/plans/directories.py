"""Directories of fleets, drivers and restaurants.

The backend's lists contain only ids, and each record takes a separate request. This module resolves the
ids with joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.parsing import parse
from fleetlens.functions.text import clean_phone, full_name
from fleetlens.operators.joins import skew_safe_join
from fleetlens.operators.merge import get_last_per_key
from fleetlens.plans.people import link_drivers
from fleetlens.sources.pages import (
    FLEET_LIST_SCHEMA,
    FLEET_RECORD_SCHEMA,
    read_valid_documents,
)

UNKNOWN_FLEET = "Not found"


def parse_fleet_records(responses: DataFrame) -> DataFrame:
    """Parse all valid fleet records. ``fleet_uuid`` comes from the request, not the response body."""
    return read_valid_documents(responses, "fleet_record", FLEET_RECORD_SCHEMA).filter(
        F.col("fleet_uuid").isNotNull()
    )


def get_latest_fleet_records(responses: DataFrame) -> DataFrame:
    """Return the latest valid record for each fleet."""
    records = parse_fleet_records(responses).select(
        "fleet_uuid",
        F.col("document.name").alias("fleet_name"),
        "document.cc_phone",
        *(
            parse(F.col("document")[name], "timestamp").alias(name)
            for name in ("created_at", "modified_at", "deleted_at")
        ),
        "fetched_at",
        "response_id",
    )
    return get_last_per_key(
        records, ["fleet_uuid"], ["fetched_at", "response_id"]
    ).drop("fetched_at", "response_id")


def build_fleet_directory(responses: DataFrame) -> DataFrame:
    """Join each listed fleet to its latest record. Fleets without a record get nulls."""
    fleet_ids = read_valid_documents(responses, "fleet_list", FLEET_LIST_SCHEMA).select(
        F.explode("document.items").alias("fleet_uuid")
    )
    return (
        fleet_ids.dropna()
        .distinct()
        .join(get_latest_fleet_records(responses), "fleet_uuid", "left")
    )


def extract_fleet_members(
    responses: DataFrame, kinds: tuple[str, ...] = ("driver", "restaurant")
) -> DataFrame:
    """Return one row per fleet and member. A fleet's members may be spread over several of its records."""
    member_cols = [F.col("document")[f"{kind}s"].alias(kind) for kind in kinds]
    members = (
        parse_fleet_records(responses)
        .unpivot("fleet_uuid", member_cols, "member_kind", "ids")
        .select("fleet_uuid", "member_kind", F.explode("ids").alias("member_uuid"))
        .dropna()
        .distinct()
    )
    enriched = skew_safe_join(
        members, get_latest_fleet_records(responses), "fleet_uuid"
    )
    return enriched.select("fleet_uuid", "fleet_name", "member_kind", "member_uuid")


def build_driver_directory(
    drivers: DataFrame, users: DataFrame, fleets: DataFrame
) -> DataFrame:
    """Return all backend drivers, including deleted ones, with username, fleet and normalized phone number."""
    return link_drivers(drivers, users, fleets).select(
        "login.username",
        full_name(F.col("last_name"), ", ", F.col("first_name")).alias("name"),
        F.coalesce("fleet.backend_name", F.lit(UNKNOWN_FLEET)).alias("fleet_name"),
        clean_phone(F.col("phone_number")).alias("phone_number"),
        "driver_uuid",
        "user_uuid",
        "fleet_uuid",
        "created_at",
        "deleted_at",
    )


def build_restaurant_directory(
    responses: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Return each fleet's restaurants with flattened addresses. ``problem`` flags ids with no matching record."""
    members = extract_fleet_members(responses, kinds=("restaurant",))
    return members.join(
        restaurants, F.col("member_uuid") == F.col("uuid"), "left"
    ).select(
        "fleet_uuid",
        "fleet_name",
        F.col("name").alias("restaurant_name"),
        "address.country",
        "address.city",
        "address.zipcode",
        "address.street",
        F.col("address.number").alias("house_number"),
        "address.formatted_address",
        "address.raw_address",
        clean_phone(F.col("address.phone_number")).alias("phone_number"),
        "address.location.lat",
        "address.location.lng",
        "dont_process",
        F.col("member_uuid").alias("restaurant_uuid"),
        F.when(F.col("uuid").isNull(), "unknown_restaurant").alias("problem"),
    )
