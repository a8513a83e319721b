"""Parse JSON responses from the dispatch system: audit feed pages, fleet listings and fleet records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.parsing import parse
from fleetlens.functions.variants import json_object
from fleetlens.operators.costly import repartition_if_small, with_column_no_pushdown

# Timestamps are declared as strings and parsed later, so a malformed timestamp nulls only that field.
EVENT_PAGE_SCHEMA = """
    items array<struct<
        uuid:string, event:string, timestamp:string, created_at:string, modified_at:string,
        deleted_at:string, user_uuid:string, username:string, driver_uuid:string,
        fleet_controller_uuid:string, client:string, metadata:map<string,string>>>"""
FLEET_LIST_SCHEMA = "items array<string>"
FLEET_RECORD_SCHEMA = """
    name string, cc_phone string, created_at string, modified_at string, deleted_at string,
    drivers array<string>, restaurants array<string>"""


def read_documents(responses_df: DataFrame, endpoint: str, schema: str) -> DataFrame:
    """Parse an endpoint's response bodies into a ``document`` struct and add a ``state`` column.

    ``state`` is ``failed`` if the HTTP status is not 200, ``unreadable`` if the body is not a JSON object, ``error``
    if the body has an ``error`` key, and ``ok`` otherwise. ``document`` is populated only for ``ok`` responses. Keys
    not in ``schema`` are ignored, and values that do not match their declared type become null.
    """
    is_success = F.col("http_status").eqNullSafe(200)
    document = F.col("document")
    parsed_df = with_column_no_pushdown(
        repartition_if_small(
            responses_df.filter(F.col("endpoint") == endpoint), "response_id"
        ),
        "document",
        F.when(
            is_success, json_object(F.col("body"), f"struct<error variant, {schema}>")
        ),
    )
    state = (
        F.when(~is_success, "failed")
        .when(document.isNull(), "unreadable")
        .when(document["error"].isNotNull(), "error")
        .otherwise("ok")
    )
    return parsed_df.withColumns(
        {"state": state, "document": F.when(document["error"].isNull(), document)}
    )


def read_valid_documents(
    responses_df: DataFrame, endpoint: str, schema: str
) -> DataFrame:
    """Return the endpoint's responses that have a valid ``document``."""
    return read_documents(responses_df, endpoint, schema).filter(F.col("state") == "ok")


def read_invalid_documents(responses_df: DataFrame, endpoint: str) -> DataFrame:
    """Return the endpoint's invalid responses, with the rejection reason in ``problem``."""
    return (
        read_documents(responses_df, endpoint, "more variant")
        .filter(F.col("state") != "ok")
        .select(
            "response_id",
            "endpoint",
            "fleet_uuid",
            F.col("state").alias("problem"),
            "body",
        )
    )


def read_event_items(responses_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode audit feed pages into one row per item, plus one row per invalid page, keeping ``passthrough_cols``.

    Each item has the stored feed's columns, ``client`` and the fetch order columns. For rejected rows, ``problem``
    is the invalid page's state or ``missing_uuid``, and ``content`` holds the payload. Otherwise both are null.
    """
    item = F.col("item")
    is_valid = F.col("state") == "ok"
    items_df = (
        read_documents(responses_df, "event_page", EVENT_PAGE_SCHEMA)
        .select(
            "response_id",
            "fetched_at",
            *passthrough_cols,
            "state",
            F.when(~is_valid, F.col("body")).alias("refused_body"),
            "document.items",
        )
        .select("*", F.posexplode_outer("items").alias("place", "item"))
        .filter(F.col("place").isNotNull() | ~is_valid)
    )
    is_missing_uuid = item["uuid"].isNull()
    return items_df.select(
        "response_id",
        "fetched_at",
        *passthrough_cols,
        (F.col("place") + 1).alias("position"),
        F.when(~is_valid, F.col("state"))
        .when(is_missing_uuid, "missing_uuid")
        .alias("problem"),
        F.when(~is_valid, F.col("refused_body"))
        .when(is_missing_uuid, F.to_json(item))
        .alias("content"),
        "item.uuid",
        "item.event",
        parse(item["timestamp"], "timestamp").alias("event_timestamp"),
        *(
            parse(item[name], "timestamp").alias(name)
            for name in ("created_at", "modified_at", "deleted_at")
        ),
        "item.user_uuid",
        "item.username",
        "item.driver_uuid",
        "item.fleet_controller_uuid",
        "item.client",
        "item.metadata",
    )
