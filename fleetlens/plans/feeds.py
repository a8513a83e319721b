"""Data quality checks for landed reports and pages: completeness, validity and latency."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.parsing import parse
from fleetlens.functions.predicates import is_driver_event
from fleetlens.functions.times import seconds_between, utc_date
from fleetlens.functions.variants import json_boolean, json_text
from fleetlens.operators.columns import union_by_name
from fleetlens.operators.graphs import shortest_paths
from fleetlens.operators.joins import skew_safe_join
from fleetlens.operators.statistics import find_heavy_hitters
from fleetlens.plans.events import subject
from fleetlens.sources import reports
from fleetlens.sources.pages import (
    read_valid_documents,
    read_documents,
    read_event_items,
)
from fleetlens.sources.slices import SLICE_KEY, SliceSource
from fleetlens.storage import materialize


def report_verdicts(responses: DataFrame) -> DataFrame:
    """Return the validation result of each landed CSV report, with a record count for valid reports."""
    validated = union_by_name(
        [reports.validate_reports(responses, layout) for layout in reports.LAYOUTS]
    )
    record_count = F.when(F.col("verdict") == "ok", F.size("records") - 1).cast(
        "bigint"
    )
    return validated.select(
        "response_id", *SLICE_KEY, "verdict", record_count.alias("record_count")
    )


def find_report_problems(responses: DataFrame) -> DataFrame:
    """Return everything the loads would reject: failed slices, invalid reports and records without a key."""
    return union_by_name(
        [
            reports.refused(reports.read_reports(responses, layout)).select(
                F.lit(layout.endpoint).alias("endpoint"),
                "response_id",
                "position",
                "problem",
            )
            for layout in reports.LAYOUTS
        ]
    )


def compute_slice_coverage(
    expected_slices: DataFrame, source: SliceSource
) -> DataFrame:
    """Classify each expected slice as ``fetched``, ``failed`` or ``missing`` from the source's responses."""
    is_success = F.col("http_status").eqNullSafe(200)
    fetch_stats = (
        source(expected_slices)
        .groupBy(SLICE_KEY)
        .agg(
            F.count("*").alias("responses"),
            F.count_if(~is_success).alias("failures"),
            F.when(F.bool_or(is_success), "fetched").otherwise("failed").alias("state"),
            F.max(F.when(is_success, F.col("fetched_at"))).alias("last_fetched_at"),
        )
    )
    return expected_slices.join(fetch_stats, SLICE_KEY, "left").fillna(
        {"responses": 0, "failures": 0, "state": "missing"}
    )


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Return the state, record count, distinct field count and time range of each landed audit feed page."""
    pages = read_documents(
        responses, "event_page", "items array<map<string,variant>>, more variant"
    )
    items = F.col("items")
    field_names = F.flatten(
        F.array_distinct(F.transform(F.array_compact(items), F.map_keys))
    )
    timestamps = F.transform(
        items, lambda item: parse(item["timestamp"].try_cast("string"), "timestamp")
    )
    return (
        pages.withColumn(
            "items",
            F.when(F.col("state") == "ok", F.coalesce("document.items", F.array())),
        )
        .withColumn("times", timestamps)
        .select(
            "response_id",
            "state",
            F.array_size(items).cast("bigint").alias("record_count"),
            F.array_size(F.array_distinct(field_names))
            .cast("bigint")
            .alias("field_count"),
            F.array_min("times").alias("first_time"),
            F.array_max("times").alias("last_time"),
            json_boolean(F.col("document.more")).alias("has_more"),
        )
    )


def union_event_batches(stored_events: DataFrame, responses: DataFrame) -> DataFrame:
    """Union the stored events with all items from valid pages, keeping duplicates."""
    items = (
        read_event_items(responses)
        .filter(F.col("position").isNotNull())
        .drop("fetched_at", "problem", "content")
    )
    return (
        union_by_name([items.withColumnRenamed("position", "item_no"), stored_events])
        .withColumns(
            {"delivery_uuid": subject("delivery"), "route_uuid": subject("route")}
        )
        .drop("metadata")
    )


def resolve_cursor_chains(responses: DataFrame) -> DataFrame:
    """Number each valid page by following pagination cursors from the first page of its chain.

    Pages that are unreachable because of a gap get a null page number. ``is_dead_end`` flags pages that
    report more results but have no next page. Cursors are the nodes and pages the edges, so duplicate pages
    do not multiply the size of the graph.
    """
    has_more = json_boolean(F.col("document.more")).eqNullSafe(True)
    pages = materialize(
        read_valid_documents(
            responses, "event_page", "more variant, cursor variant"
        ).select(
            "response_id",
            F.col("request_cursor").alias("source"),
            F.when(has_more, json_text(F.col("document.cursor"))).alias("target"),
            has_more.alias("more"),
        )
    )
    is_first_page = F.col("source").isNull()
    start_nodes = pages.filter(is_first_page).select(
        F.col("target").alias("node"), F.col("response_id").alias("origin")
    )
    reachable_cursors = shortest_paths(pages, start_nodes.dropna())
    requested_cursors = pages.select(
        F.col("source").alias("target"), F.lit(True).alias("requested")
    ).distinct()
    return (
        skew_safe_join(pages, requested_cursors, "target", how="left")
        .join(reachable_cursors, F.col("source") == F.col("node"), "left")
        .select(
            "response_id",
            F.when(is_first_page, F.col("response_id"))
            .otherwise(F.col("origin"))
            .alias("first_response_id"),
            F.when(is_first_page, 1)
            .otherwise(F.col("distance") + 2)
            .cast("int")
            .alias("page_no"),
            (F.col("more") & F.col("requested").isNull()).alias("is_dead_end"),
        )
    )


def compute_resume_points(
    events: DataFrame, points: DataFrame, start: datetime
) -> DataFrame:
    """Return each feed's record count, high-water mark, number of records at that mark and resume timestamp."""
    feeds = {
        "controller_events": events.filter(~is_driver_event()).select(
            "uuid", "event_timestamp"
        ),
        "driver_events": events.filter(is_driver_event()).select("uuid", "created_at"),
        "tracking_points": points.select("uuid", "datetime"),
    }

    def summarize_feed(feed_name: str, records: DataFrame) -> DataFrame:
        is_latest = F.col("time") == records.select(F.max("time")).scalar()
        return (
            records.distinct()
            .withColumn("at_newest", is_latest)
            .agg(
                F.lit(feed_name).alias("feed"),
                F.count("*").alias("record_count"),
                F.max("time").alias("newest"),
                F.count_if("at_newest").alias("records_at_newest"),
                F.greatest(F.max("time"), F.lit(start)).alias("resume_from"),
            )
        )

    return union_by_name(
        [
            summarize_feed(name, records.toDF("uuid", "time"))
            for name, records in feeds.items()
        ]
    )


def estimate_upload_lag(
    points: DataFrame, events: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate upload lag percentiles per feed and arrival date.

    These indicate the lookback window a refresh needs. The relative rank error is at most ``1 / accuracy``.
    """

    def compute_lags(feed_name: str, df: DataFrame, event_time: Column) -> DataFrame:
        arrival_time = F.col("created_at")
        return df.filter(event_time.isNotNull()).select(
            F.lit(feed_name).alias("feed"),
            utc_date(arrival_time).alias("arrival_date"),
            seconds_between(event_time, arrival_time).alias("lag"),
        )

    percentiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    estimates = F.percentile_approx("lag", list(percentiles.values()), accuracy)
    return (
        compute_lags("tracking_points", points, F.col("datetime"))
        .unionByName(compute_lags("audit_events", events, F.col("event_timestamp")))
        .groupBy("feed", "arrival_date")
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def find_heavy_senders(points: DataFrame, min_fraction: float = 0.002) -> DataFrame:
    """Find the drivers and devices that sent at least ``min_fraction`` of the GPS feed's rows."""
    return find_heavy_hitters(points, ["driver", "device"], min_fraction).toDF(
        "sender_kind", "sender_id", "estimated_rows"
    )
