"""Service quality metrics: fleet load, delivery durations and on-time rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.predicates import is_delivered, is_done, is_test_order
from fleetlens.functions.times import local_seconds_between, week_start
from fleetlens.operators.intervals import compute_peak_concurrency
from fleetlens.operators.joins import null_safe_join
from fleetlens.operators.statistics import compute_exact_quantiles

# Start and end timestamp columns for each delivery stage.
STAGES = {
    "dispatch": ("created_at_timestamp", "accepted_timestamp"),
    "approach": ("accepted_timestamp", "at_restaurant_timestamp"),
    "wait": ("at_restaurant_timestamp", "start_route_timestamp"),
    "ride": ("start_route_timestamp", "last_delivery_status_timestamp"),
    "total": ("created_at_timestamp", "last_delivery_status_timestamp"),
}


def compute_peak_open_deliveries(deliveries: DataFrame) -> DataFrame:
    """Compute peak concurrent open deliveries per fleet and business day, and when the peak began."""
    group_keys = ["fleet", "gastronomic_day"]
    start, end = (F.col(name) for name in STAGES["total"])
    intervals = deliveries.filter(F.col("fleet").isNotNull() & (end > start)).select(
        *group_keys, start.alias("start"), end.alias("end")
    )
    return compute_peak_concurrency(intervals, group_keys).withColumnsRenamed(
        {"intervals": "deliveries", "peak": "peak_open"}
    )


def compute_stage_durations(deliveries: DataFrame) -> DataFrame:
    """Compute the mean and exact p50 and p90 stage durations of done deliveries, per fleet and week.

    A null or negative duration is excluded from that stage only.
    """
    group_keys = ["fleet", "week_start", "stage"]
    durations = (
        deliveries.filter(is_done())
        .select(
            "fleet",
            week_start(F.col("gastronomic_day")).alias("week_start"),
            *(
                local_seconds_between(*map(F.col, bounds)).alias(stage)
                for stage, bounds in STAGES.items()
            ),
        )
        .unpivot(["fleet", "week_start"], list(STAGES), "stage", "seconds")
        .filter(F.col("seconds") >= 0)
    )
    means = durations.groupBy(group_keys).agg(
        F.count("*").alias("deliveries"), F.avg("seconds").alias("mean_seconds")
    )
    quantiles = compute_exact_quantiles(
        durations, group_keys, "seconds", {"p50_seconds": 0.5, "p90_seconds": 0.9}
    )
    return null_safe_join(means, quantiles, group_keys)


def compute_service_levels(deliveries: DataFrame, fleets: DataFrame) -> DataFrame:
    """Roll up delivery and on-time rates of non-test orders by day, fleet, country and overall."""
    daily_counts = (
        deliveries.filter(~is_test_order())
        .groupBy("fleet", "gastronomic_day")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(is_delivered()).alias("delivered"),
            F.count("sla_met").alias("sla_known"),
            F.count_if("sla_met").alias("on_time"),
        )
        .join(
            fleets.select(F.col("backend_name").alias("fleet"), "country_code"),
            "fleet",
            "left",
        )
    )
    group_keys = ["country_code", "fleet", "gastronomic_day"]
    count_columns = ["deliveries", "delivered", "sla_known"]
    level = F.lit(["day", "fleet", "country", "all"])[F.bit_count(F.grouping_id())]
    return (
        daily_counts.rollup(group_keys)
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in [*count_columns, "on_time"]),
        )
        .select(
            "level",
            *group_keys,
            *count_columns,
            F.try_divide("delivered", "deliveries").alias("delivered_share"),
            F.try_divide("on_time", "sla_known").alias("sla_share"),
        )
    )
