"""Demand aggregations: deliveries per fleet and hour, and per restaurant and week."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import times
from fleetlens.functions.predicates import (
    is_by_real_driver,
    is_cancelled_as_done,
    is_delivered,
    is_done,
    is_test_order,
)
from fleetlens.functions.text import clean_phone
from fleetlens.operators.columns import union_by_name
from fleetlens.operators.merge import sum_measures
from fleetlens.periods import ALL_DAYS, DayRange
from fleetlens.plans.deliveries import flag_test_orders
from fleetlens.plans.fleets import expand_to_hour_grid, with_fleet
from fleetlens.rules import REASON_DELIVERED

HOURLY_KEY = ["fleet_backend_name", "gastronomic_day", "hour"]
STATUS_COUNT_COLUMNS = [
    "deliveries_created",
    "deliveries_done",
    "deliveries_cancelled_as_done",
    "total_deliveries_done",
]
_RESTAURANT_KEY = ["restaurant_city", "restaurant_name", "restaurant_uuid"]
# Delivery columns read by the hourly and weekly rollups, after test orders have been flagged.
ROLLUP_INPUT_COLUMNS = [
    "fleet",
    "gastronomic_day",
    "created_at_timestamp",
    "last_delivery_status",
    "cancellation_reason",
    "driver_username",
    *_RESTAURANT_KEY,
]

# HyperLogLog sketches with 2^15 registers have a standard error of about 0.6 percent.
_SKETCH_PRECISION_BITS = 15


def count_by_status(deliveries: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count created, done, cancelled-as-done and total delivered orders per fleet and ``group_cols``."""
    return deliveries.groupBy(
        F.col("fleet").alias("fleet_backend_name"), *group_cols
    ).agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in _status_conditions().items()
        )
    )


def _status_conditions() -> dict[str, Column]:
    return dict(
        zip(
            STATUS_COUNT_COLUMNS,
            [F.lit(True), is_done(), is_cancelled_as_done(), is_delivered()],
        )
    )


def compute_fleet_lifespans(deliveries: DataFrame) -> DataFrame:
    """Return the first and last business day of each fleet."""
    return (
        deliveries.filter(F.col("fleet").isNotNull())
        .groupBy(F.col("fleet").alias("fleet_backend_name"))
        .agg(
            F.min("gastronomic_day").alias("first_day"),
            F.max("gastronomic_day").alias("last_day"),
        )
    )


def hourly_deliveries(
    deliveries: DataFrame, fleets: DataFrame, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Build the zero-filled hourly demand table, with 24 rows for each of the ``days`` in a fleet's lifespan.

    Test orders count only as created.
    """
    return count_on_hour_grid(
        flag_test_orders(deliveries), compute_fleet_lifespans(deliveries), fleets, days
    )


def count_hourly_real_driver_deliveries(
    deliveries: DataFrame, fleets: DataFrame, days: DayRange
) -> DataFrame:
    """Build the hourly demand table, excluding deliveries by demo, test and staff drivers."""
    return count_on_hour_grid(
        deliveries.filter(is_by_real_driver()),
        compute_fleet_lifespans(deliveries),
        fleets,
        days,
    )


def count_on_hour_grid(
    deliveries: DataFrame, lifespans: DataFrame, fleets: DataFrame, days: DayRange
) -> DataFrame:
    """Count deliveries per hour, aggregating before the join to the fleets' hourly grid."""
    counts = count_by_status(
        deliveries.filter(days.holds(F.col("gastronomic_day"))),
        "gastronomic_day",
        F.hour("created_at_timestamp").alias("hour"),
    )
    grid = expand_to_hour_grid(
        lifespans, *days.clip(F.col("first_day"), F.col("last_day"))
    )
    zero_filled = (
        grid.join(counts, HOURLY_KEY, "left")
        .fillna(0, STATUS_COUNT_COLUMNS)
        .drop("first_day", "last_day")
    )
    return with_fleet(zero_filled, fleets, "backend_name").drop("fleet_city")


def count_daily_fleet_deliveries(deliveries: DataFrame) -> DataFrame:
    """Count deliveries per fleet and business day. Days without deliveries are omitted."""
    return deliveries.groupBy("fleet", "gastronomic_day").agg(
        F.count("*").alias("deliveries")
    )


def update_daily_fleet_counts(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply signed delivery changes to the output of :func:`count_daily_fleet_deliveries`."""
    key_cols = ["fleet", "gastronomic_day"]
    deltas = changes.select(*key_cols, F.col("sign").alias("deliveries"))
    return sum_measures([existing, deltas], key_cols, ["deliveries"]).filter(
        "deliveries > 0"
    )


def update_fleet_lifespans(
    daily_counts: DataFrame, changes: DataFrame, changed_days: Collection[date]
) -> DataFrame:
    """Recompute fleet lifespans from the updated output of :func:`count_daily_fleet_deliveries`.

    ``months`` lists the months in which a lifespan boundary may have moved. A boundary can only move
    between a changed day and the fleet's first or last unchanged day.
    """
    day = F.col("gastronomic_day")
    is_unchanged = ~day.isin(list(changed_days))
    known_days = union_by_name([daily_counts, changes.select("fleet", day)]).filter(
        F.col("fleet").isNotNull()
    )
    day_exprs = {
        "day": F.when(F.col("deliveries") > 0, day),
        "steady": F.when(is_unchanged, day),
        "known": day,
    }
    bounds = known_days.groupBy(F.col("fleet").alias("fleet_backend_name")).agg(
        *(F.min(expr).alias(f"first_{suffix}") for suffix, expr in day_exprs.items()),
        *(F.max(expr).alias(f"last_{suffix}") for suffix, expr in day_exprs.items()),
    )

    def month_range(start: Column, end: Column) -> Column:
        month_starts = F.sequence(
            F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH")
        )
        return F.when(start < end, month_starts).otherwise(F.array())

    earliest = F.col("first_known")
    latest = F.col("last_known")
    affected_months = F.array_union(
        month_range(earliest, F.coalesce("first_steady", latest)),
        month_range(F.col("last_steady"), latest),
    )
    return bounds.select(
        "fleet_backend_name", "first_day", "last_day", affected_months.alias("months")
    )


def update_hourly_demand(
    existing: DataFrame,
    changes: DataFrame,
    lifespans: DataFrame,
    fleets: DataFrame,
    months: Collection[date],
) -> DataFrame:
    """Apply signed delivery changes to the hourly demand table and return the given ``months`` in full."""
    month, sign = F.col("month"), F.col("sign")
    fleet_months = lifespans.dropna(subset="first_day").withColumn(
        "month", F.explode(F.lit(sorted(months)))
    )
    grid = expand_to_hour_grid(
        fleet_months,
        F.greatest("first_day", month),
        F.least("last_day", F.last_day(month)),
    )
    deltas = changes.select(
        F.col("fleet").alias("fleet_backend_name"),
        "gastronomic_day",
        F.hour("created_at_timestamp").alias("hour"),
        *(
            F.when(condition, sign).alias(name)
            for name, condition in _status_conditions().items()
        ),
    )
    dfs = [
        existing.drop("actual_datetime"),
        deltas,
        grid.select(*HOURLY_KEY, "actual_datetime"),
    ]
    hourly_counts = sum_measures(dfs, HOURLY_KEY, STATUS_COUNT_COLUMNS).filter(
        F.col("actual_datetime").isNotNull()
    )
    return with_fleet(
        hourly_counts, fleets, "backend_name", keep_unmatched=True
    ).select(existing.columns)


def compute_sparse_hourly_demand(deliveries: DataFrame) -> DataFrame:
    """Compute hourly demand keyed by the start of the hour, omitting hours without deliveries."""
    hour_start = times.clock_hour_start(F.col("created_at_timestamp")).alias(
        "actual_datetime"
    )
    return count_by_status(flag_test_orders(deliveries), hour_start, "gastronomic_day")


def restaurant_weekly(
    deliveries: DataFrame,
    fleets: DataFrame,
    iso_year: bool = False,
    exclude_tests: bool = False,
) -> DataFrame:
    """Count delivered orders per week, fleet and restaurant.

    The defaults preserve legacy behaviour: the reason ``Order delivered`` counts regardless of status, test
    orders are included, and the ISO week is paired with the calendar year, which splits the week spanning
    New Year. ``exclude_tests`` and ``iso_year`` correct the last two.
    """
    delivered = _filter_handed_over(deliveries)
    if exclude_tests:
        delivered = delivered.filter(~is_test_order())
    weekly = delivered.groupBy(_weekly_key(iso_year)).agg(
        F.count("*").alias("deliveries")
    )
    return with_fleet(weekly, fleets, "backend_name").drop("fleet_city")


def update_restaurant_weekly(
    existing: DataFrame, changes: DataFrame, fleets: DataFrame
) -> DataFrame:
    """Apply signed delivery changes to the affected weeks of the weekly restaurant table."""
    deltas = _filter_handed_over(changes).select(
        *_weekly_key(), F.col("sign").alias("deliveries")
    )
    weekly = sum_measures(
        [existing, deltas], deltas.columns[:-1], ["deliveries"]
    ).filter("deliveries > 0")
    return with_fleet(weekly, fleets, "backend_name", keep_unmatched=True).select(
        existing.columns
    )


def _filter_handed_over(deliveries: DataFrame) -> DataFrame:
    is_handed_over = is_done() | (F.col("cancellation_reason") == REASON_DELIVERED)
    return deliveries.filter(F.col("driver_username").isNotNull() & is_handed_over)


def _weekly_key(iso_year: bool = False) -> list[Column | str]:
    day = F.col("gastronomic_day")
    year = times.iso_year(day) if iso_year else F.year(day)
    fleet = F.col("fleet").alias("fleet_backend_name")
    return [
        year.alias("year"),
        F.weekofyear(day).alias("week"),
        fleet,
        *_RESTAURANT_KEY,
    ]


def compute_restaurant_weekly_trend(deliveries: DataFrame) -> DataFrame:
    """Count delivered orders per restaurant and ISO week, with week-over-week change and four-week rolling mean.

    Each series runs from the restaurant's first week to the latest week across all restaurants, so
    inactive restaurants are zero-filled.
    """
    weekly = (
        deliveries.filter(
            (F.col("restaurant_uuid") != "") & is_delivered() & ~is_test_order()
        )
        .groupBy(
            "restaurant_uuid",
            times.week_start(F.col("gastronomic_day")).alias("week_start"),
        )
        .agg(F.count("*").alias("deliveries"))
    )
    weeks = F.sequence("first_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    grid = (
        weekly.groupBy("restaurant_uuid")
        .agg(F.min("week_start").alias("first_week"))
        .withColumn("last_week", weekly.select(F.max("week_start")).scalar())
        .select("restaurant_uuid", F.explode(weeks).alias("week_start"))
    )
    restaurant_window = Window.partitionBy("restaurant_uuid").orderBy("week_start")
    return (
        grid.join(weekly, ["restaurant_uuid", "week_start"], "left")
        .fillna(0, "deliveries")
        .select(
            "restaurant_uuid",
            "week_start",
            times.iso_year(F.col("week_start")).alias("iso_year"),
            F.weekofyear("week_start").alias("iso_week"),
            "deliveries",
            (F.col("deliveries") - F.lag("deliveries").over(restaurant_window)).alias(
                "weekly_change"
            ),
            F.avg("deliveries")
            .over(restaurant_window.rowsBetween(-3, 0))
            .alias("mean_4_weeks"),
        )
    )


def compute_reporting_periods(deliveries: DataFrame) -> DataFrame:
    """Return the reporting week and half-month, with their delivery counts, for each run date.

    Every date on which a delivery was created is treated as a run date.
    """
    day = F.col("gastronomic_day")
    run_date = F.col("run_date")

    def count_by_period(start: Column, key_name: str, count_name: str) -> DataFrame:
        return deliveries.groupBy(start.alias(key_name)).agg(
            F.count("*").alias(count_name)
        )

    period_start, period_stop = times.last_half_month(run_date)
    run_dates = deliveries.select(
        F.col("created_at_timestamp").cast("date").alias("run_date")
    ).distinct()
    return (
        run_dates.withColumns(
            {"monday": times.last_complete_week(run_date), "period_start": period_start}
        )
        .join(
            count_by_period(times.week_start(day), "monday", "week_deliveries"),
            "monday",
            "left",
        )
        .join(
            count_by_period(
                times.half_month(day)[0], "period_start", "period_deliveries"
            ),
            "period_start",
            "left",
        )
        .fillna(0, ["week_deliveries", "period_deliveries"])
        .select(
            run_date,
            times.iso_year(F.col("monday")).alias("iso_year"),
            F.weekofyear("monday").alias("iso_week"),
            "period_start",
            period_stop.alias("period_stop"),
            "week_deliveries",
            "period_deliveries",
        )
    )


def estimate_distinct_customers(deliveries: DataFrame) -> DataFrame:
    """Estimate the count of distinct customer phone numbers per fleet and week, per fleet, and overall.

    HyperLogLog sketches are built once at the weekly grain and merged for the higher rollup levels.
    """
    weekly_sketches = (
        deliveries.withColumn("customer", clean_phone(F.col("customer_phone_number")))
        .filter(F.col("fleet").isNotNull() & (F.col("customer") != ""))
        .groupBy(
            "fleet", times.week_start(F.col("gastronomic_day")).alias("week_start")
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.hll_sketch_agg("customer", _SKETCH_PRECISION_BITS).alias("sketch"),
        )
    )
    return (
        weekly_sketches.rollup("fleet", "week_start")
        .agg(
            F.lit(["week", "fleet", "all"])[F.bit_count(F.grouping_id())].alias(
                "level"
            ),
            F.sum("deliveries").alias("deliveries"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
        .select("level", "fleet", "week_start", "deliveries", "customers")
    )
