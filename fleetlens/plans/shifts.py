"""Shift-level metrics: schedule adherence, productivity and merged work intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import null_if_not_finite
from fleetlens.functions.predicates import is_delivered
from fleetlens.functions.text import null_if_missing
from fleetlens.functions.times import HOUR, local_micros, local_seconds_between
from fleetlens.operators.asof import asof_join
from fleetlens.operators.intervals import join_latest_interval, merge_intervals
from fleetlens.operators.joins import skew_safe_join
from fleetlens.periods import ALL_DAYS, DayRange
from fleetlens.rules import PARTNER_MODEL
from fleetlens.sources.erp import read_records, text_field


def filter_closed_shifts(shifts: DataFrame) -> DataFrame:
    """Keep shifts that have ended and have a positive duration."""
    return shifts.filter(F.col("off_shift_timestamp") > F.col("on_shift_timestamp"))


def compute_shift_adherence(
    roster: DataFrame,
    erp_dump: DataFrame,
    shifts: DataFrame,
    days: DayRange = ALL_DAYS,
    tolerance_hours: int = 2,
    grace_seconds: int = 600,
) -> DataFrame:
    """Match each planned start within the calendar ``days`` to the nearest actual start and assign an ``outcome``.

    The ERP maps salary ids to logins. If several partners share a salary id, the oldest record is used.
    """
    logins = (
        read_records(erp_dump, PARTNER_MODEL)
        .select(
            "record_id",
            text_field("x_salary_id").alias("salary_identifier"),
            null_if_missing(text_field("x_driver_app_username")).alias("login"),
        )
        .dropna()
        .groupBy("salary_identifier")
        .agg(F.min_by("login", "record_id").alias("driver_username"))
    )
    planned_start = F.col("start_date")
    actual_start = F.col("match.on_shift_timestamp")
    planned_starts = (
        roster.select(
            null_if_missing(F.col("salary_identifier")).alias("salary_identifier"),
            planned_start,
        )
        .filter(F.col("salary_identifier").isNotNull() & planned_start.isNotNull())
        .filter(days.holds(planned_start.cast("date")))
        .distinct()
    )
    planned_shifts = skew_safe_join(
        planned_starts, logins, "salary_identifier", how="left"
    )
    matched = asof_join(
        planned_shifts,
        shifts.select("driver_username", "on_shift_timestamp"),
        "driver_username",
        local_micros(planned_start),
        local_micros(F.col("on_shift_timestamp")),
        tolerance_hours * HOUR,
        nearest=True,
    )
    delay = local_seconds_between(planned_start, actual_start)
    outcome = (
        F.when(F.col("driver_username").isNull(), "unlinked")
        .when(actual_start.isNull(), "no_show")
        .when(delay > grace_seconds, "late")
        .otherwise("on_time")
    )
    return matched.select(
        *planned_shifts.columns,
        actual_start.alias("worked_start"),
        delay.alias("delay_seconds"),
        outcome.alias("outcome"),
    )


def compute_shift_productivity(deliveries: DataFrame, shifts: DataFrame) -> DataFrame:
    """Compute the delivered order count and total distance for each closed shift.

    Each order is attributed to the driver's shift during which it was accepted. If shifts overlap, the one
    with the latest start is used.
    """
    shift_start = F.col("on_shift_timestamp")
    shift_end = F.col("off_shift_timestamp")
    closed_shifts = filter_closed_shifts(shifts).select(
        "driver_username",
        shift_start,
        shift_end,
        "fleet_uuid",
        local_micros(shift_start).alias("start"),
        local_micros(shift_end).alias("end"),
    )
    delivered_orders = deliveries.filter(
        is_delivered() & F.col("accepted_timestamp").isNotNull()
    ).select(
        "delivery_uuid",
        "driver_username",
        local_micros(F.col("accepted_timestamp")).alias("at"),
        null_if_not_finite(F.col("distance_to_customer")).alias("distance"),
    )
    totals = (
        join_latest_interval(delivered_orders, closed_shifts, "driver_username")
        .groupBy("driver_username", "start")
        .agg(F.count("*").alias("deliveries"), F.sum("distance").alias("distance_m"))
    )
    return (
        closed_shifts.join(totals, ["driver_username", "start"], "left")
        .drop("start", "end")
        .fillna(0, ["deliveries", "distance_m"])
        .withColumn("shift_hours", local_seconds_between(shift_start, shift_end) / 3600)
        .withColumn("deliveries_per_hour", F.col("deliveries") / F.col("shift_hours"))
    )


def merge_overlapping_shifts(shifts: DataFrame) -> DataFrame:
    """Merge each driver's shifts into continuous spans and compute the rest time between them.

    Merging ensures that overlapping time is paid only once.
    """
    intervals = filter_closed_shifts(shifts).select(
        "driver_username",
        F.col("on_shift_timestamp").alias("start"),
        F.col("off_shift_timestamp").alias("end"),
        F.lit(1).alias("shift_count"),
    )
    start, end = F.col("start"), F.col("end")
    # A driver's spans are disjoint, so the date range bounds the window partition size regardless of shift count.
    previous_end = F.lag(end).over(Window.partitionBy("driver_username").orderBy(start))
    return merge_intervals(intervals, ["driver_username"], shift_count=F.sum).select(
        "driver_username",
        start.alias("span_start"),
        end.alias("span_end"),
        "shift_count",
        (local_seconds_between(start, end) / 3600).alias("span_hours"),
        (local_seconds_between(previous_end, start) / 3600).alias("rest_hours"),
    )
