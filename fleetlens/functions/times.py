"""Business calendar and timestamp arithmetic.

A *local time* is a wall-clock ``timestamp_ntz``; an *instant* is a ``timestamp``. All results are independent
of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.numbers import floor_to_multiple
from fleetlens.rules import DAY_START_HOUR

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def business_day(local_time: Column) -> Column:
    """Return the business day of a local time. Times before ``DAY_START_HOUR`` belong to the previous day."""
    return F.timestamp_add("HOUR", F.lit(-DAY_START_HOUR), local_time).cast("date")


def business_hour_start(day: Column, hour: Column) -> Column:
    """Return the local start time of a clock hour within a business day."""
    hours_since_midnight = F.when(hour < DAY_START_HOUR, hour + 24).otherwise(hour)
    return F.timestamp_add("HOUR", hours_since_midnight, day.cast("timestamp_ntz"))


def business_day_close(local_time: Column) -> Column:
    """Return the last minute of a local time's business day, used as the end time of open shifts."""
    midnight = business_day(local_time).cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", F.lit((24 + DAY_START_HOUR) * 60 - 1), midnight)


def clock_hour_start(local_time: Column) -> Column:
    """Truncate a local time to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(local_time), local_time.cast("date").cast("timestamp_ntz")
    )


def local_micros(local_time: Column) -> Column:
    """Return wall-clock microseconds since 1970, the equivalent of ``unix_micros`` for local times."""
    seconds = (local_time - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )
    return (seconds * SECOND).cast("bigint")


def local_seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference between two local times in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time between two instants in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / SECOND


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes between two local times after truncating both to the minute."""
    hours = (
        F.datediff(end.cast("date"), start.cast("date")).cast("bigint") * 24
        + F.hour(end)
        - F.hour(start)
    )
    return hours * 60 + F.minute(end) - F.minute(start)


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def utc_hour_start(instant: Column) -> Column:
    return F.timestamp_micros(floor_to_multiple(F.unix_micros(instant), HOUR))


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def iso_year(day: Column) -> Column:
    """Return the ISO week-numbering year of ``day``."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def last_complete_week(run_date: Column) -> Column:
    """Return the Monday of the last complete week before ``run_date``."""
    return F.date_sub(week_start(run_date), 7)


def half_month(day: Column) -> tuple[Column, Column]:
    """Return the first and last dates of the half-month containing ``day``: 1st to 15th, or 16th to month end."""
    month_start = F.trunc(day, "month")
    is_first_half = F.dayofmonth(day) <= 15
    return (
        F.when(is_first_half, month_start).otherwise(F.date_add(month_start, 15)),
        F.when(is_first_half, F.date_add(month_start, 14)).otherwise(F.last_day(day)),
    )


def last_half_month(run_date: Column) -> tuple[Column, Column]:
    """Return the first and last dates of the last complete half-month before ``run_date``."""
    current_start, _ = half_month(run_date)
    return half_month(F.date_sub(current_start, 1))


def format_time(local_time: Column) -> Column:
    """Format a local time as 24-hour ``HH:mm``. Returns an empty string for null."""
    return F.coalesce(
        F.substring_index(local_time.cast("string"), " ", -1).substr(1, 5), F.lit("")
    )


def format_day(day: Column) -> Column:
    """Format a date as ``yyyy-MM-dd 00:00:00``. Returns an empty string for null."""
    return F.coalesce(day.cast("timestamp_ntz").cast("string"), F.lit(""))


def shift_hours(start: Column, end: Column) -> Column:
    """Split a shift into hourly buckets, returning an array of ``(hour, minutes)`` structs.

    The published hourly tables use this rule. Dates are ignored, so a shift wraps at midnight, and the first
    bucket always counts through the end of its hour. See :func:`overlap_hours` for the exact overlap.
    """
    last_offset = F.pmod(F.hour(end) - F.hour(start), F.lit(24))

    def build_bucket(offset: Column) -> Column:
        minutes = (
            F.when(offset == 0, 60 - F.minute(start))
            .when(offset == last_offset, F.minute(end))
            .otherwise(60)
        )
        return F.struct(
            ((F.hour(start) + offset) % 24).alias("hour"), minutes.alias("minutes")
        )

    return F.transform(F.sequence(F.lit(0), last_offset), build_bucket)


def overlap_hours(start: Column, duration_minutes: Column) -> Column:
    """Split an interval of positive duration into an array of hourly ``(actual_datetime, minutes)`` buckets."""
    start_minute = F.minute(start)
    end_minute = start_minute + duration_minutes

    def build_bucket(offset: Column) -> Column:
        return F.struct(
            F.timestamp_add("MINUTE", offset, clock_hour_start(start)).alias(
                "actual_datetime"
            ),
            (F.least(end_minute, offset + 60) - F.greatest(start_minute, offset)).alias(
                "minutes"
            ),
        )

    return F.transform(F.sequence(F.lit(0), end_minute - 1, F.lit(60)), build_bucket)
