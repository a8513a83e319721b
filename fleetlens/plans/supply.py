"""Supply: worked and planned driver-hours per fleet and hour, and how they compare with demand.

Minutes are summed as integers before conversion to hours, so results do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import rules
from fleetlens.functions import times
from fleetlens.functions.predicates import is_delivered
from fleetlens.functions.text import strip_prefix
from fleetlens.operators.columns import union_by_name
from fleetlens.operators.joins import skew_safe_join
from fleetlens.periods import DayRange
from fleetlens.plans.fleets import expand_to_hour_grid, with_fleet

DRIVER_CLASSES = ("regular_drivers", "team_leaders", "on_call_drivers")


def compute_hourly_overlap_minutes(
    shifts: DataFrame, start: Column, end: Column, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode each shift into one row per overlapping clock hour, deriving the business day from the hour.

    Shifts with a null timestamp, a non-positive duration or an implausibly long duration are dropped.
    """
    duration_minutes = times.whole_minutes_between(start, end)
    hour_start = F.col("actual_datetime")
    return (
        shifts.filter(duration_minutes.between(1, rules.MAX_SHIFT_HOURS * 60))
        .select(
            *passthrough_cols, F.inline(times.overlap_hours(start, duration_minutes))
        )
        .withColumns(
            {
                "gastronomic_day": times.business_day(hour_start),
                "hour": F.hour(hour_start),
            }
        )
    )


def effective_shift_end() -> Column:
    """Return the end time of a worked shift, defaulting to the close of its business day for open shifts."""
    return F.coalesce(
        "off_shift_timestamp", times.business_day_close(F.col("on_shift_timestamp"))
    )


def hourly_active_drivers(
    shifts: DataFrame,
    fleets: DataFrame,
    days: DayRange,
    exact: bool = False,
    excluded_fleets: Sequence[str] = rules.TRIAL_FLEETS,
) -> DataFrame:
    """Compute worked driver-hours per fleet for every hour in ``days``. Breaks are not subtracted.

    By default, :func:`times.shift_hours` allocates a shift to the hours of the business day on which it starts.
    With ``exact``, the actual overlap with each hour is used instead.
    """
    start = F.col("on_shift_timestamp")
    if exact:
        shift_hours = compute_hourly_overlap_minutes(
            shifts, start, effective_shift_end(), "fleet_uuid"
        )
    else:
        day = times.business_day(start).alias("gastronomic_day")
        shift_hours = shifts.select(
            "fleet_uuid", day, F.inline(times.shift_hours(start, effective_shift_end()))
        )
    keys = ["gastronomic_day", "hour", "fleet_uuid"]
    worked_hours = (
        shift_hours.filter(days.holds(F.col("gastronomic_day")))
        .groupBy(keys)
        .agg((F.sum("minutes") / 60).alias("total_active_drivers"))
    )
    included_fleets = fleets.filter(
        ~F.col("backend_name").isin(*excluded_fleets)
    ).select(F.col("uuid").alias("fleet_uuid"))
    grid = expand_to_hour_grid(included_fleets, F.lit(days.first), F.lit(days.last))
    zero_filled = grid.join(worked_hours, keys, "left").fillna(
        0, "total_active_drivers"
    )
    return with_fleet(zero_filled, fleets, "uuid").drop("fleet_city")


def compute_worked_hours(shifts: DataFrame) -> DataFrame:
    """Compute exact worked minutes and distinct drivers per fleet and clock hour, omitting hours with no shifts."""
    keys = ["fleet_uuid", "actual_datetime", "gastronomic_day", "hour"]
    return (
        compute_hourly_overlap_minutes(
            shifts,
            F.col("on_shift_timestamp"),
            effective_shift_end(),
            "fleet_uuid",
            "driver_username",
        )
        .groupBy(keys)
        .agg(
            F.sum("minutes").alias("worked_minutes"),
            (F.sum("minutes") / 60).alias("total_active_drivers"),
            F.count_distinct("driver_username").alias("distinct_drivers"),
        )
    )


def classify_roster(roster: DataFrame) -> DataFrame:
    """Return planned shifts of hourly staff with their ``fleet`` (a display name) and ``driver_class``.

    Monthly salaried staff and placeholders are excluded. ``problem`` holds the rejection reason for invalid rows.
    """
    return _with_roster_classification(roster.filter(~_is_unplanned()))


def audit_planned_shifts(roster: DataFrame, comparison: DataFrame) -> DataFrame:
    """Add each planned shift's ``outcome`` and join employee details from the ERP/roster comparison on salary id.

    The outcome is ``accepted``, ``rejected`` or, for monthly staff and placeholders, ``skipped``. If several
    employees share a salary id, the minimum of each column is used.
    """
    outcome = (
        F.when(_is_unplanned(), "skipped")
        .when(F.col("problem").isNull(), "accepted")
        .otherwise("rejected")
    )
    employee_cols = ("erp_id_in_erp", "fullname_in_roster", "fleetname_in_roster")
    by_salary_id = comparison.groupBy(F.col("salary_id").alias("salary_identifier"))
    employees = by_salary_id.agg(*(F.min(name).alias(name) for name in employee_cols))
    audited_shifts = _with_roster_classification(roster).select(
        *roster.columns, outcome.alias("outcome")
    )
    return skew_safe_join(audited_shifts, employees, "salary_identifier", how="left")


def _is_unplanned() -> Column:
    is_monthly = F.col("salary_type") == rules.SALARY_MONTHLY
    return (
        F.col("employee_group").isin(*rules.UNPLANNED_GROUPS) | is_monthly
    ).eqNullSafe(True)


def _with_roster_classification(roster: DataFrame) -> DataFrame:
    employee_group = F.col("employee_group")
    salary_type = F.col("salary_type")
    leader_fleet = strip_prefix(employee_group, rules.LEADER_GROUP_PREFIX)
    fleet = F.coalesce(
        strip_prefix(employee_group, rules.DRIVER_GROUP_PREFIX), leader_fleet
    )
    driver_class = (
        F.when(salary_type == rules.SALARY_ON_CALL, "on_call_drivers")
        .when(
            (salary_type == rules.SALARY_REGULAR) & leader_fleet.isNotNull(),
            "team_leaders",
        )
        .when(salary_type == rules.SALARY_REGULAR, "regular_drivers")
    )
    rejection_reason = (
        F.when(fleet.isNull(), "unknown_group")
        .when(driver_class.isNull(), "unknown_salary_type")
        .when(F.col("start_date").isNull() | F.col("end_date").isNull(), "missing_time")
    )
    return roster.withColumns(
        {"fleet": fleet, "driver_class": driver_class, "problem": rejection_reason}
    )


def hourly_planned_drivers(
    roster: DataFrame, days: DayRange, exact: bool = False
) -> DataFrame:
    """Compute planned driver-hours by driver class for every fleet in the roster and every hour in ``days``.

    By default, a shift is split by :func:`times.shift_hours` and attributed to the calendar date of its start.
    With ``exact``, the actual overlap with each hour is used instead.
    """
    valid_shifts = classify_roster(roster).filter(F.col("problem").isNull())
    start = F.col("start_date")
    end = F.col("end_date")
    lookback = timedelta(hours=rules.MAX_SHIFT_HOURS)
    candidate_shifts = valid_shifts.filter(
        days.holds_local(start, rules.DAY_START_HOUR, lookback)
    )
    if exact:
        shift_hours = compute_hourly_overlap_minutes(
            candidate_shifts, start, end, "fleet", "driver_class"
        )
    else:
        day = start.cast("date").alias("gastronomic_day")
        shift_hours = candidate_shifts.select(
            "fleet", "driver_class", day, F.inline(times.shift_hours(start, end))
        )
    keys = ["gastronomic_day", "hour", "fleet"]
    minutes_by_class = shift_hours.groupBy(keys).agg(
        *(
            F.sum(F.when(F.col("driver_class") == name, F.col("minutes"))).alias(name)
            for name in DRIVER_CLASSES
        )
    )
    grid = expand_to_hour_grid(
        valid_shifts.select("fleet").distinct(), F.lit(days.first), F.lit(days.last)
    )
    regular, leaders, on_call = map(F.col, DRIVER_CLASSES)
    return (
        grid.join(minutes_by_class, keys, "left")
        .fillna(0, list(DRIVER_CLASSES))
        .select(
            F.col("gastronomic_day").alias("gastronomic_date"),
            "hour",
            "fleet",
            "actual_datetime",
            (regular / 60).alias("regular_drivers"),
            (leaders / 60).alias("team_leaders"),
            ((regular + leaders) / 60).alias("total_active_drivers"),
            (on_call / 60).alias("on_call_drivers"),
            ((regular + leaders + on_call) / 60).alias("total_drivers"),
        )
    )


def compare_supply_and_demand(
    deliveries: DataFrame, shifts: DataFrame, roster: DataFrame, fleets: DataFrame
) -> DataFrame:
    """Compare deliveries with worked and planned hours for each known fleet and clock hour present in any source.

    Each source is aggregated by hour on its own fleet key before the three are combined.
    """
    created_hour = times.clock_hour_start(F.col("created_at_timestamp")).alias(
        "actual_datetime"
    )
    demand = deliveries.groupBy(F.col("fleet").alias("backend_name"), created_hour).agg(
        F.count("*").alias("deliveries_created"),
        F.count_if(is_delivered()).alias("delivered"),
    )
    worked = (
        compute_hourly_overlap_minutes(
            shifts,
            F.col("on_shift_timestamp"),
            F.col("off_shift_timestamp"),
            "fleet_uuid",
        )
        .groupBy(F.col("fleet_uuid").alias("uuid"), "actual_datetime")
        .agg((F.sum("minutes") / 60).alias("worked_hours"))
    )
    regular_shifts = classify_roster(roster).filter(
        F.col("salary_type") == rules.SALARY_REGULAR
    )
    planned = (
        compute_hourly_overlap_minutes(
            regular_shifts, F.col("start_date"), F.col("end_date"), "fleet"
        )
        .groupBy(F.col("fleet").alias("display_name"), "actual_datetime")
        .agg((F.sum("minutes") / 60).alias("planned_hours"))
    )
    hourly_dfs = [
        demand.join(fleets, "backend_name"),
        worked.join(fleets, "uuid"),
        planned.join(fleets, "display_name"),
    ]
    measures = ("deliveries_created", "delivered", "worked_hours", "planned_hours")
    return (
        union_by_name(hourly_dfs)
        .groupBy(F.col("backend_name").alias("fleet_backend_name"), "actual_datetime")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures))
        .withColumn(
            "deliveries_per_driver_hour", F.try_divide("delivered", "worked_hours")
        )
    )
