"""Queries for worked and planned driver-hours and per-shift metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlens.jobs import rollups
from fleetlens.periods import DayRange
from fleetlens.plans import shifts, supply
from fleetlens.queries import sql_terms as sql
from fleetlens.queries.trial import create_sandbox_run
from fleetlens.sources.catalog import read_tables

_SEASON = DayRange(date(2015, 12, 14), date(2016, 3, 13))

_PLANNED_FLEET = (
    "regexp_extract(employee_group, '(?s)^Zuvo (?:Drivers|Team Leader) (.*)', 1)"
)
_IS_KNOWN_GROUP = "regexp_matches(employee_group, '^Zuvo (Drivers|Team Leader) ')"


def _minutes_by_hour_of_day_sql(spans_sql: str) -> str:
    """Return SQL that splits each ``began`` to ``ended`` interval into ``minutes`` per ``hour`` of the day."""
    return f"""(
        SELECT *, CASE hour WHEN hour(began) THEN 60 - minute(began) WHEN hour(ended) THEN minute(ended)
                            ELSE 60 END AS minutes
        FROM ({spans_sql}), {sql.HOURS}
        WHERE (hour - hour(began) + 24) % 24 <= (hour(ended) - hour(began) + 24) % 24)"""


def _overlap_sql(table: str, start: str, end: str) -> str:
    """Return SQL for the overlap in ``minutes`` between each row and each hourly bucket ``actual_datetime``."""
    return f"""(
        SELECT *, date_diff('minute', greatest(began, actual_datetime),
                            least(ended, actual_datetime + INTERVAL 1 HOUR)) AS minutes
        FROM (
            SELECT *, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS actual_datetime
            FROM (SELECT *, date_trunc('minute', {start}) AS began, date_trunc('minute', {end}) AS ended FROM {table})
            WHERE ended > began AND ended <= began + INTERVAL 48 HOUR))"""


def hourly_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worked driver-hours per fleet and hour from the landed shift reports, zero-filling missing hours."""
    date_range = DayRange(date(2016, 2, 29), date(2016, 3, 13))
    return rollups.build_active_drivers(
        create_sandbox_run(spark, data_dir), date_range
    ).rows


_REPORTED_SPANS = f"""
    SELECT fleet_uuid AS uuid, {sql.business_day("on_shift_timestamp")} AS day, on_shift_timestamp AS began,
           coalesce(off_shift_timestamp::TIME, TIME '07:59:00') AS ended
    FROM {sql.REPORTED_SHIFTS}"""

HOURLY_ACTIVE_DRIVERS_SQL = f"""
    SELECT day AS gastronomic_day, hour, uuid AS fleet_uuid, {sql.hour_start("day")} AS actual_datetime,
           coalesce(sum(minutes), 0) / 60 AS total_active_drivers, display_name AS fleet_display_name,
           backend_name AS fleet_backend_name, country_code AS fleet_country_code, country_name AS fleet_country_name
    FROM fleets CROSS JOIN {sql.days("2016-02-29", "2016-03-13")} CROSS JOIN {sql.HOURS}
    LEFT JOIN {_minutes_by_hour_of_day_sql(_REPORTED_SPANS)} USING (uuid, day, hour)
    WHERE backend_name NOT IN ('trial_kitchen', 'not_yet_live')
    GROUP BY ALL"""


def hourly_planned_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planned driver-hours per fleet, hour and driver category from the roster export."""
    return rollups.build_planned_drivers(
        create_sandbox_run(spark, data_dir), _SEASON
    ).rows


_PLANNED_SPANS = f"""
    SELECT {_PLANNED_FLEET} AS fleet, start_date::DATE AS day, start_date AS began, end_date AS ended,
           salary_type = 'Half Salary' AS on_call, employee_group LIKE 'Zuvo Team Leader %' AS leads
    FROM roster_shifts
    WHERE {_IS_KNOWN_GROUP} AND salary_type IN ('1201', 'Half Salary') AND began IS NOT NULL AND ended IS NOT NULL"""


def _planned_hours_sql(hourly_minutes_sql: str) -> str:
    return f"""
    SELECT day AS gastronomic_date, hour, fleet, {sql.hour_start("day")} AS actual_datetime,
           coalesce(sum(minutes) FILTER (NOT on_call AND NOT leads), 0) / 60 AS regular_drivers,
           coalesce(sum(minutes) FILTER (NOT on_call AND leads), 0) / 60 AS team_leaders,
           coalesce(sum(minutes) FILTER (NOT on_call), 0) / 60 AS total_active_drivers,
           coalesce(sum(minutes) FILTER (on_call), 0) / 60 AS on_call_drivers,
           coalesce(sum(minutes), 0) / 60 AS total_drivers
    FROM (SELECT DISTINCT fleet FROM ({_PLANNED_SPANS}))
    CROSS JOIN {sql.days("2015-12-14", "2016-03-13")} CROSS JOIN {sql.HOURS}
    LEFT JOIN {hourly_minutes_sql} USING (fleet, day, hour)
    GROUP BY ALL"""


HOURLY_PLANNED_DRIVERS_SQL = _planned_hours_sql(
    _minutes_by_hour_of_day_sql(_PLANNED_SPANS)
)


def hourly_planned_drivers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planned driver-hours from the exact overlap of each planned shift with each hourly bucket."""
    return rollups.build_planned_drivers(
        create_sandbox_run(spark, data_dir), _SEASON, exact=True
    ).rows


HOURLY_PLANNED_DRIVERS_EXACT_SQL = _planned_hours_sql(
    f"""(
    SELECT fleet, on_call, leads, minutes, {sql.business_day("actual_datetime")} AS day, hour(actual_datetime) AS hour
    FROM {_overlap_sql(f"(SELECT * RENAME (began AS a, ended AS b) FROM ({_PLANNED_SPANS}))", "a", "b")})"""
)


def hourly_active_drivers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worked driver-hours from the exact overlap of each stored shift with each hourly bucket."""
    return supply.compute_worked_hours(*read_tables(spark, data_dir, "shifts"))


_WORKED_END = f"""coalesce(
    off_shift_timestamp, {sql.business_day("on_shift_timestamp")} + INTERVAL '1 day 7 hours 59 minutes')"""

HOURLY_ACTIVE_DRIVERS_EXACT_SQL = f"""
    SELECT fleet_uuid, actual_datetime, {sql.business_day("actual_datetime")} AS gastronomic_day,
           hour(actual_datetime)::INT AS hour, sum(minutes)::BIGINT AS worked_minutes,
           sum(minutes) / 60 AS total_active_drivers, count(DISTINCT driver_username) AS distinct_drivers
    FROM {_overlap_sql("shifts", "on_shift_timestamp", _WORKED_END)} GROUP BY ALL"""


def supply_demand_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly demand with worked and planned driver-hours per fleet."""
    return supply.compare_supply_and_demand(
        *read_tables(spark, data_dir, "deliveries", "shifts", "roster_shifts", "fleets")
    )


SUPPLY_DEMAND_HOURLY_SQL = f"""
    SELECT backend_name AS fleet_backend_name, actual_datetime, count(handed_over) AS deliveries_created,
           count(*) FILTER (handed_over) AS delivered, coalesce(sum(worked), 0) / 60 AS worked_hours,
           coalesce(sum(planned), 0) / 60 AS planned_hours,
           delivered / nullif(worked_hours, 0) AS deliveries_per_driver_hour
    FROM (
        SELECT backend_name, date_trunc('hour', created_at_timestamp) AS actual_datetime,
               {sql.IS_DELIVERED} AS handed_over
        FROM deliveries JOIN fleets ON backend_name = fleet
        UNION ALL BY NAME
        SELECT backend_name, actual_datetime, minutes AS worked
        FROM {_overlap_sql("shifts", "on_shift_timestamp", "off_shift_timestamp")} JOIN fleets ON uuid = fleet_uuid
        UNION ALL BY NAME
        SELECT backend_name, actual_datetime, minutes AS planned
        FROM {_overlap_sql("roster_shifts", "start_date", "end_date")} JOIN fleets ON display_name = {_PLANNED_FLEET}
        WHERE {_IS_KNOWN_GROUP} AND salary_type = '1201')
    GROUP BY backend_name, actual_datetime"""


def shift_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each planned shift with the nearest actual shift start, up to the last day of stored shifts."""
    tables = read_tables(spark, data_dir, "roster_shifts", "erp_records", "shifts")
    return shifts.compute_shift_adherence(
        *tables, DayRange(date.min, date(2016, 2, 29))
    )


SHIFT_ADHERENCE_SQL = f"""
    WITH logins AS (
        SELECT {sql.erp_text("x_salary_id")} AS salary_identifier,
               arg_min({sql.null_if_missing(sql.erp_text("x_driver_app_username"))}, record_id) AS login
        FROM {sql.PARTNERS} GROUP BY ALL),
    plans AS (
        SELECT DISTINCT salary_identifier, start_date, login
        FROM roster_shifts LEFT JOIN logins USING (salary_identifier)
        WHERE {sql.null_if_missing("salary_identifier")} IS NOT NULL AND start_date < '2016-03-01')
    SELECT salary_identifier, start_date, login AS driver_username, on_shift_timestamp AS worked_start,
           {sql.seconds_between("start_date", "on_shift_timestamp")} AS delay_seconds,
           CASE WHEN login IS NULL THEN 'unlinked' WHEN worked_start IS NULL THEN 'no_show'
                WHEN delay_seconds > 600 THEN 'late' ELSE 'on_time' END AS outcome
    FROM plans LEFT JOIN shifts s
           ON s.driver_username = login AND abs({sql.seconds_between("start_date", "on_shift_timestamp")}) <= 7200
    QUALIFY row_number() OVER (
        PARTITION BY salary_identifier, start_date ORDER BY abs(delay_seconds), worked_start) = 1"""


def shift_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered orders and distance per shift, attributing orders by acceptance time."""
    return shifts.compute_shift_productivity(
        *read_tables(spark, data_dir, "deliveries", "shifts")
    )


SHIFT_PRODUCTIVITY_SQL = f"""
    WITH owned AS (
        SELECT delivery_uuid, driver_username, {sql.finite_or_null("distance_to_customer")} AS distance,
               max(on_shift_timestamp) AS on_shift_timestamp
        FROM deliveries JOIN shifts USING (driver_username)
        WHERE {sql.IS_DELIVERED} AND on_shift_timestamp <= accepted_timestamp AND accepted_timestamp < off_shift_timestamp
        GROUP BY ALL)
    SELECT driver_username, on_shift_timestamp, off_shift_timestamp, fleet_uuid,
           count(delivery_uuid) AS deliveries, coalesce(sum(distance), 0) AS distance_m,
           {sql.seconds_between("on_shift_timestamp", "off_shift_timestamp")} / 3600 AS shift_hours,
           count(delivery_uuid) / shift_hours AS deliveries_per_hour
    FROM shifts LEFT JOIN owned USING (driver_username, on_shift_timestamp)
    WHERE off_shift_timestamp > on_shift_timestamp
    GROUP BY driver_username, on_shift_timestamp, off_shift_timestamp, fleet_uuid"""


def driver_work_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each driver's overlapping shifts into continuous work intervals."""
    return shifts.merge_overlapping_shifts(*read_tables(spark, data_dir, "shifts"))


DRIVER_WORK_SPANS_SQL = f"""
    WITH marked AS (
        SELECT *, on_shift_timestamp > max(off_shift_timestamp) OVER (
            PARTITION BY driver_username ORDER BY on_shift_timestamp
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_rest
        FROM shifts WHERE off_shift_timestamp > on_shift_timestamp),
    spans AS (
        SELECT driver_username, min(on_shift_timestamp) AS span_start, max(off_shift_timestamp) AS span_end,
               count(*) AS shift_count
        FROM (SELECT *, count(*) FILTER (after_rest) OVER (
                  PARTITION BY driver_username ORDER BY on_shift_timestamp) AS span FROM marked)
        GROUP BY driver_username, span)
    SELECT *, {sql.seconds_between("span_start", "span_end")} / 3600 AS span_hours,
           {sql.seconds_between("lag(span_end) OVER own", "span_start")} / 3600 AS rest_hours
    FROM spans WINDOW own AS (PARTITION BY driver_username ORDER BY span_start)"""
