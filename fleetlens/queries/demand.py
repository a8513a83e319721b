"""Demand per fleet and hour, and per restaurant and week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlens.jobs import rollups
from fleetlens.periods import ALL_DAYS, DayRange
from fleetlens.plans import demand
from fleetlens.queries import sql_terms as sql
from fleetlens.queries.trial import create_sandbox_run
from fleetlens.sources.catalog import read_tables


def build_hourly_demand_sql(
    deliveries: str,
    created_filter: str,
    delivered_filter: str,
    day_filter: str = "true",
) -> str:
    """Build the SQL for the hourly demand table over ``deliveries``.

    ``created_filter`` selects the rows counted as created. The delivered counts also require ``delivered_filter``.
    """
    return f"""
    WITH grid AS (
        SELECT fleet,
               unnest(generate_series(min(gastronomic_day), max(gastronomic_day), INTERVAL 1 DAY))::DATE AS day
        FROM {deliveries} WHERE fleet IS NOT NULL GROUP BY fleet)
    SELECT g.fleet AS fleet_backend_name, day AS gastronomic_day, hour, {sql.hour_start("day")} AS actual_datetime,
           count(delivery_uuid) AS deliveries_created,
           count(*) FILTER ({sql.IS_DONE} AND {delivered_filter}) AS deliveries_done,
           count(*) FILTER ({sql.IS_CANCELLED_AS_DELIVERED} AND {delivered_filter}) AS deliveries_cancelled_as_done,
           count(*) FILTER ({sql.IS_DELIVERED} AND {delivered_filter}) AS total_deliveries_done,
           display_name AS fleet_display_name, uuid AS fleet_uuid,
           country_code AS fleet_country_code, country_name AS fleet_country_name
    FROM grid g CROSS JOIN {sql.HOURS}
    LEFT JOIN (FROM {deliveries} WHERE {created_filter}) d
           ON d.fleet = g.fleet AND d.gastronomic_day = day AND hour(created_at_timestamp) = hour
    LEFT JOIN fleets ON backend_name = g.fleet
    WHERE {day_filter}
    GROUP BY ALL"""


def hourly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zero-filled table of hourly demand per fleet over the full history."""
    return rollups.build_hourly_deliveries(create_sandbox_run(spark, data_dir)).rows


HOURLY_DELIVERIES_SQL = build_hourly_demand_sql(
    "deliveries", "true", f"NOT {sql.IS_TEST_ORDER}"
)


def hourly_deliveries_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly demand table for the winter, excluding demo, test and staff drivers."""
    winter = DayRange(date(2015, 12, 1), date(2016, 2, 29))
    return rollups.backfill_hourly_deliveries(
        create_sandbox_run(spark, data_dir), winter
    ).rows


HOURLY_DELIVERIES_BACKFILL_SQL = build_hourly_demand_sql(
    "deliveries",
    "NOT regexp_matches(driver_username, 'demo|test|zuvo') AND cancellation_reason <> 'Test Order'",
    "true",
    "day BETWEEN '2015-12-01' AND '2016-02-29'",
)


def fleet_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's first and last business day."""
    return demand.compute_fleet_lifespans(*read_tables(spark, data_dir, "deliveries"))


FLEET_LIFESPANS_SQL = """
    SELECT fleet AS fleet_backend_name, min(gastronomic_day) AS first_day, max(gastronomic_day) AS last_day
    FROM deliveries WHERE fleet IS NOT NULL GROUP BY fleet"""


def _build_weekly_sql(year_function: str, row_filter: str) -> str:
    return f"""
    SELECT {year_function}(gastronomic_day)::INT AS year, weekofyear(gastronomic_day)::INT AS week,
           fleet AS fleet_backend_name, restaurant_city, restaurant_name, restaurant_uuid, count(*) AS deliveries,
           display_name AS fleet_display_name, uuid AS fleet_uuid,
           country_code AS fleet_country_code, country_name AS fleet_country_name
    FROM deliveries LEFT JOIN fleets ON backend_name = fleet
    WHERE driver_username IS NOT NULL AND ({sql.IS_DONE} OR cancellation_reason = 'Order delivered') AND {row_filter}
    GROUP BY ALL"""


def restaurant_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of delivered orders per week, fleet and restaurant over the full history."""
    return rollups.build_restaurant_weekly(
        create_sandbox_run(spark, data_dir), ALL_DAYS
    ).rows


RESTAURANT_WEEKLY_SQL = _build_weekly_sql("year", "true")


def restaurant_weekly_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly restaurant counts by ISO year and week, excluding test orders."""
    tables = read_tables(spark, data_dir, "deliveries", "fleets")
    return demand.restaurant_weekly(*tables, iso_year=True, exclude_tests=True)


RESTAURANT_WEEKLY_ISO_SQL = _build_weekly_sql("isoyear", f"NOT {sql.IS_TEST_ORDER}")


def restaurant_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's zero-filled weekly volume, week-over-week change and four-week moving average."""
    return demand.compute_restaurant_weekly_trend(
        *read_tables(spark, data_dir, "deliveries")
    )


RESTAURANT_WEEKLY_TREND_SQL = f"""
    WITH counted AS (
        SELECT restaurant_uuid, date_trunc('week', gastronomic_day)::DATE AS week_start, count(*) AS n
        FROM deliveries WHERE restaurant_uuid <> '' AND {sql.IS_DELIVERED} AND NOT {sql.IS_TEST_ORDER} GROUP BY ALL),
    grid AS (
        SELECT restaurant_uuid, unnest(generate_series(
            min(week_start), (SELECT max(week_start) FROM counted), INTERVAL 7 DAY))::DATE AS week_start
        FROM counted GROUP BY restaurant_uuid),
    filled AS (SELECT grid.*, coalesce(n, 0) AS n FROM grid LEFT JOIN counted USING (restaurant_uuid, week_start))
    SELECT restaurant_uuid, week_start, isoyear(week_start)::INT AS iso_year,
           weekofyear(week_start)::INT AS iso_week, n AS deliveries, n - lag(n) OVER weeks AS weekly_change,
           avg(n) OVER (weeks ROWS 3 PRECEDING) AS mean_4_weeks
    FROM filled WINDOW weeks AS (PARTITION BY restaurant_uuid ORDER BY week_start)"""


def reporting_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default reporting week and half-month for every run date, with delivery counts for each."""
    return demand.compute_reporting_periods(*read_tables(spark, data_dir, "deliveries"))


REPORTING_PERIODS_SQL = """
    WITH runs AS (
        SELECT DISTINCT created_at_timestamp::DATE AS run_date,
                        date_trunc('month', created_at_timestamp)::DATE AS month_start
        FROM deliveries),
    periods AS (
        SELECT run_date, isoyear(run_date - 7)::INT AS iso_year, weekofyear(run_date - 7)::INT AS iso_week,
               if(day(run_date) <= 15, (month_start - INTERVAL 1 MONTH)::DATE + 15, month_start) AS period_start,
               if(day(run_date) <= 15, month_start - 1, month_start + 14) AS period_stop
        FROM runs)
    SELECT periods.*,
           count(*) FILTER (yearweek(gastronomic_day) = iso_year * 100 + iso_week) AS week_deliveries,
           count(*) FILTER (gastronomic_day BETWEEN period_start AND period_stop) AS period_deliveries
    FROM periods, deliveries GROUP BY ALL"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers per fleet and week, per fleet, and overall."""
    return demand.estimate_distinct_customers(
        *read_tables(spark, data_dir, "deliveries")
    )
