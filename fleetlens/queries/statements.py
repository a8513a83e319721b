"""Restaurant statements, invoice totals and stored report queries."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime, time
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from fleetlens.jobs.statements import produce_statements
from fleetlens.periods import ALL_DAYS, ONE_DAY, DayRange
from fleetlens.plans import restaurants
from fleetlens.plans.statements import (
    RESTAURANT_DELIVERIES,
    RESTAURANT_PICKUPS,
    Blueprint,
)
from fleetlens.queries import sql_terms as sql
from fleetlens.queries.trial import STORED_AT, create_sandbox_run
from fleetlens.sources.catalog import Sources, read_tables
from fleetlens.sources.stored_query import run_stored_query

_DELIVERED_LABEL = (
    f"if({sql.IS_DELIVERED} AND NOT {sql.IS_TEST_ORDER}, 'Delivered', 'CANCELLED')"
)
_LINE_ORDER = (
    "ORDER BY gastronomic_day, start_route_timestamp NULLS LAST, delivery_uuid"
)


def _format_time(timestamp: str) -> str:
    return f"coalesce(strftime({timestamp}, '%H:%M'), '')"


def delivery_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of each UK restaurant's semi-monthly delivery statements."""
    return produce_statements(
        create_sandbox_run(spark, data_dir), RESTAURANT_DELIVERIES, ALL_DAYS
    ).rows


DELIVERY_STATEMENTS_SQL = f"""
    WITH dated AS (
        SELECT *, date_trunc('month', gastronomic_day)::DATE + if(day(gastronomic_day) <= 15, 0, 15) AS period_start,
               if(day(gastronomic_day) <= 15, period_start + 14, last_day(gastronomic_day)) AS period_stop,
               try_cast(air_distance_to_customer AS DECIMAL(24, 9)) * 0.001 AS kilometres
        FROM deliveries JOIN fleets ON backend_name = fleet WHERE country_code = 'UK' AND restaurant_name <> '')
    SELECT restaurant_name, period_start, period_stop, row_number() OVER own AS line_no, delivery_uuid,
           first_value(city) OVER own AS fleet_city, gastronomic_day, {_DELIVERED_LABEL} AS delivered,
           gastronomic_day || ' 00:00:00' AS pickup_day, {_format_time("start_route_timestamp")} AS pickup_time,
           customer_raw_address AS customer_address, coalesce(round(kilometres, 1) || ' km', '') AS air_distance
    FROM dated WINDOW own AS (PARTITION BY restaurant_name, period_start {_LINE_ORDER})"""


def pickup_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items of each restaurant's pickup time statement for the second half of February."""
    lines_df = produce_statements(
        create_sandbox_run(spark, data_dir, STORED_AT), RESTAURANT_PICKUPS
    ).rows
    return lines_df.drop("period_start", "period_stop")


PICKUP_STATEMENTS_SQL = f"""
    SELECT restaurant_name, row_number() OVER own AS line_no, delivery_uuid, first_value(city) OVER own AS fleet_city,
           gastronomic_day AS gastronomic_date, {_format_time("requested_pickup_timestamp")} AS requested_pickup_time,
           {_format_time("start_route_timestamp")} AS pickup_time,
           {_format_time("last_delivery_status_timestamp")} AS delivery_time,
           {_DELIVERED_LABEL} AS delivered, customer_raw_address AS customer_address
    FROM deliveries LEFT JOIN fleets ON backend_name = fleet
    WHERE gastronomic_day BETWEEN '2016-02-16' AND '2016-02-29' AND restaurant_name <> ''
    WINDOW own AS (PARTITION BY restaurant_name {_LINE_ORDER})"""


def statement_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the UK statements to directories by city and restaurant, and return their index and content."""
    run = create_sandbox_run(spark, data_dir)
    return produce_statements(
        run, RESTAURANT_DELIVERIES, ALL_DAYS, returning="documents"
    ).rows


def sql_blueprint_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate per-fleet driver report lines from a SQL file for two periods, each run the morning after it ends."""
    query = (
        resources.files(__package__)
        .joinpath("fleet_drivers.sql")
        .read_text(encoding="utf-8")
    )
    spec = Blueprint.from_sql(
        "fleet_drivers",
        query,
        split_by="fleet",
        order_by=("deliveries", "driver_username"),
    )
    run = create_sandbox_run(spark, data_dir)

    def generate_reports(start_date: date, end_date: date) -> DataFrame:
        period_run = replace(run, at=datetime.combine(end_date + ONE_DAY, time(9), UTC))
        return produce_statements(
            period_run,
            spec,
            DayRange(start_date, end_date),
            None,
            "csv",
            returning="filed_lines",
        ).rows

    lines_df = generate_reports(date(2015, 12, 1), date(2016, 1, 15)).union(
        generate_reports(date(2016, 1, 16), date(2016, 2, 29))
    )
    report_columns = ("period_start", "period_stop", "fleet", "fleet_city")
    return lines_df.select(*report_columns, *lines_df.drop(*report_columns).columns)


def _slug(expr: str) -> str:
    hyphenated = f"regexp_replace(lower(strip_accents({expr})), '[^a-z0-9]+', '-', 'g')"
    return f"coalesce(nullif(trim({hyphenated}, '-'), ''), 'unnamed')"


FLEET_DRIVER_REPORTS_SQL = f"""
    WITH periods(period_start, period_stop) AS (
        VALUES (DATE '2015-12-01', DATE '2016-01-15'), (DATE '2016-01-16', DATE '2016-02-29')),
    lines AS (
        SELECT period_start, period_stop, fleet, city AS fleet_city, driver_username, count(*) AS deliveries,
               count(*) FILTER ({sql.IS_DELIVERED}) AS delivered,
               printf('fleet_drivers/%s/%s/%s_from_%s_to_%s.csv', {_slug("city")}, {_slug("fleet")}, {_slug("fleet")},
                      period_start, period_stop) AS path
        FROM deliveries JOIN periods ON gastronomic_day BETWEEN period_start AND period_stop
        LEFT JOIN fleets ON backend_name = fleet WHERE fleet <> '' GROUP BY ALL)
    SELECT period_start, period_stop, fleet, fleet_city,
           row_number() OVER (PARTITION BY period_start, fleet ORDER BY deliveries, driver_username) AS line_no,
           driver_username, deliveries, delivered, path, count(DISTINCT fleet) OVER (PARTITION BY path) > 1 AS clash
    FROM lines"""


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly order totals per restaurant for invoice headers."""
    return restaurants.compute_invoice_totals(
        *read_tables(spark, data_dir, "deliveries")
    )


INVOICE_TOTALS_SQL = f"""
    SELECT restaurant_uuid, date_trunc('month', gastronomic_day)::DATE AS month_start,
           last(restaurant_name ORDER BY created_at_timestamp, delivery_uuid) AS restaurant_name,
           count(*) AS deliveries, count(*) - count({sql.finite_or_null("total")}) AS deliveries_without_total,
           coalesce(sum({sql.finite_or_null("total")}::VARCHAR::DECIMAL(38, 2)), 0) AS total_invoiced
    FROM deliveries GROUP BY ALL"""

COUNTRY_TIMELINE_QUERY = """
    SELECT delivery_uuid, gastronomic_day, restaurant_name, waiting_time, created_at_timestamp, assigned_timestamp,
           fc_reaction_timestamp, driver_reaction_timestamp, requested_delivery_timestamp, expected_delivery_timestamp
    FROM {deliveries} JOIN {fleets} ON backend_name = fleet
    WHERE IDENTIFIER(:date_column) BETWEEN :start AND :stop AND country_code = :country"""


def stored_query_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stored timeline query for UK deliveries in the second half of January."""
    period_params = {
        "date_column": "gastronomic_day",
        "start": date(2016, 1, 16),
        "stop": date(2016, 1, 31),
    }
    return run_stored_query(
        Sources(spark, data_dir), COUNTRY_TIMELINE_QUERY, country="UK", **period_params
    )


UK_TIMELINE_SQL = f"""
    SELECT delivery_uuid, gastronomic_day, restaurant_name, waiting_time, created_at_timestamp,
           {sql.parse_or_null("COLUMNS('^(assigned|.*_reaction|.*ed_delivery)_timestamp$')", "timestamp_ntz")}
    FROM deliveries JOIN fleets ON backend_name = fleet
    WHERE gastronomic_day BETWEEN '2016-01-16' AND '2016-01-31' AND country_code = 'UK'"""
