"""Loads and data quality checks for the landed CSV reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlens.jobs import audit, loads, nightly, rollups
from fleetlens.jobs.run import Run
from fleetlens.periods import ALL_DAYS, DayRange
from fleetlens.plans import deliveries, feeds
from fleetlens.queries import sql_terms as sql
from fleetlens.queries.demand import HOURLY_DELIVERIES_SQL, RESTAURANT_WEEKLY_SQL
from fleetlens.queries.trial import create_sandbox_run
from fleetlens.schemas import DELIVERY_COLUMNS, SHIFT_COLUMNS
from fleetlens.sources.catalog import read_tables


def delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed reports into the delivery table, flagging test orders and adding fleet attributes."""
    return loads.load_deliveries(create_sandbox_run(spark, data_dir), ALL_DAYS).rows


DELIVERY_LOAD_SQL = f"""
    WITH reported AS {sql.REPORTED_DELIVERIES},
    merged AS (
        SELECT *, if(delivery_uuid IN (SELECT delivery_uuid FROM deliveries), 'updated', 'inserted') AS action
        FROM reported
        UNION ALL BY NAME
        SELECT *, 'kept' AS action FROM deliveries ANTI JOIN reported USING (delivery_uuid))
    SELECT fleet AS fleet_backend_name, merged.* EXCLUDE (fleet, action) REPLACE ({sql.FLAGGED_STATUS}),
           hour(created_at_timestamp)::INT AS created_at_hour, display_name AS fleet_display_name,
           uuid AS fleet_uuid, country_code AS fleet_country_code, country_name AS fleet_country_name,
           city AS fleet_city, action
    FROM merged LEFT JOIN fleets ON backend_name = fleet"""


def delivery_legacy_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed reports and return deliveries in the 57-column schema used by legacy dashboards."""
    return loads.view_deliveries(_run_delivery_load(spark, data_dir), "legacy").rows


_LOADED_DELIVERIES_SQL = (
    f"(SELECT * RENAME (fleet_backend_name AS fleet) FROM ({DELIVERY_LOAD_SQL}))"
)

DELIVERY_LEGACY_VIEW_SQL = (
    f"SELECT {', '.join(list(DELIVERY_COLUMNS)[:57])} FROM {_LOADED_DELIVERIES_SQL}"
)


def closed_month_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new driver and restaurant totals for months before March changed by the landed reports."""
    return nightly.list_adjustments(
        _run_delivery_load(spark, data_dir), closing_date=date(2016, 3, 1)
    ).rows


CLOSED_MONTH_ADJUSTMENTS_SQL = f"""
    WITH closed AS (
        SELECT *, date_trunc('month', gastronomic_day)::DATE AS month_start
        FROM (SELECT *, false AS loaded FROM deliveries
              UNION ALL BY NAME SELECT *, true AS loaded FROM {_LOADED_DELIVERIES_SQL})
        WHERE gastronomic_day < '2016-03-01'),
    claims AS (
        SELECT *, {sql.finite_or_null("figure")}::VARCHAR::DECIMAL(38, 2) AS amount FROM (
            SELECT 'restaurant' AS party_kind, restaurant_uuid AS party, month_start, loaded, total AS figure
            FROM closed
            UNION ALL
            SELECT 'driver', driver_username, month_start, loaded, distance_to_customer
            FROM closed WHERE {sql.IS_DELIVERED} AND NOT {sql.IS_TEST_ORDER}))
    SELECT party_kind, party, month_start,
           count(*) FILTER (NOT loaded) AS deliveries_before, count(*) FILTER (loaded) AS deliveries_after,
           coalesce(sum(amount) FILTER (NOT loaded), 0) AS amount_before,
           coalesce(sum(amount) FILTER (loaded), 0) AS amount_after
    FROM claims GROUP BY ALL HAVING deliveries_before <> deliveries_after OR amount_before <> amount_after"""


def stale_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stale rows per partition of the hourly demand and weekly restaurant rollups after a delivery load."""
    run = create_sandbox_run(spark, data_dir)
    rollups.build_hourly_deliveries(run, ALL_DAYS)
    rollups.build_restaurant_weekly(run, ALL_DAYS)
    loads.load_deliveries(run, ALL_DAYS)
    return audit.audit_rollups(run, repair=True).rows


_ROLLUP_ROWS_SQL = f"""
    SELECT 'hourly_deliveries' AS table_name, strftime(gastronomic_day, '%Y-%m-01') AS "partition",
           to_json(hours)::VARCHAR AS content
    FROM ({HOURLY_DELIVERIES_SQL}) hours
    UNION ALL
    SELECT 'restaurant_weekly', (year * 100 + week)::VARCHAR, to_json(weeks)::VARCHAR
    FROM ({RESTAURANT_WEEKLY_SQL}) weeks"""

STALE_ROLLUPS_SQL = f"""
    WITH loaded AS MATERIALIZED {_LOADED_DELIVERIES_SQL},
    stored_rows AS MATERIALIZED ({_ROLLUP_ROWS_SQL}),
    recounted AS (WITH deliveries AS (SELECT {", ".join(DELIVERY_COLUMNS)} FROM loaded) {_ROLLUP_ROWS_SQL})
    SELECT table_name, "partition", count(r.content) AS expected_rows,
           count(*) FILTER (s.content IS NULL) AS missing_rows, count(*) FILTER (r.content IS NULL) AS surplus_rows
    FROM stored_rows s FULL JOIN recounted r USING (table_name, "partition", content)
    GROUP BY ALL"""


def _run_delivery_load(spark: SparkSession, data_dir: str) -> Run:
    run = create_sandbox_run(spark, data_dir)
    loads.load_deliveries(run, ALL_DAYS)
    return run


def shift_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and upsert all landed reports into the shift table, adding fleet attributes."""
    return loads.load_shifts(create_sandbox_run(spark, data_dir), ALL_DAYS).rows


SHIFT_LOAD_SQL = f"""
    WITH reported AS {sql.REPORTED_SHIFTS},
    merged AS (
        SELECT r.*, if(s.fleet_uuid IS NULL, 'inserted', 'updated') AS action
        FROM reported r LEFT JOIN shifts s USING (driver_username, on_shift_timestamp)
        UNION ALL BY NAME
        SELECT *, 'kept' AS action FROM shifts ANTI JOIN reported USING (driver_username, on_shift_timestamp))
    SELECT merged.* EXCLUDE (action), display_name AS fleet_display_name, backend_name AS fleet_backend_name,
           country_code AS fleet_country_code, country_name AS fleet_country_name, city AS fleet_city, action
    FROM merged LEFT JOIN fleets ON uuid = fleet_uuid"""


def nightly_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly loads and rollups and return the warehouse's daily control totals."""
    return nightly.run_nightly(create_sandbox_run(spark, data_dir)).rows


NIGHTLY_CONTROL_TOTALS_SQL = f"""
    SELECT fleet_backend_name, gastronomic_day, count(delivery_uuid) AS deliveries,
           count(*) FILTER ({sql.IS_DELIVERED}) AS delivered,
           count(*) FILTER (cancellation_reason = 'Test Order') AS test_orders,
           count(delivery_uuid) FILTER (action = 'inserted') AS deliveries_inserted,
           count(delivery_uuid) FILTER (action = 'updated') AS deliveries_updated,
           count(on_shift_timestamp) AS shifts,
           count(on_shift_timestamp) FILTER (off_shift_timestamp IS NULL) AS open_shifts
    FROM (
        FROM ({DELIVERY_LOAD_SQL})
        UNION ALL BY NAME
        SELECT *, {sql.business_day("on_shift_timestamp")} AS gastronomic_day FROM ({SHIFT_LOAD_SQL}))
    GROUP BY ALL"""


def delivery_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each delivery's status, cancellation reason, driver and total across fetches."""
    return deliveries.build_change_history(
        *read_tables(spark, data_dir, "deliveries", "backend_responses", "fleets")
    )


DELIVERY_CHANGE_HISTORY_SQL = f"""
    WITH sightings AS (
        SELECT *, (last_delivery_status, cancellation_reason, driver_username, total) AS state
        FROM (FROM {sql.DELIVERY_RECORDS} UNION ALL BY NAME FROM deliveries)),
    changes AS (
        FROM sightings
        QUALIFY state IS DISTINCT FROM lag(state) OVER (
            PARTITION BY delivery_uuid ORDER BY fetched_at NULLS FIRST, response_id, place))
    SELECT delivery_uuid, (row_number() OVER versions)::INT AS version_no, last_delivery_status,
           cancellation_reason, driver_username, total, fetched_at AS valid_from,
           lead(fetched_at) OVER versions AS valid_to, lead(delivery_uuid) OVER versions IS NULL AS is_current
    FROM changes
    WINDOW versions AS (PARTITION BY delivery_uuid ORDER BY fetched_at NULLS FIRST, response_id, place)"""


def report_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and per-record field count of every landed CSV report."""
    return loads.validate_reports(create_sandbox_run(spark, data_dir)).rows


REPORT_FILE_VALIDATION_SQL = f"""
    SELECT response_id, endpoint, fleet_uuid, slice_start, verdict,
           if(verdict = 'ok', len(records) - 1, NULL) AS record_count
    FROM (FROM {sql.validated_reports("delivery_report", DELIVERY_COLUMNS)}
          UNION ALL FROM {sql.validated_reports("shift_report", SHIFT_COLUMNS)})"""


def report_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed slices, invalid reports and records with missing keys, each with its failure reason."""
    return feeds.find_report_problems(
        *read_tables(spark, data_dir, "backend_responses")
    )


REPORT_PROBLEMS_SQL = f"""
    SELECT endpoint, response_id, NULL::INT AS position, verdict AS problem
    FROM ({REPORT_FILE_VALIDATION_SQL}) WHERE verdict <> 'ok'
    UNION ALL
    SELECT 'delivery_report', response_id, (place - 1)::INT,
           if(delivery_uuid = '', 'missing_delivery_uuid', 'missing_created_at_timestamp')
    FROM {sql.TYPED_DELIVERIES} WHERE delivery_uuid = '' OR created_at_timestamp IS NULL
    UNION ALL
    SELECT 'shift_report', response_id, (place - 1)::INT,
           if(driver_username IS NULL, 'missing_driver_username', 'missing_on_shift_timestamp')
    FROM {sql.TYPED_SHIFTS} WHERE driver_username IS NULL OR on_shift_timestamp IS NULL"""


def report_slice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report slice expected since the last loaded day as fetched, failed or missing."""
    return loads.check_slices(
        create_sandbox_run(spark, data_dir),
        DayRange(date(2016, 2, 29), date(2016, 3, 13)),
    ).rows


REPORT_SLICE_COVERAGE_SQL = """
    WITH due AS (
        SELECT 'delivery_report' AS endpoint, uuid AS fleet_uuid, unnest(generate_series(
            TIMESTAMP '2016-02-29 08:00:00', TIMESTAMP '2016-03-14 07:00:00', INTERVAL 1 HOUR)) AS slice_start
        FROM fleets WHERE backend_name NOT IN ('trial_kitchen', 'not_yet_live')
        UNION ALL
        SELECT 'shift_report', uuid,
               unnest(generate_series(TIMESTAMP '2016-02-29', TIMESTAMP '2016-03-13', INTERVAL 1 DAY))
        FROM fleets)
    SELECT endpoint, fleet_uuid, slice_start, count(response_id) AS responses,
           count(response_id) FILTER (http_status IS DISTINCT FROM 200) AS failures,
           CASE WHEN responses = 0 THEN 'missing' WHEN responses = failures THEN 'failed' ELSE 'fetched' END AS state,
           max(fetched_at) FILTER (http_status = 200) AS last_fetched_at
    FROM due LEFT JOIN backend_responses USING (endpoint, fleet_uuid, slice_start)
    GROUP BY endpoint, fleet_uuid, slice_start"""
