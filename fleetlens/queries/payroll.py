"""Monthly deliveries and kilometres per driver."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlens.jobs.people import run_payroll
from fleetlens.plans import payroll
from fleetlens.queries import sql_terms as sql
from fleetlens.queries.trial import create_sandbox_run
from fleetlens.rules import DE_COMPANY_ID
from fleetlens.sources.catalog import read_tables

_JANUARY = date(2016, 1, 1)

_DRIVER_TOTALS_SQL = f"""(
    SELECT country_code, date_trunc('month', gastronomic_day)::DATE AS month_start, city AS fleet_city,
           driver_username, count(*) AS number_of_deliveries,
           round_even(fsum({sql.finite_or_null("air_distance_to_customer")}) / 1000, 0) AS air_distance_km,
           round_even(fsum({sql.finite_or_null("distance_to_customer")}) / 1000, 0) AS distance_km
    FROM deliveries JOIN fleets ON backend_name = fleet
    WHERE {sql.IS_DELIVERED} AND NOT {sql.IS_TEST_ORDER} GROUP BY ALL)"""


def driver_payroll_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the German payroll for January 2016, one row per driver and city."""
    return run_payroll(
        create_sandbox_run(spark, data_dir),
        "DE",
        DE_COMPANY_ID,
        _JANUARY,
        per_city=True,
    ).rows


DRIVER_PAYROLL_BY_CITY_SQL = f"""
    WITH payees AS (
        SELECT nullif({sql.erp_text("x_driver_app_username")}, '') AS login,
               {sql.erp_text("x_salary_id")} AS salary_id_in_erp, record_id AS erp_id,
               {sql.erp_text("display_name")} AS fullname_in_erp
        FROM {sql.PARTNERS} WHERE {sql.IS_ACTIVE_SUPPLIER} AND {sql.erp_relation_part("company_id", 0)} = '5'
        QUALIFY row_number() OVER (PARTITION BY login ORDER BY record_id) = 1)
    SELECT driver_username AS driver_app_username, fleet_city, air_distance_km, distance_km,
           number_of_deliveries, salary_id_in_erp, erp_id, fullname_in_erp
    FROM {_DRIVER_TOTALS_SQL} LEFT JOIN payees ON login = driver_username
    WHERE country_code = 'DE' AND month_start = '2016-01-01'"""


def driver_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the German payroll for January 2016, one row per driver with the ERP salary ID and name."""
    return run_payroll(
        create_sandbox_run(spark, data_dir), "DE", DE_COMPANY_ID, _JANUARY
    ).rows


DRIVER_PAYROLL_SQL = f"""
    SELECT * FROM ({DRIVER_PAYROLL_BY_CITY_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY driver_app_username ORDER BY number_of_deliveries DESC, fleet_city NULLS LAST) = 1"""


def driver_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers by delivered orders within each country and month, one row per driver and city."""
    return payroll.rank_drivers_by_month(
        *read_tables(spark, data_dir, "deliveries", "fleets")
    )


DRIVER_MONTHLY_RANKING_SQL = f"""
    SELECT *, rank() OVER (PARTITION BY country_code, month_start ORDER BY number_of_deliveries DESC) AS delivery_rank
    FROM {_DRIVER_TOTALS_SQL}"""
