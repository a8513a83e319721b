"""Driver payroll: delivered orders and kilometres per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import null_if_not_finite, whole_kilometres
from fleetlens.functions.predicates import is_delivered, is_test_order
from fleetlens.operators.merge import get_first_per_key
from fleetlens.operators.ordered import with_rank_by_count
from fleetlens.periods import ALL_DAYS, DayRange
from fleetlens.plans.people import active_supplier_filters
from fleetlens.rules import PARTNER_MODEL
from fleetlens.sources.erp import read_records, text_field


def compute_driver_totals(
    deliveries: DataFrame, fleets: DataFrame, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Aggregate delivered non-test orders and whole kilometres per country, month, city and driver."""
    day = F.col("gastronomic_day")
    fleet_locations = fleets.select(
        F.col("backend_name").alias("fleet"),
        "country_code",
        F.col("city").alias("fleet_city"),
    )
    return (
        deliveries.filter(days.holds(day) & is_delivered() & ~is_test_order())
        .join(fleet_locations, "fleet")
        .groupBy(
            "country_code",
            F.trunc(day, "month").alias("month_start"),
            "fleet_city",
            "driver_username",
        )
        .agg(
            F.count("*").alias("number_of_deliveries"),
            whole_kilometres(
                F.sum(null_if_not_finite(F.col("air_distance_to_customer")))
            ).alias("air_distance_km"),
            whole_kilometres(
                F.sum(null_if_not_finite(F.col("distance_to_customer")))
            ).alias("distance_km"),
        )
    )


def rank_drivers_by_month(deliveries: DataFrame, fleets: DataFrame) -> DataFrame:
    """Rank the output of :func:`compute_driver_totals` by delivery count within each country and month."""
    totals = compute_driver_totals(deliveries, fleets)
    return with_rank_by_count(
        totals, ["country_code", "month_start"], "number_of_deliveries", "delivery_rank"
    )


def get_payees(erp_dump: DataFrame, company_id: int) -> DataFrame:
    """Return the username, salary id, ERP id and name of a company's active suppliers, as stored in the ERP."""
    return read_records(
        erp_dump, PARTNER_MODEL, active_supplier_filters(company_id)
    ).select(
        text_field("x_driver_app_username").alias("driver_app_username"),
        text_field("x_salary_id").alias("salary_id_in_erp"),
        F.col("record_id").alias("erp_id"),
        text_field("display_name").alias("fullname_in_erp"),
    )


def build_payroll(
    totals: DataFrame, erp_payees: DataFrame, per_city: bool = False
) -> DataFrame:
    """Join one month's driver totals to ERP payees, using the oldest partner (lowest ``erp_id``) per username.

    The accounting table has one row per driver, for the city with the most deliveries, so work in other
    cities is omitted. Set ``per_city`` to keep every row.
    """
    payroll_rows = totals.select(
        F.col("driver_username").alias("driver_app_username"),
        "fleet_city",
        "air_distance_km",
        "distance_km",
        "number_of_deliveries",
    )
    if not per_city:
        sort_order = [F.desc("number_of_deliveries"), F.asc_nulls_last("fleet_city")]
        payroll_rows = get_first_per_key(
            payroll_rows, ["driver_app_username"], sort_order
        )
    payees_with_username = erp_payees.filter(F.col("driver_app_username") != "")
    return payroll_rows.join(
        get_first_per_key(payees_with_username, ["driver_app_username"], ["erp_id"]),
        "driver_app_username",
        "left",
    )
