"""Control totals for reconciling nightly loads, and adjustments those loads made to closed months."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.predicates import is_delivered, is_test_order
from fleetlens.functions.times import business_day, utc_date
from fleetlens.operators.columns import union_by_name
from fleetlens.plans.restaurants import MONEY_TYPE
from fleetlens.rules import REASON_TEST

# Measure columns per source table, in the parameter order of daily_totals.
_DAILY_MEASURES = (
    ("deliveries",),
    ("hourly_created", "hourly_done"),
    ("shifts", "open_shifts"),
    ("controller_events",),
    ("driver_events",),
)


def compute_control_totals(deliveries: DataFrame, shifts: DataFrame) -> DataFrame:
    """Count deliveries and shifts per fleet and business day. ``deliveries`` must have an ``action`` column."""
    keys = ["fleet_backend_name", "gastronomic_day"]
    delivery_counts = deliveries.groupBy(keys).agg(
        F.count("*").alias("deliveries"),
        F.count_if(is_delivered()).alias("delivered"),
        F.count_if(F.col("cancellation_reason") == REASON_TEST).alias("test_orders"),
        F.count_if(F.col("action") == "inserted").alias("deliveries_inserted"),
        F.count_if(F.col("action") == "updated").alias("deliveries_updated"),
    )
    shift_counts = (
        shifts.withColumn("gastronomic_day", business_day(F.col("on_shift_timestamp")))
        .groupBy(keys)
        .agg(
            F.count("*").alias("shifts"),
            F.count_if(F.isnull("off_shift_timestamp")).alias("open_shifts"),
        )
    )
    return _combine_measures([delivery_counts, shift_counts], keys)


def daily_totals(
    deliveries: DataFrame,
    hourly: DataFrame,
    shifts: DataFrame,
    controller_events: DataFrame,
    driver_events: DataFrame,
    previous_totals: DataFrame | None = None,
) -> DataFrame:
    """Compute each table's totals for every day with a delivery, a shift or an event. Event dates are in UTC.

    ``previous_totals`` adds precomputed totals for rows omitted from the inputs.
    """

    def select_measures(df: DataFrame, day: Column, **measures: Column) -> DataFrame:
        return df.select(
            day.alias("day"),
            *(measure.alias(name) for name, measure in measures.items()),
        )

    day = F.col("gastronomic_day")
    one = F.lit(1)
    is_open = F.isnull("off_shift_timestamp").cast("int")
    measure_dfs = [
        select_measures(deliveries, day, deliveries=one),
        select_measures(
            hourly,
            day,
            hourly_created=F.col("deliveries_created"),
            hourly_done=F.col("total_deliveries_done"),
        ),
        select_measures(
            shifts,
            business_day(F.col("on_shift_timestamp")),
            shifts=one,
            open_shifts=is_open,
        ),
        select_measures(
            controller_events, utc_date(F.col("event_timestamp")), controller_events=one
        ),
        select_measures(
            driver_events, utc_date(F.col("created_at")), driver_events=one
        ),
    ]
    totals = _combine_measures(
        measure_dfs if previous_totals is None else [*measure_dfs, previous_totals],
        ["day"],
    )
    return totals.filter("deliveries + shifts + controller_events + driver_events > 0")


def invalidate_changed_totals(
    totals: DataFrame, changed_days: Sequence[Collection[str]]
) -> DataFrame:
    """Null out each table's measures in :func:`daily_totals` output for that table's changed days."""
    day = F.col("day").cast("string")
    table_changes = zip(_DAILY_MEASURES, changed_days, strict=True)
    masked_measures = (
        F.when(~day.isin(*days), F.col(name)).alias(name)
        for names, days in table_changes
        for name in names
    )
    return totals.select("day", *masked_measures)


def find_closed_month_adjustments(
    before: DataFrame, after: DataFrame, closing_date: date
) -> DataFrame:
    """Diff monthly driver and restaurant totals between two delivery snapshots, for days before ``closing_date``.

    Restaurants are invoiced for the totals of all their orders, and drivers are paid per metre for delivered
    non-test orders. Amounts are summed exactly, to two decimal places. A delivery reassigned to another party
    or month appears under both the old and the new key.
    """
    day = F.col("gastronomic_day")
    keys = ["party_kind", "party", "month_start"]

    def build_line_item(
        party_kind: str, party_col: str, amount_col: str, is_billable: Column
    ) -> Column:
        fields = (
            F.lit(party_kind),
            F.col(party_col),
            F.col(amount_col).try_cast(MONEY_TYPE),
            is_billable,
        )
        return F.struct(
            *(
                field.alias(name)
                for field, name in zip(
                    fields, ("party_kind", "party", "value", "counts")
                )
            )
        )

    line_items = F.array(
        build_line_item("restaurant", "restaurant_uuid", "total", F.lit(True)),
        build_line_item(
            "driver",
            "driver_username",
            "distance_to_customer",
            is_delivered() & ~is_test_order(),
        ),
    )

    def aggregate_monthly(deliveries: DataFrame, suffix: str) -> DataFrame:
        closed_items = deliveries.filter(day < closing_date).select(
            F.trunc(day, "month").alias(keys[2]), F.inline(line_items)
        )
        measures = F.count("*").alias(f"deliveries_{suffix}"), F.sum("value").alias(
            f"amount_{suffix}"
        )
        return closed_items.filter("counts").groupBy(keys).agg(*measures)

    combined = _combine_measures(
        [aggregate_monthly(before, "before"), aggregate_monthly(after, "after")], keys
    )
    changed = combined.filter(
        "deliveries_before != deliveries_after OR amount_before != amount_after"
    )
    return changed.select(
        *keys, "deliveries_before", "deliveries_after", "amount_before", "amount_after"
    )


def _combine_measures(dfs: list[DataFrame], keys: list[str]) -> DataFrame:
    """Union the DataFrames and sum each measure by ``keys``, filling missing measures with zero."""
    unioned = union_by_name(dfs)
    return unioned.groupBy(keys).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in unioned.drop(*keys).columns)
    )
