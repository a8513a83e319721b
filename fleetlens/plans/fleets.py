"""The fleet dimension and the time grid used by the hourly tables.

The dimension is joined without a broadcast hint: Spark broadcasts it automatically based on its size on disk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import business_hour_start
from fleetlens.operators.columns import with_null_columns
from fleetlens.operators.merge import sum_measures
from fleetlens.rules import TRIAL_FLEETS

FLEET_FIELDS = (
    "display_name",
    "uuid",
    "backend_name",
    "country_code",
    "country_name",
    "city",
)
_FLEET_COLUMNS = tuple(f"fleet_{field}" for field in FLEET_FIELDS)


def with_fleet(
    df: DataFrame,
    fleets: DataFrame,
    join_key: Literal["backend_name", "uuid"],
    keep_unmatched: bool = False,
) -> DataFrame:
    """Add the fleet dimension's fields as ``fleet_<field>`` columns, joining on ``fleet_<join_key>``.

    Unmatched rows get nulls, or retain their existing values if ``keep_unmatched`` is set.
    """
    column_names = [f"fleet_{field}" for field in FLEET_FIELDS if field != join_key]
    dimension = fleets.select(F.struct(*FLEET_FIELDS).alias("_fleet"))

    def resolve_column(name: str) -> Column:
        dimension_value = F.col("_fleet")[name.removeprefix("fleet_")]
        if keep_unmatched and name in df.columns:
            return F.when(F.col("_fleet").isNull(), F.col(name)).otherwise(
                dimension_value
            )
        return dimension_value

    fleet_struct = F.struct(
        *(resolve_column(name).alias(name) for name in column_names)
    )
    joined = df.join(
        dimension, F.col(f"fleet_{join_key}") == F.col("_fleet")[join_key], "left"
    ).withColumn("_fleet", fleet_struct)
    return joined.drop(*column_names).select("*", "_fleet.*").drop("_fleet")


def refresh_fleet_columns(
    df: DataFrame, fleets: DataFrame, join_key: Literal["backend_name", "uuid"]
) -> DataFrame:
    """Refresh the existing fleet columns of rows that match ``fleets``, flagging changed rows with ``is_edited``."""
    fleet_struct = F.struct(*(name for name in _FLEET_COLUMNS if name in df.columns))
    refreshed = with_fleet(
        df.withColumn("_before", fleet_struct), fleets, join_key, keep_unmatched=True
    )
    return refreshed.select(
        *df.columns, (~fleet_struct.eqNullSafe(F.col("_before"))).alias("is_edited")
    )


def diff_fleets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the fleets that differ between two snapshots, with their ``before`` and ``after`` values.

    ``edit`` holds the change type: ``added``, ``changed`` or ``removed``.
    """
    fleet_struct = F.struct(*FLEET_FIELDS)
    old = before.select("uuid", fleet_struct.alias("before"))
    new = after.select("uuid", fleet_struct.alias("after"))
    joined = old.join(new, "uuid", "full")
    change_type = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("after"), "removed")
        .otherwise("changed")
    )
    return joined.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        "uuid", change_type.alias("edit"), "before", "after"
    )


def build_fleet_inventory(
    tables: Mapping[str, DataFrame], rewrites: DataFrame
) -> DataFrame:
    """Return stored fleet attributes, ``row_count`` and ``changed_rows`` (from ``rewrites``) per table and fleet."""
    column_types = {"table_name": "string", **dict.fromkeys(_FLEET_COLUMNS, "string")}
    column_types |= dict.fromkeys(("row_count", "changed_rows"), "bigint")
    tagged_dfs = (
        df.withColumns({"table_name": F.lit(name), "row_count": F.lit(1)})
        for name, df in tables.items()
    )
    aligned_dfs = [
        with_null_columns(df, column_types).select(*column_types)
        for df in (rewrites, *tagged_dfs)
    ]
    key_cols = ["table_name", "fleet_backend_name", "fleet_uuid"]
    return sum_measures(aligned_dfs, key_cols, ["row_count", "changed_rows"]).select(
        *dict.fromkeys([*key_cols, *column_types])
    )


def exclude_fleets(
    df: DataFrame, fleets: DataFrame, backend_names: Sequence[str] = TRIAL_FLEETS
) -> DataFrame:
    """Drop rows whose ``fleet_uuid`` belongs to a fleet in ``backend_names``. Rows of unknown fleets are kept."""
    excluded = fleets.filter(F.col("backend_name").isin(*backend_names)).select(
        F.col("uuid").alias("fleet_uuid")
    )
    return df.join(excluded, "fleet_uuid", "left_anti")


def expand_to_hour_grid(
    df: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Explode each row into one row per hour of the business days from ``first_day`` through ``last_day``.

    Adds ``gastronomic_day``, ``hour`` and ``actual_datetime`` (the start of the hour). Rows with an empty
    date range are dropped.
    """
    return (
        df.filter(first_day <= last_day)
        .withColumn("gastronomic_day", F.explode(F.sequence(first_day, last_day)))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn(
            "actual_datetime",
            business_hour_start(F.col("gastronomic_day"), F.col("hour")),
        )
    )
