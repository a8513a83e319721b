"""Descriptive statistics: exact quantiles, histograms, value counts and missing-value profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import null_if_not_finite
from fleetlens.operators.columns import column, is_missing, union_by_name
from fleetlens.operators.joins import null_safe_join
from fleetlens.operators.ordered import with_preceding_aggregates

# Number of value bands per unit on a log scale; each band is about 0.006 percent wide.
_BANDS_PER_UNIT = 2**14
_SEGMENTS_PER_BAND = 2**16


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    few_groups: bool = False,
) -> DataFrame:
    """Compute linearly interpolated quantiles of finite values: one row per key, one column per quantile.

    Spark's ``percentile`` collects all values of a group in one task. Instead, a first pass counts values
    in narrow bands to find the bands that contain the target ranks. A second pass sorts only the distinct
    values of those bands, in segments, so that a skewed band is spread over many tasks.
    Set ``few_groups`` if the number of groups is fixed by the caller's code; the target bands, at most
    two per group and quantile, are then broadcast.
    """
    value = F.col(value_col)
    log_scaled = F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_UNIT
    banded = df.select(*keys, value, F.floor(log_scaled).alias("_band"))
    positions = {
        name: quantile * (F.col("_total") - 1) for name, quantile in quantiles.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("count"))

    key_window = Window.partitionBy(*keys)
    target_bands = (
        banded.groupBy(*keys, "_band")
        .count()
        .withColumn("_total", F.sum("count").over(key_window))
        .withColumn(
            "_below", F.sum("count").over(key_window.orderBy("_band")) - F.col("count")
        )
        .filter(
            reduce(
                or_,
                (
                    contains_rank(F.floor(pos)) | contains_rank(F.ceil(pos))
                    for pos in positions.values()
                ),
            )
        )
        .drop("count")
    )
    counts = (
        null_safe_join(
            banded,
            F.broadcast(target_bands) if few_groups else target_bands,
            [*keys, "_band"],
        )
        .groupBy(*keys, "_band", "_total", "_below", value)
        .count()
    )
    segment = F.floor(log_scaled * _SEGMENTS_PER_BAND)
    cumulative = with_preceding_aggregates(
        counts, [*keys, "_band"], [value], segment, _earlier=(F.sum, F.col("count"))
    )
    ranked = cumulative.withColumn(
        "_below", F.col("_below") + F.coalesce("_earlier", F.lit(0))
    )

    def interpolate(position: Column) -> Column:
        lower = F.max(F.when(contains_rank(F.floor(position)), value))
        upper = F.max(F.when(contains_rank(F.ceil(position)), value))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return ranked.groupBy(*keys).agg(
        *(interpolate(pos).alias(name) for name, pos in positions.items())
    )


def compute_column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with the count, sum, range, mean, stddev and quartiles of its finite values."""
    agg_funcs = {
        "value_count": F.count,
        "value_sum": F.sum,
        "minimum": F.min,
        "maximum": F.max,
        "mean": F.avg,
        "spread_population": F.stddev_pop,
        "spread_sample": F.stddev_samp,
    }

    def summarize_column(name: str) -> Column:
        value = null_if_not_finite(column(name).cast("double"))
        return F.struct(
            F.lit(name).alias("column_name"),
            *(agg(value).alias(stat) for stat, agg in agg_funcs.items()),
        )

    moments = df.agg(F.array(*map(summarize_column, columns)).alias("columns")).select(
        F.inline("columns")
    )
    values = _unpivot_finite_values(df, {name: column(name) for name in columns})
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    quartiles = compute_exact_quantiles(
        values, ["column_name"], "value", probabilities, few_groups=True
    )
    return moments.join(quartiles, "column_name", "left")


def compute_histograms(
    df: DataFrame, series: Mapping[str, Column], num_bins: int
) -> DataFrame:
    """Compute an equal-width histogram of the finite values of each series, including empty bins.

    The maximum value falls in the last bin; a constant series falls in the first.
    """
    values = _unpivot_finite_values(df, series)
    low, high = F.col("low"), F.col("high")
    # One row per series, so the broadcast size is bounded by the arguments.
    ranges = values.groupBy("column_name").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    bin_number = F.least(
        F.floor(num_bins * (F.col("value") - low) / (high - low)) + 1, F.lit(num_bins)
    )
    counts = (
        values.join(F.broadcast(ranges), "column_name")
        .groupBy(
            "column_name",
            low,
            high,
            F.when(high == low, 1).otherwise(bin_number).cast("int").alias("bin"),
        )
        .count()
        .groupBy("column_name", low, high)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )
    return counts.withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(num_bins)))
    ).select(
        "column_name",
        "bin",
        (low + (F.col("bin") - 1) * (high - low) / num_bins).alias("bin_low"),
        (low + F.col("bin") * (high - low) / num_bins).alias("bin_high"),
        F.coalesce(F.col("counts")[F.col("bin")], F.lit(0)).alias("count"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency and share of each value, including null, in each of the given string columns."""
    return (
        df.unpivot([], list(columns), "column_name", "cell_value")
        .groupBy("column_name", "cell_value")
        .agg(F.count("*").alias("frequency"))
        .withColumn("share", F.col("frequency") / df.select(F.count("*")).scalar())
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return each column's non-null values that occur in at least ``min_share`` of the rows, with exact counts."""
    min_count = F.floor(min_share * df.select(F.count("*")).scalar())
    counts = value_counts(df, columns).drop("share")
    return counts.filter(
        F.col("cell_value").isNotNull() & (F.col("frequency") >= min_count)
    )


def profile_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls and other missing-value markers per table and column, scanning each table once."""

    def to_percent(count_col: str) -> Column:
        return F.expr(f"CAST(100 * {count_col} DIV row_count AS INT)")

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        column_counts = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count_if(column(field.name).isNull()).alias("null_count"),
                F.count_if(is_missing(field)).alias("missing_count"),
            )
            for field in table.schema
        ]
        return (
            table.agg(
                F.count("*").alias("row_count"),
                F.array(*column_counts).alias("columns"),
            )
            .filter(F.col("row_count") > 0)
            .select(F.lit(name).alias("table_name"), "row_count", F.inline("columns"))
        )

    return union_by_name(
        [profile_table(name, table) for name, table in tables.items()]
    ).select(
        "table_name",
        "column_name",
        "row_count",
        "null_count",
        to_percent("null_count").alias("null_percent"),
        "missing_count",
        to_percent("missing_count").alias("missing_percent"),
    )


def _unpivot_finite_values(df: DataFrame, series: Mapping[str, Column]) -> DataFrame:
    wide = df.select(
        [value.cast("double").alias(name) for name, value in series.items()]
    )
    return wide.unpivot([], None, "column_name", "value").filter(
        null_if_not_finite(F.col("value")).isNotNull()
    )
