"""Forecast each fleet's hourly demand for one week.

A small fleet's history is mostly noise, while a large fleet has its own weekly seasonality. The forecast therefore
blends several seasonal estimates, from pooled to fleet-specific, with weights fitted on a backtest of recent
weeks. The weights also capture steady growth.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.storage import materialize

ESTIMATE_COLUMNS = ("common_pattern", "own_hours", "latest_level", "own_pattern")

_LEVEL_WEEKS = 4
# Weekly seasonality uses all prior weeks, exponentially decayed with this half-life.
_HALF_LIFE_WEEKS = 12
_BACKTEST_WEEKS = 4
# Shrinkage towards equal weights, relative to the estimates' mean square. The estimates are strongly correlated.
_RIDGE_PENALTY = 0.02


def forecast_week(deliveries: DataFrame, start_date: date) -> DataFrame:
    """Return hourly ``forecast``, ``actual`` and ``week_before`` demand for the seven days from ``start_date``.

    Covers fleets with deliveries in the previous four weeks, and trains only on days before ``start_date``.
    """
    estimates_df = materialize(_compute_seasonal_estimates(deliveries, start_date))
    weights = _fit_blend_weights(estimates_df.filter(F.col("week") < 0))
    blend = sum(weight * F.col(name) for name, weight in zip(ESTIMATE_COLUMNS, weights))
    return estimates_df.filter(F.col("week") == 0).select(
        "fleet",
        F.date_add(F.lit(start_date), "weekday").alias("gastronomic_day"),
        "hour",
        "actual",
        "week_before",
        F.greatest(blend, F.lit(0.0)).alias("forecast"),
    )


def evaluate_forecast(forecast: DataFrame) -> dict[str, float | None]:
    """Return the RMSE of the forecast and of the previous-week and all-zero baselines."""
    predictions = {
        "rmse": F.col("forecast"),
        "rmse_week_before": F.col("week_before"),
        "rmse_zero": F.lit(0),
    }
    errors = (
        F.sqrt(F.avg((prediction - F.col("actual")) ** 2)).alias(name)
        for name, prediction in predictions.items()
    )
    return forecast.agg(*errors).first().asDict()


def _compute_seasonal_estimates(deliveries: DataFrame, start_date: date) -> DataFrame:
    """Compute estimates for the forecast week (0) and the preceding backtest weeks, each from prior data only."""
    offset = F.datediff("gastronomic_day", F.lit(start_date))
    counts_df = (
        deliveries.filter(F.col("fleet").isNotNull() & (offset <= 6))
        .groupBy(
            "fleet",
            offset.alias("offset"),
            F.hour("created_at_timestamp").alias("hour"),
        )
        .count()
    )
    lag_weeks = F.col("week") - F.floor(F.col("offset") / 7)

    def sum_demand(min_lag: int, max_lag: int) -> Column:
        return F.sum(F.when(lag_weeks.between(min_lag, max_lag), F.col("count")))

    slot_keys = ["week", "fleet", "weekday", "hour"]
    history_df = (
        counts_df.withColumn(
            "week", F.explode(F.sequence(F.lit(-_BACKTEST_WEEKS), F.lit(0)))
        )
        .withColumn("weekday", F.pmod("offset", F.lit(7)))
        .groupBy(slot_keys)
        .agg(
            sum_demand(0, 0).alias("actual"),
            sum_demand(1, 1).alias("week_before"),
            sum_demand(1, _LEVEL_WEEKS).alias("recent"),
            F.sum(
                F.when(
                    lag_weeks >= 1,
                    F.col("count") * F.pow(0.5, lag_weeks / _HALF_LIFE_WEEKS),
                )
            ).alias("past"),
            F.max(
                F.when(lag_weeks >= 1, F.least(lag_weeks, F.lit(_LEVEL_WEEKS)))
            ).alias("weeks_active"),
        )
    )
    grid_df = (
        history_df.groupBy("week", "fleet")
        .agg(
            F.max("weeks_active").alias("weeks"), F.sum("recent").alias("recent_total")
        )
        .filter(F.col("recent_total") > 0)
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(history_df, slot_keys, "left")
        .fillna(0)
    )

    # The grid has 168 rows per fleet and week, regardless of delivery volume.
    def sum_over(name: str, *partition_cols: str) -> Column:
        return F.sum(name).over(Window.partitionBy("week", *partition_cols))

    level = F.col("recent_total") / F.col("weeks")
    weekday_share = sum_over("past", "weekday") / sum_over("past")
    pooled_hour_share = sum_over("past", "hour") / sum_over("past")
    fleet_hour_share = sum_over("past", "fleet", "hour") / sum_over("past", "fleet")
    return grid_df.select(
        *slot_keys,
        "actual",
        "week_before",
        (level * weekday_share * pooled_hour_share).alias("common_pattern"),
        (level * weekday_share * fleet_hour_share).alias("own_hours"),
        (sum_over("week_before", "fleet") * weekday_share * fleet_hour_share).alias(
            "latest_level"
        ),
        (level * F.col("past") / sum_over("past", "fleet")).alias("own_pattern"),
    )


def _fit_blend_weights(backtest_df: DataFrame) -> list[float]:
    """Fit a ridge regression of actual demand on the estimates, aggregating the normal equations in Spark."""
    products = [
        F.coalesce(F.sum(F.col(left) * F.col(right)), F.lit(0.0))
        for left in ESTIMATE_COLUMNS
        for right in (*ESTIMATE_COLUMNS, "actual")
    ]
    sums = np.array(backtest_df.agg(*products).first()).reshape(
        len(ESTIMATE_COLUMNS), -1
    )
    gram, target = sums[:, :-1], sums[:, -1]
    prior_weights = np.full(len(ESTIMATE_COLUMNS), 1 / len(ESTIMATE_COLUMNS))
    penalty = _RIDGE_PENALTY * gram.diagonal().mean() + 1
    return np.linalg.solve(
        gram + penalty * np.eye(len(ESTIMATE_COLUMNS)), target + penalty * prior_weights
    ).tolist()
