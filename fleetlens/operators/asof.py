"""As-of join: match each left row to the right row that is closest in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import floor_to_multiple
from fleetlens.functions.times import HOUR
from fleetlens.operators.columns import union_by_name


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: Column,
    right_time: Column,
    tolerance: int,
    nearest: bool = False,
) -> DataFrame:
    """Add a ``match`` struct holding the latest ``right`` row with the same key at or before ``left_time``.

    Times and ``tolerance``, the maximum time difference, are in microseconds. With ``nearest``, a later
    row is matched if it is strictly closer. Ties between ``right`` rows with the same time are broken by
    their column values. ``match`` is null if no row qualifies, or if the key or the time is null.

    To avoid a range join, both sides are unioned and sorted within time buckets at least as wide as the
    tolerance. Each bucket also receives the closest row from its adjacent buckets.
    """
    bucket_width = max(tolerance, HOUR)
    bucket = floor_to_multiple(F.col("_time"), bucket_width)
    payload = F.struct(*(name for name in right.columns if name != key))
    candidates = (
        right.withColumn("_time", right_time)
        .filter(F.col(key).isNotNull() & F.col("_time").isNotNull())
        .select(
            key,
            bucket.alias("_cell"),
            "_time",
            F.struct("_time", payload.alias("row")).alias("_other"),
        )
    )

    def shift_boundary_rows(agg_expr: Column, offset: int) -> DataFrame:
        boundary_rows = candidates.groupBy(
            key, (F.col("_cell") + offset).alias("_cell")
        ).agg(agg_expr.alias("_other"))
        return boundary_rows.withColumn("_time", F.col("_other._time"))

    def time_diff(candidate_col: str) -> Column:
        return F.abs(F.col("_time") - F.col(candidate_col)["_time"])

    bucketed_left = (
        left.filter(left_time.isNotNull())
        .withColumn("_time", left_time)
        .withColumn("_cell", bucket)
    )
    dfs = [
        bucketed_left,
        candidates,
        shift_boundary_rows(F.max("_other"), bucket_width),
    ]
    bucket_window = Window.partitionBy(key, "_cell")
    candidate_cols = {"_before": F.max("_other").over(bucket_window.orderBy("_time"))}
    match = F.when(time_diff("_before") <= tolerance, F.col("_before.row"))
    if nearest:
        dfs.append(shift_boundary_rows(F.min("_other"), -bucket_width))
        candidate_cols["_after"] = F.min("_other").over(
            bucket_window.orderBy(F.desc("_time"))
        )
        is_after_closer = time_diff("_after") < F.least(
            time_diff("_before"), F.lit(tolerance + 1)
        )
        match = F.when(is_after_closer, F.col("_after.row")).otherwise(match)

    matched = (
        union_by_name(dfs).withColumns(candidate_cols).filter(F.col("_other").isNull())
    )
    return union_by_name(
        [
            matched.select(*left.columns, match.alias("match")),
            left.filter(left_time.isNull()),
        ]
    )
