"""Operators on time intervals defined by ``start`` and ``end`` columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import floor_to_multiple
from fleetlens.functions.times import MINUTE, local_micros
from fleetlens.operators.joins import skew_safe_join
from fleetlens.operators.ordered import AggregateFunction

# Bucket widths in microseconds for interval lookups: powers of 16 from about 72 minutes down to one microsecond.
_CELL_WIDTHS = [16**power for power in range(8, -1, -1)]


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: timedelta = timedelta(0),
    **aggregations: AggregateFunction,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart.

    Each keyword argument maps a column to its aggregate function: ``F.sum``, ``F.min`` or ``F.max``. Intervals are
    pre-merged by start hour, so a hot key sends only those partial results to a single task.
    """
    max_gap = F.expr(f"INTERVAL {gap // timedelta(microseconds=1)} MICROSECONDS")

    def merge_within(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("start", "end")
        prev_max_end = F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn("_after_gap", F.col("start") > prev_max_end + max_gap)
            .withColumn("_island", F.count_if("_after_gap").over(window))
            .groupBy(*partition_cols, "_island")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in aggregations.items()
                ),
            )
            .drop("_island")
        )

    hourly = merge_within(
        intervals.withColumn("_hour", F.date_trunc("hour", "start")), [*keys, "_hour"]
    )
    return merge_within(hourly, keys)


def compute_peak_concurrency(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's number of ``intervals``, ``peak`` concurrency and the time it was first reached, ``peak_at``.

    Times are local and ends are exclusive. A sweep line runs over each minute in parallel; each minute's peak is
    then offset by the number of intervals already open at the start of that minute.
    """
    events = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")),
    )
    deltas = (
        intervals.select(*keys, F.inline(events))
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("opened"))
        .withColumn("minute", floor_to_multiple(local_micros(F.col("at")), MINUTE))
    )
    # Negate the running count so that a single min finds the highest concurrency, breaking ties by earliest time.
    minute_stats = (
        deltas.withColumn(
            "depth",
            -F.sum("step").over(Window.partitionBy(*keys, "minute").orderBy("at")),
        )
        .groupBy(*keys, "minute")
        .agg(
            F.sum("step").alias("step"),
            F.sum("opened").alias("opened"),
            F.min(F.struct("depth", "at")).alias("top"),
        )
    )
    open_at_minute_start = F.sum("step").over(
        Window.partitionBy(*keys).orderBy("minute")
    ) - F.col("step")
    return (
        minute_stats.select(
            *keys,
            "opened",
            (F.col("top.depth") - open_at_minute_start).alias("depth"),
            "top.at",
        )
        .groupBy(*keys)
        .agg(
            F.sum("opened").alias("intervals"),
            F.min(F.struct("depth", "at")).alias("top"),
        )
        .select(
            *keys,
            "intervals",
            (-F.col("top.depth")).alias("peak"),
            F.col("top.at").alias("peak_at"),
        )
    )


def join_latest_interval(
    points: DataFrame, intervals: DataFrame, key: str
) -> DataFrame:
    """Add to each point the latest ``start`` among the intervals with the same key that contain it.

    Points are distinct rows with a time column ``at``; unmatched points are dropped. All times are in
    microseconds, and ends are exclusive.

    A range join would be quadratic for a key with many overlapping intervals. Instead, each interval is
    split across buckets no wider than itself, so every segment touches a boundary of its bucket. Whether
    a segment contains a point then depends on only one of its endpoints, and two running maxima over
    the bucket find the match. Each point is looked up once per bucket width used by its key.
    """
    start = F.col("start")
    end = F.col("end")
    bucket = F.col("_cell")
    bucket_width = F.coalesce(
        *(
            F.when(end - start >= width, F.lit(width).cast("bigint"))
            for width in _CELL_WIDTHS
        )
    )
    sized_intervals = intervals.filter(end > start).select(
        key, start, end, bucket_width.alias("_width")
    )

    # Clip to the time range of the key's points so that a far-future end cannot explode into too many segments.
    point_bounds = points.groupBy(key).agg(
        F.min("at").alias("_first"), F.max("at").alias("_last")
    )
    lower_bound = F.greatest(start, "_first")
    upper_bound = F.least(end - 1, "_last")
    buckets = F.sequence(
        floor_to_multiple(lower_bound, F.col("_width")), upper_bound, "_width"
    )
    segments = (
        skew_safe_join(sized_intervals, point_bounds, key)
        .filter(lower_bound <= upper_bound)
        .withColumn("_cell", F.explode(buckets))
        .select(
            key,
            "_width",
            bucket,
            F.when(start >= bucket, start).otherwise(end - 1).alias("at"),
            F.when(start >= bucket, start).alias("_opens_here"),
            F.when(start < bucket, start).alias("_open_until_here"),
        )
    )
    probes = points.join(
        sized_intervals.select(key, "_width").distinct(), key
    ).withColumn("_cell", floor_to_multiple(F.col("at"), F.col("_width")))

    bucket_window = Window.partitionBy(key, "_width", "_cell")
    latest_start = F.greatest(
        F.max("_opens_here").over(bucket_window.orderBy("at")),
        F.max("_open_until_here").over(bucket_window.orderBy(F.desc("at"))),
    )
    return (
        probes.unionByName(segments, allowMissingColumns=True)
        .withColumn("start", latest_start)
        .filter(
            F.coalesce("_opens_here", "_open_until_here").isNull() & start.isNotNull()
        )
        .groupBy(points.columns)
        .agg(F.max(start).alias("start"))
    )
