"""Order-dependent operators that avoid sorting all rows of a key in one task.

A plain window sends all rows of a key to one task. These operators split each key into *segments*,
contiguous ranges of the sort order such as clock hours. Segments are processed in parallel, and only one
summary row per segment goes through the window over the whole key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.times import clock_hour_start, utc_hour_start
from fleetlens.operators.columns import column
from fleetlens.operators.joins import null_safe_join

AggregateFunction = Callable[[str], Column]

_TRUNCATORS_BY_TYPE = {
    "date": lambda day: day,
    "timestamp": utc_hour_start,
    "timestamp_ntz": clock_hour_start,
    "string": lambda text: text.substr(1, 2),
    "int": lambda number: F.shiftright(number, 10),
    "bigint": lambda number: F.shiftright(number, 10),
    "double": F.rint,
}


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    segment: Column,
    **aggregates: tuple[AggregateFunction, Column],
) -> DataFrame:
    """Add one column per keyword that aggregates all preceding rows of the key (null for the first row).

    Each aggregate is ``(agg_func, value)``, where ``agg_func`` is ``F.sum``, ``F.min`` or ``F.max``. For example,
    summing ones numbers the rows, and the maximum of a struct that starts with the order columns gives the
    previous row. ``segment`` must be non-decreasing along ``order``.
    """
    segmented = rows.withColumns(
        {
            "_segment": segment,
            **{name: value for name, (_, value) in aggregates.items()},
        }
    )

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_func(name).over(window)
            for name, (agg_func, _) in aggregates.items()
        }

    # Seed each segment with one extra row that aggregates all preceding segments.
    seed_rows = (
        segmented.groupBy(*keys, "_segment")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns(aggregate_preceding(keys, ["_segment"]))
        .dropna(how="all", subset=list(aggregates))
        .withColumn("_opener", F.lit(True))
    )
    return (
        segmented.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(
                [*keys, "_segment"], [F.asc_nulls_last("_opener"), *order]
            )
        )
        .filter(F.col("_opener").isNull())
        .drop("_segment", "_opener")
    )


def nulls_last_sort_key(order_by: Sequence[str]) -> Column:
    """Build a composite sort key that orders the columns ascending with nulls last."""
    return F.struct(
        *(part for name in order_by for part in (F.col(name).isNull(), F.col(name)))
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each key from 1, ascending by ``order_by`` with nulls last."""
    order = [F.asc_nulls_last(name) for name in order_by]
    counted = with_preceding_aggregates(
        rows,
        keys,
        order,
        _build_segment_key(rows, order_by),
        _earlier=(F.sum, F.lit(1)),
    )
    return counted.withColumn(output_col, F.coalesce("_earlier", F.lit(0)) + 1).drop(
        "_earlier"
    )


def _build_segment_key(rows: DataFrame, order_by: Sequence[str]) -> Column:
    """Build a segment key from the sort columns: dates as is, timestamps by hour, strings by prefix.

    Truncation loses ordering information, so columns after a truncated column are used only where it is null.
    """
    parts, is_prefix_exact = [], F.lit(True)
    for name, data_type in rows.select(*order_by).dtypes:
        value = column(name)
        truncated = _TRUNCATORS_BY_TYPE.get(data_type, F.isnull)(value)
        parts += [
            F.when(is_prefix_exact, value.isNull()),
            F.when(is_prefix_exact, truncated),
        ]
        if data_type != "date":
            is_prefix_exact &= value.isNull()
    return F.struct(*parts)


def with_rank_by_count(
    rows: DataFrame, keys: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Rank the rows of each key by ``count_col`` descending; ties share a rank.

    Only distinct counts are sorted, and counts that sum to n have at most about sqrt(2n) distinct values.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        rows.groupBy(*keys, count_col)
        .agg(F.count("*").alias("_tied"))
        .select(
            *keys,
            count_col,
            (F.coalesce(F.sum("_tied").over(window), F.lit(0)) + 1).alias(output_col),
        )
    )
    return null_safe_join(rows, ranks, [*keys, count_col])


def build_scd2_history(
    snapshots: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    timestamp_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Build a type 2 slowly changing dimension, with one row per version, from entity snapshots.

    Snapshots are ordered by ``timestamp_col`` (nulls first), then ``order``. A snapshot starts a new version if
    any of ``tracked_columns`` differs from the previous snapshot. Adds ``version_no``, ``valid_from``,
    ``valid_to`` and ``is_current``.
    """
    segment_window = Window.partitionBy(key, "_segment").orderBy(timestamp_col, *order)
    key_window = Window.partitionBy(key).orderBy("_segment")

    # Provisionally treat the first snapshot of each segment as a change.
    changes = (
        snapshots.withColumns(
            {
                "_segment": F.date_trunc("minute", timestamp_col),
                "_state": F.struct(*tracked_columns),
            }
        )
        .withColumn(
            "_repeat", F.col("_state").eqNullSafe(F.lag("_state").over(segment_window))
        )
        .filter(~F.col("_repeat"))
        .select(
            key,
            "_segment",
            "_state",
            F.struct(timestamp_col).alias("_start"),
            F.lead(F.struct(timestamp_col)).over(segment_window).alias("_next"),
            F.row_number().over(segment_window).alias("_number"),
        )
    )

    # Correct for segments whose first state equals the last state of the previous segment.
    segments = (
        changes.groupBy(key, "_segment")
        .agg(
            F.min_by(F.struct("_state", "_start", "_next"), "_number").alias("_first"),
            F.max_by("_state", "_number").alias("_last_state"),
            F.count("*").alias("_changes"),
        )
        .withColumn(
            "_carried",
            F.col("_first._state").eqNullSafe(F.lag("_last_state").over(key_window)),
        )
    )
    change_count = F.col("_changes") - F.col("_carried").cast("int")
    first_change = F.when(F.col("_carried"), F.col("_first._next")).otherwise(
        F.col("_first._start")
    )
    following_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("_segment"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    corrections = segments.select(
        key,
        "_segment",
        "_carried",
        (F.sum(change_count).over(key_window) - F.col("_changes")).alias("_offset"),
        F.min(first_change).over(following_window).alias("_next_outside"),
    )

    next_change = F.coalesce("_next", "_next_outside")
    return (
        null_safe_join(changes, corrections, [key, "_segment"])
        .filter((F.col("_number") > 1) | ~F.col("_carried"))
        .select(
            key,
            (F.col("_offset") + F.col("_number")).cast("int").alias("version_no"),
            "_state.*",
            F.col("_start")[timestamp_col].alias("valid_from"),
            next_change[timestamp_col].alias("valid_to"),
            next_change.isNull().alias("is_current"),
        )
    )
