"""Joins that allow adaptive query execution (AQE) to split skewed partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.columns import union_by_name


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *conditions: Column,
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, *conditions], how
    ).drop(*right_aliases.values())


def skew_safe_join(
    df: DataFrame, agg_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate that was just grouped by the join keys. Null keys never match.

    A plain join would reuse the aggregate's partitioning, but AQE splits skewed partitions only when both sides come
    directly from a shuffle. Null-safe equality forces one extra shuffle of the small aggregate, enabling the split.
    """
    return null_safe_join(df, agg_df.dropna(subset=list(keys)), keys, how=how)


def find_unmatched_rows(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return the rows of ``left`` whose join key is null or has no match in ``right``."""
    return skew_safe_join(
        left,
        right.select(F.col(right_key).alias(left_key)).distinct(),
        left_key,
        how="left_anti",
    )


def left_join_skewed_right(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join to a skewed right side, which AQE cannot split in a regular left outer join."""
    return union_by_name(
        [left.join(right, key), find_unmatched_rows(left, key, right, key)]
    )


def reconcile(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Full outer join the records of two systems. The inputs must not share column names.

    Null keys never match, and duplicate keys produce every pair. Implemented as an inner join and two
    anti joins because a full outer join would send all null keys, and each hot key, to a single task.
    """
    return union_by_name(
        [
            left.join(right, F.col(left_key) == F.col(right_key)),
            find_unmatched_rows(left, left_key, right, right_key),
            find_unmatched_rows(right, right_key, left, left_key),
        ]
    )
