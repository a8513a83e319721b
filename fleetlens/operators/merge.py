"""Deduplicate rows by key and merge batches into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.columns import quoted, union_by_name
from fleetlens.operators.joins import skew_safe_join


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows, assuming that the non-double columns identify a row.

    Duplicates are also dropped map-side. Unlike ``distinct``, this does not normalize doubles such as -0.0.
    """
    return rows.dropDuplicates(
        [name for name, data_type in rows.dtypes if data_type != "double"]
    )


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    Spark also applies the limit before the shuffle, so each task shuffles only one row for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest values in the ``order`` columns for each key."""
    return get_first_per_key(rows, keys, [F.desc(name) for name in order])


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert a batch with one row per key into the target and add an ``action`` column.

    A batch row is either ``inserted`` or overwrites a target row (``updated``), including with nulls. Columns
    missing from the batch keep their target values. All other rows are ``kept``. Updating a key that is
    duplicated in the target raises an error. Only the keys and target-only columns are joined to the batch,
    so a small batch does not cause full target rows to be shuffled.
    """
    keys = list(keys)
    target_only_columns = [name for name in target.columns if name not in batch.columns]
    matched = (
        target.join(batch.select(keys), keys, "left_semi")
        .groupBy(keys)
        .agg(
            F.count("*").alias("_copies"),
            *(F.first(name).alias(name) for name in target_only_columns),
        )
    )
    action = _merge_action(F.zeroifnull("_copies"), keys)
    # The filter stops Spark from pruning the duplicate key check if the caller drops the action column.
    upserted = (
        batch.join(matched, keys, "left")
        .withColumn("action", action)
        .filter(F.col("action") != "kept")
    )
    unchanged = target.join(batch.select(keys), keys, "left_anti").withColumn(
        "action", F.lit("kept")
    )
    return unchanged.unionByName(upserted.drop("_copies")).selectExpr(
        *map(quoted, target.columns), "action"
    )


def filter_new_rows(
    batch: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target.

    An anti join can broadcast only its right side. Pre-filtering the target keys with a semi join lets Spark
    broadcast a small batch instead of shuffling every target key.
    """
    keys = list(keys)
    existing_keys = target.select(keys).join(
        batch.select(keys).distinct(), keys, "left_semi"
    )
    return skew_safe_join(batch, existing_keys, *keys, how="left_anti")


def compute_signed_changes(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    update_on_tie: bool = True,
) -> DataFrame:
    """Return the changelog of an :func:`upsert`: retracted target rows (``sign`` -1) and added rows (+1).

    A batch row is ignored if the target row is later in ``order``, or if they tie and ``update_on_tie`` is false.
    ``action`` is ``inserted`` or ``updated``. With a small batch, only the target rows with matching keys
    are shuffled.
    """
    sign = F.col("sign")
    key_window = Window.partitionBy(*keys)
    matched = target.join(batch.select(*keys), list(keys), "left_semi")
    combined = union_by_name(
        [matched.withColumn("sign", F.lit(-1)), batch.withColumn("sign", F.lit(1))]
    )
    preserved = {
        name: F.min_by(name, sign).over(key_window)
        for name in target.columns
        if name not in batch.columns
    }
    metadata = {"action": _merge_action(F.count_if(sign < 0).over(key_window), keys)}
    metadata["_latest"] = F.max_by(
        sign, F.struct(*order, sign if update_on_tie else -sign)
    ).over(key_window)
    changes = combined.withColumns(preserved | metadata).filter(
        (F.col("action") != "kept") & (F.col("_latest") > 0)
    )
    return changes.selectExpr(*map(quoted, target.columns), "sign", "action")


def get_unchanged_rows(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows unaffected by the output of :func:`compute_signed_changes`."""
    return target.join(
        changes.filter("sign < 0").select(*keys), list(keys), "left_anti"
    )


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    details: DataFrame | None = None,
) -> DataFrame:
    """Apply the output of :func:`compute_signed_changes` to the target.

    If the changes cover only a subset of columns, the rest come from ``details``, which has one row per key.
    """
    upserted = changes.filter("sign > 0")
    if details is not None:
        upserted = details.join(upserted, list(keys))
    return get_unchanged_rows(target, changes, keys).unionByName(
        upserted.selectExpr(*map(quoted, target.columns))
    )


def sum_measures(
    dfs: Sequence[DataFrame], keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum stored measures and signed deltas per key. Other columns may take their value from any input."""
    combined = union_by_name(dfs)
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in measures)
    attributes = (
        F.max(name).alias(name) for name in combined.drop(*keys, *measures).columns
    )
    # Spark uses sort aggregation for strings. A leading hash resolves most comparisons without reading the keys.
    return (
        combined.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*sums, *attributes)
        .drop("_hash")
    )


def compare_row_counts(
    stored: DataFrame, expected: DataFrame, ignored: Sequence[str] = ()
) -> DataFrame:
    """Count each distinct row on both sides as ``stored_copies`` and ``expected_copies``. Nulls compare equal.

    The ``ignored`` columns are excluded from the comparison and take their values from a stored row if one exists.
    """
    is_stored = F.col("_is_stored")
    combined = stored.withColumn("_is_stored", F.lit(True)).unionByName(
        expected.withColumn("_is_stored", F.lit(False))
    )
    passthrough_columns = [name for name in expected.columns if name in ignored]
    counts = combined.groupBy(expected.drop(*passthrough_columns).columns).agg(
        F.max(F.struct(is_stored, *passthrough_columns)).alias("_carried"),
        F.count_if(is_stored).alias("stored_copies"),
        F.count_if(~is_stored).alias("expected_copies"),
    )
    return counts.select("*", "_carried.*").select(
        *expected.columns, "stored_copies", "expected_copies"
    )


def _merge_action(match_count: Column, keys: Sequence[str]) -> Column:
    error_message = F.concat(
        F.lit("The target holds this key more than once: "), F.to_json(F.struct(*keys))
    )
    action = F.when(match_count == 0, "inserted").when(match_count == 1, "updated")
    return action.otherwise(F.raise_error(error_message))


def replace_where(
    target: DataFrame, replacement: DataFrame, condition: Column
) -> DataFrame:
    """Replace the target rows that match ``condition`` with ``replacement``."""
    return target.filter(~condition.eqNullSafe(True)).unionByName(replacement)


def require_unique(rows: DataFrame, key: str) -> None:
    """Raise if a non-null key is duplicated, since joining such a dimension would silently duplicate facts."""
    duplicate = (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(F.col("count") > 1)
        .first()
    )
    if duplicate:
        raise ValueError(f"{key} {duplicate[key]!r} occurs {duplicate['count']} times")
