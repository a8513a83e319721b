"""Helpers for projecting documents to a common input schema and joining operator results back to the full rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.costly import repartition_if_small

KEY_TYPE = "struct<id: bigint, high: bigint, low: bigint>"
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NULL_ID_SENTINEL = -(1 << 63)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a row's join key: its ID plus a 128-bit hash that distinguishes texts with duplicate or null IDs.

    Keys sort by ID, nulls first. Rows with equal keys are duplicates and share the same results.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    hash_cols = (
        F.xxhash64(F.lit(name), doc_id, text_or_empty()).alias(name)
        for name in ("high", "low")
    )
    return F.struct(doc_id.alias("id"), *hash_cols)


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``key``, ``doc_id``, non-null ``text`` and ``extra_cols``, repartitioning small inputs for parallelism."""
    projected = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )
    return repartition_if_small(projected.withColumn("key", row_key()), "key")


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Return ``key`` and the full row, nested in a ``document`` struct to avoid column name collisions."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("document"))


def exclude_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_keys`` on ``key``, preserving all input columns.

    The excluded keys grow with the corpus, so they are never broadcast.
    """
    return (
        wrap_documents(docs)
        .join(excluded_keys.hint("merge"), "key", "left_anti")
        .select("document.*")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Otherwise Catalyst would inline it into the lambdas in ``func`` and re-evaluate it for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
