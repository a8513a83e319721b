"""Helpers for expensive per-row transformations, such as parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores by a nearly unique key if the input is too small for one split per core.

    Spark's minimum split size is the file open cost, which underestimates the work of parsing text. At most a few
    megabytes per core are therefore shuffled here; larger inputs are already parallelized by the scan's splits.
    """
    spark = df.sparkSession
    if df.isStreaming:
        return df
    num_cores = spark.sparkContext.defaultParallelism
    plan_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(plan_leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(plan_leaves.size())
    )
    is_small = (
        input_bytes
        < num_cores * spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    )
    return df.repartition(num_cores, key) if is_small else df


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, and block pushdown of downstream filters on it.

    Catalyst inlines a projected expression into every filter condition that references it. It cannot do so with
    the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
