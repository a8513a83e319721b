"""Read relational database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    split_by: str | None = None,
    parts: int = 32,
    **options: str,
) -> DataFrame:
    """Read a database table with predicate pushdown and column pruning.

    If ``split_by`` names a numeric, date or timestamp column, the read is split into ``parts`` range partitions.
    Otherwise a single task reads the whole table, which is only suitable for small dimension tables. ``options``
    are passed to Spark's JDBC source.
    """
    jdbc_options = {"url": url, "dbtable": table, "fetchsize": "10000", **options}
    unpartitioned_df = spark.read.format("jdbc").options(**jdbc_options).load()
    if split_by is None:
        return unpartitioned_df
    bounds_query = (
        f"(SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {table}) bounds"
    )
    bounds_df = (
        spark.read.format("jdbc")
        .options(**{**jdbc_options, "dbtable": bounds_query})
        .load()
    )
    lower, upper = bounds_df.select(
        [F.col(name).cast("string") for name in bounds_df.columns]
    ).first()
    if lower is None:
        return unpartitioned_df
    partition_options = {
        "partitionColumn": split_by,
        "lowerBound": lower,
        "upperBound": upper,
        "numPartitions": parts,
    }
    return spark.read.format("jdbc").options(**jdbc_options, **partition_options).load()
