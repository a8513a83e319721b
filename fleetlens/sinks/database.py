"""JDBC sink for publishing results to a relational database used by dashboards."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame


def write_database(
    df: DataFrame,
    url: str,
    table: str,
    mode: Literal["append", "replace"] = "append",
    max_connections: int = 16,
    **options: str,
) -> None:
    """Append to a database table or replace its rows, creating it if needed.

    Replace mode truncates instead of dropping, which preserves grants and indexes. Tasks commit independently,
    so a retry can insert duplicates; add a unique key to the table if that matters. ``options``,
    such as ``createTableColumnTypes``, are passed to Spark's JDBC writer.
    """
    jdbc_options = {
        "truncate": "true",
        "batchsize": "10000",
        "numPartitions": max_connections,
        **options,
    }
    save_mode = {"append": "append", "replace": "overwrite"}[mode]
    df.write.format("jdbc").options(url=url, dbtable=table, **jdbc_options).mode(
        save_mode
    ).save()
