"""Batch appends with a persistent load log that stays consistent with the table across failures."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.operators.joins import skew_safe_join
from fleetlens.operators.merge import deduplicate_rows
from fleetlens.operators.ordered import with_row_number
from fleetlens.periods import to_epoch_micros, from_epoch_micros
from fleetlens.sinks.tables import Table, TableSpec
from fleetlens.sinks.warehouse import Warehouse
from fleetlens.storage import run_with_metrics

BatchStats = dict[str, Any]

EMPTY_BATCH_STATS: BatchStats = {
    "rows": 0,
    "fields": 0,
    "first_time": None,
    "last_time": None,
}
_TIME_FIELDS = ("first_time", "last_time")


class LoggedTable:
    """An append-only ``table`` with a load ``log`` stored in the table ``logs/<name>``.

    Each log entry records a batch's ``rows``, ``fields`` (the number of columns with a non-null value), ``first_time``
    and ``last_time``. New rows are staged as data files, then committed to both tables with a single metadata write.
    Opening the table recovers any committed but incomplete append, so each row is written and counted exactly once.
    """

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, time: str, schema: StructType
    ) -> None:
        self.table = warehouse.table(spec)
        self._time = time
        self.log = warehouse.table(
            TableSpec(f"logs/{spec.name}", ("load_no", "batch_no"))
        )
        self.table.create(schema)
        if (load := self.log.note("last_load")) and not load["is_stored"]:
            self._store(load, Table.append_unseen)

    def has_taken(self, source: str) -> bool:
        """Return whether the last append came from ``source``, e.g. a micro-batch replayed after a stream restart."""
        return (self.log.note("last_load") or {}).get("source") == source

    def append(
        self,
        df: DataFrame,
        run_at: datetime,
        source: str | None = None,
        taken: DataFrame | None = None,
    ) -> BatchStats:
        """Deduplicate and append rows with new keys, and return statistics for the appended rows.

        Keys in ``taken`` (previously ingested rows) are also skipped, regardless of their partition.
        """
        new_df = deduplicate_rows(self.table.unseen(df))
        keys = self.table.spec.keys
        if taken is not None:
            new_df = skew_safe_join(
                new_df, taken.select(*keys).distinct(), *keys, how="left_anti"
            )
        return self.commit(self.stage(new_df), run_at, source)

    def stage(self, new_df: DataFrame) -> BatchStats:
        """Stage new rows without committing them, and collect their statistics in the same pass."""
        days = F.collect_set(self.table.partition())
        write = partial(self.table.stage, as_files=True)
        # Collect metrics after the last shuffle so that retried tasks are not double-counted.
        return (
            EMPTY_BATCH_STATS
            | run_with_metrics(
                self.table.arranged(new_df),
                write,
                days=days,
                **self._measures(new_df.columns),
            )[1]
        )

    def commit(
        self,
        staged_stats: BatchStats,
        run_at: datetime,
        source: str | None = None,
        size: int | None = None,
    ) -> BatchStats:
        """Commit the staged rows, logging them as one batch or as time-ordered batches of ``size`` rows.

        An empty batch is logged only if it has a ``source``.
        """
        stats = {name: staged_stats[name] for name in EMPTY_BATCH_STATS}
        if stats["rows"] or source:
            load_no = (self.log.note("last_load") or {}).get("number", 0) + 1
            load = {
                "number": load_no,
                "source": source,
                "at": to_epoch_micros(run_at),
                "size": size,
                "figures": stats,
            }
            self.table.mark_changed(staged_stats.get("days", ()))
            self.log.set_note("last_load", load | {"is_stored": False})
            self._store(load, Table.append)
        return stats | {name: from_epoch_micros(stats[name]) for name in _TIME_FIELDS}

    def _store(
        self, load: dict[str, Any], append_log: Callable[[Table, DataFrame], None]
    ) -> None:
        stats = load["figures"]
        if load["size"] and stats["rows"]:
            staged_df = self.table.staged(as_files=True)
            numbered_df = with_row_number(
                staged_df, [], [self._time, *self.table.spec.keys], "_number"
            )
            batches = numbered_df.groupBy(
                F.ceil(F.col("_number") / load["size"]).alias("batch_no")
            )
            batches = batches.agg(
                *(
                    metric.alias(name)
                    for name, metric in self._measures(staged_df.columns).items()
                )
            )
        else:
            stat_columns = {
                name: F.lit(value).cast("long") for name, value in stats.items()
            }
            batches = (
                self.log.spark.range(1, 2, numPartitions=1)
                .toDF("batch_no")
                .withColumns(stat_columns)
            )
        log_df = batches.select(
            F.lit(load["number"]).cast("long").alias("load_no"),
            "batch_no",
            F.lit(load["source"]).cast("string").alias("source"),
            "rows",
            "fields",
            *(F.timestamp_micros(name).alias(name) for name in _TIME_FIELDS),
            F.lit(from_epoch_micros(load["at"])).alias("etl_timestamp"),
        )
        # Write the log first, since its aggregation may read the staged files that are about to be moved.
        append_log(self.log, log_df)
        self.table.append(self.table.staged_files())
        self.log.set_note("last_load", load | {"is_stored": True})

    def _measures(self, columns: Collection[str]) -> dict[str, Column]:
        micros = F.unix_micros(self._time)
        field_count = F.expr(
            " + ".join(f"least(count(`{name}`), 1)" for name in columns)
        )
        return {
            "rows": F.count("*"),
            "fields": field_count,
            "first_time": F.min(micros),
            "last_time": F.max(micros),
        }
