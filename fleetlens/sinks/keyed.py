"""Narrow key lookup tables that use Bloom filters to prune daily partitions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.key_filters import (
    build_bloom_filters,
    find_candidate_partitions,
)
from fleetlens.session import run_concurrently
from fleetlens.sinks.tables import Table, TableSpec
from fleetlens.sinks.warehouse import Warehouse

_SMALL_FILE_BYTES = 8 << 20


class KeyTable:
    """An append-only table of ``rows`` partitioned by day, with Bloom ``filters`` on each partition's keys.

    Partitions whose filters are still being written are never pruned, so a failure cannot cause false negatives. If
    any filter file is lost, pruning is disabled entirely until the next append or compaction rebuilds the filters.
    """

    def __init__(
        self, warehouse: Warehouse, spec: TableSpec, as_writer: bool = True
    ) -> None:
        specs = spec, TableSpec(f"filters/{spec.name}")
        self.rows, self.filters = (
            (
                warehouse.table(s)
                if as_writer
                else Table(warehouse.spark, warehouse.root, s)
            )
            for s in specs
        )
        [self._key] = spec.keys

    def append(self, rows: DataFrame, days: Collection[str] | None = None) -> None:
        """Append rows and backfill any filters missing after a failure. Pass the rows' ``days`` if already known."""
        unindexed_days = self._unfiltered()
        to_index_df = (
            rows.unionByName(self.rows.read(unindexed_days))
            if unindexed_days and self.rows.exists()
            else rows
        )
        self.filters.set_note(
            "unfiltered",
            sorted(unindexed_days.union(days or self.rows.partitions_of(rows))),
        )
        filters_df = self._filters_of(to_index_df)
        run_concurrently(
            self.rows.spark,
            lambda: self.filters.append(filters_df),
            lambda: self.rows.append(rows),
        )
        self._trust_filters()

    def replace(self, rows: DataFrame) -> None:
        """Rebuild the table and its filters from ``rows``. The ``opened`` flag is unset until this completes."""
        self.rows.set_note("opened", None)
        filters_df = self._filters_of(rows)
        run_concurrently(
            self.rows.spark,
            lambda: self.filters.replace(filters_df),
            lambda: self.rows.replace(rows),
        )
        self._trust_filters()
        self.rows.set_note("opened", True)

    def days_with(self, keys_df: DataFrame) -> set[str]:
        """Return the days that may contain any of the given distinct keys, using only the Bloom filters."""
        days = self._unfiltered()
        return (
            days | find_candidate_partitions(self.filters.read(), keys_df, self._key)
            if self.filters.has_files()
            else days
        )

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``lookup_df``."""
        keys_df = lookup_df.select(self._key).distinct()
        return self.rows.read(self.days_with(keys_df)).join(
            keys_df, self._key, "left_semi"
        )

    def compact(self, max_small_files: int) -> list[str]:
        """Compact the daily partitions that have too many small files, and return those days.

        Also rebuilds their Bloom filters, so a key is checked against only one per day, and backfills missing filters.
        """

        def find_fragmented_partitions(table: Table) -> list[str]:
            sizes = {
                partition: table.file_sizes(partition)
                for partition in sorted(table.stored_partitions())
            }
            return [
                p
                for p in sizes
                if sum(size < _SMALL_FILE_BYTES for size in sizes[p]) > max_small_files
            ]

        if days := find_fragmented_partitions(self.rows):
            self.rows.replace_partitions(self.rows.read(days), days)
        reindex_days = self._unfiltered().union(days) & self.rows.stored_partitions()
        if reindex_days or find_fragmented_partitions(self.filters):
            filters_df = self._filters_of(self.rows.read(reindex_days))
            if self.filters.has_files():
                filters_df = filters_df.unionByName(
                    self.filters.read().filter(~F.col("partition").isin(reindex_days))
                )
            self.filters.replace(filters_df)
            self._trust_filters()
        return days

    def _unfiltered(self) -> set[str]:
        days = set(self.filters.note("unfiltered") or ())
        return days if self._has_all_filters() else days | self.rows.stored_partitions()

    def _has_all_filters(self) -> bool:
        if (
            not (saved_state := self.filters.note("complete"))
            or not self.filters.has_files()
        ):
            return False
        return (
            self.filters.identity() == saved_state["identity"]
            and self.filters.size() >= saved_state["size"]
        )

    def _trust_filters(self) -> None:
        self.filters.set_note(
            "complete",
            {"identity": self.filters.identity(), "size": self.filters.size()},
        )
        self.filters.set_note("unfiltered", None)

    def _filters_of(self, rows: DataFrame) -> DataFrame:
        return build_bloom_filters(rows, self._key, self.rows.partition())
