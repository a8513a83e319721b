"""The warehouse: a root directory for the tables, snapshots, extracts and exports that jobs maintain."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.periods import to_epoch_micros
from fleetlens.sinks.tables import Table, TableSpec


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under a root directory that must be accessible to all executors."""

    spark: SparkSession
    root: str

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, completing any interrupted swap."""
        table = Table(self.spark, self.root, spec)
        table.finish_swap()
        return table

    def read(self, spec: TableSpec) -> DataFrame | None:
        """Read a table maintained by another job, or return None if it has no data yet."""
        table = Table(self.spark, self.root, spec)
        return table.read() if table.has_files() else None

    def read_named(self, name: str) -> DataFrame | None:
        """Like :meth:`read`, but look up the table by name and use its stored layout."""
        layout = (
            Table(self.spark, self.root, TableSpec(name)).note("layout")
            or TableSpec(name).layout
        )
        df = self.read(TableSpec(name, file_format=layout["file_format"]))
        return (
            df.drop(layout["partition_by"])
            if df is not None and layout["derived"]
            else df
        )

    def history(self, name: str) -> Table:
        """Open a history table of timestamped snapshots, with one partition per run."""
        return self.table(
            TableSpec(
                name,
                partition_by="snapshot",
                derive=lambda: F.unix_micros("etl_timestamp"),
            )
        )

    def append_snapshot(self, name: str, df: DataFrame, run_at: datetime) -> DataFrame:
        """Append a snapshot with an ``etl_timestamp`` column to a history table, and return the stored rows.

        A rerun overwrites only that run's snapshot.
        """
        table = self.history(name)
        run_partition = [str(to_epoch_micros(run_at))]
        table.replace_partitions(
            df.withColumn("etl_timestamp", F.lit(run_at)), run_partition
        )
        return table.read(run_partition)

    def extract(
        self, name: str, read_source: Callable[[], DataFrame], offline: bool = False
    ) -> DataFrame:
        """Save the result of ``read_source`` as an extract and return the saved copy.

        ``offline`` reads the last complete extract without querying the source, and raises if there is none.
        """
        table = self.table(TableSpec(f"extracts/{name}"))
        if not offline:
            table.replace(read_source())
            table.set_note("complete", True)
        elif not table.note("complete"):
            raise FileNotFoundError(f"There is no saved extract at {table.path}")
        return table.read()

    def export_csv(
        self, name: str, df: DataFrame, headers: Mapping[str, str] | None = None
    ) -> str:
        """Overwrite the CSV export ``exports/<name>`` and return its path. ``headers`` selects and renames columns."""
        table = self.table(TableSpec(f"exports/{name}", file_format="csv"))
        table.replace(
            df.select(
                [F.col(column).alias(header) for column, header in headers.items()]
            )
            if headers
            else df
        )
        return table.path
