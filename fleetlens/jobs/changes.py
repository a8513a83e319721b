"""Changelog of the deliveries table, used to maintain the rollups incrementally."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.jobs import layout
from fleetlens.jobs.run import Run
from fleetlens.plans.demand import ROLLUP_INPUT_COLUMNS
from fleetlens.sinks.tables import Table

# Takes signed change rows and the affected dates. Returns the updated rollup rows and the partitions to overwrite.
Revision = Callable[[DataFrame, set[date]], tuple[DataFrame, Collection[str]]]


class DeliveryChanges:
    """Versioned changelog of rows deleted from (``sign`` -1) and inserted into (+1) the deliveries table.

    A load writes its changes first, and they are committed once the deliveries table reaches that version. A table's
    version is committed together with its rows, so an interruption cannot lose a change or apply it to a rollup twice.
    """

    def __init__(self, run: Run) -> None:
        self._deliveries = run.table(layout.DELIVERIES)
        self._changes = run.table(layout.DELIVERY_CHANGES)
        self.version: int = self._deliveries.note("version") or 0

    def publish(self, changes_df: DataFrame, days: Collection[str]) -> dict[str, int]:
        """Write the next version's changes and return the version metadata to commit with the deliveries."""
        version = self.version + 1
        changelog_df = changes_df.withColumnRenamed(
            "fleet_backend_name", "fleet"
        ).select("sign", *ROLLUP_INPUT_COLUMNS)
        self._changes.replace_partitions(
            changelog_df.withColumn("version", F.lit(version)), [str(version)]
        )
        self._changes.set_note(f"days-{version}", sorted(days))
        return {"version": version}

    def start_over(self) -> None:
        """Bump the version without a changelog entry to force rollup rebuilds. Call before overwriting deliveries."""
        self._changes.set_note(f"days-{self.version + 1}", None)
        self._deliveries.set_note("version", self.version + 1)

    def is_current(self, rollup: Table) -> bool:
        return (
            self.version > 0
            and rollup.note("version") == self.version
            and rollup.has_files()
        )

    def catch_up(
        self, rollup: Table, rebuild: Callable[[], DataFrame], apply_changes: Revision
    ) -> None:
        """Apply pending changes to a rollup, or rebuild it if the changelog cannot bring it to the current version."""
        if self.is_current(rollup):
            return
        applied_version = rollup.note("version") if rollup.has_files() else None
        pending_versions = (
            range(applied_version + 1, self.version + 1) if applied_version else ()
        )
        days_per_version = [
            self._changes.note(f"days-{version}") for version in pending_versions
        ]
        version_partitions = set(map(str, pending_versions))
        if (
            not days_per_version
            or None in days_per_version
            or not version_partitions <= self._changes.stored_partitions()
        ):
            rollup.set_note("version", None)
            rollup.mark_changed(None)
            rollup.replace(rebuild())
            rollup.set_note("version", self.version)
            return
        days = set().union(*days_per_version)
        rollup.mark_changed(days)
        updated_df, partitions = apply_changes(
            self._changes.read(version_partitions), set(map(date.fromisoformat, days))
        )
        rollup.replace_partitions(
            updated_df, partitions, notes={"version": self.version}
        )
