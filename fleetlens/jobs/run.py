"""Run context and result types shared by all jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.jobs.layout import DELIVERIES
from fleetlens.plans.deliveries import wide_view
from fleetlens.session import run_concurrently
from fleetlens.sinks.tables import Table, TableSpec
from fleetlens.sinks.warehouse import Warehouse
from fleetlens.sources.catalog import Sources

log = logging.getLogger("fleetlens")


class BadInput(ValueError):
    """Raised in strict mode for input that would otherwise only be quarantined."""


def raise_on_bad_input(job: str, rejected_df: DataFrame) -> None:
    """Raise ``BadInput`` on rejected input, ignoring failed requests because the next nightly run retries them."""
    if (
        bad_row := rejected_df.filter(F.col("problem") != "failed")
        .drop("content")
        .first()
    ):
        raise BadInput(f"Bad input for {job}: {bad_row.asDict()}")


@dataclass(frozen=True)
class Outcome:
    """A job's lazily evaluated output DataFrame and its metrics."""

    rows: DataFrame
    figures: Mapping[str, Any]


@dataclass(frozen=True)
class Run:
    """A job's sources, warehouse and logical run timestamp. Jobs never read the system clock.

    ``fleets_version`` is the stored version of the source fleets table, set by a job for the jobs it calls.
    """

    sources: Sources
    warehouse: Warehouse
    at: datetime
    fleets_version: int | None = None

    def __post_init__(self) -> None:
        if self.at.tzinfo is None:
            raise ValueError("The run time needs a time zone")

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    @property
    def today(self) -> date:
        return self.at.date()

    def current_sources(self) -> Sources:
        """Return the sources, substituting the warehouse's delivery table once it has been loaded."""
        loaded_df = self.warehouse.read(DELIVERIES)
        return (
            self.sources
            if loaded_df is None
            else self.sources.with_tables(deliveries=wide_view(loaded_df))
        )

    def deliveries(self) -> DataFrame:
        return self.current_sources()["deliveries"]

    def table(self, spec: TableSpec) -> Table:
        return self.warehouse.table(spec)

    def snapshot(self, name: str, rows: DataFrame) -> DataFrame:
        return self.warehouse.append_snapshot(name, rows, self.at)

    def quarantine(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Append rejected rows, each with its ``problem``, to the history table ``quarantine/<name>``."""
        return self.snapshot(f"quarantine/{name}", rejected_df)

    def with_quarantine(
        self,
        name: str,
        rejected_df: DataFrame,
        action: Callable[[], Any],
        strict: bool = False,
    ) -> Any:
        """Run ``action`` concurrently with the quarantine write and return its result.

        In ``strict`` mode, write the quarantine first and raise on bad input before running ``action``.
        """
        if not strict:
            return run_concurrently(
                self.spark, action, lambda: self.quarantine(name, rejected_df)
            )[0]
        raise_on_bad_input(name, self.quarantine(name, rejected_df))
        return action()

    def outcome(self, subject: str, rows: DataFrame, **figures: Any) -> Outcome:
        log.info("%s done: %s", subject, figures)
        return Outcome(rows, figures)
