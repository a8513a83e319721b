"""Sandbox contexts for running jobs against a new, empty warehouse."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from fleetlens.jobs.run import Run
from fleetlens.sinks.warehouse import Warehouse
from fleetlens.sources.catalog import Sources
from fleetlens.storage import new_shared_path

# Run timestamps: the mornings after the last stored day and the last landed response, respectively.
STORED_AT = datetime(2016, 3, 1, 9, tzinfo=UTC)
LANDED_AT = datetime(2016, 3, 14, 9, tzinfo=UTC)


def create_sandbox_run(
    spark: SparkSession, data_dir: str, run_time: datetime = LANDED_AT
) -> Run:
    """Create a run context that reads ``data_dir`` and writes to an isolated warehouse in the shared directory."""
    return Run(
        Sources(spark, data_dir), Warehouse(spark, new_shared_path(spark)), run_time
    )
