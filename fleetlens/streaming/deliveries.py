"""Streaming hourly demand, updated as new and corrected delivery reports arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.jobs import whereabouts
from fleetlens.jobs.layout import month_partitioned_spec
from fleetlens.jobs.run import Outcome, Run
from fleetlens.operators.columns import create_empty_df
from fleetlens.operators.merge import get_last_per_key
from fleetlens.plans.deliveries import delivery_records
from fleetlens.plans.demand import compute_sparse_hourly_demand
from fleetlens.schemas import DELIVERY_COLUMNS, SOURCE_SCHEMAS
from fleetlens.sinks.keyed import KeyTable
from fleetlens.sinks.tables import TableSpec
from fleetlens.sources.reports import FETCH_ORDER, filter_accepted
from fleetlens.storage import scratch_tables
from fleetlens.streaming.runner import consume

LIVE_DELIVERIES = TableSpec("live/deliveries", ("delivery_uuid",), "gastronomic_day")
LIVE_DELIVERY_INDEX = replace(LIVE_DELIVERIES, name="live/keys/deliveries")
LIVE_HOURS = month_partitioned_spec(
    "live/hourly_deliveries",
    ("fleet_backend_name", "actual_datetime"),
    "gastronomic_day",
)


def stream_hourly_deliveries(
    run: Run, files_per_batch: int | None = None, every_seconds: int | None = None
) -> Outcome:
    """Upsert the latest state of each reported delivery and update the hourly counts.

    Stored rows include their fetch order, so a late-arriving older report never overwrites a newer one.
    """
    deliveries = run.table(LIVE_DELIVERIES)
    hourly_counts = run.table(LIVE_HOURS)
    delivery_index = KeyTable(run.warehouse, LIVE_DELIVERY_INDEX)

    def get_latest_records(records: DataFrame) -> DataFrame:
        return get_last_per_key(records, ["delivery_uuid"], FETCH_ORDER).select(
            *DELIVERY_COLUMNS, *FETCH_ORDER
        )

    def process_batch(responses: DataFrame, _: int) -> None:
        with scratch_tables(run.spark) as materialize:
            current = materialize(
                get_latest_records(
                    filter_accepted(delivery_records(responses, run.sources["fleets"]))
                )
            )
            # A corrected creation time can move a delivery to another partition, so rewrite its old one too.
            days = deliveries.partitions_of(current) | whereabouts.find_candidate_days(
                delivery_index, deliveries, current
            )
            delivery_index.append(whereabouts.build_index_rows(current), days)
            if deliveries.exists():
                stored = deliveries.read(days)
                ids = current.select("delivery_uuid")
                upserted = get_latest_records(
                    current.unionByName(stored.join(ids, "delivery_uuid", "left_semi"))
                )
                current = upserted.unionByName(
                    stored.join(ids, "delivery_uuid", "left_anti")
                )
            # Write the counts first because they read the files that the partition overwrite replaces.
            hourly_counts.replace_where(
                compute_sparse_hourly_demand(current),
                F.col("gastronomic_day").cast("string").isin(days),
            )
            deliveries.replace_partitions(current, days)

    hourly_counts.create(
        compute_sparse_hourly_demand(
            create_empty_df(run.spark, SOURCE_SCHEMAS["deliveries"])
        ).schema
    )
    consume(
        run,
        "hourly_deliveries",
        run.sources.stream("backend_responses", files_per_batch),
        process_batch,
        every_seconds,
    )
    return run.outcome(hourly_counts.spec.name, hourly_counts.read())
