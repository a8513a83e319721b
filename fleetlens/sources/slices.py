"""Extract reports in time slices: one request per fleet and hour for deliveries, per fleet and day for shifts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import business_hour_start
from fleetlens.periods import DayRange
from fleetlens.rules import DAY_START_HOUR, TRIAL_FLEETS
from fleetlens.sources.reports import DELIVERY_REPORT, SHIFT_REPORT, ReportLayout
from fleetlens.storage import materialize

SLICE_KEY = ["endpoint", "fleet_uuid", "slice_start"]

# Takes the slices to fetch and returns zero or more responses per slice, in the landed response schema.
SliceSource = Callable[[DataFrame], DataFrame]


def is_slice_of(layout: ReportLayout, days: DayRange) -> Column:
    """Check whether a response from the layout's endpoint was requested for a slice within ``days``."""
    return days.holds_local(
        F.col("slice_start"), DAY_START_HOUR if layout == DELIVERY_REPORT else 0
    )


def due_slices(
    fleets_df: DataFrame, days: DayRange, skipped_fleets: Sequence[str] = TRIAL_FLEETS
) -> DataFrame:
    """Generate all slices to fetch for ``days``.

    Skipped fleets have no delivery reports, but still get shift slices because their shifts are paid.
    """
    day = F.col("day")
    fleet_days_df = fleets_df.select(
        F.col("uuid").alias("fleet_uuid"),
        "backend_name",
        F.explode(F.sequence(F.lit(days.first), F.lit(days.last))).alias("day"),
    )
    hourly_df = (
        fleet_days_df.where(~F.col("backend_name").isin(*skipped_fleets))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            F.lit(DELIVERY_REPORT.endpoint),
            "fleet_uuid",
            business_hour_start(day, F.col("hour")),
        )
    )
    daily_df = fleet_days_df.select(
        F.lit(SHIFT_REPORT.endpoint), "fleet_uuid", day.cast("timestamp_ntz")
    )
    return hourly_df.union(daily_df).toDF(*SLICE_KEY)


def landed_source(responses_df: DataFrame) -> SliceSource:
    """Create a source that returns previously fetched report responses."""
    reports_df = responses_df.where(
        F.col("endpoint").isin(DELIVERY_REPORT.endpoint, SHIFT_REPORT.endpoint)
    )
    return lambda slices_df: reports_df


def fetching_source(
    fetch: Callable[[str, str, datetime], tuple[int, str | None]],
    fetched_at: datetime,
    connections: int = 16,
) -> SliceSource:
    """Create a source that calls ``fetch(endpoint, fleet_uuid, slice_start)`` for each slice's HTTP status and body.

    Requests are distributed across ``connections`` tasks. If a call raises, its response has a null status and the
    error as its body. Responses are materialized, so rereading them does not repeat any request. If the slices have
    a ``request_id`` column, it is used as the ``response_id``.
    """

    def try_fetch(
        endpoint: str, fleet_uuid: str, slice_start: pd.Timestamp
    ) -> tuple[int | None, str | None]:
        try:
            return fetch(endpoint, fleet_uuid, slice_start.to_pydatetime())
        except Exception as error:
            return None, repr(error)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.itertuples(index=False):
                yield pd.DataFrame(
                    [(*request, *try_fetch(*request[:3]))],
                    columns=[*batch, "http_status", "body"],
                )

    def fetch_slices(df: DataFrame) -> DataFrame:
        response_id = (
            F.col("request_id")
            if "request_id" in df.columns
            else F.xxhash64(*SLICE_KEY, F.lit(fetched_at))
        )
        requests_df = df.select(
            *SLICE_KEY, response_id.alias("response_id")
        ).repartition(connections, *SLICE_KEY)
        responses_df = requests_df.mapInPandas(
            fetch_partition,
            f"{requests_df.schema.toDDL()}, http_status int, body string",
        )
        metadata_cols = {
            "fetched_at": F.lit(fetched_at),
            "request_cursor": F.lit(None).cast("string"),
        }
        return materialize(responses_df.withColumns(metadata_cols))

    return fetch_slices
