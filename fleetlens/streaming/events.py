"""Streaming jobs for the audit feed: event routing, live counts and assignment matching."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import SECOND, utc_date, utc_hour_start
from fleetlens.jobs import whereabouts
from fleetlens.jobs.layout import DELIVERY_INDEX, utc_date_partitioned_spec
from fleetlens.jobs.run import Outcome, Run
from fleetlens.operators.columns import create_empty_df, union_by_name
from fleetlens.operators.joins import skew_safe_join
from fleetlens.plans import events
from fleetlens.rules import ASSIGN_DELIVERY, ASSIGN_TO_DRIVER
from fleetlens.session import run_concurrently
from fleetlens.sinks.keyed import KeyTable
from fleetlens.sinks.tables import Table, TableSpec
from fleetlens.storage import scratch_tables
from fleetlens.streaming.runner import consume, read_spans, merge_time_spans

ROUTED_EVENTS = {
    "controller_events": utc_date_partitioned_spec(
        "live/controller_events", ("uuid",), "created_at"
    ),
    "driver_events": utc_date_partitioned_spec(
        "live/driver_events", ("uuid",), "created_at"
    ),
    "rejected": TableSpec("quarantine/live_events", ("uuid",)),
}
STORED_DELIVERY_INDEX = replace(DELIVERY_INDEX, name="live/keys/stored_deliveries")
COUNTED_EVENTS = utc_date_partitioned_spec(
    "live/counted_events", ("event_uuid",), "hour_start"
)
EVENT_COUNTS = TableSpec(
    "live/event_counts",
    partition_by="month",
    derive=lambda: F.trunc(utc_date(F.col("hour_start")), "month"),
)
ASSIGNMENT_CLICKS = utc_date_partitioned_spec(
    "live/assignment_clicks", ("event_uuid",), "event_timestamp"
)
ASSIGNMENT_MATCHES = utc_date_partitioned_spec(
    "live/assignment_matches", ("request_uuid", "answer_uuid"), "requested_at"
)


def stream_event_split(
    run: Run, files_per_batch: int | None = None, every_seconds: int | None = None
) -> Outcome:
    """Route each audit event to the controller, driver or quarantine table, skipping duplicates."""
    feed = run.sources.stream("audit_events", files_per_batch)
    tables = {target: run.table(spec) for target, spec in ROUTED_EVENTS.items()}
    for table in tables.values():
        table.create(events.route_events(feed).schema)

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_tables(run.spark) as materialize:
            routed = materialize(events.route_events(batch))
            events_by_table = {
                table: routed.filter(F.col("target") == target)
                for target, table in tables.items()
            }
            run_concurrently(
                run.spark,
                *(
                    partial(Table.append_unseen, *args)
                    for args in events_by_table.items()
                ),
            )

    consume(run, "event_split", feed, process_batch, every_seconds)
    return run.outcome(
        "event split",
        union_by_name([table.read() for table in tables.values()]).drop("created_at"),
    )


def stream_event_counts(
    run: Run, files_per_batch: int | None = None, every_seconds: int | None = None
) -> Outcome:
    """Maintain controller event counts per UTC hour, fleet and event name.

    Each hour in a batch is recomputed from all events seen so far. Fleets are looked up in the delivery index
    maintained by the load jobs or, until that exists, in a narrow snapshot built when the stream starts.
    """
    feed = run.sources.stream("audit_events", files_per_batch)
    seen_events = run.table(COUNTED_EVENTS)
    counts = run.table(EVENT_COUNTS)
    delivery_index = KeyTable(run.warehouse, DELIVERY_INDEX, as_writer=False)
    fallback_index = KeyTable(run.warehouse, STORED_DELIVERY_INDEX)
    if not delivery_index.rows.note("opened"):
        fallback_index.replace(whereabouts.build_index_rows(run.deliveries()))

    def get_enriched_clicks(batch: DataFrame) -> DataFrame:
        clicks = events.get_controller_clicks(
            batch.filter(F.col("event_timestamp").isNotNull())
        )
        delivery_ids = batch.select(events.subject("delivery").alias("delivery_uuid"))
        fleets = whereabouts.lookup_fleets(
            delivery_index if delivery_index.rows.note("opened") else fallback_index,
            delivery_ids,
        )
        return clicks.join(fleets, "delivery_uuid", "left").select(
            "event_uuid",
            utc_hour_start(F.col("event_timestamp")).alias("hour_start"),
            "fleet",
            "event",
        )

    def count_events(clicks: DataFrame) -> DataFrame:
        return clicks.groupBy("hour_start", "fleet", "event").agg(
            F.count("*").alias("event_count")
        )

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_tables(run.spark) as materialize:
            incoming = materialize(get_enriched_clicks(batch))
            hours = incoming.select("hour_start").distinct()
            new_events = seen_events.unseen(incoming)
            events_to_count = skew_safe_join(
                seen_events.read_around(incoming), hours, "hour_start"
            ).unionByName(new_events)
            write_counts = partial(
                counts.replace_groups, count_events(events_to_count), ["hour_start"]
            )
            run_concurrently(
                run.spark, lambda: seen_events.append(new_events), write_counts
            )

    empty_clicks = get_enriched_clicks(create_empty_df(run.spark, feed.schema))
    seen_events.create(empty_clicks.schema)
    counts.create(count_events(empty_clicks).schema)
    consume(run, "event_counts", feed, process_batch, every_seconds)
    return run.outcome(counts.spec.name, counts.read())


def stream_assignment_matches(
    run: Run,
    within_seconds: int = 300,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> Outcome:
    """Match each assign-delivery click to the assign-to-driver clicks that follow within ``within_seconds``.

    Unmatched requests are stored as unanswered. Each batch rematches its deliveries' requests on the affected
    days, so an answer may arrive days late or before its request.
    """
    feed = run.sources.stream("audit_events", files_per_batch)
    seen_clicks = run.table(ASSIGNMENT_CLICKS)
    matches = run.table(ASSIGNMENT_MATCHES)
    window_micros = within_seconds * SECOND

    def get_assignment_clicks(batch: DataFrame) -> DataFrame:
        assignment_events = batch.filter(
            F.col("event").isin(ASSIGN_DELIVERY, ASSIGN_TO_DRIVER)
        )
        clicks = events.get_controller_clicks(
            assignment_events, "fleet_controller_uuid"
        )
        return clicks.dropna(subset=["delivery_uuid", "event_timestamp"])

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_tables(run.spark) as materialize:
            incoming = materialize(get_assignment_clicks(batch))
            new_clicks = seen_clicks.unseen(incoming)
            # A click affects requests up to one window before it, whose answers come up to one window later.
            click_spans = merge_time_spans(
                incoming,
                ["delivery_uuid"],
                "event_timestamp",
                "event_timestamp",
                2 * within_seconds,
            )
            spans = materialize(click_spans).select(
                "delivery_uuid",
                F.timestamp_micros(F.unix_micros("since") - window_micros).alias(
                    "since"
                ),
                F.col("until").alias("last_request"),
                F.timestamp_micros(F.unix_micros("until") + window_micros).alias(
                    "until"
                ),
            )
            upper_bound = F.when(
                F.col("event") == ASSIGN_DELIVERY, F.col("last_request")
            ).otherwise(F.col("until"))
            in_range = F.col("event_timestamp").between(F.col("since"), upper_bound)
            stored_clicks = skew_safe_join(
                read_spans(seen_clicks, spans), spans, "delivery_uuid"
            ).filter(in_range)
            new_matches = events.match_assignment_clicks(
                stored_clicks.select(new_clicks.columns).unionByName(new_clicks),
                within_seconds,
            )
            run_concurrently(
                run.spark,
                lambda: seen_clicks.append(new_clicks),
                lambda: matches.replace_groups(new_matches, ["request_uuid"]),
            )

    seen_clicks.create(get_assignment_clicks(feed).schema)
    matches.create(
        events.match_assignment_clicks(
            get_assignment_clicks(feed), within_seconds
        ).schema
    )
    consume(run, "assignment_matches", feed, process_batch, every_seconds)
    return run.outcome(matches.spec.name, matches.read())
