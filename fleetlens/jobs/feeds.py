"""Incremental loads of the audit feed, and the resumable export of the GPS feed."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.predicates import is_driver_event
from fleetlens.jobs import layout
from fleetlens.jobs.intake import Ledger, from_new_files, newly_landed, screened
from fleetlens.jobs.run import Outcome, Run
from fleetlens.operators.columns import (
    create_empty_df,
    union_by_name,
    with_null_columns,
)
from fleetlens.operators.merge import get_first_per_key
from fleetlens.periods import to_epoch_micros
from fleetlens.plans.events import subject
from fleetlens.schemas import SOURCE_SCHEMAS
from fleetlens.session import run_concurrently
from fleetlens.sinks.batches import EMPTY_BATCH_STATS, BatchStats, LoggedTable
from fleetlens.sinks.keyed import KeyTable
from fleetlens.sinks.tables import TableSpec
from fleetlens.sources.pages import read_event_items
from fleetlens.sources.reports import FETCH_ORDER
from fleetlens.storage import run_with_metrics, scratch_tables

# Feed data before this time is unreliable.
FEED_START = datetime(2016, 1, 1, tzinfo=UTC)

EVENT_COLUMNS = (
    "uuid",
    "event",
    "event_timestamp",
    "created_at",
    "modified_at",
    "deleted_at",
    "user_uuid",
    "username",
    "driver_uuid",
    "fleet_controller_uuid",
)

_DEDUP_COLUMNS = ("uuid", "version", "created_at")

# Column order of the GPS export. Downstream consumers depend on it.
GPS_EXPORT_COLUMNS = (
    "datetime",
    "lat",
    "lng",
    "driver",
    "gsm_signal",
    "bearing",
    "battery",
    "ts_milisecond",
    "location_provider",
    "deleted_at",
    "speed",
    "uuid",
    "altitude",
    "accuracy",
    "num_satelites",
    "route",
    "device",
    "shift",
    "created_at",
    "modified_at",
    "network_type",
)


class _EventKind(NamedTuple):
    by_driver: bool
    subject: str
    time: str


# Drivers' phone clocks are unreliable, so driver events use arrival time instead of event time.
_EVENT_KINDS = {
    "controller": _EventKind(
        by_driver=False, subject="delivery", time="event_timestamp"
    ),
    "driver": _EventKind(by_driver=True, subject="route", time="created_at"),
}


def load_events(
    run: Run,
    kind: Literal["controller", "driver"],
    source: Literal["pages", "stored"] = "pages",
    target: str | None = None,
    start: datetime = FEED_START,
    batch_size: int | None = None,
) -> Outcome:
    """Append the controller or driver events after ``start`` that are not yet in the target.

    Events come from the stored feed or from landed pages that this load has not processed. The load resumes by uuid
    rather than by a high-water mark, so it also picks up late events and tied timestamps. Deduplication keeps the
    first occurrence: the first loaded, and within a run the first by ``landed_on`` (if responses have that column)
    and then by fetch order. New events are appended in a single write and logged to ``logs/<target>`` in batches of
    ``batch_size``. A truncated or dropped target is backfilled.
    """
    name = target or f"{kind}_events"
    loader = EventLoad(run, name, {kind: name}, start, batch_size)
    stats = loader.take_stored_feed() if source == "stored" else loader.take_new_pages()
    return run.outcome(
        name,
        loader.targets[kind].table.read().drop("response_id"),
        appended=stats[kind],
    )


def catch_up_events(run: Run) -> Outcome:
    """Load both event kinds from new pages, parsing each page once. The first run also loads the stored feed."""
    loader = EventLoad(run, "events", {kind: f"{kind}_events" for kind in _EVENT_KINDS})
    if loader.ledger.is_blank:
        loader.take_stored_feed()
    stats = loader.take_new_pages()
    return run.outcome("events", loader.together(), **stats)


def event_layout(kind: str, name: str | None = None) -> TableSpec:
    return layout.utc_date_partitioned_spec(
        name or f"{kind}_events", ("uuid",), _EVENT_KINDS[kind].time
    )


def export_tracking_points(
    run: Run, since: datetime | None = None, until: datetime | None = None
) -> Outcome:
    """Append the GPS points that arrived in ``[since, until)`` to the CSV export.

    Reads only the files that no run with the same ``since`` has processed up to ``until``, so points in late-arriving
    files are still exported. Points already in the export are skipped, so run windows may overlap. If all of those
    files were previously processed up to some timestamp, only the uuids of their earlier points are read again.
    """
    source = "tracking_points"
    arrival_time = F.col("created_at")
    stats = EMPTY_BATCH_STATS
    schema = (
        create_empty_df(run.spark, SOURCE_SCHEMAS[source])
        .select(*GPS_EXPORT_COLUMNS)
        .schema
    )
    export = LoggedTable(run.warehouse, layout.GPS_EXPORT, "created_at", schema)
    ledger = Ledger(
        run,
        f"gps_export/{to_epoch_micros(since) if since else 'all'}",
        [export.table],
        append_only=True,
    )
    with from_new_files(run, ledger, source, until) as points_df:
        if points_df is not None:
            points_df = points_df.filter(arrival_time >= since) if since else points_df
            points_df = points_df.filter(arrival_time < until) if until else points_df
            processed_df = None
            if run.sources.path(source) and (watermark := ledger.read_before()):
                # The export cannot match a point without a uuid, so such points are never treated as processed.
                uuid = F.col("uuid")
                processed_df = points_df.filter(
                    (arrival_time < watermark) & (uuid != "")
                )
                points_df = points_df.filter(
                    (arrival_time >= watermark)
                    | arrival_time.isNull()
                    | uuid.isNull()
                    | (uuid == "")
                )
            stats = export.append(
                points_df.select(*GPS_EXPORT_COLUMNS), run.at, taken=processed_df
            )
    return run.outcome(export.table.spec.name, export.table.read(), appended=stats)


class EventLoad:
    """Deduplicates events and appends those after ``start`` to the target for their kind, in batch or streaming jobs.

    All loads share the key table ``keys/events``, which maps each uuid to a hash of the routing columns of its first
    occurrence. A duplicate with different routing values is never loaded, even if the first matched no target.
    """

    def __init__(
        self,
        run: Run,
        job: str,
        targets: Mapping[str, str],
        start: datetime = FEED_START,
        size: int | None = None,
    ) -> None:
        self._run = run
        self._job = job
        self._start = start
        self._size = size
        empty_df = self._typed(
            create_empty_df(run.spark, SOURCE_SCHEMAS["audit_events"])
        )
        self.targets = {
            kind: LoggedTable(
                run.warehouse,
                event_layout(kind, name),
                _EVENT_KINDS[kind].time,
                self._of_kind(empty_df, kind).schema,
            )
            for kind, name in targets.items()
        }
        self._seen = KeyTable(run.warehouse, layout.SEEN_EVENTS)
        self._seen.rows.create(empty_df.select(*_DEDUP_COLUMNS).schema)
        # Pages already processed for one start time or target may contain events for another.
        self.name = "/".join(
            [*dict.fromkeys([job, *targets.values()]), str(to_epoch_micros(start))]
        )
        self.ledger = Ledger(
            run,
            self.name,
            [target.table for target in self.targets.values()],
            append_only=True,
        )

    def take_stored_feed(self) -> dict[str, BatchStats]:
        return self._take(self._run.sources["audit_events"], ["uuid"])

    def take_new_pages(self) -> dict[str, BatchStats]:
        with newly_landed(self._run, self.ledger, "event_page") as pages_df:
            return (
                dict.fromkeys(self.targets, EMPTY_BATCH_STATS)
                if pages_df is None
                else self.take_pages(pages_df)
            )

    def take_pages(
        self,
        pages_df: DataFrame,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
        source: str | None = None,
        uuids: DataFrame | None = None,
    ) -> dict[str, BatchStats]:
        """Load the pages' valid items, optionally filtered by ``narrow``, and quarantine the rejected ones.

        Targets that have already logged a batch from this ``source`` are skipped. Passing the ``uuids`` of all items
        to be loaded avoids scanning the items for the key lookup.
        """
        with scratch_tables(self._run.spark) as materialize:
            arrival_cols = [name for name in pages_df.columns if name == "landed_on"]
            items, quarantine = screened(
                self._run,
                self._job,
                read_event_items(pages_df, *arrival_cols),
                _get_rejected_items,
                materialize,
            )
            valid_df = items.filter(F.col("problem").isNull())
            load = partial(
                self._take,
                narrow(valid_df) if narrow else valid_df,
                [*arrival_cols, *FETCH_ORDER],
                source,
                uuids,
            )
            return run_concurrently(self._run.spark, load, quarantine)[0]

    def together(self) -> DataFrame:
        """Union all targets, with the table name as ``target`` and the delivery or route uuid as ``subject_uuid``."""
        return union_by_name(
            [
                target.table.read().select(
                    "uuid",
                    F.lit(target.table.spec.name).alias("target"),
                    "response_id",
                    *EVENT_COLUMNS[1:],
                    F.col(f"{_EVENT_KINDS[kind].subject}_uuid").alias("subject_uuid"),
                )
                for kind, target in self.targets.items()
            ]
        )

    def _take(
        self,
        raw_df: DataFrame,
        order_by: Sequence[str],
        source: str | None = None,
        uuids: DataFrame | None = None,
    ) -> dict[str, BatchStats]:
        run = self._run
        first_version = F.col("first_version")
        targets = {
            kind: target
            for kind, target in self.targets.items()
            if not (source and target.has_taken(source))
        }
        lookup_keys_df = raw_df if uuids is None else uuids
        seen_df = self._seen.look_up(lookup_keys_df).select(
            "uuid", F.col("version").alias("first_version")
        )
        joined_df = self._typed(raw_df).join(seen_df, "uuid", "left")
        eligible_df = joined_df.filter(
            first_version.isNull() | (first_version == F.col("version"))
        )
        deduped_df = get_first_per_key(eligible_df, ["uuid"], order_by)
        partitions_by_kind = {
            kind: F.collect_set(
                F.when(self._is_of(kind), targets[kind].table.partition())
            )
            for kind in targets
        }
        with scratch_tables(run.spark) as materialize:
            new_key_partitions = F.collect_set(
                F.when(first_version.isNull(), self._seen.rows.partition())
            )
            events_df, metrics = run_with_metrics(
                deduped_df, materialize, new=new_key_partitions, **partitions_by_kind
            )

            def stage_events(kind: str) -> BatchStats:
                return targets[kind].stage(
                    targets[kind].table.unseen(
                        self._of_kind(events_df, kind), metrics.get(kind, [])
                    )
                )

            def append_new_keys() -> None:
                if metrics.get("new"):
                    self._seen.append(
                        events_df.filter(first_version.isNull()).select(
                            *_DEDUP_COLUMNS
                        ),
                        metrics["new"],
                    )

            _, *staged = run_concurrently(
                run.spark,
                append_new_keys,
                *(partial(stage_events, kind) for kind in targets),
            )
        commits = (
            partial(target.commit, stats, run.at, source, self._size)
            for target, stats in zip(targets.values(), staged)
        )
        return dict(zip(targets, run_concurrently(run.spark, *commits)))

    def _is_of(self, kind: str) -> Column:
        return (is_driver_event() == _EVENT_KINDS[kind].by_driver) & (
            F.col(_EVENT_KINDS[kind].time) > self._start
        )

    def _of_kind(self, events_df: DataFrame, kind: str) -> DataFrame:
        extra_cols = (
            f"{_EVENT_KINDS[kind].subject}_uuid",
            F.lit(self._run.at).alias("etl_timestamp"),
            "response_id",
        )
        return events_df.filter(self._is_of(kind)).select(*EVENT_COLUMNS, *extra_cols)

    @staticmethod
    def _typed(raw_df: DataFrame) -> DataFrame:
        routing_struct = F.struct(
            "event",
            *(
                F.unix_micros(kind.time).alias(kind.time)
                for kind in _EVENT_KINDS.values()
            ),
        )
        derived_cols = {
            f"{kind.subject}_uuid": subject(kind.subject)
            for kind in _EVENT_KINDS.values()
        }
        derived_cols["version"] = F.xxhash64(F.to_json(routing_struct))
        return (
            with_null_columns(raw_df, {"response_id": "bigint"})
            .withColumns(derived_cols)
            .drop("metadata")
        )


def _get_rejected_items(items: DataFrame) -> DataFrame:
    return items.filter(F.col("problem").isNotNull()).select(
        *FETCH_ORDER, "problem", "content"
    )
