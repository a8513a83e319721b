"""Exactly-once ingestion: ledgers that track processed input, and quarantine tables for rejected records.

Progress does not depend on wall-clock time, so restarting a job at any later time produces the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.times import utc_date
from fleetlens.jobs.layout import utc_date_partitioned_spec
from fleetlens.jobs.run import Run
from fleetlens.periods import from_epoch_micros, within_utc_dates
from fleetlens.sinks.tables import Table, TableSpec
from fleetlens.storage import Materializer, run_with_metrics

_MOST_BATCHES_READ = 64


class Ledger:
    """Tracks the input a job has loaded into its ``targets``, as numbered batches in the table ``ledgers/<name>``.

    Closing a batch commits it. The ledger is invalidated if a target is dropped or replaced, or shrinks despite being
    ``append_only``; a new, empty ``generation`` then starts. Committed batches are periodically compacted into one,
    so a job opens few files no matter how often it has run.
    """

    def __init__(
        self,
        run: Run,
        name: str,
        targets: Sequence[Table] = (),
        append_only: bool = False,
    ) -> None:
        self._run = run
        self._name = name
        self._targets = targets
        self._append_only = append_only
        self._table = run.table(
            TableSpec(f"ledgers/{name}", partition_by="batch", rebalanced=False)
        )
        state = self._table.note("closed") or {
            "generation": 0,
            "next": 0,
            "targets": None,
        }
        self.generation = state["generation"]
        self._next = state["next"]
        self._first = state.get("first", self.generation)
        if not self._targets_hold(state["targets"]):
            for target in targets:
                target.mark_changed(None)
            self.generation = self._first = self._next + 1
            self.close()

    @property
    def is_blank(self) -> bool:
        return self._next == self.generation

    def of_files(self) -> Ledger:
        """Return the companion ledger that tracks source files."""
        return Ledger(
            self._run, f"{self._name}.files", self._targets, self._append_only
        )

    def propose(
        self,
        entries_df: DataFrame,
        keys: Sequence[str],
        committed_filter: Callable[[], Column] | None,
        summary_col: Column,
    ) -> tuple[DataFrame, list[Any]]:
        """Anti-join the entries on ``keys`` against committed ones and write the result as the open batch.

        ``committed_filter`` restricts which committed entries are compared. Returns the new entries and the distinct
        values of ``summary_col``. Overwrites any open batch left by an interrupted job.
        """
        if not self.is_blank and self._table.has_files():
            if self._next - self._first > _MOST_BATCHES_READ:
                self._fold()
            committed_df = self._closed()
            entries_df = entries_df.join(
                (
                    committed_df.filter(committed_filter())
                    if committed_filter
                    else committed_df
                ),
                list(keys),
                "left_anti",
            )
        _, metrics = run_with_metrics(
            entries_df, self._write_open, values=F.collect_set(summary_col)
        )
        return self._table.read([str(self._next)]), metrics.get("values", [])

    def read_before(self) -> datetime | None:
        """Return the lowest committed watermark of the files just proposed by :func:`from_new_files`.

        Returns None if there are no such files or any of them has no watermark.
        """
        if self.is_blank:
            return None
        entries_df = self._table.read(set(map(str, range(self._first, self._next + 1))))
        is_open = F.col("batch") == self._next
        files_df = entries_df.groupBy(
            entries_df.drop("read_until", "batch").columns
        ).agg(
            F.bool_or(is_open).alias("is_open"),
            F.max(F.when(~is_open, F.unix_micros("read_until"))).alias("until"),
        )
        min_watermark_row = (
            files_df.filter("is_open").orderBy(F.asc_nulls_first("until")).first()
        )
        return from_epoch_micros(min_watermark_row.until) if min_watermark_row else None

    def close(self) -> None:
        """Commit the open batch."""
        self._next += 1
        state = {
            "generation": self.generation,
            "first": self._first,
            "next": self._next,
            "targets": self._marks(),
        }
        self._table.set_note("closed", state)

    def _closed(self) -> DataFrame:
        return self._table.read(set(map(str, range(self._first, self._next))))

    def _write_open(self, entries_df: DataFrame) -> None:
        self._table.replace_partitions(
            entries_df.withColumn("batch", F.lit(self._next)), [str(self._next)]
        )

    def _fold(self) -> None:
        """Compact the committed batches into a new batch that supersedes them on commit."""
        self._write_open(self._closed())
        self._first = self._next
        self.close()

    def _marks(self) -> list[tuple[str | None, int]]:
        return [
            (target.identity(), target.size() if self._append_only else 0)
            for target in self._targets
        ]

    def _targets_hold(self, saved_states: list | None) -> bool:
        current_states = self._marks()
        return saved_states is not None and all(
            new[0] == old[0] and new[1] >= old[1]
            for new, old in zip(current_states, saved_states)
        )


@contextmanager
def from_new_files(
    run: Run, ledger: Ledger, source: str, until: datetime | None = None
) -> Iterator[DataFrame | None]:
    """Yield the rows from source files that are new or modified according to the ledger, or None if there are none.

    On successful exit, the files are committed as processed up to ``until``, or in full if it is not set. No other
    files are opened. A source that is not configured by path has no files to track and is yielded in full.
    """
    files_df = run.sources.files(source)
    if files_df is None:
        yield run.sources[source]
        return
    cutoff = F.lit(until).cast("timestamp")
    read_until = F.col("read_until")
    _, path_hashes = ledger.propose(
        files_df.withColumn("read_until", cutoff),
        files_df.columns,
        lambda: read_until.isNull() | (read_until >= cutoff),
        F.xxhash64("file_path"),
    )
    # Spark pushes filters on this metadata column down to the file listing.
    is_new = f"xxhash64(_metadata.file_path) IN ({', '.join(map(str, path_hashes))})"
    yield run.sources[source].filter(is_new) if path_hashes else None
    ledger.close()


@contextmanager
def newly_landed(run: Run, ledger: Ledger, endpoint: str) -> Iterator[DataFrame | None]:
    """Yield the endpoint's unprocessed responses, including late arrivals, or None if there are none.

    On successful exit, they are committed to the ledger. Ids are read only from new files and compared only with those
    fetched on the same days. Bodies are read only for days with a new id.
    """
    source = "backend_responses"
    fetched_at = F.col("fetched_at")
    has_files = run.sources.path(source) is not None
    source_context = (
        from_new_files(run, ledger.of_files(), source)
        if has_files
        else nullcontext(run.sources[source])
    )
    with source_context as responses_df:
        days = []
        if responses_df is not None:
            responses_df = responses_df.filter(F.col("endpoint") == endpoint)
            ids_df = responses_df.select(
                "response_id", utc_date(fetched_at).alias("day")
            )

            def build_day_filter() -> Column:
                return F.col("day").isin(
                    [day for (day,) in ids_df.select("day").distinct().collect()]
                )

            new_ids_df, days = ledger.propose(
                ids_df,
                ["response_id"],
                build_day_filter if has_files else None,
                F.col("day"),
            )
            if not ledger.is_blank:
                responses_df = responses_df.filter(
                    within_utc_dates(fetched_at, days)
                ).join(new_ids_df, "response_id", "left_semi")
        # Rebalance to avoid skew: a night's responses sit in a few input splits, whose tasks would do all the parsing.
        yield responses_df.hint("rebalance", "response_id") if days else None
        ledger.close()


def get_quarantine_table(run: Run, job: str) -> Table:
    """Return the table ``quarantine/<job>``, with one row per rejected response (at position 0) or record."""
    return run.table(
        utc_date_partitioned_spec(
            f"quarantine/{job}", ("response_id", "position"), "fetched_at"
        )
    )


def screened(
    run: Run,
    job: str,
    parsed: DataFrame,
    refused: Callable[[DataFrame], DataFrame],
    keep: Materializer,
) -> tuple[DataFrame, Callable[[], None]]:
    """Materialize parsed responses and return them with a callback that quarantines the rows ``refused`` selects."""
    table = get_quarantine_table(run, job)
    records_df, metrics = run_with_metrics(
        parsed,
        keep,
        days=F.collect_set(F.when(F.col("problem").isNotNull(), table.partition())),
    )

    def quarantine_rejected() -> None:
        rejected_df = (
            refused(records_df)
            .fillna(0, ["position"])
            .withColumn("etl_timestamp", F.lit(run.at))
        )
        table.create(rejected_df.schema)
        if days := metrics.get("days"):
            table.append(table.unseen(rejected_df, days))

    return records_df, quarantine_rejected
