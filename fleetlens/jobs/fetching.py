"""Fetch due reports from the backend and land the responses for downstream loads.

A fetch first writes all its requests to a journal, numbered and split into chunks, oldest slices first. It then
requests one chunk at a time and commits the responses atomically with the chunk's checkpoint. An interrupted fetch
can resume from its journal at any later time: only the in-flight chunk is requested again, and no response is landed
twice.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.jobs.loads import LOOKBACK_DAYS
from fleetlens.jobs.run import Outcome, Run, log
from fleetlens.operators.ordered import with_row_number
from fleetlens.periods import ONE_DAY, DayRange, to_epoch_micros
from fleetlens.schemas import SOURCE_SCHEMAS
from fleetlens.sinks.tables import TableSpec
from fleetlens.sources.slices import SLICE_KEY, SliceSource, due_slices
from fleetlens.storage import run_with_metrics

JOURNAL = TableSpec("landing/journal", partition_by="fetch_no")
RESPONSES = TableSpec("landing/backend_responses", partition_by="chunk")
REQUESTS = TableSpec(
    "landing/requests", ("request_id",), "day", lambda: F.to_date("slice_start")
)

# Request and chunk ids use this many low bits for a serial number; the high bits hold the fetch number.
_SERIAL_BITS = 32


def fetch_reports(
    run: Run,
    fetcher: SliceSource,
    days: DayRange | None = None,
    retry: bool = False,
    chunk_size: int = 2000,
) -> Outcome:
    """Request the report slices for ``days`` (default: the last two) and land every response, including failures.

    ``retry`` skips slices whose last request succeeded. The fetcher receives ``chunk_size`` requests at a time, each
    with its ``request_id`` and 1-based ``attempt``. Returns the requests with their ``state``: ``fetched``,
    ``failed`` or ``missing``.

    An interrupted fetch is completed first. If it had the same ``days`` and ``retry``, this call only resumes it and
    adds no requests. Rerunning a completed non-retry fetch with the same run time also adds no requests.
    """
    if chunk_size < 1:
        raise ValueError("A chunk must hold a request")
    days = days or DayRange.before(run.today, LOOKBACK_DAYS)
    params = {"first_day": str(days.first), "last_day": str(days.last), "retry": retry}
    fetch = run.table(JOURNAL).note("last_fetch") or {
        "number": 0,
        "order": None,
        "is_open": False,
    }
    is_rerun = fetch["order"] == params and (
        fetch["is_open"] or (not retry and fetch["at"] == to_epoch_micros(run.at))
    )
    if fetch["is_open"]:
        _process_pending_chunks(run, fetch, fetcher)
    if not is_rerun:
        fetch = _write_journal(
            run,
            _get_due_requests(run, days, retry),
            fetch["number"] + 1,
            chunk_size,
            params,
        )
        _process_pending_chunks(run, fetch, fetcher)
    requests_df = _read_request_log(run, days).filter(
        F.col("fetch_no") == fetch["number"]
    )
    return run.outcome(
        "report fetch",
        requests_df,
        **dict(requests_df.groupBy("state").count().collect()),
    )


def with_landed_responses(run: Run) -> Run:
    """Return a run context whose ``backend_responses`` source is the table landed by :func:`fetch_reports`."""
    return replace(
        run,
        sources=run.sources.with_tables(
            backend_responses=f"{run.warehouse.root}/{RESPONSES.name}"
        ),
    )


def _get_due_requests(run: Run, days: DayRange, retry: bool) -> DataFrame:
    due_df = due_slices(run.sources["fleets"], days).distinct()
    if not run.table(REQUESTS).has_files():
        return due_df.withColumn("attempt", F.lit(1))
    last_attempt_df = (
        _read_request_log(run, days)
        .groupBy(SLICE_KEY)
        .agg(F.max(F.struct("attempt", "state")).alias("last"))
    )
    joined_df = due_df.join(last_attempt_df, SLICE_KEY, "left")
    pending_df = (
        joined_df.filter(~F.col("last.state").eqNullSafe("fetched"))
        if retry
        else joined_df
    )
    return pending_df.select(
        *SLICE_KEY, (F.zeroifnull("last.attempt") + 1).alias("attempt")
    )


def _read_request_log(run: Run, days: DayRange) -> DataFrame:
    """Read the requests for slices that start on any calendar date overlapping the given business days."""
    return run.table(REQUESTS).read(
        set(map(str, DayRange(days.first, days.last + ONE_DAY)))
    )


def _write_journal(
    run: Run,
    requests_df: DataFrame,
    fetch_no: int,
    chunk_size: int,
    params: dict[str, Any],
) -> dict[str, Any]:
    """Write a fetch's requests to the journal, then mark the fetch as open in the table metadata."""
    journal = run.table(JOURNAL)
    base_id = fetch_no << _SERIAL_BITS
    entries_df = with_row_number(
        requests_df, [], ["slice_start", "endpoint", "fleet_uuid"], "serial"
    ).select(
        (base_id + F.col("serial")).alias("request_id"),
        *requests_df.columns,
        F.lit(fetch_no).alias("fetch_no"),
        F.expr(f"{base_id} + (serial - 1) DIV {chunk_size}").alias("chunk"),
        F.lit(run.at).alias("etl_timestamp"),
    )
    _, metrics = run_with_metrics(
        entries_df,
        lambda df: journal.replace_partitions(df, [str(fetch_no)]),
        stop=F.max("chunk") + 1,
    )
    chunk_bounds = [base_id, metrics.get("stop") or base_id]
    fetch = {
        "number": fetch_no,
        "order": params,
        "at": to_epoch_micros(run.at),
        "chunks": chunk_bounds,
        "is_open": True,
    }
    journal.set_note("last_fetch", fetch)
    return fetch


def _process_pending_chunks(
    run: Run, fetch: dict[str, Any], fetcher: SliceSource
) -> None:
    """Fetch and land the pending chunks, log each request's state, and close the fetch."""
    journal = run.table(JOURNAL)
    landing_table = run.table(RESPONSES)
    chunks = range(*fetch["chunks"])
    entries_df = journal.read([str(fetch["number"])])
    response_schema = StructType.fromDDL(SOURCE_SCHEMAS["backend_responses"])
    audit_schema = entries_df.select("request_id", "etl_timestamp", "chunk").schema
    landing_table.create(StructType([*response_schema, *audit_schema]))
    for position, chunk in enumerate(chunks, start=1):
        if chunk > (landing_table.note("last_chunk") or 0):
            requests_df = entries_df.filter(F.col("chunk") == chunk)
            responses_df = fetcher(
                requests_df.select(*SLICE_KEY, "attempt", "request_id")
            ).select(response_schema.names)
            landed_responses = responses_df.join(requests_df, SLICE_KEY).select(
                *response_schema.names, *audit_schema.names
            )
            landing_table.replace_partitions(
                landed_responses, [str(chunk)], notes={"last_chunk": chunk}
            )
            log.info(
                "Landed chunk %d of %d of fetch %d",
                position,
                len(chunks),
                fetch["number"],
            )

    is_successful = F.every(F.col("http_status").eqNullSafe(200))
    landed_responses = landing_table.read(set(map(str, chunks))).groupBy("request_id")
    states_df = landed_responses.agg(
        F.when(is_successful, "fetched").otherwise("failed").alias("state")
    )
    run.table(REQUESTS).append_unseen(
        entries_df.join(states_df, "request_id", "left").fillna("missing", ["state"])
    )
    journal.set_note("last_fetch", fetch | {"is_open": False})
