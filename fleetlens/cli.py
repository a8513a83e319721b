"""Command-line interface: ``python -m fleetlens JOB --sources FOLDER --warehouse FOLDER [options]``.

Each job's options are derived from its function signature.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path
from pkgutil import resolve_name
from typing import Any

from fleetlens.jobs import (
    audit,
    database,
    directories,
    erp,
    feeds,
    fetching,
    fleets,
    loads,
    nightly,
    people,
    planner,
    predictions,
    rollups,
    statements,
)
from fleetlens.jobs.run import BadInput, Outcome, Run
from fleetlens.periods import ALL_DAYS, DayRange
from fleetlens.plans.statements import STATEMENT_SPECS, Blueprint
from fleetlens.session import build_session
from fleetlens.sinks.warehouse import Warehouse
from fleetlens.sources.catalog import Sources
from fleetlens.sources.slices import SliceSource, fetching_source
from fleetlens.streaming import deliveries as delivery_streams
from fleetlens.streaming import events as event_streams
from fleetlens.streaming import pages as page_streams
from fleetlens.streaming import tracks as track_streams

JOBS: tuple[Callable[..., Outcome], ...] = (
    fetching.fetch_reports,
    nightly.update_warehouse,
    nightly.run_nightly,
    nightly.list_adjustments,
    nightly.compact_keys,
    audit.audit_rollups,
    fleets.propagate_fleets,
    loads.load_deliveries,
    loads.load_shifts,
    loads.view_deliveries,
    loads.validate_reports,
    loads.check_slices,
    rollups.build_hourly_deliveries,
    rollups.refresh_hourly_deliveries,
    rollups.backfill_hourly_deliveries,
    rollups.build_restaurant_weekly,
    rollups.build_active_drivers,
    rollups.build_planned_drivers,
    feeds.load_events,
    feeds.export_tracking_points,
    erp.mirror_model,
    erp.mirror_all_models,
    people.run_payroll,
    people.sync_drivers,
    people.sync_backend,
    people.sync_roster,
    people.list_missing_in_erp,
    people.extract_drivers,
    planner.import_planner_files,
    directories.export_fleets,
    directories.export_fleet_members,
    directories.export_drivers,
    directories.export_restaurants,
    statements.produce_statements,
    database.extract_table,
    database.publish_table,
    predictions.forecast_demand,
    predictions.train_delivery_time,
    predictions.train_sla_risk,
    delivery_streams.stream_hourly_deliveries,
    page_streams.stream_event_pages,
    event_streams.stream_event_split,
    event_streams.stream_event_counts,
    event_streams.stream_assignment_matches,
    track_streams.load_tracking_points,
    track_streams.stream_last_position,
    track_streams.stream_tracking_sessions,
)


def instant(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def day_range(text: str) -> DayRange:
    """Parse ``FIRST..LAST``, a single date, or ``all`` into a date range."""
    if text == "all":
        return ALL_DAYS
    first, _, last = text.partition("..")
    return DayRange(date.fromisoformat(first), date.fromisoformat(last or first))


def month(text: str) -> date:
    """Parse ``YYYY-MM`` into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def blueprint(text: str) -> Blueprint:
    """Resolve a statement spec from a built-in name or an SQL file path.

    Overrides may be appended, such as ``,split_by=driver_username,order_by=a+b``.
    """
    name, *settings = text.split(",")
    spec = STATEMENT_SPECS.get(name)
    if spec is None and Path(name).is_file():
        spec = Blueprint.from_sql(
            Path(name).stem, Path(name).read_text(encoding="utf-8")
        )
    if spec is None:
        raise ValueError(name)
    overrides = dict(setting.split("=") for setting in settings)
    return replace(
        spec,
        **{
            key: value.split("+") if key == "order_by" else value
            for key, value in overrides.items()
        },
    )


def fetcher(text: str) -> SliceSource:
    """Build a source that calls ``MODULE:FUNCTION`` for each slice, using the current time as the fetch time."""
    return fetching_source(resolve_name(text), datetime.now(UTC))


def line_end(text: str) -> str:
    """Convert ``crlf``, ``lf`` or ``cr`` to the corresponding line terminator."""
    return text.replace("cr", "\r").replace("lf", "\n")


# argparse settings for each job parameter. Parameters not listed here can only be set from Python.
OPTIONS: dict[str, dict[str, Any]] = {
    "days": {"type": day_range, "help": "FIRST..LAST, one day, or 'all'"},
    "lookback": {"type": int, "help": "number of days before the run date"},
    "jobs": {"nargs": "+", "choices": nightly.NIGHTLY_JOBS},
    "strict": {
        "action": "store_true",
        "help": "stop on bad input instead of only quarantining it",
    },
    "exact": {
        "action": "store_true",
        "help": "use a shift's true overlap with each hour",
    },
    "offline": {
        "action": "store_true",
        "help": "replay the saved extracts instead of reading the sources",
    },
    "kind": {"choices": ("controller", "driver")},
    "source": {"choices": ("pages", "stored")},
    "target": {"help": "name of the table to write"},
    "start": {"type": instant},
    "stop": {"type": instant},
    "since": {"type": instant},
    "until": {"type": instant},
    "batch_size": {"type": int, "help": "events per logged batch"},
    "model": {"help": "an ERP model, such as res.partner"},
    "filters": {"type": json.loads, "help": 'JSON, such as [["active", "=", true]]'},
    "mode": {"choices": ("replace", "append")},
    "country": {"help": "a country code of the fleets"},
    "company": {"type": int, "help": "the ERP's id of the company"},
    "month": {"type": month, "help": "YYYY-MM"},
    "per_city": {
        "action": "store_true",
        "help": "keep a line for every city a driver worked in",
    },
    "blueprint": {
        "type": blueprint,
        "help": f"{', '.join(STATEMENT_SPECS)} or an SQL file; may go on with ,split_by=A ,group_by=B ,order_by=C+D",
    },
    "restaurant": {"help": "the exact name of one restaurant"},
    "document_format": {"choices": ("html", "csv")},
    "folder": {"help": "where the documents go"},
    "table": {"help": "name of the table to read"},
    "url": {"help": "JDBC address of the database"},
    "split_by": {"help": "a numeric, date or timestamp column"},
    "fetcher": {
        "type": fetcher,
        "help": "MODULE:FUNCTION that gives a status and a body for a slice",
    },
    "retry": {
        "action": "store_true",
        "help": "request only the slices that failed or are missing",
    },
    "repair": {
        "action": "store_true",
        "help": "rewrite the partitions that differ from the recount",
    },
    "chunk_size": {
        "type": int,
        "help": "requests whose answers are stored before the next are made",
    },
    "landing": {"help": "folder in which the responses land, if not the sources'"},
    "controller_target": {"help": "name of the table of controllers' events"},
    "driver_target": {"help": "name of the table of drivers' events"},
    "memory_minutes": {
        "type": int,
        "help": "how long the stream's state remembers an event",
    },
    "shape": {"choices": ("legacy", "wide")},
    "shifts_file": {"help": "the planner's export of shifts"},
    "employees_file": {"help": "the planner's export of employees"},
    "separator": {"help": "the character between fields"},
    "line_end": {
        "type": line_end,
        "help": "crlf, lf or cr (default: as the header ends)",
    },
    "closing_date": {
        "type": date.fromisoformat,
        "help": "the first day that is not paid or invoiced yet",
    },
    "first_day": {"type": date.fromisoformat},
    "score_from": {"type": date.fromisoformat},
    "within_seconds": {"type": int},
    "gap_seconds": {"type": int},
    "files_per_batch": {"type": int},
    "max_small_files": {
        "type": int,
        "help": "leave a day alone if it has no more small files than this",
    },
    "every_seconds": {
        "type": int,
        "help": "keep running and look for new files at this interval",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--sources", required=True, help="folder of the source tables"
    )
    common_parser.add_argument(
        "--warehouse", required=True, help="folder that the jobs maintain"
    )
    common_parser.add_argument(
        "--at",
        type=instant,
        help="run time, UTC unless it has an offset (default: now)",
    )
    common_parser.add_argument(
        "--fetched",
        action="store_true",
        help="read the responses that fetch-reports has landed",
    )
    common_parser.add_argument(
        "--landed-since", type=instant, help="ignore backend responses fetched earlier"
    )
    common_parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    common_parser.add_argument(
        "--show", type=int, metavar="ROWS", help="print the first rows of the result"
    )

    parser = argparse.ArgumentParser(
        prog="fleetlens", description="Warehouse jobs for a food-delivery fleet."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            parents=[common_parser],
            help=job_doc.splitlines()[0],
            description=job_doc,
        )
        subparser.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            if name in OPTIONS:
                required = parameter.default is parameter.empty
                flag = "--" + name.replace("_", "-")
                subparser.add_argument(
                    flag, required=required, default=argparse.SUPPRESS, **OPTIONS[name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its metrics as JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fleetlens").setLevel(logging.INFO)

    spark = build_session(args.local)
    run = Run(
        Sources(spark, args.sources),
        Warehouse(spark, args.warehouse),
        args.at or datetime.now(UTC),
    )
    if args.fetched:
        run = fetching.with_landed_responses(run)
    if args.landed_since:
        run = replace(run, sources=run.sources.landed_since(args.landed_since))
    try:
        result = args.job(
            run,
            **{name: value for name, value in vars(args).items() if name in OPTIONS},
        )
    except BadInput as error:
        raise SystemExit(f"Stopped: {error}") from error
    if args.show:
        result.rows.show(args.show)
    print(json.dumps(result.figures, default=str))
