"""Fault injection helpers that crash a job before each write and check which files it reads or rewrites."""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from fleetlens.sinks.tables import Table

# Metadata keys that are purely descriptive or are rewritten on every run.
_CRASH_EXEMPT_METADATA = (
    "layout",
    "schema",
    "after_swap",
    "changed_days",
    "newest_landing",
)
_MAX_CRASHES = 60


def run_with_injected_crashes(
    job: Callable[[timedelta], Any], passing: tuple[str, ...] = ()
) -> tuple[Any, int]:
    """Crash a job once before each distinct append or metadata write, retrying until it succeeds.

    ``job`` receives a simulated delay that grows by ten minutes per retry. Metadata keys in ``passing`` never
    trigger a crash. Returns the result of the successful attempt and the number of crashes.
    """
    seen_crash_points = set()
    original_append = Table.append
    original_set_note = Table.set_note

    def crash_once(*crash_point: Any) -> None:
        if crash_point not in seen_crash_points:
            seen_crash_points.add(crash_point)
            raise ConnectionError("stopped on purpose")

    def patched_append(table: Table, df: Any) -> None:
        crash_once(table.spec.name)
        original_append(table, df)

    def patched_set_note(table: Table, name: str, value: Any) -> None:
        if name not in _CRASH_EXEMPT_METADATA + passing and value != table.note(name):
            # Timestamps and counters vary per attempt, so identify writes by flags, versions and partitions only.
            flags = (
                [flag for flag in value.values() if isinstance(flag, bool)]
                if isinstance(value, dict)
                else []
            )
            crash_once(
                table.spec.name,
                name,
                value is None,
                isinstance(value, int | list) and repr(value),
                *flags,
            )
        original_set_note(table, name, value)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "append", patched_append)
        patch.setattr(Table, "set_note", patched_set_note)
        for crash_count in range(_MAX_CRASHES):
            try:
                return job(timedelta(minutes=10 * crash_count)), crash_count
            except (ConnectionError, StreamingQueryException) as error:
                if "stopped on purpose" not in str(error):
                    raise
    raise AssertionError("The job never got through")


def list_data_files(root: str, *tables: str) -> set[Path]:
    return {
        file.relative_to(root)
        for table in tables
        for file in Path(root, table).rglob("part-*")
    }


def corrupt_files(*files: str | Path) -> Callable[[], None]:
    """Zero out files, preserving their size and modification time. Returns a callback that restores them."""
    original_contents = {
        path: path.read_bytes()
        for path in (Path(urlparse(str(file)).path) for file in files)
    }

    def overwrite_files(transform: Callable[[bytes], bytes]) -> None:
        for path, content in original_contents.items():
            file_stat = path.stat()
            path.write_bytes(transform(content))
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    overwrite_files(lambda content: bytes(len(content)))
    return lambda: overwrite_files(bytes)
