"""Shared helpers for corpus operators: batched text processing in Python and materialization of job steps."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.storage import Materializer, scratch_tables
from fleetlens.workers import Batches, map_batches, ship_package

MEGABYTE = 1 << 20
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_open_jobs: Counter[SparkSession] = Counter()
_previous_settings: dict[SparkSession, str] = {}
_open_jobs_lock = Lock()


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to batches of whole rows, each with about ``batch_bytes`` in its ``text`` column."""
    return map_batches(
        df,
        lambda batches: map(func, split_batches_by_bytes(batches, "text", batch_bytes)),
        schema,
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = MEGABYTE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to about ``batch_bytes`` of text at a time.

    Unlike with :func:`map_texts`, the other columns stay in the JVM, whatever their types.
    """

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches_by_bytes(
            (pa.record_batch({"text": array}) for array in arrays), "text", batch_bytes
        ):
            yield func(batch["text"])

    ship_package(spark)
    return F.arrow_udf(apply, result_type)


def split_batches_by_bytes(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split batches so that each has at most ``max_bytes`` in ``column``, excluding its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes one step of a job to shared storage, like ``scratch_tables``.

    A step's shuffle files are cleaned up as soon as its table is written, so a job only needs enough local disk
    for its largest step. This requires overriding a session config, which is restored when the session's last
    concurrent job exits.
    """
    with _open_jobs_lock:
        if not _open_jobs[spark]:
            _previous_settings[spark] = spark.conf.get(_RELEASE_SHUFFLES)
            spark.conf.set(_RELEASE_SHUFFLES, "true")
        _open_jobs[spark] += 1
    try:
        with scratch_tables(spark) as materialize_step:
            yield materialize_step
    finally:
        with _open_jobs_lock:
            _open_jobs[spark] -= 1
            if not _open_jobs[spark]:
                del _open_jobs[spark]
                spark.conf.set(_RELEASE_SHUFFLES, _previous_settings.pop(spark))
