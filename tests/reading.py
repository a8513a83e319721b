"""Test helper for measuring how many input rows Spark reads."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


def count_rows_read(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run ``action`` and count the rows read from files and ranges, including by jobs it submits from other threads."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    status_store = context.statusStore()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )
