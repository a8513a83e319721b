"""Mirror ERP models into typed warehouse tables."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.jobs.run import Outcome, Run
from fleetlens.operators.columns import column, create_empty_df, union_by_name
from fleetlens.rules import ERP_MISSING_INT
from fleetlens.session import run_concurrently
from fleetlens.sinks.tables import TableSpec
from fleetlens.sources import erp

_PROFILE_SCHEMA = """
    model string, column_name string, column_type string,
    row_count bigint, null_count bigint, placeholder_count bigint"""
_PLACEHOLDERS = {"bigint": ERP_MISSING_INT, "string": ""}


def table_name(model: str, folder: str = "erp") -> str:
    """Return a model's default table name. Special characters are hex-escaped, so no two models share a directory."""
    escaped = re.sub(r"\A[._]|[^a-z0-9._]", lambda match: f"-{ord(match[0]):x}-", model)
    return f"{folder}/{escaped or '-'}"


def mirror_model(
    run: Run,
    model: str,
    target: str | None = None,
    filters: Sequence[erp.Filter] = (),
    mode: Literal["replace", "append"] = "replace",
    offline: bool = False,
) -> Outcome:
    """Load a model's records that match the filters into a table, using its field metadata as the schema.

    ``append`` adds a dated snapshot to ``erp_history/<model>`` instead of overwriting ``erp/<model>``. The model is
    extracted in full, so an ``offline`` replay can use different filters.
    """
    target = target or table_name(model, "erp" if mode == "replace" else "erp_history")
    raw_df = run.warehouse.extract(
        table_name(model),
        lambda: run.sources["erp_records"].filter(F.col("model") == model),
        offline,
    )
    fields_by_model = run.with_quarantine(
        target, _get_unreadable_records(raw_df), lambda: erp.model_fields(raw_df)
    )
    if model not in fields_by_model:
        raise ValueError(f"The ERP dump has no field metadata for {model!r}")
    typed_df = erp.conform_to_schema(
        erp.read_records(raw_df, model, filters), fields_by_model[model]
    )
    if mode == "replace":
        return run.outcome(target, _overwrite_table(run, target, typed_df))
    run.snapshot(target, typed_df)
    return run.outcome(target, run.warehouse.history(target).read())


def mirror_all_models(run: Run) -> Outcome:
    """Overwrite one typed table per ERP model and profile its columns.

    The dump is first staged and partitioned by model, so it is scanned once rather than once per model.
    """
    source_df = run.sources["erp_records"]
    staging = run.table(TableSpec("extracts/erp_records", partition_by="model"))
    models, _ = run_concurrently(
        run.spark,
        lambda: erp.model_fields(source_df),
        lambda: staging.replace(source_df),
    )
    raw_df = staging.read()

    def load_model(model: str, field_types: Mapping[str, str]) -> DataFrame:
        return _overwrite_table(
            run,
            table_name(model),
            erp.conform_to_schema(erp.read_records(raw_df, model), field_types),
        )

    _, *model_dfs = run_concurrently(
        run.spark,
        lambda: run.quarantine("erp_models", _get_unreadable_records(raw_df)),
        *(
            partial(load_model, model, field_types)
            for model, field_types in models.items()
        ),
    )
    dfs_by_model = {
        model: df.drop("id", "etl_timestamp") for model, df in zip(models, model_dfs)
    }
    profile_dfs = [
        _profile_columns(model, df) for model, df in dfs_by_model.items() if df.columns
    ]
    profile_df = union_by_name(
        profile_dfs or [create_empty_df(run.spark, _PROFILE_SCHEMA)]
    )
    return run.outcome("ERP mirror", profile_df, models=len(models))


def _get_unreadable_records(raw_df: DataFrame) -> DataFrame:
    malformed_df = erp.parse_records(raw_df).filter(F.col("fields").isNull())
    return malformed_df.select(
        "model",
        "record_id",
        F.lit("unreadable").alias("problem"),
        F.col("body").alias("content"),
    )


def _overwrite_table(run: Run, name: str, df: DataFrame) -> DataFrame:
    table = run.table(TableSpec(name))
    table.replace(df.withColumn("etl_timestamp", F.lit(run.at)))
    return table.read()


def _profile_columns(model: str, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("column_type"),
            F.count("*").alias("row_count"),
            F.count_if(column(name).isNull()).alias("null_count"),
            F.count_if(column(name) == _PLACEHOLDERS.get(data_type)).alias(
                "placeholder_count"
            ),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
