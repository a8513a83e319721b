"""Generate restaurant statements in bulk."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import functions as F

from fleetlens.jobs.run import Outcome, Run
from fleetlens.operators.columns import column
from fleetlens.periods import ALL_DAYS, DayRange
from fleetlens.plans import statements
from fleetlens.plans.statements import Blueprint, DocumentFormat
from fleetlens.sinks.documents import write_documents
from fleetlens.storage import materialize, scratch_tables


def produce_statements(
    run: Run,
    blueprint: Blueprint = statements.RESTAURANT_DELIVERIES,
    days: DayRange | None = None,
    restaurant: str | None = None,
    document_format: DocumentFormat = "html",
    folder: str | None = None,
    returning: Literal["lines", "filed_lines", "documents"] = "lines",
) -> Outcome:
    """Write a period's statements (default: the last half-month), for all restaurants or for one.

    ``ALL_DAYS`` generates a statement for every half-month in the data. A rerun overwrites its documents.
    Statements with colliding paths are quarantined instead of written. With ``returning="filed_lines"``,
    each line includes its statement's path.
    """
    days = days or DayRange.last_half_month(run.today)
    if days != ALL_DAYS and days.last > run.today:
        raise ValueError(f"The period ends in the future, on {days.last}")
    folder = folder or f"{run.warehouse.root}/documents"

    source_df = blueprint.query(run.current_sources(), days)
    blueprint = blueprint.fitted_to(source_df)
    with_periods_df = statements.assign_periods(
        source_df, blueprint, days, half_monthly=days == ALL_DAYS
    )
    with scratch_tables(run.spark) as materialize_scratch:
        statement_df = materialize_scratch(
            statements.select_statement_columns(with_periods_df, blueprint)
        )
        # Detect path collisions before filtering, so a single-restaurant run cannot overwrite another's statement.
        index = materialize(
            statements.build_statement_index(statement_df, blueprint, document_format)
        )
        if restaurant is not None:
            statement_df, index = (
                df.filter(column(blueprint.split_by) == restaurant)
                for df in (statement_df, index)
            )
        lines = materialize(
            statements.format_statement_lines(statement_df, index, blueprint)
        )
    parts = statements.render_document_parts(lines, index, blueprint, document_format)

    collisions = index.filter("clash").withColumn("problem", F.lit("path_clash"))
    documents_written = run.with_quarantine(
        blueprint.name,
        collisions,
        lambda: write_documents(parts.filter("NOT clash"), folder),
    )
    if returning == "documents":
        result = statements.assemble_documents(parts)
    elif returning == "filed_lines":
        join_keys = blueprint.statement_key
        result = lines.join(
            index.select(*map(column, join_keys), "path", "clash"), join_keys
        )
    else:
        result = lines
    return run.outcome(
        blueprint.name, result, folder=folder, documents=documents_written
    )
