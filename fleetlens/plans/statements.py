"""Generate statements: one document per restaurant and period, listing its deliveries."""

from __future__ import annotations

import html
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import format_km
from fleetlens.functions.predicates import is_delivered
from fleetlens.functions.text import escape_html, truncate_with_hash, slug
from fleetlens.functions.times import format_day, format_time, half_month
from fleetlens.operators.columns import column, quoted
from fleetlens.operators.joins import skew_safe_join
from fleetlens.operators.ordered import nulls_last_sort_key, with_row_number
from fleetlens.periods import DayRange
from fleetlens.plans.deliveries import delivery_facts
from fleetlens.sources.catalog import Sources
from fleetlens.sources.stored_query import run_stored_query

DocumentFormat = Literal["html", "csv"]

# Render lines in chunks of this size so that very long statements are distributed across tasks.
LINES_PER_PART = 500
# Maximum file or directory name length on common file systems.
MAX_FILE_NAME_LENGTH = 255


@dataclass(frozen=True)
class Blueprint:
    """Specification for a statement type.

    ``query`` returns the rows for a period, with ``line_id`` as the id column and ``day`` as the date column.
    ``split_by`` determines which statement a row belongs to, and ``group_by`` determines the output directory.
    ``columns`` returns the output columns in order. Headers come from ``titles`` or are derived from the column name.
    """

    name: str
    query: Callable[[Sources, DayRange], DataFrame]
    columns: Callable[[], Mapping[str, Column]] | None = None
    titles: Mapping[str, str] = field(default_factory=dict)
    line_id: str | None = "delivery_uuid"
    day: str | None = "gastronomic_day"
    split_by: str = "restaurant_name"
    group_by: str = "fleet_city"
    order_by: Sequence[str] = ("gastronomic_day", "start_route_timestamp")

    @classmethod
    def from_sql(cls, name: str, sql: str, **options: str | Sequence[str]) -> Blueprint:
        """Create a spec from a stored query, which may use ``:period_start`` and ``:period_stop``."""

        def run_query(sources: Sources, days: DayRange) -> DataFrame:
            # PySpark cannot bind a date as early as ``date.min``.
            start_date = max(days.first, date(1000, 1, 1))
            return run_stored_query(
                sources, sql, period_start=start_date, period_stop=days.last
            )

        return cls(name, run_query, **{"order_by": (), **options})

    @property
    def statement_key(self) -> list[str]:
        return [self.split_by, "period_start", "period_stop"]

    @property
    def line_order(self) -> list[str]:
        return [
            name
            for name in dict.fromkeys([*self.order_by, self.line_id])
            if name not in (self.split_by, None)
        ]

    def title(self, name: str) -> str:
        return self.titles.get(name, name.replace("_", " ").capitalize())

    def fitted_to(self, df: DataFrame) -> Blueprint:
        """Resolve and validate the spec against the schema of its query result.

        If ``columns`` is unset, all columns except the line id, group and statement key are output, and the day and
        line id are optional. Without a day, the query must filter to the period itself. Without a line id, the
        remaining columns break ties in the sort order.
        """
        resolved = self
        if self.columns is None:
            day, line_id = (
                name if name in df.columns else None
                for name in (self.day, self.line_id)
            )
            output_names = [
                name
                for name in df.columns
                if name not in (line_id, self.group_by, *self.statement_key)
            ]
            sort_keys = [
                *self.order_by,
                day,
                *([] if line_id else [*output_names, self.group_by]),
            ]
            output_columns = {name: column(name) for name in output_names}
            resolved = replace(
                self,
                columns=output_columns.copy,
                day=day,
                line_id=line_id,
                order_by=list(filter(None, sort_keys)),
            )
        if missing := sorted(
            {resolved.day, self.split_by, self.group_by, *resolved.line_order}
            - {None, *df.columns}
        ):
            raise ValueError(
                f"The query of {self.name} lacks the columns {', '.join(missing)}"
            )
        if self.split_by == self.group_by:
            raise ValueError(
                f"Statements cannot be both split and grouped by {self.split_by}"
            )
        return resolved


def _query_deliveries(sources: Sources, days: DayRange) -> DataFrame:
    return delivery_facts(
        sources["deliveries"].filter(days.holds(F.col("gastronomic_day"))),
        sources["fleets"],
    )


def _delivered_label() -> Column:
    return F.when(is_delivered(), "Delivered").otherwise("CANCELLED")


RESTAURANT_DELIVERIES = Blueprint(
    name="restaurant_deliveries",
    query=lambda sources, days: _query_deliveries(sources, days).filter(
        F.col("fleet_country_code") == "UK"
    ),
    columns=lambda: {
        "gastronomic_day": F.col("gastronomic_day"),
        "delivered": _delivered_label(),
        "pickup_day": format_day(F.col("gastronomic_day")),
        "pickup_time": format_time(F.col("start_route_timestamp")),
        "customer_address": F.col("customer_raw_address"),
        "air_distance": format_km(F.col("air_distance_to_customer")),
    },
)

RESTAURANT_PICKUPS = Blueprint(
    name="restaurant_pickups",
    query=_query_deliveries,
    columns=lambda: {
        "gastronomic_date": F.col("gastronomic_day"),
        "requested_pickup_time": format_time(F.col("requested_pickup_timestamp")),
        "pickup_time": format_time(F.col("start_route_timestamp")),
        "delivery_time": format_time(F.col("last_delivery_status_timestamp")),
        "delivered": _delivered_label(),
        "customer_address": F.col("customer_raw_address"),
    },
)

STATEMENT_SPECS = {
    spec.name: spec for spec in (RESTAURANT_DELIVERIES, RESTAURANT_PICKUPS)
}


def assign_periods(
    df: DataFrame, blueprint: Blueprint, days: DayRange, half_monthly: bool
) -> DataFrame:
    """Keep rows within ``days`` that have a non-empty ``split_by`` value and add their period bounds.

    The period is ``days`` itself or, if ``half_monthly`` is set, the row's half-month clipped to ``days``.
    """
    if blueprint.day is None and half_monthly:
        raise ValueError(
            f"The query of {blueprint.name} has no day by which to tell half-months apart"
        )
    day = column(blueprint.day) if blueprint.day else F.lit(days.first)
    start, stop = (
        days.clip(*half_month(day))
        if half_monthly
        else (F.lit(days.first), F.lit(days.last))
    )
    filtered = df.filter(
        days.holds(day) & (column(blueprint.split_by).cast("string") != "")
    )
    return filtered.withColumns({"period_start": start, "period_stop": stop})


def select_statement_columns(df: DataFrame, blueprint: Blueprint) -> DataFrame:
    """Select the key, group and sort columns, and pack the output columns into the ``printed`` struct."""
    output_struct = F.struct(
        *(value.alias(name) for name, value in blueprint.columns().items())
    )
    required_columns = dict.fromkeys(
        [*blueprint.statement_key, blueprint.group_by, *blueprint.line_order]
    )
    return df.select(*map(column, required_columns), output_struct.alias("printed"))


def build_statement_index(
    df: DataFrame, blueprint: Blueprint, extension: DocumentFormat = "html"
) -> DataFrame:
    """Return one row per statement with the group of its first line, its ``line_count`` and its ``path``.

    Different names can produce the same slug, so ``clash`` flags statements whose paths collide. Slugs that
    are too long for a file name are truncated and given a hash suffix.
    """
    sort_key = nulls_last_sort_key([*map(quoted, blueprint.line_order)])
    statements = df.groupBy(*map(column, blueprint.statement_key)).agg(
        F.min_by(column(blueprint.group_by), sort_key).alias(blueprint.group_by),
        F.count("*").alias("line_count"),
    )
    name_slug = F.col("name_slug")
    file_name = F.concat_ws(
        "_", name_slug, F.lit("from"), "period_start", F.lit("to"), "period_stop"
    )
    path = F.concat_ws(
        "/",
        F.lit(blueprint.name),
        "group_slug",
        name_slug,
        F.concat(file_name, F.lit(f".{extension}")),
    )
    max_slug_length = MAX_FILE_NAME_LENGTH - len(
        f"_from_YYYY-MM-DD_to_YYYY-MM-DD.{extension}"
    )
    slugs = {
        "name_slug": truncate_with_hash(
            slug(column(blueprint.split_by)), max_slug_length
        ),
        "group_slug": truncate_with_hash(
            slug(column(blueprint.group_by)), MAX_FILE_NAME_LENGTH
        ),
    }
    with_paths = statements.withColumns(slugs).select(
        *map(column, statements.columns), path.alias("path")
    )
    collision_flags = with_paths.groupBy("path").agg((F.count("*") > 1).alias("clash"))
    return skew_safe_join(with_paths, collision_flags, "path")


def format_statement_lines(
    df: DataFrame, index: DataFrame, blueprint: Blueprint
) -> DataFrame:
    """Return numbered, formatted lines for the statements in ``index``.

    ``df`` is the output of :func:`select_statement_columns`.
    """
    key = blueprint.statement_key
    columns = blueprint.columns()
    leading_columns = [
        name
        for name in (*key, "line_no", blueprint.line_id, blueprint.group_by)
        if name
    ]
    return (
        with_row_number(
            df, [*map(quoted, key)], [*map(quoted, blueprint.line_order)], "line_no"
        )
        .drop(blueprint.group_by)
        .join(index.select(*map(column, [*key, blueprint.group_by])), key)
        .select(
            *map(column, leading_columns),
            *(
                f"printed.{quoted(name)}"
                for name in columns
                if name not in leading_columns
            ),
        )
    )


def render_document_parts(
    lines: DataFrame,
    index: DataFrame,
    blueprint: Blueprint,
    document_format: DocumentFormat = "html",
) -> DataFrame:
    """Render each statement in parts, returning the index columns plus ``part_no`` and ``text``.

    Concatenating a statement's parts in order produces the full document.
    """
    column_names = list(blueprint.columns())
    build_layout = {"html": _html_layout, "csv": _csv_layout}[document_format]
    cells = [column(name).cast("string") for name in column_names]
    header, line, footer = build_layout(
        blueprint, cells, [blueprint.title(name) for name in column_names]
    )
    part_no = F.floor((F.col("line_no") - 1) / LINES_PER_PART).alias("part_no")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", line.alias("text"))))
    parts = lines.groupBy(*map(column, blueprint.statement_key), part_no)
    bodies = parts.agg(F.array_join(sorted_lines["text"], "").alias("body"))
    is_last_part = (F.col("part_no") + 1) * LINES_PER_PART >= F.col("line_count")
    text = F.concat_ws(
        "", F.when(F.col("part_no") == 0, header), "body", F.when(is_last_part, footer)
    )
    joined = index.join(bodies, blueprint.statement_key)
    return joined.select(*map(column, index.columns), "part_no", text.alias("text"))


def assemble_documents(parts: DataFrame) -> DataFrame:
    """Return the index with each document's parts concatenated into ``content``. Not required for writing files."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("part_no", "text")))
    documents = parts.groupBy(*map(column, parts.drop("part_no", "text").columns))
    return documents.agg(F.array_join(sorted_parts["text"], "").alias("content"))


def _html_layout(
    blueprint: Blueprint, cells: list[Column], titles: list[str]
) -> tuple[Column, Column, Column]:
    header = F.format_string(
        '<!DOCTYPE html>\n<html>\n<head><meta charset="utf-8"><title>%1$s</title></head>\n<body>\n'
        "<h1>%1$s</h1>\n<p>%2$s</p>\n<p>From %3$s to %4$s</p>\n<table>\n<tr>%5$s</tr>\n",
        escape_html(column(blueprint.split_by)),
        escape_html(column(blueprint.group_by)),
        F.col("period_start").cast("string"),
        F.col("period_stop").cast("string"),
        F.lit("".join(f"<th>{html.escape(title)}</th>" for title in titles)),
    )
    line = F.concat(
        F.lit("<tr><td>"),
        F.concat_ws("</td><td>", *map(escape_html, cells)),
        F.lit("</td></tr>\n"),
    )
    return header, line, F.lit("</table>\n</body>\n</html>\n")


def _csv_layout(
    blueprint: Blueprint, cells: list[Column], titles: list[str]
) -> tuple[Column, Column, Column]:
    def format_row(values: list[Column]) -> Column:
        escaped = (
            F.replace(F.coalesce(value, F.lit("")), F.lit('"'), F.lit('""'))
            for value in values
        )
        return F.concat(F.lit('"'), F.concat_ws('","', *escaped), F.lit('"\r\n'))

    metadata_columns = [
        blueprint.split_by,
        blueprint.group_by,
        "period_start",
        "period_stop",
    ]
    header = F.concat(
        format_row([column(name).cast("string") for name in metadata_columns]),
        format_row(list(map(F.lit, titles))),
    )
    return header, format_row(cells), F.lit("")
