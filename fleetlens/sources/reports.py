"""Validate and parse the dispatch system's CSV reports directly from landed response bodies.

Each report is accepted or rejected as a whole, with a reason. Spark's CSV reader cannot do this: it matches
headers case-insensitively, validates records individually and reads files rather than column values.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.parsing import parse
from fleetlens.functions.text import null_if_empty, strip
from fleetlens.operators.columns import with_null_columns
from fleetlens.operators.costly import repartition_if_small, with_column_no_pushdown
from fleetlens.schemas import DELIVERY_COLUMNS, SHIFT_COLUMNS

FETCH_ORDER = ("fetched_at", "response_id", "position")

# Patterns for RFC 4180 text, where a quote is only special at the start of a field. They never backtrack more than
# one character, so matching runs in linear time.

# A quoted field; an escaped (doubled) quote is matched as two adjacent quoted segments.
_QUOTED_FIELD_PATTERN = r'(?>"[^"]*"?)++'
# Everything up to a line break outside quotes.
_RECORD_PATTERN = rf'(?>[^"\r\n]+|(?<![^,\r\n]){_QUOTED_FIELD_PATTERN}|")++'
# Unquoted fields with the commas between them, up to the next quoted field.
_UNQUOTED_FIELDS_PATTERN = r'(?>(?>[^"]+)(?<!,)"+)*+[^"]*(?=,"|\z)'


@dataclass(frozen=True)
class ReportLayout:
    """Schema of a report type: its header columns, their data types and the required fields."""

    endpoint: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    padded: bool = False


DELIVERY_REPORT = ReportLayout(
    "delivery_report", DELIVERY_COLUMNS, ("delivery_uuid", "created_at_timestamp")
)
SHIFT_REPORT = ReportLayout(
    "shift_report",
    SHIFT_COLUMNS,
    ("driver_username", "on_shift_timestamp"),
    padded=True,
)
LAYOUTS = (DELIVERY_REPORT, SHIFT_REPORT)


def validate_reports(responses_df: DataFrame, layout: ReportLayout) -> DataFrame:
    """Parse responses from the layout's endpoint into ``records`` (arrays of fields) and add a ``verdict``.

    ``verdict`` is ``failed``, ``bad_header``, ``bad_width`` or ``ok``. Blank lines are skipped.
    """
    is_success = F.col("http_status").eqNullSafe(200)
    records = F.col("records")
    header = F.lit(",".join(layout.columns))
    column_names = F.split(header, ",")
    verdict = (
        F.when(~is_success, "failed")
        .when(~F.get(records, 0).eqNullSafe(column_names), "bad_header")
        .when(
            F.exists(records, lambda fields: F.size(fields) != len(layout.columns)),
            "bad_width",
        )
        .otherwise("ok")
    )
    reports_df = repartition_if_small(
        responses_df.filter(F.col("endpoint") == layout.endpoint), "response_id"
    )
    lines = F.regexp_extract_all("body", F.lit(_RECORD_PATTERN), 0)
    # Skip parsing the header: its fields are already known, and it makes up much of a short report.
    parsed = F.transform(
        lines,
        lambda line: F.when(line == header, column_names).otherwise(
            _split_fields(line)
        ),
    )
    return with_column_no_pushdown(
        reports_df, "records", F.when(is_success, parsed)
    ).withColumn("verdict", verdict)


def read_reports(responses_df: DataFrame, layout: ReportLayout) -> DataFrame:
    """Return one typed row per record of a valid report, and one row per invalid response from the layout's endpoint.

    ``problem`` is null for accepted records. Otherwise it is the report's verdict, or ``missing_<field>`` if a
    required field is empty or unparseable, and ``content`` holds the rejected payload. Other unparseable values
    become null. In a ``padded`` layout, fields are trimmed and empty strings become null.
    """
    metadata_cols = ["response_id", "fetched_at", "fleet_uuid", "slice_start"]
    is_valid = F.col("verdict") == "ok"
    records = (
        validate_reports(responses_df, layout)
        .withColumn("body", F.when(~is_valid, F.col("body")))
        .select(
            *metadata_cols,
            "verdict",
            "body",
            F.posexplode_outer(F.when(is_valid, F.col("records"))),
        )
        .withColumnsRenamed({"pos": "position", "col": "fields"})
        .filter(~F.col("position").eqNullSafe(0))
    )

    fields = (F.col("fields")[index] for index in range(len(layout.columns)))
    if layout.padded:
        fields = (null_if_empty(strip(col)) for col in fields)
    typed_df = records.withColumns(
        {
            name: parse(col, layout.columns[name])
            for name, col in zip(layout.columns, fields)
        }
    )

    problem = F.when(~is_valid, F.col("verdict"))
    for name in layout.required:
        value = (
            null_if_empty(F.col(name))
            if layout.columns[name] == "string"
            else F.col(name)
        )
        problem = problem.when(value.isNull(), f"missing_{name}")
    content = F.when(problem.isNotNull(), F.coalesce("body", F.to_json("fields")))
    return typed_df.select(
        *metadata_cols,
        "position",
        problem.alias("problem"),
        content.alias("content"),
        *layout.columns,
    )


def filter_accepted(records: DataFrame) -> DataFrame:
    """Keep rows whose ``problem`` is null and drop the validation columns."""
    return records.filter(F.col("problem").isNull()).drop("problem", "content")


def refused(records: DataFrame) -> DataFrame:
    """Return failed slices, invalid reports and rejected records, with their rejection reason and source metadata."""
    metadata_cols = [
        "response_id",
        "fetched_at",
        "fleet_uuid",
        "slice_start",
        "position",
    ]
    return records.filter(F.col("problem").isNotNull()).select(
        *metadata_cols, "problem", "content"
    )


def with_fetch_order(df: DataFrame) -> DataFrame:
    """Add null fetch order columns to rows that did not come from a report, so that they sort first."""
    return with_null_columns(df, dict(zip(FETCH_ORDER, ("timestamp", "bigint", "int"))))


def read_response_files(
    spark: SparkSession, path: str, endpoint: str, fleet_uuid: str | None = None
) -> DataFrame:
    """Read downloaded CSV or JSON files as landed responses, using the file modification time as ``fetched_at``."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("response_id"),
        F.lit(endpoint).alias("endpoint"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(fleet_uuid).cast("string").alias("fleet_uuid"),
        F.lit(None).cast("timestamp_ntz").alias("slice_start"),
        F.lit(None).cast("string").alias("request_cursor"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def _split_fields(record: Column) -> Column:
    """Split a record into fields. Only the few quoted fields need a regex; unquoted segments are split on commas."""

    def parse_segment(segment: Column) -> Column:
        inner = F.regexp_extract(segment, r'\A"((?>[^"]+|"")*+)', 1)
        unquoted = F.concat(
            F.replace(inner, F.lit('""'), F.lit('"')),
            F.substr(segment, F.length(inner) + 3),
        )
        return F.when(segment.startswith('"'), F.array(unquoted)).otherwise(
            F.split(segment, ",")
        )

    segments = F.regexp_extract_all(
        F.concat(F.lit(","), record),
        F.lit(f",({_QUOTED_FIELD_PATTERN}[^,]*|{_UNQUOTED_FIELDS_PATTERN})"),
    )
    return F.flatten(F.transform(segments, parse_segment))
