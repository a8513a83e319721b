"""Parse and filter self-describing ERP records, and cast them using their field metadata."""

from __future__ import annotations

import json
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import variants
from fleetlens.functions.parsing import parse
from fleetlens.operators.costly import repartition_if_small, with_column_no_pushdown
from fleetlens.rules import ERP_MISSING_INT

Filter = tuple[str, str, Any]

# ERP field types that are stored as strings, and the ERP's datetime format.
TEXT_TYPES = ("char", "text", "selection", "reference", "html")
_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

# An ERP has a few hundred models; a much higher cardinality means the column holds the wrong data.
MAX_MODELS = 10_000

_COMPARISONS = {
    "=": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "like": lambda column, substring: column.contains(substring),
    "ilike": lambda column, substring: F.lower(column).contains(substring.lower()),
}
_NEGATIONS = {"!=": "=", "not in": "in", "not like": "like", "not ilike": "ilike"}


def parse_records(dump_df: DataFrame) -> DataFrame:
    """Parse ``body`` into ``fields``, a map of variants that is null if the body is not a JSON object."""
    fields = variants.json_object(F.col("body"), "map<string,variant>")
    return with_column_no_pushdown(
        repartition_if_small(dump_df, "record_id"), "fields", fields
    )


def read_records(
    dump_df: DataFrame, model: str, filters: Sequence[Filter] = ()
) -> DataFrame:
    """Return the model's parseable records that match all filters."""
    parsed_df = parse_records(dump_df.filter(F.col("model") == model))
    return parsed_df.filter(F.col("fields").isNotNull() & matches_filters(filters))


def field(name: str) -> Column:
    """Return a parsed record's field as a variant, or null if it is missing."""
    return F.col("fields")[name]


def text_field(name: str) -> Column:
    """Return a field as a string, or null if it is missing, empty (``false``) or of another type."""
    return variants.json_text(field(name))


def matches_filters(filters: Sequence[Filter]) -> Column:
    """Build a predicate that is true when a record matches every ``(field, operator, value)`` filter.

    The value's type determines how the field is read, and relations are compared by id. ``like`` is a
    substring match. A field that is missing or of another type matches only the negated operators.
    """
    return reduce(
        operator.and_,
        (_build_condition(*filter_spec) for filter_spec in filters),
        F.lit(True),
    )


def _build_condition(name: str, comparison: str, value: Any) -> Column:
    if comparison in _NEGATIONS:
        return ~_build_condition(name, _NEGATIONS[comparison], value).eqNullSafe(True)
    if comparison == "in":
        return reduce(
            operator.or_,
            (_build_condition(name, "=", item) for item in value),
            F.lit(False),
        )
    if comparison not in _COMPARISONS:
        raise ValueError(f"Unknown filter operator {comparison!r}")
    return _COMPARISONS[comparison](_comparable_field(name, value), value)


def _comparable_field(name: str, value: Any) -> Column:
    if name == "id":
        return F.col("record_id")
    if isinstance(value, bool):
        return variants.json_boolean(field(name))
    if isinstance(value, str):
        return text_field(name)
    related_id, _ = variants.unwrap_to_one(field(name))
    is_relation = F.get_json_object("field_types", f"$['{name}']").eqNullSafe(
        "many2one"
    )
    return F.coalesce(
        related_id, F.when(~is_relation, variants.json_number(field(name)))
    )


def model_fields(dump_df: DataFrame) -> dict[str, dict[str, str]]:
    """Return each model's field names and types, taken from its first record with parseable metadata."""
    # Every record repeats the metadata, so deduplicate it before parsing.
    metadata_df = dump_df.groupBy("model", "field_types").agg(
        F.min("record_id").alias("record_id")
    )
    valid_df = metadata_df.filter(
        variants.json_object(F.col("field_types"), "map<string,variant>").isNotNull()
    )
    models = (
        valid_df.groupBy("model")
        .agg(F.min_by("field_types", "record_id"))
        .take(MAX_MODELS + 1)
    )
    if len(models) > MAX_MODELS:
        raise ValueError(f"The dump names more than {MAX_MODELS} models")
    return {model: json.loads(field_types) for model, field_types in sorted(models)}


def conform_to_schema(
    records_df: DataFrame,
    field_types: Mapping[str, str],
    missing_int: int | None = ERP_MISSING_INT,
) -> DataFrame:
    """Convert parsed records to a typed table with ``id`` and the columns defined by ``field_types``.

    Fields of unsupported types are skipped. Empty fields default to ``''`` for strings and ``missing_int`` for
    integers and relations, as downstream warehouse consumers expect; pass ``missing_int=None`` to get nulls.
    """
    columns = {"id": F.col("record_id")}
    for name, field_type in field_types.items():
        for column_name, value in _columns_for_field(
            name, field_type, missing_int
        ).items():
            columns.setdefault(column_name, value)
    return records_df.select([value.alias(name) for name, value in columns.items()])


def _columns_for_field(
    name: str, field_type: str, missing_int: int | None
) -> dict[str, Column]:
    value = field(name)
    is_empty = ~variants.json_boolean(value)
    default_int = F.lit(missing_int).cast("bigint")
    if field_type in TEXT_TYPES:
        return {name: F.when(is_empty, "").otherwise(text_field(name))}
    match field_type:
        case "boolean":
            return {name: variants.json_boolean(value)}
        case "integer":
            is_blank = is_empty | (text_field(name) == "")
            return {
                name: F.when(is_blank, default_int).otherwise(
                    variants.json_integer(value)
                )
            }
        case "float":
            return {name: variants.json_number(value)}
        case "date":
            return {name: parse(text_field(name), "date")}
        case "datetime":
            return {name: parse(text_field(name), "timestamp_ntz", _DATETIME_PATTERN)}
        case "many2one":
            related_id, label = variants.unwrap_to_one(value)
            return {
                name: F.coalesce(related_id, default_int),
                f"{name}_value": F.coalesce(label, F.lit("")),
            }
        case "many2many" | "one2many":
            return {
                name: F.when(is_empty, "[]").otherwise(
                    variants.serialize_to_many(value)
                )
            }
    return {}
