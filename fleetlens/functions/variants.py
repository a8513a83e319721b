"""Strictly typed accessors for JSON values stored as variants.

A variant cast coerces between JSON types, turning ``false`` into ``0`` or ``'false'``. The ERP writes
``false`` for every empty field, so these functions check the JSON type before casting.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DECIMAL = "decimal(38,9)"

_END_SENTINEL = "nothing follows the first value"


def json_object(text: Column, data_type: str) -> Column:
    """Parse a string containing exactly one JSON object into a struct or map. Returns null for any other input.

    The parser ignores trailing content, so the input is wrapped in an array whose second element must be a sentinel.
    Duplicate keys resolve to the last value. This requires ``spark.sql.variant.allowDuplicateKeys``, which this
    function enables on the active session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def unwrap(wrapped: Column) -> Column:
        is_single_value = F.try_variant_get(wrapped, "$[1]", "string") == _END_SENTINEL
        return F.when(is_single_value, F.try_variant_get(wrapped, "$[0]", data_type))

    return F.transform(
        F.array(
            F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')))
        ),
        unwrap,
    )[0]


def json_text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_boolean(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_integer(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Cast any JSON number to a decimal."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast(DECIMAL),
    )


def unwrap_to_one(value: Column) -> tuple[Column, Column]:
    """Extract the id and label from an ERP to-one relation ``[id, label]``. Both are null for any other input."""
    elements = value.try_cast("array<variant>")
    related_id = json_integer(F.get(elements, 0))
    label = json_text(F.get(elements, 1))
    is_pair = (F.size(elements) == 2) & related_id.isNotNull() & label.isNotNull()
    return F.when(is_pair, related_id), F.when(is_pair, label)


def serialize_to_many(value: Column) -> Column:
    """Serialize an array of ids to a string such as ``[1, 2]``. Returns null for any other input."""
    ids = value.try_cast("array<string>")
    is_id_list = (F.schema_of_variant(value) == "ARRAY<BIGINT>") | (F.size(ids) == 0)
    return F.when(is_id_list, F.concat(F.lit("["), F.array_join(ids, ", "), F.lit("]")))
