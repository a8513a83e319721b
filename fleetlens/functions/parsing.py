"""Parse strings from the dispatch system into typed values. Malformed input returns null.

A plain cast is too permissive (it accepts ``yes``, ``1e3``, padded numbers and bare years), so the input is
validated against a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?[+-](?:[01]\d|2[0-3]):[0-5]\d"
)

# Required input pattern for each type. timestamp_ntz drops the UTC offset; timestamp applies it.
_TYPE_PATTERNS = {
    "timestamp": _ISO_TIMESTAMP_PATTERN,
    "timestamp_ntz": _ISO_TIMESTAMP_PATTERN,
    "date": r"\d{4}-\d\d-\d\d",
    "bigint": r"-?\d+",
    "double": r"-?0*\d{1,308}(?:\.\d+)?",
    "boolean": "True|False",
}

# Epoch milliseconds beyond this (the year 2096) indicate a faulty phone clock.
_MAX_EPOCH_MILLIS = 4e12


def parse(text: Column, data_type: str, pattern: str | None = None) -> Column:
    """Cast a string to ``data_type`` if it fully matches ``pattern``, which defaults to the pattern for that type."""
    if data_type == "string":
        return text
    # Strip the offset up front: the timestamp_ntz cast would also drop it, but only after an expensive lookup.
    value = (
        F.left(text, F.length(text) - 6)
        if data_type == "timestamp_ntz" and pattern is None
        else text
    )
    return F.when(
        text.rlike(rf"\A(?:{pattern or _TYPE_PATTERNS[data_type]})\z"),
        value.try_cast(data_type),
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert a phone's epoch milliseconds to a timestamp, truncating any fraction. Returns null if out of range."""
    return F.when(
        millis.between(0, _MAX_EPOCH_MILLIS), F.timestamp_millis(millis.cast("bigint"))
    )
