"""Cleaning and formatting of names, phone numbers and ids."""

from __future__ import annotations

import re
import string

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.rules import COMPANY_TAG, MISSING_VALUE_STRINGS

_SPACE = r"\p{IsWhite_Space}"
_OUTER_SPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"

# The ampersand must be escaped first because the other entities contain one.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def null_if_missing(text: Column) -> Column:
    """Replace missing-value placeholders with null."""
    return F.when(~text.isin(*MISSING_VALUE_STRINGS), text)


def underscores_to_spaces(name: Column) -> Column:
    """Replace the underscores in an identifier with spaces."""
    return F.replace(name, F.lit("_"), F.lit(" "))


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove ``prefix`` from a string, or return null if the string does not start with it."""
    return F.when(text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1)))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def clean_phone(number: Column) -> Column:
    """Remove only spaces, commas, dots and hyphens from a phone number."""
    return F.translate(number, " ,.-", "")


def full_name(left: Column, separator: str, right: Column) -> Column:
    """Concatenate two name parts. Unlike ``concat_ws``, returns null if either part is null."""
    return F.concat(left, F.lit(separator), right)


def sort_name(first_name: Column, last_name: Column) -> Column:
    """Format a name as ``Last, First`` with both parts trimmed, for comparison across systems."""
    return full_name(strip(last_name), ", ", strip(first_name))


def clean_fleet_name(labels: Column, company_tag: str = COMPANY_TAG) -> Column:
    """Normalize planner group labels such as ``zuvo drivers corvenby`` to lowercase fleet names.

    All exact occurrences of the first matched prefix are removed. Labels without a match are unchanged.
    """
    prefix = F.regexp_extract(labels, rf"(?i){re.escape(company_tag)}.?drivers?\s", 0)
    return F.when(prefix == "", labels).otherwise(F.lower(F.replace(labels, prefix)))


def uuid_text(raw: Column, force_v4: bool = True) -> Column:
    """Format 16 bytes as an 8-4-4-4-12 UUID string. Returns null for any other length.

    The backend publishes its ids with the version 4 and variant bits set, regardless of the stored value.
    """
    hex_digits, version = F.hex(raw), "$3"
    if force_v4:
        variant = F.translate(hex_digits.substr(17, 1), "0123456789ABCDEF", "89AB" * 4)
        hex_digits = F.overlay(hex_digits, variant, 17)
        version = "4"
    hyphenated = F.regexp_replace(
        hex_digits, "(.{8})(.{4})(.)(...)(.{4})", f"$1-$2-{version}$4-$5-"
    )
    return F.when(F.length(raw) == 16, F.translate(hyphenated, "ABCDEF", "abcdef"))


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase a string and remove accents. Uses Arrow because Spark has no built-in Unicode decomposition."""

    @F.arrow_udf("string")
    def decompose(texts: pa.Array) -> pa.Array:
        return pc.utf8_lower(pc.utf8_normalize(texts, form="NFKD"))

    return F.regexp_replace(decompose(text.cast("string")), r"\p{M}", "")


def slug(text: Column) -> Column:
    """Build a path-safe slug of a-z, 0-9 and single hyphens, falling back to ``unnamed``."""
    hyphenated = F.btrim(
        F.regexp_replace(fold_case_and_accents(text), "[^a-z0-9]+", "-"), F.lit("-")
    )
    return F.coalesce(null_if_empty(hyphenated), F.lit("unnamed"))


def truncate_with_hash(text: Column, max_length: int) -> Column:
    """Limit a string to ``max_length`` characters. Truncated values end in a hash suffix to avoid collisions."""
    suffix = F.concat(F.lit("-"), F.sha2(text, 256).substr(1, 16))
    return F.when(
        F.length(text) > max_length, F.concat(text.substr(1, max_length - 17), suffix)
    ).otherwise(text)


def name_key(name: Column) -> Column:
    """Build a match key from a person's name, ignoring case, accents, punctuation and word order.

    Returns null if no words remain.
    """
    words = F.regexp_extract_all(fold_case_and_accents(name), F.lit("[a-z]+"), 0)
    return null_if_empty(F.array_join(F.sort_array(words), " "))


def escape_html(text: Column) -> Column:
    """Escape HTML special characters. Returns an empty string for null."""
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.coalesce(text, F.lit(""))
