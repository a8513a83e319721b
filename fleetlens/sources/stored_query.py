"""Run report queries that analysts store as SQL text."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import DataFrame

from fleetlens.operators.columns import detect_timestamps
from fleetlens.sources.catalog import Sources

# Literals, quoted identifiers and comments match as single tokens, so braces inside them are not table placeholders.
_TOKEN = re.compile(
    r"""\b[rR]'[^']*'|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|\{(?P<table>\w+)\}""",
    re.DOTALL,
)


def run_stored_query(sources: Sources, text: str, **parameters: Any) -> DataFrame:
    """Run parameterized SQL against the sources and cast the result's timestamp columns, detected by name.

    The query references source tables as ``{deliveries}``, values as ``:name`` and columns as
    ``IDENTIFIER(:name)``. Spark binds the parameters, which prevents SQL injection. A missing
    parameter raises an error.
    """
    tables = {
        name: sources[name]
        for token in _TOKEN.finditer(text)
        if (name := token["table"])
    }
    if tables:
        text = _TOKEN.sub(
            lambda token: (
                token[0] if token["table"] else re.sub("[{}]", r"\g<0>\g<0>", token[0])
            ),
            text,
        )
    return detect_timestamps(sources.spark.sql(text, args=parameters, **tables))
