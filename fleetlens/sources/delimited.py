"""Read delimited text exports, such as those from the staff planner."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.operators.columns import quoted
from fleetlens.operators.costly import with_column_no_pushdown
from fleetlens.sources.records import read_records
from fleetlens.storage import read_first_bytes

_MAX_HEADER_BYTES = 1 << 17

# RFC 4180 quoting. Every value round-trips, except that empty strings are read back as null.
CSV_DIALECT = {
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | StructType | str | None = None,
    separator: str = ",",
    header: bool = True,
    line_end: str | None = None,
    malformed: str | None = None,
) -> DataFrame:
    """Read delimited text with a schema, or as string columns named by ``columns`` or by the header.

    A malformed record raises an error unless ``malformed`` names an extra string column to store it in. Files with
    mismatched headers also raise an error. If ``line_end`` is omitted, it is detected from the first record. Quoted
    fields may contain line breaks, and large files are still read in parallel.
    """
    header_names, detected_line_end = read_header(spark, path, separator)
    if not isinstance(columns, str | StructType):
        columns = ", ".join(
            f"{quoted(name)} string"
            for name in [*(columns or header_names), malformed]
            if name
        )
    records_df = read_records(
        spark, path, separator, (line_end or detected_line_end).replace("\r\n", "\n")
    )
    if header:
        if (
            records_df.filter("is_first")
            .select(F.translate("record", '"', ""))
            .distinct()
            .count()
            > 1
        ):
            raise ValueError(f"The files of {path} have different headers")
        records_df = records_df.filter(~F.col("is_first"))
    options = {
        name: value
        for name, value in CSV_DIALECT.items()
        if name not in ("multiLine", "lineSep")
    }
    if malformed:
        options |= {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": malformed}
    schema = columns if isinstance(columns, str) else columns.toDDL()
    fields = F.from_csv("record", schema, options | {"sep": separator})
    return with_column_no_pushdown(records_df, "fields", fields).select("fields.*")


def read_header(
    spark: SparkSession, path: str, separator: str = ","
) -> tuple[list[str], str]:
    """Return the first record's fields and line terminator. Empty fields are named ``_c<index>``."""

    def track_line_endings(text: str) -> Iterator[str]:
        for line in io.StringIO(text, newline=""):
            line_endings.append(line[len(line.rstrip("\r\n")) :])
            yield line

    line_endings = []
    for file in spark.read.text(path).inputFiles():
        sample = read_first_bytes(spark, file, _MAX_HEADER_BYTES).decode(
            "utf-8-sig", "replace"
        )
        for fields in filter(
            None, csv.reader(track_line_endings(sample), delimiter=separator)
        ):
            return [
                field or f"_c{index}" for index, field in enumerate(fields)
            ], line_endings[-1] or "\n"
    return [], "\n"
