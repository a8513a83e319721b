"""Read the staff planner's delimited text exports, which use the planner's own column headers."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.rules import GROUP_COLUMN_PREFIX
from fleetlens.sources.delimited import read_delimited, read_header

SHIFT_FILE_COLUMNS = (
    "salary_identifier",
    "start_date",
    "end_date",
    "employee_group",
    "salary_type",
)
EMPLOYEE_FILE_COLUMNS = (
    "salary_identifier",
    "first_name",
    "last_name",
    "username",
    f"{GROUP_COLUMN_PREFIX}managers",
)


def read_roster_export(
    spark: SparkSession,
    path: str,
    required: Collection[str] = (),
    separator: str = ";",
    line_end: str | None = None,
) -> DataFrame:
    """Read an employee or planned shift export in the format of ``roster_employees`` or ``roster_shifts``.

    Column names are normalized from the header: ``Employee group: Managers`` becomes the wage column
    ``employee_group_managers``, and ``Employee Group (role)`` the string column ``employee_group``. A missing
    required column raises ValueError. If a record has the wrong field count or an unparseable wage or date,
    ``problem`` gives the reason and ``content`` holds the record.
    """
    names = list(map(_normalize_column_name, read_header(spark, path, separator)[0]))
    if missing_cols := sorted(set(required) - set(names)):
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    column_types = {
        name: "double" for name in names if name.startswith(GROUP_COLUMN_PREFIX)
    }
    column_types |= {name: "timestamp_ntz" for name in names if name.endswith("_date")}
    typed_cols = {
        name: F.col(name).try_cast(column_types.get(name, "string")) for name in names
    }

    problem = F.when(F.col("_malformed").isNotNull(), "bad_width")
    for name in column_types:
        problem = problem.when(
            F.col(name).isNotNull() & typed_cols[name].isNull(), f"unreadable_{name}"
        )
    content = F.when(
        problem.isNotNull(), F.coalesce("_malformed", F.to_json(F.struct(*names)))
    )
    raw_df = read_delimited(
        spark, path, names, separator, line_end=line_end, malformed="_malformed"
    )
    return raw_df.withColumns(
        {**typed_cols, "problem": problem, "content": content}
    ).drop("_malformed")


def _normalize_column_name(header: str) -> str:
    without_parentheticals = re.sub(r"\(.*?\)", "", header)
    return "_".join(re.findall(r"\w+", without_parentheticals.lower()))
