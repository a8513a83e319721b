"""Transform the staff planner's employee export, which has one wage column per employee group.

Any non-null wage, including 0, indicates membership. Group columns are detected by prefix, so adding a fleet
requires no code change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.parsing import parse
from fleetlens.functions.text import full_name
from fleetlens.operators.columns import column
from fleetlens.rules import GROUP_COLUMN_PREFIX

# Columns of the planner's short export (semicolon-delimited, no header). The last two are unused.
SHORT_EXPORT_COLUMNS = (
    "first_name",
    "last_name",
    "username",
    "salary_id",
    "city",
    "spare_1",
    "spare_2",
)


def get_group_labels(employees: DataFrame) -> dict[str, str]:
    """Map each group column to its label, preserving column order."""
    return {
        name: name[len(GROUP_COLUMN_PREFIX) :].replace("_", " ")
        for name in employees.columns
        if name.lower().startswith(GROUP_COLUMN_PREFIX)
    }


def get_driver_group_labels(employees: DataFrame) -> dict[str, str]:
    """Filter :func:`get_group_labels` to non-test driver groups, which represent fleets."""
    labels = get_group_labels(employees).items()
    return {
        name: label
        for name, label in labels
        if "driver" in label.lower() and "test" not in label.lower()
    }


def concat_driver_groups(employees: DataFrame) -> Column:
    """Concatenate each row's driver group labels into a comma-separated string."""
    labels = get_driver_group_labels(employees).items()
    return F.concat_ws(
        ", ", *(F.when(column(name).isNotNull(), label) for name, label in labels)
    )


def unpivot_groups(employees: DataFrame) -> DataFrame:
    """Unpivot to one row per employee and group, with the wage and an ``is_member`` flag."""
    id_columns = ["salary_identifier", "first_name", "last_name", "username"]
    wage_columns = [
        column(name).alias(label) for name, label in get_group_labels(employees).items()
    ]
    return employees.unpivot(
        id_columns, wage_columns, "group_label", "wage"
    ).withColumn("is_member", F.isnotnull("wage"))


def collect_group_members(employees: DataFrame) -> DataFrame:
    """Return one row per driver group with its row count and sorted, distinct usernames.

    Each group's usernames are collected into a single array. For groups too large for that, use
    :func:`unpivot_groups` instead.
    """
    labels = list(get_driver_group_labels(employees).values())
    members = (
        unpivot_groups(employees)
        .filter(F.col("is_member") & F.col("group_label").isin(labels))
        .groupBy("group_label", F.nullif("username", F.lit("")).alias("username"))
        .count()
        .groupBy("group_label")
        .agg(
            F.sum("count").alias("rows"),
            F.sort_array(F.collect_list("username")).alias("usernames"),
        )
    )
    groups = employees.sparkSession.tvf.explode(
        F.lit(labels).cast("array<string>")
    ).toDF("group_label")
    return groups.join(members, "group_label", "left").select(
        "group_label",
        F.coalesce("rows", F.lit(0)).alias("member_rows"),
        F.coalesce("usernames", F.array()).alias("members"),
    )


def normalize_short_export(records: DataFrame) -> DataFrame:
    """Drop the short export's unused columns and add the full name and a numeric salary id."""
    return records.select(
        *SHORT_EXPORT_COLUMNS[:5],
        full_name(F.col("first_name"), "", F.col("last_name")).alias("fullname"),
        parse(F.col("salary_id"), "bigint", r"\d{1,18}").alias("salary_number"),
    )
