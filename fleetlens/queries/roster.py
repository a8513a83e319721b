"""Queries that reshape the employee export from the staff scheduling system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.columns import drop_sparse_rows
from fleetlens.plans import roster
from fleetlens.sources.catalog import read_tables


def roster_dense_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster rows with at least four populated columns."""
    return drop_sparse_rows(
        *read_tables(spark, data_dir, "roster_employees"), least_filled=4
    )


ROSTER_DENSE_ROWS_SQL = """
    WITH cleaned AS (
        SELECT nullif(COLUMNS('^(salary_identifier|.*name|city)$'), ''),
               if(isnan(COLUMNS('^employee_group_')), NULL, COLUMNS('^employee_group_'))
        FROM roster_employees)
    SELECT *, list_count(to_json(cleaned) ->> '$.*')::INT AS filled_cells
    FROM cleaned WHERE filled_cells >= 4"""


def roster_groups_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the roster's group columns into one wage row per employee and group."""
    return roster.unpivot_groups(*read_tables(spark, data_dir, "roster_employees"))


ROSTER_GROUPS_LONG_SQL = """
    SELECT salary_identifier, first_name, last_name, username, replace(name[16:], '_', ' ') AS group_label, wage,
           wage IS NOT NULL AS is_member
    FROM roster_employees UNPIVOT INCLUDE NULLS (wage FOR name IN (COLUMNS('^employee_group_')))"""


def roster_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per roster driver group with a list of its members."""
    return roster.collect_group_members(
        *read_tables(spark, data_dir, "roster_employees")
    )


ROSTER_GROUP_MEMBERS_SQL = f"""
    SELECT group_label, count(wage) AS member_rows,
           coalesce(list_sort(list(DISTINCT username) FILTER (is_member AND username <> '')), []) AS members
    FROM ({ROSTER_GROUPS_LONG_SQL})
    WHERE group_label LIKE '%driver%' AND group_label NOT LIKE '%test%' GROUP BY group_label"""
