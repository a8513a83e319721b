"""Normalize driver records from three systems: the ERP, the dispatch backend and the staff roster."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import (
    clean_fleet_name,
    full_name,
    sort_name,
    underscores_to_spaces,
    strip,
    uuid_text,
)
from fleetlens.functions.variants import unwrap_to_one
from fleetlens.operators.columns import (
    SourceMapping,
    standardize_missing,
    union_by_name,
    add_column_suffix,
)
from fleetlens.plans.roster import concat_driver_groups
from fleetlens.rules import GROUP_COLUMN_PREFIX, PARTNER_MODEL, UK_COMPANY_ID
from fleetlens.sources.erp import (
    Filter,
    field,
    matches_filters,
    read_records,
    text_field,
)


def active_supplier_filters(company_id: int | None = None) -> tuple[Filter, ...]:
    """Return ERP filters for active drivers (stored as suppliers), optionally limited to one company."""
    company_filters = () if company_id is None else (("company_id", "=", company_id),)
    return (("supplier", "=", True), ("active", "=", True), *company_filters)


UK_DRIVER_FILTERS = active_supplier_filters(UK_COMPANY_ID)


def erp_drivers(
    erp_dump: DataFrame, filters: Sequence[Filter] = UK_DRIVER_FILTERS
) -> DataFrame:
    """Filter ERP partners, standardize column names and convert missing values to null."""
    _, fleet_label = unwrap_to_one(field("x_fleet"))
    partners = read_records(erp_dump, PARTNER_MODEL, filters).select(
        F.col("record_id").alias("erp_id"),
        text_field("x_driver_app_username").alias("backend_username"),
        text_field("x_backend_uuid").alias("backend_uuid"),
        text_field("x_salary_id").alias("salary_id"),
        underscores_to_spaces(fleet_label).alias("fleetname"),
        strip(text_field("display_name")).alias("fullname"),
    )
    return add_column_suffix(standardize_missing(partners, spare=["erp_id"]), "_in_erp")


def decode_driver_ids(drivers: DataFrame, force_v4: bool = True) -> DataFrame:
    """Decode the backend driver table's ids to strings: ``driver_uuid``, ``user_uuid`` and ``fleet_uuid``."""
    source_columns = {
        "driver_uuid": "uuid",
        "user_uuid": "user_ds_uuid",
        "fleet_uuid": "fleet_uuid",
    }
    decoded = {
        name: uuid_text(F.col(raw), force_v4) for name, raw in source_columns.items()
    }
    return drivers.withColumns(decoded).drop("uuid", "user_ds_uuid")


def with_login(decoded_drivers: DataFrame, users: DataFrame) -> DataFrame:
    """Add the driver's user record as a ``login`` struct, or null if no user matches."""
    logins = users.select(
        F.col("uuid").alias("user_uuid"), F.struct("username", "driver").alias("login")
    )
    return decoded_drivers.join(logins, "user_uuid", "left")


def link_drivers(drivers: DataFrame, users: DataFrame, fleets: DataFrame) -> DataFrame:
    """Left join backend drivers to users and fleets, adding ``login`` and ``fleet`` structs (null if unmatched)."""
    fleet_lookup = fleets.select(
        F.col("uuid").alias("fleet_uuid"),
        F.struct("backend_name", "country_code").alias("fleet"),
    )
    return with_login(decode_driver_ids(drivers), users).join(
        fleet_lookup, "fleet_uuid", "left"
    )


def backend_drivers(linked: DataFrame) -> DataFrame:
    """Normalize the rows from :func:`link_drivers` that have both a fleet and a login.

    Column names are standardized and missing values are converted to null.
    """
    matched = linked.filter(
        F.col("login").isNotNull() & F.col("fleet").isNotNull()
    ).select(
        "driver_uuid",
        "user_uuid",
        F.col("login.username").alias("backend_username"),
        sort_name(F.col("first_name"), F.col("last_name")).alias("fullname"),
        underscores_to_spaces(F.col("fleet.backend_name")).alias("fleetname"),
        "fleet.country_code",
    )
    return add_column_suffix(standardize_missing(matched), "_in_backend")


def get_raw_backend_tables(
    linked: DataFrame, users: DataFrame, fleets: DataFrame
) -> dict[str, DataFrame]:
    """Return the backend's drivers, orphan drivers, driver logins and fleets without normalizing their values."""
    name = sort_name(F.col("first_name"), F.col("last_name")).alias("fullname")
    driver_columns = ["driver_uuid", "fleet_uuid", "user_uuid", name]
    logins = users.select("uuid", "driver", "username").toDF(
        "user_uuid", "driver_uuid", "backend_username"
    )
    return {
        "drivers": linked.select(driver_columns),
        "drivers_without_fleet": linked.filter(F.isnull("fleet")).select(
            driver_columns
        ),
        "drivers_without_user": linked.filter(F.isnull("login")).select(driver_columns),
        "fleets": fleets.select("uuid", "backend_name", "country_code").toDF(
            "fleet_uuid", "fleetname", "country_code"
        ),
        "users": logins.join(
            linked.select("user_uuid").distinct(), "user_uuid", "left_semi"
        ),
    }


def orphan_drivers(linked: DataFrame) -> DataFrame:
    """Return one row per unmatched foreign key in the output of :func:`link_drivers`: ``no_fleet`` or ``no_user``."""
    checks = [
        F.struct(
            F.lit(problem).alias("problem"),
            F.col(key).alias("missing_uuid"),
            F.isnull(record).alias("broken"),
        )
        for problem, key, record in (
            ("no_fleet", "fleet_uuid", "fleet"),
            ("no_user", "user_uuid", "login"),
        )
    ]
    name = sort_name(F.col("first_name"), F.col("last_name"))
    check_results = linked.select(
        "driver_uuid", F.inline(F.array(*checks)), name.alias("fullname")
    )
    return check_results.filter("broken").drop("broken")


def join_drivers_to_fleets(drivers: DataFrame, fleets: DataFrame) -> DataFrame:
    """Join drivers to fleet names on the ids exactly as stored, as the backend database does."""
    fleet_names = fleets.select(
        F.col("uuid").alias("fleet_uuid"), F.col("backend_name").alias("fleet_name")
    )
    driver_name = full_name(F.col("first_name"), " ", F.col("last_name"))
    return (
        decode_driver_ids(drivers.filter(F.length("uuid") == 16), force_v4=False)
        .join(fleet_names, "fleet_uuid")
        .select("driver_uuid", driver_name.alias("driver_name"), "fleet_name")
    )


def normalize_roster_drivers(employees: DataFrame) -> DataFrame:
    """Exclude managers from the roster, standardize column names and convert missing values to null.

    The staff planner marks managers with a wage of 0 in the managers group.
    """
    non_managers = employees.filter(
        ~F.col(f"{GROUP_COLUMN_PREFIX}managers").eqNullSafe(0)
    ).select(
        F.col("salary_identifier").alias("salary_id"),
        "username",
        sort_name(F.col("first_name"), F.col("last_name")).alias("fullname"),
        concat_driver_groups(employees).alias("fleetname"),
    )
    cleaned = non_managers.withColumn("fleetname", clean_fleet_name(F.col("fleetname")))
    return add_column_suffix(standardize_missing(cleaned), "_in_roster")


def build_active_driver_mappings(as_of: datetime) -> dict[str, SourceMapping]:
    """Build each source's active-driver filter and its column mappings for key, name, username and salary id."""
    first_name = F.col("first_name")
    last_name = F.col("last_name")
    deleted_at = F.col("deleted_at")
    return {
        "backend": SourceMapping(
            mask=deleted_at.isNull() | (deleted_at > as_of),
            derived={
                "record_key": F.col("driver_uuid"),
                "fullname": full_name(last_name, ", ", first_name),
                "username": F.col("login.username"),
            },
        ),
        "erp": SourceMapping(
            mask=matches_filters([("active", "=", True)])
            & text_field("job_position").rlike("(?i)driver"),
            derived={
                "record_key": F.col("record_id").cast("string"),
                "fullname": text_field("display_name"),
                "username": text_field("x_driver_app_username"),
                "salary_id": text_field("x_salary_id"),
            },
        ),
        "roster": SourceMapping(
            derived={
                "record_key": F.col("salary_identifier"),
                "fullname": full_name(first_name, "", last_name),
                "salary_id": F.col("salary_identifier"),
            },
            passed=["username"],
        ),
    }


def union_active_drivers(
    drivers: DataFrame,
    users: DataFrame,
    erp_dump: DataFrame,
    employees: DataFrame,
    mappings: Mapping[str, SourceMapping],
) -> DataFrame:
    """Apply each source's mapping and union the results, with the system name in a ``source`` column."""
    source_dfs = {
        "backend": with_login(decode_driver_ids(drivers), users),
        "erp": read_records(erp_dump, PARTNER_MODEL),
        "roster": employees,
    }
    return union_by_name(
        [
            mapping.apply(source_dfs[name]).select(F.lit(name).alias("source"), "*")
            for name, mapping in mappings.items()
        ]
    )
