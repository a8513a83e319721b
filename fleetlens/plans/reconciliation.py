"""Reconcile driver records across the ERP, backend and roster.

``erp``, ``backend`` and ``roster`` are the normalized DataFrames produced by :mod:`fleetlens.plans.people`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import ascii_lower, full_name, name_key, null_if_missing
from fleetlens.operators.columns import union_by_name
from fleetlens.operators.graphs import connected_components
from fleetlens.operators.joins import skew_safe_join, reconcile, find_unmatched_rows
from fleetlens.operators.similarity import edit_distance_join
from fleetlens.plans.people import (
    active_supplier_filters,
    decode_driver_ids,
    with_login,
)
from fleetlens.rules import PARTNER_MODEL
from fleetlens.sources.erp import read_records, text_field
from fleetlens.storage import materialize

ERP_LOGIN_COLUMN = "backend_username_in_erp"
BACKEND_LOGIN_COLUMN = "backend_username_in_backend"

# Driver fields present in both the ERP and the backend.
SHARED_FIELDS = {
    "uuid": ("backend_uuid_in_erp", "driver_uuid_in_backend"),
    "fullname": ("fullname_in_erp", "fullname_in_backend"),
    "fleetname": ("fleetname_in_erp", "fleetname_in_backend"),
}


def reconcile_with_backend(erp: DataFrame, backend: DataFrame) -> DataFrame:
    """Full outer join ERP and backend drivers on username."""
    joined = reconcile(erp, ERP_LOGIN_COLUMN, backend, BACKEND_LOGIN_COLUMN)
    return joined.select(
        F.coalesce(ERP_LOGIN_COLUMN, BACKEND_LOGIN_COLUMN).alias("backend_username"),
        "*",
    )


def reconcile_with_roster(erp: DataFrame, roster: DataFrame) -> DataFrame:
    """Full outer join ERP and roster drivers on salary id."""
    joined = reconcile(erp, "salary_id_in_erp", roster, "salary_id_in_roster")
    return joined.select(
        F.coalesce("salary_id_in_erp", "salary_id_in_roster").alias("salary_id"), "*"
    )


def three_way(erp: DataFrame, backend: DataFrame, roster: DataFrame) -> DataFrame:
    """Full outer join all three sources, with ``presence`` listing those that contribute to each row.

    The backend and roster share no join key, so they can only be matched through an ERP row.
    """
    source_dfs = {"erp": erp, "backend": backend, "roster": roster}
    tagged = {name: df.withColumn(name, F.lit(name)) for name, df in source_dfs.items()}
    erp_backend = materialize(
        reconcile(
            tagged["erp"], ERP_LOGIN_COLUMN, tagged["backend"], BACKEND_LOGIN_COLUMN
        )
    )
    joined = reconcile(
        erp_backend, "salary_id_in_erp", tagged["roster"], "salary_id_in_roster"
    )
    return joined.select(F.concat_ws("+", *source_dfs).alias("presence"), "*").drop(
        *source_dfs
    )


def missing_in_erp(
    erp_dump: DataFrame, employees: DataFrame, drivers: DataFrame, users: DataFrame
) -> dict[str, DataFrame]:
    """Return the roster and backend records whose key matches no active ERP supplier in any company."""
    suppliers = read_records(erp_dump, PARTNER_MODEL, active_supplier_filters())

    def find_missing(
        source: str, df: DataFrame, key: str, separator: str, erp_field: str
    ) -> DataFrame:
        candidates = df.select(
            F.lit(source).alias("source"),
            null_if_missing(F.col(key)).alias("match_key"),
            full_name(F.col("first_name"), separator, F.col("last_name")).alias(
                "fullname"
            ),
        )
        return find_unmatched_rows(
            candidates,
            "match_key",
            suppliers.select(text_field(erp_field).alias("key")),
            "key",
        )

    mutually_linked = with_login(decode_driver_ids(drivers), users).filter(
        F.col("login.driver") == F.col("driver_uuid")
    )
    return {
        "roster": find_missing(
            "roster", employees, "salary_identifier", "", "x_salary_id"
        ),
        "backend": find_missing(
            "backend", mutually_linked, "login.username", " ", "x_driver_app_username"
        ),
    }


def find_field_conflicts(erp: DataFrame, backend: DataFrame) -> DataFrame:
    """Join ERP and backend drivers on username and return one row per pair and mismatched shared field."""
    fields = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(erp_col).alias("value_in_erp"),
            F.col(backend_col).alias("value_in_backend"),
        )
        for name, (erp_col, backend_col) in SHARED_FIELDS.items()
    ]
    erp_value = F.col("value_in_erp")
    backend_value = F.col("value_in_backend")
    conflict_type = (
        F.when(erp_value.isNull(), "missing_in_erp")
        .when(backend_value.isNull(), "missing_in_backend")
        .when(ascii_lower(erp_value) == ascii_lower(backend_value), "case_only")
        .otherwise("different")
    )
    return (
        erp.join(backend, F.col(ERP_LOGIN_COLUMN) == F.col(BACKEND_LOGIN_COLUMN))
        .select(*_pair_id_columns(), F.inline(F.array(*fields)))
        .filter(~erp_value.eqNullSafe(backend_value))
        .withColumn("conflict", conflict_type)
    )


def fuzzy_match_names(
    erp: DataFrame, backend: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest matches by name edit distance for rows that have no username match."""

    def prepare_unmatched(
        df: DataFrame, key: str, other_df: DataFrame, other_key: str, name_col: str
    ) -> DataFrame:
        unmatched = find_unmatched_rows(df, key, other_df, other_key).withColumn(
            "name", name_key(F.col(name_col))
        )
        return materialize(unmatched).filter(F.col("name").isNotNull())

    unmatched_erp = prepare_unmatched(
        erp, ERP_LOGIN_COLUMN, backend, BACKEND_LOGIN_COLUMN, "fullname_in_erp"
    )
    unmatched_backend = prepare_unmatched(
        backend, BACKEND_LOGIN_COLUMN, erp, ERP_LOGIN_COLUMN, "fullname_in_backend"
    )
    same_fleet = (
        F.col("fleetname_in_erp") == F.col("fleetname_in_backend")
    ).eqNullSafe(True)
    return (
        edit_distance_join(unmatched_erp, unmatched_backend, "name", max_distance)
        .join(unmatched_erp.withColumnRenamed("name", "left_text"), "left_text")
        .join(unmatched_backend.withColumnRenamed("name", "right_text"), "right_text")
        .select(
            *_pair_id_columns(),
            "fullname_in_erp",
            "fullname_in_backend",
            "edit_distance",
            same_fleet.alias("same_fleet"),
        )
    )


def cluster_identities(
    erp_dump: DataFrame, users: DataFrame, employees: DataFrame
) -> DataFrame:
    """Cluster partners, logins and roster ids into connected components based on shared keys.

    A valid cluster has one login. ``cluster_id`` is the smallest member id.
    """

    def build_member_columns(
        prefix: str, source_id: Column, **keys: Column
    ) -> list[Column]:
        match_keys = [
            F.concat(F.lit(f"{kind}:"), null_if_missing(value))
            for kind, value in keys.items()
        ]
        member_id = F.concat(F.lit(prefix), source_id.cast("string"))
        return [
            member_id.alias("member_id"),
            F.array_compact(F.array(*match_keys)).alias("keys"),
        ]

    partners = read_records(erp_dump, PARTNER_MODEL).select(
        build_member_columns(
            "erp:",
            F.col("record_id"),
            login=text_field("x_driver_app_username"),
            driver=text_field("x_backend_uuid"),
            salary=text_field("x_salary_id"),
        )
    )
    logins = users.select(
        build_member_columns(
            "user:", F.col("uuid"), login=F.col("username"), driver=F.col("driver")
        )
    )
    salary_id = F.col("salary_identifier")
    salary_ids = (
        employees.filter(null_if_missing(salary_id).isNotNull())
        .select(salary_id)
        .distinct()
    )
    members = materialize(
        union_by_name(
            [
                partners,
                logins,
                salary_ids.select(
                    build_member_columns("roster:", salary_id, salary=salary_id)
                ),
            ]
        )
    )

    # Link each member to the smallest member id sharing its key. This connects them without generating all pairs.
    member_keys = members.select("member_id", F.explode("keys").alias("key"))
    min_ids = member_keys.groupBy("key").agg(F.min("member_id").alias("b"))
    components = connected_components(
        skew_safe_join(member_keys, min_ids, "key").select(
            F.col("member_id").alias("a"), "b"
        )
    )

    assignments = members.join(
        components, F.col("member_id") == F.col("node"), "left"
    ).select("member_id", F.coalesce("component", "member_id").alias("component"))
    clusters = assignments.groupBy("component").agg(
        F.min("member_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.count_if(F.col("member_id").startswith("user:")).alias("login_count"),
    )
    return skew_safe_join(assignments, clusters, "component").drop("component")


def _pair_id_columns() -> list[Column]:
    return [
        F.col("erp_id_in_erp").alias("erp_id"),
        F.col("driver_uuid_in_backend").alias("driver_uuid"),
    ]
