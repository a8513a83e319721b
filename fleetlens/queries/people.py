"""Driver extracts and reconciliation across the ERP, backend and roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.jobs import people as jobs
from fleetlens.plans import people, reconciliation
from fleetlens.queries import sql_terms as sql
from fleetlens.queries.trial import LANDED_AT, create_sandbox_run
from fleetlens.sources.catalog import read_tables
from fleetlens.storage import materialize_all

_SORT_NAME_SQL = f"{sql.strip_whitespace('last_name')} || ', ' || {sql.strip_whitespace('first_name')}"

DECODED_DRIVERS_SQL = f"""(
    SELECT {sql.uuid_v4("uuid")} AS driver_uuid, {sql.uuid_v4("user_ds_uuid")} AS user_uuid,
           {sql.uuid_v4("d.fleet_uuid")} AS fleet_uuid, d.* EXCLUDE (uuid, user_ds_uuid, fleet_uuid)
    FROM drivers d)"""


def _read_linked_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.link_drivers(
        *read_tables(spark, data_dir, "drivers", "app_users", "fleets")
    )


def erp_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active UK drivers from the ERP with standard column names and missing values normalized to null."""
    return people.erp_drivers(*read_tables(spark, data_dir, "erp_records"))


ERP_DRIVERS_SQL = f"""
    SELECT erp_id_in_erp, {sql.null_if_missing("COLUMNS(* EXCLUDE (erp_id_in_erp))")}
    FROM (
        SELECT record_id AS erp_id_in_erp, {sql.erp_text("x_driver_app_username")} AS backend_username_in_erp,
               {sql.erp_text("x_backend_uuid")} AS backend_uuid_in_erp,
               {sql.erp_text("x_salary_id")} AS salary_id_in_erp,
               replace({sql.erp_relation_part("x_fleet", 1)}, '_', ' ') AS fleetname_in_erp,
               {sql.strip_whitespace(sql.erp_text("display_name"))} AS fullname_in_erp
        FROM {sql.PARTNERS} WHERE {sql.IS_ACTIVE_SUPPLIER} AND {sql.erp_relation_part("company_id", 0)} = '3')"""


def backend_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backend drivers joined to their fleet and user, with UUIDs decoded and names cleaned."""
    return people.backend_drivers(_read_linked_drivers(spark, data_dir))


BACKEND_DRIVERS_SQL = f"""
    SELECT {sql.null_if_missing("COLUMNS(*)")}
    FROM (
        SELECT driver_uuid AS driver_uuid_in_backend, user_uuid AS user_uuid_in_backend,
               username AS backend_username_in_backend, {_SORT_NAME_SQL} AS fullname_in_backend,
               replace(backend_name, '_', ' ') AS fleetname_in_backend, country_code AS country_code_in_backend
        FROM {DECODED_DRIVERS_SQL} JOIN fleets f ON f.uuid = fleet_uuid JOIN app_users u ON u.uuid = user_uuid)"""


def roster_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per roster driver, with the group columns collapsed into a list of fleets."""
    return people.normalize_roster_drivers(
        *read_tables(spark, data_dir, "roster_employees")
    )


ROSTER_DRIVERS_SQL = f"""
    WITH staff AS (
        SELECT *, array_to_string([
            replace(name[16:], '_', ' ') FOR name IN json_keys(to_json(e))
            IF name LIKE 'employee_group_%driver%' AND name NOT LIKE '%test%' AND (to_json(e) ->> name) IS NOT NULL
        ], ', ') AS labels
        FROM roster_employees e WHERE employee_group_managers IS DISTINCT FROM 0)
    SELECT {sql.null_if_missing("COLUMNS(*)")}
    FROM (
        SELECT salary_identifier AS salary_id_in_roster, username AS username_in_roster,
               {_SORT_NAME_SQL} AS fullname_in_roster,
               replace(labels, regexp_extract(labels, 'zuvo.?drivers? '), '') AS fleetname_in_roster
        FROM staff)"""

_SOURCE_CTES = f"erp AS ({ERP_DRIVERS_SQL}), backend AS ({BACKEND_DRIVERS_SQL}), roster AS ({ROSTER_DRIVERS_SQL})"
_LOGIN_JOIN_CONDITION = "backend_username_in_erp = backend_username_in_backend"


def orphan_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find backend drivers with no matching fleet or user."""
    return people.orphan_drivers(_read_linked_drivers(spark, data_dir))


ORPHAN_DRIVERS_SQL = f"""
    SELECT driver_uuid, 'no_fleet' AS problem, fleet_uuid AS missing_uuid, {_SORT_NAME_SQL} AS fullname
    FROM {DECODED_DRIVERS_SQL} ANTI JOIN fleets ON uuid = fleet_uuid
    UNION ALL
    SELECT driver_uuid, 'no_user', user_uuid, {_SORT_NAME_SQL}
    FROM {DECODED_DRIVERS_SQL} ANTI JOIN app_users ON uuid = user_uuid"""


def driver_sync_backend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ERP's UK drivers with backend drivers by username and return the timestamped snapshot."""
    return jobs.sync_backend(create_sandbox_run(spark, data_dir)).rows


DRIVER_SYNC_BACKEND_SQL = f"""
    WITH {_SOURCE_CTES}
    SELECT coalesce(backend_username_in_erp, backend_username_in_backend) AS backend_username, *,
           {sql.RUN_TIME} AS etl_timestamp
    FROM erp FULL JOIN backend ON {_LOGIN_JOIN_CONDITION}"""


def driver_sync_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ERP's UK drivers with the staff roster by salary ID and return the timestamped snapshot."""
    return jobs.sync_roster(create_sandbox_run(spark, data_dir)).rows


DRIVER_SYNC_ROSTER_SQL = f"""
    WITH {_SOURCE_CTES}
    SELECT coalesce(salary_id_in_erp, salary_id_in_roster) AS salary_id, *, {sql.RUN_TIME} AS etl_timestamp
    FROM erp FULL JOIN roster ON salary_id_in_erp = salary_id_in_roster"""


def driver_sync_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full driver reconciliation and return row and null counts for each extract, orphan list and result."""
    return jobs.sync_drivers(create_sandbox_run(spark, data_dir)).rows


_DRIVERS_SQL = f"SELECT driver_uuid, fleet_uuid, user_uuid, {_SORT_NAME_SQL} AS fullname FROM {DECODED_DRIVERS_SQL}"
_SYNC_TABLES = {
    "erp_drivers": ERP_DRIVERS_SQL,
    "backend_drivers": BACKEND_DRIVERS_SQL,
    "roster_drivers": ROSTER_DRIVERS_SQL,
    "driver_sync_backend": DRIVER_SYNC_BACKEND_SQL,
    "driver_sync_roster": DRIVER_SYNC_ROSTER_SQL,
    "drivers": _DRIVERS_SQL,
    "drivers_without_fleet": f"{_DRIVERS_SQL} ANTI JOIN fleets ON uuid = fleet_uuid",
    "drivers_without_user": f"{_DRIVERS_SQL} ANTI JOIN app_users ON uuid = user_uuid",
    "fleets": "SELECT uuid AS fleet_uuid, backend_name AS fleetname, country_code FROM fleets",
    "users": f"""SELECT uuid AS user_uuid, driver AS driver_uuid, username AS backend_username FROM app_users
        WHERE uuid IN (SELECT user_uuid FROM {DECODED_DRIVERS_SQL})""",
}
_SYNC_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, to_json(t) AS cells FROM ({query}) t"
    for name, query in _SYNC_TABLES.items()
)

DRIVER_SYNC_PROFILE_SQL = f"""
    SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (cell = 'null') AS null_count,
           (100 * null_count // row_count)::INT AS null_percent
    FROM (
        SELECT table_name, unnest(json_keys(cells)) AS column_name, unnest(json_extract(cells, '$.*'))::VARCHAR AS cell
        FROM ({_SYNC_ROWS_SQL}))
    GROUP BY table_name, column_name"""


def reconcile_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile drivers across the ERP, backend and roster, using the ERP's join keys to link the other two."""
    sources = (
        read_source(spark, data_dir)
        for read_source in (erp_drivers, backend_drivers, roster_drivers)
    )
    return reconciliation.three_way(*materialize_all(*sources))


RECONCILE_THREE_WAY_SQL = f"""
    WITH {_SOURCE_CTES}
    SELECT concat_ws('+', in_erp, in_backend, in_roster) AS presence, * EXCLUDE (in_erp, in_backend, in_roster)
    FROM (SELECT *, 'erp' AS in_erp FROM erp)
    FULL JOIN (SELECT *, 'backend' AS in_backend FROM backend) ON {_LOGIN_JOIN_CONDITION}
    FULL JOIN (SELECT *, 'roster' AS in_roster FROM roster) ON salary_id_in_erp = salary_id_in_roster"""


def drivers_missing_in_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """List roster employees and backend drivers with no match in the ERP, tagged with the run date."""
    return jobs.list_missing_in_erp(create_sandbox_run(spark, data_dir)).rows


DRIVERS_MISSING_IN_ERP_SQL = f"""
    WITH known AS (
        SELECT unnest(['roster', 'backend']) AS source,
               unnest([{sql.erp_text("x_salary_id")}, {sql.erp_text("x_driver_app_username")}]) AS match_key
        FROM {sql.PARTNERS} WHERE {sql.IS_ACTIVE_SUPPLIER}),
    listed AS (
        SELECT 'roster' AS source, {sql.null_if_missing("salary_identifier")} AS match_key, first_name || last_name AS fullname
        FROM roster_employees
        UNION ALL
        SELECT 'backend', {sql.null_if_missing("username")}, first_name || ' ' || last_name
        FROM {DECODED_DRIVERS_SQL} JOIN app_users ON uuid = user_uuid AND driver = driver_uuid)
    SELECT *, DATE '2016-03-14' AS run_date FROM listed ANTI JOIN known USING (source, match_key)"""


def staged_driver_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage an extract of the backend tables, then query it offline for drivers and their fleets."""
    run = create_sandbox_run(spark, data_dir)
    jobs.extract_drivers(run)
    return jobs.extract_drivers(run, offline=True).rows


DRIVERS_WITH_FLEETS_SQL = """
    SELECT try_cast(hex(d.uuid) AS UUID)::VARCHAR AS driver_uuid, first_name || ' ' || last_name AS driver_name,
           backend_name AS fleet_name
    FROM drivers d JOIN fleets f ON f.uuid = try_cast(hex(d.fleet_uuid) AS UUID)::VARCHAR
    WHERE octet_length(d.uuid) = 16"""


def active_driver_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union active drivers into a common schema, using one mapping per source system."""
    tables = read_tables(
        spark, data_dir, "drivers", "app_users", "erp_records", "roster_employees"
    )
    return people.union_active_drivers(
        *tables, people.build_active_driver_mappings(LANDED_AT)
    )


ACTIVE_DRIVER_EXPORTS_SQL = f"""
    SELECT 'backend' AS source, driver_uuid AS record_key, last_name || ', ' || first_name AS fullname, username,
           NULL AS salary_id
    FROM {DECODED_DRIVERS_SQL} LEFT JOIN app_users ON uuid = user_uuid
    WHERE deleted_at IS NULL OR deleted_at > {sql.RUN_TIME}
    UNION ALL
    SELECT 'erp', record_id::VARCHAR, {sql.erp_text("display_name")}, {sql.erp_text("x_driver_app_username")},
           {sql.erp_text("x_salary_id")}
    FROM {sql.PARTNERS} WHERE {sql.IS_ACTIVE} AND {sql.erp_text("job_position")} ILIKE '%driver%'
    UNION ALL
    SELECT 'roster', salary_identifier, first_name || last_name, username, salary_identifier FROM roster_employees"""


def sync_field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields whose values differ between the ERP and backend records of the same driver."""
    return reconciliation.find_field_conflicts(
        erp_drivers(spark, data_dir), backend_drivers(spark, data_dir)
    )


SYNC_FIELD_CONFLICTS_SQL = f"""
    WITH {_SOURCE_CTES},
    compared AS (
        SELECT erp_id_in_erp AS erp_id, driver_uuid_in_backend AS driver_uuid,
               unnest(['uuid', 'fullname', 'fleetname']) AS field_name,
               unnest([backend_uuid_in_erp, fullname_in_erp, fleetname_in_erp]) AS value_in_erp,
               unnest([driver_uuid_in_backend, fullname_in_backend, fleetname_in_backend]) AS value_in_backend
        FROM erp JOIN backend ON {_LOGIN_JOIN_CONDITION}),
    letters AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS big, lower(big) AS small)
    SELECT compared.*, CASE
        WHEN value_in_erp IS NULL THEN 'missing_in_erp' WHEN value_in_backend IS NULL THEN 'missing_in_backend'
        WHEN translate(value_in_erp, big, small) = translate(value_in_backend, big, small) THEN 'case_only'
        ELSE 'different' END AS conflict
    FROM compared, letters WHERE value_in_erp IS DISTINCT FROM value_in_backend"""


def driver_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest fuzzy name matches between ERP and backend drivers that have no username match."""
    sources = materialize_all(
        erp_drivers(spark, data_dir), backend_drivers(spark, data_dir)
    )
    return reconciliation.fuzzy_match_names(*sources)


def driver_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ERP records, users and roster entries into connected components linked by shared keys."""
    return reconciliation.cluster_identities(
        *read_tables(spark, data_dir, "erp_records", "app_users", "roster_employees")
    )


DRIVER_IDENTITY_CLUSTERS_SQL = f"""
    WITH RECURSIVE members AS MATERIALIZED (
        SELECT 'erp:' || record_id AS member_id, {sql.erp_text("x_driver_app_username")} AS login,
               {sql.erp_text("x_backend_uuid")} AS driver, {sql.erp_text("x_salary_id")} AS salary
        FROM {sql.PARTNERS}
        UNION SELECT 'user:' || uuid, username, driver, NULL FROM app_users
        UNION SELECT 'roster:' || salary_identifier, NULL, NULL, salary_identifier
        FROM roster_employees WHERE {sql.null_if_missing("salary_identifier")} IS NOT NULL),
    holdings AS (
        SELECT member_id, unnest([1, 2, 3]) AS kind, unnest([login, driver, salary]) AS shared FROM members),
    links AS MATERIALIZED (
        SELECT DISTINCT a.member_id AS one, b.member_id AS other
        FROM holdings a JOIN holdings b USING (kind, shared) WHERE {sql.null_if_missing("shared")} IS NOT NULL),
    reach AS (
        SELECT member_id, member_id AS reached FROM members
        UNION SELECT member_id, other FROM reach JOIN links ON one = reached)
    SELECT member_id, min(reached) AS cluster_id, count(*) AS cluster_size,
           count(*) FILTER (reached LIKE 'user:%') AS login_count
    FROM reach GROUP BY member_id"""
