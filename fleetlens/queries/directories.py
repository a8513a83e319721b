"""Directories of fleets, drivers and restaurants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.jobs import directories
from fleetlens.queries import sql_terms as sql
from fleetlens.queries.people import DECODED_DRIVERS_SQL
from fleetlens.queries.trial import create_sandbox_run

_LATEST_RECORDS_SQL = f"""(
    SELECT fleet_uuid, doc FROM {sql.valid_responses("fleet_record")}
    QUALIFY row_number() OVER (PARTITION BY fleet_uuid ORDER BY fetched_at DESC, response_id DESC) = 1)"""


def fleet_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed fleets, each joined to its latest record."""
    return directories.export_fleets(create_sandbox_run(spark, data_dir)).rows


FLEET_DIRECTORY_SQL = f"""
    SELECT fleet_uuid, doc ->> 'name' AS fleet_name, doc ->> 'cc_phone' AS cc_phone,
           {sql.parse_or_null("doc ->> 'created_at'", "timestamp")} AS created_at,
           {sql.parse_or_null("doc ->> 'modified_at'", "timestamp")} AS modified_at,
           {sql.parse_or_null("doc ->> 'deleted_at'", "timestamp")} AS deleted_at
    FROM (SELECT DISTINCT unnest(doc ->> '$.items[*]') AS fleet_uuid FROM {sql.valid_responses("fleet_list")})
    LEFT JOIN {_LATEST_RECORDS_SQL} USING (fleet_uuid)
    WHERE fleet_uuid IS NOT NULL"""


def fleet_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table linking fleets to their drivers and restaurants."""
    return directories.export_fleet_members(create_sandbox_run(spark, data_dir)).rows


FLEET_MEMBERS_SQL = f"""
    WITH records AS {sql.valid_responses("fleet_record")},
    listed AS (
        SELECT fleet_uuid, 'driver' AS member_kind, unnest(doc ->> '$.drivers[*]') AS member_uuid FROM records
        UNION SELECT fleet_uuid, 'restaurant', unnest(doc ->> '$.restaurants[*]') FROM records)
    SELECT fleet_uuid, doc ->> 'name' AS fleet_name, member_kind, member_uuid
    FROM listed JOIN {_LATEST_RECORDS_SQL} USING (fleet_uuid) WHERE member_uuid IS NOT NULL"""


def driver_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all drivers with their username, name, fleet and normalized phone number."""
    return directories.export_drivers(create_sandbox_run(spark, data_dir)).rows


DRIVER_DIRECTORY_SQL = f"""
    SELECT username, last_name || ', ' || first_name AS name, coalesce(backend_name, 'Not found') AS fleet_name,
           {sql.strip_phone_separators("phone_number")} AS phone_number, driver_uuid, user_uuid, fleet_uuid,
           created_at, deleted_at
    FROM {DECODED_DRIVERS_SQL} LEFT JOIN app_users u ON u.uuid = user_uuid LEFT JOIN fleets f ON f.uuid = fleet_uuid"""


def restaurant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fleet's restaurants with their flattened address, normalized phone number and coordinates."""
    return directories.export_restaurants(create_sandbox_run(spark, data_dir)).rows


RESTAURANT_DIRECTORY_SQL = f"""
    SELECT fleet_uuid, fleet_name, name AS restaurant_name, address.country, address.city, address.zipcode,
           address.street, address.number AS house_number, address.formatted_address, address.raw_address,
           {sql.strip_phone_separators("address.phone_number")} AS phone_number,
           address.location.lat AS lat, address.location.lng AS lng, dont_process, uuid AS restaurant_uuid
    FROM ({FLEET_MEMBERS_SQL}) JOIN restaurants ON uuid = member_uuid WHERE member_kind = 'restaurant'"""
