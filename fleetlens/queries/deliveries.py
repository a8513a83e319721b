"""Analyses of the delivery table: restaurants, service quality and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import statistics
from fleetlens.operators.columns import preview
from fleetlens.plans import restaurants, service
from fleetlens.queries import sql_terms as sql
from fleetlens.schemas import DELIVERY_COLUMNS
from fleetlens.sources.catalog import read_tables

CATEGORICAL_COLUMNS = (
    "fleet",
    "source_name",
    "payment_type",
    "last_delivery_status",
    "cancellation_reason",
    "restaurant_city",
    "driver_username",
)
PROFILED_TABLES = ("deliveries", "shifts", "tracking_points", "roster_employees")


def newest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the 20 most recent deliveries as a quick data freshness check."""
    return preview(
        *read_tables(spark, data_dir, "deliveries"),
        [F.desc("created_at_timestamp"), "delivery_uuid"],
        20,
    )


NEWEST_DELIVERIES_SQL = f"""
    SELECT {", ".join(DELIVERY_COLUMNS)} FROM deliveries ORDER BY created_at_timestamp DESC, delivery_uuid LIMIT 20"""


def distinct_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct restaurants and cities in deliveries, showing where names and ids are not one-to-one."""
    return restaurants.get_distinct_restaurants(
        *read_tables(spark, data_dir, "deliveries")
    )


DISTINCT_RESTAURANTS_SQL = """
    SELECT restaurant_uuid, restaurant_name, restaurant_city,
           min(gastronomic_day) AS first_day, max(gastronomic_day) AS last_day,
           if(restaurant_uuid IS NULL, NULL, count(DISTINCT restaurant_name) OVER of_id) AS names_for_uuid,
           if(restaurant_name IS NULL, NULL, count(DISTINCT restaurant_uuid) OVER of_name) AS uuids_for_name
    FROM deliveries GROUP BY restaurant_uuid, restaurant_name, restaurant_city
    WINDOW of_id AS (PARTITION BY restaurant_uuid), of_name AS (PARTITION BY restaurant_name)"""


def delivery_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's pickup and drop-off coordinates and the great-circle distance between them."""
    return restaurants.get_delivery_endpoints(
        *read_tables(spark, data_dir, "deliveries", "restaurants")
    )


DELIVERY_ENDPOINTS_SQL = f"""
    SELECT *, if({sql.is_valid_location("pickup_lat", "pickup_lng")} AND {sql.is_valid_location("dropoff_lat", "dropoff_lng")},
                 {sql.haversine_metres("pickup_lat", "pickup_lng", "dropoff_lat", "dropoff_lng")}, NULL) AS straight_m
    FROM (
        SELECT delivery_uuid, restaurant_uuid, driver_uuid, address.location.lat AS pickup_lat,
               address.location.lng AS pickup_lng, customer_lat AS dropoff_lat, customer_lng AS dropoff_lng
        FROM deliveries LEFT JOIN restaurants ON uuid = restaurant_uuid)"""


def peak_open_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrently open deliveries per fleet and business day, and when it occurred."""
    return service.compute_peak_open_deliveries(
        *read_tables(spark, data_dir, "deliveries")
    )


PEAK_OPEN_DELIVERIES_SQL = """
    WITH spans AS (
        SELECT fleet, gastronomic_day, delivery_uuid, created_at_timestamp AS began,
               last_delivery_status_timestamp AS ended
        FROM deliveries WHERE fleet IS NOT NULL AND ended > began),
    levels AS (
        SELECT fleet, gastronomic_day, a.delivery_uuid, a.began, count(*) AS open_now
        FROM spans a JOIN spans b USING (fleet, gastronomic_day)
        WHERE b.began <= a.began AND a.began < b.ended GROUP BY ALL)
    SELECT fleet, gastronomic_day, count(*) AS deliveries, max(open_now) AS peak_open,
           first(began ORDER BY open_now DESC, began) AS peak_at
    FROM levels GROUP BY ALL"""


def delivery_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics for each delivery stage, per fleet and week."""
    return service.compute_stage_durations(*read_tables(spark, data_dir, "deliveries"))


DELIVERY_STAGE_TIMES_SQL = f"""
    WITH stages AS (
        SELECT fleet, date_trunc('week', gastronomic_day)::DATE AS week_start,
               unnest(['dispatch', 'approach', 'wait', 'ride', 'total']) AS stage,
               unnest([{sql.seconds_between("created_at_timestamp", "accepted_timestamp")},
                       {sql.seconds_between("accepted_timestamp", "at_restaurant_timestamp")},
                       {sql.seconds_between("at_restaurant_timestamp", "start_route_timestamp")},
                       {sql.seconds_between("start_route_timestamp", "last_delivery_status_timestamp")},
                       {sql.seconds_between("created_at_timestamp", "last_delivery_status_timestamp")}]) AS duration
        FROM deliveries WHERE {sql.IS_DONE})
    SELECT fleet, week_start, stage, count(*) AS deliveries, avg(duration) AS mean_seconds,
           quantile_cont(duration, 0.5) AS p50_seconds, quantile_cont(duration, 0.9) AS p90_seconds
    FROM stages WHERE duration >= 0 GROUP BY ALL"""


def service_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up delivery completion and on-time rates by day, fleet, country and overall."""
    return service.compute_service_levels(
        *read_tables(spark, data_dir, "deliveries", "fleets")
    )


SERVICE_LEVEL_TOTALS_SQL = f"""
    SELECT CASE grouping(country_code, fleet, gastronomic_day)
               WHEN 0 THEN 'day' WHEN 1 THEN 'fleet' WHEN 3 THEN 'country' ELSE 'all' END AS level,
           country_code, fleet, gastronomic_day, count(*) AS deliveries, count(*) FILTER ({sql.IS_DELIVERED}) AS delivered,
           count(sla_met) AS sla_known, avg({sql.IS_DELIVERED}::INT) AS delivered_share, avg(sla_met::INT) AS sla_share
    FROM deliveries LEFT JOIN fleets ON backend_name = fleet WHERE NOT {sql.IS_TEST_ORDER}
    GROUP BY ROLLUP (country_code, fleet, gastronomic_day) HAVING count(*) > 0"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each value, including null, in the delivery table's categorical columns."""
    return statistics.value_counts(
        *read_tables(spark, data_dir, "deliveries"), CATEGORICAL_COLUMNS
    )


VALUE_COUNTS_SQL = f"""
    SELECT column_name, cell_value, count(*) AS frequency, count(*) / (SELECT count(*) FROM deliveries) AS share
    FROM deliveries UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN ({", ".join(CATEGORICAL_COLUMNS)}))
    GROUP BY column_name, cell_value"""


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in every column of the main tables."""
    return statistics.profile_missing_values(
        dict(zip(PROFILED_TABLES, read_tables(spark, data_dir, *PROFILED_TABLES)))
    )


_ROWS_AS_JSON_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, to_json(t) AS doc FROM {name} t"
    for name in PROFILED_TABLES
)

MISSING_PROFILE_SQL = f"""
    SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (cell = 'null') AS null_count,
           (100 * null_count // row_count)::INT AS null_percent,
           count(*) FILTER (cell IN ('null', 'false', '0', '0.0', '-0.0', '""', '"0"', '"None"', '"False"'))
               AS missing_count,
           (100 * missing_count // row_count)::INT AS missing_percent
    FROM (
        SELECT table_name, unnest(json_keys(doc)) AS column_name, unnest(json_extract(doc, '$.*'))::VARCHAR AS cell
        FROM ({_ROWS_AS_JSON_SQL}))
    GROUP BY table_name, column_name"""
