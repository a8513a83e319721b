"""Analytical queries on GPS tracking data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans import anomalies, tracks
from fleetlens.queries import sql_terms as sql
from fleetlens.sources.catalog import read_tables

VALID_GPS_POINTS = f"""(
    SELECT *, {sql.utc_date("datetime")} AS track_date FROM {sql.DEDUPED_POINTS}
    WHERE datetime IS NOT NULL AND {sql.is_valid_location("lat", "lng")})"""
_RESTAURANT_LOCATIONS = f"""(
    SELECT uuid AS restaurant_uuid, name, address.location.lat AS site_lat, address.location.lng AS site_lng
    FROM restaurants WHERE {sql.is_valid_location("site_lat", "site_lng")})"""
_PATH = "list({'datetime': datetime, 'lat': lat, 'lng': lng, 'battery': battery} ORDER BY datetime, uuid)"


def sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, sum, min, max, mean, standard deviation and exact quartiles for the numeric GPS columns."""
    return tracks.compute_sensor_stats(*read_tables(spark, data_dir, "tracking_points"))


SENSOR_STATS_SQL = f"""
    SELECT column_name, count(v) AS value_count, fsum(v) AS value_sum, min(v) AS minimum, max(v) AS maximum,
           avg(v) AS mean, stddev_pop(v) AS spread_population, stddev_samp(v) AS spread_sample,
           quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75
    FROM (
        SELECT column_name, {sql.finite_or_null("reading")} AS v FROM {sql.DEDUPED_POINTS} UNPIVOT INCLUDE NULLS (
            reading FOR column_name IN (accuracy, altitude, battery, bearing, gsm_signal, speed, lat, lng)))
    GROUP BY column_name"""


def sensor_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 40-bin histograms of speed, bearing and signal strength."""
    return tracks.compute_sensor_histograms(
        *read_tables(spark, data_dir, "tracking_points")
    )


SENSOR_HISTOGRAMS_SQL = f"""
    WITH readings AS (
        SELECT sensor, v, min(v) OVER (PARTITION BY sensor) AS lo, max(v) OVER (PARTITION BY sensor) AS hi
        FROM {sql.DEDUPED_POINTS} UNPIVOT (v FOR sensor IN (speed, bearing, gsm_signal))
        WHERE isfinite(v) AND CASE sensor WHEN 'speed' THEN v > 0 WHEN 'bearing' THEN v > 0.1 ELSE true END)
    SELECT sensor, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 40 AS bin_low, lo + bin * (hi - lo) / 40 AS bin_high,
           count(*) FILTER (bin = if(hi = lo, 1, least(40, 1 + floor(40 * (v - lo) / (hi - lo))))) AS point_count
    FROM readings, range(1, 41) bins(bin) GROUP BY ALL"""


def track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the track centroid and time range per driver and day."""
    return tracks.summarize_tracks(*read_tables(spark, data_dir, "tracking_points"))


TRACK_SUMMARY_SQL = f"""
    SELECT driver, {sql.utc_date("moment")} AS track_date, count(*) AS point_count,
           count(*) FILTER (located) AS located_count, min(moment) AS first_time, max(moment) AS last_time,
           avg(lat) FILTER (located) AS centre_lat, avg(lng) FILTER (located) AS centre_lng
    FROM (
        SELECT *, {sql.is_valid_location("lat", "lng")} AS located,
               if(ts_milisecond BETWEEN 0 AND 4e12,
                  make_timestamptz(floor(ts_milisecond)::BIGINT * 1000), datetime) AS moment
        FROM {sql.DEDUPED_POINTS})
    WHERE driver IS NOT NULL AND moment IS NOT NULL GROUP BY ALL"""


def track_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each driver's daily polyline and battery series, ordered by time."""
    return tracks.build_daily_paths(*read_tables(spark, data_dir, "tracking_points"))


TRACK_PATH_SQL = f"""
    SELECT driver, track_date, count(*) AS point_count, {_PATH} AS path FROM {VALID_GPS_POINTS}
    WHERE driver IS NOT NULL GROUP BY ALL"""


def track_path_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each driver's hourly polyline and battery series in chunks of up to 100 points for map rendering."""
    return tracks.build_hourly_paths(
        *read_tables(spark, data_dir, "tracking_points"), points_per_part=100
    )


TRACK_PATH_HOURLY_SQL = f"""
    SELECT driver, hour_start, (place - 1) // 100 + 1 AS part_no, count(*) AS point_count, {_PATH} AS path
    FROM (
        SELECT *, time_bucket(INTERVAL 1 HOUR, datetime) AS hour_start,
               row_number() OVER (PARTITION BY driver, hour_start ORDER BY datetime, uuid) AS place
        FROM {VALID_GPS_POINTS} WHERE driver IS NOT NULL)
    GROUP BY ALL"""


def driver_day_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map markers per driver and day: track centroid, pickups and drop-offs."""
    return tracks.build_daily_map_markers(
        *read_tables(spark, data_dir, "tracking_points", "deliveries", "restaurants")
    )


DRIVER_DAY_MAP_SQL = f"""
    WITH centres AS (
        SELECT driver AS driver_uuid, track_date, avg(lat) AS lat, avg(lng) AS lng FROM {VALID_GPS_POINTS}
        WHERE driver IS NOT NULL GROUP BY ALL),
    own AS (FROM deliveries JOIN centres USING (driver_uuid) WHERE created_at_timestamp::DATE = track_date)
    SELECT driver_uuid, track_date, 'centre' AS marker, driver_uuid AS marker_id, NULL AS label, lat, lng FROM centres
    UNION
    SELECT driver_uuid, track_date, 'pickup', restaurant_uuid, name, site_lat, site_lng
    FROM own JOIN {_RESTAURANT_LOCATIONS} USING (restaurant_uuid)
    UNION
    SELECT driver_uuid, track_date, 'dropoff', delivery_uuid, customer_raw_address, customer_lat, customer_lng
    FROM own WHERE {sql.is_valid_location("customer_lat", "customer_lng")}"""


def route_gps_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's reported distance with the length of its GPS track."""
    return tracks.compute_route_distances(
        *read_tables(spark, data_dir, "tracking_points", "deliveries")
    )


ROUTE_GPS_DISTANCE_SQL = f"""
    WITH legs AS (
        SELECT route AS route_id, {sql.haversine_metres("lag(lat) OVER ride", "lag(lng) OVER ride", "lat", "lng")} AS metres,
               {sql.seconds_between("lag(datetime) OVER ride", "datetime")} AS elapsed,
               elapsed = 0 OR metres / elapsed > 50 AS skipped
        FROM {VALID_GPS_POINTS} WHERE route <> '' WINDOW ride AS (PARTITION BY route ORDER BY datetime, uuid)),
    reported AS (
        SELECT route_id, count(*) AS stops, (max(coalesce(distance_traveled_to_restaurant, 0))
               + sum(coalesce(distance_traveled_to_customer, 0)))::BIGINT AS reported_m
        FROM deliveries GROUP BY route_id)
    SELECT route_id, count(*) AS point_count, count(*) FILTER (skipped) AS skipped_legs,
           coalesce(sum(metres) FILTER (NOT skipped), 0) AS gps_m, coalesce(stops, 0) AS deliveries, reported_m
    FROM legs LEFT JOIN reported USING (route_id) GROUP BY ALL"""


def position_at_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driver's latest GPS position as of each route acceptance event."""
    return tracks.get_position_at_acceptance(
        *read_tables(spark, data_dir, "audit_events", "tracking_points")
    )


POSITION_AT_ACCEPTANCE_SQL = f"""
    SELECT e.uuid AS event_uuid, driver_uuid, route_uuid, event_timestamp, p.uuid AS point_uuid,
           datetime AS point_time, lat, lng
    FROM {sql.DEDUPED_EVENTS} e LEFT JOIN {VALID_GPS_POINTS} p
           ON driver = driver_uuid AND {sql.seconds_between("datetime", "event_timestamp")} BETWEEN 0 AND 600
    WHERE event = 'acceptRoute-clicked'
    QUALIFY row_number() OVER (PARTITION BY e.uuid ORDER BY datetime DESC, p.uuid DESC) = 1"""


def restaurant_geofence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GPS points and distinct drivers within each restaurant's geofence per day."""
    return tracks.compute_geofence_counts(
        *read_tables(spark, data_dir, "tracking_points", "restaurants")
    )


RESTAURANT_GEOFENCE_COUNTS_SQL = f"""
    SELECT restaurant_uuid, track_date, count(*) AS point_count, count(*) FILTER (speed = 0) AS standing_count,
           count(DISTINCT driver) AS driver_count, min(datetime) AS first_time, max(datetime) AS last_time
    FROM {VALID_GPS_POINTS} JOIN {_RESTAURANT_LOCATIONS} ON lat BETWEEN site_lat - 0.001 AND site_lat + 0.001
    WHERE {sql.haversine_metres("lat", "lng", "site_lat", "site_lng")} <= 75 GROUP BY ALL"""


def track_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tracked shift for signs of a spoofed, faulty or shared GPS track."""
    return anomalies.detect_track_anomalies(
        *read_tables(spark, data_dir, "tracking_points", "deliveries")
    )


def track_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Douglas-Peucker tolerance, in metres, below which each track point is retained."""
    return tracks.compute_track_significance(
        *read_tables(spark, data_dir, "tracking_points")
    )


TRACK_SIGNIFICANCE_SQL = f"""
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT uuid, driver, device, track_date, row_number() OVER own AS point_no, datetime, lat, lng,
               first(uuid) OVER own AS track, radians(lng) * 6371000 * cos(radians(first(lat) OVER own)) AS x,
               radians(lat) * 6371000 AS y
        FROM {VALID_GPS_POINTS} WHERE driver IS NOT NULL
        WINDOW own AS (PARTITION BY driver, device, track_date ORDER BY datetime, uuid)),
    spans AS (
        SELECT track, 1::BIGINT AS low, max(point_no) AS high, NULL::BIGINT AS split, 'inf'::DOUBLE AS most
        FROM points GROUP BY track
        UNION ALL
        SELECT track, unnest([low, split]), unnest([split, high]), split, least(most, farthest)
        FROM (
            SELECT track, low, high, most, farthest, min(point_no) FILTER (distance >= farthest - 1e-6) AS split
            FROM (
                SELECT *, max(distance) OVER (PARTITION BY track, low) AS farthest
                FROM (
                    SELECT s.track, low, high, most, p.point_no, b.x - a.x AS run, b.y - a.y AS rise,
                           least(greatest(((p.x - a.x) * run + (p.y - a.y) * rise)
                                          / nullif(run * run + rise * rise, 0), 0), 1) AS along,
                           sqrt((p.x - a.x - along * run) ** 2 + (p.y - a.y - along * rise) ** 2) AS distance
                    FROM spans s
                    JOIN points a ON a.track = s.track AND a.point_no = low
                    JOIN points b ON b.track = s.track AND b.point_no = high
                    JOIN points p ON p.track = s.track AND p.point_no > low AND p.point_no < high))
            GROUP BY ALL))
    SELECT points.* EXCLUDE (track, x, y), if(most < 0.001, 0, most) AS significance_m
    FROM points LEFT JOIN spans ON spans.track = points.track AND split = point_no AND low = split"""
