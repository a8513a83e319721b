"""GPS track analysis: driver positions, distances travelled and waiting locations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import EARTH_RADIUS_M, great_circle_m, is_valid_position
from fleetlens.functions.numbers import null_if_not_finite, floor_to_multiple
from fleetlens.functions.parsing import from_epoch_millis
from fleetlens.functions.predicates import is_driver_event
from fleetlens.functions.times import (
    MINUTE,
    SECOND,
    seconds_between,
    utc_date,
    utc_hour_start,
)
from fleetlens.operators.asof import asof_join
from fleetlens.operators.columns import union_by_name
from fleetlens.operators.intervals import merge_intervals
from fleetlens.operators.joins import null_safe_join, skew_safe_join
from fleetlens.operators.merge import get_last_per_key, deduplicate_rows
from fleetlens.operators.ordered import with_preceding_aggregates, with_row_number
from fleetlens.operators.polylines import with_significance
from fleetlens.operators.similarity import radius_join
from fleetlens.operators.statistics import compute_column_stats, compute_histograms
from fleetlens.plans.events import subject
from fleetlens.plans.restaurants import get_located_restaurants
from fleetlens.rules import MAX_RIDE_SPEED
from fleetlens.storage import scratch_tables

SENSORS = ("accuracy", "altitude", "battery", "bearing", "gsm_signal", "speed")


def deduplicate_points(points: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``uuid`` and the given columns, and drop duplicate points."""
    return deduplicate_rows(points.select("uuid", *columns))


def filter_valid_fixes(points: DataFrame) -> DataFrame:
    """Return the points that have both a timestamp and valid coordinates."""
    return points.filter(
        F.col("datetime").isNotNull() & is_valid_position(F.col("lat"), F.col("lng"))
    )


def track_date() -> Column:
    return utc_date(F.col("datetime")).alias("track_date")


def compute_track_significance(
    points: DataFrame, span_points: int = 50_000
) -> DataFrame:
    """Compute the largest simplification tolerance, in metres, that retains each fix in a device's daily track.

    One table then serves every zoom level: a map selects the points whose ``significance_m`` is null or at least
    its tolerance. Positions use an equirectangular projection with true scale at the track's first latitude.
    """
    track_keys = ["driver", "device", "track_date"]
    fixes = filter_valid_fixes(points).filter(F.col("driver").isNotNull())
    with scratch_tables(points.sparkSession) as materialize:
        fixes = materialize(
            deduplicate_points(
                fixes, "driver", "device", track_date(), "datetime", "lat", "lng"
            )
        )
        origins = fixes.groupBy(track_keys).agg(
            F.min_by("lat", F.struct("datetime", "uuid")).alias("first_lat")
        )
        numbered = null_safe_join(
            with_row_number(fixes, track_keys, ["datetime", "uuid"], "point_no"),
            origins,
            track_keys,
        )
        easting = F.radians("lng") * EARTH_RADIUS_M * F.cos(F.radians("first_lat"))
        projected = materialize(
            numbered.withColumns(
                {"x": easting, "y": F.radians("lat") * EARTH_RADIUS_M}
            ).drop("first_lat")
        )
        scored = with_significance(
            projected, track_keys, span_points
        ).withColumnRenamed("significance", "significance_m")
    return scored.select(
        "uuid", *track_keys, "point_no", "datetime", "lat", "lng", "significance_m"
    )


def compute_sensor_stats(points: DataFrame) -> DataFrame:
    """Compute statistics per sensor and coordinate. Sentinel values such as -1 are included so they stay visible."""
    columns = [*SENSORS, "lat", "lng"]
    return compute_column_stats(deduplicate_points(points, *columns), columns)


def compute_sensor_histograms(points: DataFrame, bins: int = 40) -> DataFrame:
    """Compute histograms of speed, bearing and GSM signal.

    Zero speeds and bearings are excluded because stationary devices would dominate those histograms.
    """
    speed, bearing = F.col("speed"), F.col("bearing")
    sensor_exprs = {
        "speed": F.when(speed > 0, speed),
        "bearing": F.when(bearing > 0.1, bearing),
        "gsm_signal": F.col("gsm_signal"),
    }
    histograms = compute_histograms(
        deduplicate_points(points, *sensor_exprs), sensor_exprs, bins
    )
    return histograms.withColumnsRenamed(
        {"column_name": "sensor", "count": "point_count"}
    )


def summarize_tracks(points: DataFrame) -> DataFrame:
    """Compute point counts, time range and centroid per driver and UTC date, preferring the device's epoch time."""
    timestamp = F.coalesce(from_epoch_millis(F.col("ts_milisecond")), "datetime")
    has_valid_position = is_valid_position(F.col("lat"), F.col("lng"))
    return (
        deduplicate_points(points, "driver", timestamp.alias("time"), "lat", "lng")
        .filter(F.col("driver").isNotNull() & F.col("time").isNotNull())
        .groupBy("driver", utc_date(F.col("time")).alias("track_date"))
        .agg(
            F.count("*").alias("point_count"),
            F.count_if(has_valid_position).alias("located_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.avg(F.when(has_valid_position, F.col("lat"))).alias("centre_lat"),
            F.avg(F.when(has_valid_position, F.col("lng"))).alias("centre_lng"),
        )
    )


def build_hourly_paths(points: DataFrame, points_per_part: int = 1000) -> DataFrame:
    """Build each driver's polyline and battery series per UTC hour, in parts of bounded size numbered from 1."""
    timestamp = F.col("datetime")
    keys = ["driver", "hour_start"]
    fixes = deduplicate_points(
        _bucket_fixes_by_hour(points), *keys, timestamp, "lat", "lng", "battery"
    )
    indexed = with_preceding_aggregates(
        fixes,
        keys,
        [timestamp, "uuid"],
        floor_to_multiple(F.unix_micros(timestamp), MINUTE),
        before=(F.sum, F.lit(1)),
    )
    part_no = F.floor(F.coalesce("before", F.lit(0)) / points_per_part) + 1
    return _aggregate_paths(indexed, *keys, part_no.alias("part_no"))


def build_daily_paths(points: DataFrame) -> DataFrame:
    """Build each driver's polyline and battery series per UTC date.

    Hourly paths are sorted in parallel and then concatenated. A whole day still ends up in a single array, so
    use :func:`build_hourly_paths` instead for logins shared by a very large number of devices.
    """
    hourly_paths = F.sort_array(F.collect_list(F.struct("hour_start", "path")))
    return (
        _aggregate_paths(_bucket_fixes_by_hour(points), "driver", "hour_start")
        .groupBy("driver", utc_date(F.col("hour_start")).alias("track_date"))
        .agg(
            F.sum("point_count").alias("point_count"),
            F.flatten(hourly_paths["path"]).alias("path"),
        )
    )


def _bucket_fixes_by_hour(points: DataFrame) -> DataFrame:
    return (
        filter_valid_fixes(points)
        .filter(F.col("driver").isNotNull())
        .withColumn("hour_start", utc_hour_start(F.col("datetime")))
    )


def _aggregate_paths(points: DataFrame, *group_cols: Column | str) -> DataFrame:
    path_points = F.collect_set(F.struct("datetime", "uuid", "lat", "lng", "battery"))
    return points.groupBy(*group_cols).agg(
        F.size(path_points).cast("bigint").alias("point_count"),
        F.transform(
            F.sort_array(path_points), lambda point: point.dropFields("uuid")
        ).alias("path"),
    )


def build_daily_map_markers(
    points: DataFrame, deliveries: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Build map markers for each tracked driver and date: track centroid, pickups and drop-offs."""
    keys = ["driver_uuid", "track_date"]

    def select_markers(
        df: DataFrame, marker_type: str, *columns: Column | str
    ) -> DataFrame:
        return df.select(*keys, F.lit(marker_type), *columns).toDF(
            *keys, "marker", "marker_id", "label", "lat", "lng"
        )

    fixes = (
        filter_valid_fixes(points)
        .filter(F.col("driver").isNotNull())
        .withColumnRenamed("driver", "driver_uuid")
    )
    centroids = (
        deduplicate_points(fixes, "driver_uuid", track_date(), "lat", "lng")
        .groupBy(keys)
        .agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))
    )
    dated_deliveries = deliveries.withColumn(
        "track_date", F.col("created_at_timestamp").cast("date")
    )
    tracked_deliveries = skew_safe_join(
        dated_deliveries,
        fixes.select("driver_uuid", track_date()).distinct(),
        *keys,
        how="left_semi",
    )
    pickups = tracked_deliveries.select(*keys, "restaurant_uuid").distinct()
    pickups = pickups.join(get_located_restaurants(restaurants), "restaurant_uuid")
    dropoffs = tracked_deliveries.filter(
        is_valid_position(F.col("customer_lat"), F.col("customer_lng"))
    )
    return union_by_name(
        [
            select_markers(
                centroids,
                "centre",
                "driver_uuid",
                F.lit(None).cast("string"),
                "lat",
                "lng",
            ),
            select_markers(
                pickups, "pickup", "restaurant_uuid", "name", "site_lat", "site_lng"
            ),
            select_markers(
                dropoffs,
                "dropoff",
                "delivery_uuid",
                "customer_raw_address",
                "customer_lat",
                "customer_lng",
            ),
        ]
    )


def compute_legs(
    points: DataFrame, keys: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Deduplicate fixes and add ``metres`` and ``seconds`` since the previous fix per key (null for the first)."""
    fixes = deduplicate_points(
        filter_valid_fixes(points), *keys, "datetime", "lat", "lng", *passthrough_cols
    )
    timestamp = F.col("datetime")
    with_previous = with_preceding_aggregates(
        fixes,
        keys,
        [timestamp, "uuid"],
        utc_hour_start(timestamp),
        previous=(F.max, F.struct(timestamp, "uuid", "lat", "lng")),
    )
    endpoints = (F.col(name) for name in ("previous.lat", "previous.lng", "lat", "lng"))
    leg_measures = {
        "metres": great_circle_m(*endpoints),
        "seconds": seconds_between(F.col("previous.datetime"), timestamp),
    }
    return with_previous.withColumns(leg_measures).drop("previous")


def compute_route_distances(points: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each route's GPS distance, excluding implausible legs, with its reported distance."""
    is_implausible = (F.col("seconds") == 0) | (
        F.try_divide("metres", "seconds") > MAX_RIDE_SPEED
    )
    gps_distances = (
        compute_legs(points.filter(F.col("route") != ""), ["route"])
        .groupBy(F.col("route").alias("route_id"))
        .agg(
            F.count("*").alias("point_count"),
            F.count_if(is_implausible).alias("skipped_legs"),
            F.sum(F.when(~is_implausible, F.col("metres")).otherwise(0)).alias("gps_m"),
        )
    )
    # All deliveries on a route report the same trip to the restaurant, so count it only once.
    restaurant_distance = F.max(F.coalesce("distance_traveled_to_restaurant", F.lit(0)))
    customer_distance = F.sum(F.coalesce("distance_traveled_to_customer", F.lit(0)))
    reported_distances = deliveries.groupBy("route_id").agg(
        F.count("*").alias("deliveries"),
        (restaurant_distance + customer_distance).alias("reported_m"),
    )
    return gps_distances.join(reported_distances, "route_id", "left").fillna(
        0, "deliveries"
    )


def get_position_at_acceptance(
    events: DataFrame, points: DataFrame, tolerance_seconds: int = 600
) -> DataFrame:
    """As-of join each route acceptance to the driver's latest fix within ``tolerance_seconds``."""
    id_cols = [
        F.col("uuid").alias("event_uuid"),
        "driver_uuid",
        subject("route").alias("route_uuid"),
    ]
    acceptances = (
        events.filter(is_driver_event()).select(*id_cols, "event_timestamp").distinct()
    )
    positions = deduplicate_points(
        filter_valid_fixes(points), "driver", "datetime", "lat", "lng"
    ).withColumnsRenamed(
        {"uuid": "point_uuid", "driver": "driver_uuid", "datetime": "point_time"}
    )
    time_cols = F.unix_micros("event_timestamp"), F.unix_micros("point_time")
    matched = asof_join(
        acceptances, positions, "driver_uuid", *time_cols, tolerance_seconds * SECOND
    )
    return matched.select(*acceptances.columns, "match.*")


def compute_geofence_counts(
    points: DataFrame, restaurants: DataFrame, radius_m: float = 75
) -> DataFrame:
    """Count points, stationary points and drivers within ``radius_m`` of each restaurant, per UTC date.

    The spatial join runs on distinct locations, so co-located restaurants (e.g. in a food court) share one result.
    """
    site_cols = ["site_lat", "site_lng"]
    restaurant_sites = get_located_restaurants(restaurants)
    fixes = deduplicate_points(
        filter_valid_fixes(points),
        "driver",
        "datetime",
        "lat",
        "lng",
        (F.col("speed") == 0).alias("standing"),
    )
    site_counts = (
        radius_join(fixes, restaurant_sites.select(site_cols).distinct(), radius_m)
        .groupBy(*site_cols, track_date())
        .agg(
            F.count("*").alias("point_count"),
            F.count_if("standing").alias("standing_count"),
            F.count_distinct("driver").alias("driver_count"),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
        )
    )
    return restaurant_sites.join(site_counts, site_cols).drop(*site_cols, "name")


def get_latest_fixes(points: DataFrame) -> DataFrame:
    """Return each driver's latest fix across all devices."""
    positions = (
        filter_valid_fixes(points)
        .filter(F.col("driver").isNotNull())
        .withColumnRenamed("uuid", "point_uuid")
    )
    columns = [
        "driver",
        "point_uuid",
        "datetime",
        "lat",
        "lng",
        "battery",
        "speed",
        "route",
        "shift",
    ]
    return get_latest_positions(positions.select(columns))


def get_latest_positions(positions: DataFrame) -> DataFrame:
    """Return each driver's latest position, breaking ties by the highest ``point_uuid``."""
    return get_last_per_key(positions, ["driver"], ["datetime", "point_uuid"])


def signals(points: DataFrame) -> DataFrame:
    """Return deduplicated points for sessionization. A driver and timestamp are required; a position is not."""
    valid_points = points.filter(
        F.col("driver").isNotNull() & F.col("datetime").isNotNull()
    )
    return deduplicate_points(
        valid_points,
        "driver",
        "device",
        "datetime",
        null_if_not_finite(F.col("battery")).alias("battery"),
    )


def sessionize_signals(device_signals: DataFrame, gap: timedelta) -> DataFrame:
    """Group each device's :func:`signals` into sessions, splitting on inactivity longer than ``gap``.

    Points in the same time bucket of width ``gap`` always share a session, so they are pre-aggregated before sorting.
    """
    time_bucket = floor_to_multiple(
        F.unix_micros("datetime"), max(gap // timedelta(microseconds=1), 1)
    )
    intervals = device_signals.groupBy(
        "driver", "device", time_bucket.alias("cell")
    ).agg(
        F.min("datetime").alias("start"),
        F.max("datetime").alias("end"),
        F.count("*").alias("point_count"),
        F.min("battery").alias("min_battery"),
    )
    sessions = merge_intervals(
        intervals, ["driver", "device"], gap, point_count=F.sum, min_battery=F.min
    )
    return sessions.withColumnsRenamed({"start": "session_start", "end": "session_end"})
