"""Clustering of each fleet's delivery area into zones whose centroids serve as waiting points for idle drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import is_valid_position
from fleetlens.operators.clustering import kmeans_by_group
from fleetlens.operators.joins import skew_safe_join
from fleetlens.storage import materialize


def cluster_delivery_zones(deliveries: DataFrame, num_zones: int = 5) -> DataFrame:
    """Assign each drop-off with valid coordinates to a ``zone`` within its fleet and add the zone's centroid.

    Longitudes are scaled by the cosine of the fleet's mean latitude; this planar approximation holds at city scale.
    """
    lat = F.col("customer_lat")
    lng = F.col("customer_lng")
    weight = F.col("weight")
    location_keys = ["fleet", "customer_lat", "customer_lng"]
    dropoffs = deliveries.filter(
        F.col("fleet").isNotNull() & is_valid_position(lat, lng)
    ).select("delivery_uuid", *location_keys)
    lng_scales = dropoffs.groupBy("fleet").agg(
        F.cos(F.radians(F.avg(lat))).alias("stretch")
    )
    location_counts = skew_safe_join(
        dropoffs.groupBy(location_keys).agg(F.count("*").alias("weight")),
        lng_scales,
        "fleet",
    )
    points = materialize(
        location_counts.select(
            *location_keys, weight, (lng * F.col("stretch")).alias("x"), lat.alias("y")
        )
    )
    clustered = kmeans_by_group(points, "fleet", num_zones).withColumnRenamed(
        "cluster", "zone"
    )
    centroids = clustered.groupBy("fleet", "zone").agg(
        (F.sum(lat * weight) / F.sum(weight)).alias("zone_lat"),
        (F.sum(lng * weight) / F.sum(weight)).alias("zone_lng"),
    )
    assignments = skew_safe_join(
        dropoffs.join(clustered, location_keys), centroids, "fleet", "zone"
    )
    return assignments.select("delivery_uuid", "fleet", "zone", "zone_lat", "zone_lng")
