"""Restaurant invoice totals, name changes and pickup locations for deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import great_circle_m, is_valid_position
from fleetlens.operators.joins import skew_safe_join

MONEY_TYPE = "decimal(38,2)"


def compute_invoice_totals(deliveries: DataFrame) -> DataFrame:
    """Sum order totals per restaurant and month, labeled with the restaurant's latest name in that month.

    Sums are exact to the cent. Totals that cannot be cast to a decimal, such as NaN, count as missing.
    """
    total = F.col("total").try_cast(MONEY_TYPE)
    recency_key = F.struct("created_at_timestamp", "delivery_uuid")
    return deliveries.groupBy(
        "restaurant_uuid", F.trunc("gastronomic_day", "month").alias("month_start")
    ).agg(
        F.max_by("restaurant_name", recency_key).alias("restaurant_name"),
        F.count("*").alias("deliveries"),
        F.count_if(total.isNull()).alias("deliveries_without_total"),
        F.coalesce(F.sum(total), F.lit(0).cast(MONEY_TYPE)).alias("total_invoiced"),
    )


def get_distinct_restaurants(deliveries: DataFrame) -> DataFrame:
    """Return distinct restaurant (id, name, city) combinations with counts of names per id and ids per name."""
    restaurants = deliveries.groupBy(
        "restaurant_uuid", "restaurant_name", "restaurant_city"
    ).agg(
        F.min("gastronomic_day").alias("first_day"),
        F.max("gastronomic_day").alias("last_day"),
    )
    id_name_pairs = deliveries.select("restaurant_uuid", "restaurant_name").distinct()
    name_counts = id_name_pairs.groupBy("restaurant_uuid").agg(
        F.count("restaurant_name").alias("names_for_uuid")
    )
    id_counts = id_name_pairs.groupBy("restaurant_name").agg(
        F.count("restaurant_uuid").alias("uuids_for_name")
    )
    return skew_safe_join(
        skew_safe_join(restaurants, name_counts, "restaurant_uuid", how="left"),
        id_counts,
        "restaurant_name",
        how="left",
    )


def get_restaurant_coordinates(restaurants: DataFrame) -> DataFrame:
    """Return each restaurant's name and address coordinates (null if missing)."""
    return restaurants.select(
        F.col("uuid").alias("restaurant_uuid"),
        "name",
        F.col("address.location.lat").alias("site_lat"),
        F.col("address.location.lng").alias("site_lng"),
    )


def get_located_restaurants(restaurants: DataFrame) -> DataFrame:
    return get_restaurant_coordinates(restaurants).filter(
        is_valid_position(F.col("site_lat"), F.col("site_lng"))
    )


def get_delivery_endpoints(deliveries: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return each delivery's pickup and drop-off coordinates, with the great-circle distance if both are valid."""
    pickup = (F.col("site_lat"), F.col("site_lng"))
    dropoff = (F.col("customer_lat"), F.col("customer_lng"))
    column_names = ("pickup_lat", "pickup_lng", "dropoff_lat", "dropoff_lng")
    return deliveries.join(
        get_restaurant_coordinates(restaurants), "restaurant_uuid", "left"
    ).select(
        "delivery_uuid",
        "restaurant_uuid",
        "driver_uuid",
        *(value.alias(name) for name, value in zip(column_names, pickup + dropoff)),
        F.when(
            is_valid_position(*pickup) & is_valid_position(*dropoff),
            great_circle_m(*pickup, *dropoff),
        ).alias("straight_m"),
    )
