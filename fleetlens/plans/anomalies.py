"""Score tracked shifts on indicators of a faked, faulty or shared GPS track."""

from __future__ import annotations

from functools import reduce
from operator import mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import is_valid_position
from fleetlens.functions.numbers import floor_to_multiple
from fleetlens.functions.predicates import is_delivered
from fleetlens.functions.times import MINUTE, seconds_between
from fleetlens.operators.joins import skew_safe_join
from fleetlens.operators.similarity import radius_join
from fleetlens.plans.tracks import deduplicate_points, filter_valid_fixes, compute_legs
from fleetlens.rules import MAX_RIDE_SPEED
from fleetlens.storage import materialize


class AnomalyIndicator(NamedTuple):
    """An indicator's anomaly type and the threshold share at which it alone flags a shift."""

    suspicion: str
    alarming_share: float


ANOMALY_INDICATORS = {
    # Delivered orders with no track point near the delivery address.
    "unvisited_share": AnomalyIndicator("faked", 0.6),
    # Legs where the device reports movement but its position does not change.
    "frozen_share": AnomalyIndicator("faked", 0.2),
    # Ten-minute slots in which the same login reported from multiple devices.
    "shared_share": AnomalyIndicator("shared", 0.25),
    # Legs that imply an impossible speed.
    "jump_share": AnomalyIndicator("faulty", 0.1),
    # Points without a valid position.
    "unlocated_share": AnomalyIndicator("faulty", 0.2),
    # Points whose event time is missing or later than their ingestion time.
    "bad_clock_share": AnomalyIndicator("faulty", 0.1),
    # Legs that span a long signal gap.
    "silent_share": AnomalyIndicator("faulty", 0.1),
}

_SHIFT_KEY = ["driver", "shift"]
_READING_COLUMNS = ("device", "route", "datetime", "created_at", "lat", "lng", "speed")
_VISIT_RADIUS_M = 500
_GPS_NOISE_M = 100
_WALKING_SPEED = 1.0
_SIGNAL_GAP_SECONDS = 600
_CLOCK_SKEW_TOLERANCE_SECONDS = 60


def detect_track_anomalies(points: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return one row per driver and app shift with the :data:`ANOMALY_INDICATORS` shares, a score and a verdict.

    ``score`` ranges from 0 to 1 and reaches 0.5 when a single indicator hits its threshold. At 0.5 or above,
    ``verdict`` is the anomaly type of the strongest indicator; otherwise it is ``plausible``.
    """
    shift_points = materialize(
        deduplicate_points(
            points.dropna(subset=_SHIFT_KEY), *_SHIFT_KEY, *_READING_COLUMNS
        )
    )
    shifts = _compute_point_indicators(shift_points)
    for indicators in (
        _compute_leg_indicators(shift_points),
        _compute_sharing_indicators(shift_points),
        _compute_visit_indicators(shift_points, deliveries),
    ):
        shifts = shifts.join(indicators, _SHIFT_KEY, "left")

    strengths = {
        name: F.col(name) / indicator.alarming_share
        for name, indicator in ANOMALY_INDICATORS.items()
    }
    score = 1 - reduce(
        mul, (F.pow(0.5, strength * strength) for strength in strengths.values())
    )
    strongest = F.greatest(
        *(
            F.struct(
                strength.alias("strength"),
                F.lit(ANOMALY_INDICATORS[name].suspicion).alias("suspicion"),
            )
            for name, strength in strengths.items()
        )
    )
    return shifts.fillna(0, ["deliveries", *ANOMALY_INDICATORS]).select(
        *_SHIFT_KEY,
        "first_time",
        "last_time",
        "point_count",
        "deliveries",
        *ANOMALY_INDICATORS,
        score.alias("score"),
        F.when(score >= 0.5, strongest["suspicion"])
        .otherwise("plausible")
        .alias("verdict"),
    )


def _smoothed_share(condition: Column) -> Column:
    """Return the share of matching rows, adding 1 to the denominator to damp false alarms from a single match."""
    return F.count_if(condition) / (F.count("*") + 1)


def _compute_point_indicators(points: DataFrame) -> DataFrame:
    has_valid_time = (
        seconds_between(F.col("created_at"), F.col("datetime"))
        <= _CLOCK_SKEW_TOLERANCE_SECONDS
    )
    has_valid_position = is_valid_position(F.col("lat"), F.col("lng"))
    return (
        points.select(
            *_SHIFT_KEY,
            "datetime",
            has_valid_time.alias("on_time"),
            has_valid_position.alias("located"),
        )
        .groupBy(_SHIFT_KEY)
        .agg(
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
            F.count("*").alias("point_count"),
            _smoothed_share(~F.col("located").eqNullSafe(True)).alias(
                "unlocated_share"
            ),
            _smoothed_share(~F.col("on_time").eqNullSafe(True)).alias(
                "bad_clock_share"
            ),
        )
    )


def _compute_leg_indicators(points: DataFrame) -> DataFrame:
    metres = F.col("metres")
    seconds = F.col("seconds")
    return (
        compute_legs(points, [*_SHIFT_KEY, "device"], "speed")
        .filter(metres.isNotNull())
        .groupBy(_SHIFT_KEY)
        .agg(
            _smoothed_share(metres > MAX_RIDE_SPEED * seconds + _GPS_NOISE_M).alias(
                "jump_share"
            ),
            _smoothed_share(
                (metres == 0) & (seconds > 0) & (F.col("speed") > _WALKING_SPEED)
            ).alias("frozen_share"),
            _smoothed_share(seconds > _SIGNAL_GAP_SECONDS).alias("silent_share"),
        )
    )


def _compute_sharing_indicators(points: DataFrame) -> DataFrame:
    slotted = points.withColumn(
        "slot", floor_to_multiple(F.unix_micros("datetime"), 10 * MINUTE)
    )
    device_counts = (
        slotted.select("driver", "slot", "device")
        .dropna()
        .distinct()
        .groupBy("driver", "slot")
        .count()
    )
    return (
        skew_safe_join(
            slotted.select(*_SHIFT_KEY, "slot").distinct(),
            device_counts,
            "driver",
            "slot",
        )
        .groupBy(_SHIFT_KEY)
        .agg(_smoothed_share(F.col("count") > 1).alias("shared_share"))
    )


def _compute_visit_indicators(points: DataFrame, deliveries: DataFrame) -> DataFrame:
    dropoffs = deliveries.filter(
        is_delivered() & is_valid_position(F.col("customer_lat"), F.col("customer_lng"))
    ).select(
        "delivery_uuid",
        F.col("route_id").alias("route"),
        F.col("customer_lat").alias("site_lat"),
        F.col("customer_lng").alias("site_lng"),
    )
    route_points = points.filter(F.col("route") != "")
    # Rounding to about 100 m is precise enough here and deduplicates the many points from a stationary device.
    positions = (
        filter_valid_fixes(route_points)
        .select("route", F.round("lat", 3).alias("lat"), F.round("lng", 3).alias("lng"))
        .distinct()
    )
    visited = (
        radius_join(positions, dropoffs, _VISIT_RADIUS_M, ["route"])
        .select("delivery_uuid")
        .distinct()
    )
    # Attribute a route reported by multiple shifts to the shift that reported it first.
    route_shifts = route_points.groupBy("route", *_SHIFT_KEY).agg(
        F.min("created_at").alias("since")
    )
    route_owners = route_shifts.groupBy("route").agg(
        F.min(F.struct("since", *_SHIFT_KEY)).alias("owner")
    )
    return (
        skew_safe_join(dropoffs, route_owners, "route")
        .join(visited.withColumn("visited", F.lit(True)), "delivery_uuid", "left")
        .groupBy("owner.driver", "owner.shift")
        .agg(
            F.count("*").alias("deliveries"),
            _smoothed_share(F.col("visited").isNull()).alias("unvisited_share"),
        )
    )
