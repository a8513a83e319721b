"""Exact similarity joins that use signature-based blocking to limit comparisons without missing matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import chord_m, to_ecef
from fleetlens.operators.costly import repartition_if_small

# Strings up to this length use deletion variants as signatures. The number of variants grows quickly with length.
_SHORT_TEXT_THRESHOLD = 32


def edit_distance_join(
    left: DataFrame, right: DataFrame, text_col: str, max_distance: int
) -> DataFrame:
    """Return all pairs of distinct ``text_col`` values within a Levenshtein distance of ``max_distance``.

    The output is ``(left_text, right_text, edit_distance)``. Matching short strings become equal after at most
    ``max_distance`` deletions from each, so they are joined on their deletion variants; a shared surname alone
    never produces a candidate pair. A long left string is split into ``max_distance + 1`` segments, one of which
    must appear unchanged at nearly the same position in any match.
    """
    left_texts, right_texts = (
        repartition_if_small(
            df.select(F.col(text_col).alias("text")).distinct(), "text"
        )
        for df in (left, right)
    )
    text_length = F.length("text")
    offsets = F.sequence(F.lit(-max_distance), F.lit(max_distance))

    left_alignments = left_texts.select(
        "text", text_length.alias("size"), F.lit(0).alias("shift")
    )
    left_signatures = _generate_deletion_variants(
        left_texts.filter(text_length <= _SHORT_TEXT_THRESHOLD), max_distance
    ).unionByName(_extract_segments(left_alignments, max_distance + 1))
    right_alignments = right_texts.select(
        "text",
        F.explode(
            F.sequence(text_length - max_distance, text_length + max_distance)
        ).alias("size"),
    ).withColumn("shift", F.explode(offsets))
    right_signatures = _generate_deletion_variants(
        right_texts.filter(text_length <= _SHORT_TEXT_THRESHOLD + max_distance),
        max_distance,
    ).unionByName(_extract_segments(right_alignments, max_distance + 1))

    # Force a sort-merge join: Spark underestimates the number of signatures and would broadcast them.
    return (
        left_signatures.withColumnRenamed("text", "left_text")
        .join(
            right_signatures.withColumnRenamed("text", "right_text").hint("merge"),
            "signature",
        )
        .select(
            "left_text",
            "right_text",
            F.levenshtein("left_text", "right_text", max_distance).alias(
                "edit_distance"
            ),
        )
        .filter(F.col("edit_distance") >= 0)
        .distinct()
    )


def _generate_deletion_variants(texts: DataFrame, max_deletions: int) -> DataFrame:
    """Hash each string's deletion variants. Deletions go left to right; a position past the end is a no-op."""
    variants = texts.select(
        "text", F.col("text").alias("variant"), F.lit(1).alias("cut")
    )
    variant, position = F.col("variant"), F.col("cut")
    for _ in range(max_deletions):
        variants = variants.withColumn(
            "cut", F.explode(F.sequence(position, F.length(variant) + 1))
        ).withColumn(
            "variant",
            F.concat(F.left(variant, position - 1), F.substr(variant, position + 1)),
        )
    return variants.select("text", F.xxhash64(variant).alias("signature"))


def _extract_segments(alignments: DataFrame, num_segments: int) -> DataFrame:
    """Hash the substrings at the segment positions of a long string of length ``size``, offset by ``shift``."""
    text_length = F.col("size")
    segment_index = F.col("piece")
    segment_length = F.floor(text_length / num_segments).cast("int")
    segment = F.substr(
        "text", segment_index * segment_length + F.col("shift") + 1, segment_length
    )
    return (
        alignments.filter(text_length > _SHORT_TEXT_THRESHOLD)
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(num_segments - 1))))
        .select(
            "text", F.xxhash64(text_length, segment_index, segment).alias("signature")
        )
    )


def radius_join(
    points: DataFrame, sites: DataFrame, radius_m: float, keys: Sequence[str] = ()
) -> DataFrame:
    """Join points ``(lat, lng)`` to sites ``(site_lat, site_lng)`` within ``radius_m`` that match on ``keys``.

    Uses a 3D grid whose cells are as wide as the search diameter. A point falls in one cell and a site's radius
    overlaps at most eight, so the large side is not replicated and Spark can partition the work as an equi-join.
    """
    cell_size = 2 * radius_m + 0.01
    axes = ("_x", "_y", "_z")
    point_coords = [F.col(f"_point{axis}") for axis in axes]
    site_coords = [F.col(f"_site{axis}") for axis in axes]

    def with_ecef(df: DataFrame, prefix: str, lat: str, lng: str) -> DataFrame:
        coords = to_ecef(F.col(lat), F.col(lng))
        return df.withColumns(
            {prefix + axis: coord for axis, coord in zip(axes, coords)}
        )

    point_cells = with_ecef(points, "_point", "lat", "lng")
    point_cells = point_cells.withColumns(
        {axis: F.floor(coord / cell_size) for axis, coord in zip(axes, point_coords)}
    )
    site_cells = with_ecef(sites, "_site", "site_lat", "site_lng")
    for axis, coord in zip(axes, site_coords):
        min_cell = F.floor(coord / cell_size - 0.5)
        site_cells = site_cells.withColumn(
            axis, F.explode(F.array(min_cell, min_cell + 1))
        )

    # Chord length is monotonic in great-circle distance and needs no trigonometry per pair.
    squared_chord = sum((a - b) * (a - b) for a, b in zip(point_coords, site_coords))
    pairs = point_cells.join(site_cells, [*keys, *axes]).filter(
        squared_chord <= chord_m(radius_m) ** 2
    )
    return pairs.select(
        *points.columns, *(name for name in sites.columns if name not in keys)
    )
