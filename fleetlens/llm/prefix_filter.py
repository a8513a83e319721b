"""Prefix filtering for large groups of sets that overlap but mostly miss the similarity threshold, such as templated pages.

With each set's elements ordered by ascending frequency, two similar sets must share an element in their prefixes, early
enough for the remaining elements to reach the required overlap (Xiao et al., 2008). Boilerplate words are the most
frequent and sort last, so they produce no candidates. The filter is exact and never enumerates pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.arrays import from_binary, to_lists
from fleetlens.llm.components import connected_components
from fleetlens.operators.joins import skew_safe_join
from fleetlens.storage import Materializer
from fleetlens.workers import map_batches


def regroup_by_prefix(
    candidates: DataFrame, threshold_pct: int, materializer: Materializer
) -> DataFrame:
    """Return the candidates that may reach ``threshold_pct`` Jaccard similarity with another, in smaller groups.

    ``payload`` is a set of 64-bit elements. The input's invariant is preserved: every similar pair that is not yet
    connected shares a ``group``, and at least one of the two is flagged ``stray`` (compared with the whole group).
    """
    members = candidates.withColumn("member", F.xxhash64("node", "payload")).drop(
        "group"
    )
    sets = map_batches(
        members.select("member", "payload"),
        partial(map, _decode_sets),
        "member bigint, set array<bigint>",
    )
    elements = sets.select(
        "member",
        F.size("set").cast("long").alias("size"),
        F.explode("set").alias("element"),
    )
    shared_elements = elements.groupBy("element").count().filter("count > 1")

    # At the rarest element two sets share, their overlap is bounded by either set's ``rest``, the suffix length from there.
    frequency_window = Window.partitionBy("member").orderBy(F.desc("count"), "element")
    ranked = skew_safe_join(elements, shared_elements, "element").withColumn(
        "rest", F.row_number().over(frequency_window)
    )
    size = F.col("size")
    suffix_length = F.col("rest").cast("long")
    max_match_size = (
        F.call_function(
            "div", (100 + threshold_pct) * suffix_length, F.lit(threshold_pct)
        )
        - size
    )
    prefixes = materializer(
        ranked.filter(100 * suffix_length >= threshold_pct * size).select(
            "member", "element", "size", max_match_size.alias("reach")
        )
    )

    # The smaller set of a similar pair must be able to match a set of at least its own size; ``leads`` flags these sets.
    can_be_smaller = F.col("reach") >= size
    size_bounds = (
        prefixes.filter(can_be_smaller)
        .groupBy("element")
        .agg(F.min(size).alias("least"), F.max("reach").alias("most"))
    )
    matches = skew_safe_join(prefixes, size_bounds, "element").filter(
        (F.col("reach") >= F.col("least")) & (size <= F.col("most"))
    )
    matches = materializer(
        matches.select("member", "element", can_be_smaller.alias("leads"))
    )
    representatives = matches.groupBy("element").agg(F.min("member").alias("other"))
    edges = materializer(
        skew_safe_join(matches, representatives, "element")
        .select(F.col("member").alias("node"), "other")
        .distinct()
    )
    groups = connected_components(edges, materializer).toDF("member", "group")

    member_flags = matches.groupBy("member").agg(F.bool_or("leads").alias("leads"))
    regrouped = materializer(
        members.join(groups, "member").join(member_flags, "member")
    )
    group_flags = regrouped.groupBy("group").agg(
        (F.count_if("leads") < F.count_if("stray")).alias("fewer_leaders")
    )
    is_compared_with_all = F.when(F.col("fewer_leaders"), F.col("leads")).otherwise(
        F.col("stray")
    )
    return (
        skew_safe_join(regrouped, group_flags, "group")
        .withColumn("stray", is_compared_with_all)
        .select(candidates.columns)
    )


def _decode_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "member": batch["member"],
            "set": to_lists(*from_binary(batch["payload"], np.int64)),
        }
    )
