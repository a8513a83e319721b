"""Bloom filters (Bloom, 1970) for finding the table partitions that may contain a set of keys.

A partition is pruned only if its filters reject every key in a batch, so the false positive rate must be very low:
here, 1 in 200 million. Each filter covers a range of the sorted key hashes. A key is therefore checked against one
filter for each time a task appended to a partition, and each task needs only its own range of keys and filters.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.columns import union_by_name
from fleetlens.workers import Batches, map_batches, get_shuffle_partitions

_BITS_PER_KEY = 40
_PROBES = round(_BITS_PER_KEY * math.log(2))
_KEYS_PER_FILTER = 4096
_HASH_BITS = 62
_MOST_HASHES_SENT = 100_000
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def build_bloom_filters(rows: DataFrame, key: str, partition: Column) -> DataFrame:
    """Build Bloom filters ``(partition, low, high, bits)`` over the ``key`` column, using five bytes per key.

    Each partition's keys are sorted by one task, or by several if there are millions. A global sort would
    scan the input a second time to sample it.
    """
    hashed = rows.select(partition.alias("partition"), _hash(key)).hint(
        "rebalance", "partition"
    )
    sorted_hashes = hashed.sortWithinPartitions("partition", "hash")
    return map_batches(
        sorted_hashes,
        _build_filter_batches,
        "partition string, low bigint, high bigint, bits binary",
    )


def find_candidate_partitions(
    filters: DataFrame, lookup_keys: DataFrame, key: str
) -> set[str]:
    """Return every partition containing any of the distinct keys in ``lookup_keys``, with very rare false positives.

    For a small batch, the hashes are sent to the tasks that read the filters, which avoids shuffling the filters.
    """
    lookup_hashes = lookup_keys.select(_hash(key))
    collected_hashes = np.sort(
        lookup_hashes.limit(_MOST_HASHES_SENT + 1).toArrow()["hash"].to_numpy()
    )
    if not len(collected_hashes):
        return set()
    if len(collected_hashes) <= _MOST_HASHES_SENT:
        probe_df = filters
        probe_func = partial(_probe_filters, hashes=collected_hashes)
    else:
        probe_df = _by_stretch(filters, lookup_hashes)
        probe_func = _probe_hash_range
    results = map_batches(probe_df, probe_func, "partitions array<string>").collect()
    return {partition for (partitions,) in results for partition in partitions}


def _by_stretch(filters: DataFrame, lookup_hashes: DataFrame) -> DataFrame:
    """Co-partition by hash range so that each task reads its sorted hashes, then the filters overlapping its range."""
    width = (1 << _HASH_BITS) // get_shuffle_partitions(filters.sparkSession) + 1
    bucket = F.col("cell")
    clipped = filters.withColumn(
        "cell", F.explode(F.expr(f"sequence(low DIV {width}, high DIV {width})"))
    ).withColumns(
        {
            "low": F.greatest("low", bucket * width),
            "high": F.least("high", (bucket + 1) * width - 1),
        }
    )
    combined = union_by_name(
        [lookup_hashes.withColumn("cell", F.expr(f"hash DIV {width}")), clipped]
    )
    return combined.repartition(bucket).sortWithinPartitions(F.asc_nulls_last("hash"))


def _hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS).alias("hash")


def _build_filter_batches(batches: Batches) -> Batches:
    for batch in batches:
        hashes = batch["hash"].to_numpy()
        partition_ids = batch["partition"].dictionary_encode().indices.to_numpy()
        starts = np.union1d(
            np.flatnonzero(np.diff(partition_ids)) + 1,
            np.arange(0, len(batch), _KEYS_PER_FILTER),
        )
        bounds = np.append(starts, len(batch))
        filters = []
        for start, stop in pairwise(bounds):
            bits = np.zeros(_BITS_PER_KEY * max(stop - start, 8), dtype=bool)
            bits[
                _positions(hashes[start:stop, None], np.arange(_PROBES), len(bits))
            ] = True
            filters.append(np.packbits(bits).tobytes())
        hash_ranges = {"low": hashes[starts], "high": hashes[bounds[1:] - 1]}
        yield pa.record_batch(
            {
                "partition": batch["partition"].take(starts),
                **hash_ranges,
                "bits": filters,
            }
        )


def _probe_hash_range(batches: Batches) -> Batches:
    """Buffer a task's hashes, which arrive first and sorted, then probe its filters batch by batch."""
    buffered_hashes, batches = [], iter(batches)
    for batch in batches:
        num_hashes = len(batch) - batch["hash"].null_count
        buffered_hashes.append(batch["hash"][:num_hashes].to_numpy())
        if num_hashes < len(batch):
            yield from _probe_filters(
                chain([batch[num_hashes:]], batches), np.concatenate(buffered_hashes)
            )


def _probe_filters(filters: Batches, hashes: np.ndarray) -> Batches:
    """Yield the partitions whose filters may contain any of the sorted ``hashes``."""
    candidates = set()
    for batch in filters:
        starts = np.searchsorted(hashes, batch["low"].to_numpy())
        stops = np.searchsorted(hashes, batch["high"].to_numpy(), side="right")
        for i in np.flatnonzero(starts < stops):
            partition = batch["partition"][i].as_py()
            if partition not in candidates and _might_contain_any(
                batch["bits"][i].as_py(), hashes[starts[i] : stops[i]]
            ):
                candidates.add(partition)
    yield pa.record_batch(
        {"partitions": pa.array([sorted(candidates)], pa.list_(pa.string()))}
    )


def _might_contain_any(packed_bits: bytes, hashes: np.ndarray) -> bool:
    bitmap = np.frombuffer(packed_bits, np.uint8)
    for probes in np.arange(_PROBES).reshape(-1, 2):
        if not len(hashes):
            break
        positions = _positions(hashes[:, None], probes, 8 * len(bitmap))
        hashes = hashes[(bitmap[positions >> 3] & (128 >> (positions & 7))).all(axis=1)]
    return len(hashes) > 0


def _positions(hashes: np.ndarray, probes: np.ndarray, size: int) -> np.ndarray:
    mixed = hashes.astype(np.uint64) + probes.astype(np.uint64) * np.uint64(_GOLDEN)
    # Mix in place to avoid allocating a large array at each step.
    shifted = np.empty_like(mixed)
    for shift, multiplier in (30, _MIX_FIRST), (27, _MIX_SECOND):
        mixed ^= np.right_shift(mixed, shift, out=shifted)
        mixed *= np.uint64(multiplier)
    mixed >>= 32
    mixed *= np.uint64(size)
    mixed >>= 32
    return mixed.view(np.int64)
