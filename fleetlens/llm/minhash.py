"""Near-duplicate detection with MinHash (Broder, 1997), confirmed by exact Jaccard similarity on word shingles.

1. Compute each document's MinHash signature from its shingles, using universal hash functions. Deduplicate
   documents with identical shingle sets.
2. Assign sets that match on a whole band to the same LSH bucket, and compare signatures within each bucket. The
   connected components of the verified pairs are the candidate groups. No text has been shuffled so far.
3. Load the full shingle sets, once each and only for members of candidate groups, and compare them exactly. Large
   groups of loosely similar documents are first split by their rarest shingles (prefix filtering).
4. The connected components of the confirmed links are the groups of near duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    sizes_to_offsets,
    row_indices,
    ranges,
    run_offsets,
    to_binary,
    to_lists,
)
from fleetlens.llm.components import connected_components
from fleetlens.llm.documents import KEY_TYPE, wrap_documents, select_keyed_texts
from fleetlens.llm.linking import (
    group_size_aggregates,
    find_spanning_links,
    find_outlier_links,
)
from fleetlens.llm.prefix_filter import regroup_by_prefix
from fleetlens.llm.runtime import MEGABYTE, map_texts, steps
from fleetlens.llm.words import (
    LOWERCASE_TRANSLATION_TABLE,
    TokenizedTexts,
    mix64,
    hash_windows,
)
from fleetlens.operators.joins import skew_safe_join
from fleetlens.operators.merge import get_first_per_key
from fleetlens.storage import materialize

_SIGNATURE_SCHEMA = f"key {KEY_TYPE}, doc_id bigint, n_shingles bigint, digest binary, signature binary, buckets array<bigint>"
_DIGEST_COLUMNS = ["high", "low"]
# A text is shuffled for confirmation only if its digest falls in the same slot as a candidate's. The slot count bounds
# the size of the broadcast filter.
_FILTER_SLOTS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash settings. Documents are linked if their shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A-Z lower-cased. With the
    defaults, the false negative rate is about one in a million at the threshold, and far lower above it. There are
    no false positives. A lower threshold needs shorter or more bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("Sizes must be positive and the threshold a percentage")
        if (1 - (self.percent / 100) ** self.band_rows) ** self.bands > 0.01:
            raise ValueError(
                "These bands would overlook over 1 percent of the pairs at the threshold"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets."""
        words = TokenizedTexts.of(texts, LOWERCASE_TRANSLATION_TABLE)
        # Pad non-empty texts that are shorter than a shingle, so that they produce exactly one.
        padding = np.where(
            words.counts > 0, np.maximum(self.shingle_words - words.counts, 0), 0
        )
        hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        sizes = np.maximum(words.counts + padding - self.shingle_words + 1, 0)
        shingles = hash_windows(hashes, self.shingle_words)[
            ranges(sizes_to_offsets(words.counts + padding)[:-1], sizes)
        ]
        offsets = sizes_to_offsets(sizes)
        for start, stop in pairwise(offsets):
            shingles[start:stop].sort()
        distinct_indices = run_offsets(shingles, row_indices(offsets))[:-1]
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def sign(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each text's shingle count, set digest, signature (one byte per MinHash) and band hashes."""
        shingles, offsets = self.shingle_sets(batch["text"])
        minhashes = self._minima(shingles, offsets).astype(np.uint64)
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_rows):
            buckets = mix64(buckets + minhashes[:, row :: self.band_rows])
        row_offsets = np.arange(len(batch) + 1)
        return pa.record_batch(
            {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[start:stop])
                    for start, stop in pairwise(offsets)
                ],
                "signature": to_binary(
                    mix64(minhashes).astype(np.uint8).ravel(),
                    row_offsets * minhashes.shape[1],
                ),
                "buckets": to_lists(
                    buckets.view(np.int64).ravel(), row_offsets * self.bands
                ),
            }
        )

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute MinHashes by multiply-add hashing mod 2**32, whose leading bits are universal (Dietzfelbinger, 1996)."""
        n_hashes = self.bands * self.band_rows
        factors, addends = (
            mix64(np.arange(1, 2 * n_hashes + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(2, n_hashes)
        )
        values = (shingles >> 32).astype(np.uint32)
        hashed = np.empty_like(values)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        minhashes = np.zeros((len(offsets) - 1, n_hashes), np.uint32)
        for hash_index, (factor, addend) in enumerate(zip(factors | 1, addends)):
            np.add(np.multiply(values, factor, out=hashed), addend, out=hashed)
            minhashes[non_empty, hash_index] = np.minimum.reduceat(hashed, starts)
        return minhashes

    def compare_signatures(
        self, payloads: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that accepts signature similarity down to five standard deviations below the threshold."""
        signatures = np.frombuffer(b"".join(payloads), np.uint8).reshape(
            len(payloads), -1
        )
        expected_matches = signatures.shape[1] * self.percent / 100
        min_matches = math.floor(
            expected_matches
            - 5 * math.sqrt(expected_matches * (1 - self.percent / 100))
        )
        return (
            lambda member, candidates: np.count_nonzero(
                signatures[candidates] == signatures[member], axis=1
            )
            >= min_matches
        )

    def compare_sets(
        self, payloads: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that accepts sets whose Jaccard similarity meets the threshold."""
        codes, uniques = pd.factorize(np.frombuffer(b"".join(payloads), np.uint64))
        sizes = np.array([len(payload) // 8 for payload in payloads])
        offsets = sizes_to_offsets(sizes)

        def is_similar(member: int, candidates: np.ndarray) -> np.ndarray:
            has_shingle = np.zeros(len(uniques), np.int32)
            has_shingle[codes[offsets[member] : offsets[member + 1]]] = 1
            candidate_codes = np.concatenate(
                [
                    codes[offsets[candidate] : offsets[candidate + 1]]
                    for candidate in candidates
                ]
            )
            intersection_sizes = np.add.reduceat(
                has_shingle.take(candidate_codes),
                sizes_to_offsets(sizes[candidates])[:-1],
            )
            return 100 * intersection_sizes >= self.percent * (
                sizes[member] + sizes[candidates] - intersection_sizes
            )

        return is_similar


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``key`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own, and the row with that id
    is marked ``kept``. No task compares more than two blocks of about ``block_size`` documents at a time.

    A text with fewer words than a shingle counts as one shingle. Null or blank texts have no shingles and are never
    linked. Rows without an id are never linked either; they are kept with a null component. Links are between ids, so
    duplicate rows get the same result. Very long texts are shingled in full, reducing the number of documents per
    block. Empty input returns no rows, and extra columns are ignored.
    """
    keyed_texts = select_keyed_texts(docs)

    def link_without_verification(large_groups: DataFrame) -> DataFrame:
        return large_groups.select("node", F.col("group").alias("other"))

    def link_with_prefix_filter(large_groups: DataFrame) -> DataFrame:
        return find_outlier_links(
            regroup_by_prefix(large_groups, similarity.percent, keep),
            similarity.compare_sets,
            keep,
            block_size,
        )

    with steps(docs.sparkSession) as keep:
        signatures = keep(
            map_texts(keyed_texts, similarity.sign, _SIGNATURE_SCHEMA, MEGABYTE // 2)
        )
        linkable = signatures.where(
            (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        )
        representatives = keep(
            get_first_per_key(linkable, ["digest"], ["key"]).withColumn(
                "node", F.xxhash64("key")
            )
        )

        candidates = _bucket_members(representatives, similarity, block_size)
        candidate_links = find_spanning_links(
            candidates,
            similarity.compare_signatures,
            link_without_verification,
            keep,
            block_size,
        )
        candidate_groups = connected_components(
            candidate_links, keep
        ).withColumnRenamed("component", "group")
        members = keep(
            representatives.join(candidate_groups, "node").select(
                "key.*", "group", "n_shingles"
            )
        )
        shingle_sets = _get_shingle_sets(keyed_texts, members, similarity, block_size)
        confirmed_links = find_spanning_links(
            shingle_sets,
            similarity.compare_sets,
            link_with_prefix_filter,
            keep,
            block_size,
        )
        components = connected_components(confirmed_links, keep)

        digest_components = representatives.select(
            "digest", F.col("doc_id").alias("node")
        ).join(components, "node", "left")
        component = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")
        )
        return materialize(
            signatures.join(digest_components, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
                "key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks ``kept``, deduplicated and with all their columns."""
    duplicate_keys = (
        find_near_duplicates(docs, similarity).where(~F.col("kept")).select("key.*")
    )
    distinct_docs = get_first_per_key(
        wrap_documents(docs).select("key.*", "document"),
        _DIGEST_COLUMNS,
        _DIGEST_COLUMNS,
    )
    return distinct_docs.join(
        duplicate_keys.hint("merge"), _DIGEST_COLUMNS, "left_anti"
    ).select("document.*")


def _bucket_members(
    nodes: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return the members of non-singleton LSH buckets with their signatures. Here ``node`` is the hash of a key."""
    entries = nodes.select("node", F.explode("buckets").alias("group"))
    size_aggregates = group_size_aggregates(
        F.lit(similarity.bands * similarity.band_rows), block_size
    )
    buckets = (
        entries.groupBy("group")
        .agg(*size_aggregates, F.bit_xor("node").alias("members"))
        .where("size > 1")
    )
    # Near duplicates collide in most bands, so deduplicate buckets that have the same members.
    distinct_buckets = buckets.groupBy(buckets.drop("group").columns).agg(
        F.min("group").alias("group")
    )
    return entries.join(distinct_buckets, "group").join(
        nodes.select("node", F.col("signature").alias("payload")), "node"
    )


def _get_shingle_sets(
    keyed_texts: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return the members of the candidate groups with their shingle sets. From here on ``node`` is a document id."""

    def add_shingle_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column(
            "payload", to_binary(*similarity.shingle_sets(batch["text"]))
        )

    members = candidates.withColumnRenamed("id", "node")
    with_sizes = skew_safe_join(
        members,
        members.groupBy("group").agg(
            *group_size_aggregates(8 * F.col("n_shingles"), block_size)
        ),
        "group",
    )
    bigint_columns = ["group", "node", "size", "smallest", "blocks"]
    slot = F.pmod("high", _FILTER_SLOTS).cast("int").alias("slot")
    candidate_slots = F.broadcast(members.select(slot).distinct())
    prefiltered = (
        keyed_texts.select("key.*", "text")
        .select("*", slot)
        .join(candidate_slots, "slot", "left_semi")
    )
    member_texts = get_first_per_key(
        prefiltered.join(with_sizes.hint("merge"), _DIGEST_COLUMNS),
        _DIGEST_COLUMNS,
        _DIGEST_COLUMNS,
    ).select(*bigint_columns, "text")
    return map_texts(
        member_texts,
        add_shingle_sets,
        ", ".join([*(f"{name} bigint" for name in bigint_columns), "payload binary"]),
    )
