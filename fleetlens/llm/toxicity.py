"""Score document toxicity with ordinal regression on words and word stems.

Features are lowercased words and their four-, five- and six-byte prefixes, which let a rare inflection share the
weight of its stem. Spark selects the features that are significantly more frequent in toxic examples. The model
is fitted on a bounded sample using only those features, then scores every document on the executors.

A document is scored by its most toxic passage. Passages are sliding windows with 50% overlap that cover the whole
text, so length neither accumulates harmless words nor dilutes abusive ones. Long texts are more prone to false
positives, so the odds of their worst passage are divided by their length relative to a typical document.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    row_indices,
    run_offsets,
    to_binary,
)
from fleetlens.llm.documents import select_keyed_texts
from fleetlens.llm.ordinal import OrdinalModel, SparseMatrix
from fleetlens.llm.runtime import MEGABYTE, map_texts, steps
from fleetlens.llm.words import (
    ALPHANUMERIC_TRANSLATION_TABLE,
    TokenizedTexts,
    hash_spans,
)
from fleetlens.operators.merge import get_first_per_key
from fleetlens.workers import get_shuffle_partitions

_STEM_BYTES = (4, 5, 6)
# Critical value of the likelihood-ratio test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
# L1 penalty in log likelihood per unit of weight. Zeroes out features that occur in toxic examples only by chance.
_PENALTY = 0.15
_HALF_PASSAGE_WORDS = 128
_ORDINARY_WORDS = 1024


@dataclass(frozen=True)
class TrainingExamples:
    """Features of each labeled document's most toxic passage. ``vocabulary`` holds the feature hashes."""

    vocabulary: np.ndarray
    features: SparseMatrix
    grades: np.ndarray

    def graded_by_cues(self, levels: int = 3) -> TrainingExamples:
        """Derive ordinal grades from binary labels by binning toxic examples on their abusive-word score.

        Abusive words are the features with a positive weight in a binary fit; all others are dropped. Grades
        1 to ``levels`` are quantile bins of roughly equal size, and ties get the lower grade.
        """
        is_toxic = self.grades > 0
        if is_toxic.all() or not is_toxic.any():
            return self
        is_abusive = (
            OrdinalModel.fit(self.features, is_toxic.astype(np.int64), _PENALTY).weights
            > 0
        )
        scores = self.features.times(is_abusive).round(6)
        thresholds = np.unique(
            np.quantile(scores[is_toxic], np.arange(1, levels) / levels, method="lower")
        )
        grades = np.where(is_toxic, 1 + np.searchsorted(thresholds, scores), 0)
        return TrainingExamples(
            self.vocabulary[is_abusive], self.features.with_columns(is_abusive), grades
        )


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model over ``vocabulary``, where class k maps to the label ``grades[k]``."""

    vocabulary: np.ndarray
    grades: np.ndarray
    regression: OrdinalModel

    @classmethod
    def fit(
        cls, examples: TrainingExamples, penalty: float = _PENALTY
    ) -> SeverityModel:
        """Fit the model. With a single grade it always predicts that grade; with no examples it predicts 0."""
        grades, ranks = np.unique(examples.grades, return_inverse=True)
        regression = OrdinalModel.fit(examples.features, ranks, penalty)
        is_active = regression.weights > 0
        grades = grades if len(grades) else np.zeros(1, np.int64)
        return cls(
            examples.vocabulary[is_active],
            grades,
            replace(regression, weights=regression.weights[is_active]),
        )


def collect_examples(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 40_000
) -> TrainingExamples:
    """Featurize and collect a sample of the documents in ``labels`` ``(doc_id, grade)``, where grade 0 is non-toxic.

    The sample is the ``max_examples`` labels with the smallest id hashes. All significant features are kept, and
    each document's highest-scoring passage is collected. Labels with nulls or no matching document are ignored.
    Duplicate labels resolve to the highest grade, and documents are deduplicated by id.
    """
    spark = docs.sparkSession
    grades_df = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("grade").cast("long").alias("grade"),
    )
    sample_df = grades_df.dropna().groupBy("doc_id").agg(F.max("grade").alias("grade"))
    sample_df = sample_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    with steps(spark) as materialize:
        labeled_df = get_first_per_key(
            select_keyed_texts(docs).join(F.broadcast(sample_df), "doc_id"),
            ["doc_id"],
            [F.col("key")],
        )
        labeled_df = materialize(
            labeled_df.select("doc_id", "grade", "text").repartition(
                get_shuffle_partitions(spark), "doc_id"
            )
        )
        vocabulary, feature_scores = _significant_features(labeled_df)
        # float16 gives about three significant digits, which is enough for log counts.
        cell_dtype = np.dtype(
            [("column", np.min_scalar_type(len(vocabulary))), ("value", "<f2")]
        )

        def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            matrix = _featurize_worst_passages(
                TokenizedTexts.of(batch["text"], ALPHANUMERIC_TRANSLATION_TABLE),
                vocabulary,
                feature_scores,
            )
            offsets = np.searchsorted(matrix.rows, np.arange(len(batch) + 1))
            cells = np.rec.fromarrays([matrix.columns, matrix.values], dtype=cell_dtype)
            packed = to_binary(
                np.frombuffer(cells.tobytes(), np.uint8), offsets * cell_dtype.itemsize
            )
            return batch.drop_columns("text").append_column("cells", packed)

        feature_table = map_texts(
            labeled_df, featurize_batch, "doc_id bigint, grade bigint, cells binary"
        ).toArrow()
    feature_table = feature_table.sort_by("doc_id")
    cells, offsets = from_binary(feature_table["cells"].combine_chunks(), cell_dtype)
    columns = cells["column"].astype(np.intp)
    values = cells["value"].astype(np.float32)
    features = SparseMatrix(
        (len(feature_table), len(vocabulary)), row_indices(offsets), columns, values
    )
    return TrainingExamples(vocabulary, features, feature_table["grade"].to_numpy())


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``grade``, ``toxic_probability`` and ``toxic`` for each input row.

    ``grade`` is the median of the predicted distribution (the lower one on ties), and ``toxic`` is ``grade > 0``.
    Null and empty texts score like any text with no known features. Long texts are not truncated and are scored on
    their most toxic 256-word passage. Duplicate rows and rows with a null id are scored normally, empty input
    returns no rows, and extra columns are ignored.
    """

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts.of(batch["text"], ALPHANUMERIC_TRANSLATION_TABLE)
        features = _featurize_worst_passages(
            words, model.vocabulary, model.regression.weights
        )
        exceedance = model.regression.exceedance(
            features, -np.log(np.maximum(words.counts / _ORDINARY_WORDS, 1))
        )
        probabilities = -np.diff(exceedance, axis=1)
        grade = model.grades[(exceedance > 0.5).sum(axis=1) - 1]
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "expected_severity": (probabilities * model.grades).sum(axis=1),
                "grade": grade,
                "toxic_probability": (probabilities * (model.grades > 0)).sum(axis=1),
                "toxic": grade > 0,
            }
        )

    schema = "doc_id bigint, expected_severity double, grade bigint, toxic_probability double, toxic boolean"
    return map_texts(
        select_keyed_texts(docs).select("doc_id", "text"), score_batch, schema
    )


def _significant_features(labeled_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and likelihood-ratio statistics of features significantly more frequent in toxic examples."""

    def count_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts.of(batch["text"], ALPHANUMERIC_TRANSLATION_TABLE)
        positions, hashes = _extract_features(words)
        codes, features = pd.factorize(hashes)
        rows, codes, _ = _count_cells(row_indices(words.bounds)[positions], codes)
        toxic_freq = np.bincount(
            codes[batch["grade"].to_numpy()[rows] > 0], minlength=len(features)
        )
        return pa.record_batch(
            {
                "feature": features.view(np.int64),
                "in_all": np.bincount(codes),
                "in_toxic": toxic_freq,
            }
        )

    n_docs, n_toxic = labeled_df.agg(
        F.count("*"), F.count_if(F.col("grade") > 0)
    ).first()
    doc_freq = F.sum("in_all")
    toxic_freq = F.sum("in_toxic")
    llr = (
        _log_likelihood(toxic_freq, doc_freq)
        + _log_likelihood(n_toxic - toxic_freq, n_docs - doc_freq)
        - _log_likelihood(F.lit(n_toxic), F.lit(n_docs))
    )
    counts_df = map_texts(
        labeled_df,
        count_features,
        "feature bigint, in_all bigint, in_toxic bigint",
        4 * MEGABYTE,
    )
    stats_df = counts_df.groupBy("feature").agg(
        F.when(toxic_freq * n_docs > doc_freq * n_toxic, 2 * llr).alias("statistic")
    )
    significant = (
        stats_df.where(F.col("statistic") >= _SIGNIFICANCE_THRESHOLD)
        .toArrow()
        .sort_by("feature")
    )
    return (
        significant["feature"].to_numpy().view(np.uint64),
        significant["statistic"].to_numpy(),
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log likelihood at the observed success rate."""
    outcome_counts = (successes, trials - successes)
    return sum(
        F.when(count > 0, count * F.log(F.try_divide(count, trials))).otherwise(0)
        for count in outcome_counts
    )


def _extract_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of every word and stem. A stem and a word with the same bytes share a hash."""
    positions = [np.arange(len(words))]
    hashes = [words.hashes()]
    for size in _STEM_BYTES:
        longer_words = np.flatnonzero(words.stops - words.starts > size)
        positions.append(longer_words)
        hashes.append(
            hash_spans(
                words.data,
                words.starts[longer_words],
                words.starts[longer_words] + size,
            )
        )
    return np.concatenate(positions), np.concatenate(hashes)


def _featurize_worst_passages(
    words: TokenizedTexts, vocabulary: np.ndarray, weights: np.ndarray
) -> SparseMatrix:
    """Return ``1 + log(count)`` per feature for each text's highest-scoring passage, taking the first on ties."""
    positions, hashes = _extract_features(words)
    columns = pd.Index(vocabulary).get_indexer(hashes)
    positions = positions[columns >= 0]
    columns = columns[columns >= 0]
    text_indices = row_indices(words.bounds)[positions]

    # Every word belongs to two passages, so a text's first and last passages are at most half length.
    offsets = sizes_to_offsets(words.counts // _HALF_PASSAGE_WORDS + 2)
    first_passage = (
        offsets[text_indices]
        + (positions - words.bounds[text_indices]) // _HALF_PASSAGE_WORDS
    )
    passages, columns, counts = _count_cells(
        np.concatenate([first_passage, first_passage + 1]), np.tile(columns, 2)
    )
    features = SparseMatrix(
        (offsets[-1], len(vocabulary)), passages, columns, 1 + np.log(counts)
    )

    is_worst = np.zeros(offsets[-1], dtype=bool)
    passage_to_text = row_indices(offsets)
    is_worst[np.lexsort((-features.times(weights), passage_to_text))[offsets[:-1]]] = (
        True
    )
    selected = is_worst[passages]
    shape = len(words.counts), len(vocabulary)
    return SparseMatrix(
        shape,
        passage_to_text[passages[selected]],
        columns[selected],
        features.values[selected],
    )


def _count_cells(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, column) pairs in ascending order, with their counts."""
    cells = np.sort(rows << 32 | columns)
    offsets = run_offsets(cells)
    return cells[offsets[:-1]] >> 32, cells[offsets[:-1]] & 0xFFFFFFFF, np.diff(offsets)
