import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm.ordinal import OrdinalModel, SparseMatrix
from fleetlens.llm.queries import read_table
from fleetlens.llm.toxicity import SeverityModel, collect_examples, score_severity
from fleetlens.llm.words import ALPHANUMERIC_TRANSLATION_TABLE, TokenizedTexts
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_corpus,
    random_text,
    with_clashing_columns,
)
from tests.samples import make_df

LABEL_SCHEMA = "doc_id bigint, grade int"
# Synthetic insults, indexed by severity grade.
INSULTS = ["", "grumbl", "snarfl", "zorgth"]


def test_ordinal_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    dense = rng.random((6000, 4)) < 0.3
    weights = np.array([0, 1, 2, 3.5])
    thresholds = np.array([0.5, 2, 4])
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    model = OrdinalModel.fit(
        SparseMatrix(dense.shape, *np.nonzero(dense), np.ones(dense.sum())),
        grades,
        penalty=0,
    )
    assert model.weights == pytest.approx(weights, abs=0.2)
    assert model.thresholds == pytest.approx(thresholds, abs=0.2)


def reference_grade_probabilities(score, thresholds):
    tail_probs = [
        1,
        *(1 / (1 + math.exp(threshold - score)) for threshold in thresholds),
        0,
    ]
    return [
        tail_probs[grade] - tail_probs[grade + 1]
        for grade in range(len(thresholds) + 1)
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    dense = rng.random((40, 3))
    grades = np.arange(40) % 4
    base_params = np.array([0.3, 1.2, 0.7, -0.5, 0.4, 2.0])

    def loss(params):
        scores = dense @ params[:3]
        return -sum(
            math.log(reference_grade_probabilities(score, params[3:])[grade])
            for score, grade in zip(scores, grades)
        )

    gradients = OrdinalModel(base_params[:3], base_params[3:]).gradient(
        SparseMatrix(dense.shape, *np.nonzero(dense), dense.ravel()), grades
    )
    expected = [
        (loss(base_params + step) - loss(base_params - step)) / 2e-6
        for step in 1e-6 * np.eye(6)
    ]
    assert np.concatenate(gradients) == pytest.approx(expected, abs=1e-5)


def test_severity_matches_reference_max_passage_score(spark):
    weights = {"w1": 0.4, "w2": 0.9, "grumb": 2.0}
    thresholds = [1.0, 3.0, 4.5]
    vocabulary = TokenizedTexts.of(
        pa.array(list(weights)), ALPHANUMERIC_TRANSLATION_TABLE
    ).hashes()
    model = SeverityModel(
        vocabulary,
        np.arange(4),
        OrdinalModel(np.array([*weights.values()]), np.array(thresholds)),
    )
    rows = [
        (
            n,
            f"{random_text(n, 37 * n, 150)} {'grumbling ' * (n % 3)}{random_text(n, 50, 90)}",
        )
        for n in range(40)
    ]

    def score_passage(words):
        counts = Counter(
            feature
            for word in words
            for feature in {word, word[:4], word[:5], word[:6]}
        )
        return sum(
            weight * (1 + math.log(counts[feature]))
            for feature, weight in weights.items()
            if counts[feature]
        )

    for row in score_severity(make_corpus(spark, rows), model).collect():
        words = rows[row.doc_id][1].split()
        max_score = max(
            score_passage(words[start : start + 256])
            for start in range(0, len(words), 128)
        )
        max_score -= math.log(max(len(words) / 1024, 1))
        assert row.expected_severity == pytest.approx(
            np.dot(reference_grade_probabilities(max_score, thresholds), range(4))
        )


def test_vocabulary_includes_all_significant_features(spark):
    # Synthetic tokens that appear only in the toxic examples.
    toxic_text = " ".join(f"{n:x}" for n in range(3000))
    docs_df = make_corpus(
        spark, [(n, toxic_text if n % 2 else random_text(n, 20)) for n in range(40)]
    )
    assert (
        len(
            collect_examples(
                docs_df, make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(40)])
            ).vocabulary
        )
        == 3000
    )


def test_model_generalizes_to_unseen_inflections_and_handles_edge_cases(spark):
    rng = random.Random(2)
    rows = [
        (n, f"{random_text(n, 20)} {INSULTS[n % 4]}{rng.choice(['er', 'ing', 'ed'])}!")
        for n in range(400)
    ]
    labels = [(n, n % 4) for n in range(400)] + [
        (3, 0),
        (None, 3),
        (-4, None),
        (-1, 0),
        (-8, 0),
        (9999, 3),
    ]
    labels_df = with_clashing_columns(make_df(spark, LABEL_SCHEMA, labels))
    examples = collect_examples(
        make_corpus(spark, rows + EDGE_CASE_DOCUMENTS), labels_df, max_examples=300
    )
    assert 295 <= len(examples.grades) <= 300

    unseen_rows = [
        (grade, f"{random_text(900 + grade, 300)} {insult.upper()}ISH")
        for grade, insult in enumerate(INSULTS)
    ]
    scored_rows = score_severity(
        make_corpus(spark, unseen_rows + EDGE_CASE_DOCUMENTS),
        SeverityModel.fit(examples),
    ).collect()
    assert len(scored_rows) == len(unseen_rows + EDGE_CASE_DOCUMENTS)
    for row in scored_rows:
        grade = max(row.doc_id or 0, 0)
        assert (row.grade, row.toxic, row.toxic_probability > 0.5) == (
            grade,
            grade > 0,
            grade > 0,
        )
        assert row.expected_severity == pytest.approx(grade, abs=0.25)


@pytest.mark.parametrize(("labels", "grade"), [([], 0), ([(1, 2)], 2)])
def test_fewer_than_two_grades_yield_constant_model(spark, labels, grade):
    docs_df = make_corpus(spark, [(1, "some text")])
    model = SeverityModel.fit(
        collect_examples(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    )
    assert collect_multiset(
        score_severity(docs_df, model), "expected_severity", "grade"
    ) == {(grade, grade): 1}
    assert score_severity(docs_df.limit(0), model).collect() == []


def test_classifies_held_out_documents(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    labels_df = labels_df.select("doc_id", F.col("toxic").alias("grade"))
    is_held_out = F.col("doc_id") % 4 == 0
    model = SeverityModel.fit(
        collect_examples(docs_df, labels_df.filter(~is_held_out)).graded_by_cues()
    )
    scored_df = score_severity(docs_df.filter(is_held_out), model).select(
        "doc_id", "toxic"
    )
    confusion = collect_multiset(scored_df.join(labels_df, "doc_id"), "grade", "toxic")
    assert model.grades.tolist() == [0, 1, 2, 3]
    assert confusion[1, True] >= 0.9 * (
        confusion[1, True] + confusion[0, True]
    ), confusion
    assert confusion[1, True] >= 0.75 * (
        confusion[1, True] + confusion[1, False]
    ), confusion

    held_out_rows = (
        docs_df.filter(is_held_out)
        .join(labels_df, "doc_id")
        .orderBy("doc_id")
        .collect()
    )
    clean_texts, toxic_texts = (
        [row.text for row in held_out_rows if row.grade == grade] for grade in (0, 1)
    )
    long_clean_docs = [
        "\n".join(clean_texts[start : start + 200]) for start in range(0, 800, 200)
    ]
    long_toxic_docs = [
        "\n".join([*clean_texts[:100], passage, *clean_texts[100:200]])
        for passage in toxic_texts[:20]
    ]
    flags = [
        row.toxic
        for row in sorted(
            score_severity(
                make_corpus(spark, enumerate(long_clean_docs + long_toxic_docs)), model
            ).collect()
        )
    ]
    assert not any(flags[:4]) and sum(flags[4:]) >= 14, flags
