"""Tests for the built-in queries against their reference SQL, and for each pipeline stage."""

import math
from collections import Counter
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlens.llm import queries
from fleetlens.llm.tokens import vocabulary_file
from fleetlens.storage import materialize
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    SCHEMA,
    collect_multiset,
    make_corpus,
    random_text,
)
from tests.samples import make_arrow_table

QUERIES_WITH_SQL = {
    queries.decontamination: queries.CONTAMINATION_SQL,
    queries.minhash_dedup: queries.NEAR_DUPLICATES_SQL,
    queries.line_dedup: queries.WITHOUT_BOILERPLATE_SQL,
    queries.url_filter: queries.URL_VERDICTS_SQL,
    queries.quality_rules: queries.QUALITY_COUNTS_SQL,
    queries.substring_dedup: queries.WITHOUT_REPEATED_PASSAGES_SQL,
    queries.phrase_collocations: queries.COLLOCATIONS_SQL,
}
BENCHMARK_ITEM = random_text(77, 30)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, BENCHMARK_ITEM)]),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_root, query):
    expected = run_sql(data_root / "sf0.01", QUERIES_WITH_SQL[query])
    assert_same_rows(
        query(spark, str(data_root / "sf0.01")).select(expected.column_names), expected
    )


@pytest.fixture(scope="module")
def sample(data_root):
    """Return the smallest sample dataset's directory and its texts, keyed and sorted by doc_id."""
    documents = pq.read_table(data_root / "sf0.001" / "documents.parquet").sort_by(
        "doc_id"
    )
    return str(data_root / "sf0.001"), dict(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist())
    )


def reference_tokenize(texts, vocabulary_name, end_id):
    tokenizer = Tokenizer.from_file(vocabulary_file(vocabulary_name))
    token_ids = (
        np.array([*encoding.ids, end_id], "<u4")
        for encoding in tokenizer.encode_batch([*texts.values()], False, False)
    )
    return dict(zip(texts, token_ids))


def test_packing_query_packs_all_tokens_with_near_optimal_sequence_count(spark, sample):
    token_ids_by_doc = reference_tokenize(sample[1], "byte_bpe_50k.json", 0)
    pieces = queries.best_fit_packing(spark, sample[0]).collect()
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(row.length for row in pieces) == total_tokens
    assert all(
        crc32(token_ids_by_doc[row.doc_id][row.start : row.start + row.length])
        == row.ids_crc32
        for row in pieces
    )
    assert (
        len({row.sequence_id for row in pieces}) <= math.ceil(total_tokens / 2048) + 1
    )


def test_token_files_query_matches_reference_tokenizer(spark, sample):
    token_ids_by_doc = reference_tokenize(sample[1], "word_bpe_49k.json", 1)
    starts = accumulate(map(len, token_ids_by_doc.values()), initial=0)
    expected = Counter(
        (doc_id, start, len(token_ids), crc32(token_ids))
        for (doc_id, token_ids), start in zip(token_ids_by_doc.items(), starts)
    )
    assert collect_multiset(queries.token_files(spark, sample[0])) == expected


def test_token_counts_query_approximates_sentencepiece(spark, sample):
    counts = {
        row.doc_id: row.n_tokens
        for row in queries.token_counts(spark, sample[0]).collect()
    }
    encoded = SentencePieceProcessor(
        model_file=vocabulary_file("piece_bpe_32k.model")
    ).encode([*sample[1].values()])
    assert counts.keys() == sample[1].keys()
    assert sum(counts.values()) == pytest.approx(sum(map(len, encoded)), rel=0.03)


def test_toxicity_query_grades_all_documents_and_agrees_with_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    grades = {
        row.doc_id: row.grade
        for row in queries.toxicity_severity(spark, data_dir).collect()
    }
    labels = queries.read_table(spark, data_dir, "labels").collect()
    assert len(grades) == queries.read_table(spark, data_dir, "documents").count()
    assert (
        np.mean([(grades[row.doc_id] > 0) == bool(row.toxic) for row in labels]) > 0.98
    )


def test_stage_outputs_are_deleted_incrementally_or_checkpointed_for_restart(
    spark, sample, tmp_path, monkeypatch
):
    input_files = []
    pending_errors = [ConnectionError()]

    def filter_stage(spark, docs_df, data_dir):
        input_files.append(Path(urlparse(docs_df.inputFiles()[0]).path))
        return docs_df.filter(f"doc_id >= {len(input_files)}")

    def check_cleanup_stage(spark, docs_df, data_dir):
        assert [file.exists() for file in input_files] == [True, False, False]
        return docs_df

    def fail_once_stage(spark, docs_df, data_dir):
        if pending_errors:
            raise pending_errors.pop()
        return docs_df

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("a", filter_stage),
            ("b", filter_stage),
            ("c", filter_stage),
            ("d", check_cleanup_stage),
        ],
    )
    assert corpus_pipeline.run(spark, sample[0]).count() == len(sample[1]) - 3
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", filter_stage), ("b", fail_once_stage), ("c", filter_stage)],
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, sample[0], str(tmp_path))
    assert (
        corpus_pipeline.run(spark, sample[0], str(tmp_path)).count()
        == len(sample[1]) - 5
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, f"{sample[0]}/../sf0.01", str(tmp_path))


def test_each_stage_transforms_output_of_previous_stage(spark, folder):
    boilerplate = random_text(50, 25)
    valid_rows = [
        (n, f"{random_text(n, 100)}\n{boilerplate}", "en", f"site{n}")
        for n in range(12)
    ]
    rejected_rows = [
        (20, "too short", "en", "site0"),
        (21, boilerplate, "en", "site0"),
        # Becomes a near-duplicate only after the boilerplate is removed from the original.
        (22, f"{random_text(1, 100)} and a bit more", "en", "site0"),
        (23, f"{random_text(23, 100)} {BENCHMARK_ITEM}", "en", "site0"),
    ]
    rows = [(*row, len(row[1])) for row in valid_rows + rejected_rows]
    pq.write_table(
        make_arrow_table(f"{SCHEMA}, n_chars bigint", rows),
        folder / "documents.parquet",
    )
    without_boilerplate_df = make_corpus(
        spark, [(n, random_text(n, 100)) for n in range(12)]
    )
    expected_df = corpus_pipeline.best_fit_packing(
        spark, without_boilerplate_df, str(folder)
    )
    assert collect_multiset(
        corpus_pipeline.run(spark, str(folder))
    ) == collect_multiset(expected_df)

    deduplicated_df = corpus_pipeline.line_dedup(
        spark, queries.read_table(spark, str(folder), "documents"), str(folder)
    )
    assert deduplicated_df.filter("n_chars != length(text)").isEmpty()


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [-1, -2, -3, -4, -5, -6, None]),
        ("line_dedup", []),
        ("minhash_dedup", [-8]),
        ("decontamination", []),
    ],
)
def test_filter_stages_preserve_columns_and_handle_edge_cases_and_empty_input(
    spark, folder, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = make_corpus(spark, EDGE_CASE_DOCUMENTS)
    filtered_df = materialize(stage(spark, docs_df, str(folder)))
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_multiset(filtered_df) <= collect_multiset(docs_df)
    assert Counter(
        row[0]
        for row in (
            collect_multiset(docs_df) - collect_multiset(filtered_df)
        ).elements()
    ) == Counter(dropped)
    assert stage(spark, docs_df.limit(0), str(folder)).collect() == []


def test_packing_stage_handles_edge_cases_and_empty_input(spark, folder):
    docs_df = make_corpus(spark, EDGE_CASE_DOCUMENTS)
    pieces_df = corpus_pipeline.best_fit_packing(spark, docs_df, str(folder))
    assert collect_multiset(
        pieces_df.filter("piece = 0"), "doc_id"
    ) == collect_multiset(docs_df, "doc_id")
    assert (
        corpus_pipeline.best_fit_packing(spark, docs_df.limit(0), str(folder)).collect()
        == []
    )
