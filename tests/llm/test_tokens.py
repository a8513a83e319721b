"""Tests for tokenization, sequence packing, token files and token counts."""

import json
import math
import random
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations, pairwise
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetlens.llm import token_counts, varbyte
from fleetlens.llm.packing import assemble_sequences, best_two_fit, pack_documents
from fleetlens.llm.token_counts import UnigramModel, count_tokens
from fleetlens.llm.token_files import read_blocks, read_token_files, write_token_files
from fleetlens.llm.tokens import Encoder, vocabulary_file
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_multiset,
    make_corpus,
    random_text,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *"aZé×ßİΣ漢1'.,!?;:-<| \n\r\t\0\x1c\x85\xa0",
    "'s",
    "  ",
    "<|endoftext|>",
    *map(chr, (0x301, 0x2003, 0x3000)),
]


@cache
def library(name):
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_chunked_encoding_matches_full_text_encoding(name):
    encoder = Encoder(Path(vocabulary_file(name)).read_text(), memory=20_000)
    rng = random.Random(1)
    for _ in range(20):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(400)
        ]
        assert encode_to_lists(encoder, texts) == [
            reference_token_ids(name, text) for text in texts
        ]
    code_point_texts = [
        f"a{char},{char}  {char}\n{char}b {char}{char}\nb"
        for char in map(chr, range(0x3100))
    ]
    assert encode_to_lists(encoder, code_point_texts) == [
        reference_token_ids(name, text) for text in code_point_texts
    ]
    assert encode_to_lists(encoder, ["", ""]) == [[], []]


def test_add_prefix_space_disables_chunking():
    config = json.loads(Path(vocabulary_file(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two.\nthree"
    config_json = json.dumps(config)
    assert encode_to_lists(Encoder(config_json), [text]) == [
        Tokenizer.from_str(config_json).encode(text).ids
    ]


def test_best_two_fit_swaps_smallest_piece_for_a_pair_to_save_a_bin():
    assert list(best_two_fit({4: 2, 3: 4}, 10)) == [({4: 1, 3: 2}, 2)]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**9) | st.integers(1, 4)))
def test_packing_plan_uses_all_pieces_within_bin_capacity(histogram):
    packed_counts = Counter()
    plan = list(best_two_fit(histogram, 30))
    for pattern, n_bins in plan:
        assert 0 < sum(length * count for length, count in pattern.items()) <= 30
        packed_counts.update(
            {length: count * n_bins for length, count in pattern.items()}
        )
    assert packed_counts == histogram
    assert len(plan) <= 5 * len(histogram)


def reference_bin_packing(lengths, capacity):
    unpacked, bins = sorted(lengths), []
    while unpacked:
        current_bin = []
        while candidates := [
            length for length in unpacked if length <= capacity - sum(current_bin)
        ]:
            current_bin.append(candidates[-1])
            unpacked.remove(candidates[-1])
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(current_bin) > 1:
            unpacked = sorted([*unpacked, current_bin.pop()])
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                unpacked.remove(length)
        bins.append(sorted(current_bin))
    return bins


@settings(deadline=None, max_examples=400)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=10))
def test_packing_plan_matches_reference_bin_packing(histogram):
    planned_bins = [
        sorted(pattern.elements())
        for pattern, n_bins in best_two_fit(histogram, 30)
        for _ in range(n_bins)
    ]
    assert planned_bins == reference_bin_packing(Counter(histogram).elements(), 30)


def test_packed_sequences_contain_each_document_exactly_once(spark):
    rows = EDGE_CASE_DOCUMENTS + [(n, random_text(n, n % 23)) for n in range(300)]
    pieces_df = pack_documents(
        make_corpus(spark, rows), vocabulary_file(BYTE_BPE), capacity=64
    )
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*reference_token_ids(BYTE_BPE, text), 0]
        for piece, (start, stop) in enumerate(
            pairwise([0, *range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)])
        ):
            expected[
                doc_id,
                piece,
                start,
                tuple(token_ids[start:stop]),
                crc32(np.array(token_ids[start:stop], "<u4")),
            ] += 1

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u2")
        for row in assemble_sequences(pieces_df).collect()
    }
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in pieces_df.orderBy("offset").collect():
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        token_ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        actual[row.doc_id, row.piece, row.start, tuple(token_ids), row.ids_crc32] += 1
    assert actual == expected
    assert max(sequence_lengths.values()) == 64
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 64) + 2


def test_packing_token_files_and_counts_handle_empty_corpus(spark, tmp_path):
    empty_df = make_corpus(spark, [])
    assert pack_documents(empty_df, vocabulary_file(BYTE_BPE)).collect() == []
    write_token_files(empty_df, str(tmp_path), vocabulary_file(WORD_BPE), end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert count_tokens(empty_df, UnigramModel({})).collect() == []


@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65535, 65536, 2**24 - 1, 2**24])
    )
)
def test_varbyte_round_trip(values):
    control, data = varbyte.encode(np.array(values, np.uint32))
    assert varbyte.decode(control, data, len(values)).tolist() == values
    assert len(data) == sum(
        max(1, math.ceil(value.bit_length() / 8)) for value in values
    )


def test_varbyte_separates_control_and_data_streams():
    assert varbyte.encode(np.array([1, 256, 65536, 7, 2**24])) == (
        b"\x24\x03",
        b"\1\0\1\0\0\1\7\0\0\0\1",
    )


def test_token_files_round_trip_in_order_and_detect_corruption(spark, tmp_path):
    rows = [
        (n, random_text(n, n % 40, 300))
        for n in random.Random(2).sample(range(3000), 3000)
    ] + EDGE_CASE_DOCUMENTS
    write_token_files(
        make_corpus(spark, rows), str(tmp_path), vocabulary_file(WORD_BPE), end_id=1
    )
    rows.sort(
        key=lambda row: (
            -math.inf if row[0] is None else row[0],
            crc32((row[1] or "").encode()),
        )
    )
    expected_ids = [[*reference_token_ids(WORD_BPE, text), 1] for _, text in rows]
    actual_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual_rows
    ] == [(doc_id, token_ids) for (doc_id, _), token_ids in zip(rows, expected_ids)]
    assert [row.start + row.n_tokens for row in actual_rows] == list(
        accumulate(map(len, expected_ids))
    )

    shards = sorted(tmp_path.glob("*.tok"))
    rank_counts = Counter()
    for shard in shards:
        with shard.open("rb") as file:
            rank_counts.update(
                rank for _, ranks in read_blocks(file) for rank in ranks.tolist()
            )
    assert len(shards) > 1
    assert [rank_counts[rank] for rank in range(len(rank_counts))] == sorted(
        rank_counts.values(), reverse=True
    )

    with pytest.raises(FileExistsError):
        write_token_files(
            make_corpus(spark, rows[:1]),
            str(tmp_path),
            vocabulary_file(WORD_BPE),
            end_id=1,
        )
    shards[0].write_bytes(shards[0].read_bytes()[:-1])
    with pytest.raises(PySparkException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def best_segmentation_size(scores, text):
    """Return the token count of the best segmentation, using plain Viterbi over the full text."""
    piece_scores = {bytes([byte]): -64 for byte in range(256)} | {
        piece.encode(): score for piece, score in scores.items()
    }
    data, best = text.encode(), [(0, 0)]
    for stop in range(1, len(data) + 1):
        starts = (
            start
            for start in range(max(0, stop - 8), stop)
            if data[start:stop] in piece_scores
        )
        best.append(
            min(
                (best[start][0] - piece_scores[data[start:stop]], best[start][1] + 1)
                for start in starts
            )
        )
    return best[-1][1]


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=4), st.integers(-6, -1)),
    st.lists(
        st.text("abéz", max_size=12) | st.text("ab", min_size=60, max_size=70),
        max_size=20,
    ),
)
def test_batched_counts_match_viterbi_per_pre_token(scores, pre_tokens):
    counts = UnigramModel(scores).count(pa.array(pre_tokens, pa.string()))
    assert counts.tolist() == [
        best_segmentation_size(scores, pre_token) for pre_token in pre_tokens
    ]


def test_long_pre_tokens_share_trie_prefixes():
    scores = {"漢字": -3, "字": -2, "字漢": -4}
    prefix = "".join(random.Random(4).choices("漢字文", k=4000))
    pre_tokens = pa.array([prefix, f"{prefix}a", f"{prefix}字"])
    assert len(token_counts._Trie(pre_tokens).labels) == 1 + len(prefix.encode()) + 4
    counts = UnigramModel(scores).count(pre_tokens)
    assert counts.tolist() == [
        best_segmentation_size(scores, pre_token)
        for pre_token in pre_tokens.to_pylist()
    ]


def test_token_counts_match_full_text_viterbi(spark):
    rng = random.Random(3)
    pieces = ["  ", " w", " w1", "xx", "xxx", *(f"{n:x}" for n in range(600))]
    scores = {piece: -rng.randint(1, 9) for piece in pieces}
    rows = EDGE_CASE_DOCUMENTS + [(1, "w1   w2 "), (2, " w1\nw2")]
    expected = Counter(
        (
            doc_id,
            len(re.findall(" +[^ ]*", prefixed_text)),
            best_segmentation_size(scores, prefixed_text),
        )
        for doc_id, prefixed_text in (
            (doc_id, f" {text}" if text else "") for doc_id, text in rows
        )
    )
    assert (
        collect_multiset(count_tokens(make_corpus(spark, rows), UnigramModel(scores)))
        == expected
    )


def test_unigram_counts_from_bpe_vocabulary_approximate_sentencepiece():
    model_file = vocabulary_file("piece_bpe_32k.model")
    text = (
        "The drivers waited outside the restaurant, although nobody had ordered anything since 11:45. "
        * 5
    )
    n_tokens = (
        UnigramModel.from_sentencepiece(model_file)
        .count(pa.array([f" {word}" for word in text.split()]))
        .sum()
    )
    assert n_tokens == pytest.approx(
        len(SentencePieceProcessor(model_file=model_file).encode(text)), rel=0.1
    )
