"""Token counting for a unigram model, using dynamic programming over a trie of pre-tokens.

A text's token count is the length of its most probable segmentation (Kudo, 2018). The forward score of a prefix
does not depend on what follows, so a batch's distinct pre-tokens are stored in a trie and each node is scored once,
from its ancestors. A pre-token's terminal node holds its count. Scoring is vectorized over each level of the trie.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetlens.llm.arrays import sizes_to_offsets, from_binary, to_binary
from fleetlens.llm.documents import select_keyed_texts
from fleetlens.llm.runtime import MEGABYTE, split_batches_by_bytes, map_texts

_SPACE_MARK = "▁"
# Costs are complex numbers: the real part is the negative log probability, rounded to units of 1/65,536 nat, and the
# imaginary part is the token count. NumPy compares real parts first, so the minimum cost is that of the most
# probable segmentation, with ties broken by fewest tokens.
_COST_UNITS_PER_NAT = 1 << 16
_BYTE_FALLBACK_SCORE = -64.0
_TRIE_BYTES = MEGABYTE


class UnigramModel:
    """A vocabulary of pieces with log probabilities. Bytes not covered by any piece fall back to one token each."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        pieces = {bytes([byte]): _BYTE_FALLBACK_SCORE for byte in range(256)}
        pieces |= {
            piece.replace(_SPACE_MARK, " ").encode(): score
            for piece, score in scores.items()
        }
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError("A piece may hold spaces only at its start")
        # Store the vocabulary as an automaton that matches right to left, with one state per piece suffix.
        suffixes = sorted(
            {piece[start:] for piece in pieces for start in range(len(piece) + 1)}
        )
        suffix_to_state = {suffix: state for state, suffix in enumerate(suffixes)}
        self._costs = np.array(
            [_cost(pieces[suffix]) if suffix in pieces else 0 for suffix in suffixes]
        )
        self._steps = pd.Index(
            [-1]
            + [suffix_to_state[suffix[1:]] * 256 + suffix[0] for suffix in suffixes[1:]]
        )

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> UnigramModel:
        """Load the vocabulary from a SentencePiece model file. Its normalisation rules are not applied to texts.

        Unigram models store log probabilities. BPE models only rank their pieces by frequency, so probabilities are
        assigned using Zipf's law; the resulting counts only approximate those of BPE.
        """
        model = SentencePieceProcessor(model_file=model_file)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        return cls(dict(zip(map(model.id_to_piece, ids), scores.tolist())))

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        order = pc.sort_indices(pre_tokens).to_numpy()
        counts = np.zeros(len(pre_tokens), np.int64)
        sorted_batch = pa.record_batch(
            {"pre_token": pre_tokens.take(order), "place": order}
        )
        for chunk in split_batches_by_bytes(
            iter([sorted_batch]), "pre_token", _TRIE_BYTES
        ):
            trie = _Trie(chunk["pre_token"])
            counts[chunk["place"].to_numpy()] = self._forward_costs(trie)[
                trie.terminals
            ].imag
        return counts

    def _forward_costs(self, trie: _Trie) -> np.ndarray:
        nodes, ancestors, costs = self._pieces_in(trie)
        offsets = np.searchsorted(nodes, np.arange(len(trie.labels) + 1))
        forward = np.zeros(len(trie.labels), complex)
        for (low, high), (start, stop) in zip(
            pairwise(trie.levels.tolist()), pairwise(offsets[trie.levels].tolist())
        ):
            path_costs = forward[ancestors[start:stop]] + costs[start:stop]
            forward[low:high] = np.minimum.reduceat(
                path_costs, offsets[low:high] - start
            )
        return forward

    def _pieces_in(self, trie: _Trie) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end node, starting ancestor and cost of every piece matched in the trie, sorted by end node."""
        nodes = ancestors = np.arange(1, len(trie.labels))
        states = np.zeros_like(nodes)
        matches = [np.zeros((3, 0), np.int64)]
        while len(nodes):
            states = self._steps.get_indexer(states * 256 + trie.labels[ancestors])
            ancestors = trie.parents[ancestors]
            frontier = np.stack([nodes, ancestors, states]).compress(
                states >= 0, axis=1
            )
            matches.append(frontier.compress(self._costs[frontier[2]] != 0, axis=1))
            nodes, ancestors, states = frontier.compress(frontier[1] > 0, axis=1)
        pieces = np.concatenate(matches, axis=1)
        nodes, ancestors, states = pieces.take(
            np.argsort(pieces[0], kind="stable"), axis=1
        )
        return nodes, ancestors, self._costs[states]


class _Trie:
    """A trie built from sorted strings. Node 0 is the root, and the other nodes are numbered in level order."""

    def __init__(self, strings: pa.Array) -> None:
        data, offsets = from_binary(strings)
        sizes = np.diff(offsets)
        positions = np.arange(len(data))
        starts = np.repeat(offsets[:-1], sizes)
        prev_sizes = np.repeat(np.append(0, sizes[:-1]), sizes)
        depths = positions - starts
        # Each byte after the common prefix with the previous string creates a new node.
        differs = (depths >= prev_sizes) | (data != data[positions - prev_sizes])
        is_new = np.maximum.accumulate(np.where(differs, positions, -1)) >= starts

        level_order = np.argsort(
            depths.astype(np.min_scalar_type(sizes.max())), kind="stable"
        )
        node_ids = np.zeros(len(data) + 1, np.int64)
        node_ids[level_order] = np.cumsum(is_new[level_order])
        node_positions = level_order[is_new[level_order]]
        self.labels = np.append(0, data[node_positions])
        self.parents = np.append(
            0, np.where(depths[node_positions] > 0, node_ids[node_positions - 1], 0)
        )
        self.levels = 1 + sizes_to_offsets(np.bincount(depths[node_positions]))
        self.terminals = np.where(sizes > 0, node_ids[offsets[1:] - 1], 0)


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens`` and ``n_tokens`` for each input row, without a shuffle.

    As in SentencePiece, each text is prefixed with a space, and a pre-token is a run of spaces plus everything up to
    the next space. Null or empty text has no tokens. Ties between segmentations are broken by fewest tokens. A very
    long text is processed whole, and text without spaces only makes the trie deeper. Duplicate rows and rows with a
    null id are counted normally, empty input returns no rows, and extra columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def count_batch_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, text_offsets = from_binary(batch["text"])
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = to_binary(data, boundaries).dictionary_encode()
        counts = broadcast_model.value.count(pre_tokens.dictionary)[
            pre_tokens.indices.to_numpy()
        ]
        offsets = np.searchsorted(boundaries, text_offsets)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_pre_tokens": np.diff(offsets),
                "n_tokens": np.diff(sizes_to_offsets(counts)[offsets]),
            }
        )

    prefixed_text = F.concat(
        F.lit(" "), F.replace("text", F.lit(_SPACE_MARK), F.lit(" "))
    )
    texts = select_keyed_texts(docs).select(
        "doc_id", F.when(F.col("text") != "", prefixed_text).otherwise("").alias("text")
    )
    return map_texts(
        texts,
        count_batch_tokens,
        "doc_id bigint, n_pre_tokens bigint, n_tokens bigint",
        8 * MEGABYTE,
    )


def _cost(log_probability: float) -> complex:
    return complex(
        round(-max(log_probability, _BYTE_FALLBACK_SCORE) * _COST_UNITS_PER_NAT), 1
    )
