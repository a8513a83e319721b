"""Encode texts into token ids using a ``tokenizers`` tokenizer file.

The library encodes about 1 MB/s, and nearly all of its input is repeated words. Texts are therefore split into
chunks at guaranteed token boundaries, and each worker encodes a distinct chunk once and caches the result.
Plain-word chunks are passed directly to the tokenizer's model, which is several times faster again.
"""

from __future__ import annotations

import os
import re
import unicodedata
import uuid
from array import array
from dataclasses import dataclass, field
from functools import cache, lru_cache
from pathlib import Path
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fleetlens.llm.arrays import sizes_to_offsets, from_binary, ranges
from fleetlens.llm.runtime import MEGABYTE
from fleetlens.llm.words import hash_spans

BATCH_BYTES = 4 * MEGABYTE

_BLANK, _STOP = 1, 2
_BREAK_KINDS = bytes(
    _BLANK if code in b" \n" else _STOP if chr(code) in punctuation else 0
    for code in range(256)
)
_PROBE_TEXT = "One, two.  It's 3.14!\n\nDéjà vu?!\nMixedCase: (a b) \n c"
# Latin, Greek and Cyrillic letters that remain letters after normalization and lowercasing.
_LETTERS = [
    char
    for char in map(chr, range(0x530))
    if (char + unicodedata.normalize("NFC", char).lower()).isalpha()
]


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Set TOKENIZER_DIR to the folder of the tokenizer files")
    return str(Path(directory, name))


class Encoder:
    """Caching encoder that produces the same ids as running the tokenizer on each full text.

    The cache holds up to roughly ``memory`` ids and is keyed by 64-bit chunk hashes. Special-token strings in the
    input are encoded as plain text.
    """

    def __init__(self, definition: str, memory: int = 16_000_000) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self.size = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._memory = memory
        self._forget()
        self._spelling = self._learn_spelling()
        self._plain_word = re.compile(
            f" ?[{''.join(map(chr, self._spelling)).strip()}a]+"
        )
        # Disable chunking for tokenizers that mark the start of a text, merge across words or add non-special tokens.
        self._cuts = all(
            token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != expected_ids:
            self._cuts = False
            self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets."""
        data, text_offsets = from_binary(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[text_offsets] = True
        if self._cuts:
            is_boundary[_token_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        offsets, sizes = self._recall(data, boundaries[:-1], boundaries[1:])
        return (
            self._ids[ranges(offsets, sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(boundaries, text_offsets)],
        )

    def _learn_spelling(self) -> dict[int, str]:
        """Map a leading space and each in-word letter to their normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [token for token, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        pre_tokens = {ord(letter): pre_tokenize(f"a{letter}a") for letter in _LETTERS}
        letter_map = {
            code: tokens[0][1:-1]
            for code, tokens in pre_tokens.items()
            if len(tokens) == 1
        }
        return {ord(" "): pre_tokenize(" a")[0][:-1], **letter_map}

    def _forget(self) -> None:
        # The maximum hash is a sentinel that keeps every searchsorted result in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._places = self._sizes = np.zeros(1, np.int32)
        self._ids = np.zeros(0, self.dtype)

    def _recall(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode any uncached chunks, then return each chunk's cache offset and token count."""
        if len(self._ids) + len(self._hashes) > self._memory:
            self._forget()
        codes, hashes = pd.factorize(hash_spans(data, starts, stops), sort=True)
        slots = np.searchsorted(self._hashes, hashes)
        offsets = self._places[slots]
        sizes = self._sizes[slots]
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        if len(misses):
            chunk_idx = np.empty(len(hashes), np.int64)
            chunk_idx[codes] = np.arange(len(codes))
            ids, sizes[misses] = self._tokenize(
                data.tobytes(), starts[chunk_idx[misses]], stops[chunk_idx[misses]]
            )
            offsets[misses] = len(self._ids) + sizes_to_offsets(sizes[misses])[:-1]
            self._ids = np.concatenate([self._ids, ids])
            self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
            self._places = np.insert(self._places, slots[misses], offsets[misses])
            self._sizes = np.insert(self._sizes, slots[misses], sizes[misses])
        return offsets[codes], sizes[codes]

    def _tokenize(
        self, data: bytes, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        chunks = (
            data[start:stop].decode(errors="replace")
            for start, stop in zip(starts.tolist(), stops.tolist())
        )
        tokenize_word = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids, offsets = array("I"), [0]
        for chunk in chunks:
            if self._cuts and self._plain_word.fullmatch(chunk):
                ids.fromlist(
                    [
                        token.id
                        for token in tokenize_word(chunk.translate(self._spelling))
                    ]
                )
            else:
                ids.fromlist(encode(chunk, add_special_tokens=False).ids)
            offsets.append(len(ids))
        return np.array(ids, self.dtype), np.diff(offsets)


@dataclass(frozen=True)
class DocumentEncoder:
    """Serializable :class:`Encoder` wrapper for executors that appends ``end_id`` to every document."""

    definition: Broadcast = field(compare=False)
    size: int
    dtype: np.dtype
    end_id: int
    job: uuid.UUID = field(default_factory=uuid.uuid4)

    @classmethod
    def load(
        cls, spark: SparkSession, tokenizer_file: str, end_id: int
    ) -> DocumentEncoder:
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        encoder = Encoder(definition)
        if not 0 <= end_id < encoder.size:
            raise ValueError(
                f"The end id {end_id} is not in a vocabulary of {encoder.size} ids"
            )
        return cls(
            spark.sparkContext.broadcast(definition),
            encoder.size,
            encoder.dtype,
            end_id,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = _get_worker_encoder(self).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


@lru_cache(maxsize=1)
def _get_worker_encoder(wanted: DocumentEncoder) -> Encoder:
    """Return the worker's encoder, reused across a job's tasks so that they share its cache."""
    return Encoder(wanted.definition.value)


def _token_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of guaranteed token boundaries.

    These fall before a space or newline that follows non-whitespace, before punctuation that follows a letter,
    and after an isolated newline.
    """
    kinds = np.frombuffer(data.tobytes().translate(_BREAK_KINDS), np.uint8)
    breaks = np.flatnonzero(kinds[2:-1] != 0) + 2
    breaks = breaks[
        _breaks_allowed()[data[breaks - 2], data[breaks - 1]] & kinds[breaks] != 0
    ]
    line_starts = breaks[data[breaks] == ord("\n")] + 1
    return np.concatenate(
        [
            breaks,
            line_starts[
                (data[line_starts] >= ord("!")) & (data[line_starts] <= ord("~"))
            ],
        ]
    )


@cache
def _breaks_allowed() -> np.ndarray:
    """Build a lookup table from the two preceding bytes to a bitmask of the break kinds that always end a token."""
    allowed = np.full((256, 256), _BLANK, np.uint8)
    whitespace = filter(str.isspace, map(chr, range(0x10000)))
    for characters, kinds in ((whitespace, 0), (_LETTERS, _BLANK | _STOP)):
        for character in characters:
            allowed[(slice(None), *character.encode())[-2:]] = kinds
    return allowed
