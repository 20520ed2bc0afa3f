"""Encode text with a ``tokenizers`` file, storing token ids as little-endian integers of the smallest width that fits.

Most words in a corpus are repeats. If a tokenizer is known never to merge across word boundaries, texts are split
at those boundaries and only the pieces missing from the worker's cache are tokenized. The resulting ids are
identical to encoding each text whole, which is the fallback for all other tokenizers.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from tillbook.llm.tasks import split_at_offsets, flatten, split_by_size

TEXT_BYTES_PER_BATCH = 5 << 20
MEMORY_BYTES = 24 << 20

# The tokenizer is significantly faster when its output fits in the CPU cache.
_BYTES_PER_CALL = 1 << 10

# Tokenizer steps that process each side of a word boundary independently, matched on the relevant settings only.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer definition, its end-of-document token id, and the width of an id in bytes."""

    definition: Broadcast
    end_id: int
    id_bytes: int

    @classmethod
    def load(
        cls, spark: SparkSession, file: str, end_id: int, folder: str | None = None
    ) -> Encoding:
        """Load a tokenizer file, by default from ``TOKENIZER_DIR``, and broadcast it so executors need no copy."""
        definition = Path(
            folder or os.environ.get("TOKENIZER_DIR", ""), file
        ).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(definition),
            end_id,
            2 if max_id < 1 << 16 else 4,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the text boundaries.

        Special tokens inside a text are encoded as plain text, so a document cannot inject a boundary.
        """
        ids, offsets = _get_encoder(self.definition.value, self.id_bytes).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def ids_crc32(ids: Column, id_bytes: int) -> Column:
    """Compute the CRC-32 of token ids cast to 32-bit integers, so the result is independent of the storage width."""

    @arrow_udf("long")
    def checksum(packed_ids: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(value.as_buffer(), f"<u{id_bytes}").astype("<u4")
            for value in packed_ids
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    return checksum(ids)


class _CachingEncoder:
    """A tokenizer with a size-bounded cache of encoded text pieces."""

    def __init__(self, definition: str, id_bytes: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.cuts_words = _respects_word_boundaries(json.loads(definition))
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype(f"<u{id_bytes}")
        self.known_text = self.known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self.cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = split_at_offsets(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten(self._ids_of(pieces.dictionary).take(pieces.indices))
        return (
            ids.view(self.dtype),
            id_offsets[np.searchsorted(boundaries, text_offsets)]
            // self.dtype.itemsize,
        )

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self.known_text, value_set=unique_pieces)
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self.known_text) + np.arange(
            len(cache_misses)
        )
        new_pieces = unique_pieces.take(cache_misses)
        cached_ids = pa.concat_arrays([self.known_ids, self._tokenize(new_pieces)])
        cached_text = pa.concat_arrays([self.known_text, new_pieces])
        piece_ids = cached_ids.take(cache_indices)
        # Evict the newest entries first, since frequent pieces tend to be cached early.
        while cached_text.nbytes + cached_ids.nbytes > MEMORY_BYTES:
            num_retained = len(cached_text) * 3 // 4
            cached_text = cached_text[:num_retained]
            cached_ids = cached_ids[:num_retained]
        self.known_text, self.known_ids = cached_text, cached_ids
        return piece_ids

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        ids, offsets = array("I"), [0]
        for start, stop in split_by_size(
            pc.binary_length(pieces).to_numpy(), _BYTES_PER_CALL
        ):
            for encoded in self.tokenizer.encode_batch_fast(
                texts[start:stop], add_special_tokens=False
            ):
                ids.fromlist(encoded.ids)
                offsets.append(len(ids))
        return split_at_offsets(np.array(ids, self.dtype), np.array(offsets))


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 byte offsets that no token can span."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_byte = data[:-2]
    curr_byte = data[1:-1]
    next_byte = data[2:]
    # Every non-ASCII whitespace character starts with one of these bytes.
    maybe_whitespace = (
        (next_byte <= 0x20)
        | (next_byte == 0xC2)
        | ((next_byte >= 0xE1) & (next_byte <= 0xE3))
    )
    follows_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_boundary[1:-2] = (
        ((curr_byte == ord(" ")) & ~maybe_whitespace)
        | ((curr_byte == ord("\n")) & (prev_byte > 0x20) & (prev_byte < 0x7F))
        | (((curr_byte == ord(",")) | (curr_byte == ord("."))) & follows_letter)
    )
    return is_boundary


def _respects_word_boundaries(definition: dict) -> bool:
    """Return whether every tokenizer step respects the boundaries found by ``_find_word_boundaries``."""

    def get_steps(component: dict | None, steps_key: str) -> list[dict]:
        return component.get(steps_key, [component]) if component else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    splitter, *rest = get_steps(definition["pre_tokenizer"], "pretokenizers") or [{}]
    return (
        matches_any(splitter, _WORD_SPLITTERS)
        and all(
            matches_any(step, _LOCAL_STEPS)
            for step in get_steps(definition["normalizer"], "normalizers") + rest
        )
        and all(token["special"] for token in definition["added_tokens"])
        and not definition["model"].get("dropout")
    )
