"""Utilities for hashing text into n-grams and compressing n-grams and their counts for the shuffle.

Each word is represented by a 64-bit hash of its bytes, and each n-gram is keyed by a 64-bit hash of its words. The
vocabulary is therefore unbounded and needs no id mapping. With a billion n-grams, the chance that a given key collides
is one in 18 billion. N-gram arrays have one row per word position and one column per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard

from tillbook.llm.tasks import split_at_offsets, flatten

TEXT_BYTES_PER_BLOCK = 8 << 20

# Sentinel word hash that marks a text boundary.
BOUNDARY = np.uint64(0)

_NGRAMS_HELD = 1 << 19

# Number of hashes processed per chunk, sized to fit in the CPU cache.
HASHES_AT_ONCE = 1 << 14

# Maximum number of linear probes from the start of a slot before falling back to binary search.
_STEPS_IN_SLOT = 3

# Tokens up to this length use vectorised hashing, eight bytes at a time. Longer ones are hashed individually.
_SHORT_TOKEN_BYTES = 32
_LOW_BYTES = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)

# Byte classes for tokenisation. Non-ASCII bytes count as letters.
_BLANK, _WORD, _MARK, _LINE_BREAK = range(4)
_BYTE_KIND = np.array(
    [
        _WORD if byte > 127 or chr(byte).isalnum() else _BLANK if byte <= 32 else _MARK
        for byte in range(256)
    ],
    np.uint8,
)
_BYTE_KIND[ord("\n")] = _LINE_BREAK


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into runs of alphanumerics, punctuation or line breaks. Return the tokens and per-text offsets."""
    data, text_offsets = flatten(texts)
    byte_kinds = np.frombuffer(data.tobytes().translate(_BYTE_KIND.tobytes()), np.uint8)
    is_run_start = np.ones(len(data) + 1, bool)
    is_run_start[1:-1] = byte_kinds[1:] != byte_kinds[:-1]
    is_run_start[text_offsets] = True
    offsets = np.flatnonzero(is_run_start)
    is_token = byte_kinds[offsets[:-1]] != _BLANK
    return split_at_offsets(data, offsets).filter(is_token), np.searchsorted(
        offsets[:-1][is_token], text_offsets
    )


def hash_words(texts: pa.Array) -> np.ndarray:
    """Return the concatenated word hashes of all texts, with ``BOUNDARY`` after each text."""
    tokens, offsets = split_tokens(texts)
    return np.insert(_hash_tokens(tokens), offsets[1:], BOUNDARY)


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Hash all bytes of each token. Tokens never contain a zero byte, so zero padding cannot cause collisions."""
    data, offsets = flatten(tokens)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    padded = data.tobytes() + bytes(8)
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = hash_ngrams([blocks[starts] & _LOW_BYTES.take(lengths, mode="clip")])
    idx = np.flatnonzero(lengths > 8)
    for pos in range(8, _SHORT_TOKEN_BYTES, 8):
        remaining = lengths[idx] - pos
        hashes[idx] = hash_ngrams(
            [
                hashes[idx]
                + (blocks[starts[idx] + pos] & _LOW_BYTES.take(remaining, mode="clip"))
            ]
        )
        idx = idx[remaining > 8]
    spans = zip(starts[idx].tolist(), offsets[idx + 1].tolist())
    hashes[idx] = np.fromiter(
        (xxhash.xxh3_64_intdigest(padded[start:stop]) for start, stop in spans),
        np.uint64,
    )
    return hashes


def build_trigrams(words: np.ndarray) -> np.ndarray:
    """Return the trigram ending at each word, left-padding each text with ``BOUNDARY``."""
    trigrams = np.zeros((3, len(words)), np.uint64)
    trigrams[2], trigrams[1, 1:] = words, words[:-1]
    np.multiply(words[:-2], words[1:-1] != BOUNDARY, out=trigrams[0, 2:])
    return trigrams


def hash_ngrams(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    """Compute each n-gram's key by mixing in one word at a time with the SplitMix64 finaliser."""
    keys = np.zeros(len(ngrams[0]), np.uint64)
    for start in range(0, len(keys), HASHES_AT_ONCE):
        chunk = keys[start : start + HASHES_AT_ONCE]
        for words in ngrams:
            chunk += words[start : start + HASHES_AT_ONCE]
            for shift, multiplier in (
                (30, 0xBF58476D1CE4E5B9),
                (27, 0x94D049BB133111EB),
            ):
                chunk ^= chunk >> shift
                chunk *= multiplier
            chunk ^= chunk >> 31
    return keys


def keys_by_order(words: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams ending at each word for n = 1, 2, ..., deriving each order from the previous one.

    Each array ends with one extra key for the n-gram preceding a text, which is all boundaries and hashes to zero.
    """
    words = np.append(words, BOUNDARY)
    is_word = words[:-1] != BOUNDARY
    contexts = np.zeros(len(words), np.uint64)
    while True:
        contexts += words
        keys = hash_ngrams([contexts])
        yield keys
        contexts[0] = 0
        np.multiply(keys[:-1], is_word, out=contexts[1:])


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes, and the start offset of each group of equal hashes in that order.

    Packing each index into the low bits of its hash allows a plain sort, which is several times faster than
    ``argsort``. A second sort corrects the rare hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        correction = np.argsort(keys, kind="stable")
        order = order.take(correction)
        keys = keys.take(correction)
    is_group_start = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:])
    return order, np.flatnonzero(is_group_start)


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each hash, in ascending order."""
    order, starts = grouped(keys)
    increments = np.zeros(len(keys), np.int64)
    ranks = np.empty(len(keys), np.int64)
    increments[starts[1:]] = 1
    ranks[order] = np.cumsum(increments, out=increments)
    return ranks


def last_occurrence_indices(ranks: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return the index of each dense rank's last occurrence in the same text. ``text_ids`` must be ascending."""
    index_bits = len(ranks).bit_length()
    packed = ranks << index_bits
    packed |= np.arange(len(ranks))
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    packed >>= index_bits
    text_ids = text_ids.take(order)
    is_group_end = np.ones(len(order), bool)
    is_group_end[:-1] = (packed[1:] != packed[:-1]) | (text_ids[1:] != text_ids[:-1])
    last_indices = np.empty_like(order)
    last_indices[order] = order.take(np.flatnonzero(is_group_end)).take(
        np.cumsum(is_group_end) - is_group_end
    )
    return last_indices


class KeyIndex:
    """Lookup index over sorted hashes. They are uniformly distributed, so leading bits give an approximate position."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._shift = (int(keys[-1] - keys[0]) // (2 * len(keys))).bit_length()
        self._firsts = np.zeros(
            self._slots(keys[-1:])[0] + 2, np.min_scalar_type(len(keys))
        )
        for start in range(0, len(keys), HASHES_AT_ONCE):
            slots = self._slots(keys[start : start + HASHES_AT_ONCE])
            self._firsts[slots[0] + 1 : slots[-1] + 2] += np.bincount(
                slots - slots[0]
            ).astype(self._firsts.dtype)
        np.cumsum(self._firsts, dtype=self._firsts.dtype, out=self._firsts)

    def places(self, wanted: np.ndarray) -> np.ndarray:
        """Return the index of the first key >= each ``wanted`` value, or the last index if there is none."""
        wanted = wanted.clip(self._keys[0], self._keys[-1])
        indices = self._firsts.take(self._slots(wanted)).astype(np.int64)
        pending = np.flatnonzero(self._keys.take(indices) < wanted)
        for _ in range(_STEPS_IN_SLOT):
            indices[pending] = next_indices = indices.take(pending) + 1
            pending = pending.compress(
                self._keys.take(next_indices) < wanted.take(pending)
            )
        indices[pending] = self._keys.searchsorted(wanted.take(pending))
        return indices

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys - self._keys[0]) >> self._shift).view(np.int64)


def pack(values: np.ndarray) -> bytes:
    """Compress mostly small integers, splitting them into byte planes for a better compression ratio."""
    maximum = int(values.max(initial=1))
    width = (maximum.bit_length() + 7) // 8
    downcast = values.astype(np.min_scalar_type(maximum), copy=False).ravel()
    planes = (
        (downcast >> 8 * byte_index).astype(np.uint8) for byte_index in range(width)
    )
    stream = zstandard.ZstdCompressor(1).compressobj(width * len(downcast))
    blocks = [
        stream.compress(plane.data) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *blocks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into the smallest unsigned dtype that fits the values."""
    planes = np.frombuffer(
        zstandard.decompress(memoryview(packed)[1:]), np.uint8
    ).reshape(packed[0], -1)
    values = planes[-1].astype(np.min_scalar_type(256 ** packed[0] - 1))
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values


def pack_sorted(keys: np.ndarray) -> bytes:
    """Compress ascending keys as a count, the raw low 32 bits and the delta-encoded high 32 bits."""
    deltas = np.diff((keys >> 32).astype(np.uint32), prepend=np.uint32(0))
    return b"".join(
        [len(keys).to_bytes(8, "little"), keys.astype("<u4").data, pack(deltas)]
    )


def unpack_sorted(packed: bytes) -> np.ndarray:
    low_bits = np.frombuffer(packed, "<u4", int.from_bytes(packed[:8], "little"), 8)
    keys = unpack(memoryview(packed)[8 + low_bits.nbytes :]).astype(np.uint64)
    np.cumsum(keys, out=keys)
    keys <<= 32
    keys |= low_bits
    return keys


def pack_words(words: np.ndarray) -> bytes:
    """Dictionary-encode hashes with many duplicates as the dictionary size, the dictionary and the packed codes."""
    codes, dictionary = pd.factorize(words.ravel(), size_hint=words.size // 8 + 1)
    return b"".join(
        [
            len(dictionary).to_bytes(8, "little"),
            dictionary.astype("<u8").data,
            pack(codes),
        ]
    )


def unpack_words(packed: bytes) -> np.ndarray:
    dictionary = np.frombuffer(packed, "<u8", int.from_bytes(packed[:8], "little"), 8)
    return dictionary.take(unpack(memoryview(packed)[8 + dictionary.nbytes :]))


def split_by_range(keys: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Range-partition ascending keys, yielding the id and key slice of each non-empty range."""
    offsets = np.append(np.searchsorted(keys, bounds), len(keys))
    for range_id in np.flatnonzero(np.diff(offsets)).tolist():
        yield range_id, slice(offsets[range_id], offsets[range_id + 1])


def sum_by_ngram(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams sorted by key, and their totals for each row of ``counts``."""
    order, starts = grouped(hash_ngrams(ngrams))
    return ngrams.take(order.take(starts), axis=1), group_sums(counts, order, starts)


def group_sums(
    counts: Sequence[np.ndarray | int], order: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Sum each row over the groups defined by ``order`` and ``starts``. A scalar is treated as a constant row."""
    offsets = np.append(starts, len(order))
    sums = np.zeros((len(counts), len(starts)), np.int64)
    prefix_sums = np.zeros(len(order) + 1, np.int64)
    for row, row_sums in zip(counts, sums):
        if not np.isscalar(row):
            prefix_sums[1:] = row.take(order)
            boundary_sums = np.cumsum(prefix_sums, out=prefix_sums).take(offsets)
            np.subtract(boundary_sums[1:], boundary_sums[:-1], out=row_sums)
        elif row:
            np.multiply(np.diff(offsets), row, out=row_sums)
    return sums


def merge_runs(
    runs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by n-gram across runs, merging incrementally to limit memory use."""
    buffer, num_pending = [], 0

    def merge_buffer() -> None:
        ngrams, counts = map(np.hstack, zip(*buffer))
        buffer.clear()
        buffer.append(sum_by_ngram(ngrams, counts))

    for run in runs:
        buffer.append(run)
        num_pending += run[0].shape[1]
        if num_pending > max(_NGRAMS_HELD, buffer[0][0].shape[1]):
            merge_buffer()
            num_pending = 0
    if num_pending:
        merge_buffer()
    return buffer[0]
