import gc
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tillbook.llm import kneser_ney, ngrams
from tillbook.llm.tasks import map_batches

HASHES = np.random.default_rng(0).integers(0, 2**64, 40_000, np.uint64)


@pytest.mark.parametrize(
    "keys", [HASHES[:0], np.tile(HASHES, 2), np.append(HASHES, HASHES ^ 1), HASHES % 7]
)
def test_dense_ranks_are_exact_for_hashes_differing_in_lowest_bit(keys):
    assert np.array_equal(
        ngrams.dense_ranks(keys), np.unique(keys, return_inverse=True)[1]
    )


@pytest.mark.parametrize("bits", [1, 8, 9, 24, 33, 64])
def test_packing_round_trips_and_uses_smallest_dtype(bits):
    numbers = HASHES >> (64 - bits)
    unpacked = ngrams.unpack(ngrams.pack(numbers))
    assert np.array_equal(unpacked, numbers) and unpacked.dtype == np.min_scalar_type(
        2**bits - 1
    )
    assert np.array_equal(
        ngrams.unpack_sorted(ngrams.pack_sorted(np.sort(numbers))), np.sort(numbers)
    )
    assert np.array_equal(ngrams.unpack_words(ngrams.pack_words(numbers)), numbers)


def test_word_hash_uses_every_byte_and_ignores_context():
    words = [
        "a" * prefix_len + middle + "a" * suffix_len
        for prefix_len in range(40)
        for middle in "bé"
        for suffix_len in range(40)
    ]
    words += ["a" * length for length in range(1, 80)]
    word_hashes = ngrams.hash_words(pa.array([" ".join(words)]))
    reversed_hashes = ngrams.hash_words(pa.array([",".join(reversed(words))]))
    assert len(set(word_hashes.tolist())) == len(words) + 1 and np.array_equal(
        word_hashes[:-1], reversed_hashes[-2::-2]
    )
    assert ngrams.hash_words(pa.array(["", " "])).tolist() == [ngrams.BOUNDARY] * 2


BOUNDARY_HASHES = np.array([0, 2**64 - 1], np.uint64)


@pytest.mark.parametrize(
    "keys",
    [
        BOUNDARY_HASHES[:1],
        BOUNDARY_HASHES,
        HASHES[:255],
        HASHES,
        HASHES % 7,
        np.append(HASHES >> 30, BOUNDARY_HASHES),
    ],
)
def test_key_index_matches_binary_search_across_key_distributions(keys):
    keys = np.unique(keys)
    lookup_keys = np.concatenate([keys, keys + 1, keys - 1, HASHES, BOUNDARY_HASHES])
    assert np.array_equal(
        ngrams.KeyIndex(keys).places(lookup_keys),
        np.minimum(keys.searchsorted(lookup_keys), len(keys) - 1),
    )


def test_incremental_keys_match_full_ngram_hashes():
    word_hashes = ngrams.hash_words(pa.array(["a b c a b", "", "c", "b c"]))
    trigrams = np.hstack(
        [ngrams.build_trigrams(word_hashes), np.full((3, 1), ngrams.BOUNDARY)]
    )
    for n, keys in zip((1, 2, 3), ngrams.keys_by_order(word_hashes)):
        assert np.array_equal(keys, ngrams.hash_ngrams(trigrams[-n:])) and keys[-1] == 0


def test_block_scoring_sorts_once_per_order_with_bounded_memory(monkeypatch):
    word_hashes = np.insert(
        np.tile(HASHES, 10), np.arange(200, 400_001, 200), ngrams.BOUNDARY
    )
    ngram_stats = {
        n: np.ones((1 if n == 3 else 5, len(word_hashes)), np.uint8) for n in (1, 2, 3)
    }
    counts_of_counts = dict.fromkeys(ngram_stats, np.array([9000, 9000, 0, 0, 0, 0]))
    sort_calls, original_grouped = [], ngrams.grouped
    monkeypatch.setattr(
        ngrams,
        "grouped",
        lambda keys: sort_calls.append(len(keys)) or original_grouped(keys),
    )
    tracemalloc.start()
    try:
        token_counts, *_, held_out = kneser_ney._scores(
            word_hashes, ngram_stats, counts_of_counts
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert token_counts.tolist() == [201] * 2000 and held_out.null_count == 0
    assert len(sort_calls) == 3 and peak_bytes < 12 * word_hashes.nbytes


def test_worker_excludes_imported_modules_from_garbage_collection(spark):
    def check_gc_tracking(batches):
        for _ in batches:
            yield [[any(obj is vars(pa) for obj in gc.get_objects())]]

    assert {
        row.searched
        for row in map_batches(
            spark.range(4), check_gc_tracking, "searched boolean"
        ).collect()
    } == {False}
