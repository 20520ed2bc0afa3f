"""An interpolated modified Kneser-Ney trigram model that is trained and applied using sharded joins.

Every unigram, bigram and trigram in the reference corpus is counted by its actual words, and the counts are never
collected on one node. They are range-partitioned by key; only the discounts and a few totals are sent to every task.
Each n-gram's entry also aggregates its successors, so the successors of a frequent context need not share a shard. To
score a corpus, each block of documents looks up its distinct n-grams in the shards and interpolates the returned
counts. (Chen and Goodman, "An empirical study of smoothing techniques for language modeling"; Brants et al., "Large
language models in machine translation".)

The shuffle volume is several times the size of the text, so a large input is processed in a bounded number of passes,
and each pass cleans up its shuffle files before the next begins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from tillbook.llm.corpus import text_or_empty
from tillbook.llm.ngrams import (
    BOUNDARY,
    HASHES_AT_ONCE,
    TEXT_BYTES_PER_BLOCK,
    KeyIndex,
    group_sums,
    grouped,
    hash_words,
    keys_by_order,
    hash_ngrams,
    last_occurrence_indices,
    pack,
    pack_sorted,
    pack_words,
    split_by_range,
    dense_ranks,
    merge_runs,
    build_trigrams,
    unpack,
    unpack_sorted,
    unpack_words,
)
from tillbook.llm.tasks import (
    Batches,
    limit_batch_bytes,
    resolve_filesystem,
    map_batches,
    iter_rows,
    split_by_size,
)
from tillbook.session import setting, get_shuffle_partitions
from tillbook.workspace import Stage, new_app_scoped_folder, staging, store

TOKENS_PER_SHARD = 2_000_000
MAX_SHARDS = 1 << 18
LOOKUPS_PER_TASK = 10_000_000
TOKENS_PER_PASS = 12_000_000
_MAX_COUNTING_PASSES = 3
_MAX_SCORING_PASSES = 10
_TASKS_PER_PARTITION = 4
_BYTES_PER_TOKEN = 4

# Unigrams are interpolated with a uniform distribution over the vocabulary plus this many out-of-vocabulary words.
UNSEEN_WORDS = 1_000_000

_ORDERS = (1, 2, 3)

# Sentinel n-gram order that marks the row holding a block's documents in lookup requests and responses.
_DOCUMENT_ROW_TAG = 0

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_RUN_SCHEMA = "shard int, ngrams binary, counts binary"
_COUNTS_SCHEMA = f"{_RUN_SCHEMA}, spectrum array<long>"
_LOOKUP_SCHEMA = "shard int, n int, block long, keys binary, counts binary"


@dataclass(frozen=True)
class _NgramTable:
    """The keys and counts of order ``n``, stored as one Parquet partition for each of the non-empty ``shards``.

    Trigrams store raw counts; lower orders store continuation counts (the number of distinct preceding words). Lower
    orders also store four context statistics: the sum of their successors' counts, and how many of those counts are
    1, 2 and 3+. ``spectrum`` holds the sum of all counts, followed by the counts of counts for 1, 2, 3, 4 and 5+.
    """

    n: int
    path: str
    shards: frozenset[int]
    spectrum: np.ndarray

    @classmethod
    def of(cls, counts_df: DataFrame, n: int) -> _NgramTable:
        def to_keyed_rows(batches: Batches) -> Iterator[Sequence]:
            for row in iter_rows(batches, at_once=1):
                yield [row["shard"]], [
                    pack_sorted(hash_ngrams(_unpack_ngrams(row, n)))
                ], [row["counts"]]

        path = new_app_scoped_folder(counts_df.sparkSession, "ngrams").path
        keyed_df = map_batches(
            counts_df.drop("spectrum"),
            to_keyed_rows,
            "shard int, keys binary, counts binary",
        )
        keyed_df.write.parquet(path, partitionBy="shard")
        spectra = dict(counts_df.select("shard", "spectrum").collect())
        return cls(
            n, path, frozenset(spectra), sum(spectra.values(), np.zeros(6, np.int64))
        )

    def read(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Read a shard's sorted keys and their counts. An empty shard returns one placeholder key with zero counts."""
        if shard not in self.shards:
            return np.zeros(1, np.uint64), np.zeros(
                (_counts_per_ngram(self.n), 1), np.int64
            )
        fs, folder = resolve_filesystem(self.path)
        (row,) = pq.read_table(
            f"{folder}/shard={shard}", filesystem=fs, use_threads=False
        ).to_pylist()
        return unpack_sorted(row["keys"]), _unpack_counts(row, self.n)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: each shard's lower key bound, a count table per order, and the number of training texts."""

    bounds: np.ndarray
    tables: dict[int, _NgramTable]
    texts: int

    @property
    def tokens(self) -> int:
        return int(self.tables[3].spectrum[0])

    def distinct(self, n: int) -> int:
        """Return the number of distinct n-grams of order ``n``."""
        return int(self.tables[n].spectrum[1:].sum())


def train_language_model(
    reference_df: DataFrame,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    tokens_per_pass: int = TOKENS_PER_PASS,
) -> LanguageModel:
    """Train a model by counting every n-gram in ``text``. Null is treated as empty; no rows give a uniform model."""
    spark = reference_df.sparkSession
    texts = reference_df.select(text_or_empty().alias("text"))
    num_texts, num_tokens = _estimate_corpus_size(texts)
    num_shards = min(
        max(
            math.ceil(num_tokens / tokens_per_shard),
            spark.sparkContext.defaultParallelism,
        ),
        MAX_SHARDS,
    )
    bounds = np.arange(num_shards, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // num_shards
    )
    num_passes = min(math.ceil(num_tokens / tokens_per_pass), _MAX_COUNTING_PASSES)
    tables = {}

    def count_ngrams(
        n: int, build_runs: Callable[[_CountingPass], DataFrame], stage: Stage
    ) -> DataFrame:
        parts = (
            _CountingPass(bounds, pass_index, num_passes)
            for pass_index in range(num_passes)
        )
        return _materialize_sequentially(
            [_merge_runs_by_shard(build_runs(part), n, part) for part in parts], stage
        )

    # An order's words are needed only to count the next lower order. After that, only its keys are kept.
    with staging(spark) as stage:
        with staging(spark) as trigram_stage:
            trigrams_df = count_ngrams(3, partial(_trigram_runs, texts), trigram_stage)
            bigrams_df = count_ngrams(
                2, partial(_lower_order_runs, trigrams_df, 2), stage
            )
            tables[3] = _NgramTable.of(trigrams_df, 3)
        tables[2] = _NgramTable.of(bigrams_df, 2)
        tables[1] = _NgramTable.of(
            count_ngrams(1, partial(_lower_order_runs, bigrams_df, 1), stage), 1
        )
    return LanguageModel(bounds, tables, num_texts)


def perplexities(
    model: LanguageModel,
    docs: DataFrame,
    lookups_per_task: int = LOOKUPS_PER_TASK,
    tokens_per_pass: int = TOKENS_PER_PASS,
) -> DataFrame:
    """Score each row, replacing ``text`` with ``n_tokens``, ``perplexity`` and ``n_stutters``. Keep input rows narrow.

    The end of a text is predicted like a token, so a null or empty text has one token and a finite perplexity.
    A stutter is a token that repeats the previous one and has a probability below 0.5. It is scored like any token.

    The last column, ``held_out``, is the leave-one-out perplexity: all copies of the text are subtracted from the
    counts, with the discounts and vocabulary size unchanged. It is null for a text that the counts do not contain.
    """
    bounds = model.bounds
    spectra = {n: table.spectrum for n, table in model.tables.items()}
    score_schema = StructType.fromDDL(
        "n_tokens long, perplexity double, n_stutters long, held_out double"
    )
    docs = docs.drop(*score_schema.names).withColumn("text", text_or_empty())
    num_tokens = _estimate_corpus_size(docs)[1]
    num_passes = min(math.ceil(num_tokens / tokens_per_pass), _MAX_SCORING_PASSES)
    # Salt the shard key so that a large corpus still gets many tasks when the model has few shards.
    num_salts = math.ceil(
        min(num_tokens / num_passes / lookups_per_task, _max_tasks(docs)) / len(bounds)
    )

    def build_requests(batches: Batches) -> Iterator[Sequence]:
        for batch_index, batch in enumerate(
            limit_batch_bytes(batches, "text", TEXT_BYTES_PER_BLOCK)
        ):
            partition = TaskContext.get().partitionId()
            block_id = partition << 32 | batch_index
            words = hash_words(batch["text"])
            payload = _serialise_batch(batch.drop_columns("text"))
            rows = [
                (
                    (partition + batch_index) % len(bounds),
                    _DOCUMENT_ROW_TAG,
                    block_id,
                    payload,
                    pack_words(words),
                )
            ]
            for n, ngram_keys in zip(_ORDERS, keys_by_order(words)):
                keys = np.sort(ngram_keys)
                keys = keys.compress(np.append(True, keys[1:] != keys[:-1]))
                rows += [
                    (shard, n, block_id, pack_sorted(keys[s]), None)
                    for shard, s in split_by_range(keys, bounds)
                ]
            yield list(zip(*rows))

    def score_blocks(batches: Batches) -> Iterator[Sequence]:
        for _, rows in groupby(iter_rows(batches), itemgetter("block")):
            document_row = next(rows)
            documents = pa.ipc.open_stream(document_row["keys"]).read_next_batch()
            counts = {
                n: np.hstack([_unpack_counts(row, n) for row in run])
                for n, run in groupby(rows, itemgetter("n"))
            }
            yield [
                *documents.columns,
                *_scores(unpack_words(document_row["counts"]), counts, spectra),
            ]

    def score_pass(pass_index: int) -> DataFrame:
        pass_df = docs.filter(
            pmod(xxhash64(*docs.columns), lit(num_passes)) == pass_index
        )
        requests_df = map_batches(
            _sort_deterministically(pass_df), build_requests, _LOOKUP_SCHEMA
        )
        salted_shard = col("shard") * num_salts + pmod(F.hash("block"), lit(num_salts))
        by_shard_df = _partition_and_sort(
            requests_df, salted_shard, len(bounds) * num_salts, "n"
        )
        responses_df = map_batches(
            by_shard_df, partial(_lookup_counts, model.tables), _LOOKUP_SCHEMA
        )
        by_block_df = responses_df.repartition("block").sortWithinPartitions(
            "block", "n", "shard"
        )
        return map_batches(
            by_block_df,
            score_blocks,
            StructType([*docs.drop("text").schema, *score_schema]),
        )

    return _materialize_sequentially(
        [score_pass(i) for i in range(num_passes)], partial(store, label="perplexities")
    )


def estimate_discounts(counts_of_counts: Sequence[float]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with counts of 1 to 4.

    Falls back to the standard fixed discounts when too little data leaves the estimates undefined or out of range.
    """
    n = np.asarray(counts_of_counts, np.float64)
    k = np.arange(1, 4)
    if n.all():
        estimates = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:3]
        if (estimates > 0).all():
            return np.concatenate([[0], estimates])
    return np.array([0, 0.5, 1, 1.5])


@dataclass(frozen=True)
class _OrderStats:
    """Per-token statistics for one order: the n-gram count, the context total, and the mass freed by discounting."""

    discounts: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    freed: np.ndarray

    def taken(self, counts: np.ndarray) -> np.ndarray:
        return self.discounts.take(counts, mode="clip")

    def probabilities(self, lower_order: np.ndarray | float) -> np.ndarray:
        mass = self.counts - self.taken(self.counts) + self.freed * lower_order
        return np.where(self.totals > 0, mass / np.maximum(self.totals, 1), lower_order)


def _lookup_counts(
    tables: dict[int, _NgramTable], batches: Batches
) -> Iterator[Sequence]:
    """Yield the counts of the requested keys in order, with zeros for unknown keys. Document rows pass through."""
    for (shard, n), rows in groupby(
        iter_rows(batches, at_once=8), itemgetter("shard", "n")
    ):
        if n == _DOCUMENT_ROW_TAG:
            yield from ([[field] for field in row.values()] for row in rows)
            continue
        keys, counts = tables[n].read(shard)
        index = KeyIndex(keys)
        for row in rows:
            requested_keys = unpack_sorted(row["keys"])
            positions = index.places(requested_keys)
            response = pack(
                counts.take(positions, axis=1)
                * (keys.take(positions) == requested_keys)
            )
            yield [[field] for field in (shard, n, row["block"], None, response)]


def _scores(
    words: np.ndarray, counts: dict[int, np.ndarray], spectra: dict[int, np.ndarray]
) -> list:
    """Compute the columns that ``perplexities`` adds for one block, processing texts in cache-sized chunks."""
    offsets = np.append(0, np.flatnonzero(words == BOUNDARY) + 1)
    lengths = np.diff(offsets)
    ranks = {n: dense_ranks(keys) for n, keys in zip(_ORDERS, keys_by_order(words))}
    discounts = {n: estimate_discounts(spectra[n][1:5]) for n in _ORDERS}
    uniform = 1 / (spectra[1][1:].sum() + UNSEEN_WORDS)
    results = []
    for start, stop in split_by_size(lengths, HASHES_AT_ONCE):
        span = slice(offsets[start], offsets[stop])
        chunk_ranks = {n: ranks[n][span] for n in _ORDERS}
        stats = _build_order_stats(
            words[span], chunk_ranks, counts, discounts, spectra[1]
        )
        results.append(
            _score_texts(words[span], lengths[start:stop], chunk_ranks, stats, uniform)
        )
    perplexity, stutters, held_out, copies = map(np.concatenate, zip(*results))
    return [lengths, perplexity, stutters, pa.array(held_out, mask=copies == 0)]


def _build_order_stats(
    words: np.ndarray,
    ranks: dict[int, np.ndarray],
    counts: dict[int, np.ndarray],
    discounts: dict[int, np.ndarray],
    unigram_spectrum: np.ndarray,
) -> dict[int, _OrderStats]:
    """Gather per-token statistics for each order, indexing ``counts`` by the dense ``ranks`` of the n-gram keys.

    A token's context is the (n-1)-gram ending just before it. The start-of-text n-gram has the lowest key, so rank 0.
    """
    totals = np.broadcast_to(unigram_spectrum[0], len(words))
    freed_mass = np.broadcast_to(
        discounts[1][[1, 2, 3, 3, 3]] @ unigram_spectrum[1:], len(words)
    )
    continues_text, stats = words[:-1] != BOUNDARY, {}
    for n in _ORDERS:
        stats[n] = _OrderStats(
            discounts[n],
            counts[n][0].take(ranks[n]).astype(np.int64),
            totals,
            freed_mass,
        )
        if n + 1 in _ORDERS:
            context = counts[n][1:].take(
                np.append(0, ranks[n][:-1] * continues_text), axis=1
            )
            totals = context[0].astype(np.int64)
            freed_mass = sum(
                discount * successors
                for discount, successors in zip(discounts[n + 1][1:], context[1:])
            )
    return stats


def _score_texts(
    words: np.ndarray,
    lengths: np.ndarray,
    ranks: dict[int, np.ndarray],
    stats: dict[int, _OrderStats],
    uniform: float,
) -> tuple[np.ndarray, ...]:
    """Return each text's perplexity, stutter count, held-out perplexity and number of copies in the training counts."""
    text_ids = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.cumsum(lengths) - lengths

    def interpolate(stats: dict[int, _OrderStats]) -> np.ndarray:
        return reduce(
            lambda lower_order, n: stats[n].probabilities(lower_order), _ORDERS, uniform
        )

    def perplexity(token_text_ids: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
        return np.exp(
            np.bincount(token_text_ids, -np.log(probabilities), len(lengths)) / lengths
        )

    probs = interpolate(stats)
    is_stutter = (words == np.roll(words, 1)) & (words != BOUNDARY) & (probs < 0.5)
    positions = np.flatnonzero(
        np.repeat(np.minimum.reduceat(stats[3].counts, starts) > 0, lengths)
    )
    seen_ids = text_ids.take(positions)
    ids = {
        n: last_occurrence_indices(ranks[n].take(positions), seen_ids) for n in _ORDERS
    }
    copies = _count_training_copies(stats[3].counts, starts, positions, ids[3])
    held_out = perplexity(
        seen_ids,
        interpolate(
            _leave_one_out_stats(stats, positions, ids, seen_ids, copies.take(seen_ids))
        ),
    )
    return (
        perplexity(text_ids, probs),
        np.bincount(text_ids[is_stutter], minlength=len(lengths)),
        held_out,
        copies,
    )


def _count_training_copies(
    counts: np.ndarray, starts: np.ndarray, positions: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return how many complete copies of each text the trigram counts contain.

    ``positions`` indexes the tokens of texts with no unseen trigram; ``ids`` groups equal trigrams within a text.
    """
    occurrences = np.bincount(ids)
    copies = counts.copy()
    repeated = np.flatnonzero(occurrences > 1)
    copies[positions.take(repeated)] //= occurrences.take(repeated)
    return np.minimum.reduceat(copies, starts)


def _leave_one_out_stats(
    stats: dict[int, _OrderStats],
    positions: np.ndarray,
    ids: dict[int, np.ndarray],
    texts: np.ndarray,
    removed: np.ndarray,
) -> dict[int, _OrderStats]:
    """Return statistics for the tokens at ``positions``, each with ``removed`` copies of its own text subtracted."""
    held_out_stats = {}
    indices = np.arange(len(positions))
    for n in reversed(_ORDERS):
        base, ngram_ids = stats[n], ids[n]
        # A text's final n-gram is never a context, so its id can be reused for the next text's start-of-text context.
        context = np.roll(ids[n - 1], 1) if n - 1 in _ORDERS else texts
        is_last = ngram_ids == indices
        full_counts = base.counts.take(positions)
        counts = full_counts - np.bincount(ngram_ids, removed).astype(np.int64).take(
            ngram_ids
        )
        totals = base.totals[positions] - np.bincount(context, removed).take(context)
        mass_delta = np.bincount(
            context, is_last * (base.taken(full_counts) - base.taken(counts))
        )
        held_out_stats[n] = _OrderStats(
            base.discounts,
            counts,
            totals,
            base.freed[positions] - mass_delta.take(context),
        )
        # An n-gram whose count drops to zero no longer contributes to the continuation count of its suffix.
        removed = is_last & (counts == 0)
    return held_out_stats


def _sort_deterministically(docs: DataFrame) -> DataFrame:
    """Sort partitions so retried tasks build the same blocks, as documents are identified by position in a block."""
    return docs.sortWithinPartitions(xxhash64(*docs.columns))


def _serialise_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _max_tasks(df: DataFrame) -> int:
    return _TASKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _partition_and_sort(
    df: DataFrame, group_id: Column, num_groups: int, *sort_cols: str
) -> DataFrame:
    """Partition and sort by group. Groups are assigned to partitions round-robin, which is less skewed than hashing."""
    return df.repartitionById(
        min(num_groups, _max_tasks(df)), group_id
    ).sortWithinPartitions(group_id, *sort_cols)


def _counts_per_ngram(n: int) -> int:
    return 1 if n == _ORDERS[-1] else 5


def _unpack_ngrams(row: dict, n: int) -> np.ndarray:
    return unpack_words(row["ngrams"]).reshape(n, -1)


def _unpack_counts(row: dict, n: int) -> np.ndarray:
    return unpack(row["counts"]).reshape(_counts_per_ngram(n), -1)


def _estimate_corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the number of texts and an estimated token count, which is at least one."""
    num_rows, num_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    return num_rows, num_rows + (num_bytes or 0) // _BYTES_PER_TOKEN + 1


def _materialize_sequentially(dfs: list[DataFrame], stage: Stage) -> DataFrame:
    """Materialize and union the DataFrames, cleaning up the shuffle files of each before computing the next."""
    with setting(dfs[0].sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        return reduce(DataFrame.unionByName, map(stage, dfs))


@dataclass(frozen=True)
class _CountingPass:
    """A single counting pass. Shards are assigned to the ``passes`` round-robin."""

    bounds: np.ndarray
    number: int
    passes: int

    def runs(
        self, ngrams: np.ndarray, counts: Sequence[np.ndarray | int]
    ) -> list[Sequence]:
        """Sum the counts by distinct n-gram, returning one row per shard of this pass in columnar form."""
        keys = hash_ngrams(ngrams)
        last_shard = len(self.bounds) - 1
        # Shards cover equal key ranges, except that the last also covers the remainder.
        shards = (
            (keys // self.bounds[1]).view(np.int64)
            if last_shard
            else np.zeros(len(keys), np.int64)
        )
        in_pass = np.flatnonzero(
            (np.arange(last_shard + 1) % self.passes == self.number).take(
                shards, mode="clip"
            )
        )
        if not len(in_pass):
            return []
        order, starts = grouped(keys.take(in_pass))
        order = in_pass.take(order)
        first_indices = order.take(starts)
        ngrams, sums = ngrams.take(first_indices, axis=1), group_sums(
            counts, order, starts
        )
        by_shard = split_by_range(keys.take(first_indices), self.bounds)
        return list(
            zip(
                *(
                    (shard, pack_words(ngrams[:, span]), pack(sums[:, span]))
                    for shard, span in by_shard
                )
            )
        )


def _trigram_runs(texts: DataFrame, part: _CountingPass) -> DataFrame:
    """Count the occurrences of each trigram in each block."""

    def count_trigrams(batches: Batches) -> Iterator[Sequence]:
        for batch in limit_batch_bytes(batches, "text", TEXT_BYTES_PER_BLOCK):
            yield part.runs(build_trigrams(hash_words(batch["text"])), [1])

    return map_batches(texts, count_trigrams, _RUN_SCHEMA)


def _lower_order_runs(longer: DataFrame, n: int, part: _CountingPass) -> DataFrame:
    """Compute partial suffix continuation counts and prefix context statistics from each shard of order ``n + 1``."""

    def count_lower_order(batches: Batches) -> Iterator[Sequence]:
        for row in iter_rows(batches, at_once=1):
            ngrams = _unpack_ngrams(row, n + 1)
            counts = _unpack_counts(row, n + 1)[0]
            # The start-of-text bigram may appear only as a context, with a count of zero.
            yield part.runs(ngrams[1:], [counts > 0, 0, 0, 0, 0])
            yield part.runs(
                ngrams[:-1], [0, counts, counts == 1, counts == 2, counts > 2]
            )

    return map_batches(
        longer.select("ngrams", "counts"), count_lower_order, _RUN_SCHEMA
    )


def _merge_runs_by_shard(runs: DataFrame, n: int, part: _CountingPass) -> DataFrame:
    """Merge the partial counts of order ``n`` into one row per shard."""

    def merge(batches: Batches) -> Iterator[Sequence]:
        for shard, rows in groupby(iter_rows(batches, at_once=8), itemgetter("shard")):
            ngrams, counts = merge_runs(
                (_unpack_ngrams(row, n), _unpack_counts(row, n)) for row in rows
            )
            spectrum = [
                int(counts[0].sum()),
                *np.bincount(np.minimum(counts[0], 5), minlength=6)[1:].tolist(),
            ]
            yield [
                [field] for field in (shard, pack_words(ngrams), pack(counts), spectrum)
            ]

    group_id = (col("shard") / part.passes).cast("int")
    return map_batches(
        _partition_and_sort(runs, group_id, math.ceil(len(part.bounds) / part.passes)),
        merge,
        _COUNTS_SCHEMA,
    )
