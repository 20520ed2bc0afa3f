"""Pack documents into fixed-length training sequences, keeping similar documents together.

Each document's tokens are feature-hashed into a bag-of-tokens vector and projected to four dimensions. The Hilbert
curve index of that point is the sort key. The corpus is range-sorted by that key, concatenated and split every
``sequence_length`` tokens, so only the last sequence needs padding. Texts are tokenised once and their token ids
are shuffled once. The result does not depend on how the input is partitioned.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    rand,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tillbook.functions.literals import literal
from tillbook.llm.corpus import text_or_empty
from tillbook.llm.tasks import (
    Batches,
    limit_batch_bytes,
    split_at_offsets,
    flatten,
    map_batches,
)
from tillbook.llm.tokenizing import TEXT_BYTES_PER_BATCH, Encoding
from tillbook.session import get_shuffle_partitions
from tillbook.workspace import store

BAG_BITS = 9
DIMENSIONS = 4
BITS_PER_DIMENSION = 12

# The sort key's low bits are salted with the doc id's hash, so a large group of duplicate texts can span ranges.
_SPREAD_BITS = 63 - DIMENSIONS * BITS_PER_DIMENSION

# Duplicate rows are assigned round-robin to this many laps (passes over the curve).
LAPS = 8

_RANGES_PER_PARTITION = 4
_MAX_RANGES = 100_000
_SAMPLES_PER_RANGE = 10


def pack_documents(
    docs: DataFrame, encoding: Encoding, sequence_length: int = 1024, seed: int = 0
) -> DataFrame:
    """Assign documents to sequences, returning one row per document piece after splitting at sequence boundaries.

    ``start`` and ``length`` locate the piece within its document's ``doc_tokens``, ``sequence_id`` and ``offset``
    locate it in the output, and ``ids`` holds its tokens. Sequences are numbered from 0 in ``curve_key`` order.

    Every row is packed, regardless of its id. A null or empty text yields only the end id, and a long text spans as
    many sequences as needed. Ties on the curve are broken by a hash of the doc id. Duplicate rows, as produced by
    upsampling, are numbered by ``copy`` and assigned to separate passes over the curve to avoid repeating a document
    within a sequence. Other columns are ignored, and an empty corpus returns no rows.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    positioned_df = _assign_token_offsets(
        store(_tokenize(docs, encoding, seed), "tokens")
    )
    doc_start = col("position")
    doc_end = col("position") + col("doc_tokens")
    seq_ids = sequence(
        *(
            call_function("div", pos, lit(sequence_length))
            for pos in (doc_start, doc_end - 1)
        )
    )
    seq_start = col("sequence_id") * sequence_length
    piece_start = greatest(doc_start, seq_start)
    start = piece_start - doc_start
    length = least(doc_end, seq_start + sequence_length) - piece_start
    return positioned_df.withColumn("sequence_id", explode(seq_ids)).select(
        "doc_id",
        "copy",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - seq_start).alias("offset"),
        shiftright("sort_key", _SPREAD_BITS).alias("curve_key"),
        substring(
            "ids", start * encoding.id_bytes + 1, length * encoding.id_bytes
        ).alias("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, encoding: Encoding, sequence_length: int = 1024
) -> DataFrame:
    """Build one training row per sequence, with ``input_ids`` padded with the end id and each document's offset."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))

    def pad(batches: Batches) -> Iterator[list]:
        for batch in batches:
            data, byte_offsets = flatten(batch["ids"].flatten())
            token_counts = (
                np.diff(byte_offsets[batch["ids"].offsets.to_numpy()])
                // encoding.id_bytes
            )
            ids = np.full((batch.num_rows, sequence_length), encoding.end_id, np.int32)
            ids[np.arange(sequence_length) < token_counts[:, None]] = data.view(
                f"<u{encoding.id_bytes}"
            )
            input_ids = pa.FixedSizeListArray.from_arrays(ids.ravel(), sequence_length)
            yield [
                batch["sequence_id"],
                input_ids,
                token_counts,
                batch["doc_id"],
                batch["offset"],
            ]

    schema = "sequence_id long, input_ids array<int>, n_tokens long, doc_ids array<long>, offsets array<long>"
    return map_batches(
        sequences.select("sequence_id", "pieces.ids", "pieces.doc_id", "pieces.offset"),
        pad,
        schema,
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling, "Programming the Hilbert curve")."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_invert = (axis >> level & 1).astype(bool)
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(should_invert, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _grid_cells(
    ids: np.ndarray, offsets: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Map each document to a grid cell. The sums are integer-valued, so results do not depend on batching."""
    num_docs = len(offsets) - 1
    buckets = ids.astype(np.uint32) * np.uint32(0x9E3779B1) >> 32 - BAG_BITS
    buckets += np.repeat(
        np.arange(num_docs, dtype=np.uint32) << BAG_BITS, np.diff(offsets)
    )
    counts = np.bincount(buckets, minlength=num_docs << BAG_BITS).reshape(num_docs, -1)
    features = np.floor(16 * np.sqrt(counts))
    points = features @ projection / np.linalg.norm(features, axis=1, keepdims=True)
    # Coordinates are approximately normally distributed; the logistic function spreads them over the grid.
    return (((1 << BITS_PER_DIMENSION) - 1) / (1 + np.exp(-1.7 * points))).astype(
        np.int64
    )


def _tokenize(docs: DataFrame, encoding: Encoding, seed: int) -> DataFrame:
    projection = np.random.default_rng(seed).choice(
        [-1.0, 1.0], (1 << BAG_BITS, DIMENSIONS)
    )

    def tokenize(batches: Batches) -> Iterator[list]:
        for batch in limit_batch_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
            ids, offsets = encoding.encode(batch["text"])
            curve_keys = hilbert_keys(
                _grid_cells(ids, offsets, projection), BITS_PER_DIMENSION
            )
            sort_keys = curve_keys << _SPREAD_BITS | batch["spread"].to_numpy()
            yield [
                batch["doc_id"],
                batch["digest"],
                sort_keys,
                np.diff(offsets),
                split_at_offsets(ids, offsets),
            ]

    doc_id = col("doc_id").cast("long")
    texts = docs.select(
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("digest"),
        pmod(xxhash64(doc_id), lit(1 << _SPREAD_BITS)).alias("spread"),
        text_or_empty().alias("text"),
    )
    return map_batches(
        texts,
        tokenize,
        "doc_id long, digest long, sort_key long, doc_tokens long, ids binary",
    )


def _assign_token_offsets(tokenized_df: DataFrame) -> DataFrame:
    """Add ``position``, each document's global token offset when ordered by lap, range and sort key."""
    key_cols = ["sort_key", "doc_id", "digest"]
    partitioned_df = tokenized_df.withColumn(
        "range", _range_partition_id(tokenized_df, "sort_key")
    )
    partitioned_df = partitioned_df.repartitionById(
        get_shuffle_partitions(tokenized_df.sparkSession), "range"
    )
    copy_index = (
        row_number().over(Window.partitionBy("range", *key_cols).orderBy("doc_tokens"))
        - 1
    )
    numbered_df = partitioned_df.withColumn("copy", copy_index).withColumn(
        "lap", col("copy") % LAPS
    )

    def sum_prior_tokens(window: Window) -> Column:
        return F.sum("doc_tokens").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("doc_tokens")

    # This branch of the plan does not read token ids and produces at most LAPS x _MAX_RANGES rows.
    totals = numbered_df.groupBy("lap", "range").agg(
        F.sum("doc_tokens").alias("doc_tokens")
    )
    range_offsets = totals.select(
        "lap",
        "range",
        sum_prior_tokens(Window.orderBy("lap", "range")).alias("opening"),
    )
    position = col("opening") + sum_prior_tokens(
        Window.partitionBy("range", "lap").orderBy(*key_cols)
    )
    return numbered_df.join(broadcast(range_offsets), ["lap", "range"]).withColumn(
        "position", position
    )


def _range_partition_id(stored_df: DataFrame, key: str) -> Column:
    """Return each row's range partition id. Bounds are sampled once, so all downstream consumers see the same ids.

    Long documents cluster on the curve, so the sample is weighted by token count to balance tokens across ranges.
    """
    num_ranges = min(
        _RANGES_PER_PARTITION * get_shuffle_partitions(stored_df.sparkSession),
        _MAX_RANGES,
    )
    token_sample_rate = (
        num_ranges
        * _SAMPLES_PER_RANGE
        / (stored_df.agg(F.sum("doc_tokens")).first()[0] or 1)
    )
    sampled_df = stored_df.select(key, "doc_tokens").filter(
        rand(seed=0) < col("doc_tokens") * token_sample_rate
    )
    sampled_keys = np.sort(sampled_df.select(key).toArrow()[key].to_numpy())
    bounds = sampled_keys[:: len(sampled_keys) // num_ranges + 1].tolist()
    bounds_col = literal(bounds, "array<long>")
    steps = array(
        *(lit(1 << power) for power in range(len(bounds).bit_length(), -1, -1))
    )
    return aggregate(
        steps,
        lit(0),
        lambda lo, step: when(
            get(bounds_col, lo + step) <= col(key), lo + step
        ).otherwise(lo),
    )
