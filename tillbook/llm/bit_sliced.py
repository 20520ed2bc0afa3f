"""Exact top-k search by inner product over a bit-sliced index.

A block of vectors is stored as one bitmap per bit of each quantised attribute. A query's scores for the whole
block are summed with bitmap arithmetic, 64 rows per machine word, and stay bit-sliced. The top rows are then
selected from the most significant slice downward, and ties at the cutoff are broken by id (Rinfret,
O'Neil and O'Neil, "Bit-sliced index arithmetic").

Each pair of an index block and a query block is processed in a task of bounded size. Nothing is broadcast, and
only k rows per query and block are shuffled for the final ranking.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.tasks import Batches, map_batches, iter_rows
from tillbook.session import get_shuffle_partitions
from tillbook.workspace import store

SCALE = 256
BLOCK_ROWS = 1 << 15
BLOCK_QUERIES = 512

# Rows with a component this large go into separate small blocks, so they do not increase other rows' bit depth.
_WIDE_VALUE_THRESHOLD = 2.0**32
_WIDE_BLOCK_ROWS = 1024


def quantise(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = SCALE,
) -> DataFrame:
    """Quantise each valid vector to the integers ``floor(scale * x)``, returning ``vec_id``, ``vector``, ``factors``.

    A row is dropped if its id or vector is null, or if a component is null or not finite. Other columns are
    ignored. The integers are stored as doubles. If one would overflow a double, each component must still be
    multiplied by its entry in ``factors``, which is otherwise null.
    """

    def is_finite(x: Column) -> Column:
        return F.abs(x) < math.inf

    def quantise_component(x: Column) -> Column:
        return (
            when(F.abs(x * scale) < 2.0**52, floor(x * scale))
            .when(is_finite(x * scale), x * scale)
            .otherwise(x)
        )

    vector = col(vector_col).cast("array<double>")
    valid_df = df.filter(col(id_col).isNotNull() & forall(vector, is_finite))
    factors = transform(
        vector, lambda x: when(is_finite(x * scale), 1).otherwise(scale)
    )
    return valid_df.select(
        col(id_col).cast("long").alias("vec_id"),
        transform(vector, quantise_component).alias("vector"),
        when(~forall(vector, lambda x: is_finite(x * scale)), factors).alias("factors"),
    )


def build_index(quantised_df: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build an index of quantised vectors, one row per block, without a shuffle. It can be saved as Parquet."""

    def slice_blocks(batches: Batches) -> Iterator[list]:
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            while buffer.num_rows >= block_rows:
                yield from _build_blocks(buffer[:block_rows])
                buffer = buffer[block_rows:]
        if buffer is not None and buffer.num_rows:
            yield from _build_blocks(buffer)

    return store(
        map_batches(
            quantised_df,
            slice_blocks,
            "ids binary, floors string, depth int, slices binary",
        ),
        "index",
    )


def top_k_search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each quantised query's top k inner products.

    Rows with the query's own id are excluded, ties go to the smaller id, and with fewer than k candidates
    all are returned. Shorter vectors, including empty ones, are zero-padded. Duplicate index rows are separate
    candidates, but duplicate queries are deduplicated. An empty index or query set returns no rows.

    Ranks always follow the exact inner products. A product that overflows 64 bits is reported as a null ``score``.
    """
    if k < 1:
        raise ValueError("k has to be at least 1")
    queries = store(queries.select("vec_id", "vector", "factors").distinct(), "queries")
    n_stripes = max(index.count(), 1)
    n_groups = max(math.ceil(queries.count() / block_queries), 1)

    digest = xxhash64("vec_id", "vector", "factors")
    query_blocks = queries.groupBy(pmod(digest, lit(n_groups)).alias("group")).agg(
        collect_list(
            struct("vec_id", digest.alias("digest"), "vector", "factors")
        ).alias("queries")
    )
    query_blocks = query_blocks.withColumn(
        "stripe", explode(sequence(lit(0).cast("long"), lit(n_stripes - 1)))
    )
    index_blocks = index.withColumn("stripe", pmod(xxhash64("ids"), lit(n_stripes)))
    index_blocks = index_blocks.withColumn(
        "group", explode(sequence(lit(0).cast("long"), lit(n_groups - 1)))
    )
    # Tiles are small but compute-heavy, so set the partition count explicitly to prevent adaptive coalescing.
    join_keys = ["stripe", "group"]
    n_partitions = min(
        4 * n_stripes * n_groups, get_shuffle_partitions(index.sparkSession)
    )
    tiles = index_blocks.repartition(n_partitions, *join_keys).join(
        query_blocks.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )

    def search_tiles(batches: Batches) -> Iterator[list]:
        for row in iter_rows(batches, at_once=1):
            block = _Block.of(row)
            results = [
                (query["vec_id"], query["digest"], vec_id, *_encode_score(score))
                for query in row["queries"]
                for vec_id, score in block.best(
                    _to_exact_integers(query), query["vec_id"], k
                )
            ]
            yield list(zip(*results))

    matches = map_batches(
        tiles,
        search_tiles,
        "query_id long, digest long, vec_id long, score long, exact binary",
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "digest").orderBy(desc("exact"), "vec_id")
    )
    return (
        matches.withColumn("rank", rank)
        .filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _to_exact_integers(row: dict) -> list[int]:
    """Return a quantised row's components as exact integers."""
    if row["factors"] is None:
        return list(map(int, row["vector"]))
    return [int(x) * factor for x, factor in zip(row["vector"], row["factors"])]


def _encode_score(score: int) -> tuple[int | None, bytes]:
    """Return the score (None if it overflows a bigint) and a binary sort key: a signed length, then the digits."""
    n_bytes = (score.bit_length() + 7) // 8
    length_prefix = (0x8000 + (n_bytes if score > 0 else -n_bytes)).to_bytes(2, "big")
    return score if -(2**63) <= score < 2**63 else None, length_prefix + (
        score % 256**n_bytes
    ).to_bytes(n_bytes, "big")


def _binary_digits(numbers: Sequence[int]) -> np.ndarray:
    """Return one row per number with the bits of its magnitude, least significant first."""
    n_bytes = max(map(abs, numbers), default=0).bit_length() // 8 + 1
    packed = np.frombuffer(
        b"".join(abs(number).to_bytes(n_bytes, "little") for number in numbers),
        np.uint8,
    )
    return np.unpackbits(
        packed.reshape(len(numbers), n_bytes), axis=1, bitorder="little"
    )


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    words = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 8), np.uint8)
    words[..., : packed.shape[-1]] = packed
    return words.view("<u8")


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
    )


def _build_blocks(batch: pa.RecordBatch) -> Iterator[list]:
    """Yield one block of regular rows, then separate blocks of wide rows built with arbitrary-precision integers."""
    batch = batch.sort_by("vec_id")
    ids = batch["vec_id"].to_numpy()
    lengths = batch["vector"].value_lengths().to_numpy()
    values = np.zeros((batch.num_rows, max(lengths.max(), 1)))
    has_value = np.arange(values.shape[1]) < lengths[:, None]
    values[has_value] = batch["vector"].flatten()
    is_wide = (values.max(axis=1) >= _WIDE_VALUE_THRESHOLD) | (
        values.min(axis=1) <= -_WIDE_VALUE_THRESHOLD
    )
    if not is_wide.all():
        yield _bit_slice_block(ids[~is_wide], values[~is_wide].astype(np.int64))
    wide_indices = np.flatnonzero(is_wide)
    for start in range(0, len(wide_indices), _WIDE_BLOCK_ROWS):
        indices = wide_indices[start : start + _WIDE_BLOCK_ROWS]
        exact_values = np.zeros((len(indices), values.shape[1]), object)
        exact_values[has_value[indices]] = np.array(
            [
                x
                for row in batch.take(indices).to_pylist()
                for x in _to_exact_integers(row)
            ],
            object,
        )
        yield _bit_slice_block(ids[indices], exact_values)


def _bit_slice_block(ids: np.ndarray, values: np.ndarray) -> list:
    """Encode a block as its sorted ids, each attribute's minimum, and bit slices of the offsets from that minimum."""
    min_values = values.min(axis=0)
    values -= min_values
    depth = max(int(values.max()).bit_length(), 1)
    slices = np.stack(
        [_pack_bitmaps((values & 1 << bit).astype(bool).T) for bit in range(depth)],
        axis=1,
    )
    return [
        [ids.tobytes()],
        [json.dumps(min_values.tolist())],
        [depth],
        [slices.tobytes()],
    ]


@dataclass(frozen=True)
class _Block:
    """``slices[0, attribute, bit]`` is the bitmap of the rows with that bit set, and ``slices[1]`` its complement."""

    ids: np.ndarray
    floors: list[int]
    slices: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "_Block":
        min_values = json.loads(row["floors"])
        slices = np.frombuffer(row["slices"], "<u8").reshape(
            len(min_values), row["depth"], -1
        )
        return cls(
            np.frombuffer(row["ids"], np.int64), min_values, np.stack([slices, ~slices])
        )

    def best(
        self, query: list[int], query_id: int, k: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the ids and exact scores of the block's top k rows, excluding ``query_id``."""
        score_slices, base_score = self._scores(query[: len(self.floors)])
        rows = _top_rows(score_slices, _pack_bitmaps(self.ids != query_id), k)
        bits = score_slices.view(np.uint8)[:, rows >> 3] >> (rows & 7) & 1
        for row, score_bytes in zip(
            rows, np.packbits(bits.T, axis=1, bitorder="little")
        ):
            yield int(self.ids[row]), base_score + int.from_bytes(
                score_bytes.tobytes(), "little"
            )

    def _scores(self, weights: list[int]) -> tuple[np.ndarray, int]:
        """Return the bit-sliced row scores relative to a shared base score, and that base score.

        Each set bit of a weight adds the attribute's slices, shifted by the bit position. A negative weight adds their
        complement instead, which is the attribute's distance from the largest value that the slices can hold.
        """
        depth = self.slices.shape[2]
        attribute, shift = np.nonzero(_binary_digits(weights))
        is_negative = np.array([weight < 0 for weight in weights], np.intp)[attribute]
        columns = []
        for bit in range(int(shift.max(initial=0)) + depth):
            in_range = (shift <= bit) & (bit - shift < depth)
            columns.append(
                self.slices[
                    is_negative[in_range], attribute[in_range], bit - shift[in_range]
                ]
            )
        offsets = [
            minimum + (1 << depth) - 1 if weight < 0 else minimum
            for minimum, weight in zip(self.floors, weights)
        ]
        return _add(columns), math.sumprod(weights, offsets)


def _add(columns: list[np.ndarray]) -> np.ndarray:
    """Sum bitmaps into bit slices using carry-save adders. Bitmaps in ``columns[p]`` have weight ``2 ** p``."""
    sum_slices = []
    carries = []
    zero = np.zeros((1, columns[0].shape[1]), "<u8")
    for bit in count():
        if bit >= len(columns) and not carries:
            return np.stack(sum_slices)
        addends = [*columns[bit : bit + 1], *carries]
        # Each adder reduces three bitmaps to a sum and a carry, so pad to an odd count to end with one bitmap.
        operands = np.concatenate(
            addends if sum(map(len, addends)) % 2 else [*addends, zero]
        )
        carries = []
        while n_adders := len(operands) // 3:
            a = operands[:n_adders]
            b = operands[n_adders : 2 * n_adders]
            c = operands[2 * n_adders : 3 * n_adders]
            partial_sum = a ^ b
            carries.append(a & b | partial_sum & c)
            c ^= partial_sum
            operands = operands[2 * n_adders :]
        sum_slices.append(operands[0])


def _top_rows(score_slices: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top k rows in ``candidates``. Rows are sorted by id, so ties go to the smaller id."""
    selected = np.zeros_like(candidates)
    for bitmap in score_slices[::-1]:
        tentative = selected | candidates & bitmap
        if np.bitwise_count(tentative).sum() > k:
            candidates = candidates & bitmap
        else:
            selected = tentative
            candidates = candidates & ~bitmap
    return np.concatenate(
        [_bitmap_to_indices(selected), _bitmap_to_indices(candidates)]
    )[:k]
