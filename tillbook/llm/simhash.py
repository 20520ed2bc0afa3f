"""Detect near-duplicate documents with SimHash, using deletion variants of fingerprint segments.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one segment
differs by at most one bit. Each distinct segment value is indexed once per bit, with that bit as a wildcard, and
an equi-join on these variants finds values one bit apart. Fingerprints with equal or neighbouring segment values
are then verified. No match is missed, and no step is quadratic in the number of exact duplicates:

* documents with the same fingerprint collapse to one node, and at most two values share a variant;
* fingerprints with a skewed segment value are split into blocks, and block pairs are verified across tasks;
* each task emits only enough verified edges to preserve connectivity.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from tillbook.llm.components import connected_components, local_components
from tillbook.llm.corpus import deduplicate_by_key, row_key, text_or_empty, exclude_rows
from tillbook.llm.tasks import Batches, map_batches, split_by_size
from tillbook.operators.joins import Lookup, lookup_join
from tillbook.workspace import pin

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BLOCK_SIZE = 512

_SHINGLES_PER_BATCH = 1 << 15
_COMPARISONS_PER_BATCH = 1 << 19
_SMALL_COMPARISON_THRESHOLD = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed 64-bit integer: the bitwise majority of its word shingles' XXH64 hashes.

    A bit is set only by a strict majority. Only ASCII letters are lowercased. A text shorter than a shingle is
    treated as one shingle, and a text with no words returns 0.
    """
    tokens = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(tokens[start:] for start in range(min(shingle_words, len(tokens))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bit_counts += (
            np.unpackbits(np.frombuffer(chunk, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    ``kept`` flags each group's representative: the document with that id, with ties broken by text hash. Null and
    empty texts have fingerprint 0 and are matched normally, and long texts are not truncated. Null ids sort last.
    Rows with the same id and text count as one document, with the row count in ``copies``. Other columns are
    ignored, and an empty corpus returns no rows.
    """

    def hash_texts(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield [
                batch["row"],
                [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
            ]

    texts = docs.select(
        row_key().alias("row"), text_or_empty().cast("binary").alias("text")
    )
    hashed = map_batches(
        texts, hash_texts, "row struct<doc_id: long, digest: long>, fingerprint long"
    )
    documents = pin(
        hashed.groupBy("row", "fingerprint").agg(count("*").alias("copies"))
    ).frame
    sort_key = struct(col("row.doc_id").isNull().alias("unnamed"), "row")
    nodes = pin(
        documents.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("count")
        )
    ).frame

    components = connected_components(
        build_spanning_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = nodes.join(components, "fingerprint", "left").filter(
        col("component").isNotNull() | (col("count") > 1)
    )
    members = pin(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    ).frame
    representatives = Lookup.measured(
        members.groupBy("component").agg(F.min("first").alias("leader")), ["component"]
    )
    fingerprint_lookup = Lookup.measured(
        lookup_join(members, representatives).select("fingerprint", "leader"),
        ["fingerprint"],
    )
    representative = coalesce("leader.row", "row")
    return lookup_join(documents, fingerprint_lookup, key_counts=members).select(
        "row.doc_id",
        "fingerprint",
        representative.doc_id.alias("component_id"),
        (representative == col("row")).alias("kept"),
        "copies",
        "row",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = exclude_rows(docs, row_key(), groups.filter(~col("kept")))
    return (
        representatives
        if groups.filter(col("copies") > 1).count() == 0
        else deduplicate_by_key(representatives, row_key())
    )


def build_spanning_edges(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct ``fingerprint`` values.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance is a number of bits from 0 to 63")
    segments = [
        bits.tolist()
        for bits in np.array_split(np.int64(1) << np.arange(64), max_distance // 2 + 1)
    ]
    blocks = _build_blocks(nodes, [sum(bits) for bits in segments], block_size)
    left = blocks.toDF("segment", "low", "i", "left")
    right = blocks.toDF("segment", "high", "j", "right")

    values = blocks.groupBy("segment", "value").agg(
        F.sum(size("members")).alias("members")
    )
    equal_pairs = (
        values.filter(col("members") > 1)
        .select("segment", "value", "value")
        .toDF("segment", "low", "high")
    )
    value_pairs = _find_one_bit_neighbours(values, segments).unionByName(equal_pairs)
    block_pairs = value_pairs.join(left, ["segment", "low"]).join(
        right, ["segment", "high"]
    )

    def is_match(a: Column, b: Column) -> Column:
        return bit_count(a.bitwiseXOR(b)).between(1, max_distance)

    is_canonical = (col("low") != col("high")) | (col("i") <= col("j"))
    is_large = size("left") * size("right") > _SMALL_COMPARISON_THRESHOLD
    candidates = block_pairs.filter(
        is_canonical
        & (
            is_large
            | exists("left", lambda a: exists("right", lambda b: is_match(a, b)))
        )
    )
    repartitioned = candidates.repartition("segment", "low", "high", "i", "j").select(
        "left", "right"
    )
    return map_batches(
        repartitioned,
        lambda batches: _verify_candidates(batches, max_distance),
        "a long, b long",
    ).distinct()


def _build_blocks(nodes: DataFrame, masks: list[int], block_size: int) -> DataFrame:
    """Group fingerprints by ``segment``, ``value`` and ``block`` into ``members`` arrays of up to about ``block_size``."""
    keys = ["segment", "value"]
    segment_values = array(
        *(col("fingerprint").bitwiseAND(lit(mask).cast("long")) for mask in masks)
    )
    exploded = nodes.select("fingerprint", posexplode(segment_values).alias(*keys))
    hot_keys = Lookup.measured(
        exploded.groupBy(*keys).count().filter(col("count") > block_size), keys
    )
    block = zeroifnull(
        pmod(xxhash64("fingerprint"), ceil(col("count") / block_size))
    ).alias("block")
    with_counts = lookup_join(exploded, hot_keys, key_counts=hot_keys.frame)
    return pin(
        with_counts.groupBy(*keys, block).agg(
            collect_list("fingerprint").alias("members")
        )
    ).frame


def _find_one_bit_neighbours(values: DataFrame, segments: list[list[int]]) -> DataFrame:
    """Return pairs of segment values that share a variant. The wildcard bit is clear in ``low`` and set in ``high``."""
    bits = array(
        *(array(*(lit(bit).cast("long") for bit in segment)) for segment in segments)
    )
    value = col("value")
    wildcard = col("wildcard")
    variants = values.select(
        "segment", "value", explode(bits[col("segment")]).alias("wildcard")
    )
    variants = variants.withColumn("variant", value.bitwiseOR(wildcard))
    join_keys = ["segment", "wildcard", "variant"]
    bit_set = col("variant") == value
    matches = (
        variants.filter(~bit_set)
        .select(*join_keys)
        .join(variants.filter(bit_set).select(*join_keys), join_keys)
    )
    return matches.select(
        "segment",
        col("variant").bitwiseXOR(wildcard).alias("low"),
        col("variant").alias("high"),
    )


def _verify_candidates(batches: Batches, max_distance: int) -> Iterator[list]:
    for batch in batches:
        pair_counts = (
            batch["left"].value_lengths().to_numpy().astype(np.int64)
            * batch["right"].value_lengths().to_numpy()
        )
        for start, stop in split_by_size(pair_counts, _COMPARISONS_PER_BATCH):
            a, b = _cross_block_pairs(
                batch["left"][start:stop], batch["right"][start:stop]
            )
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            nodes, roots = local_components(a[is_match], b[is_match])
            yield [roots[nodes != roots], nodes[nodes != roots]]


def _cross_block_pairs(
    left: pa.ListArray, right: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Cartesian product of each row's left and right blocks as two aligned arrays."""
    left_sizes = left.value_lengths().to_numpy()
    right_sizes = right.value_lengths().to_numpy()
    repeats = np.repeat(right_sizes, left_sizes)
    right_starts = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)
    right_indices = np.repeat(
        right_starts - (np.cumsum(repeats) - repeats), repeats
    ) + np.arange(repeats.sum())
    return (
        np.repeat(left.flatten().to_numpy(), repeats),
        right.flatten().to_numpy()[right_indices],
    )
