"""Deduplication and duplicate detection. Duplicates are reduced map-side first, so a hot key shuffles few rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    isnotnull,
    lit,
    row_number,
    struct,
    xxhash64,
)

from tillbook.operators.joins import Lookup, lookup_join
from tillbook.operators.sieve import BloomFilter
from tillbook.workspace import Stage, pin


def build_duplicate_filter(df: DataFrame, hash_col: Column) -> BloomFilter:
    """Build a Bloom filter of the hashes that occur more than once. Only the hashes are shuffled."""
    return BloomFilter(
        df.groupBy(hash_col.alias("digest")).count().filter("count > 1"), col("digest")
    )


def dedup_rows(df: DataFrame, order_by: str | None = None) -> DataFrame:
    """Deduplicate on all columns except ``order_by``, adding the number of occurrences as ``copies``.

    Nulls compare equal. The row with the lowest ``order_by`` is kept. Only candidate duplicates are
    aggregated and shuffled. ``df`` is scanned three times, so materialise it first if it is expensive.
    """
    dedup_cols = [name for name in df.columns if name != order_by]
    order_aggs = [F.min(order_by).alias(order_by)] if order_by else []
    row_hash = xxhash64(struct(*dedup_cols))
    candidates, unique_rows = build_duplicate_filter(df, row_hash).split(df, row_hash)
    deduplicated = candidates.groupBy(*dedup_cols).agg(
        count("*").alias("copies"), *order_aggs
    )
    return unique_rows.withColumn("copies", lit(1).cast("long")).unionByName(
        deduplicated
    )


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str | Column,
    stage: Stage | None = None,
) -> DataFrame:
    """Keep the first row per key by ``order_by``, with all its columns. Null keys form one group.

    Spark applies the first-row filter both before and after the shuffle. The key hash comes first in the
    sort because ids share long prefixes, which makes string comparison slow.

    Pass ``stage`` for a large DataFrame with mostly unique keys. It is then staged, and only candidate
    duplicates are sorted and shuffled. All other rows pass through without being buffered.
    """
    if stage:
        staged, key_hash = stage(df), xxhash64(*keys)
        candidates, unique_rows = build_duplicate_filter(staged, key_hash).split(
            staged, key_hash
        )
        return unique_rows.union(dedup_by_key(candidates, keys, order_by))
    window = Window.partitionBy(xxhash64(*keys), *keys).orderBy(order_by)
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def flag_duplicate_keys(
    df: DataFrame, key: str, flag: str, stage: Stage | None = None, where: str = "true"
) -> DataFrame:
    """Add a boolean column that is true if the row's non-null key is duplicated among the rows matching ``where``.

    Only the keys are shuffled to find duplicates, which are normally few enough to broadcast. Otherwise
    the rows must be shuffled too; pass ``stage`` to avoid repeating that shuffle on every read.
    """
    counts = pin(df.filter(where).groupBy(key).count().filter("count > 1"))
    duplicates = Lookup(
        counts.frame.select(key, lit(True).alias(flag)), [key], counts.small
    )
    flagged = lookup_join(df, duplicates, key_counts=counts.frame).select(
        *df.columns, isnotnull(flag).alias(flag)
    )
    return stage(flagged) if stage and not counts.small else flagged


def filter_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs exactly once, in a single scan of ``df``."""
    grouped = df.groupBy(xxhash64(key), key).agg(
        count("*").alias("_holders"), any_value(struct(*df.columns)).alias("_row")
    )
    return grouped.filter("_holders = 1").select("_row.*")
