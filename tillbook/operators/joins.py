"""Skew-aware joins that broadcast a DataFrame only when its measured size allows it."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from operator import or_
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnotnull,
    left,
    lit,
    lpad,
    min_by,
    sequence,
    size,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tillbook.operators.columns import all_not_null
from tillbook.operators.sieve import BloomFilter
from tillbook.workspace import pin

# The most frequent keys bypass the shuffle. Every other key has under 0.1% of the rows and goes through
# a regular join, where adaptive query execution still splits skewed partitions.
HOT_KEYS = 1000
MIN_HOT_ROWS = 32
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, Column]] = WeakKeyDictionary()

# Limits on the ranges that cover a batch's keys, and on the candidate ranges they are merged from.
MAX_KEY_RANGES = 24
_MAX_CANDIDATE_RANGES = 10_000
_COMPARED_CHARACTERS = 64


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per key. ``small`` means it is known to be small enough to broadcast."""

    frame: DataFrame
    keys: Sequence[str]
    small: bool = False

    @classmethod
    def measured(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Create a lookup, materialising ``df`` to determine whether it can be broadcast."""
        pinned = pin(df)
        return cls(pinned.frame, keys, pinned.small)


def lookup_join(
    df: DataFrame,
    lookup: Lookup,
    needed: Column | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup on its keys; null keys never match.

    A small lookup is broadcast. With a large one, ``df`` is scanned twice: rows with hot keys are broadcast-joined
    to just those keys' entries, and the remaining rows are shuffled only if they pass a Bloom filter of the
    lookup's keys. Rows for which ``needed`` is false are never shuffled, so they may be returned unmatched
    even if a match exists.

    Finding the hot keys takes an extra pass, unless ``key_counts`` provides the ``count`` of each duplicated key.
    Hot keys are cached per ``key_counts`` DataFrame and reused across joins.
    """
    keys = list(lookup.keys)
    if any(
        df.schema[key].dataType != lookup.frame.schema[key].dataType for key in keys
    ):
        raise TypeError(
            f"{keys} have to be of the same types on both sides, or equal keys would hash differently"
        )
    if lookup.small:
        return df.join(broadcast(lookup.frame), keys, "left")

    eligible = (
        all_not_null(keys)
        if needed is None
        else all_not_null(keys) & needed.eqNullSafe(True)
    )
    key_counts = (
        df.filter(eligible).groupBy(*keys).count() if key_counts is None else key_counts
    )
    cache = _hot_key_cache.setdefault(key_counts, {})
    if tuple(keys) not in cache:
        cache[tuple(keys)] = _is_hot_key(key_counts, keys)
    is_hot = cache[tuple(keys)]
    key_hash = xxhash64(*keys)
    flagged = BloomFilter(lookup.frame, key_hash).mark(df, key_hash, "_caught")
    eligible = eligible & col("_caught")
    unshuffled = flagged.filter(~eligible | is_hot).join(
        broadcast(lookup.frame.filter(is_hot)), keys, "left"
    )
    return unshuffled.unionByName(
        flagged.filter(eligible & ~is_hot).join(lookup.frame, keys, "left")
    ).drop("_caught")


def _is_hot_key(key_counts: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for up to ``HOT_KEYS`` of the most frequent keys. Only their 64-bit hashes are collected."""
    key_hash = xxhash64(*keys)
    frequent_keys = key_counts.filter(col("count") >= MIN_HOT_ROWS).select(
        key_hash.alias("digest"), "count"
    )
    hot_keys = frequent_keys.orderBy(desc("count")).limit(HOT_KEYS).collect()
    return key_hash.isin([row.digest for row in hot_keys]) if hot_keys else lit(False)


class KeyedBatch:
    """A batch of new rows, one per key, to match against a much larger target table.

    Keys are strings or integers. The target is scanned only within a few narrow ranges around the batch's keys.
    This prunes most files if they are sorted by key or written in key order, even if the batch has some old or
    outlying keys. If the batch is small enough to broadcast, the target is not shuffled. Otherwise, only the
    target rows that pass a Bloom filter of the batch's keys are shuffled.
    """

    def __init__(self, df: DataFrame, key: str, **metrics: Column):
        is_string = isinstance(df.schema[key].dataType, StringType)
        self._spelling = (
            substring(key, 1, _COMPARED_CHARACTERS)
            if is_string
            else lpad(F.hex(key), 16, "0")
        )
        sample_key = min_by(self._spelling, when(isnotnull(key), xxhash64(key)))
        pinned = pin(
            df, _lowest=F.min(key), _highest=F.max(key), _typical=sample_key, **metrics
        )
        self.key = key
        self.frame = pinned.frame
        self.rows = pinned.rows
        self.metrics = pinned.metrics
        self._small = pinned.small

    def view(self, df: DataFrame) -> KeyedBatch:
        """Wrap rows derived from ``frame`` without checkpointing, keeping the full batch's row count and metrics."""
        batch = copy(self)
        batch.frame = df
        return batch

    def subset(self, df: DataFrame, **metrics: Column) -> KeyedBatch:
        """Create a checkpointed batch that reuses this batch's Bloom filter. All its keys must be in this batch."""
        batch = KeyedBatch(df, self.key, **metrics)
        if not self._small:
            batch._sieve = self._sieve
        return batch

    def matches_in(self, target: DataFrame, prune: bool = True) -> DataFrame:
        """Return target rows whose key is in the batch. Disable ``prune`` if every file is known to have matches."""
        pruned = target.filter(self._in_ranges) if prune else target
        return (pruned if self._small else self.split(pruned)[0]).join(
            self._keys(), self.key, "left_semi"
        )

    def candidates_in(self, target: DataFrame) -> DataFrame:
        """Return target rows that may match, dropping those that can be ruled out without a shuffle."""
        return self.split(target.filter(self._in_ranges))[0]

    def split(self, target: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split target rows into possible matches and definite non-matches, without a shuffle."""
        if self._small:
            return target.join(self._keys(), self.key, "left_semi"), self.others_in(
                target
            )
        return self._sieve.split(
            target,
            xxhash64(col(self.key).try_cast(self.frame.schema[self.key].dataType)),
        )

    def others_in(self, target: DataFrame) -> DataFrame:
        """Return target rows whose key is not in the batch."""
        return target.join(self._keys(), self.key, "left_anti")

    def split_others(self, target: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``others_in`` in two parts: rows that need a shuffle to rule out a match, and rows that do not.

        With a small batch no rows need a shuffle, so ``target`` is scanned only once.
        """
        candidates, unmatched = self.split(target)
        return (
            candidates.limit(0) if self._small else self.others_in(candidates)
        ), unmatched

    def beside(self, target: DataFrame) -> DataFrame:
        """Left-join the batch to ``target``, whose rows must be unique by key and no wider than the batch's."""
        return self.frame.join(self._counterparts(target), self.key, "left")

    def absent_from(self, target: DataFrame) -> DataFrame:
        """Return batch rows whose key is not in ``target``. Target keys must be unique."""
        target_keys = self._counterparts(target.select(self.key))
        return self.frame.join(
            target_keys if self._small else pin(target_keys).for_join(),
            self.key,
            "left_anti",
        )

    def _keys(self) -> DataFrame:
        keys = self.frame.select(self.key)
        return broadcast(keys) if self._small else keys

    @cached_property
    def _sieve(self) -> BloomFilter:
        return BloomFilter(self.frame, xxhash64(self.key))

    @cached_property
    def _in_ranges(self) -> Column:
        """A range predicate covering the batch's keys.

        Keys are bucketed by where they first differ from a sample key, so ranges widen with distance from it.
        """
        sample_key = self.metrics["_typical"] or ""
        prefixes = transform(
            sequence(lit(0), lit(len(sample_key))), lambda n: left(lit(sample_key), n)
        )
        first_diff_pos = size(
            F.filter(prefixes, lambda prefix: self._spelling.startswith(prefix))
        )
        bucket = left(self._spelling, first_diff_pos + 1)
        bucket_bounds = (
            self.frame.dropna(subset=self.key)
            .groupBy(bucket)
            .agg(F.min(self.key), F.max(self.key))
        )
        ranges = sorted(
            tuple(row[1:])
            for row in bucket_bounds.limit(_MAX_CANDIDATE_RANGES + 1).collect()
        )
        if len(ranges) > _MAX_CANDIDATE_RANGES:
            ranges = [(self.metrics["_lowest"], self.metrics["_highest"])]
        return reduce(
            or_,
            (col(self.key).between(*bounds) for bounds in _merge_ranges(ranges)),
            lit(False),
        )

    def _counterparts(self, target: DataFrame) -> DataFrame:
        """Return the target rows to join. A small batch has at most one match per row, so they can be broadcast."""
        candidates = self.candidates_in(target)
        return broadcast(candidates) if self._small else candidates


def _merge_ranges(ranges: list[tuple]) -> list[tuple]:
    """Merge sorted ranges into at most ``MAX_KEY_RANGES`` covering ranges, splitting at the widest gaps."""

    def key_to_int(key: str | int) -> int:
        if isinstance(key, int):
            return key
        return int.from_bytes(
            key.encode()[:_COMPARED_CHARACTERS].ljust(_COMPARED_CHARACTERS, b"\0"),
            "big",
        )

    def gap_before(index: int) -> int:
        return key_to_int(ranges[index][0]) - key_to_int(ranges[index - 1][1])

    split_points = sorted(range(1, len(ranges)), key=gap_before, reverse=True)[
        : MAX_KEY_RANGES - 1
    ]
    groups = (
        ranges[start:stop]
        for start, stop in pairwise(sorted({0, *split_points, len(ranges)}))
    )
    return [(group[0][0], max(upper for _, upper in group)) for group in groups]
