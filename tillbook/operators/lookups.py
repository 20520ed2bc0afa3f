"""Lookup-based imputation: build a lookup from rows that have a value (donors) and use it to fill nulls."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, min_by, when
from pyspark.sql.types import DoubleType

from tillbook.functions.money import price_key
from tillbook.operators.columns import all_not_null
from tillbook.operators.joins import Lookup, lookup_join


class AsOf(NamedTuple):
    """Column names for a point-in-time lookup: an entry applies only if its ``since`` <= the row's ``until``."""

    since: str
    until: str


def _is_double(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, DoubleType)


def build_lookup(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order_by: str,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per key with the ``value`` and ``order_by`` of its first donor, and the number of ``donors``.

    Double-typed keys are rounded before grouping; otherwise two nearly equal keys would later match the same
    row and duplicate it. ``weight`` names a row count column for pre-aggregated input.
    """
    group_cols = [
        price_key(col(key)).alias(key) if _is_double(df, key) else key for key in keys
    ]
    return (
        df.filter(all_not_null([*keys, value]))
        .groupBy(*group_cols)
        .agg(
            min_by(value, order_by).alias(value),
            F.min(order_by).alias(order_by),
            (F.sum(weight) if weight else count("*")).alias("donors"),
        )
    )


def fill_by_key(
    df: DataFrame, lookup: Lookup, value: str, as_of: AsOf | None = None
) -> DataFrame:
    """Fill nulls in ``value`` from the lookup by exact key match. Non-null values are never overwritten."""
    since_cols = [col(as_of.since).alias("_since")] if as_of else []
    fill_values = replace(
        lookup,
        frame=lookup.frame.select(
            *lookup.keys, col(value).alias("_offer"), *since_cols
        ),
    )
    joined = lookup_join(df, fill_values, needed=isnull(value))
    if as_of:
        joined = joined.withColumn(
            "_offer", when(col("_since") <= col(as_of.until), col("_offer"))
        )
    return joined.select(
        *(
            coalesce(name, "_offer").alias(name) if name == value else name
            for name in df.columns
        )
    )


def fill_by_composite_key(
    df: DataFrame, lookup: Lookup, value: str, as_of: AsOf | None = None
) -> DataFrame:
    """Like ``fill_by_key``, but round double-typed join keys the same way as ``build_lookup``."""
    aliases = {key: f"_rounded_{key}" for key in lookup.keys if _is_double(df, key)}
    rounded_keys = {
        alias: when(isnull(value), price_key(col(key)))
        for key, alias in aliases.items()
    }
    renamed_lookup = replace(
        lookup,
        frame=lookup.frame.withColumnsRenamed(aliases),
        keys=[aliases.get(key, key) for key in lookup.keys],
    )
    return fill_by_key(df.withColumns(rounded_keys), renamed_lookup, value, as_of).drop(
        *rounded_keys
    )
