"""Assign records to shards with weighted rendezvous hashing, using built-in Spark functions.

Each record goes to the shard with the highest score, which depends only on the record's key and the shard's id
and weight. Adding, removing or reweighting a shard therefore moves records only to or from that shard.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    ln,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from tillbook.functions.literals import literal
from tillbook.llm.corpus import let, uniform
from tillbook.operators.running import running_totals_by_slice
from tillbook.session import get_shuffle_partitions
from tillbook.sources.folders import Folder, Location, replacing

# Either a count of equally weighted shards, numbered from 0, or a mapping of shard id to weight.
ShardSpec = int | Mapping[int, float]


def shard_for_key(key: Column, shards: ShardSpec) -> Column:
    """Return the shard id for a key. Each shard's expected share of keys is proportional to its weight.

    The key is hashed as a string, so widening its type does not change its shard. Null is treated as a regular key.
    """
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "shard weights have to be finite and not negative, and one has to be above zero"
        )
    active_shards = [
        {"shard": shard, "weight": float(weight)}
        for shard, weight in weights.items()
        if weight
    ]
    candidates = literal(active_shards, "array<struct<shard: int, weight: double>>")

    def select_shard(key_hash: Column) -> Column:
        def score_shard(candidate: Column) -> Column:
            score = -candidate.weight / ln(uniform(key_hash, candidate.shard))
            return struct(score.alias("amount"), candidate.shard.alias("shard"))

        return array_max(transform(candidates, score_shard)).shard

    return let(xxhash64(key.cast("string")), select_shard)


def assign_shards(
    records: DataFrame, key: str, shards: ShardSpec, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based index within the shard in pseudorandom order.

    Each shard is numbered in parallel slices, so its size is not limited by a single task. Records with the same
    key, including null, share a shard; the ``tie_break`` columns distribute them across slices and make their
    slots deterministic. Existing ``shard`` and ``slot`` columns are replaced, and all other columns are preserved
    regardless of type. Empty input returns no rows.
    """
    sort_hash = xxhash64(key, *tie_break)
    slice_bits = get_shuffle_partitions(records.sparkSession).bit_length()
    passthrough_cols = [
        f"`{name.replace('`', '``')}`" for name in records.drop("shard", "slot").columns
    ]
    sharded = records.select(
        struct(*passthrough_cols).alias("record"),
        shard_for_key(col(key), shards).alias("shard"),
        shiftright(sort_hash, 64 - slice_bits).alias("slice"),
        struct(sort_hash, col(key), *tie_break).alias("order"),
    )
    numbered = running_totals_by_slice(
        sharded, ["shard"], "slice", ["order"], {"records": lit(1)}
    )
    return numbered.select(
        "record.*", "shard", (col("running_records") - 1).alias("slot")
    )


def moves(
    records: DataFrame, key: str, before: ShardSpec, after: ShardSpec
) -> DataFrame:
    """Return the records reassigned by resharding, with ``from_shard`` and ``to_shard`` columns."""
    assigned = records.withColumns(
        {
            "from_shard": shard_for_key(col(key), before),
            "to_shard": shard_for_key(col(key), after),
        }
    )
    return assigned.filter(col("from_shard") != col("to_shard"))


def write_shards(
    records: DataFrame, key: str, shards: ShardSpec, path: Location
) -> None:
    """Overwrite ``path`` with one ``shard=<id>`` Parquet partition per shard. Large shards span multiple files."""
    sharded = records.withColumn("shard", shard_for_key(col(key), shards)).hint(
        "rebalance", "shard"
    )
    with replacing(Folder(records.sparkSession, path)) as staging:
        sharded.write.partitionBy("shard").parquet(staging.path)
