"""Approximate aggregates in bounded memory.

Each scan task builds one sketch per group. Large inputs produce too many sketches for a single task to
merge, so they are merged in two stages: first per shard of tasks, then per group.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
)

from tillbook.operators.metrics import Metrics, group_metrics

NUM_SHARDS = 512

# A frequent-items sketch with m counters has a maximum count error of _COUNTER_ERROR * row_count / m.
_COUNTER_ERROR = 3.5


def sketch_shards(
    df: DataFrame, group_cols: Sequence[str], sketches: Metrics
) -> DataFrame:
    """Compute up to ``NUM_SHARDS`` rows of partial aggregates per group, for the caller to merge."""
    sharded = df.withColumn("_shard", pmod(spark_partition_id(), lit(NUM_SHARDS)))
    return group_metrics(sharded, [*group_cols, "_shard"], sketches).drop("_shard")


def frequent_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, min_share: float
) -> DataFrame:
    """Return each group's frequent non-null values with their ``approx_rows`` and the exact ``group_rows``.

    Includes every value with at least ``min_share`` of the rows, and none with less than half that share.
    The count error is less than ``min_share / 4`` of the rows.
    """
    num_counters = lit(math.ceil(_COUNTER_ERROR / (min_share / 4)))

    def call_approx_top_k(operation: str, *args: Column) -> Column:
        return call_function(f"approx_top_k_{operation}", *args)

    shards = sketch_shards(
        df.filter(isnotnull(value_col)),
        group_cols,
        {
            "group_rows": count("*"),
            "_sketch": call_approx_top_k("accumulate", col(value_col), num_counters),
        },
    )
    merged = group_metrics(
        shards,
        group_cols,
        {
            "group_rows": F.sum("group_rows"),
            "_sketch": call_approx_top_k("combine", col("_sketch"), num_counters),
        },
    )
    candidates = inline(
        call_approx_top_k("estimate", col("_sketch"), lit(math.ceil(2 / min_share)))
    )
    estimates = merged.select(
        *group_cols, candidates.alias(value_col, "approx_rows"), "group_rows"
    )
    return estimates.filter(
        col("approx_rows") >= col("group_rows") * (0.75 * min_share)
    )
