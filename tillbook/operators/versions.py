"""Change detection and version numbering for keys with any number of records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    first,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillbook.operators.metrics import group_metrics
from tillbook.workspace import pin


def number_versions(
    df: DataFrame, key: str, order_by: str, tracked_cols: Sequence[str], start_col: str
) -> DataFrame:
    """Drop rows whose ``tracked_cols`` are unchanged, and add a 1-based ``version`` and ``next_<start_col>`` per key.

    ``order_by`` must be unique within a key, and nulls sort first. Rows are range-partitioned, so only a
    partition's first and last keys can span partitions. One summary row for each carries state across the boundary.
    """
    partitioned = df.repartitionByRange(key, order_by).withColumn(
        "_slice", spark_partition_id()
    )
    local_window = Window.partitionBy("_slice", key).orderBy(order_by)
    state = struct(*tracked_cols)
    start = struct(order_by, start_col)
    flag_cols = {
        "_opens": row_number().over(local_window) == 1,
        "_changes": lag(state).over(local_window) != state,
    }
    position_cols = {
        "_place": row_number().over(local_window),
        "_next": lead(start).over(local_window),
    }
    # Each action resamples the range boundaries, so materialize the partitions before reading them twice.
    candidates = pin(
        partitioned.withColumns(flag_cols)
        .filter("_opens OR _changes")
        .withColumns(position_cols)
    ).frame

    boundary_keys = explode(array_distinct(array(F.min(key), F.max(key))))
    boundary_rows = candidates.join(
        broadcast(candidates.groupBy("_slice").agg(boundary_keys.alias(key))),
        ["_slice", key],
    )
    aggregations = {
        "opening": F.min(struct(start.alias("start"), state.alias("state"))),
        "closing": F.max(struct(start.alias("start"), state.alias("state"))),
        "changes": count_if("_changes"),
        "first_change": F.min(when(col("_changes"), start)),
    }
    key_window = Window.partitionBy(key).orderBy("_slice")
    boundary_summary = group_metrics(
        boundary_rows, ["_slice", key], aggregations
    ).withColumn(
        "_continues",
        lag("closing.state").over(key_window).eqNullSafe(col("opening.state")),
    )
    version_count = col("changes") + (~col("_continues")).cast("int")
    first_start = when(col("_continues"), col("first_change")).otherwise(
        col("opening.start")
    )
    offsets = boundary_summary.select(
        "_slice",
        key,
        "_continues",
        (F.sum(version_count).over(key_window) - version_count).alias("_before"),
        first(first_start, ignorenulls=True)
        .over(key_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("_after"),
    )

    joined = candidates.join(broadcast(offsets), ["_slice", key], "left")
    return joined.filter("if(_opens, _continues IS NOT TRUE, _changes)").select(
        *df.columns,
        (
            zeroifnull("_before")
            + col("_place")
            - zeroifnull(col("_continues").cast("int"))
        ).alias("version"),
        coalesce("_next", "_after")[start_col].alias(f"next_{start_col}"),
    )
