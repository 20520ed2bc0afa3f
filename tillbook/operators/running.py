"""Running totals and row numbers over groups of any size.

A standard window processes each group in a single task. Here, each group is split into ordered slices. Only
the slice subtotals are accumulated across the group, giving each slice the offset for its own running total.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, first, lit, spark_partition_id

from tillbook.workspace import pin

SLICE = "_slice"


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and the group's ``total_<name>`` for each measure."""
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        SLICE, spark_partition_id()
    )
    # Each action resamples the range boundaries, so materialize the partitions before reading them twice.
    return running_totals_by_slice(
        pin(partitioned).frame, group_cols, SLICE, order_by, measures
    ).drop(SLICE)


def running_totals_by_slice(
    df: DataFrame,
    group_cols: Sequence[str],
    slice_col: str,
    order_by: Sequence[str | Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute ``running_totals`` when ``slice_col`` already splits the rows into ordered ranges of bounded size."""
    increment_cols = {name: f"_step_{name}" for name in measures}
    rows = df.withColumns(
        {
            "_opening": lit(False),
            **{increment_cols[name]: expr for name, expr in measures.items()},
        }
    )

    slice_totals = rows.groupBy(*group_cols, slice_col).agg(
        *(F.sum(col).alias(col) for col in increment_cols.values())
    )
    group_window = Window.partitionBy(*group_cols).orderBy(slice_col)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = slice_totals.select(
        *group_cols,
        slice_col,
        lit(True).alias("_opening"),
        *(
            F.sum(col).over(full_window).alias(f"total_{name}")
            for name, col in increment_cols.items()
        ),
        *(
            F.sum(col).over(preceding_window).alias(col)
            for col in increment_cols.values()
        ),
    )

    running_window = (
        Window.partitionBy(*group_cols, slice_col)
        .orderBy(desc("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    accumulated = rows.unionByName(offsets, allowMissingColumns=True).select(
        *df.columns,
        "_opening",
        *(
            F.sum(col).over(running_window).alias(f"running_{name}")
            for name, col in increment_cols.items()
        ),
        *(
            first(f"total_{name}").over(running_window).alias(f"total_{name}")
            for name in increment_cols
        ),
    )
    return accumulated.filter(~F.col("_opening")).drop("_opening")
