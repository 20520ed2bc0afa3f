"""Segment analysis by channel, discount status and category."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    equal_null,
    lag,
    lit,
    sqrt,
    var_samp,
    when,
    xxhash64,
)

from tillbook.functions.money import percent, ratio, sum_cents
from tillbook.operators.checks import all_of
from tillbook.operators.metrics import group_metrics, alias_columns, stack_rows
from tillbook.reports.measures import (
    avg_order_value,
    revenue,
    rounded_order_value,
    summarize,
)
from tillbook.schema import NO, UNKNOWN, YES
from tillbook.workspace import pin

CUBE_DIMENSIONS = ("year_month", "category", "location")

# Each cube task buffers its rows once per sort, so its memory use is many times their shuffle size.
VISITS_PER_TASK = 200_000


def _aggregate_by_segment(sales: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Summarize sales by ``dimension`` and ``segment`` in a single scan, regardless of the number of dimensions."""
    unpivot_expr = stack_rows(
        "dimension",
        {name: {"segment": col(name).cast("string")} for name in dimensions},
    )
    return summarize(
        summarize(sales, *dimensions).select("*", unpivot_expr), "dimension", "segment"
    )


def segment_comparison(
    sales: DataFrame,
    dimensions: Sequence[str] = ("location", "discount_applied"),
    exclude: Sequence[tuple[str, str]] = (("discount_applied", UNKNOWN),),
) -> DataFrame:
    """Return average order value per segment, omitting the (dimension, segment) pairs in ``exclude``."""
    segments = _aggregate_by_segment(sales, dimensions)
    for dimension, segment in exclude:
        segments = segments.filter(
            (col("dimension") != dimension) | (col("segment") != segment)
        )
    return segments.select("dimension", "segment", "orders", rounded_order_value())


def segment_lift(sales: DataFrame, baselines: Mapping[str, str]) -> DataFrame:
    """Return each segment's revenue share and its lift in average order value over its dimension's baseline segment."""
    segments = _aggregate_by_segment(sales, list(baselines)).select(
        "dimension", "segment", "orders", "cents", avg_order_value()
    )
    baseline_map = create_map(
        *(lit(text) for pair in baselines.items() for text in pair)
    )
    mean = col("avg_order_value")
    dimension_window = Window.partitionBy("dimension")
    baseline_mean = F.max(
        when(col("segment") == baseline_map[col("dimension")], mean)
    ).over(dimension_window)
    return segments.select(
        "dimension",
        "segment",
        "orders",
        mean,
        ((ratio(mean, baseline_mean) - 1) * 100).alias("lift_pct"),
        percent(col("cents"), F.sum("cents").over(dimension_window)).alias(
            "revenue_share_pct"
        ),
    )


def discount_lift_test(sales: DataFrame) -> DataFrame:
    """Compute Welch's t-statistic per category for discounted versus undiscounted order values."""
    discount_status = col("discount_applied")
    total_spent = col("total_spent")
    agg_exprs = {}
    for suffix, label in (("yes", YES), ("no", NO)):
        amount = when(discount_status == label, total_spent)
        orders = count(amount)
        agg_exprs[f"orders_{suffix}"] = orders
        agg_exprs[f"mean_{suffix}"] = ratio(sum_cents(amount), orders * 100)
        # Merging partial variances of identical values can give a nonzero result due to floating-point error.
        variance = when(F.min(amount) < F.max(amount), var_samp(amount)).otherwise(0.0)
        agg_exprs[f"noise_{suffix}"] = when(orders > 1, variance / orders)

    category_stats = group_metrics(
        sales.filter(discount_status.isin(YES, NO)), ["category"], agg_exprs
    )
    difference = col("mean_yes") - col("mean_no")
    standard_error = sqrt(col("noise_yes") + col("noise_no"))
    t_test_exprs = {
        "difference": difference,
        "standard_error": standard_error,
        "t_statistic": ratio(difference, standard_error),
    }
    return category_stats.select(
        "category",
        "orders_yes",
        "orders_no",
        "mean_yes",
        "mean_no",
        *alias_columns(t_test_exprs),
    )


def sales_cube(
    sales: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute the shared measures and exact distinct customer counts for every subset of the dimensions.

    A distinct count under ``cube`` would replicate and shuffle each sale once per grouping set. Instead, each
    customer's first row in a group is flagged, with one flag per grouping set. The flags are additive, so only the
    finest-grained aggregates are replicated. Deduplicating by customer and dimensions first limits skew from the
    walk-in account. The partition count for the flagging step scales with the number of sales.
    """
    grouping_sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    flag_columns = {
        subset: f"first_{index}" for index, subset in enumerate(grouping_sets)
    }
    summary = pin(
        summarize(sales, *dimensions).drop("first_date", "last_date"),
        orders=F.sum("orders"),
    )
    target_partitions = math.ceil((summary.metrics["orders"] or 0) / VISITS_PER_TASK)
    min_partitions = sales.sparkSession.sparkContext.defaultParallelism
    deduplicated_df = (
        sales.select("customer_id", *dimensions)
        .distinct()
        .repartition(max(target_partitions, min_partitions), "customer_id")
    )
    flagged_df = deduplicated_df.withColumns(
        {
            flag: _is_first_customer_row(subset, dimensions)
            for subset, flag in flag_columns.items()
        }
    )
    customer_counts = group_metrics(
        flagged_df, dimensions, {flag: count_if(flag) for flag in flag_columns.values()}
    )
    base_aggregates = summary.frame.unionByName(
        customer_counts, allowMissingColumns=True
    )

    projections = {
        ",".join(subset)
        or "total": {
            **{
                name: col(name).cast("string") if name in subset else lit("All")
                for name in dimensions
            },
            "customers": col(flag),
        }
        for subset, flag in flag_columns.items()
    }
    keys = ["grouped_by", *dimensions]
    measures = ["cents", "orders", "units_sold"]
    totals = {name: F.sum(name) for name in (*measures, "customers")}
    cube = group_metrics(
        base_aggregates.select(*measures, stack_rows("grouped_by", projections)),
        keys,
        totals,
    )
    return cube.select(
        *keys, "orders", "units_sold", revenue(), avg_order_value(), "customers"
    )


def _is_first_customer_row(subset: Sequence[str], dimensions: Sequence[str]) -> Column:
    """Flag each customer's first row in each group defined by ``subset``.

    Any sort order prefixed by the subset's columns works, so subsets reuse rotations of the
    dimensions where possible: three sorts cover all eight subsets of three dimensions.
    """
    rotations = (
        [*dimensions[start:], *dimensions[:start]] for start in range(len(dimensions))
    )
    order_by = next(
        (
            rotation
            for rotation in rotations
            if set(rotation[: len(subset)]) == set(subset)
        ),
        subset,
    )
    customer_window = Window.partitionBy(
        xxhash64("customer_id"), "customer_id"
    ).orderBy(*order_by)
    return ~all_of(
        equal_null(lag(name).over(customer_window), name)
        for name in ("customer_id", *subset)
    )
