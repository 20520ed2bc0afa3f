"""Measures shared by all reports. Larger expressions are cached because building them takes many JVM calls."""

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from tillbook.functions.money import ratio, rounded_ratio, sum_cents, to_amount
from tillbook.operators.metrics import Metrics, group_metrics
from tillbook.session import run_concurrently
from tillbook.workspace import pin


def sales_metrics(sales: DataFrame) -> Metrics:
    """Return aggregate expressions for ``cents``, ``orders``, ``units_sold``, ``first_date`` and ``last_date``.

    All five can be re-aggregated, so ``sales`` may be the sales table or a finer-grained summary, which lets
    several reports share one scan. Spark prunes unused aggregates and their input columns.
    """
    return (
        _metrics_from_summaries() if "cents" in sales.columns else _metrics_from_sales()
    )


@cache
def _metrics_from_sales() -> Metrics:
    return {
        "cents": sum_cents(col("total_spent")),
        "units_sold": F.sum("quantity"),
        "orders": count("*"),
        "first_date": F.min("transaction_date"),
        "last_date": F.max("transaction_date"),
    }


@cache
def _metrics_from_summaries() -> Metrics:
    return {
        "cents": F.sum("cents"),
        "units_sold": F.sum("units_sold"),
        "orders": zeroifnull(F.sum("orders")),
        "first_date": F.min("first_date"),
        "last_date": F.max("last_date"),
    }


def summarize(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate the shared measures by ``keys``, or into a single row if no keys are given."""
    return group_metrics(sales, keys, sales_metrics(sales))


def compute_shared_summaries(
    sales: DataFrame, *groupings: Sequence[str]
) -> list[DataFrame]:
    """Concurrently compute and checkpoint one summary per grouping, for reuse across reports."""
    checkpoint_tasks = (partial(pin, summarize(sales, *keys)) for keys in groupings)
    return [
        checkpoint.frame
        for checkpoint in run_concurrently(sales.sparkSession, *checkpoint_tasks)
    ]


def revenue(name: str = "revenue") -> Column:
    """Return the exact revenue column for a summary."""
    return to_amount(col("cents")).alias(name)


def avg_order_value() -> Column:
    """Return the unrounded average order value column for a summary."""
    return ratio(col("cents"), col("orders") * 100).alias("avg_order_value")


@cache
def rounded_order_value() -> Column:
    """Return the average order value column for a summary, rounded to cents."""
    return rounded_ratio(col("cents"), col("orders") * 100).alias("avg_order_value")


def purchase_date_aggregates() -> list[Column]:
    """Return the first and last purchase date columns for a customer summary."""
    return [
        col("first_date").alias("first_purchase"),
        col("last_date").alias("last_purchase"),
    ]
