"""Aggregation, share-of-total, growth and ranking operators used by all reports."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    date_add,
    desc,
    inline,
    lag,
    lit,
    row_number,
    struct,
    trunc,
)

from tillbook.functions.money import ratio
from tillbook.workspace import pin

Metrics = Mapping[str, Column]
Divide = Callable[[Column, Column], Column]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def stack_rows(label: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator column that unpivots a row into one row per entry, with the entry's name in ``label``."""
    return inline(
        array(
            *(
                struct(lit(name).alias(label), *alias_columns(row))
                for name, row in rows.items()
            )
        )
    )


def group_metrics(
    df: DataFrame, keys: Sequence[str | Column], metrics: Metrics
) -> DataFrame:
    """Return one row per group with the named aggregates."""
    return df.groupBy(*keys).agg(*alias_columns(metrics))


def table_totals(df: DataFrame, metrics: Metrics) -> DataFrame:
    """Compute the named aggregates over all rows. Always returns one row, even for empty input."""
    return df.agg(*alias_columns(metrics))


def total_and_segments(
    df: DataFrame, key: str, metrics: Metrics, total_label: str
) -> DataFrame:
    """Return one ``segment`` row per value of ``key``, plus a labelled total row flagged by ``is_total``.

    A rollup would omit the total row for empty input.
    """
    total = table_totals(df, metrics).withColumns(
        {"segment": lit(total_label), "is_total": lit(True)}
    )
    segments = group_metrics(df, [col(key).alias("segment")], metrics).withColumn(
        "is_total", lit(False)
    )
    return segments.unionByName(total)


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery, which is computed once and needs no join."""
    return df.agg(aggregate).scalar()


def share_of_total(
    groups: DataFrame,
    measure: str,
    output_col: str,
    divide: Divide = ratio,
    few_groups: bool = False,
) -> DataFrame:
    """Add each group's ``measure`` as a percentage of the grand total, evaluating ``groups`` only once.

    The total is computed while the groups are checkpointed. For low-cardinality groupings, such as categories
    or payment methods, ``few_groups`` uses a window instead and keeps the plan lazy.
    """
    if few_groups:
        with_total = groups.withColumn(
            "_total", F.sum(measure).over(Window.partitionBy())
        )
    else:
        pinned = pin(groups, total=F.sum(measure))
        with_total = pinned.frame.withColumn("_total", lit(pinned.metrics["total"]))
    return with_total.withColumn(
        output_col, divide(col(measure) * 100, col("_total"))
    ).drop("_total")


def period_growth(
    df: DataFrame,
    period_col: str,
    measure: str,
    within: Sequence[str] = (),
    divide: Divide = ratio,
) -> DataFrame:
    """Add ``previous_period`` and ``growth_pct``, relative to the nearest earlier period that has a row.

    ``df`` has one row per period and ``within`` group, so the number of periods bounds each window partition.
    """
    window = Window.partitionBy(*within).orderBy(period_col)
    lagged = df.withColumns(
        {
            "previous_period": lag(period_col).over(window),
            "_previous": lag(measure).over(window),
        }
    )
    previous = col("_previous")
    return lagged.withColumn(
        "growth_pct", divide((col(measure) - previous) * 100, previous)
    ).drop("_previous")


def period_cutoff(
    df: DataFrame, date_col: str, grain: str, before: date | None = None
) -> Column:
    """Truncate ``before`` (by default, the day after the latest date) to the start of its ``'month'`` or ``'year'``."""
    exclusive_end = (
        lit(before) if before else date_add(scalar_aggregate(df, F.max(date_col)), 1)
    )
    return trunc(exclusive_end, grain)


def filter_complete_periods(
    df: DataFrame, date_col: str, grain: str, before: date | None = None
) -> DataFrame:
    """Drop the incomplete last month or year, which would look like a decline next to complete periods."""
    return df.filter(col(date_col) < period_cutoff(df, date_col, grain, before))


def sort_rows(df: DataFrame, by: str | Column, tie_break: Sequence[str]) -> DataFrame:
    """Sort all rows. ``tie_break`` makes the order deterministic and lets equal values span several partitions."""
    return df.orderBy(by, *tie_break)


def sort_rows_unstable(
    df: DataFrame, by: Sequence[str], spread_by: Sequence[str] = ()
) -> DataFrame:
    """Sort all rows without breaking ties, which is much faster.

    ``spread_by`` names unique columns used only for range partitioning, so that a heavily skewed
    value does not end up in a single task and file.
    """
    return df.repartitionByRange(*by, *spread_by).sortWithinPartitions(*by)


def top_k(
    df: DataFrame,
    measure: str,
    k: int,
    tie_break: Sequence[str],
    ascending: bool = False,
) -> DataFrame:
    """Return the top or bottom ``k`` rows in order. Each task keeps ``k`` candidates, avoiding a full sort."""
    return sort_rows(df, asc(measure) if ascending else desc(measure), tie_break).limit(
        k
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], measure: str, k: int, tie_break: Sequence[str]
) -> DataFrame:
    """Return each group's top ``k`` rows, ranked by ``place``. Spark limits each group to ``k`` before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(desc(measure), *tie_break)
    return df.withColumn("place", row_number().over(window)).filter(col("place") <= k)
