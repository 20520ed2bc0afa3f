"""Trend and seasonality reports. Windows run over one row per day, month or year, so their partitions stay small."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    day,
    desc,
    lit,
    month,
    rank,
    trunc,
    year,
)

from tillbook.functions.dates import year_month
from tillbook.functions.money import percent, ratio
from tillbook.operators.metrics import (
    scalar_aggregate,
    period_cutoff,
    period_growth,
    stack_rows,
)
from tillbook.reports.measures import revenue, summarize

GRAINS = ("month", "year")


def complete_months(sales: DataFrame, before: date | None = None) -> DataFrame:
    """Summarize months that are complete as of ``before`` (by default, the end of the data) and add ``month_start``."""
    months = summarize(sales, "year_month")
    complete_df = months.filter(
        col("year_month")
        < year_month(period_cutoff(months, "last_date", "month", before))
    )
    return complete_df.withColumn(
        "month_start", concat("year_month", lit("-01")).cast("date")
    )


def complete_period_totals(sales: DataFrame) -> DataFrame:
    """Return orders and revenue for each complete month and year, with the ``cutoff`` inferred from the data."""
    days = summarize(sales, "transaction_date")
    days_with_cutoff = days.withColumn(
        "first_open_day",
        date_add(F.max("transaction_date").over(Window.partitionBy()), 1),
    )
    grains = {
        grain: {
            "period_start": trunc("transaction_date", grain),
            "cutoff": trunc("first_open_day", grain),
        }
        for grain in GRAINS
    }
    complete_df = days_with_cutoff.select("*", stack_rows("grain", grains)).filter(
        "transaction_date < cutoff"
    )
    period_keys = ("grain", "period_start", "cutoff")
    return summarize(complete_df, *period_keys).select(
        *period_keys, "orders", revenue()
    )


def trend_vs_average(
    sales: DataFrame, highlight_month: int = 1, before: date | None = None
) -> DataFrame:
    """Compare each complete month's revenue with the monthly average, flagging one calendar month as ``highlighted``."""
    global_window = Window.partitionBy()
    months = complete_months(sales, before).withColumns(
        {
            "months": count("*").over(global_window),
            "all_cents": F.sum("cents").over(global_window),
        }
    )
    month_count = col("months")
    total_cents = col("all_cents")
    return months.select(
        "year_month",
        "month_start",
        revenue(),
        ratio(total_cents, month_count * 100).alias("mean_revenue"),
        percent(col("cents") * month_count - total_cents, total_cents).alias(
            "vs_mean_pct"
        ),
        (month("month_start") == highlight_month).alias("highlighted"),
    ).orderBy("year_month")


def month_seasonality(sales: DataFrame, before: date | None = None) -> DataFrame:
    """Compare each calendar month's mean revenue with the mean of all other complete months."""
    calendar_months = (
        complete_months(sales, before)
        .groupBy(month("month_start").alias("month"))
        .agg(count("*").alias("years"), F.sum("cents").alias("cents"))
    )

    def sum_other_months(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy()) - col(column)

    means = calendar_months.select(
        "month",
        "years",
        ratio(col("cents"), col("years") * 100).alias("mean_revenue"),
        ratio(sum_other_months("cents"), sum_other_months("years") * 100).alias(
            "other_mean_revenue"
        ),
    )
    lift = (ratio(col("mean_revenue"), col("other_mean_revenue")) - 1) * 100
    return means.withColumn("lift_pct", lift).orderBy("month")


def peak_months(sales: DataFrame, k: int = 2, before: date | None = None) -> DataFrame:
    """Return each year's top ``k`` complete months by revenue, with yearly and overall ranks. Ties share a rank."""
    months = complete_months(sales, before).withColumn("year", year("month_start"))
    ranked_df = months.withColumn(
        "rank_overall", rank().over(Window.orderBy(desc("cents")))
    ).withColumn(
        "rank_in_year", rank().over(Window.partitionBy("year").orderBy(desc("cents")))
    )
    top_months = ranked_df.filter(col("rank_in_year") <= k).orderBy(
        "year", "rank_in_year", "year_month"
    )
    return top_months.select(
        "year", "year_month", revenue(), "rank_in_year", "rank_overall"
    )


def year_to_date_growth(sales: DataFrame) -> DataFrame:
    """Return year-to-date revenue and growth per category, cutting each year off at the latest sale's month and day."""

    def to_month_day(date_col: Column) -> Column:
        return month(date_col) * 100 + day(date_col)

    transaction_date = col("transaction_date")
    ytd_sales = sales.filter(
        to_month_day(transaction_date)
        <= scalar_aggregate(sales, to_month_day(F.max(transaction_date)))
    )
    ytd_totals = summarize(ytd_sales, "category", year(transaction_date).alias("year"))
    growth = period_growth(ytd_totals, "year", "cents", within=["category"])
    return growth.select("category", "year", revenue(), "orders", "growth_pct")
