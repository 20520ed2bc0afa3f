"""Customer revenue concentration, ranking and cohort retention reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least, lit, min_by

from tillbook.functions.dates import month_index, month_start, year_month
from tillbook.functions.money import percent, to_amount
from tillbook.operators.metrics import (
    group_metrics,
    scalar_aggregate,
    table_totals,
    top_k,
)
from tillbook.operators.running import running_totals
from tillbook.reports.measures import purchase_date_aggregates, revenue, summarize


def customer_concentration(sales: DataFrame, k: int = 5) -> DataFrame:
    """Compare the top ``k`` customers' revenue share with their share under a uniform distribution."""
    customers = summarize(sales, "customer_id")
    totals = table_totals(
        customers, {"customers": count("*"), "cents": F.sum("cents")}
    ).withColumns(
        {
            "top_customers": least("customers", lit(k)),
            "top_cents": scalar_aggregate(
                top_k(customers, "cents", k, ["customer_id"]), F.sum("cents")
            ),
        }
    )
    return totals.select(
        "customers",
        "top_customers",
        to_amount(col("top_cents")).alias("top_revenue"),
        revenue(),
        percent(col("top_cents"), col("cents")).alias("top_share_pct"),
        percent(col("top_customers"), col("customers")).alias("even_share_pct"),
    )


def customer_ranking(sales: DataFrame) -> DataFrame:
    """Rank customers by spend, with individual and cumulative revenue share."""
    customers = summarize(sales, "customer_id").drop("units_sold")
    ranked_df = running_totals(
        customers,
        [],
        [desc("cents"), "customer_id"],
        {"customers": lit(1), "cents": col("cents")},
    )
    return ranked_df.select(
        "customer_id",
        col("running_customers").alias("place"),
        revenue("lifetime_spend"),
        "orders",
        *purchase_date_aggregates(),
        percent(col("cents"), col("total_cents")).alias("share_pct"),
        percent(col("running_cents"), col("total_cents")).alias("cumulative_share_pct"),
    )


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month.

    Sales are pre-aggregated to one row per customer and month. This limits window skew from the
    walk-in account and makes each row count a distinct customer count.
    """
    customer_months = summarize(
        sales, "customer_id", month_index(col("transaction_date")).alias("visit_month")
    )
    cohort_activity = customer_months.withColumn(
        "first_month", F.min("visit_month").over(Window.partitionBy("customer_id"))
    )
    cohort_months = group_metrics(
        cohort_activity,
        ["first_month", "visit_month"],
        {"customers": count("*"), "cents": F.sum("cents")},
    )
    cohort_size = min_by("customers", "visit_month").over(
        Window.partitionBy("first_month")
    )
    return cohort_months.withColumn("cohort_size", cohort_size).select(
        year_month(month_start(col("first_month"))).alias("cohort"),
        (col("visit_month") - col("first_month")).alias("months_since"),
        "customers",
        "cohort_size",
        percent(col("customers"), col("cohort_size")).alias("retention_pct"),
        revenue(),
    )
