"""Sales dashboard metrics, in a format independent of the charting tool."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, month

from tillbook.functions.money import rounded_ratio
from tillbook.operators.columns import exclude_labels
from tillbook.operators.metrics import table_totals
from tillbook.reports.measures import (
    revenue,
    rounded_order_value,
    sales_metrics,
    compute_shared_summaries,
    summarize,
)
from tillbook.reports.periods import complete_months
from tillbook.reports.standard import top_products
from tillbook.schema import UNKNOWN


def _build_panel(
    df: DataFrame, label: Column, amount: Column, *order_by: str | Column
) -> DataFrame:
    """Build a panel with one numbered row per chart data point."""
    highlighted = col("highlighted") if "highlighted" in df.columns else lit(False)
    panel_df = df.withColumns(
        {"label": label, "amount": amount.cast("double"), "highlighted": highlighted}
    )
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return panel_df.select(
        row_number.alias("place"), "label", "amount", "highlighted"
    ).orderBy("place")


def dashboard_panels(
    sales: DataFrame, before: date | None = None, highlight_month: int = 1
) -> dict[str, DataFrame]:
    """Build the dashboard panels, keyed by name, using three table scans.

    Each panel has the columns ``place``, ``label``, ``amount`` and ``highlighted``. The two monthly panels
    exclude months that are incomplete as of ``before`` (by default, the end of the data).
    """
    monthly_summary, rollup = compute_shared_summaries(
        sales, ["year_month"], ["category", "location", "discount_applied"]
    )
    months = complete_months(monthly_summary, before).withColumn(
        "highlighted", month("month_start") == highlight_month
    )
    monthly_average = months.agg(
        rounded_ratio(F.sum("cents"), count("*") * 100).alias("mean")
    )
    discount_summary = exclude_labels(
        summarize(rollup, "discount_applied"), "discount_applied", [UNKNOWN]
    )
    by_amount_desc = (desc("amount"), "label")
    return {
        "top_products": _build_panel(
            top_products(sales),
            col("item"),
            col("revenue"),
            *by_amount_desc,
            "category"
        ),
        "monthly_revenue": _build_panel(months, col("year_month"), revenue(), "label"),
        "monthly_average": _build_panel(
            monthly_average, lit("Average"), col("mean"), "label"
        ),
        "category_revenue": _build_panel(
            summarize(rollup, "category"), col("category"), revenue(), *by_amount_desc
        ),
        "channel_order_value": _build_panel(
            summarize(rollup, "location"),
            col("location"),
            rounded_order_value(),
            "label",
        ),
        "discount_order_value": _build_panel(
            discount_summary,
            col("discount_applied"),
            rounded_order_value(),
            *by_amount_desc
        ),
        "headline": _build_panel(
            summarize(rollup), lit("Orders"), col("orders"), "label"
        ),
    }


def kpi_summary(sales: DataFrame) -> DataFrame:
    """Return the overall sales KPIs as a single row."""
    distinct_columns = {
        "customers": "customer_id",
        "items": "item",
        "categories": "category",
    }
    distinct_counts = {
        name: count_distinct(column) for name, column in distinct_columns.items()
    }
    return table_totals(sales, {**sales_metrics(sales), **distinct_counts}).select(
        "orders",
        revenue(),
        rounded_order_value(),
        *distinct_counts,
        "first_date",
        "last_date"
    )
