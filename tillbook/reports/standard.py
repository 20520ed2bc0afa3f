"""The nine standard reports. Each result is sorted for presentation, with ties broken by the grouping key."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, year

from tillbook.functions.money import rounded_ratio
from tillbook.operators.metrics import (
    period_cutoff,
    period_growth,
    share_of_total,
    sort_rows,
    top_k,
    total_and_segments,
)
from tillbook.reports.measures import (
    purchase_date_aggregates,
    revenue,
    rounded_order_value,
    sales_metrics,
    compute_shared_summaries,
    summarize,
)
from tillbook.schema import PRODUCT_KEY

ALL_ORDERS = "All orders"


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue."""
    return top_k(summarize(sales, *PRODUCT_KEY), "cents", k, PRODUCT_KEY).select(
        *PRODUCT_KEY, revenue(), "units_sold", "orders"
    )


def bottom_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the bottom ``k`` products by revenue, as candidates to delist, reprice or promote."""
    bottom_k = top_k(
        summarize(sales, *PRODUCT_KEY), "cents", k, PRODUCT_KEY, ascending=True
    )
    return bottom_k.select(*PRODUCT_KEY, revenue(), "units_sold", "orders")


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Return revenue, order count and units sold for each month with sales, including an incomplete last month."""
    return (
        summarize(sales, "year_month")
        .select("year_month", revenue(), "orders", "units_sold")
        .orderBy("year_month")
    )


def category_sales(sales: DataFrame) -> DataFrame:
    """Return revenue, order count, average order value and share of total revenue per category."""
    category_totals = summarize(sales, "category")
    shares = share_of_total(
        category_totals, "cents", "revenue_share_pct", rounded_ratio, few_groups=True
    )
    return sort_rows(shares, desc("cents"), ["category"]).select(
        "category", revenue(), "orders", rounded_order_value(), "revenue_share_pct"
    )


def top_customers(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` customers by lifetime spend, with their first and last purchase dates."""
    return top_k(summarize(sales, "customer_id"), "cents", k, ["customer_id"]).select(
        "customer_id",
        revenue("lifetime_spend"),
        "orders",
        rounded_order_value(),
        *purchase_date_aggregates()
    )


def average_order_value(sales: DataFrame) -> DataFrame:
    """Return the overall average order value, followed by the average for each sales channel."""
    channel_totals = summarize(sales, "location")
    segments = total_and_segments(
        channel_totals, "location", sales_metrics(channel_totals), ALL_ORDERS
    )
    return sort_rows(segments, desc("is_total"), ["segment"]).select(
        "segment", "orders", rounded_order_value()
    )


def yearly_growth(sales: DataFrame, before: date | None = None) -> DataFrame:
    """Return revenue and growth for each year that is complete as of ``before`` (default: the end of the data)."""
    yearly_totals = summarize(sales, "year")
    full_years = yearly_totals.filter(
        col("year") < year(period_cutoff(yearly_totals, "last_date", "year", before))
    )
    growth = period_growth(full_years, "year", "cents", divide=rounded_ratio)
    return growth.select("year", revenue(), "orders", "growth_pct").orderBy("year")


def discount_impact(sales: DataFrame) -> DataFrame:
    """Return average order value and quantity per discount status (Yes, No or Unknown)."""
    discount_metrics = summarize(sales, "discount_applied").select(
        "discount_applied",
        "orders",
        rounded_order_value(),
        rounded_ratio(col("units_sold"), col("orders")).alias("avg_quantity"),
    )
    return sort_rows(discount_metrics, desc("avg_order_value"), ["discount_applied"])


def payment_mix(sales: DataFrame) -> DataFrame:
    """Return order count, share of total orders and revenue per payment method."""
    payment_totals = summarize(sales, "payment_method")
    shares = share_of_total(
        payment_totals, "orders", "order_share_pct", rounded_ratio, few_groups=True
    )
    return sort_rows(shares, desc("orders"), ["payment_method"]).select(
        "payment_method", "orders", "order_share_pct", revenue()
    )


def build_standard_reports(
    sales: DataFrame, before: date | None = None
) -> dict[str, DataFrame]:
    """Build all nine reports, keyed by name, from four column-pruned scans: by product, month, segment and customer."""
    product_totals, monthly_totals, segment_totals = compute_shared_summaries(
        sales,
        PRODUCT_KEY,
        ["year", "year_month"],
        ["category", "location", "payment_method", "discount_applied"],
    )
    return {
        "top_products": top_products(product_totals),
        "monthly_trend": monthly_trend(monthly_totals),
        "category_sales": category_sales(segment_totals),
        "top_customers": top_customers(sales),
        "average_order_value": average_order_value(segment_totals),
        "bottom_products": bottom_products(product_totals),
        "yearly_growth": yearly_growth(monthly_totals, before),
        "discount_impact": discount_impact(segment_totals),
        "payment_mix": payment_mix(segment_totals),
    }
