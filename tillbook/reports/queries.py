"""Entry points that run each report on the sales ledger in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.reports import (
    bridge,
    customers,
    dashboard,
    periods,
    products,
    segments,
    standard,
)
from tillbook.settings import BASELINE_SEGMENTS, OPEN_YEAR_START
from tillbook.sources.datasets import sales_ledger
from tillbook.sources.tables import save
from tillbook.workspace import new_output_folder


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return standard.top_products(sales_ledger(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and units per month."""
    return standard.monthly_trend(sales_ledger(spark, data_dir))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders, average order value and revenue share per category."""
    return standard.category_sales(sales_ledger(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by total spend."""
    return standard.top_customers(sales_ledger(spark, data_dir))


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value overall and per channel."""
    return standard.average_order_value(sales_ledger(spark, data_dir))


def bottom_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten products by revenue."""
    return standard.bottom_products(sales_ledger(spark, data_dir))


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and growth for each complete year."""
    return standard.yearly_growth(sales_ledger(spark, data_dir), OPEN_YEAR_START)


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value and quantity per discount status."""
    return standard.discount_impact(sales_ledger(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, order share and revenue per payment method."""
    return standard.payment_mix(sales_ledger(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall sales KPIs as a single row."""
    return dashboard.kpi_summary(sales_ledger(spark, data_dir))


def complete_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders and revenue for each month and year that is complete as of the end of the data."""
    return periods.complete_period_totals(sales_ledger(spark, data_dir))


def trend_vs_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each complete month's revenue with the monthly average, flagging January."""
    trend = periods.trend_vs_average(
        sales_ledger(spark, data_dir), highlight_month=1, before=OPEN_YEAR_START
    )
    return trend.withColumnRenamed("highlighted", "is_january")


def month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each calendar month's mean revenue with the mean of the other months."""
    return periods.month_seasonality(sales_ledger(spark, data_dir), OPEN_YEAR_START)


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two months by revenue for each complete year."""
    return periods.peak_months(sales_ledger(spark, data_dir), before=OPEN_YEAR_START)


def year_to_date_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date growth per category, using the same date range in every year."""
    return periods.year_to_date_growth(sales_ledger(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly revenue change into volume, price, new-product and lost-product effects."""
    return bridge.revenue_bridge(sales_ledger(spark, data_dir), OPEN_YEAR_START)


def segment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value per channel and per known discount status."""
    return segments.segment_comparison(sales_ledger(spark, data_dir))


def segment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift in average order value over the baseline for each discount status and channel."""
    return segments.segment_lift(sales_ledger(spark, data_dir), BASELINE_SEGMENTS)


def discount_lift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the order value lift of discounted orders per category, with its standard error."""
    return segments.discount_lift_test(sales_ledger(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the shared measures by month, category and channel, with all subtotals."""
    return segments.sales_cube(sales_ledger(spark, data_dir))


def price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean unit price of the top ten products by revenue with that of all products."""
    return products.price_premium(sales_ledger(spark, data_dir))


def price_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-category unit price rank of the top three products by revenue."""
    return products.price_rank_in_category(sales_ledger(spark, data_dir))


def price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of unit price with revenue and with orders across products."""
    return products.price_correlation(sales_ledger(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a product's modal price changed."""
    return products.price_changes(sales_ledger(spark, data_dir))


def product_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders and revenue share for the bottom ten products by revenue."""
    return products.product_tail(sales_ledger(spark, data_dir))


def product_review_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-revenue products that together account for at most 1% of category revenue."""
    return products.product_review_list(sales_ledger(spark, data_dir))


def product_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and growth per product."""
    return products.product_monthly_growth(sales_ledger(spark, data_dir))


def category_month_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items by revenue per category and month."""
    return products.category_month_leaders(sales_ledger(spark, data_dir))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top five customers' revenue share with their share under a uniform distribution."""
    return customers.customer_concentration(sales_ledger(spark, data_dir))


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend, with cumulative revenue share."""
    return customers.customer_ranking(sales_ledger(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue by month of first purchase."""
    return customers.customer_cohorts(sales_ledger(spark, data_dir))
