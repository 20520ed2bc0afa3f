"""Standalone queries that each run one operator on the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import columns, lookups, metrics
from tillbook.operators.joins import Lookup
from tillbook.reports.measures import (
    revenue,
    rounded_order_value,
    sales_metrics,
    summarize,
)
from tillbook.schema import (
    NO,
    NUMBER_FIELDS,
    PRODUCT_KEY,
    TEXT_FIELDS,
    TITLE_CASE_FIELDS,
    UNKNOWN,
    UNKNOWN_ITEM,
    YES,
)
from tillbook.settings import MIXED_DATE_FORMATS
from tillbook.sources.datasets import raw_transactions, sales_ledger, till_feed


def _read_raw_fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return raw_transactions(spark, data_dir).select("row_no", *fields)


def _read_message_fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return till_feed(spark, data_dir).select("message_id", *fields)


def _ledger_lookup(
    spark: SparkSession, data_dir: str, keys: list[str], value_col: str
) -> DataFrame:
    return lookups.build_lookup(
        exclude_labels(spark, data_dir), keys, value_col, order_by="transaction_id"
    )


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim whitespace from each raw record's text fields."""
    return columns.trim_text(
        _read_raw_fields(spark, data_dir, *TEXT_FIELDS), TEXT_FIELDS
    )


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw record's category, payment method and channel to title case."""
    return columns.title_case(
        _read_raw_fields(spark, data_dir, *TITLE_CASE_FIELDS), TITLE_CASE_FIELDS
    )


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record's price, quantity and total as numbers."""
    return columns.coerce_numbers(
        _read_raw_fields(spark, data_dir, *NUMBER_FIELDS), NUMBER_FIELDS
    )


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record's date, including day-first, compact and timestamp formats."""
    return columns.coerce_dates(
        _read_raw_fields(spark, data_dir, "transaction_date"),
        ["transaction_date"],
        MIXED_DATE_FORMATS,
    )


def finalize_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each record's quantity to whole units and its total to the nearest cent."""
    return columns.finalize_numbers(
        coerce_numbers(spark, data_dir), ["quantity"], ["total_spent"]
    )


def solve_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a till message's missing price, quantity or total when the other two are present."""
    return columns.solve_product(
        _read_message_fields(spark, data_dir, *NUMBER_FIELDS), *NUMBER_FIELDS
    )


def drop_unrecoverable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop till messages with missing numeric fields that cannot be derived."""
    return columns.drop_unrecoverable(solve_product(spark, data_dir), NUMBER_FIELDS)


def label_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each till message's discount flag to a label."""
    flags = _read_message_fields(spark, data_dir, "discount_applied")
    return columns.label_flag(
        flags, "discount_applied", {True: YES, False: NO}, UNKNOWN
    )


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing items in till messages with the unknown-item placeholder."""
    return columns.fill_constant(
        _read_message_fields(spark, data_dir, "item"), {"item": UNKNOWN_ITEM}
    )


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the reporting year and month to each till message."""
    return columns.calendar_columns(
        _read_message_fields(spark, data_dir, "transaction_date"), "transaction_date"
    )


def exclude_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose item is known."""
    return columns.exclude_labels(sales_ledger(spark, data_dir), "item", [UNKNOWN_ITEM])


def build_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an item-to-category lookup from each item's sale with the lowest transaction ID."""
    return _ledger_lookup(spark, data_dir, ["item"], "category")


def fill_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing categories in till messages from a ledger lookup keyed on item."""
    category_lookup = Lookup.measured(build_lookup(spark, data_dir), ["item"])
    return lookups.fill_by_key(
        _read_message_fields(spark, data_dir, *PRODUCT_KEY), category_lookup, "category"
    )


def fill_by_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing items in till messages from a ledger lookup keyed on category and price."""
    keys = ["category", "price_per_unit"]
    item_lookup = Lookup.measured(_ledger_lookup(spark, data_dir, keys, "item"), keys)
    return lookups.fill_by_composite_key(
        _read_message_fields(spark, data_dir, *keys, "item"), item_lookup, "item"
    )


def group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the standard sales metrics by channel and payment method."""
    sales = sales_ledger(spark, data_dir)
    keys = ["location", "payment_method"]
    return metrics.group_metrics(sales, keys, sales_metrics(sales)).select(
        *keys,
        revenue(),
        "units_sold",
        "orders",
        rounded_order_value(),
        "first_date",
        "last_date"
    )


def table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ledger's control totals."""
    sales = sales_ledger(spark, data_dir)
    totals = metrics.table_totals(sales, sales_metrics(sales))
    return totals.select(revenue(), "units_sold", "orders", rounded_order_value())


def total_and_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value overall and per payment method."""
    payment_totals = summarize(sales_ledger(spark, data_dir), "payment_method")
    segments = metrics.total_and_segments(
        payment_totals, "payment_method", sales_metrics(payment_totals), "All methods"
    )
    return segments.select("segment", "is_total", "orders", rounded_order_value())


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's share of total units sold."""
    product_totals = summarize(sales_ledger(spark, data_dir), *PRODUCT_KEY).select(
        *PRODUCT_KEY, "units_sold"
    )
    return metrics.share_of_total(product_totals, "units_sold", "unit_share_pct")


def period_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month revenue growth for each channel."""
    monthly_totals = summarize(sales_ledger(spark, data_dir), "location", "year_month")
    growth = metrics.period_growth(
        monthly_totals, "year_month", "cents", within=["location"]
    )
    return growth.select(
        "location", "year_month", revenue(), "previous_period", "growth_pct"
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the ledger by transaction date."""
    return metrics.sort_rows(
        sales_ledger(spark, data_dir), "transaction_date", ["transaction_id"]
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 orders by total spent."""
    return metrics.top_k(
        sales_ledger(spark, data_dir), "total_spent", 20, ["transaction_id"]
    )
