"""Queries that run the batch jobs on the datasets in a data directory.

Each writes to a new directory on the cluster's shared storage and returns the output read back from it.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from tillbook.functions.money import to_amount
from tillbook.plans import load, report
from tillbook.plans.history import SaleHistory
from tillbook.plans.incremental import MonthlyTrend, TillLoader, monthly_batches
from tillbook.reports.measures import summarize
from tillbook.schema import SALES_COLUMNS, SALES_SCHEMA
from tillbook.settings import OPEN_YEAR_START
from tillbook.sources.datasets import raw_transactions, sales_ledger, till_feed
from tillbook.sources.sales_table import read_sales_between, get_sales_table
from tillbook.workspace import pin, new_output_folder

ANALYST_REPORTS = {
    "channel_by_year": """
        SELECT concat(year, ' ', location) AS label,
               count(*) AS orders,
               CAST(sum(CAST(total_spent AS DECIMAL(28, 2))) AS DOUBLE) AS revenue
        FROM sales
        GROUP BY year, location
        ORDER BY label
    """,
    "discounted_by_payment": """
        SELECT payment_method AS label,
               count(*) AS orders,
               CAST(sum(CAST(total_spent AS DECIMAL(28, 2))) AS DOUBLE) AS revenue
        FROM sales
        WHERE discount_applied = 'Yes'
        GROUP BY payment_method
        ORDER BY label
    """,
}


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ledger, load it into the sales table, reconcile it and return the stored rows."""
    return load.table_load(
        sales_ledger(spark, data_dir),
        get_sales_table(spark, new_output_folder(spark, "load") / "sales"),
    )


def table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored table overall and for one lookup each by date, category, item and customer."""
    table = get_sales_table(spark, new_output_folder(spark, "layout") / "sales")
    table.replace(sales_ledger(spark, data_dir))
    stored = table.read()
    lookups = {
        "all": stored,
        "date": read_sales_between(table, date(2024, 3, 1), date(2024, 3, 31)),
        "category": stored.filter(col("category") == "Pet Care"),
        "item": stored.filter(col("item") == "Slate Trowel GP-122"),
        "customer": stored.filter(col("customer_id") == "K-TRADE03"),
    }
    summaries = (
        summarize(df).withColumn("lookup", lit(name)) for name, df in lookups.items()
    )
    return reduce(DataFrame.unionByName, summaries).select(
        "lookup",
        "orders",
        to_amount(zeroifnull("cents")).alias("revenue"),
        "first_date",
        "last_date",
    )


def report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine standard reports and return all saved rows."""
    saved_reports = report.report_pack(
        sales_ledger(spark, data_dir),
        new_output_folder(spark, "reports"),
        OPEN_YEAR_START,
    )
    return report.digest(saved_reports)


def named_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the analysts' SQL reports and return all saved rows."""
    saved_reports = report.named_sql_reports(
        sales_ledger(spark, data_dir),
        ANALYST_REPORTS,
        new_output_folder(spark, "reports"),
    )
    return report.union_saved_reports(saved_reports, "report")


def dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the data for each dashboard panel and return all saved rows."""
    saved_panels = report.dashboard_data(
        sales_ledger(spark, data_dir),
        new_output_folder(spark, "dashboard"),
        OPEN_YEAR_START,
    )
    return report.union_saved_reports(saved_panels, "panel")


def _loader_on_ledger_copy(
    spark: SparkSession, data_dir: str, with_trend: bool = False
) -> TillLoader:
    output_dir = new_output_folder(spark, "till-load")
    ledger = sales_ledger(spark, data_dir)
    get_sales_table(spark, output_dir / "sales").replace(ledger)
    trend = MonthlyTrend(spark, output_dir / "monthly_trend") if with_trend else None
    if trend:
        trend.rebuild(ledger)
    return TillLoader(spark, output_dir / "sales", output_dir / "quarantine", trend)


def append_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the till feed's new sales to a stored copy of the ledger and return the result."""
    loader = _loader_on_ledger_copy(spark, data_dir)
    loader.append_new_sales(till_feed(spark, data_dir))
    return loader.table.read().select(*SALES_COLUMNS)


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the till feed's new and corrected sales into a stored copy of the ledger and return the result."""
    loader = _loader_on_ledger_copy(spark, data_dir)
    loader.upsert_corrections(till_feed(spark, data_dir))
    return loader.table.read().select(*SALES_COLUMNS, "message_id")


def sale_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales history from the ledger and the till feed's monthly batches, and return all versions."""
    history = SaleHistory(spark, new_output_folder(spark, "history"))
    history.start_from(sales_ledger(spark, data_dir))
    for batch in monthly_batches(till_feed(spark, data_dir)):
        # Materialize the batch so the history and quarantine writes don't each scan the full feed.
        history.apply(pin(batch).frame)
    return history.versions.read()


def refresh_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary by month and category, refreshed incrementally from the till feed's monthly batches."""
    loader = _loader_on_ledger_copy(spark, data_dir, with_trend=True)
    for batch in monthly_batches(till_feed(spark, data_dir)):
        # Materialize the batch so the upsert and quarantine writes don't each scan the full feed.
        loader.upsert_corrections(pin(batch).frame)
    return loader.trend.read()
