"""Entry points that run the data quality diagnostics on the datasets in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning.sales import clean_sales, trace_cleaning
from tillbook.cleaning.standardize import (
    dedup_and_standardize,
    standardize_fields,
    materialize_deduped_records,
)
from tillbook.operators import checks, constraints
from tillbook.operators.columns import coerce_numbers
from tillbook.quality import backtest, dependencies, plausibility, profile, reconcile
from tillbook.schema import NUMBER_FIELDS
from tillbook.settings import HOLDOUT_START
from tillbook.sources.datasets import (
    export_lines,
    raw_transactions,
    sales_ledger,
    staged_sales,
)
from tillbook.sources.sales_table import SALES_CONTRACT
from tillbook.workspace import as_stored, store


def _trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return trace_cleaning(
        materialize_deduped_records(raw_transactions(spark, data_dir))
    )


def recovery_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often lookups built from earlier sales recover the masked values of holdout sales."""
    return backtest.recovery_backtest(sales_ledger(spark, data_dir), HOLDOUT_START)


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each export file's normalised column names and flag name collisions."""
    return profile.profile_export_headers(export_lines(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants that would still split a report group after standardising."""
    return profile.spelling_variants(
        standardize_fields(raw_transactions(spark, data_dir))
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per combination of missing fields."""
    return profile.missing_patterns(raw_transactions(spark, data_dir))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numbers, dates and flags that fail to parse."""
    return profile.unreadable_values(raw_transactions(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicates that differ from the record retained for their id."""
    return profile.duplicate_conflicts(raw_transactions(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which ids, customers and items account for at least 0.1% of the export."""
    return profile.frequent_keys(raw_transactions(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate or missing transaction ids."""
    return profile.find_invalid_ids(raw_transactions(spark, data_dir))


def check_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records whose total does not equal price times quantity."""
    numbers = coerce_numbers(
        raw_transactions(spark, data_dir).select("row_no", *NUMBER_FIELDS),
        NUMBER_FIELDS,
    )
    return checks.check_product(numbers, *NUMBER_FIELDS)


def check_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List items with multiple prices, and prices that map to multiple items within a category."""
    return dependencies.find_lookup_conflicts(
        dedup_and_standardize(raw_transactions(spark, data_dir), stage=as_stored)
    )


def discover_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure one- and two-field functional dependencies among category, item and the numeric fields."""
    return dependencies.discover_dependencies(
        standardize_fields(raw_transactions(spark, data_dir))
    )


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the sales table's constraints per cleaned file and rule."""
    violations = constraints.check_contract(
        staged_sales(spark, data_dir), SALES_CONTRACT, by=["file_name"]
    )
    return violations.selectExpr(
        "file_name", "rule", "violations", "rows_checked AS file_rows"
    )


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each cleaned file's row count and revenue against the sales table."""
    return reconcile.reconcile_files(
        staged_sales(spark, data_dir), sales_ledger(spark, data_dir)
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned rows that are missing or different in the sales table."""
    return reconcile.reconcile_rows(
        staged_sales(spark, data_dir), sales_ledger(spark, data_dir)
    )
