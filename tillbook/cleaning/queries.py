"""Queries that run each cleaning stage on the raw export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.cleaning import nearest_price, recovery, sales, standardize
from tillbook.cleaning.standardize import (
    dedup_and_standardize,
    materialize_deduped_records,
)
from tillbook.operators import dedup
from tillbook.operators.columns import null_missing
from tillbook.schema import EXPORT_FIELDS, RECOVERABLE_FIELDS
from tillbook.sources.datasets import raw_transactions
from tillbook.workspace import as_stored


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical records, returning each with its first row number and occurrence count."""
    return dedup.dedup_rows(
        null_missing(raw_transactions(spark, data_dir), EXPORT_FIELDS), "row_no"
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record for each transaction id, without standardising its text."""
    records_df = null_missing(raw_transactions(spark, data_dir), EXPORT_FIELDS)
    return dedup.dedup_by_key(records_df, ["transaction_id"], "row_no", as_stored)


def standardize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with normalised text, parsed numbers and date, and a discount label."""
    return standardize.standardize_fields(raw_transactions(spark, data_dir))


def item_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price that recovery would impute for each item, with the donor's row number."""
    donor_stats_df = recovery.aggregate_donors(
        dedup_and_standardize(raw_transactions(spark, data_dir), stage=as_stored)
    )
    return recovery.build_item_price_lookup(donor_stats_df).withColumnRenamed(
        "row_no", "donor_row_no"
    )


def price_item_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item that recovery would impute for each category and price, with the donor's row number."""
    donor_stats_df = recovery.aggregate_donors(
        dedup_and_standardize(raw_transactions(spark, data_dir), stage=as_stored)
    )
    return recovery.build_price_item_lookup(donor_stats_df).withColumnRenamed(
        "row_no", "donor_row_no"
    )


def _load_recovery_input(
    spark: SparkSession, data_dir: str, *extra_fields: str
) -> DataFrame:
    return materialize_deduped_records(
        raw_transactions(spark, data_dir),
        fields=[*recovery.RECOVERY_FIELDS, *extra_fields],
    )


def recover_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's item, unrounded numeric fields and price source after recovery."""
    recovered_df = recovery.recover_missing(_load_recovery_input(spark, data_dir))
    return recovered_df.select(
        "row_no", *RECOVERABLE_FIELDS, "price_source", "recoverable"
    )


def recover_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's item and numeric fields after iterative recovery, which reuses recovered rows as donors."""
    recovered_df = recovery.recover_until_stable(_load_recovery_input(spark, data_dir))
    return recovered_df.select("row_no", *RECOVERABLE_FIELDS, "last_round")


def recover_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's item and numeric fields, imputing missing prices from the item's nearest sale by date."""
    recovered_df = nearest_price.recover_price_as_of(
        _load_recovery_input(spark, data_dir, "transaction_date")
    )
    return recovered_df.select(
        "row_no", *RECOVERABLE_FIELDS, "price_source", "donor_row_no", "recoverable"
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export as the 14 cleaned columns, dropping duplicates and sales with unknown revenue."""
    return sales.clean_sales(raw_transactions(spark, data_dir))
