"""Readers for the Parquet datasets in a data directory, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.schema import LINE_SCHEMA, MESSAGE_SCHEMA, RAW_SCHEMA, SALES_SCHEMA


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of a directory of CSV exports, including their headers."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/export_lines.parquet")


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a single large export as numbered rows of raw string fields."""
    return spark.read.schema(RAW_SCHEMA).parquet(f"{data_dir}/raw_transactions.parquet")


def staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of cleaned files with their ``file_name``. Nothing about them is checked yet, not even the types."""
    return spark.read.parquet(f"{data_dir}/staged_sales.parquet")


def sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded sales used by reports. These rows satisfy all table constraints."""
    return spark.read.schema(SALES_SCHEMA).parquet(f"{data_dir}/sales_ledger.parquet")


def till_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read till messages: new sales, corrections and redeliveries."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{data_dir}/till_feed.parquet")
