"""Sales table constraints and a storage layout that uses data skipping in place of four indexes.

* **Date:** the table is partitioned by ``year_month``, so month filters and date range reads prune partitions.
* **Category and item:** rows are sorted by both, so Parquet min/max statistics allow row groups to be skipped.
* **Customer:** each customer's few rows are scattered, so row groups are skipped by dictionary filtering
  or, when the cardinality is too high for dictionary encoding, by a Bloom filter.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tillbook.functions.dates import year_month
from tillbook.operators.constraints import Contract
from tillbook.schema import DISCOUNT_LABELS, NUMBER_FIELDS, SALES_SCHEMA
from tillbook.sources.folders import Folder, Location
from tillbook.sources.tables import Table

SALES_CONTRACT = Contract(
    SALES_SCHEMA,
    key="transaction_id",
    positive=NUMBER_FIELDS,
    allowed={"discount_applied": DISCOUNT_LABELS},
)

FALLBACK_PARTITION = "other"

_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#customer_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}


class _SalesTable(Table):
    """A table that routes rows to ``FALLBACK_PARTITION`` if ``year_month`` does not match the transaction date.

    Loads do not recompute ``year_month``, so it may not be a valid directory name. The original is kept in the file.
    """

    def _derived_columns(self) -> Mapping[str, Column]:
        original_month = when(
            self.partition_by == FALLBACK_PARTITION, col("year_month")
        )
        return {"stated_year_month": original_month, "year_month": self.partition_by}

    def _restored(self, df: DataFrame, base_dir: Folder) -> DataFrame:
        if not (base_dir / self._subfolder(FALLBACK_PARTITION)).exists():
            return df
        fallback_rows = df.filter(col("year_month") == FALLBACK_PARTITION).withColumn(
            "year_month", col("stated_year_month")
        )
        return df.filter(col("year_month") != FALLBACK_PARTITION).unionByName(
            fallback_rows
        )


def get_sales_table(
    spark: SparkSession, path: Location, schema: StructType = SALES_SCHEMA
) -> Table:
    """Return the sales table at ``path``. Pass a wider ``schema`` to include the message or file lineage columns."""
    month = col("year_month")
    return _SalesTable(
        Folder(spark, path),
        schema,
        partition_name="year_month",
        partition_by=when(
            month == year_month(col("transaction_date")), month
        ).otherwise(FALLBACK_PARTITION),
        cluster_by=["category", "item"],
        spread_by=["transaction_id"],
        options=_BLOOM_FILTER_OPTIONS,
    )


def read_sales_between(table: Table, start: date, end: date) -> DataFrame:
    """Read sales from ``start`` to ``end`` inclusive, without listing files in other months' partitions."""
    months = [
        month
        for month in table.partitions()
        if start.isoformat()[:7] <= month <= end.isoformat()[:7]
    ]
    return table.read([*months, FALLBACK_PARTITION]).filter(
        col("transaction_date").between(start, end)
    )
