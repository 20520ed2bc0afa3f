"""Report job: run reports on the sales table and save each as CSV with a header, in a folder named after it."""

import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from tillbook.reports.dashboard import dashboard_panels
from tillbook.reports.standard import build_standard_reports
from tillbook.session import run_concurrently
from tillbook.sources.csv_files import csv_export, csv_typed_scan
from tillbook.sources.folders import Folder, Location

log = logging.getLogger(__name__)

SQL_TABLE_NAME = "sales"

# Candidate columns for a report's primary amount, in priority order.
AMOUNT_COLUMNS = ("revenue", "lifetime_spend", "avg_order_value")

_REPORT_NAME = re.compile(r"[^\W_][\w-]*")


@dataclass(frozen=True)
class SavedReport:
    """A saved report's path, its row count, and a DataFrame that reads it back."""

    path: str
    row_count: int
    rows: DataFrame


def save_reports(
    reports: Mapping[str, DataFrame], out_dir: Location
) -> dict[str, SavedReport]:
    """Save reports concurrently, overwriting existing reports of the same name and leaving others untouched."""
    invalid_names = [name for name in reports if not _REPORT_NAME.fullmatch(name)]
    if invalid_names:
        raise ValueError(
            f"a report's name has to be a plain folder name: {invalid_names}"
        )
    if not reports:
        return {}
    spark = next(iter(reports.values())).sparkSession

    def save_report(name: str) -> SavedReport:
        folder = Folder(spark, out_dir) / name
        row_count = csv_export(reports[name], folder)
        log.info("saved %d rows of %s", row_count, name)
        return SavedReport(
            folder.path, row_count, csv_typed_scan(spark, folder, reports[name].schema)
        )

    return dict(
        zip(
            reports,
            run_concurrently(spark, *(partial(save_report, name) for name in reports)),
        )
    )


def report_pack(
    sales: DataFrame, out_dir: Location, before: date | None = None
) -> dict[str, SavedReport]:
    """Save the nine standard reports. Yearly growth covers years completed by ``before`` (default: end of data)."""
    return save_reports(build_standard_reports(sales, before), out_dir)


def named_sql_reports(
    sales: DataFrame, queries: Mapping[str, str], out_dir: Location
) -> dict[str, SavedReport]:
    """Run each named Spark SQL query against the ``sales`` temp view and save its result.

    All queries are analysed before any is executed, so nothing is saved if one fails analysis.
    """
    with _temp_view(sales, SQL_TABLE_NAME):
        reports = {
            name: sales.sparkSession.sql(query) for name, query in queries.items()
        }
    return save_reports(reports, out_dir)


@contextmanager
def _temp_view(df: DataFrame, name: str) -> Iterator[None]:
    """Register ``df`` as a temp view within the context, restoring any previous view of that name on exit."""
    spark = df.sparkSession
    try:
        df.createTempView(name)
        restore = partial(spark.catalog.dropTempView, name)
    except AnalysisException:
        restore = partial(spark.table(name).createOrReplaceTempView, name)
        df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        restore()


def dashboard_data(
    sales: DataFrame, out_dir: Location, before: date | None = None
) -> dict[str, SavedReport]:
    """Save the data for each dashboard panel."""
    return save_reports(dashboard_panels(sales, before), out_dir)


def union_saved_reports(
    saved_reports: Mapping[str, SavedReport], label: str
) -> DataFrame:
    """Union saved reports that have the same columns, adding each report's name in the ``label`` column."""
    labelled = (
        report.rows.select(lit(name).alias(label), "*")
        for name, report in saved_reports.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def digest(saved_reports: Mapping[str, SavedReport]) -> DataFrame:
    """Summarise the standard reports as each row's line number, first column, order count and primary amount."""
    summaries = (
        report.rows.select(
            lit(name).alias("report"),
            struct(
                "_metadata.file_name", monotonically_increasing_id().alias("tick")
            ).alias("position"),
            report.rows[0].cast("string").alias("label"),
            "orders",
            col(
                next(
                    column for column in AMOUNT_COLUMNS if column in report.rows.columns
                )
            ).alias("amount"),
        )
        for name, report in saved_reports.items()
    )
    line_no = row_number().over(Window.partitionBy("report").orderBy("position"))
    return reduce(DataFrame.unionByName, summaries).select(
        "report", line_no.alias("line_no"), "label", "orders", "amount"
    )
