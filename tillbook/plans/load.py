"""Full load of the sales table from cleaned CSV files.

Constraints are checked and the written rows are reconciled with their source before anything is published.
A load that fails either check leaves the table unchanged.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from tillbook.functions.money import MAX_SUM, sum_cents
from tillbook.functions.parsing import ISO_DATE
from tillbook.operators.checks import (
    DataQualityError,
    raise_on_findings,
    reconcile_totals,
)
from tillbook.operators.constraints import Contract, count_contract_violations
from tillbook.operators.joins import Lookup, lookup_join
from tillbook.operators.metrics import Metrics, alias_columns, table_totals
from tillbook.plans.clean import clean_export_files
from tillbook.schema import SALES_SCHEMA
from tillbook.session import run_concurrently, setting
from tillbook.sources.csv_files import csv_export, csv_tolerant_scan
from tillbook.sources.folders import Location
from tillbook.sources.sales_table import SALES_CONTRACT, get_sales_table
from tillbook.sources.tables import Table
from tillbook.workspace import pin, staging

log = logging.getLogger(__name__)

_FINDING_COLUMNS = ("rule", "rows_checked", "violations")
_SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def _control_totals(prefix: str) -> Metrics:
    """Build row count and cents aggregates. Amounts that could overflow the sum are counted but not summed."""
    amount = when(F.abs("total_spent") < MAX_SUM / 1e9, col("total_spent"))
    return {f"{prefix}_rows": count("*"), f"{prefix}_cents": sum_cents(amount)}


def require_reconciled(source: DataFrame, stored: DataFrame) -> None:
    """Raise ``DataQualityError`` unless the stored sales match the source's row count and revenue.

    ``source`` holds either sales rows or precomputed ``source_rows`` and ``source_cents`` totals.
    Likewise, ``stored`` may hold precomputed ``target_rows`` and ``target_cents`` totals.
    """
    expected = (
        source
        if "source_cents" in source.columns
        else table_totals(source, _control_totals("source"))
    )
    actual = (
        stored
        if "target_cents" in stored.columns
        else table_totals(stored, _control_totals("target"))
    )
    result = reconcile_totals(
        expected.unionByName(actual, allowMissingColumns=True)
    ).first()
    if not result.reconciled:
        raise DataQualityError(
            f"the stored sales do not reconcile with their source: {result.asDict()}"
        )
    log.info(
        "reconciled %d sales with a revenue of %.2f",
        result.target_rows,
        result.target_revenue,
    )


def _validate_and_compute_totals(
    sales: DataFrame, contract: Contract, prefix: str
) -> DataFrame:
    """Validate sales against the contract and compute control totals in the same pass. Raise on any violation."""
    counts = pin(
        count_contract_violations(sales, contract, totals=_control_totals(prefix))
    ).frame
    raise_on_findings(
        counts.filter("violations > 0").select(*_FINDING_COLUMNS),
        "the sales break the table's constraints",
    )
    return counts.filter(col("rule") == contract.key_rule)


def table_load(
    sales: DataFrame,
    table: Table,
    contract: Contract = SALES_CONTRACT,
    read_once: bool = False,
) -> DataFrame:
    """Atomically overwrite the table with ``sales`` and return the stored rows. Raise on any violation.

    Use ``read_once`` for sources that are expensive to read, such as CSV. Source totals are then collected during
    the write, and constraints are checked on the staged output. The table must be ``pregrouped``, because rows
    observed before a shuffle can be double-counted, which would fail reconciliation.
    """
    if read_once:
        _replace_with_validation(sales, table, contract)
    else:
        table.replace(
            sales,
            verify=partial(
                require_reconciled,
                _validate_and_compute_totals(sales, contract, "source"),
            ),
        )
    return table.read()


def _replace_with_validation(
    sales: DataFrame, table: Table, contract: Contract
) -> None:
    contract.require_schema(sales)
    spark = sales.sparkSession
    observation = Observation()
    min_partitions = int(
        spark.conf.get(_SPLITS_SETTING, None) or spark.sparkContext.defaultParallelism
    )

    def verify(staged: DataFrame) -> None:
        # Each task holds its IDs in memory, so read the more compact staged output with as many partitions as the source.
        with setting(
            spark, _SPLITS_SETTING, max(min_partitions, len(sales.inputFiles()))
        ):
            target_totals = _validate_and_compute_totals(staged, contract, "target")
        require_reconciled(
            target_totals.select(
                *(lit(total).alias(name) for name, total in observation.get.items())
            ),
            target_totals,
        )

    table.replace(
        sales.observe(observation, *alias_columns(_control_totals("source"))),
        verify=verify,
    )


def load_sales_table(
    spark: SparkSession,
    cleaned_dir: Location,
    table_dir: Location,
    rejected_dir: Location | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the table with the valid files in ``cleaned_dir`` and return the stored rows.

    Each file is identified by its relative path and is accepted or rejected as a whole. Rejected files and
    the rules they violate are listed as CSV in ``rejected_dir``, which defaults to ``<table_dir>_refused``.
    With ``strict``, any rejection raises ``DataQualityError`` and nothing is loaded.
    """
    table = get_sales_table(spark, table_dir)
    with staging(spark) as stage:
        scan = csv_tolerant_scan(spark, cleaned_dir, SALES_SCHEMA)
        staged = stage(scan.rows)
        parse_rules = {"readable:record": ~col("malformed")}
        per_file_counts = count_contract_violations(
            staged,
            SALES_CONTRACT,
            ["file_name"],
            parse_rules,
            _control_totals("source"),
        )
        unreadable_files = scan.unreadable.withColumns(
            {"rows_checked": lit(0), "violations": lit(1)}
        )
        has_violations = col("violations") > 0
        has_totals = col("rule") == SALES_CONTRACT.key_rule
        counts = pin(
            per_file_counts.filter(has_violations | has_totals).unionByName(
                unreadable_files, allowMissingColumns=True
            ),
            broken=count_if(has_violations),
        )
        violations = counts.frame.filter(has_violations).select(
            "file_name", *_FINDING_COLUMNS
        )
        rejected_dir = rejected_dir or f"{table.folder}_refused"
        write_rejections = partial(
            csv_export, violations, rejected_dir, order_by=["file_name", "rule"]
        )
        if counts.metrics["broken"]:
            log.warning("some files are refused; they are listed in %s", rejected_dir)
            if strict:
                write_rejections()
                raise_on_findings(
                    violations, "cleaned files break the table's constraints"
                )

        rejected_files = violations.select(
            "file_name", lit(True).alias("refused")
        ).distinct()
        accepted, totals = (
            lookup_join(df, Lookup(rejected_files, ["file_name"], counts.small)).filter(
                isnull("refused")
            )
            for df in (staged, counts.frame.filter(has_totals))
        )
        run_concurrently(
            spark,
            partial(table.replace, accepted, partial(require_reconciled, totals)),
            write_rejections,
        )
    return table.read()


def load_exports(
    spark: SparkSession,
    export_dir: Location,
    table_dir: Location,
    date_formats: Sequence[str] = (ISO_DATE,),
    cleaning_dir: Location | None = None,
    strict: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Clean a directory of raw exports, which may mix date formats, and overwrite the table with the result.

    The cleaned CSV, quarantine and audit are written to ``cleaning_dir``, which defaults to ``<table_dir>_cleaning``.
    """
    table = get_sales_table(spark, table_dir)
    cleaning_dir = cleaning_dir or f"{table.folder}_cleaning"
    cleaned = clean_export_files(
        spark, export_dir, cleaning_dir, strict, multiline, date_formats
    )
    with staging(spark) as stage:
        return table_load(stage(cleaned), table)
