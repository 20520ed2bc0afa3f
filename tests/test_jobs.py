import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    get_file_mtimes,
    make_raw_df,
    read_csv,
    record,
    make_sale,
    make_sales_df,
    values,
    write_export,
)
from tillbook.operators.checks import DataQualityError
from tillbook.plans.load import load_exports, load_sales_table, table_load
from tillbook.plans.report import named_sql_reports
from tillbook.plans.run import Run, run_pipeline
from tillbook.schema import SALES_COLUMNS
from tillbook.sources.sales_table import get_sales_table
from tillbook.sources.tables import Table


@pytest.fixture
def exports(tmp_path) -> Path:
    """Write two exports that require cross-file deduplication and imputation, and return their directory."""
    first_records = [
        record(1, None, None, "2", "14", transaction_date="2024-05-01"),
        record(
            2, "Yacht", "12345678.5", "1", "12345678.5", transaction_date="2023-02-01"
        ),
        record(3, "A", "5", None, None),
    ]
    second_records = [
        record(4, "B", "7", "1", "7"),
        record(5, "Later", transaction_id="T2"),
        record(6, "A", "5", "-1", "-5"),
    ]
    write_export(
        tmp_path / "exports" / "1.csv",
        first_records,
        trailer="a,b,c,d,e,f,g,h,i,j,k,surplus\n",
    )
    write_export(tmp_path / "exports" / "2.csv", second_records, reverse_columns=True)
    return tmp_path / "exports"


def write_cleaned(path: Path, rows, columns=SALES_COLUMNS) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [columns, *(row.values() for row in rows)]
        )


class TestLoad:
    def test_loads_each_file_atomically(self, spark, tmp_path, either_join):
        rows_by_file = {
            "good.csv": [
                make_sale(1, item='two\nlines, "quoted"'),
                make_sale(2, year=1999, total_spent=0.004),
            ],
            "negative.csv": [make_sale(3), make_sale(4, price=-1)],
            "clash.csv": [make_sale(3), make_sale(5)],
            "mistyped.csv": [make_sale(6, month="March")],
            "overlong.csv": [make_sale(7, surplus="x")],
        }
        for file_name, rows in rows_by_file.items():
            write_cleaned(tmp_path / "cleaned" / file_name, rows)
        get_sales_table(spark, tmp_path / "sales").replace(
            make_sales_df(spark, [make_sale("old")])
        )

        loaded_df = load_sales_table(spark, tmp_path / "cleaned", tmp_path / "sales")
        assert values(loaded_df) == [
            tuple(row.values()) for row in rows_by_file["good.csv"]
        ]
        assert [
            (row["file_name"], row["rule"])
            for row in read_csv(tmp_path / "sales_refused")
        ] == [
            ("clash.csv", "unique:transaction_id"),
            ("mistyped.csv", "readable:record"),
            ("mistyped.csv", "required:month"),
            ("negative.csv", "positive:price_per_unit"),
            ("negative.csv", "positive:total_spent"),
            ("negative.csv", "unique:transaction_id"),
            ("overlong.csv", "readable:record"),
        ]

    def test_rejects_only_invalid_files(self, spark, tmp_path):
        cleaned_dir = tmp_path / "cleaned files"
        write_cleaned(cleaned_dir / "north/sales.csv", [make_sale(1)])
        write_cleaned(
            cleaned_dir / "south/sales.csv", [make_sale(2, total_spent="Inf")]
        )
        write_cleaned(cleaned_dir / "short.csv", [make_sale(3)], SALES_COLUMNS[1:])
        write_cleaned(cleaned_dir / "_hidden.csv", [make_sale(4)])
        assert values(
            load_sales_table(spark, cleaned_dir, tmp_path / "sales"), "transaction_id"
        ) == [("1",)]
        assert [
            (row["file_name"], row["rule"])
            for row in read_csv(tmp_path / "sales_refused")
        ] == [
            ("_hidden.csv", "readable:name"),
            ("short.csv", "readable:header"),
            ("south/sales.csv", "required:total_spent"),
        ]

    def test_loads_extremely_large_amounts(self, spark, tmp_path):
        rows = [make_sale(1, 1e24), make_sale(2, 1e300), make_sale(3)]
        loaded_df = table_load(
            make_sales_df(spark, rows), get_sales_table(spark, tmp_path / "sales")
        )
        assert values(loaded_df) == [tuple(row.values()) for row in rows]

    def test_load_exports_accepts_configured_date_formats(self, spark, tmp_path):
        raw_dates = [
            "2023-01-05 17:45:00",
            "05/01/2023",
            "2023-01-05",
            "2023-01-05 24:00:00",
        ]
        write_export(
            tmp_path / "exports/1.csv",
            [record(n, transaction_date=day) for n, day in enumerate(raw_dates)],
        )
        loaded_df = load_exports(
            spark,
            tmp_path / "exports",
            tmp_path / "sales",
            ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy"],
        )
        assert values(loaded_df, "transaction_id", "year_month") == [
            ("T0", "2023-01"),
            ("T1", "2023-01"),
        ]
        assert [
            row["transaction_date"]
            for row in read_csv(tmp_path / "sales_cleaning/cleaned")
        ] == ["2023-01-05"] * 2
        assert (
            spark.read.parquet(str(tmp_path / "sales_cleaning/quarantine")).count() == 2
        )

    def test_validation_or_reconciliation_failure_preserves_existing_table(
        self, spark, tmp_path, monkeypatch
    ):
        table = get_sales_table(spark, tmp_path / "sales")
        table_load(make_sales_df(spark, [make_sale("old")]), table)
        with pytest.raises(DataQualityError, match="unique:transaction_id"):
            table_load(make_sales_df(spark, [make_sale(1), make_sale(1)]), table)

        original_write = Table._write
        monkeypatch.setattr(
            Table,
            "_write",
            lambda self, df, *args: original_write(
                self, df.filter("quantity = 1"), *args
            ),
        )
        with pytest.raises(DataQualityError, match="do not reconcile"):
            table_load(
                make_sales_df(spark, [make_sale(1), make_sale(2, quantity=2)]), table
            )
        assert values(table.read(), "transaction_id") == [("old",)]


class TestSqlReports:
    def test_adding_report_leaves_existing_reports_unchanged(self, spark, tmp_path):
        sales_df = make_sales_df(spark, [make_sale(1), make_sale(2, 7)])
        named_sql_reports(
            sales_df, {"orders": "SELECT count(*) AS n FROM sales"}, tmp_path
        )
        initial_mtimes = get_file_mtimes(tmp_path / "orders")
        query = "-- A comment.\nWITH t AS (SELECT * FROM sales) SELECT total_spent * 1.5 FROM t ORDER BY 1 DESC;"
        report = named_sql_reports(sales_df, {"marked-up": query}, tmp_path)[
            "marked-up"
        ]
        assert (report.row_count, [row[0] for row in report.rows.collect()]) == (
            2,
            [10.5, 7.5],
        )
        assert get_file_mtimes(tmp_path / "orders") == initial_mtimes

    def test_invalid_query_writes_nothing_and_preserves_existing_temp_view(
        self, spark, tmp_path
    ):
        spark.range(3).createTempView("sales")
        try:
            with pytest.raises(AnalysisException):
                named_sql_reports(
                    make_sales_df(spark, []),
                    {"a": "SELECT 1", "b": "SELECT nope FROM sales"},
                    tmp_path,
                )
            assert spark.table("sales").count() == 3
        finally:
            spark.catalog.dropTempView("sales")
        assert not list(tmp_path.iterdir())

    def test_rejects_path_traversal_in_report_name(self, spark, tmp_path):
        with pytest.raises(ValueError, match="plain folder name"):
            named_sql_reports(
                make_sales_df(spark, []), {"../sales": "SELECT 1"}, tmp_path
            )


class TestRun:
    def test_pipeline_writes_audit_sales_table_and_nine_reports(
        self, spark, exports, tmp_path
    ):
        output_dir = tmp_path / "out"
        reports = run_pipeline(spark, exports, output_dir, before=date(2025, 1, 1))

        cleaned_rows = [
            (row["transaction_id"], row["item"])
            for row in read_csv(output_dir / "cleaned")
        ]
        assert cleaned_rows == [("T2", "Yacht"), ("T4", "B"), ("T1", "B")]
        (audit,) = read_csv(output_dir / "audit")
        count_columns = (
            "raw_rows",
            "duplicates_removed",
            "rows_dropped",
            "rows_withheld",
            "rows_valid",
        )
        assert [audit[name] for name in count_columns] == ["6", "1", "1", "1", "3"]
        assert {
            row["field"]: row["missing_after"]
            for row in read_csv(output_dir / "missing_values")
        } == dict.fromkeys(["item", "price_per_unit", "quantity", "total_spent"], "0")
        quarantine_df = spark.read.parquet(str(output_dir / "quarantine"))
        assert values(quarantine_df, "file_name", "line_no", "transaction_id") == [
            ("2.csv", 4, "T6")
        ]

        assert len(reports) == 9 and reports["monthly_trend"].row_count == 3
        assert all(
            len(list(output_dir.glob(f"reports/{name}/*.csv"))) == 1 for name in reports
        )
        assert [
            list(row.values()) for row in read_csv(output_dir / "reports/yearly_growth")
        ] == [
            ["2023", "12345678.5", "1", ""],
            ["2024", "21.0", "2", "-100.0"],
        ]

    def test_interrupted_run_resumes_after_last_completed_stage(
        self, spark, tmp_path, monkeypatch
    ):
        def make_run(run_id="nightly"):
            return Run(
                spark, make_raw_df(spark, [record(1), record(2)]), tmp_path, run_id
            )

        def interrupt(*_):
            raise InterruptedError

        assert list(make_run().execute(through="clean")) == ["clean"]
        cleaned_mtimes = get_file_mtimes(tmp_path / "cleaned")

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr("tillbook.plans.load.require_reconciled", interrupt)
            make_run().execute()
        assert make_run().finished_stages() == ("clean",)
        assert not (tmp_path / "sales").exists() and not (tmp_path / "reports").exists()

        stage_results = make_run().execute()
        assert (
            list(stage_results) == ["load", "report"]
            and get_file_mtimes(tmp_path / "cleaned") == cleaned_mtimes
        )
        assert values(stage_results["report"]["monthly_trend"].rows) == [
            ("2024-03", 20, 2, 4)
        ]

        final_mtimes = get_file_mtimes(tmp_path)
        assert make_run().execute() == {} and get_file_mtimes(tmp_path) == final_mtimes

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Run, "clean", interrupt)
            make_run("another").execute()
        assert make_run().finished_stages() == ()
