"""Test data builders and result comparison helpers. All sales data in the tests is synthetic."""

import csv
import math
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.schema import EXPORT_FIELDS, MESSAGE_SCHEMA, RAW_SCHEMA, SALES_SCHEMA

STAGED_SCHEMA = StructType([StructField("file_name", StringType()), *SALES_SCHEMA])


def record(
    row_no: int, item="A", price="5", quantity="2", total="10", **fields
) -> dict:
    """Build a raw export record with valid defaults."""
    return {
        "row_no": row_no,
        "transaction_id": f"T{row_no}",
        "customer_id": "C1",
        "category": "Food",
        "item": item,
        "price_per_unit": price,
        "quantity": quantity,
        "total_spent": total,
        "payment_method": "Cash",
        "location": "Web Shop",
        "transaction_date": "2024-03-05",
        "discount_applied": "True",
        **fields,
    }


def make_sale(
    transaction_id, price=5.0, quantity=1, day="2024-03-05", **fields
) -> dict:
    """Build a sales table row with valid defaults."""
    sale_date = date.fromisoformat(day)
    return {
        "transaction_id": (
            transaction_id if transaction_id is None else str(transaction_id)
        ),
        "customer_id": "C1",
        "category": "Food",
        "item": "A",
        "price_per_unit": float(price),
        "quantity": quantity,
        "total_spent": round(float(price) * quantity, 2),
        "payment_method": "Cash",
        "location": "Web Shop",
        "transaction_date": sale_date,
        "discount_applied": "No",
        "year": sale_date.year,
        "month": sale_date.month,
        "year_month": day[:7],
        **fields,
    }


def make_message(
    message_id: int,
    transaction_id,
    price=5.0,
    quantity=1,
    day="2024-03-05",
    sent=None,
    **fields,
) -> dict:
    """Build a till message with valid defaults. ``sent`` defaults to the sale date."""
    row = (
        make_sale(transaction_id, price, quantity, day, discount_applied=False) | fields
    )
    row |= {
        "message_id": message_id,
        "sent_at": datetime.fromisoformat(f"{sent or day}T12:00"),
    }
    return {name: row[name] for name in MESSAGE_SCHEMA.names}


def _to_arrow_table(rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples, reversed and repartitioned so nothing can rely on row order."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        _to_arrow_table(reversed(records), struct), struct
    ).repartition(3)


def make_raw_df(spark: SparkSession, rows) -> DataFrame:
    return frame(spark, rows, RAW_SCHEMA)


def make_sales_df(spark: SparkSession, rows) -> DataFrame:
    return frame(spark, rows, SALES_SCHEMA)


def make_message_df(spark: SparkSession, rows) -> DataFrame:
    return frame(spark, rows, MESSAGE_SCHEMA)


def write_parquet(path: Path, rows, schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_export(
    path: Path, records, reverse_columns: bool = False, trailer: str = ""
) -> None:
    """Write records as a raw CSV export with title-case headers, then append ``trailer``."""
    fields = EXPORT_FIELDS[::-1] if reverse_columns else EXPORT_FIELDS
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        header = [name.replace("_", " ").title() for name in fields]
        csv.writer(file).writerows(
            [header, *([row[name] for name in fields] for row in records)]
        )
        file.write(trailer)


def read_csv(directory: Path) -> list[dict]:
    """Read all CSV files in a directory in file name order, without using Spark."""
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with open(path, encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Map each data file under a directory to its modification time, for detecting rewrites."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in directory.rglob("part-*")
    }


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_scan_metric(df: DataFrame, metric: str) -> int:
    """Run a shuffle-free query and return a metric from its first scan, such as ``numFiles`` or ``numOutputRows``."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(metric)
        .value()
    )


# These columns must match exactly; other doubles may vary with floating-point summation order.
_EXACT_COLUMNS = {
    "revenue",
    "lifetime_spend",
    "amount",
    "price_per_unit",
    "quantity",
    "total_spent",
}


def _values_match(column: str, actual, expected) -> bool:
    if (
        isinstance(actual, float)
        and isinstance(expected, float)
        and column not in _EXACT_COLUMNS
    ):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return actual == expected


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that column names, types and rows match the DuckDB query result on the same datasets."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        return sorted(
            zip(*(column.to_pylist() for column in table.columns)), key=_sort_key
        )

    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual.column_names, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
