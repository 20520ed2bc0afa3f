import pytest

from tests.support import (
    make_message,
    read_csv,
    record,
    values,
    write_export,
    write_parquet,
)
from tillbook.cli import main
from tillbook.plans.incremental import MonthlyTrend
from tillbook.schema import MESSAGE_SCHEMA
from tillbook.streaming.tills import QualityMonitorStream


@pytest.fixture
def tillbook(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` in each argument with the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_commands_run_end_to_end_from_exports_to_report(
    spark, tillbook, tmp_path, capsys
):
    write_export(
        tmp_path / "exports/1.csv", [record(1), record(2, "A", None, "3", None)]
    )
    write_parquet(
        tmp_path / "feed/1.parquet",
        [make_message(1, "T1", quantity=10), make_message(2, "T3")],
        MESSAGE_SCHEMA,
    )
    (tmp_path / "takings.sql").write_text(
        "SELECT sum(total_spent) AS takings FROM sales"
    )

    assert tillbook("clean @/exports @/out --strict") == 0
    assert tillbook("load @/out/cleaned @/sales") == 0
    assert tillbook("append @/feed @/sales @/quarantine") == 0
    assert tillbook("upsert @/feed @/sales @/quarantine --trend @/trend") == 0
    assert tillbook("report @/sales @/reports --sql @/takings.sql") == 0
    assert tillbook("stream quality-monitor @/feed @/monitor") == 0

    assert capsys.readouterr().out.startswith("takings\t1\t")
    assert read_csv(tmp_path / "reports/takings") == [{"takings": "70.0"}]
    assert values(MonthlyTrend(spark, tmp_path / "trend").read(), "revenue") == [(70,)]
    assert values(
        QualityMonitorStream(spark, tmp_path / "monitor").result(), "messages"
    ) == [(2,)]


def test_loads_timestamped_exports_and_records_corrections_in_history(
    spark, tillbook, tmp_path
):
    write_export(
        tmp_path / "exports/1.csv", [record(1, transaction_date="2024-03-05T17:45")]
    )
    write_parquet(
        tmp_path / "feed/1.parquet",
        [make_message(1, "T1", quantity=10)],
        MESSAGE_SCHEMA,
    )
    assert (
        tillbook(
            "load-new @/exports @/sales --date-formats yyyy-MM-dd yyyy-MM-dd'T'HH:mm"
        )
        == 0
    )
    assert tillbook("history @/feed @/sales @/history") == 0
    assert values(
        spark.read.parquet(str(tmp_path / "history/versions")), "version", "quantity"
    ) == [(1, 2), (2, 10)]


def test_invalid_data_returns_exit_code_one(tillbook, tmp_path, capsys):
    write_export(tmp_path / "exports/1.csv", [], trailer="," * 11)
    assert tillbook("run @/exports @/out --strict") == 1
    assert "more fields than their header" in capsys.readouterr().err


def test_builtin_query_writes_csv_output(tillbook, data_root, tmp_path):
    assert tillbook(f"query top_customers {data_root / 'sf0.001'} --out @/top") == 0
    assert len(read_csv(tmp_path / "top")) == 5
