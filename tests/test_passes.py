"""Tests for job scan counts and edge-case row handling. All sales and messages are synthetic."""

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    make_message,
    make_message_df,
    record,
    make_sale,
    make_sales_df,
    values,
)
from tillbook.operators.checks import DataQualityError
from tillbook.plans import queries as jobs
from tillbook.plans.history import SaleHistory
from tillbook.plans.incremental import MonthlyTrend, TillLoader
from tillbook.sources.sales_table import get_sales_table
from tillbook.sources.tables import Table

# Covers redelivered messages, a null transaction ID, a null text field, and two distinct invalid messages sharing an ID.
EDGE_CASE_FEED = 2 * [
    make_message(1, "a", quantity=2),
    make_message(2, None),
    make_message(3, "a", item=None),
    make_message(3, "a", quantity=-1),
    make_message(4, "c", discount_applied=None),
]
EXPECTED_QUARANTINE = [
    (2, "required_text"),
    (3, "positive_quantity,positive_total"),
    (3, "required_text"),
]


class RowReadCounter:
    """Counts the rows read from instrumented DataFrames across all Spark jobs."""

    def __init__(self, spark):
        self.rows = spark.sparkContext.accumulator(0)

    def watch(self, df: DataFrame) -> DataFrame:
        accumulator = self.rows

        def count_rows(batches):
            for batch in batches:
                accumulator.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    def watch_table(self, monkeypatch, table: Table, method_name: str) -> None:
        original_read = getattr(Table, method_name)

        def read_and_count(instance: Table, *args, **kwargs) -> DataFrame:
            df = original_read(instance, *args, **kwargs)
            return self.watch(df) if instance is table else df

        monkeypatch.setattr(Table, method_name, read_and_count)


@pytest.mark.parametrize("query", [jobs.sale_history, jobs.refresh_monthly_trend])
def test_feed_is_scanned_once_to_list_months_and_once_per_month(
    spark, monkeypatch, query
):
    counter = RowReadCounter(spark)
    feed = [
        make_message(1, "b", sent="2024-03-05"),
        make_message(2, None, sent="2024-04-05"),
    ]
    monkeypatch.setattr(
        jobs, "sales_ledger", lambda *_: make_sales_df(spark, [make_sale("a")])
    )
    monkeypatch.setattr(
        jobs, "till_feed", lambda *_: counter.watch(make_message_df(spark, feed))
    )
    assert query(spark, "unused").count()
    assert counter.rows.value == 3 * len(feed)


class TestHistory:
    @pytest.fixture
    def history(self, spark, tmp_path) -> SaleHistory:
        history = SaleHistory(spark, tmp_path)
        history.start_from(
            make_sales_df(
                spark, [make_sale("a"), make_sale("b"), make_sale("b"), make_sale(None)]
            )
        )
        return history

    def test_avoids_redundant_reads_of_stored_messages_and_versions(
        self, spark, history, monkeypatch
    ):
        history.apply(make_message_df(spark, [make_message(1, "a")]))
        message_counter = RowReadCounter(spark)
        version_counter = RowReadCounter(spark)
        message_counter.watch_table(monkeypatch, history.messages, "read")
        version_counter.watch_table(monkeypatch, history.versions, "read_files")
        history.apply(make_message_df(spark, [make_message(2, "a", quantity=2)]))
        # The stored message is read once for its ID and once for its values.
        assert (message_counter.rows.value, version_counter.rows.value) == (2, 1)

    def test_handles_nulls_duplicates_and_empty_batch(
        self, spark, history, either_join
    ):
        for batch in (EDGE_CASE_FEED, [], EDGE_CASE_FEED):
            history.apply(make_message_df(spark, batch))
        versions = values(
            history.versions.read(), "transaction_id", "version", "message_id"
        )
        assert versions == [
            ("a", 1, None),
            ("a", 2, 1),
            ("b", 1, None),
            ("b", 1, None),
            ("c", 1, 4),
            (None, 1, None),
        ]
        assert (
            values(history.quarantine.read(), "message_id", "reasons")
            == EXPECTED_QUARANTINE
        )


class TestTrend:
    def loader(
        self, spark, base_dir, ledger: list[dict], with_trend: bool = True
    ) -> TillLoader:
        get_sales_table(spark, base_dir / "sales").replace(make_sales_df(spark, ledger))
        trend = MonthlyTrend(spark, base_dir / "trend") if with_trend else None
        if trend:
            trend.rebuild(make_sales_df(spark, ledger))
        return TillLoader(spark, base_dir / "sales", base_dir / "quarantine", trend)

    def test_summary_refresh_requires_no_extra_scan(self, spark, tmp_path, monkeypatch):
        def count_rows_read(with_trend: bool) -> int:
            loader = self.loader(
                spark,
                tmp_path / str(with_trend),
                [make_sale("a"), make_sale("b")],
                with_trend,
            )
            counter = RowReadCounter(spark)
            counter.watch_table(monkeypatch, loader.table, "read_files")
            loader.upsert_corrections(
                make_message_df(spark, [make_message(1, "a", quantity=2)])
            )
            return counter.rows.value

        assert count_rows_read(with_trend=True) == count_rows_read(with_trend=False) > 0

    def test_handles_nulls_duplicates_and_empty_batch(
        self, spark, tmp_path, either_join
    ):
        ledger = [
            make_sale("a", category=None),
            make_sale("a", year_month="1999-01"),
            make_sale("b"),
            make_sale(None),
        ]
        loader = self.loader(spark, tmp_path, ledger)
        for batch in (EDGE_CASE_FEED, [], EDGE_CASE_FEED):
            loader.upsert_corrections(make_message_df(spark, batch))
        stored_rows = values(loader.table.read(), "transaction_id", "message_id")
        assert stored_rows == [("a", 1), ("a", 1), ("b", None), ("c", 4), (None, None)]
        assert values(loader.trend.read()) == [("2024-03", "Food", 35, 5, 7)]
        assert (
            values(loader.quarantine.read(), "message_id", "reasons")
            == EXPECTED_QUARANTINE
        )
