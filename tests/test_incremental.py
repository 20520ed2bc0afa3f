import pytest

from tests.support import (
    get_file_mtimes,
    make_message,
    make_message_df,
    make_sale,
    make_sales_df,
    values,
)
from tillbook.plans.incremental import MonthlyTrend, TillLoader
from tillbook.sources.sales_table import get_sales_table
from tillbook.sources.tables import IncompleteWriteError

LEDGER = [
    make_sale("old", day="2023-07-01"),
    make_sale("moves", day="2024-01-31"),
    make_sale("stays", day="2024-02-01"),
]
FEED = [
    make_message(1, "new", quantity=2),
    make_message(2, "new", quantity=3),
    make_message(3, "moves", quantity=4, day="2024-02-02", discount_applied=None),
    make_message(4, "moves", quantity=-1),
    make_message(5, "stays", total_spent=99.0),
]
EXPECTED_MERGED = [
    ("moves", "2024-02", 4, 3),
    ("new", "2024-03", 3, 2),
    ("old", "2023-07", 1, None),
    ("stays", "2024-02", 1, None),
]
EXPECTED_TREND = [
    ("2023-07", "Food", 5, 1, 1),
    ("2024-02", "Food", 25, 2, 5),
    ("2024-03", "Food", 15, 1, 3),
]
EXPECTED_QUARANTINE = [(4, "positive_quantity,positive_total"), (5, "product_identity")]


@pytest.fixture
def trend(spark, tmp_path):
    trend = MonthlyTrend(spark, tmp_path / "trend")
    trend.rebuild(make_sales_df(spark, LEDGER))
    return trend


@pytest.fixture
def loader(spark, tmp_path, trend):
    get_sales_table(spark, tmp_path / "sales").replace(make_sales_df(spark, LEDGER))
    return TillLoader(spark, tmp_path / "sales", tmp_path / "quarantine", trend)


def stored(loader):
    return values(
        loader.table.read(), "transaction_id", "year_month", "quantity", "message_id"
    )


def test_append_inserts_first_message_per_sale_once_without_rewriting_files(
    spark, tmp_path, loader, either_join
):
    initial_mtimes = get_file_mtimes(tmp_path)
    loader.append_new_sales(make_message_df(spark, FEED * 2))
    assert [row for row in stored(loader) if row[3]] == [("new", "2024-03", 2, 1)]
    assert (
        values(loader.quarantine.read(), "message_id", "reasons") == EXPECTED_QUARANTINE
    )
    assert values(loader.trend.read())[-1] == ("2024-03", "Food", 10, 1, 2)

    mtimes_after_append = get_file_mtimes(tmp_path)
    assert initial_mtimes.items() < mtimes_after_append.items()
    loader.append_new_sales(make_message_df(spark, FEED))
    assert get_file_mtimes(tmp_path) == mtimes_after_append


def test_upsert_rewrites_only_affected_partitions(
    spark, tmp_path, loader, trend, either_join
):
    def get_july_mtimes():
        return {
            path: mtime
            for path, mtime in get_file_mtimes(tmp_path).items()
            if "2023-07" in path
        }

    initial_mtimes = get_july_mtimes()
    loader.upsert_corrections(make_message_df(spark, FEED * 2))
    assert (stored(loader), values(trend.read())) == (EXPECTED_MERGED, EXPECTED_TREND)
    assert "2024-01" not in loader.table.partitions() + trend.table.partitions()
    assert len(initial_mtimes) == 2 and get_july_mtimes() == initial_mtimes

    mtimes_after_upsert = get_file_mtimes(tmp_path)
    loader.upsert_corrections(make_message_df(spark, FEED))
    assert get_file_mtimes(tmp_path) == mtimes_after_upsert


def test_upsert_preserves_unaffected_files_in_same_partition(
    spark, tmp_path, loader, trend
):
    loader.append_new_sales(
        make_message_df(spark, [make_message(1, "later", day="2024-02-09")])
    )
    initial_mtimes = get_file_mtimes(tmp_path / "sales")
    loader.upsert_corrections(
        make_message_df(
            spark,
            [make_message(2, "later", 0.1, 3, "2024-02-09"), make_message(3, "new")],
        )
    )
    replaced_files = (
        initial_mtimes.items() - get_file_mtimes(tmp_path / "sales").items()
    )
    assert (
        sum("2024-02" in path for path in initial_mtimes) == 2
        and len(replaced_files) == 1
    )
    assert values(trend.read())[2:] == [
        ("2024-02", "Food", 5.3, 2, 4),
        ("2024-03", "Food", 5, 1, 1),
    ]


def test_upsert_quarantines_messages_missing_required_text(spark, loader):
    loader.upsert_corrections(
        make_message_df(
            spark, [make_message(1, "old", item="N/A"), make_message(2, "")]
        )
    )
    assert [row[3] for row in stored(loader)] == [None] * 3
    assert values(loader.quarantine.read(), "reasons") == [("required_text",)] * 2


def test_upsert_ignores_stale_message_in_later_batch(spark, loader):
    loader.upsert_corrections(make_message_df(spark, FEED[1:]))
    loader.upsert_corrections(make_message_df(spark, [FEED[0], FEED[3]]))
    assert stored(loader) == EXPECTED_MERGED
    assert (
        values(loader.quarantine.read(), "message_id", "reasons") == EXPECTED_QUARANTINE
    )


@pytest.mark.parametrize("summary_written", [False, True])
def test_retry_after_interruption_restores_table_and_summary_consistency(
    spark, loader, trend, monkeypatch, summary_written
):
    original_refresh = trend.refresh

    def interrupt_refresh(*args):
        if summary_written:
            original_refresh(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(trend, "refresh", interrupt_refresh)
        loader.upsert_corrections(make_message_df(spark, FEED))
    with pytest.raises(IncompleteWriteError, match="run that again"):
        loader.table.compact()
    loader.upsert_corrections(make_message_df(spark, FEED))
    assert (stored(loader), values(trend.read())) == (EXPECTED_MERGED, EXPECTED_TREND)
