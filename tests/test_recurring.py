import pytest

from tests.support import (
    get_file_mtimes,
    make_message,
    make_message_df,
    record,
    values,
    write_export,
)
from tillbook.plans import recurring
from tillbook.plans.incremental import TillLoader
from tillbook.plans.recurring import load_new_exports

FILES = {
    "1.csv": [
        record(1, "A", "5", "1", "5"),
        record(2, None, "7", "1", "7"),
        record(3, "B", None, "1", None),
        record(4, "C", None, "1", None),
        record(5, total="11"),
    ],
    "2.csv": [
        record(6, "B", None, "2", None),
        record(7, "B", "7", "1", "7"),
        record(8, "A", "9", "1", "9", transaction_id="T1"),
        record(9, transaction_id="T3 "),
        record(10, transaction_id="T4 "),
        record(11, transaction_id="T5 "),
    ],
    "3.csv": [
        record(12, "C", "2", "1", "2"),
        record(13, None, "5", "3", None),
        record(14, transaction_id=" T7"),
    ],
}

# T2's item must not be imputed from a later file. T3 and T4 are dropped for missing prices. When their duplicate IDs
# arrive, T3's price can be imputed, so it counts as already cleaned; T4's price is still unknown.
EXPECTED_LOADED = [
    ("T1", "A", 5, "1.csv"),
    ("T12", "C", 2, "3.csv"),
    ("T13", "A", 15, "3.csv"),
    ("T2", "Unknown Item", 7, "1.csv"),
    ("T4", "A", 10, "2.csv"),
    ("T6", "B", 14, "2.csv"),
    ("T7", "B", 7, "2.csv"),
]
EXPECTED_QUARANTINE = [
    ("1.csv", 6, "product_identity"),
    ("2.csv", 5, "unique_id"),
    ("2.csv", 7, "unique_id"),
    ("3.csv", 4, "unique_id"),
]


@pytest.fixture
def load(spark, tmp_path):
    def run_load(*file_names: str) -> list[tuple]:
        for file_name in file_names:
            write_export(tmp_path / "exports" / file_name, FILES[file_name])
        sales_df = load_new_exports(spark, tmp_path / "exports", tmp_path / "sales")
        return values(sales_df, "transaction_id", "item", "total_spent", "file_name")

    return run_load


def read_quarantined_rows(spark, folder) -> list[tuple]:
    return values(
        spark.read.parquet(str(folder / "sales_runs/run=*/quarantine")),
        "file_name",
        "line_no",
        "reasons",
    )


def test_later_files_do_not_affect_earlier_files_in_same_run(
    spark, load, tmp_path, either_join
):
    assert load(*FILES) == EXPECTED_LOADED
    assert read_quarantined_rows(spark, tmp_path) == EXPECTED_QUARANTINE


def test_incremental_loads_recover_from_failure_and_ingest_each_file_once(
    spark, load, tmp_path, monkeypatch
):
    original_add = recurring._add

    def add_then_fail(*args):
        original_add(*args)
        raise InterruptedError

    load("1.csv")
    write_export(tmp_path / "exports" / "1.csv", [record(99)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(recurring, "_add", add_then_fail)
        load("2.csv")
    load()
    assert (
        load("3.csv") == EXPECTED_LOADED
        and read_quarantined_rows(spark, tmp_path) == EXPECTED_QUARANTINE
    )

    mtimes_before = get_file_mtimes(tmp_path)
    assert load() == EXPECTED_LOADED and get_file_mtimes(tmp_path) == mtimes_before

    loader = TillLoader(spark, tmp_path / "sales", tmp_path / "invalid")
    loader.upsert_corrections(make_message_df(spark, [make_message(1, "T1")]))
    assert load() == [("T1", "A", 5, None), *EXPECTED_LOADED[1:]]
