"""Shuffle volume tests using synthetic sales with long, incompressible customer IDs."""

import random
import re
from collections.abc import Callable
from pathlib import Path

import pytest

from tests import support
from tests.support import values
from tillbook.operators.checks import check_unique
from tillbook.plans import queries as jobs
from tillbook.plans.history import SaleHistory
from tillbook.plans.recurring import load_new_exports
from tillbook.plans.run import Run
from tillbook.quality import queries as quality
from tillbook.reports import segments
from tillbook.schema import RAW_SCHEMA
from tillbook.sources.datasets import raw_transactions
from tillbook.workspace import get_checkpoint_dir

SALES, ID_BYTES = 2000, 2000


@pytest.fixture(scope="module")
def customers() -> list[str]:
    rng = random.Random(0)
    return [rng.randbytes(ID_BYTES // 2).hex() for _ in range(SALES)]


@pytest.fixture
def export(tmp_path, customers) -> str:
    """Create a data folder whose export ends with ten exact duplicates, ten conflicts and one invalid record."""
    records = [
        support.record(n, customer_id=customer) for n, customer in enumerate(customers)
    ]
    duplicates = [
        records[n]
        | {"row_no": SALES + n, "payment_method": "Card" if n % 2 else "Cash"}
        for n in range(20)
    ]
    undated = support.record(SALES + 20, transaction_date=None)
    support.write_parquet(
        tmp_path / "data" / "raw_transactions.parquet",
        [*records, *duplicates, undated],
        RAW_SCHEMA,
    )
    return str(tmp_path / "data")


def measure_write_amplification(
    folders: list[str], pattern: str, action: Callable
) -> tuple[object, float]:
    """Return the action's result and the size of its new matching files as a multiple of the sales data size."""

    def list_files() -> set[Path]:
        return {path for folder in folders for path in Path(folder).rglob(pattern)}

    def get_file_size(path: Path) -> int:
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    files_before, result = list_files(), action()
    return result, sum(map(get_file_size, list_files() - files_before)) / (
        SALES * ID_BYTES
    )


def measure_shuffle_amplification(spark, action: Callable) -> tuple[object, float]:
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return measure_write_amplification(
        [local_dir.getPath() for local_dir in local_dirs], "shuffle_*.data", action
    )


def test_corrections_do_not_shuffle_unchanged_sales(
    spark, tmp_path, customers, either_join
):
    history = SaleHistory(spark, tmp_path)
    history.start_from(
        support.make_sales_df(
            spark,
            [support.make_sale(n, customer_id=c) for n, c in enumerate(customers)],
        )
    )
    corrected_ids = range(0, SALES, 50)
    batch_df = support.make_message_df(
        spark, [support.make_message(n, n, quantity=2) for n in corrected_ids]
    )
    assert (
        measure_shuffle_amplification(spark, lambda: history.apply(batch_df))[1] < 0.5
    )
    expected = [(str(n), 1, 1) for n in range(SALES)] + [
        (str(n), 2, 2) for n in corrected_ids
    ]
    assert values(
        history.versions.read(), "transaction_id", "version", "quantity"
    ) == sorted(expected)


def test_cube_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(segments, "VISITS_PER_TASK", 10)
    num_tasks = spark.sparkContext.defaultParallelism + 5
    sales = [
        support.make_sale(n, customer_id=f"C{n // 2}") for n in range(10 * num_tasks)
    ]
    cube_df = segments.sales_cube(support.make_sales_df(spark, sales))
    assert re.findall(
        r"hashpartitioning\(.*customer_id#\d+, (\d+)\)",
        support.get_executed_plan(cube_df),
    ) == [str(num_tasks)]
    assert (
        values(cube_df, "orders", "customers") == [(10 * num_tasks, 5 * num_tasks)] * 8
    )


def test_pipeline_shuffles_sales_only_for_date_sort(spark, tmp_path, export):
    run = Run(spark, raw_transactions(spark, export), tmp_path / "out")
    assert (
        measure_shuffle_amplification(spark, lambda: run.execute(through="load"))[1]
        < 1.5
    )
    assert values(run.table.read(), "transaction_id") == sorted(
        (f"T{n}",) for n in range(SALES)
    )


def test_conflict_detection_does_not_shuffle_unique_records(spark, export, either_join):
    conflicts, amplification = measure_shuffle_amplification(
        spark, lambda: values(quality.duplicate_conflicts(spark, export))
    )
    assert (
        conflicts
        == [(SALES + n, f"T{n}", n, "payment_method", False) for n in range(1, 20, 2)]
        and amplification < 0.25
    )


def test_recurring_load_checkpoints_ids_instead_of_full_rows(
    spark, tmp_path, customers
):
    input_dir = tmp_path / "inbox"
    table_dir = tmp_path / "sales"
    support.write_export(
        input_dir / "a.csv",
        [support.record(n, customer_id=c) for n, c in enumerate(customers)],
    )
    get_checkpoint_dir(spark)
    checkpoint_dirs = [spark.sparkContext.getCheckpointDir().removeprefix("file:")]
    sales_df, amplification = measure_write_amplification(
        checkpoint_dirs,
        "rdd-*/part-*",
        lambda: load_new_exports(spark, input_dir, table_dir),
    )
    assert (
        values(sales_df, "customer_id", "file_name")
        == sorted((c, "a.csv") for c in customers)
        and amplification < 0.25
    )


def test_uniqueness_check_prefilters_valid_keys_by_hash(spark, tmp_path, customers):
    keys_path = str(tmp_path / "keys")
    support.frame(
        spark, [(key,) for key in [*customers, customers[0], None]], "key string"
    ).write.parquet(keys_path)
    violations, amplification = measure_shuffle_amplification(
        spark, lambda: values(check_unique(spark.read.parquet(keys_path), ["key"]))
    )
    assert violations == [(customers[0], 2), (None, 1)] and amplification < 0.25
