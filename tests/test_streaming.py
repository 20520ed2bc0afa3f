import os
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    frame,
    make_message,
    make_message_df,
    record,
    make_sale,
    make_sales_df,
    values,
    write_export,
    write_parquet,
)
from tillbook.plans.incremental import TillLoader
from tillbook.schema import MESSAGE_SCHEMA, SALES_SCHEMA
from tillbook.sources.folders import Folder
from tillbook.sources.sales_table import get_sales_table
from tillbook.sources.tables import Table
from tillbook.streaming.batch_log import BatchLog
from tillbook.streaming.exports import ExportFolderStream
from tillbook.streaming.sales import CustomerTotalsStream, TopProductsStream
from tillbook.streaming.tills import (
    CleanAndLoadStream,
    DailyRevenueStream,
    QualityMonitorStream,
)


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Run a streaming job with one file per micro-batch, restarting it for each batch.

    A failure is injected during the second batch's first write, so Spark replays a partially applied batch. Each
    file's modification time is set one month earlier than the previous file's.
    """
    original_begin_exchange = Table.begin_exchange

    def begin_exchange_then_fail(*args):
        original_begin_exchange(*args)
        raise InterruptedError

    def run_batches(make_job, write_batch, batches):
        for batch_id, rows in enumerate(batches):
            write_batch(tmp_path / "inbox" / f"{batch_id}.data", rows)
            os.utime(
                tmp_path / "inbox" / f"{batch_id}.data",
                (0, time.time() - batch_id * 30 * 86400),
            )
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(Table, "begin_exchange", begin_exchange_then_fail)
                    job = make_job(tmp_path / "out")
                    job.catch_up(job.watch(tmp_path / "inbox"))
            job = make_job(tmp_path / "out")
            job.catch_up(job.watch(tmp_path / "inbox"))
        return job

    return run_batches


def write_messages(path, rows):
    write_parquet(path, rows, MESSAGE_SCHEMA)


def write_sales(path, rows):
    write_parquet(path, rows, SALES_SCHEMA)


def test_each_export_is_ingested_once(spark, deliver):
    def write_batch(path, rows):
        write_export(path, rows, trailer="," * 11 + "\n" if len(rows) == 3 else "")

    second_batch = [
        record(1),
        record(2, item="N/A", transaction_date="2024-01-02"),
        record(3, transaction_date="today"),
    ]
    job = deliver(
        lambda output_dir: ExportFolderStream(spark, output_dir),
        write_batch,
        [[], second_batch, [record(1)]],
    )
    assert values(job.result()) == [
        ("0.data", 0, 0, 0, None, None),
        ("1.data", 3, 1, 1, date(2024, 1, 2), date(2024, 3, 5)),
        ("2.data", 1, 0, 0, date(2024, 3, 5), date(2024, 3, 5)),
    ]
    assert (job.records.read().count(), job.set_aside.read().count()) == (4, 1)


def test_empty_and_hidden_exports_are_reported(spark, tmp_path):
    write_export(tmp_path / "inbox/_x.csv", [record(1)])
    (tmp_path / "inbox/empty.csv").touch()
    job = ExportFolderStream(spark, tmp_path / "out")
    job.catch_up(job.watch(tmp_path / "inbox"))
    assert values(job.result()) == [("empty.csv", 0, 0, 0, None, None)]
    assert values(job.faulty_files(), "file_name") == [("_x.csv",)]


def test_loads_earliest_valid_message_regardless_of_arrival_order(spark, deliver):
    ledger_df = make_sales_df(
        spark,
        [make_sale("b", 6), make_sale("a", 5), make_sale("0", 9, item="Unknown Item")],
    )
    refund = make_message(1, "new", quantity=-1, total_spent=None)
    batches = [
        [make_message(9, "new", quantity=9), make_message(3, "a"), refund],
        [
            make_message(5, "odd", 9, item=None),
            make_message(6, "found", 6, 2, item=None, price_per_unit=None),
            refund,
        ],
        [
            make_message(2, "new", quantity=2, price_per_unit=None, total_spent=None),
            make_message(9, "new", quantity=9),
        ],
    ]
    job = deliver(
        lambda output_dir: CleanAndLoadStream(spark, output_dir, ledger_df),
        write_messages,
        batches,
    )
    assert values(spark.read.parquet(job.new_sales.folder.path)) == values(job.result())
    assert values(
        job.result(), "transaction_id", "item", "total_spent", "message_id"
    ) == [
        ("found", "A", 12, 6),
        ("new", "A", 10, 2),
        ("odd", "Unknown Item", 9, 5),
    ]
    assert values(job.quarantine.read()) == [
        (*refund.values(), "positive_quantity,positive_total")
    ]


def test_running_stream_picks_up_ledger_appends_and_upserts(spark, tmp_path):
    ledger = get_sales_table(spark, tmp_path / "sales")
    loader = TillLoader(spark, tmp_path / "sales", tmp_path / "invalid")
    ledger.replace(make_sales_df(spark, [make_sale("a")]))
    write_messages(tmp_path / "inbox/1.data", [make_message(1, "b")])
    write_messages(
        tmp_path / "2.data",
        [make_message(4, "a"), make_message(5, "c"), make_message(6, "d")],
    )
    job = CleanAndLoadStream(spark, tmp_path / "out", ledger)
    query = job.start(job.watch(tmp_path / "inbox"), processingTime="200 milliseconds")
    try:
        query.processAllAvailable()
        loader.upsert_corrections(
            make_message_df(
                spark, [make_message(2, "a", quantity=2), make_message(3, "c")]
            )
        )
        (tmp_path / "2.data").rename(tmp_path / "inbox/2.data")
        deadline = time.monotonic() + 60
        while query.lastProgress.batchId < 1 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result(), "transaction_id") == [("b",), ("d",)]


def test_out_of_order_message_reassigns_revenue_date(spark, deliver, either_join):
    on_time = make_message(4, "b", 3, sent="2024-03-07")
    batches = [
        [
            make_message(9, "a", 50, day="2024-03-01"),
            on_time,
            make_message(1, "a", location=None),
            make_message(2, "c", 0),
        ],
        [
            make_message(5, "a", 0.1, sent="2024-03-08"),
            on_time,
            make_message(8, "b", 70),
        ],
        [make_message(7, "a", 60, day="2024-03-02")],
    ]
    job = deliver(
        lambda output_dir: DailyRevenueStream(spark, output_dir),
        write_messages,
        batches,
    )
    assert values(job.result()) == [(date(2024, 3, 5), "Web Shop", 2, 3.1, 1, 0.1)]


def test_counts_quality_issues_per_message_and_deliveries_per_row(spark, deliver):
    invalid = make_message(1, None, quantity=0, total_spent=3.0, discount_applied=None)
    batches = [
        [invalid, invalid],
        [
            invalid,
            make_message(2, "b", total_spent=None),
            make_message(3, "c", sent="2024-06-01"),
        ],
        [],
    ]
    job = deliver(
        lambda output_dir: QualityMonitorStream(spark, output_dir),
        write_messages,
        batches,
    )
    assert values(job.result()) == [
        (date(2024, 3, 5), 4, 2, 2, 1, 1, 1),
        (date(2024, 6, 1), 1, 1, 0, 0, 0, 0),
    ]


def test_product_reentering_top_k_retains_earlier_sales(spark, deliver):
    batches = [
        [make_sale(1, 5, item="A"), make_sale(2, 1, location="Kiosk")],
        [make_sale(3, 8, item="B")],
        [make_sale(4, 3, item="A")],
    ]
    job = deliver(
        lambda output_dir: TopProductsStream(spark, output_dir, k=1),
        write_sales,
        batches,
    )
    assert values(job.result()) == [
        ("Kiosk", 1, "A", "Food", 1, 1, 1),
        ("Web Shop", 1, "A", "Food", 8, 2, 2),
    ]


def test_customer_table_has_one_row_per_customer(spark, deliver):
    batches = [
        [make_sale(1, 0.1), make_sale(2, customer_id="C2")],
        [make_sale(3, 0.2, day="2020-01-01")],
        [make_sale(4, 0.3)],
    ]
    job = deliver(
        lambda output_dir: CustomerTotalsStream(spark, output_dir), write_sales, batches
    )
    day = date(2024, 3, 5)
    assert values(job.result()) == [
        ("C1", 0.6, 3, 0.2, date(2020, 1, 1), day),
        ("C2", 5, 1, 5, day, day),
    ]
    assert values(spark.read.parquet(job.customers.folder.path)) == values(job.result())


def test_stream_picks_up_source_table_appends(spark, tmp_path):
    table = get_sales_table(spark, tmp_path / "sales")
    table.replace(make_sales_df(spark, [make_sale(1)]))
    job = CustomerTotalsStream(spark, tmp_path / "out")
    query = job.start(job.watch(table.folder), partitions=2, processingTime="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    table.append(make_sales_df(spark, [make_sale(2, 7, day="2024-04-01")]))
    job.catch_up(job.watch(table.folder))
    assert values(job.result(), "lifetime_spend", "orders") == [(12, 2)]
    assert spark.conf.get("spark.sql.shuffle.partitions") != "2"


def test_batch_log_compacts_batches_and_rejects_stale_batch_id(spark, tmp_path):
    log = BatchLog(
        Folder(spark, tmp_path),
        "n long",
        lambda df: df.selectExpr("sum(n) AS n"),
        fan_in=2,
    )
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        log.record(frame(spark, [(10**batch_id,)], "n long"), batch_id)
    assert values(log.read()) == [(1111111,)]
    assert log.folder.names() == ["batch=3", "batch=5", "batch=6"]
    with pytest.raises(RuntimeError, match="checkpoint"):
        log.record(frame(spark, [], "n long"), 0)
