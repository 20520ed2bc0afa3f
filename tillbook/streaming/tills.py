"""Streaming jobs for till messages, which can be late, out of order or duplicated.

Spark's streaming deduplication keeps the first row to arrive and shuffles all duplicates of a key to one
task. These jobs must keep the lowest message ID regardless of arrival order, so each batch is deduplicated
on its own and then merged with the stored data.
"""

import time
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    datediff,
    inline,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from tillbook.cleaning.recovery import RecoveryLookups
from tillbook.cleaning.sales import finish
from tillbook.cleaning.standardize import label_discount
from tillbook.cleaning.validation import judge_messages
from tillbook.functions.money import product_matches, sum_cents, to_amount
from tillbook.operators.columns import all_not_null
from tillbook.operators.dedup import dedup_by_key
from tillbook.operators.joins import KeyedBatch
from tillbook.operators.metrics import group_metrics, alias_columns
from tillbook.plans.quarantine import message_quarantine, quarantine_messages
from tillbook.schema import (
    EXPORT_FIELDS,
    MESSAGE_SCHEMA,
    NUMBER_FIELDS,
    SALES_WITH_MESSAGE_ID_SCHEMA,
)
from tillbook.session import run_concurrently
from tillbook.sources.folders import Location
from tillbook.sources.tables import MAX_SMALL_FILES, Table, IncompleteWriteError
from tillbook.sources.upserts import upsert
from tillbook.streaming.batch_log import BatchLog, Snapshot
from tillbook.streaming.job import StreamJob

# Backoff before each retry of a batch that failed because another job was writing to the ledger.
RETRY_DELAYS_SECONDS = (1, 2, 5, 15, 60, 120)


def _deduplicate_transactions(rows: DataFrame) -> DataFrame:
    return dedup_by_key(rows, ["transaction_id"], "message_id")


def _sum_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    return group_metrics(
        rows,
        keys,
        {name: zeroifnull(F.sum(name)) for name in rows.columns if name not in keys},
    )


class TillStream(StreamJob):
    """Base class for streaming jobs that consume till messages."""

    def source(self, reader: DataStreamReader, folder: Location) -> DataFrame:
        return reader.schema(MESSAGE_SCHEMA).parquet(str(folder))


class CleanAndLoadStream(TillStream):
    """Cleans, validates and loads sales missing from the ledger, using each sale's valid message with the lowest ID.

    Recovery lookups are built from the ledger once per run and never from the stream, so missing values are
    filled the same way regardless of arrival time. If the ledger is a ``Table``, it is re-read for each batch's
    check for existing IDs, so other jobs may modify it concurrently. ``new_sales`` holds one row per sale,
    and invalid messages are written unmodified to ``quarantine``.
    """

    def __init__(
        self, spark: SparkSession, out_dir: Location, ledger: Table | DataFrame
    ):
        super().__init__(spark, out_dir)
        self.open_ledger = ledger.read if isinstance(ledger, Table) else lambda: ledger
        self.new_sales = Table(
            self.out / "new_sales",
            SALES_WITH_MESSAGE_ID_SCHEMA,
            cluster_by=["transaction_id"],
        )
        self.new_sales.folder.create()
        self.quarantine = message_quarantine(self.out / "quarantine")

    @cached_property
    def catalogue(self) -> RecoveryLookups:
        return RecoveryLookups.learn_from_sales(self.open_ledger())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if (batch_id + 1) % MAX_SMALL_FILES == 0:
            run_concurrently(
                self.spark, self.new_sales.compact, self.quarantine.compact
            )
        for delay in RETRY_DELAYS_SECONDS:
            try:
                return self._store(batch_df)
            except (IncompleteWriteError, PySparkException, Py4JJavaError) as error:
                if not isinstance(
                    error, IncompleteWriteError
                ) and "FILE_NOT_EXIST" not in str(error):
                    raise
                time.sleep(delay)
        return self._store(batch_df)

    def _store(self, batch_df: DataFrame) -> None:
        recovered_df = self.catalogue.recover(
            batch_df.withColumn("as_sent", struct(*MESSAGE_SCHEMA.names))
        )
        validation = judge_messages(finish(label_discount(recovered_df)), any_text=True)

        def upsert_sales() -> None:
            deduped = KeyedBatch(
                _deduplicate_transactions(
                    validation.passed.select(*SALES_WITH_MESSAGE_ID_SCHEMA.names)
                ),
                "transaction_id",
            )
            upsert(
                self.new_sales,
                deduped.absent_from(self.open_ledger()),
                deduped.key,
                "message_id",
                lowest=True,
            )

        run_concurrently(
            self.spark,
            upsert_sales,
            lambda: quarantine_messages(
                validation.failed.select("as_sent.*", "reasons"), self.quarantine
            ),
        )

    def result(self) -> DataFrame:
        return self.new_sales.read()


class DailyRevenueStream(TillStream):
    """Maintains order counts and revenue per transaction date and channel, with subtotals for late uploads.

    Each sale is counted once, using its lowest message ID. If a message with a lower ID arrives later, the
    previously counted one is retracted, so a batch never requires recomputing a whole day.
    """

    COUNTED = """
        transaction_id string, message_id bigint, transaction_date date, location string, total_spent double,
        late boolean
    """
    DAYS = """
        transaction_date date, location string, orders bigint, cents decimal(38,0), late_orders bigint,
        late_cents decimal(38,0)
    """

    def __init__(
        self, spark: SparkSession, out_dir: Location, late_after_days: int = 2
    ):
        super().__init__(spark, out_dir)
        self.late_after_days = late_after_days
        self.counted = BatchLog(
            self.out / "counted",
            self.COUNTED,
            _deduplicate_transactions,
            cluster_by=["transaction_id"],
        )
        self.days = Snapshot(self.out / "days", self.DAYS, self._days_with_sales)

    @staticmethod
    def _days_with_sales(deltas_df: DataFrame) -> DataFrame:
        return _sum_by_keys(deltas_df, "transaction_date", "location").filter(
            "orders > 0"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(
            all_not_null(["transaction_id", "location", "transaction_date"])
            & (col("total_spent") > 0)
        )
        is_late = (
            datediff(col("sent_at").cast("date"), "transaction_date")
            > self.late_after_days
        )
        return valid_df.withColumn("late", is_late).select(*self.counted.schema.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.counted.holds(batch_id):
            return
        incoming = KeyedBatch(_deduplicate_transactions(batch_df), "transaction_id")
        # Write the daily totals first: their deltas are computed against the sales counted before this batch.
        self.days.record(
            self._change(incoming.matches_in(self.counted.entries()), incoming.frame),
            batch_id,
        )
        self.counted.record(incoming.frame, batch_id)

    @staticmethod
    def _change(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Compute deltas: add each sale's lowest-ID message and retract its lowest stored one. These often cancel."""

        def build_signed_entry(sign: int, order_by: str) -> Column:
            entry = struct(
                "transaction_date",
                "location",
                "total_spent",
                "late",
                lit(sign).alias("sign"),
            )
            return min_by(entry, order_by)

        candidates_df = existing_df.withColumn(
            "stored_id", col("message_id")
        ).unionByName(incoming_df, allowMissingColumns=True)
        entries = array_compact(
            array(
                build_signed_entry(1, "message_id"), build_signed_entry(-1, "stored_id")
            )
        )
        entries_df = group_metrics(
            candidates_df, ["transaction_id"], {"bookings": entries}
        ).select(inline("bookings"))

        sign, is_late = col("sign"), col("late")
        signed_amount = sign * col("total_spent")
        delta_metrics = {
            "orders": F.sum(sign),
            "cents": sum_cents(signed_amount),
            "late_orders": F.sum(when(is_late, sign)),
            "late_cents": sum_cents(when(is_late, signed_amount)),
        }
        return group_metrics(
            entries_df, ["transaction_date", "location"], delta_metrics
        )

    def result(self) -> DataFrame:
        return self.days.read().select(
            "transaction_date",
            "location",
            "orders",
            to_amount(col("cents")).alias("revenue"),
            "late_orders",
            to_amount(col("late_cents")).alias("late_revenue"),
        )


class QualityMonitorStream(TillStream):
    """Counts deliveries, distinct messages and data quality issues per upload date to detect faulty sources early."""

    DAYS = """
        sent_date date, deliveries bigint, messages bigint, incomplete bigint, unknown_discount bigint,
        not_positive bigint, wrong_total bigint
    """

    def __init__(self, spark: SparkSession, out_dir: Location):
        super().__init__(spark, out_dir)
        # Stored IDs are already unique. Compaction only keeps them sorted so that lookups can skip older IDs.
        self.seen = BatchLog(
            self.out / "seen",
            "message_id bigint",
            lambda df: df,
            cluster_by=["message_id"],
        )
        self.days = Snapshot(
            self.out / "days",
            self.DAYS,
            lambda deltas_df: _sum_by_keys(deltas_df, "sent_date"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        violations = {
            "incomplete": ~all_not_null(
                name for name in EXPORT_FIELDS if name != "discount_applied"
            ),
            "unknown_discount": isnull("discount_applied"),
            "not_positive": least(*NUMBER_FIELDS) <= 0,
            "wrong_total": ~product_matches(*map(col, NUMBER_FIELDS)),
        }
        flags = alias_columns(
            {name: condition.cast("long") for name, condition in violations.items()}
        )
        return stream_df.select(
            "message_id", col("sent_at").cast("date").alias("sent_date"), *flags
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.seen.holds(batch_id):
            return
        incoming = KeyedBatch(
            group_metrics(batch_df, batch_df.columns, {"deliveries": count("*")}),
            "message_id",
        )
        new_messages_df = (
            incoming.absent_from(self.seen.entries())
            .drop("deliveries")
            .withColumn("messages", lit(1))
        )
        deliveries_df = incoming.frame.select("sent_date", "deliveries")
        # Write the daily totals first: their deltas are computed against the messages seen before this batch.
        self.days.record(
            deliveries_df.unionByName(new_messages_df, allowMissingColumns=True),
            batch_id,
        )
        self.seen.record(new_messages_df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()
