"""Incremental loading of till messages into the sales table.

The table's IDs are scanned to find affected rows, but only files containing a corrected sale are rewritten.
Only valid messages are loaded, which preserves the not-null and positive-value constraints, and the primary
key is checked before a merge is committed. Every job is idempotent and can be rerun after either a failed
or a successful run.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, asc, col, collect_set, desc, lit, trunc
from pyspark.sql.types import StructType

from tillbook.cleaning.standardize import label_discount
from tillbook.cleaning.validation import judge_messages
from tillbook.functions.money import sum_cents
from tillbook.operators.columns import calendar_columns
from tillbook.operators.dedup import dedup_by_key
from tillbook.operators.joins import KeyedBatch
from tillbook.operators.metrics import group_metrics
from tillbook.plans.load import require_reconciled
from tillbook.plans.quarantine import message_quarantine, quarantine_messages
from tillbook.reports.measures import revenue, summarize
from tillbook.schema import SALES_WITH_LINEAGE_SCHEMA
from tillbook.session import run_concurrently
from tillbook.sources.folders import Folder, Location
from tillbook.sources.sales_table import get_sales_table
from tillbook.sources.tables import Table, Validator
from tillbook.sources.upserts import Upsert
from tillbook.workspace import pin

KEY = "transaction_id"
_GROUP_KEYS = ("year_month", "category")
_TREND_INPUT_COLUMNS = (*_GROUP_KEYS, "quantity", "total_spent")


def messages_to_sales(messages: DataFrame) -> DataFrame:
    """Convert messages to sales rows: label the discount flag, add calendar columns and keep other values as is."""
    return calendar_columns(label_discount(messages), "transaction_date").to(
        SALES_WITH_LINEAGE_SCHEMA
    )


def monthly_batches(messages: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch for each calendar month present in ``sent_at``, oldest first."""
    sent_at = col("sent_at")
    months = messages.agg(collect_set(trunc(sent_at.cast("date"), "month"))).first()[0]
    for month in sorted(months):
        start, end = (
            add_months(lit(month), offset).cast("timestamp_ntz") for offset in (0, 1)
        )
        yield messages.filter((sent_at >= start) & (sent_at < end))


class MonthlyTrend:
    """A materialized sales summary by month and category, partitioned by month."""

    SCHEMA = "year_month string, category string, revenue double, orders bigint, units_sold bigint, cents decimal(38,0)"

    def __init__(self, spark: SparkSession, path: Location):
        self.table = Table(
            Folder(spark, path),
            StructType.fromDDL(self.SCHEMA),
            "year_month",
            col("year_month"),
        )

    def rebuild(self, sales: DataFrame) -> None:
        """Rebuild the summary from the full sales table."""
        self.table.replace(summarize(sales, *_GROUP_KEYS).select("*", revenue()))

    def after(self, added: DataFrame, removed: DataFrame) -> DataFrame:
        """Compute updated summary rows for the months affected by the ``added`` and ``removed`` sales."""
        added = added.select(*_TREND_INPUT_COLUMNS)
        removed = removed.select(*_TREND_INPUT_COLUMNS)
        signed_sales = added.withColumn("sign", lit(1)).unionByName(
            removed.withColumn("sign", lit(-1))
        )
        sign = col("sign")
        delta_metrics = {
            "orders": F.sum(sign),
            "units_sold": F.sum(sign * col("quantity")),
            "cents": sum_cents(sign * col("total_spent")),
        }
        deltas = pin(
            group_metrics(signed_sales, _GROUP_KEYS, delta_metrics),
            months=collect_set("year_month"),
        )
        combined = (
            self.table.read(deltas.metrics["months"])
            .drop("revenue")
            .unionByName(deltas.frame)
        )
        return group_metrics(
            combined, _GROUP_KEYS, {name: F.sum(name) for name in delta_metrics}
        ).select("*", revenue())

    def refresh(self, updates: DataFrame) -> None:
        """Idempotently overwrite partitions with the result of ``after``, dropping groups with no orders left."""
        self.table.replace_partitions(
            updates.filter("orders > 0"),
            updates.agg(collect_set("year_month")).first()[0],
        )

    def read(self) -> DataFrame:
        """Read the stored summary."""
        return self.table.read().drop("cents")


class TillLoader:
    """Loads till messages into the sales table, quarantines invalid ones, and updates the optional ``trend``."""

    def __init__(
        self,
        spark: SparkSession,
        table_dir: Location,
        quarantine_dir: Location,
        trend: MonthlyTrend | None = None,
    ):
        self.spark = spark
        self.table = get_sales_table(spark, table_dir, SALES_WITH_LINEAGE_SCHEMA)
        self.quarantine = message_quarantine(Folder(spark, quarantine_dir))
        self.trend = trend

    def append_new_sales(self, messages: DataFrame) -> None:
        """Insert each new sale from its first valid message, leaving existing rows unchanged."""
        self._load(messages, asc("message_id"), self._append)

    def upsert_corrections(self, messages: DataFrame) -> None:
        """Upsert the latest valid message for each sale.

        Each row stores its source message ID, so batches may arrive in any order.
        """
        self._load(messages, desc("message_id"), self._merge)

    def _load(
        self,
        messages: DataFrame,
        dedup_order: Column,
        write_batch: Callable[[KeyedBatch], None],
    ) -> None:
        self._finish()
        validation = judge_messages(messages)
        run_concurrently(
            self.spark,
            lambda: write_batch(
                KeyedBatch(
                    messages_to_sales(
                        dedup_by_key(validation.passed, [KEY], dedup_order)
                    ),
                    KEY,
                )
            ),
            lambda: quarantine_messages(validation.failed, self.quarantine),
        )

    def _append(self, batch: KeyedBatch) -> None:
        new_sales = pin(batch.absent_from(self.table.read()))
        if new_sales.rows:
            self._change(
                new_sales.frame,
                [],
                partial(require_reconciled, new_sales.frame),
                new_sales.frame,
                new_sales.frame.limit(0),
            )

    def _merge(self, batch: KeyedBatch) -> None:
        upsert = Upsert(
            self.table,
            batch,
            "message_id",
            noted=_TREND_INPUT_COLUMNS if self.trend else (),
        )
        if upsert.winners.rows:
            self._change(
                upsert.rows(),
                upsert.files,
                upsert.verify,
                upsert.added(),
                upsert.replaced(),
            )

    def _change(
        self,
        df: DataFrame,
        files_to_replace: Sequence[str],
        validator: Validator,
        added: DataFrame,
        removed: DataFrame,
    ) -> None:
        """Commit the table change together with the pending summary update, so a retry cannot double-count sales."""
        self.table.begin_exchange(
            df,
            files_to_replace,
            validator,
            note=self.trend.after(added, removed) if self.trend else None,
        )
        self._finish()

    def _finish(self) -> None:
        if self.trend and (trend_updates := self.table.pending_note()) is not None:
            self.trend.refresh(trend_updates)
        self.table.finish_write(note_taken=self.trend is not None)
