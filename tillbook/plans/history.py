"""Sales version history (SCD Type 2), used to reproduce reports as they were before later corrections."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, isnull, lit
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from tillbook.cleaning.standardize import label_discount
from tillbook.cleaning.validation import judge_messages
from tillbook.operators.columns import calendar_columns
from tillbook.operators.dedup import dedup_by_key
from tillbook.operators.joins import KeyedBatch
from tillbook.operators.versions import number_versions
from tillbook.plans.quarantine import message_quarantine, quarantine_messages
from tillbook.schema import EXPORT_FIELDS, MESSAGE_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from tillbook.session import run_concurrently
from tillbook.sources.folders import Folder, Location
from tillbook.sources.tables import FILE_COLUMN, Table
from tillbook.workspace import pin

KEY, *_CONTENT = EXPORT_FIELDS
_FROM, _TO = (
    StructField(name, TimestampNTZType()) for name in ("valid_from", "valid_to")
)
_STATE_SCHEMA = StructType(
    [
        *(SALES_SCHEMA[name] for name in EXPORT_FIELDS),
        MESSAGE_SCHEMA["message_id"],
        _FROM,
    ]
)
_VERSION_SCHEMA = StructType(
    [_STATE_SCHEMA[KEY], StructField("version", LongType()), *_STATE_SCHEMA[1:], _TO]
)


class SaleHistory:
    """Maintains three tables in one directory: ``versions``, their valid source ``messages``, and a ``quarantine``.

    A sale's history is its ledger row followed by its valid messages in ID order. A no-op message creates no
    version but is still stored, because a late-arriving earlier message can turn it into a change. Batches can
    therefore be replayed or arrive out of order. ``versions`` and ``messages`` are clustered by sale, and a batch
    rewrites only the files containing its sales. Other sales in those files are copied without a shuffle.
    """

    def __init__(self, spark: SparkSession, path: Location):
        self.spark, folder = spark, Folder(spark, path)
        self.versions = Table(
            folder / "versions", _VERSION_SCHEMA, cluster_by=[KEY, "version"]
        )
        self.messages = Table(
            folder / "messages", _STATE_SCHEMA, cluster_by=[KEY, "message_id"]
        )
        self.quarantine = message_quarantine(folder / "quarantine")

    def start_from(self, ledger: DataFrame) -> None:
        """Reset the history, storing each ledger sale as version 1 with an unbounded validity period."""
        initial_versions = ledger.select(*EXPORT_FIELDS, lit(1).alias("version"))
        self.messages.replace(initial_versions.limit(0).to(_STATE_SCHEMA))
        self.versions.replace(initial_versions.to(_VERSION_SCHEMA))

    def apply(self, messages: DataFrame) -> None:
        """Apply a batch of till messages. To recover from an interruption, apply the same batch again."""
        validation = judge_messages(messages)
        valid_messages = (
            label_discount(validation.passed)
            .withColumnRenamed("sent_at", "valid_from")
            .select(*_STATE_SCHEMA.names)
        )
        run_concurrently(
            self.spark,
            lambda: self._add(valid_messages),
            lambda: quarantine_messages(validation.failed, self.quarantine),
        )

    def sales_as_of(self, timestamp: datetime) -> DataFrame:
        """Return a point-in-time snapshot with the latest version of each sale sent at or before ``timestamp``."""
        is_sent = col("valid_from") <= lit(timestamp.isoformat()).cast("timestamp_ntz")
        latest_versions = dedup_by_key(
            self.versions.read().filter(isnull("valid_from") | is_sent),
            [KEY],
            desc("version"),
        )
        return calendar_columns(latest_versions, "transaction_date").select(
            *SALES_COLUMNS
        )

    def _add(self, valid_messages: DataFrame) -> None:
        self.versions.finish_write()
        self.messages.finish_write()
        existing_messages = self.messages.read()
        new_messages = pin(
            KeyedBatch(valid_messages.distinct(), "message_id").absent_from(
                existing_messages
            )
        )
        if not new_messages.rows:
            return
        affected_keys = KeyedBatch(new_messages.frame.select(KEY).distinct(), KEY)
        # Sorting reads the states twice, so materialize the stored ones first. Only version rows have a file path.
        versions = self.versions.read(with_file=True).select(
            *_STATE_SCHEMA.names, FILE_COLUMN
        )
        stored = pin(
            affected_keys.matches_in(
                versions.unionByName(existing_messages, allowMissingColumns=True)
            ),
            files=collect_set(FILE_COLUMN),
        )
        from_ledger = isnull("message_id")
        from_messages = isnull(FILE_COLUMN)
        states = (
            stored.frame.filter(from_ledger | from_messages)
            .drop(FILE_COLUMN)
            .unionByName(new_messages.frame)
        )
        rebuilt_versions = number_versions(
            states, KEY, "message_id", _CONTENT, "valid_from"
        )

        affected_files = stored.metrics["files"]
        nearby_rows, passthrough_rows = affected_keys.split_others(
            self.versions.read_files(affected_files)
        )
        rows_to_shuffle = nearby_rows.unionByName(
            rebuilt_versions.withColumnRenamed("next_valid_from", "valid_to")
        )
        output_rows = passthrough_rows.unionByName(
            rows_to_shuffle.repartitionByRange(*self.versions.cluster_by)
        )
        # Write versions first. If a failure left only the messages committed, a retry would skip the batch.
        replace(self.versions, pregrouped=True).exchange(output_rows, affected_files)
        self.messages.append(new_messages.frame)
