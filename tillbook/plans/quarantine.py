"""Quarantine table that holds invalid till messages for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from tillbook.functions.dates import year_month
from tillbook.operators.joins import KeyedBatch
from tillbook.schema import REJECTED_MESSAGE_SCHEMA
from tillbook.sources.folders import Folder
from tillbook.sources.tables import Table


def message_quarantine(folder: Folder) -> Table:
    """Return the table of raw rejected messages and their ``reasons``, partitioned by the month they were sent."""
    return Table(
        folder,
        REJECTED_MESSAGE_SCHEMA,
        "sent_month",
        year_month(col("sent_at").cast("date")),
    )


def quarantine_messages(invalid_messages: DataFrame, quarantine: Table) -> None:
    """Append messages that are not already quarantined, so redelivery creates no duplicates."""
    quarantine.finish_write()
    batch = KeyedBatch(
        invalid_messages.distinct(),
        "message_id",
        months=collect_set(quarantine.partition_by),
    )
    if batch.rows:
        quarantine.append(batch.absent_from(quarantine.read(batch.metrics["months"])))
