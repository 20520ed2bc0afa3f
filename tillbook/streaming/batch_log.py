"""Shared streaming sinks: Parquet tables that commit each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillbook.sources.folders import Folder
from tillbook.sources.tables import Table

# Merges rows from multiple batches by summing or deduplicating by key. It must be associative: the
# result cannot depend on how the rows were grouped in earlier reductions.
Reducer = Callable[[DataFrame], DataFrame]


class BatchLog:
    """A sink with one ``batch=<id>`` partition per micro-batch, so each batch only has to write its own rows.

    Batches are merged on read by the ``fold`` reducer. To limit the partition count, every ``fan_in``-th write
    compacts the last ``fan_in`` batches into one, every ``fan_in``-th compaction merges the last ``fan_in``
    compacted partitions, and so on. Each row is therefore rewritten only O(log n) times over n batches. With
    ``cluster_by``, the files in a partition hold disjoint key ranges, so selective lookups open few files.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        fold: Reducer | None = None,
        fan_in: int = 16,
        cluster_by: Sequence[str] = (),
    ):
        if fan_in < 2:
            raise ValueError("fan_in has to be at least 2")
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.fold = fold
        self.fan_in = fan_in
        self.cluster_by = cluster_by

    def entries(self) -> DataFrame:
        """Read all batches without applying the reducer."""
        return self._table().read(None if self.folder.exists() else [])

    def read(self) -> DataFrame:
        """Read all batches and apply the reducer, if any."""
        return self.fold(self.entries()) if self.fold else self.entries()

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch is already committed, which can happen when Spark replays it after a restart."""
        table = self._table()
        table.finish_write()
        # Without a reducer, partitions are never compacted, so check specific paths instead of listing them all.
        probed_ids = (
            candidate
            for candidate in (batch_id, batch_id + 1)
            if (self.folder / f"batch={candidate}").exists()
        )
        latest_id = max(
            map(int, table.partitions()) if self.fold else probed_ids, default=-1
        )
        if batch_id < latest_id:
            raise RuntimeError(
                f"{self.folder} is past batch {batch_id}; has the stream's checkpoint been lost?"
            )
        return batch_id == latest_id

    def record(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        if self.holds(batch_id):
            return
        table = self._table(batch_id)
        partitions_to_compact = []
        start_id = self._fold_start(batch_id)
        if start_id is not None:
            partitions_to_compact = [
                partition
                for partition in table.partitions()
                if int(partition) >= start_id
            ]
            df = self.fold(
                table.read(partitions_to_compact).unionByName(
                    df.select(*self.schema.names)
                )
            )
        table.replace_partitions(df, partitions_to_compact)

    def _fold_start(self, batch_id: int) -> int | None:
        """Return the ID of the first batch to compact into this one, or None if no compaction is due."""
        span = 1
        while self.fold and (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return batch_id + 1 - span if span > 1 else None

    def _table(self, batch_id: int = 0) -> Table:
        return Table(self.folder, self.schema, "batch", lit(batch_id), self.cluster_by)


class Snapshot(BatchLog):
    """A sink for small results. Each batch is merged on write, so the folder always holds the current result."""

    def __init__(self, folder: Folder, schema: StructType | str, fold: Reducer):
        super().__init__(folder, schema, fold)

    def read(self) -> DataFrame:
        return self.entries()

    def _fold_start(self, batch_id: int) -> int:
        return 0
