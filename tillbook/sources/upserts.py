"""Copy-on-write upserts into a table with a unique key. Only files containing updated rows are rewritten."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, isnotnull

from tillbook.operators.checks import DataQualityError
from tillbook.operators.joins import KeyedBatch
from tillbook.sources.tables import FILE_COLUMN, Table


class Upsert:
    """A plan for upserting a batch into a table. ``winners`` holds the batch rows to insert or apply as updates.

    The row with the higher ``version`` is kept, or the lower if ``lowest`` is set; any version supersedes a null.
    Ties keep the existing row, so batches can be replayed or arrive out of order. The scan that looks up existing
    rows also fetches their ``noted`` columns, which are returned by ``replaced``.
    """

    def __init__(
        self,
        table: Table,
        batch: KeyedBatch,
        version: str,
        lowest: bool = False,
        noted: Sequence[str] = (),
    ):
        self._stored_names = {name: f"stored_{name}" for name in (version, *noted)}
        existing_df = table.read(with_file=True).select(
            batch.key, FILE_COLUMN, *self._stored_names
        )
        joined_df = batch.beside(existing_df.withColumnsRenamed(self._stored_names))
        upsert_condition = f"stored_{version} IS NULL OR {version} {'<' if lowest else '>'} stored_{version}"
        self.table = table
        self.winners = batch.subset(
            joined_df.filter(upsert_condition), files=collect_set(FILE_COLUMN)
        )
        self.files: list[str] = self.winners.metrics["files"]
        self._corrections = self.winners.view(
            self.winners.frame.filter(isnotnull(FILE_COLUMN))
        )
        self._rewritten = table.read_files(self.files)

    def added(self) -> DataFrame:
        """Return the inserted and updated rows."""
        return self.winners.frame.select(*self.table.schema.names)

    def replaced(self) -> DataFrame:
        """Return the version and ``noted`` columns of the existing rows being replaced."""
        return self._corrections.frame.select(*self._stored_names.values()).toDF(
            *self._stored_names
        )

    def rows(self) -> DataFrame:
        """Return the rows to write: the unchanged rows from ``files`` plus the upserted rows."""
        return (
            self._corrections.others_in(self._rewritten).unionByName(self.added())
            if self.files
            else self.added()
        )

    def verify(self, written_df: DataFrame) -> None:
        """Raise ``DataQualityError`` unless one row was written per upserted key. Other keys cannot have changed."""
        matched_count = self.winners.matches_in(written_df, prune=False).count()
        if matched_count != self.winners.rows:
            raise DataQualityError(
                f"the merge wrote {matched_count} rows for {self.winners.rows} keys"
            )


def upsert(
    table: Table, df: DataFrame, key: str, version: str, lowest: bool = False
) -> None:
    """Upsert ``df``, which must have unique keys, into a table. See ``Upsert`` for the merge rules."""
    table.finish_write()
    plan = Upsert(table, KeyedBatch(df, key), version, lowest)
    if plan.winners.rows:
        table.exchange(plan.rows(), plan.files, plan.verify)
