"""Streaming ingestion of raw CSV exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import DataStreamReader

from tillbook.functions.parsing import ISO_DATE, parse_date
from tillbook.operators.columns import all_not_null
from tillbook.operators.metrics import group_metrics
from tillbook.schema import EXPORT_FIELDS, RECOVERABLE_FIELDS
from tillbook.session import run_concurrently
from tillbook.sources.exports import (
    parse_exports,
    get_well_formed_records,
    scan_exports,
    get_quarantined_records,
    find_ignored_files,
)
from tillbook.sources.folders import Folder, Location
from tillbook.sources.listing import DataFile, data_files, named_files
from tillbook.streaming.batch_log import BatchLog
from tillbook.streaming.job import StreamJob
from tillbook.workspace import staging

_LINEAGE_SCHEMA = "file_name string, line_no bigint"
_RECORDS_SCHEMA = ", ".join(
    [_LINEAGE_SCHEMA, *(f"{name} string" for name in EXPORT_FIELDS)]
)
_QUARANTINE_SCHEMA = f"{_LINEAGE_SCHEMA}, fields array<string>"
_FILE_STATS_SCHEMA = "file_name string, records bigint, set_aside bigint, incomplete bigint, first_date date, last_date date"


def _compute_file_stats(rows: DataFrame) -> DataFrame:
    counts = {
        name: zeroifnull(F.sum(name)) for name in ("records", "set_aside", "incomplete")
    }
    date_range = {"first_date": F.min("first_date"), "last_date": F.max("last_date")}
    return group_metrics(rows, ["file_name"], {**counts, **date_range})


class ExportFolderStream(StreamJob):
    """Appends incoming exports to the raw ``records`` table, quarantining rows with extra fields in ``set_aside``.

    The result lists record counts and the date range for every file, including empty files.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: Location,
        multiline: bool = False,
        date_formats: Sequence[str] = (ISO_DATE,),
    ):
        super().__init__(spark, out_dir)
        self.multiline = multiline
        self.date_formats = date_formats
        self.records = BatchLog(self.out / "records", _RECORDS_SCHEMA)
        self.set_aside = BatchLog(self.out / "set_aside", _QUARANTINE_SCHEMA)
        self.files = BatchLog(
            self.out / "files", _FILE_STATS_SCHEMA, _compute_file_stats
        )
        self.faults = BatchLog(
            self.out / "faulty_files",
            "file_name string, problem string",
            DataFrame.distinct,
        )
        self._inbox: Folder | None = None

    def source(self, reader: DataStreamReader, folder: Location) -> DataFrame:
        self._inbox = Folder(self.spark, folder)
        return scan_exports(reader, self._inbox, self.multiline)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with staging(self.spark) as stage:
            export = parse_exports(batch_df)
            parsed_df, input_files = run_concurrently(
                self.spark, lambda: stage(export.rows), self._delivered
            )
            records_df = get_well_formed_records(parsed_df)
            quarantined_df = get_quarantined_records(parsed_df)
            transaction_date = parse_date(col("transaction_date"), self.date_formats)
            stats_df = records_df.select(
                "file_name",
                lit(1).alias("records"),
                (~all_not_null(RECOVERABLE_FIELDS)).cast("int").alias("incomplete"),
                transaction_date.alias("first_date"),
                transaction_date.alias("last_date"),
            )
            # Zero-byte files produce no rows in the stream, so take their names from the directory listing.
            empty_files_df = named_files(
                self.spark, (file.path for file in input_files if not file.size)
            )
            file_names_df = export.blocks.select("file_name").union(
                empty_files_df.select("file_name")
            )
            for extra_df in (
                quarantined_df.select("file_name", lit(1).alias("set_aside")),
                file_names_df,
            ):
                stats_df = stats_df.unionByName(extra_df, allowMissingColumns=True)
            run_concurrently(
                self.spark,
                lambda: self.records.record(records_df, batch_id),
                lambda: self.set_aside.record(quarantined_df, batch_id),
                lambda: self.files.record(_compute_file_stats(stats_df), batch_id),
                lambda: self.faults.record(export.faulty_files(input_files), batch_id),
            )

    def result(self) -> DataFrame:
        return self.files.read()

    def faulty_files(self) -> DataFrame:
        """Return files that were not fully read. Also lists the folder, as files Spark ignores trigger no batch."""
        return (
            self.faults.read()
            .union(find_ignored_files(self.spark, self._delivered()))
            .distinct()
        )

    def _delivered(self) -> list[DataFile]:
        return data_files(self._inbox) if self._inbox else []
