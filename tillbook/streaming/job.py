"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillbook.session import setting
from tillbook.sources.folders import Folder, Location
from tillbook.sources.listing import data_files

# With the default maxFileAge, Spark ignores files modified over a week before the newest file it has seen.
_UNLIMITED_FILE_AGE = f"{10_000 * 365}d"


class StreamJob(ABC):
    """A streaming job that stores both its checkpoint and its output under ``out_dir``.

    A new job with the same folder resumes from the checkpoint. Jobs do not use watermarks because sales
    can be uploaded months late and must still be counted. The result is therefore independent of
    arrival order, batch boundaries and restarts.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, out_dir: Location):
        self.spark = spark
        self.out = Folder(spark, out_dir)

    @abstractmethod
    def source(self, reader: DataStreamReader, folder: Location) -> DataFrame:
        """Read the files in ``folder`` as this job's input stream."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the sink. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the latest batch."""

    def watch(self, folder: Location, files_per_batch: int | None = None) -> DataFrame:
        """Stream the files in a folder, regardless of age. Files must be moved in atomically and never modified.

        Logs any files that Spark would ignore because of their name.
        """
        data_files(Folder(self.spark, folder))
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
        )
        return self.source(
            (
                reader.option("maxFilesPerTrigger", files_per_batch)
                if files_per_batch
                else reader
            ),
            folder,
        )

    def start(
        self, stream_df: DataFrame, partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query on ``watch(...)`` or any stream with the same schema. ``trigger`` is passed to Spark.

        ``partitions`` overrides the session's shuffle partition count, which is usually sized for whole tables.
        Each state store partition writes files in every batch, and the count is fixed when the query first starts.
        """
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        writer = writer.option("checkpointLocation", (self.out / "_checkpoint").path)
        with (
            setting(self.spark, "spark.sql.shuffle.partitions", partitions)
            if partitions
            else nullcontext()
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame, partitions: int | None = None) -> None:
        """Process all currently available input, then stop."""
        self.start(stream_df, partitions, availableNow=True).awaitTermination()
