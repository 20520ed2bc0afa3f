"""Plain Parquet tables that follow the write-audit-publish pattern.

Any engine can read them. Each table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.operators.metrics import sort_rows_unstable
from tillbook.sources.folders import (
    Folder,
    Location,
    new_archive_folder,
    drafting,
    replacing,
)

PENDING = "_pending"
_RETIRED = "_retired"
_METADATA_PATH = "_note/rows"

# Compaction merges files below this size in any folder that contains at least this many of them.
SMALL_FILE_BYTES = 16 << 20
MAX_SMALL_FILES = 16

# Column holding each row's source file, added by ``Table.read(with_file=True)``.
FILE_COLUMN = "stored_in"

# Receives the rows read back from the staging folder, and raises to prevent them from being published.
Validator = Callable[[DataFrame], None]


class IncompleteWriteError(Exception):
    """Raised when a table has a partially applied commit. The next write or ``finish_write`` completes it."""


def save(df: DataFrame, path: Location) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame that reads the written files."""
    with replacing(Folder(df.sparkSession, path)) as staging_dir:
        df.write.parquet(staging_dir.path)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table, optionally partitioned by ``partition_by`` into ``<partition_name>=<value>`` subfolders.

    Partition values must be non-null and valid in a folder name without escaping. Within a partition, rows are
    sorted by ``cluster_by`` using ``sort_rows_unstable`` with ``spread_by``. Set ``pregrouped`` if each task already
    holds a few narrow key ranges of the input; rows are then sorted within each task without a shuffle.
    """

    folder: Folder
    schema: StructType
    partition_name: str | None = None
    partition_by: Column | None = None
    cluster_by: Sequence[str] = ()
    spread_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    pregrouped: bool = False

    def partitions(self) -> list[str]:
        """List the table's partition values."""
        prefix = self._subfolder("")
        return [
            name.removeprefix(prefix)
            for name in self.folder.names()
            if name.startswith(prefix)
        ]

    def read(
        self, partitions: Iterable[str] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        if (self.folder / PENDING).exists():
            raise IncompleteWriteError(self.folder.path)
        if partitions is None:
            return self._scan(self.folder, [self.folder], with_file)
        partition_dirs = (
            self.folder / self._subfolder(value) for value in sorted(set(partitions))
        )
        return self._scan(
            self.folder, [path for path in partition_dirs if path.exists()], with_file
        )

    def read_files(self, files: Iterable[str]) -> DataFrame:
        """Read the given files, identified by their relative paths as in ``FILE_COLUMN``."""
        return self._scan(self.folder, [self.folder / name for name in sorted(files)])

    def replace(self, df: DataFrame, verify: Validator | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        with replacing(self.folder) as staging_dir:
            self._write(df, staging_dir, verify)

    def replace_partitions(self, df: DataFrame, partitions: Iterable[str]) -> None:
        """Replace the given partitions with ``df``, preserving the data in all other partitions."""
        self.exchange(df, [self._subfolder(value) for value in partitions])

    def append(self, df: DataFrame, verify: Validator | None = None) -> None:
        """Append ``df`` as new files."""
        self.exchange(df, [], verify)

    def compact(self, min_files: int = MAX_SMALL_FILES) -> None:
        """Compact the small files left by appends and merges into fewer, sorted files without changing the data."""
        self.finish_write()
        files_to_compact = []
        for prefix in (
            [f"{self._subfolder(value)}/" for value in self.partitions()]
            if self.partition_name
            else [""]
        ):
            files = [
                (name, size)
                for name, size in (self.folder / prefix).entries()
                if name.startswith("part-")
            ]
            small_files = [
                prefix + name for name, size in files if size < SMALL_FILE_BYTES
            ]
            files_to_compact += small_files if len(small_files) >= min_files else []
        if files_to_compact:
            self.exchange(self.read_files(files_to_compact), files_to_compact)

    def exchange(
        self, df: DataFrame, old_paths: Iterable[str], verify: Validator | None = None
    ) -> None:
        """Atomically add ``df`` and remove the files or partitions in ``old_paths``."""
        self.begin_exchange(df, old_paths, verify)
        self.finish_write()

    def begin_exchange(
        self,
        df: DataFrame,
        old_paths: Iterable[str],
        verify: Validator | None = None,
        note: DataFrame | None = None,
    ) -> None:
        """Stage a write and commit it with a single rename of the staging folder to ``_pending``.

        ``note`` is optional metadata committed by the same rename. It is readable until ``finish_write`` completes.
        """
        self.finish_write()
        with drafting(self.folder) as staging_dir:
            self._write(df, staging_dir, verify)
            if note is not None:
                note.write.parquet((staging_dir / _METADATA_PATH).path)
            if old_paths := sorted(old_paths):
                (staging_dir / _RETIRED).write_bytes(json.dumps(old_paths).encode())
            staging_dir.move_to(self.folder / PENDING)

    def pending_note(self) -> DataFrame | None:
        """Return the pending commit's metadata, or None if there is none."""
        metadata_dir = self.folder / PENDING / _METADATA_PATH
        return (
            self.folder.spark.read.parquet(metadata_dir.path)
            if metadata_dir.exists()
            else None
        )

    def finish_write(self, note_taken: bool = False) -> None:
        """Move a pending commit's files into place. Safe to retry after an interruption at any point.

        If the commit has metadata, the caller must process it first and confirm this with ``note_taken``.
        """
        pending_dir = self.folder / PENDING
        if not pending_dir.exists():
            return
        if not note_taken and (pending_dir / _METADATA_PATH).exists():
            raise IncompleteWriteError(
                f"{self.folder} waits for the job that was stopped; run that again first"
            )
        archive_dir = new_archive_folder(self.folder)
        if (pending_dir / _RETIRED).exists():
            old_paths = json.loads((pending_dir / _RETIRED).read_bytes())
            for name in old_paths:
                if (self.folder / name).exists():
                    (self.folder / name).move_to(archive_dir / name)
            for partition in {
                name.partition("/")[0] for name in old_paths if "/" in name
            }:
                if (self.folder / partition).exists() and not (
                    self.folder / partition
                ).names():
                    (self.folder / partition).move_to(
                        archive_dir / "_emptied" / partition
                    )
            (pending_dir / _RETIRED).move_to(archive_dir / _RETIRED)
        _move_contents(pending_dir, self.folder)
        pending_dir.move_to(archive_dir / PENDING)

    def _subfolder(self, value: str) -> str:
        return f"{self.partition_name}={value}"

    def _derived_columns(self) -> Mapping[str, Column]:
        """Return the string columns computed on write, which replace or extend the input columns."""
        return {self.partition_name: self.partition_by} if self.partition_name else {}

    def _restored(self, stored_df: DataFrame, base_dir: Folder) -> DataFrame:
        """Restore the original values of any columns replaced by ``_derived_columns``."""
        return stored_df

    def _scan(
        self, base_dir: Folder, paths: Sequence[Folder], with_file: bool = False
    ) -> DataFrame:
        spark = base_dir.spark
        derived = (
            StructField(name, StringType())
            for name in self._derived_columns()
            if name not in self.schema.names
        )
        schema = StructType([*self.schema, *derived])
        if paths:
            df = (
                spark.read.schema(schema)
                .option("basePath", base_dir.path)
                .parquet(*(path.path for path in paths))
            )
            file_path = substring_index(
                "_metadata.file_path", "/", -2 if self.partition_name else -1
            )
        else:
            df = spark.range(0).select(
                *(lit(None).cast(col.dataType).alias(col.name) for col in schema)
            )
            file_path = lit("")
        if with_file:
            return self._restored(
                df.withColumn(FILE_COLUMN, file_path), base_dir
            ).select(*self.schema.names, FILE_COLUMN)
        return self._restored(df, base_dir).select(*self.schema.names)

    def _write(
        self, df: DataFrame, staging_dir: Folder, verify: Validator | None = None
    ) -> None:
        partition_cols = [self.partition_name] if self.partition_name else []
        output_df = df.select(*self.schema.names).withColumns(self._derived_columns())
        if self.cluster_by and self.pregrouped:
            output_df = output_df.sortWithinPartitions(
                *partition_cols, *self.cluster_by
            )
        elif self.cluster_by:
            output_df = sort_rows_unstable(
                output_df, [*partition_cols, *self.cluster_by], self.spread_by
            )
        output_df.write.options(**self.options).parquet(
            staging_dir.path, partitionBy=partition_cols or None
        )
        if verify:
            verify(self._scan(staging_dir, [staging_dir]))


def _move_contents(source: Folder, target: Folder) -> None:
    for name in source.names():
        if name.startswith(("_", ".")):
            continue
        if "=" in name and (target / name).exists():
            _move_contents(source / name, target / name)
        else:
            (source / name).move_to(target / name)
