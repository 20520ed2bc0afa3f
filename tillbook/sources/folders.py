"""Directory operations for any Hadoop file system, including overwrites that never expose partial output.

New output is staged under ``_drafts`` next to its destination and renamed into place once it is
complete. The previous output is archived under ``_replaced``, and can be restored until a retention
policy expires it. The library never deletes data written by an earlier run or by another writer.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from datetime import datetime, timezone
from os import PathLike

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

Location = str | PathLike


class Folder:
    """A path on the cluster's file system, with the basic metadata operations that jobs need."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        hadoop_path = self._hadoop_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self.path

    def __fspath__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Folder:
        return self._at(posixpath.join(self.path, name))

    def _at(self, path: str) -> Folder:
        """Return a ``Folder`` for another fully qualified path on the same file system."""
        folder = copy(self)
        folder.path = path
        return folder

    def _hadoop_path(self, path: str) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)

    @property
    def _path(self) -> JavaObject:
        return self._hadoop_path(self.path)

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def uri_path(self) -> str:
        """The URI-encoded path, without scheme or host."""
        return self._path.toUri().getRawPath()

    @property
    def parent(self) -> Folder:
        return self._at(self._path.getParent().toString())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the immediate children, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def entries(self) -> list[tuple[str, int | None]]:
        """Return the name and size of each immediate child; the size is ``None`` for subdirectories."""
        statuses = self._system.listStatus(self._path)
        return [
            (
                status.getPath().getName(),
                None if status.isDirectory() else status.getLen(),
            )
            for status in statuses
        ]

    def read_bytes(self) -> bytes:
        """Read the file at this path into memory. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file to this path, which must not already exist."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.create()
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def fresh(self, label: str) -> Folder:
        """Return a unique child path. Paths with the same ``label`` sort chronologically."""
        return (
            self
            / f"{label}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
        )

    def until_exit(self, label: str) -> Folder:
        """Create a unique subdirectory that is deleted when the application exits."""
        temp_dir = self.fresh(label)
        temp_dir.create()
        temp_dir._system.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def temporary(self, label: str) -> Iterator[Folder]:
        """Yield a unique child path and delete it recursively when the context exits."""
        temp_dir = self.fresh(label)
        try:
            yield temp_dir
        finally:
            temp_dir._system.delete(temp_dir._path, True)


@contextmanager
def drafting(destination: Folder) -> Iterator[Folder]:
    """Yield a temporary staging path for ``destination``, on the same file system and hidden from its readers."""
    with (destination.parent / "_drafts").temporary(
        f"of-{destination.name}"
    ) as staging_dir:
        yield staging_dir


def new_archive_folder(destination: Folder) -> Folder:
    """Return a unique archive path for data being moved out of ``destination``."""
    return (destination.parent / "_replaced").fresh(destination.name)


@contextmanager
def replacing(destination: Folder) -> Iterator[Folder]:
    """Yield a staging path to write and validate; it replaces ``destination`` unless the block raises.

    Raises ``FileExistsError`` if the destination contains anything but Spark output, as the path is probably wrong.
    """
    unexpected = [
        name
        for name in destination.names()
        if not name.startswith(("part-", "_", ".")) and "=" not in name
    ]
    if unexpected:
        raise FileExistsError(
            f"{destination} holds {unexpected[0]}, which is not the output of an earlier run"
        )
    with drafting(destination) as staging_dir:
        yield staging_dir
        archive_dir = new_archive_folder(destination)
        if destination.exists():
            destination.move_to(archive_dir)
        try:
            staging_dir.move_to(destination)
        except Exception:
            if archive_dir.exists():
                archive_dir.move_to(destination)
            raise
