"""Helpers for processing Arrow batches in Spark tasks: code distribution, batch size limits and file I/O."""

import ctypes
import gc
import io
import sys
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillbook
from tillbook.workspace import new_output_folder

Batches = Iterator[pa.RecordBatch]

MAX_BATCH_ROWS = 4096

# Both the JVM and Python hold each batch off-heap. This default applies unless the session overrides it.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_contexts_with_code = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Distribute this package to the executors through the shared folder, once per application."""
    package = Path(tillbook.__file__).parent
    if spark.sparkContext in _contexts_with_code or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    target = new_output_folder(spark, "code") / f"tillbook-{uuid.uuid4().hex}.zip"
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
    _contexts_with_code.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It must yield columns in schema order, as Arrow, NumPy or Python values."""
    spark = df.sparkSession
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        _freeze_worker_gc()
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


@cache
def _freeze_worker_gc() -> None:
    """Freeze existing objects so that the garbage collection after each task does not rescan loaded libraries."""
    gc.collect()
    gc.freeze()


def _release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def split_by_size(
    sizes: np.ndarray, max_total: int, max_items: int = MAX_BATCH_ROWS
) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, stop)`` index ranges within both limits. An oversized item gets its own range."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        max_stop = int(
            ends.searchsorted(ends[start] - sizes[start] + max_total, "right")
        )
        stop = min(max(max_stop, start + 1), start + max_items)
        yield start, stop
        start = stop


def limit_batch_bytes(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split batches so that ``column`` holds at most ``max_bytes`` in each. An oversized row gets its own batch."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in split_by_size(sizes, max_bytes):
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()


def iter_rows(batches: Batches, at_once: int = 64) -> Iterator[dict]:
    """Yield rows as dictionaries, converting them in small chunks because each row may be large."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from batch.slice(start, at_once).to_pylist()


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the zero-based offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the slices of ``data`` between consecutive offsets as a zero-copy binary array."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path string to an Arrow filesystem and path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


@contextmanager
def whole_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so that task retries are safe."""
    filesystem, target = resolve_filesystem(path)
    folder, _, name = target.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, target)
