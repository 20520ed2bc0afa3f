"""Helpers for materializing intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, octet_length, zeroifnull
from pyspark.sql.types import BooleanType, DateType, NumericType

from tillbook.sources.folders import Folder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
BROADCAST_LIMIT_CONF_KEY = "spark.tillbook.broadcastLimitBytes"

# If not configured, the broadcast limit defaults to this fraction of the smallest heap, up to the maximum below.
BROADCAST_HEAP_FRACTION = 1 / 32
MAX_BROADCAST_BYTES = 512 * 1024 * 1024

_BYTES_PER_ROW = 48
_BYTES_PER_FIELD = 16

Stage = Callable[[DataFrame], DataFrame]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_output_folder(spark: SparkSession, label: str) -> Folder:
    """Return a new workspace folder for a job that has no explicit output path."""
    return _get_workspace_root(spark).fresh(label)


def new_app_scoped_folder(spark: SparkSession, label: str) -> Folder:
    """Return a new workspace folder for an intermediate result that is kept until the application exits."""
    return _get_workspace_root(spark).until_exit(label) / "rows"


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the workspace and read it back. The files last until the application exits.

    Unlike ``pin``, this allows column pruning on downstream reads.
    """
    return _read_materialized(df, new_app_scoped_folder(df.sparkSession, label))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame as Parquet and reads it back, valid until the context exits.

    Use this for large DataFrames that a job reads several times, as each read benefits from column pruning.
    """
    with _get_workspace_root(spark).temporary("staging") as staging_dir:
        yield lambda df: _read_materialized(df, staging_dir.fresh("rows"))


def as_stored(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged. This is the no-op ``Stage`` for DataFrames that are already backed by files."""
    return df


def _get_workspace_root(spark: SparkSession) -> Folder:
    return Folder(spark, get_checkpoint_dir(spark)) / "tillbook"


def _read_materialized(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the size in bytes at or above which a DataFrame is too large to broadcast."""
    configured_limit = spark.conf.get(BROADCAST_LIMIT_CONF_KEY, None)
    if configured_limit is not None:
        return int(configured_limit)
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    if not _is_local(spark):
        heap_bytes = min(
            heap_bytes,
            spark._jsc.getConf().getSizeAsMb("spark.executor.memory", "1g")
            * 1024
            * 1024,
        )
    return min(int(heap_bytes * BROADCAST_HEAP_FRACTION), MAX_BROADCAST_BYTES)


@dataclass(frozen=True)
class CheckpointedFrame:
    """A checkpointed DataFrame and the metrics observed while writing it. ``small`` means it can be broadcast."""

    frame: DataFrame
    rows: int
    small: bool
    metrics: Mapping[str, Any]

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.frame) if self.small else self.frame


def pin(df: DataFrame, **metrics: Column) -> CheckpointedFrame:
    """Write ``df`` to a reliable checkpoint, estimating its size and collecting ``metrics`` in the same pass."""
    spark = df.sparkSession
    get_checkpoint_dir(spark)
    row_bytes = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, (NumericType, BooleanType, DateType)):
            row_bytes += zeroifnull(octet_length(df[field.name].cast("string")))
    aggregates = {"_rows": count("*"), "_bytes": F.sum(row_bytes), **metrics}
    observation = Observation()
    checkpointed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in aggregates.items())
    ).checkpoint()
    observed = observation.get
    can_broadcast = (observed["_bytes"] or 0) < get_broadcast_limit(spark)
    return CheckpointedFrame(
        checkpointed_df,
        observed["_rows"],
        can_broadcast,
        {name: observed[name] for name in metrics},
    )
