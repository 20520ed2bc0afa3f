"""Store a corpus as compressed token ids, with random access to individual documents.

The folder contains one seekable file per ``doc_id`` range (see ``seekable``), plus a Parquet index with each
file's id range and global token offset.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, xxhash64

from tillbook.llm.corpus import text_or_empty
from tillbook.llm.seekable import FrameReader, FrameWriter
from tillbook.llm.tasks import (
    Batches,
    limit_batch_bytes,
    resolve_filesystem,
    map_batches,
    iter_rows,
    split_by_size,
    whole_file,
)
from tillbook.llm.tokenizing import TEXT_BYTES_PER_BATCH, Encoding
from tillbook.sources.folders import Folder, Location, replacing
from tillbook.workspace import pin

FRAME_BYTES = 32 << 10
FILE_LIST = "_index/files"

_FILE_SCHEMA = "file string, first_id long, last_id long, documents long, tokens long"
_TOKENS_PER_BATCH = 2 << 20


def write_token_files(
    docs: DataFrame,
    path: Location,
    encoding: Encoding,
    frame_bytes: int = FRAME_BYTES,
    level: int = 3,
) -> None:
    """Overwrite the folder at ``path`` with the token ids of all documents, in ascending ``doc_id`` order.

    Each frame holds whole documents up to ``frame_bytes``, which bounds the extra data decompressed to read one
    document; a larger document gets its own frame. Every row is written. Null or empty text is encoded as just
    the end-of-document token. Null ids sort first, and rows with the same id are ordered by text hash. Other
    columns are ignored, and an empty corpus produces a folder with no token files.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    sort_keys = ["doc_id", xxhash64("text")]
    with replacing(Folder(docs.sparkSession, path)) as staging:
        staging.create()
        folder = staging.path

        def write_partition(batches: Batches) -> Iterator[list]:
            batches = limit_batch_bytes(batches, "text", TEXT_BYTES_PER_BATCH)
            if (first_batch := next(batches, None)) is None:
                return
            file_name = f"part-{TaskContext.get().partitionId():08d}.zst"
            with whole_file(f"{folder}/{file_name}") as stream:
                writer = FrameWriter(stream, frame_bytes, level)
                for batch in chain([first_batch], batches):
                    writer.add(batch["doc_id"], *encoding.encode(batch["text"]))
                directory = writer.finish()
            doc_ids = directory["doc_id"][directory["has_id"]].tolist() or [None]
            yield [
                [file_name],
                doc_ids[:1],
                doc_ids[-1:],
                [len(directory)],
                [int(directory["tokens"].sum())],
            ]

        files = pin(
            map_batches(
                texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
                write_partition,
                _FILE_SCHEMA,
            )
        )
        # The unpartitioned window is safe because there is at most one row per shuffle partition.
        token_offset = F.sum("tokens").over(Window.orderBy("file")) - col("tokens")
        files.frame.withColumn("start", token_offset).write.parquet(
            (staging / FILE_LIST).path
        )


def read_token_files(
    spark: SparkSession, path: Location, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    If ``requested_ids``, a DataFrame with a ``doc_id`` column, is given, only the files and frames containing those
    documents are read. Null, duplicate and unknown ids are ignored. A corrupt frame fails the job that reads it.
    """
    folder = Folder(spark, path).path
    files = spark.read.schema(f"{_FILE_SCHEMA}, start long").parquet(
        f"{folder}/{FILE_LIST}"
    )
    num_partitions = max(files.count(), 1)
    if requested_ids is not None:
        files = files.join(_group_requested_ids_by_file(files, requested_ids), "file")

    def read_partition(batches: Batches) -> Iterator[list]:
        for file in iter_rows(batches, at_once=1):
            filesystem, file_path = resolve_filesystem(f"{folder}/{file['file']}")
            with filesystem.open_input_file(file_path) as source:
                reader = FrameReader(source)
                directory = reader.directory
                indices = np.arange(len(directory))
                if "wanted" in file:
                    indices = indices[
                        directory["has_id"]
                        & np.isin(directory["doc_id"], file["wanted"])
                    ]
                for start, stop in split_by_size(
                    directory["tokens"][indices], _TOKENS_PER_BATCH
                ):
                    batch_indices = indices[start:stop]
                    doc_ids = pa.array(
                        directory["doc_id"][batch_indices],
                        mask=~directory["has_id"][batch_indices],
                    )
                    token_offsets = file["start"] + reader.starts[batch_indices]
                    yield [
                        doc_ids,
                        token_offsets,
                        directory["tokens"][batch_indices],
                        list(reader.documents(batch_indices)),
                    ]

    return map_batches(
        files.repartition(num_partitions),
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _group_requested_ids_by_file(
    files: DataFrame, requested_ids: DataFrame
) -> DataFrame:
    """Collect the requested ids within each file's range. The ranges, one per written partition, are sent to every task."""
    ranges = (
        files.filter(col("first_id").isNotNull())
        .select("file", "first_id", "last_id")
        .toArrow()
        .sort_by("file")
    )

    def match_ids_to_files(batches: Batches) -> Iterator[list]:
        for batch in batches:
            sorted_ids = np.sort(batch["doc_id"].to_numpy())
            starts = np.searchsorted(sorted_ids, ranges["first_id"].to_numpy(), "left")
            counts = (
                np.searchsorted(sorted_ids, ranges["last_id"].to_numpy(), "right")
                - starts
            )
            indices = np.repeat(
                starts - (np.cumsum(counts) - counts), counts
            ) + np.arange(counts.sum())
            yield [
                ranges["file"]
                .take(np.repeat(np.arange(len(counts)), counts))
                .combine_chunks(),
                sorted_ids[indices],
            ]

    doc_ids = requested_ids.select(col("doc_id").cast("long").alias("doc_id")).dropna()
    matches = map_batches(doc_ids, match_ids_to_files, "file string, doc_id long")
    return matches.groupBy("file").agg(collect_set("doc_id").alias("wanted"))
