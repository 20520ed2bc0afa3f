"""Shared helpers for corpus operators: reading tables, splitting words, and joining results back to documents.

A corpus has a ``doc_id`` and a ``text`` per row. No operator relies on ids being unique or non-null: where a
result has to be joined back, the join key is the id plus a hash of the columns the operator read.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    row_number,
    shiftrightunsigned,
    split,
    struct,
    transform,
    xxhash64,
)

from tillbook.workspace import pin


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return array_remove(split(text, r"[\x20\x09-\x0D]"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def uniform(*keys: Column) -> Column:
    """Return a pseudorandom number strictly between 0 and 1, determined only by the keys."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(2**52)


def row_key(*extra_cols: Column) -> Column:
    """Build a non-null document key from the id and a content hash. Rows with identical operator inputs share a key."""
    digest = xxhash64(text_or_empty(), *extra_cols)
    return struct(col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))


def unused_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_rows(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join documents on ``key == excluded_keys.row``. Texts are shuffled only if the keys cannot be broadcast."""
    key_col = unused_name(docs, "row")
    return docs.join(
        pin(excluded_keys.select(col("row").alias(key_col))).for_join(),
        key == col(key_col),
        "left_anti",
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Keep one row per key, chosen deterministically."""
    rank_col = unused_name(docs, "place")
    window = Window.partitionBy(key).orderBy(col(rank_col))
    hashed_df = docs.withColumn(rank_col, xxhash64(struct("*").cast("string")))
    return (
        hashed_df.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
