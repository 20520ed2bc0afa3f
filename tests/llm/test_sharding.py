import math
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    corpus,
    read_rows,
    uses_python_udf,
)
from tests.support import values
from tillbook.llm import queries
from tillbook.llm.sharding import assign_shards, moves, shard_for_key, write_shards


def reference_shard(key: int, num_shards: int) -> int:
    def rendezvous_score(shard: int) -> float:
        seed = xxhash.xxh64_intdigest(
            struct.pack("<Q", xxhash.xxh64_intdigest(str(key).encode(), 42)), 42
        )
        return -1 / math.log(
            ((xxhash.xxh64_intdigest(struct.pack("<i", shard), seed) >> 12) + 0.5)
            / 2**52
        )

    return max(range(num_shards), key=rendezvous_score)


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    shard_col = shard_for_key(col("id"), {3: 1, 10: 3, 11: 0, 12: 6.0})
    fractions = {
        row[0]: row[1] / 40_000
        for row in spark.range(40_000).groupBy(shard_col).count().collect()
    }
    assert fractions == pytest.approx({3: 0.1, 10: 0.3, 12: 0.6}, abs=0.01)


def test_resharding_moves_records_only_to_or_from_changed_shard(spark):
    records_df = spark.range(20_000)
    equal_weights = dict.fromkeys(range(10), 1)
    moved_rows = moves(records_df, "id", 10, 11).collect()
    assert {row.to_shard for row in moved_rows} == {10} and len(
        moved_rows
    ) == pytest.approx(20_000 / 11, rel=0.1)
    assert values(
        moves(records_df, "id", 10, {**equal_weights, 4: 0})
        .select("from_shard")
        .distinct()
    ) == [(4,)]
    assert values(
        moves(records_df, "id", 10, {**equal_weights, 4: 2})
        .select("to_shard")
        .distinct()
    ) == [(4,)]


@pytest.mark.parametrize("shards", [0, {}, {0: 0}, {0: 1, 1: -1}, {0: math.nan}])
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(col("id"), shards)


def test_assigns_slots_to_edge_case_records_and_preserves_columns(spark, tmp_path):
    docs = corpus(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    rows = assign_shards(docs, "doc_id", 3, tie_break=["text"]).collect()
    assert_contiguous_slots(rows)
    assert Counter(tuple(row[:4]) for row in rows) == Counter(EDGE_CASE_DOCUMENTS)
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name != "shard"
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert assign_shards(corpus(spark, []), "doc_id", 3).count() == 0

    write_shards(docs, "doc_id", 3, tmp_path / "out")
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert Counter(values(written_df, "doc_id", "shard")) == Counter(
        (row.doc_id, row.shard) for row in rows
    )


def test_query_matches_reference_hashing_without_python_udfs(spark, sample):
    result_df = queries.document_shards(spark, sample)
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(sample, "documents")
    }
    expected = [
        (
            doc_id,
            len(text) + 16,
            zlib.crc32(text),
            "key",
            reference_shard(doc_id, 40),
            reference_shard(doc_id, 41),
        )
        for doc_id, text in texts.items()
    ]
    assert values(result_df.drop("slot")) == sorted(expected)
    assert_contiguous_slots(result_df.collect())
    assert not uses_python_udf(result_df)
