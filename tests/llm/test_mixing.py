import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, avg, col, lit, split

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    corpus,
    generate_text,
    read_rows,
    uses_python_udf,
    split_words,
)
from tests.support import frame, values
from tillbook.llm import queries
from tillbook.llm.mixing import mix_sources
from tillbook.llm.splitting_tree import sample_hypergeometric, split_quotas
from tillbook.session import setting


def reference_targets(source_sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        targets = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in targets
            if targets[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets, weights = capped_targets | newly_capped, {
            source: weights[source] for source in weights.keys() - newly_capped.keys()
        }


def assert_meets_targets(allocations, documents) -> None:
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, _, source in documents:
        source_sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = reference_targets(source_sizes)
    assert Counter((row.doc_id, row.size) for row in allocations) == Counter(
        (doc_id, len(split_words(doc_text))) for doc_id, doc_text, *_ in documents
    )
    for row in allocations:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * len(row.shards) <= 2 * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


@pytest.mark.parametrize(
    ("marked", "total", "draws"), [(5, 12, 6), (9, 10, 7), (3, 3, 2), (4, 9, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, marked, total, draws):
    sample_col = sample_hypergeometric(
        *(lit(value).cast("long") for value in (marked, total, draws)), col("id")
    )
    frequencies = {
        row[0]: row[1] / 20_000
        for row in spark.range(20_000).groupBy(sample_col).count().collect()
    }
    combination_counts = {
        k: math.comb(marked, k) * math.comb(total - marked, draws - k)
        for k in range(draws + 1)
    }
    assert frequencies == pytest.approx(
        {
            k: count / math.comb(total, draws)
            for k, count in combination_counts.items()
            if count
        },
        abs=0.012,
    )


def test_large_samples_have_expected_mean_and_variance(spark):
    sample_col = sample_hypergeometric(
        *(lit(value).cast("long") for value in (30_000, 100_000, 50_000)), col("id")
    )
    mean, variance = (
        spark.range(1000)
        .select(sample_col.alias("n"))
        .agg(avg("n"), F.variance("n"))
        .first()
    )
    assert mean == pytest.approx(15_000, abs=10) and variance == pytest.approx(
        50_000 * 0.3 * 0.7 * 0.5, rel=0.15
    )


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, shards):
    quotas = {0: 5000, 1: 1, 2: 0, 3: 2500, 4: 33}
    assigned_blocks = defaultdict(list)
    shard_sizes = Counter()
    for row in split_quotas(
        frame(spark, quotas.items(), "colour int, blocks long"), shards
    ).collect():
        assigned_blocks[row.colour] += range(row.first, row.first + row.blocks)
        shard_sizes[row.shard] += row.blocks
        assert row.colour != 0 or 0.45 < row.blocks * shards / 7534 < 0.87
    assert all(
        sorted(assigned_blocks[group_id]) == list(range(quota))
        for group_id, quota in quotas.items()
    )
    assert (
        shard_sizes.keys() == set(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_mixes_edge_case_documents_and_preserves_columns(spark, either_join):
    mixture = mix_sources(
        corpus(spark, EDGE_CASE_DOCUMENTS, clashing=True), (5, 2, 1), 1.5, 2, shards=3
    )
    allocations = mixture.ledger().collect()
    sampled_rows = mixture.documents().collect()
    assert_meets_targets(allocations, set(EDGE_CASE_DOCUMENTS))
    assert all(
        row[:4] in EDGE_CASE_DOCUMENTS and list(row[4:]) == CONFLICTING_COLUMNS
        for row in sampled_rows
    )
    expected_counts = Counter(
        (row.doc_id, row.size) for row in allocations for _ in row.shards
    )
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in sampled_rows)
        == expected_counts
    )


def test_named_weights_produce_deterministically_shuffled_shards(spark):
    docs = corpus(
        spark,
        [
            (n, generate_text(n, 10), "en", ["a", "b", None, "unwanted"][n % 4])
            for n in range(400)
        ],
    )
    mix_kwargs = {
        "weights": {"a": 3, "b": 1, None: 1},
        "volume": 0.5,
        "max_epochs": 3,
        "shards": 5,
    }
    sharded_rows = mix_sources(docs, **mix_kwargs).documents(placed=True).collect()
    assert Counter(row.source for row in sharded_rows) == {"a": 120, "b": 40, None: 40}
    assert set(
        Counter(row.doc_id for row in sharded_rows if row.source == "a").values()
    ) == {1, 2}
    for shard in range(5):
        rows_in_shard = [row for row in sharded_rows if row.shard == shard]
        assert [row.position for row in rows_in_shard] == list(range(40)) and len(
            {row.source for row in rows_in_shard}
        ) > 1
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        rerun_rows = values(
            mix_sources(docs.coalesce(1), **mix_kwargs).draws,
            "shard",
            "position",
            "doc_id",
        )
    assert rerun_rows == sorted(
        (row.shard, row.position, row.doc_id) for row in sharded_rows
    )


def test_short_documents_fill_quota_when_long_document_would_exceed_it(spark):
    docs = corpus(
        spark,
        [
            (n, generate_text(n, 1000 if n % 8 == 0 else 10), "en", f"source {n // 8}")
            for n in range(48)
        ],
    )
    source_totals_df = (
        mix_sources(docs, [1], volume=62 / 1070).ledger().groupBy("source").sum("taken")
    )
    assert [num_words for _, num_words in source_totals_df.collect()] == [60] * 6


def test_empty_corpus_returns_empty_mixture(spark):
    assert mix_sources(corpus(spark, []), [1]).ledger().count() == 0


def test_query_meets_targets_without_python_udfs(spark, sample):
    result_df = queries.source_mixture(spark, sample)
    allocations = result_df.withColumn(
        "shards", array_remove(split("shards", ","), "")
    ).collect()
    assert_meets_targets(
        allocations, [tuple(row.values())[:4] for row in read_rows(sample, "documents")]
    )
    assert not uses_python_udf(result_df)
