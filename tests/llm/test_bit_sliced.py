import math
import random
from fractions import Fraction

import pytest

from tests.support import assert_matches_sql, frame, values
from tillbook.llm import queries, sql
from tillbook.llm.bit_sliced import build_index, quantise, top_k_search

VECTORS_SCHEMA = "vec_id long, embedding array<double>, vector string, score string"


def reference_top_k_search(rows, k: int) -> list[tuple]:
    quantised = [
        (vec_id, tuple(math.floor(256 * Fraction(x)) for x in vector))
        for vec_id, vector in rows
    ]
    matches = []
    for query_id, query in set(quantised):
        scores = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in quantised
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return [
        (*match, score if -(2**63) <= score < 2**63 else None)
        for *match, score in sorted(matches)
    ]


def search(spark, rows, k: int, block_rows: int = 70) -> list[tuple]:
    vectors_df = quantise(frame(spark, rows, VECTORS_SCHEMA))
    return values(
        top_k_search(
            build_index(vectors_df, block_rows), vectors_df, k, block_queries=100
        )
    )


@pytest.mark.parametrize("spread", [0.004, 1, 1e6])
def test_search_is_exact_with_ties_and_large_values(spark, spread):
    rng = random.Random(0)
    rows = [
        (n * 7 % 301, [rng.uniform(-spread, spread) for _ in range(5)])
        for n in range(300)
    ]
    assert search(spark, rows, 4) == reference_top_k_search(rows, 4)


def test_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    valid_rows = [
        (1, [0.5, -0.5]),
        (1, [0.5, -0.5]),
        (2, [0.0, 0.0]),
        (3, []),
        (4, [-1.0]),
        (-5, [1.0, 1.0, 9.0]),
    ]
    valid_rows.append((10, [1e30]))
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [1.0, 1.0]),
    ]
    assert search(
        spark, valid_rows + invalid_rows, 9, block_rows=2
    ) == reference_top_k_search(valid_rows, 9)


def test_large_magnitude_vectors_rank_exactly_and_only_overflowing_scores_are_null(
    spark,
):
    vectors = [
        [0.5, 0.5],
        [2e7, 0.0],
        [1e30, -1e30],
        [1e308, 1.0],
        [1e308, 2.0],
        [-1.7e308],
        [0.0, 1 / 256],
    ]
    rows = list(enumerate([*vectors, [0.0, 2.0**55], [0.0, -(2.0**55)]]))
    matches = search(spark, rows, 8)
    assert matches == reference_top_k_search(rows, 8) and search(
        spark, rows, 2, block_rows=4
    ) == reference_top_k_search(rows, 2)
    assert {
        (0, 1, 4, None),
        (0, 2, 3, None),
        (0, 4, 1, 128 * 256 * 20_000_000),
        (0, 6, 2, 0),
    } <= set(matches)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert search(spark, rows, 5) == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.1"
    assert_matches_sql(
        queries.nearest_vectors(spark, str(data_dir)), sql.NEAREST_VECTORS, data_dir
    )
