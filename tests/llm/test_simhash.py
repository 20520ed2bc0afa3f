import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    corpus,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import frame, values
from tillbook.llm import queries
from tillbook.llm.components import connected_components
from tillbook.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
    build_spanning_edges,
)

TEXTS = [
    "",
    " \n",
    "One",
    "ONE  Two",
    "a b c d",
    "É é\u00a0x\x1cy z w",
    generate_text(1, 40_000),
]


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    bits = "".join(
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    )
    return int(
        "".join(
            "01"[2 * bits[position::64].count("1") > len(shingles)]
            for position in range(64)
        ),
        2,
    )


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "ONE  Two",
        "a b c d",
        "É é x\x1cy z w",
        generate_text(1, 40_000),
    ],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "block_size"), [(3, 512), (3, 7), (1, 512), (6, 20)]
)
def test_spanning_edges_are_sparse_and_preserve_components(
    spark, max_distance, block_size
):
    rng = random.Random(max_distance)
    centers = [0, *(rng.getrandbits(64) for _ in range(8))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(900)
    )
    fingerprints = {(rng.choice(centers) ^ mask) - 2**63 for mask in flip_masks}
    nodes_df = frame(spark, zip(fingerprints), "fingerprint long")
    edges = build_spanning_edges(nodes_df, max_distance, block_size).collect()
    close_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= max_distance
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, close_pairs
    )
    assert len(edges) < 3 * len(fingerprints)


@pytest.mark.parametrize("links_per_task", [30, 1000])
def test_connected_components_handles_chain_and_star_graphs(spark, links_per_task):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(-1, n) for n in range(300, 500)]
        + [(900, 901), (901, 900), (7, 7)]
    )
    actual = values(
        connected_components(frame(spark, edges, "a long, b long"), links_per_task)
    )
    nodes = {node for edge in edges for node in edge}
    assert (
        len(actual) == len(nodes) and len({component for _, component in actual}) == 3
    )
    assert reference_components(nodes, actual) == reference_components(nodes, edges)


def test_drop_near_duplicates_keeps_one_edge_case_document_per_group(
    spark, either_join
):
    near_duplicate = (
        8,
        generate_text(5, 60_000).upper() + " and one more thing",
        "de",
        "web",
    )
    null_id_duplicate = (None, generate_text(1, 80), "en", "web")
    deduplicated_df = drop_near_duplicates(
        corpus(
            spark,
            [*EDGE_CASE_DOCUMENTS, near_duplicate, null_id_duplicate],
            clashing=True,
        )
    )
    expected = [
        (*EDGE_CASE_DOCUMENTS[index], *CONFLICTING_COLUMNS)
        for index in (11, 0, 3, 6, 9, 10, 12, 4)
    ]
    assert values(deduplicated_df) == expected


def test_empty_corpus_has_no_groups(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).count() == 0


def test_near_duplicates_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_rows(data_dir, "documents")
    }
    ids = np.array(list(fingerprints))
    hashes = np.array(list(fingerprints.values()), np.uint64)
    close_pairs = [
        (a, b)
        for a, doc_hash in fingerprints.items()
        for b in ids[np.bitwise_count(hashes ^ np.uint64(doc_hash)) <= 3]
    ]
    components = reference_components(fingerprints, close_pairs)
    expected = [
        (n, f"{fingerprints[n]:016x}", components[n], components[n] == n)
        for n in sorted(fingerprints)
    ]
    assert values(queries.near_duplicates(spark, data_dir)) == expected
    assert len(set(components.values())) < len(set(fingerprints.values()))
