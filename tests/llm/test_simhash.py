"""Test SimHash grouping and connected components against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from riskfold.llm.components import EDGE_SCHEMA, connected_components
from riskfold.llm.simhash import (
    SimHash,
    find_similarity_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    collect_kept_documents,
    lower,
    generate_text,
    create_partitioned_df,
    split_words,
)

ORIGINAL_TEXT = generate_text(1, 400)
CORPUS = [
    *EDGE_CASE_DOCUMENTS,
    *[(i, f"{ORIGINAL_TEXT} {generate_text(i, i % 9)}") for i in range(40)],
    *[(i, generate_text(i, i - 99)) for i in range(100, 120)],
    (200, ORIGINAL_TEXT.replace("w", "W").replace(" ", "\n ")),
    (201, generate_text(2, 400_000)),
]


def compute_fingerprint(text):
    words = split_words(lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


@pytest.fixture(scope="module")
def expected():
    fingerprints = [compute_fingerprint(text) for _, text in CORPUS]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    rows = []
    for (doc_id, _), fingerprint in zip(CORPUS, fingerprints):
        ids = [
            other_id
            for (other_id, _), other_fp in zip(CORPUS, fingerprints)
            if other_fp in components[fingerprint]
        ]
        rows.append(
            (doc_id, fingerprint, min(set(ids) - {None}, default=None), len(ids))
        )
    return rows


def test_fingerprints_and_groups_match_brute_force(spark, expected):
    actual = find_near_duplicates(documents(spark, CORPUS)).collect()
    assert Counter((row[0], row[1] % 2**64, *row[2:]) for row in actual) == Counter(
        expected
    )
    assert len({row.fingerprint for row in actual if row.component_id == 0}) > 5


def test_deduplication_keeps_one_row_per_group(spark, expected, large_table_paths):
    docs = documents(spark, CORPUS)
    representatives = {
        document for document, row in zip(CORPUS, expected) if row[0] == row[2]
    }
    assert collect_kept_documents(drop_near_duplicates(docs), docs) == Counter(
        representatives
    )


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(1)
    bit_masks = [-(2**63), *(1 << bit for bit in rng.sample(range(63), 23))]
    fingerprints = [sum(rng.sample(bit_masks, rng.randrange(3, 8))) for _ in range(500)]
    df = create_partitioned_df(spark, zip(fingerprints), "fingerprint long")
    edges = find_similarity_edges(df, SimHash(bucket_limit=24)).collect()
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert find_connected_components(fingerprints, edges) == components
    assert 20 < len(set(components.values())) < 450


def test_connected_components_handles_chain_and_star_across_partitions(
    spark, large_table_paths
):
    nodes = random.Random(2).sample(range(-(10**6), 10**6), 200)
    edges = [
        *zip(nodes[:79], nodes[1:80]),
        *((nodes[80], node) for node in nodes[81:180]),
    ]
    edges += zip(nodes[180::2], nodes[181::2])
    result_df = connected_components(
        create_partitioned_df(spark, edges, EDGE_SCHEMA).select("left", "right"), 40
    )
    expected_rows = Counter(
        (node, min(members))
        for node, members in find_connected_components(nodes, edges).items()
    )
    assert to_multiset(result_df, "node", "component") == expected_rows


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
