"""Test SimHash near-duplicate grouping and connected components against brute-force references."""

import random
from itertools import combinations
from unittest.mock import patch

import pytest
import xxhash

from shelfcast.llm import components
from shelfcast.llm.components import connected_components
from shelfcast.llm.simhash import (
    SimHashSettings,
    find_candidate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from shelfcast.sources.workspace import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    lower_ascii,
    generate_text,
    with_colliding_columns,
    split_words,
)


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_near_duplicate_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    rows = [
        (i, f"{generate_text(i % 4, 300)} {generate_text(i, i // 2)}")
        for i in range(40)
    ]
    rows += [
        (50, generate_text(0, 300).upper().replace(" ", "\n ")),
        (51, "a b c d e"),
        *EDGE_CASE_DOCUMENTS,
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints, brute_force_near_duplicate_pairs(set(fingerprints), 4)
    )
    assert len(set(roots.values())) < len(roots)

    def get_min_doc_id(fingerprint):
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if roots[other] == roots[fingerprint]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    assert to_multiset(near_duplicate_groups(documents(spark, rows))) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "settings",
    [SimHashSettings(variants_per_group=2500), SimHashSettings(max_distance=3)],
)
def test_candidate_pairs_yield_exact_components_in_dense_clusters(spark, settings):
    rng, fingerprints = random.Random(1), set()
    for centre in (0, -1, -(2**63), rng.getrandbits(63)):
        for n_flips in [*range(9)] * 4:
            fingerprint = centre ^ sum(
                1 << bit for bit in rng.sample(range(64), n_flips)
            )
            fingerprints.add((fingerprint + 2**63) % 2**64 - 2**63)
    edges = find_candidate_pairs(
        create_small_dataframe(spark, zip(fingerprints), "fingerprint long"), settings
    ).collect()
    assert all(0 < hamming_distance(*edge) <= settings.max_distance for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints,
        brute_force_near_duplicate_pairs(fingerprints, settings.max_distance),
    )


@pytest.mark.parametrize(
    "settings", [SimHashSettings(), SimHashSettings(max_broadcast_copies=0)]
)
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, settings):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    unique_text = generate_text(3, 50)
    rows = [
        (4, text),
        (3, text + " more"),
        (None, text),
        (7, other_text),
        (7, other_text),
        (7, generate_text(4, 50)),
        (None, unique_text),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (8, None), (9, "")]), settings
    )
    assert to_multiset(deduplicated_df) == with_colliding_columns(
        [rows[1], (7, other_text), rows[5], (None, unique_text), (8, None)]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_components_match_reference_with_small_edge_batches(spark):
    nodes = random.Random(2).sample(range(-500, 500), 60)
    chain = zip(nodes[:19], nodes[1:20])
    star = ((nodes[20], leaf) for leaf in nodes[20:50])
    edges = [*chain, *star, *combinations(nodes[50:55], 2)]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), links_per_batch=20
    )
    assert to_multiset(components_df) == to_multiset(
        pair
        for pair in reference_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


def test_small_graph_uses_distributed_joins(spark):
    nodes = random.Random(3).sample(range(-500, 500), 16)
    with patch.object(
        components, "_large_star", wraps=components._large_star
    ) as large_star_spy:
        components_df = connected_components(
            create_small_dataframe(spark, zip(nodes, nodes[1:]), "a long, b long")
        )
    assert large_star_spy.called
    assert to_multiset(components_df) == to_multiset(
        (node, min(nodes)) for node in nodes if node != min(nodes)
    )


def test_edges_are_deduplicated_before_shuffle(spark):
    with patch.object(
        components, "map_batches", wraps=components.map_batches
    ) as map_batches_spy:
        components_df = connected_components(
            spark.range(100_000).selectExpr("id % 2 + 1 AS a", "id * 0 AS b")
        )
    plan = (
        map_batches_spy.call_args_list[0]
        .args[0]
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "HashAggregate" in plan.rpartition("Exchange")[2]
    assert to_multiset(components_df) == to_multiset([(1, 0), (2, 0)])
