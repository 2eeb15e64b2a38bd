"""Check SimHash groups against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hazeline.llm import queries
from hazeline.llm.components import connected_components
from hazeline.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    choose_grid_masks,
    near_duplicate_groups,
)
from hazeline.workspace import BROADCAST_ROWS_SETTING
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    make_dataframe,
    with_conflicting_columns,
)
from tests.measuring import shuffled_rows


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def expected_groups(
    texts: dict, shingle_size: int = 3, max_distance: int = 3
) -> set[tuple]:
    fingerprints = {
        doc_id: reference_simhash(text, shingle_size) for doc_id, text in texts.items()
    }
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    components = find_connected_components(fingerprints, edges)
    return {
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    }


def test_query_matches_brute_force(spark, small_tables, small_texts):
    result_df = queries.simhash_groups(spark, small_tables)
    assert (
        result_df.schema.toDDL()
        == "doc_id BIGINT,fingerprint STRING,component_id BIGINT"
    )
    assert set(result_df.collect()) == expected_groups(small_texts)


@pytest.mark.parametrize(("size", "distance"), [(3, 3), (1, 6)])
def test_groups_edge_case_long_and_incrementally_edited_texts(spark, size, distance):
    words = generate_prose(1, 1500).split()
    edited_texts = [" ".join(words[3 * step :]) for step in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A  B\nc d",
        generate_prose(2, 70_000),
        *edited_texts,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "fingerprint", "component_id", "salt"
    )
    expected = expected_groups(dict(enumerate(texts)), size, distance)
    assert set(near_duplicate_groups(docs, size, distance).collect()) == expected
    assert len({group for *_, group in expected}) < len(
        {fingerprint for _, fingerprint, _ in expected}
    )


@pytest.mark.parametrize(
    ("cell_points", "broadcast_rows"), [(1024, 1000), (16, 1000), (64, -1)]
)
def test_edges_preserve_connectivity_in_dense_clusters(
    spark, setting, cell_points, broadcast_rows
):
    setting(BROADCAST_ROWS_SETTING, broadcast_rows)
    rng = random.Random(0)
    fingerprints = set()
    for bits, cluster_size in [(range(64), 300), (range(52, 64), 400)] + [
        (range(64), 4)
    ] * 50:
        center = rng.getrandbits(64)
        flips = (rng.sample(bits, rng.randint(0, 4)) for _ in range(cluster_size))
        fingerprints |= {center ^ sum(1 << bit for bit in flipped) for flipped in flips}
    # These two have the same popcount in every segment but differ in every bit.
    fingerprints |= {0x5555555555555555, 0xAAAAAAAAAAAAAAAA}
    signed = {value - (value >> 63 << 64): value for value in fingerprints}
    all_edges = [
        (a, b)
        for a, b in combinations(signed, 2)
        if (signed[a] ^ signed[b]).bit_count() <= 3
    ]

    fingerprints_df = make_dataframe(spark, "fingerprint long", zip(signed))
    edges = find_near_duplicate_edges(fingerprints_df, 3, cell_points).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, all_edges
    )
    assert len(edges) < len(all_edges) / 2


@pytest.mark.parametrize("points", [10, 10**7, 10**10])
def test_fingerprints_differing_in_three_segments_share_a_grid_cell(points):
    masks = choose_grid_masks(points, 3)
    for axes in combinations(range(32), 3):
        diff_mask = sum(3 << 2 * axis for axis in axes)
        assert any(mask & diff_mask == 0 for mask in masks)
    assert len(masks) > len(choose_grid_masks(points // 1000, 3)) or points == 10


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:150], nodes[1:150]),
        *((nodes[150], leaf) for leaf in nodes[150:]),
    ]
    result_df = connected_components(
        make_dataframe(spark, "left long, right long", edges * 2)
    )
    expected = find_connected_components(nodes, edges)
    assert sorted(result_df.collect()) == sorted(
        (n, root) for n, root in expected.items() if n != root
    )


@pytest.mark.parametrize("broadcast_rows", [1000, -1])
def test_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, setting, broadcast_rows
):
    setting(BROADCAST_ROWS_SETTING, broadcast_rows)
    a, b, c, d = (generate_prose(seed, 50) for seed in range(4))
    rows = [(5, a), (5, a), (7, a), (None, a), (None, b), (None, b)]
    rows += [(9, c), (9, d), (2, None), (3, "")]
    docs = with_conflicting_columns(
        make_dataframe(spark, "doc_id long, text string", rows), "identity", "row"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = deduplicated_df.select("doc_id", "text").collect()
    assert len(actual) == 5 and set(actual) == {
        (5, a),
        (None, b),
        (9, c),
        (9, d),
        (2, None),
    }


@pytest.mark.parametrize(("filter_ids", "most_shuffled"), [(20, 80), (19, 440)])
def test_shuffles_only_duplicate_candidates_when_ids_fit_filter(
    spark, filter_ids, most_shuffled
):
    rows = [(doc_id, generate_prose(doc_id % 400, 50)) for doc_id in range(420)]
    docs = make_dataframe(spark, "doc_id long, text string", rows)
    deduplicated_df = drop_near_duplicates(docs, filter_ids=filter_ids)
    with shuffled_rows(spark) as stages:
        assert sorted(deduplicated_df.collect()) == rows[:400]
    assert 40 <= sum(map(sum, stages)) <= most_shuffled


def test_grouping_preserves_null_and_duplicate_ids(spark):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b")]
    result_df = near_duplicate_groups(
        make_dataframe(spark, "doc_id long, text string", rows)
    )
    pairs = (
        result_df.orderBy("doc_id", "component_id")
        .select("doc_id", "component_id")
        .collect()
    )
    assert pairs == [(None, None), (None, 5), (5, 5), (5, 5)]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []
