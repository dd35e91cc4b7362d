"""Tests for SimHash, BK-trees, connected components and duplicate groups against brute force."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from seepmeter.llm import bk_trees, queries, simhash
from seepmeter.llm.components import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    counting_calls,
    physical_plan,
    collect_rows,
    downstream_operators,
)


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def pairs_within_hamming_distance(
    radius: int, fingerprints: dict[int, int]
) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by random walks of 1-6 bit flips per step.

    This puts many pairs at a Hamming distance close to the search radius.
    """
    rng, fingerprints = random.Random(1), [0]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()


@settings(deadline=None, database=None)
@given(st.text("aAbÉé \t\n\x0b\x1c \x00😀", max_size=40))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("count", [10, 10**7, 10**11])
def test_fingerprints_within_radius_share_a_shard_at_any_scale(count):
    masks = simhash.build_shard_masks(4, count)
    rng = random.Random(count)
    assert count / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 1000
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_bk_tree_search_matches_brute_force_without_visiting_every_node(monkeypatch):
    nodes = np.array(generate_clustered_fingerprints(900)[:800])
    sizes = np.array([1, 299, 500])
    edges = bk_trees.build_trees(nodes, sizes)
    assert len(set(edges[300:])) == 500
    parents, distances = np.divmod(edges[301:], bk_trees.NUM_DISTANCES)
    assert (bk_trees.hamming(nodes[301:], nodes[300 + parents]) == distances).all()

    visit_counts = []
    original_hamming = bk_trees.hamming
    monkeypatch.setattr(
        bk_trees,
        "hamming",
        lambda a, b: visit_counts.append(len(a)) or original_hamming(a, b),
    )
    matches = bk_trees.search(nodes, edges, sizes, nodes, sizes, 4)
    matched_pairs = {(a, b) for a, b in zip(*matches) if a < b}
    trees = (nodes[1:300].tolist(), nodes[300:].tolist())
    assert matched_pairs == {
        pair
        for tree in trees
        for pair in pairs_within_hamming_distance(4, dict(zip(tree, tree)))
    }
    assert sum(visit_counts) < 0.5 * (sizes**2).sum()


@pytest.mark.parametrize("forest_bytes", [0, 2**20])
def test_oversized_shards_preserve_connectivity_with_and_without_broadcast(
    spark, configure, monkeypatch, forest_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(simhash, "TREE_SIZE", 4)
    monkeypatch.setattr(simhash, "BROADCAST_FOREST_BYTES", forest_bytes)
    fingerprints = generate_clustered_fingerprints(600)
    edges_df = simhash.link_fingerprints(
        spark.createDataFrame(zip(fingerprints), "node long"), 4
    )
    assert ("BroadcastHashJoin" in physical_plan(edges_df)) == bool(forest_bytes)
    expected = reference_connected_components(
        fingerprints,
        pairs_within_hamming_distance(4, dict(zip(fingerprints, fingerprints))),
    )
    assert reference_connected_components(fingerprints, edges_df.collect()) == expected


def test_large_near_duplicate_group_avoids_all_pairs_search(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_SIZE", 8)
    # Each outlier is within the radius of at most one near-duplicate.
    outliers = [100 * n | (15 if n % 4 else 31) << 12 + 5 * n for n in range(10)]
    fingerprints = [*range(1024), *outliers]
    with counting_calls(
        simhash, "spread", lambda probes_df: probes_df.count()
    ) as probe_counts:
        edges_df = simhash.link_fingerprints(
            spark.createDataFrame(zip(fingerprints), "node long"), 4
        )
    expected = reference_connected_components(
        fingerprints,
        pairs_within_hamming_distance(4, dict(zip(fingerprints, fingerprints))),
    )
    assert reference_connected_components(fingerprints, edges_df.collect()) == expected
    assert len(set(expected.values())) == 4
    num_tree_pairs = 4 * (1024 // 8) ** 2 / 2
    assert sum(probe_counts) < num_tree_pairs / 5


def test_connected_components_handles_long_chain_and_star_graphs(spark, like_a_cluster):
    chain = random.Random(2).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(900, 1100) if leaf != 1000),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high long, low long"
    )
    expected = reference_connected_components([*chain, *range(900, 1100)], edges)
    assert dict(connected_components(edges_df).collect()) == expected


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    texts = collect_rows(queries.read(spark, sample_dir, "documents"), "doc_id", "text")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts}
    component_ids = reference_connected_components(
        fingerprints, pairs_within_hamming_distance(4, fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir).collect(), expected)


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (9, "ONE"),
        (None, "one"),
        *[(None, generate_text(1))] * 2,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    expected_component_ids = [0, 0, 0, 3, 4, 5, 6, 4, 4, 4, None, None]
    assert_same_rows(
        collect_rows(
            simhash.find_near_duplicate_groups(docs), "doc_id", "component_id"
        ),
        zip((doc_id for doc_id, _ in rows), expected_component_ids),
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(collect_rows(deduped_df, "doc_id"), zip([0, 3, 4, 5, 6, None]))


def test_handles_skewed_input_with_one_third_duplicates(spark, like_a_cluster):
    docs = make_documents_df(
        spark, [(n, generate_text(n if n % 3 else 0)) for n in range(300)]
    )
    group_sizes_df = (
        simhash.find_near_duplicate_groups(docs).groupBy("component_id").count()
    )
    assert collect_rows(group_sizes_df.where(col("count") > 1)) == [(0, 100)]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_deduplication_shuffles_documents_once(spark, like_a_cluster, data_root):
    deduped_df = simhash.drop_near_duplicates(
        queries.read(spark, f"{data_root}/sf0.001", "documents")
    )
    (operators,) = downstream_operators(
        physical_plan(deduped_df), r"FileScan parquet \[\S*lang"
    )
    assert sum(operator.startswith("Exchange") for operator in operators) == 1
