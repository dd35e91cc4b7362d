"""Tests for nearest-neighbour search and near-duplicate grouping against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from seepmeter.llm import multi_index, pivot_index, queries
from tests.llm.support import (
    make_embeddings_df,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, counting_calls, recorded_plans, collect_rows

INVALID_VECTORS = [None, [], [0, 0], [1, None], [1, float("nan")], [float("-inf"), 1]]


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.where(np.eye(len(unit_vectors)), -2, unit_vectors @ unit_vectors.T)


def compute_recall(
    neighbours: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    """Return recall@5 after checking scores and ranking. A vector's id is its row index."""
    similarities = cosine_similarity_matrix(vectors)
    assert [row[:2] for row in sorted(neighbours)] == [
        (q, n) for q in query_ids for n in range(1, 6)
    ]
    assert sorted(neighbours) == sorted(
        neighbours, key=lambda row: (row[0], -row[3], row[2])
    )
    assert all(
        score == pytest.approx(similarities[q, v], abs=1e-12)
        for q, _, v, score in neighbours
    )
    ground_truth = {(q, v) for q in query_ids for v in np.argsort(-similarities[q])[:5]}
    return len(ground_truth & {(q, v) for q, _, v, _ in neighbours}) / len(ground_truth)


def test_iter_nearest_cells_orders_by_ascending_summed_distance():
    rng = np.random.default_rng(0)
    first_codebook = rng.normal(size=(9, 3))
    second_codebook = rng.normal(size=(9, 2))
    query = rng.normal(size=5)
    cell_sizes = rng.integers(0, 3, 81)
    distances = np.add.outer(
        ((first_codebook - query[:3]) ** 2).sum(1),
        ((second_codebook - query[3:]) ** 2).sum(1),
    )
    expected = [cell for cell in np.argsort(distances, axis=None) if cell_sizes[cell]]
    assert (
        list(
            multi_index.iter_nearest_cells(
                query, [first_codebook, second_codebook], cell_sizes
            )
        )
        == expected
    )


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = queries.read(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    neighbours = collect_rows(queries.nearest_neighbours(spark, data_dir))
    vectors = np.array([row.embedding for row in rows])
    assert compute_recall(neighbours, vectors, range(0, len(vectors), 50)) >= 0.9


def test_clustered_search_probes_few_cells_and_large_cells_span_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(multi_index, "SHARD_ENTRIES", 16)
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(100, 17)), 30, axis=0) + rng.normal(
        0, 0.1, (3000, 17)
    )
    embeddings_df = make_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    index = multi_index.build_index(embeddings_df, training_rows=1000)
    depth = multi_index.calibrate_search_depth(index, 5, 0.98)
    assert index.entries.count() == 3000
    assert depth < 0.1 * np.count_nonzero(index.cell_sizes.value)
    neighbours = collect_rows(
        multi_index.search(index, embeddings_df.where("vec_id % 10 = 0"), 5, depth)
    )
    assert compute_recall(neighbours, vectors, range(0, 3000, 10)) >= 0.9


def test_ties_between_duplicate_vectors_break_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "SHARD_ENTRIES", 16)
    vectors = np.random.default_rng(2).normal(size=(300, 8))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)]
    )
    neighbours_df = multi_index.nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 6")
    )
    assert sorted(collect_rows(neighbours_df, "rank", "vec_id")) == list(
        enumerate([0, 3, 9, 12, 15], 1)
    )


def test_search_ignores_invalid_vectors(spark):
    rows = [(0, [1, 0], 0), *[(1, [3e200, 4e200], 0)] * 2, (2, [-1e-200, 0], None)]
    rows += [(3, [1, 0, 0], 0), (None, [1, 0], 0)]
    rows += [(n, vector, 0) for n, vector in enumerate(INVALID_VECTORS, 10)]
    embeddings_df = with_conflicting_columns(make_embeddings_df(spark, rows))
    neighbours_df = multi_index.nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id <> 2")
    )
    expected = [(0, 1, 1, 0.6), (0, 2, 2, -1.0), (1, 1, 0, 0.6), (1, 2, 2, -0.6)]
    assert_same_rows(neighbours_df.collect(), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1], 0)]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    neighbours_df = multi_index.nearest_neighbours(
        make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)
    )
    assert neighbours_df.collect() == []
    assert [dtype for _, dtype in neighbours_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]


@pytest.mark.parametrize("rows", [0, 1, 60])
def test_count_shared_pivots_handles_common_and_rare_pivots(rows):
    rng = np.random.default_rng(5)
    signatures = np.argsort(rng.exponential(size=(100, 200)) * np.arange(1, 201))[
        :, :12
    ]
    left = signatures[:40]
    right = signatures[40 : 40 + rows]
    expected = [
        [len(set(left_pivots) & set(right_pivots)) for right_pivots in right]
        for left_pivots in left
    ]
    assert pivot_index.count_shared_pivots(left, right).tolist() == expected


@pytest.mark.parametrize(("vectors", "per_list"), [(10**6, 1), (10**9, 2), (10**11, 3)])
def test_layout_keeps_posting_lists_short_and_recall_high_at_scale(vectors, per_list):
    config = pivot_index.PermutationConfig()
    layout = config.layout_for(vectors)
    assert layout.per_list == per_list
    assert layout.tiles_per_vector(vectors) == layout.tiles_per_vector(1)

    base, orthogonal = np.linalg.qr(
        np.random.default_rng(6).normal(size=(1500, 64, 2))
    )[0].T
    pairs = base.T, (0.93 * base + np.sqrt(1 - 0.93**2) * orthogonal).T
    signatures = (
        config.describe(pa.array(list(side)), layout.pivots) for side in pairs
    )
    is_candidate = [
        len(set(left[: layout.posted]) & set(right[: layout.posted])) >= per_list
        and len(set(left) & set(right)) >= config.min_shared
        for left, right in zip(*signatures)
    ]
    assert np.mean(is_candidate) >= 0.99


def test_candidate_generation_does_not_read_embeddings(spark, sample_dir):
    with recorded_plans(spark) as plans:
        queries.embedding_groups(spark, sample_dir)
    candidate_plan, verification_plan = (
        plan for plan in plans if "FlatMapGroupsInArrow" in plan
    )
    assert "embedding#" in verification_plan and "embedding#" not in candidate_plan


@pytest.mark.parametrize("laid_out_for", [600, 10**8])
def test_groups_and_link_counts_match_brute_force_across_tiles(
    spark, like_a_cluster, monkeypatch, laid_out_for
):
    layout = pivot_index.PermutationConfig().layout_for(laid_out_for)
    monkeypatch.setattr(pivot_index.PermutationConfig, "layout_for", lambda *_: layout)
    monkeypatch.setattr(pivot_index, "SLICE_SIZE", 32)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 32))
    vectors[100:300] = vectors[100] + rng.normal(0, 0.1, (200, 32))
    vectors[250:300] = vectors[250]
    # Build a chain along a circle where only adjacent vectors meet the similarity threshold.
    angles = 0.2 * np.arange(8)
    vectors[300:308] = np.pad(
        np.column_stack((np.cos(angles), np.sin(angles))), ((0, 0), (0, 30))
    )
    labels = (np.arange(600) < 150).astype(int)
    adjacency = (cosine_similarity_matrix(vectors) >= 0.93) & (
        labels[:, None] == labels
    )
    components = reference_connected_components(range(600), zip(*np.nonzero(adjacency)))

    embeddings_df = make_embeddings_df(spark, zip(range(600), vectors, labels.tolist()))
    assert_same_rows(
        pivot_index.find_near_duplicate_vectors(embeddings_df).collect(),
        [
            (n, int(adjacency[n].sum()), components[n], components[n] == n)
            for n in range(600)
        ],
    )


def test_large_near_duplicate_groups_are_counted_without_extra_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(pivot_index, "SLICE_SIZE", 32)
    rng = np.random.default_rng(7)
    # A dense cluster spanning two labels, with exact duplicates, borderline and unrelated vectors.
    noise = np.repeat([0.05, 0.3, 100], [1500, 20, 30])[:, None]
    vectors = rng.normal(size=32) + noise * rng.normal(size=(1550, 32))
    vectors[:10] = vectors[0]
    labels = (np.arange(1550) % 5 == 0).astype(int)
    adjacency = (cosine_similarity_matrix(vectors) >= 0.93) & (
        labels[:, None] == labels
    )
    components = reference_connected_components(
        range(1550), np.argwhere(np.triu(adjacency)).tolist()
    )

    embeddings_df = make_embeddings_df(
        spark, [*zip(range(1550), vectors, labels.tolist()), (-1, [1, 2], 0)]
    )
    with counting_calls(
        pivot_index, "spread", lambda df: df.count()
    ) as shuffle_row_counts:
        actual = pivot_index.find_near_duplicate_vectors(embeddings_df).collect()
    expected = [
        (n, int(adjacency[n].sum()), components[n], components[n] == n)
        for n in range(1550)
    ]
    assert_same_rows(actual, [*expected, (-1, 0, -1, True)])
    assert (
        max(shuffle_row_counts)
        < 3 * 1550 * pivot_index.PermutationConfig().posted_under
    )


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng, rows = np.random.default_rng(4), []
    for pair in range(2000):
        base, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        cosine = 0.9301 if pair < 1000 else 0.9299
        neighbour = cosine * base + np.sqrt(1 - cosine**2) * orthogonal
        rows += [(2 * pair, base, 0), (2 * pair + 1, neighbour, 0)]
    linked_df = pivot_index.find_near_duplicate_vectors(
        make_embeddings_df(spark, rows)
    ).where("n_links > 0")
    ids = [row.vec_id for row in linked_df.collect()]
    assert max(ids) < 2000 and len(ids) >= 0.99 * 2000


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    linked_rows = [
        (1, [1, 0], 0),
        (1, [1, 0], 0),
        (2, [5e200, 0], 0),
        (None, [1, 0.1], 0),
    ]
    isolated_rows = [
        (3, [1, 0], None),
        (4, [1, 0], None),
        (5, [1, 0], 1),
        (6, [1, 0, 0], 0),
        (7, [1], 0),
    ]
    isolated_rows += [
        (n, vector, 0) for n, vector in enumerate(INVALID_VECTORS * 2, 10)
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, linked_rows + isolated_rows)
    )
    assert_same_rows(
        pivot_index.find_near_duplicate_vectors(embeddings_df).collect(),
        [(n, 3, 1, n == 1) for n, *_ in linked_rows]
        + [(n, 0, n, True) for n, *_ in isolated_rows],
    )


def test_empty_input_returns_no_groups(spark):
    assert (
        pivot_index.find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect()
        == []
    )
