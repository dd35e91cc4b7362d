"""Cosine nearest-neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each unit vector is split into two subvectors that are quantised separately, and each pair of
centroids defines a cell. A query probes cells in order of summed distance and is routed to the
shards containing them, where the entries are reranked by exact cosine similarity. Shards have
about the same size, so a large cell spans several.

The search depth (number of cells probed) depends on the data: clustered vectors need few cells,
while unclustered vectors need most of them. :func:`calibrate_search_depth` estimates it against a
brute-force search.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    lit,
    row_number,
    size,
    xxhash64,
)

from seepmeter.llm.batches import (
    Batches,
    lengths_to_offsets,
    pack_lists,
    concat_ranges,
    split_by_cost,
    unpack_lists,
)
from seepmeter.llm.spreading import bounded_sample, get_shuffle_partitions, spread
from seepmeter.llm.vectors import (
    to_unit_vectors,
    is_valid_vector,
    to_scaled_matrix,
    row_norms,
)
from seepmeter.plans.staging import stage

TRAINING_ROWS = 16_384
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.98

ENTRIES_PER_CELL = 8
MAX_CENTROIDS = 1024
LLOYD_ITERATIONS = 12
SHARD_ENTRIES = 2048
VALUES_PER_BLOCK = 2**20
# Well above the floating-point error caused by summing a cosine in a different order.
ROUNDING_TOLERANCE = 1e-9

_MATCH_SCHEMA = "query_id long, vec_id long, cell int, score double"


@dataclass(frozen=True)
class MultiIndex:
    """The indexed ``entries`` (vec_id, embedding, cell) and their cell metadata.

    The two codebooks and the cell sizes are broadcast. ``MAX_CENTROIDS`` bounds the size of both
    broadcasts.
    """

    entries: DataFrame
    dimensions: int
    codebooks: Broadcast
    cell_sizes: Broadcast


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours: query_id, rank, vec_id and score.

    Both inputs need vec_id and embedding; other columns are ignored. The score is the exact cosine
    similarity, ranks start at 1, ties go to the smaller vec_id, and a query never matches its own
    id. If there are at most ``k`` candidates, all are returned.

    Rows are dropped if the id is null, or if the vector is null, zero, has a null or non-finite
    component, or is not of the most common length. Duplicate ids are deduplicated by keeping the
    smallest vector. If either input has no valid rows, the result is empty.
    """
    index = build_index(vectors)
    if index is None:
        return _select_top_k(
            vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA), k
        ).drop("cell")
    return search(index, queries, k, calibrate_search_depth(index, k, recall))


def build_index(
    vectors: DataFrame, training_rows: int = TRAINING_ROWS
) -> MultiIndex | None:
    """Index all valid vectors, training the codebooks on at most ``training_rows`` of them."""
    valid_df = _filter_valid_vectors(vectors)
    length_counts = valid_df.groupBy(size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return None
    dimensions, num_vectors = most_common
    valid_df = _deduplicate_vectors(valid_df, dimensions)
    sample = bounded_sample(
        valid_df, "vec_id", valid_df.count(), training_rows
    ).toArrow()
    num_centroids = min(
        math.isqrt(num_vectors // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS, len(sample)
    )
    sc = vectors.sparkSession.sparkContext
    codebooks = sc.broadcast(
        [
            _fit_kmeans(subvectors, num_centroids)
            for subvectors in _split_subvectors(to_unit_vectors(sample["embedding"]))
        ]
    )

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        first_codes, second_codes = map(
            _assign_centroids,
            _split_subvectors(to_unit_vectors(embeddings)),
            codebooks.value,
        )
        return pa.array(first_codes * num_centroids + second_codes, pa.int32())

    entries = stage(
        valid_df.withColumn("cell", arrow_udf(assign_cells, "int")("embedding")),
        "cells",
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(num_centroids**2, np.int64)
    cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(entries, dimensions, codebooks, sc.broadcast(cell_sizes))


def calibrate_search_depth(
    index: MultiIndex, k: int, recall: float, sample_queries: int = CALIBRATION_QUERIES
) -> int:
    """Estimate how many non-empty cells to probe to reach ``recall`` on the true top ``k``.

    At most ``sample_queries`` entries are compared with all entries by brute force. The depth is
    the ``recall`` quantile of the true neighbours' positions in each query's probe order.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    codebooks = index.codebooks
    cell_sizes = index.cell_sizes
    num_entries = int(cell_sizes.value.sum())
    sample = bounded_sample(
        index.entries, "vec_id", num_entries, sample_queries
    ).toArrow()
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = to_scaled_matrix(sample["embedding"])

    def search_brute_force(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in split_by_cost(
                np.full(len(batch), len(query_ids)), VALUES_PER_BLOCK
            ):
                yield _EntryBlock(batch[span]).rerank(query_ids, query_vectors, k)

    def compute_depths(batches: Batches) -> Iterator[pa.RecordBatch]:
        unit_vectors = dict(
            zip(query_ids, query_vectors / row_norms(query_vectors)[:, None])
        )
        for batch in batches:
            for query in batch.to_pylist():
                probe_order = iter_nearest_cells(
                    unit_vectors[query["query_id"]], codebooks.value, cell_sizes.value
                )
                positions = (
                    n
                    for n, cell in enumerate(probe_order, 1)
                    for c in query["cells"]
                    if c == cell
                )
                yield pa.record_batch(
                    {"depth": list(islice(positions, len(query["cells"])))}
                )

    ground_truth = _select_top_k(
        index.entries.mapInArrow(search_brute_force, _MATCH_SCHEMA), k
    )
    target_cells = ground_truth.groupBy("query_id").agg(
        collect_list("cell").alias("cells")
    )
    repartitioned = target_cells.repartition(
        min(len(query_ids), get_shuffle_partitions(target_cells))
    )
    depths = repartitioned.mapInArrow(compute_depths, "depth long").toArrow()["depth"]
    return (
        int(np.quantile(depths.to_numpy(), recall, method="higher"))
        if len(depths)
        else 1
    )


def search(index: MultiIndex, queries: DataFrame, k: int, depth: int) -> DataFrame:
    """Return the top ``k`` entries in each query's nearest ``max(depth, k + 1)`` non-empty cells."""
    codebooks = index.codebooks
    cell_sizes = index.cell_sizes

    def assign_shards(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        sizes, cells = cell_sizes.value, cells.to_numpy()
        slots = lengths_to_offsets(sizes)[cells] + hashes.to_numpy() % sizes[cells]
        return pa.array(slots // SHARD_ENTRIES)

    shard = arrow_udf(assign_shards, "long")("cell", xxhash64("vec_id"))
    entries = index.entries.withColumns({"shard": shard, "is_query": lit(False)})
    queries = _deduplicate_vectors(
        spread(_filter_valid_vectors(queries), "vec_id"), index.dimensions
    )
    vector_type = queries.schema["embedding"].dataType.simpleString()
    probes = queries.mapInArrow(
        lambda batches: _route_queries(
            batches, codebooks.value, cell_sizes.value, k, depth
        ),
        f"vec_id long, embedding {vector_type}, shard long, cells array<int>",
    )
    combined_df = entries.unionByName(
        probes.withColumn("is_query", lit(True)), allowMissingColumns=True
    )
    sorted_df = spread(combined_df, "shard").sortWithinPartitions("shard", "is_query")
    matches = sorted_df.mapInArrow(partial(_search_shards, k=k), _MATCH_SCHEMA)
    return _select_top_k(matches, k).drop("cell")


def iter_nearest_cells(
    unit_vector: np.ndarray, codebooks: Sequence[np.ndarray], cell_sizes: np.ndarray
) -> Iterator[int]:
    """Yield non-empty cells in ascending order of summed squared distance to their two centroids.

    Uses the multi-sequence algorithm: a heap holds the frontier of the grid of centroid ranks.
    """
    distances = [
        ((codebook - subvector) ** 2).sum(axis=1)
        for subvector, codebook in zip(_split_subvectors(unit_vector), codebooks)
    ]
    rows, columns = (
        np.argsort(distance, kind="stable").tolist() for distance in distances
    )
    row_cost, column_cost = (np.sort(distance).tolist() for distance in distances)
    frontier = [(row_cost[0] + column_cost[0], 0, 0)]
    while frontier:
        _, row, column = heapq.heappop(frontier)
        cell = rows[row] * len(columns) + columns[column]
        if cell_sizes[cell]:
            yield cell
        if column + 1 < len(columns):
            heapq.heappush(
                frontier, (row_cost[row] + column_cost[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(rows):
            heapq.heappush(frontier, (row_cost[row + 1] + column_cost[0], row + 1, 0))


class _EntryBlock:
    """A size-bounded block of index entries held in memory by a task."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.ids = batch["vec_id"].to_numpy()
        self.cells = batch["cell"].to_numpy()
        self.vectors = to_scaled_matrix(batch["embedding"])
        self.norms = row_norms(self.vectors)

    def in_cells(self, cell_lists: pa.Array) -> np.ndarray:
        """Return a (cell list, entry) mask that is true where the list contains the entry's cell."""
        flat_cells, counts = unpack_lists(cell_lists)
        unique_cells, inverse = np.unique(self.cells, return_inverse=True)
        positions = np.searchsorted(unique_cells, flat_cells).clip(
            max=len(unique_cells) - 1
        )
        in_block = unique_cells[positions] == flat_cells
        is_probed = np.zeros((len(cell_lists), len(unique_cells)), bool)
        is_probed[
            np.repeat(np.arange(len(cell_lists)), counts)[in_block], positions[in_block]
        ] = True
        return is_probed[:, inverse]

    def rerank(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        candidate_mask: np.ndarray | bool = True,
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` entries within ``candidate_mask`` (default: all entries).

        A matrix product selects a shortlist. Its cosines are then recomputed row by row, so that
        identical vectors tie exactly regardless of which block they are in.
        """
        query_norms = row_norms(queries)
        is_eligible = candidate_mask & (self.ids != ids[:, None])
        approx_scores = np.where(
            is_eligible,
            queries @ self.vectors.T / np.outer(query_norms, self.norms),
            -np.inf,
        )
        kth = -min(k, len(self.ids))
        cutoffs = np.partition(approx_scores, kth)[:, [kth]] - ROUNDING_TOLERANCE
        query_idx, entry_idx = np.nonzero(is_eligible & (approx_scores >= cutoffs))

        scores = np.empty(len(entry_idx))
        for span in split_by_cost(
            np.full(len(entry_idx), queries.shape[1]), VALUES_PER_BLOCK
        ):
            scores[span] = (
                self.vectors[entry_idx[span]] * queries[query_idx[span]]
            ).sum(axis=1)
        scores /= self.norms[entry_idx] * query_norms[query_idx]
        order = np.lexsort((self.ids[entry_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(entry_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return pa.record_batch(
            {
                "query_id": ids[query_idx[top_k]],
                "vec_id": self.ids[entry_idx[top_k]],
                "cell": self.cells[entry_idx[top_k]],
                "score": scores[top_k],
            }
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    return df.where(col("vec_id").isNotNull() & is_valid_vector())


def _deduplicate_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    filtered_df = df.where(size("embedding") == dimensions)
    return filtered_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _split_subvectors(unit_vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(unit_vectors, 2, axis=-1)


def _assign_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (centroids**2).sum(axis=1)
    spans = split_by_cost(np.full(len(points), len(centroids)), VALUES_PER_BLOCK)
    return np.concatenate(
        [(squared_norms - 2 * points[span] @ centroids.T).argmin(1) for span in spans]
    )


def _fit_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialised from the first ``count`` of the pre-shuffled points."""
    centroids = points[:count].copy()
    for _ in range(LLOYD_ITERATIONS):
        assignments = _assign_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=count)
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _route_queries(
    batches: Batches,
    codebooks: Sequence[np.ndarray],
    cell_sizes: np.ndarray,
    k: int,
    depth: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and target shard, listing the cells to probe in that shard."""
    cell_offsets = lengths_to_offsets(cell_sizes)
    for batch in batches:
        for row_idx, unit_vector in enumerate(to_unit_vectors(batch["embedding"])):
            probe_order = iter_nearest_cells(unit_vector, codebooks, cell_sizes)
            cells = np.fromiter(islice(probe_order, max(depth, k + 1)), np.int32)
            first_shards = cell_offsets[cells] // SHARD_ENTRIES
            shards_per_cell = (
                (cell_offsets[cells + 1] - 1) // SHARD_ENTRIES - first_shards + 1
            )
            shards = concat_ranges(first_shards, shards_per_cell)
            target_shards, counts = np.unique(shards, return_counts=True)
            cells_by_shard = pack_lists(
                np.repeat(cells, shards_per_cell)[np.argsort(shards)], counts
            )
            replicated = batch.take(np.full(len(target_shards), row_idx))
            yield replicated.append_column(
                "shard", pa.array(target_shards)
            ).append_column("cells", cells_by_shard)


def _search_shards(batches: Batches, k: int) -> Iterator[pa.RecordBatch]:
    """Search each shard, buffering its entries and streaming its queries to bound memory use."""

    def split_batches_by_key() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            keys = 2 * batch["shard"].to_numpy() + batch["is_query"].to_numpy(
                zero_copy_only=False
            )
            for start, stop in pairwise(
                [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            ):
                yield divmod(keys[start], 2), batch[start:stop]

    current_shard, entries = None, None
    for (shard, is_query), group in groupby(split_batches_by_key(), itemgetter(0)):
        if not is_query:
            current_shard = shard
            entries = _EntryBlock(pa.concat_batches([rows for _, rows in group]))
        elif shard == current_shard:
            for _, rows in group:
                query_ids = rows["vec_id"].to_numpy()
                queries = to_scaled_matrix(rows["embedding"])
                for span in split_by_cost(
                    np.full(len(rows), len(entries.ids)), VALUES_PER_BLOCK
                ):
                    candidate_mask = entries.in_cells(rows["cells"][span])
                    yield entries.rerank(
                        query_ids[span], queries[span], k, candidate_mask
                    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score", "cell"
    )
