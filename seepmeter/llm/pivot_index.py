"""Near-duplicate embedding detection with a pivot-permutation index (Tellez et al., 2011).

A vector's signature is the ordered list of its nearest reference points (pivots). The vector is
added to the posting lists of the first few. Two vectors in the same list are a candidate pair if
their signatures share enough pivots, and candidates are verified by exact cosine similarity.

The pivots are seeded random directions, so the probability of finding a pair is independent of the
other vectors. With 32 or more dimensions, recall is above 99% at a cosine of 0.93 and increases
with similarity. To keep posting lists short, larger inputs use more pivots, and then lists keyed
by pairs or triples of pivots.

Posting lists hold only signatures. An embedding is shuffled only to the lists in which it has a
candidate. Identical vectors are deduplicated first, long lists are split into tiles of bounded
size, and each tile emits one row per linked vector rather than one per pair. No tiles are generated
within a large clique of near-duplicates that are guaranteed to link (see
:mod:`seepmeter.llm.cliques`).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    explode,
    flatten,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from seepmeter.llm.batches import pack_lists, concat_ranges, split_by_cost
from seepmeter.llm.cliques import (
    NO_CLIQUE,
    build_clique_edges,
    find_dense_centres,
    with_cliques,
)
from seepmeter.llm.components import find_local_roots, with_component_id
from seepmeter.llm.spreading import spread
from seepmeter.llm.vectors import (
    to_unit_vectors,
    is_valid_vector,
    to_scaled_matrix,
    row_norms,
)
from seepmeter.plans.skew import SizeAwareLookup, skew_join
from seepmeter.plans.staging import releasing_shuffles, stage

MIN_COSINE = 0.93

MIN_PIVOTS = 256
MAX_PIVOTS = 16_384
MAX_PIVOTS_PER_LIST = 3
# To maintain recall, index this many more pivots for each extra pivot in a posting list's key.
POSTED_PER_EXTRA_PIVOT = 3
TARGET_LIST_SIZE = 64
SLICE_SIZE = 512
SCORES_PER_BLOCK = 2**21
COMMON_PIVOT_SHARE = 1 / 8

_POSTING_LIST_KEY = ["label", "length", "list"]
_TILE_KEY = [*_POSTING_LIST_KEY, "left", "right"]


@dataclass(frozen=True)
class PostingLayout:
    """One posting list per combination of ``per_list`` of a vector's first ``posted`` pivots."""

    pivots: int
    posted: int
    per_list: int

    def tiles_per_vector(self, num_vectors: int) -> float:
        """Estimate how many times a signature is shuffled when ``num_vectors`` share a label."""
        num_postings = math.comb(self.posted, self.per_list)
        list_size = num_vectors * num_postings / math.comb(self.pivots, self.per_list)
        return num_postings * max(1, list_size / SLICE_SIZE)

    def postings(self, signatures: DataFrame) -> DataFrame:
        """Explode signatures into one row per vector and posting ``list``.

        The list id encodes its pivots as digits in base ``pivots``, with the highest pivot as the
        least significant digit.
        """
        posted = sort_array(F.slice("pivots", 1, self.posted), asc=False).cast(
            "array<long>"
        )
        list_ids = (
            sum(
                col("posted")[idx] * self.pivots**digit
                for digit, idx in enumerate(combination)
            )
            for combination in combinations(range(self.posted), self.per_list)
        )
        posted_df = signatures.withColumn("posted", posted)
        return posted_df.withColumn("list", explode(array(*list_ids))).drop("posted")


@dataclass(frozen=True)
class PermutationConfig:
    """Signature and candidate matching parameters.

    For a lower cosine threshold, increase ``posted_under`` and decrease ``min_shared``.
    """

    described_by: int = 32
    posted_under: int = 8
    min_shared: int = 9
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.posted_under <= self.described_by <= MIN_PIVOTS:
            raise ValueError(f"need 1 <= posted_under <= described_by <= {MIN_PIVOTS}")

    def layout_for(self, num_vectors: int) -> PostingLayout:
        """Return the layout that minimises shuffling when ``num_vectors`` share a label."""
        layouts = []
        for per_list in range(1, MAX_PIVOTS_PER_LIST + 1):
            posted = self.posted_under + POSTED_PER_EXTRA_PIVOT * (per_list - 1)
            target_pivots = (
                num_vectors * math.perm(posted, per_list) / TARGET_LIST_SIZE
            ) ** (1 / per_list)
            num_pivots = min(max(math.ceil(target_pivots), MIN_PIVOTS), MAX_PIVOTS)
            if posted <= self.described_by:
                layouts.append(PostingLayout(num_pivots, posted, per_list))
        return min(layouts, key=lambda layout: layout.tiles_per_vector(num_vectors))

    def describe(self, vectors: pa.Array, num_pivots: int) -> np.ndarray:
        """Return each vector's signature: the indices of its nearest pivots, nearest first."""
        lengths = vectors.value_lengths().to_numpy()
        signatures = np.empty((len(vectors), self.described_by), np.int16)
        for length in np.unique(lengths):
            pivots = np.random.default_rng(self.seed).standard_normal(
                (num_pivots, length)
            )
            pivots /= row_norms(pivots)[:, None]
            row_idx = np.flatnonzero(lengths == length)
            for span in split_by_cost(
                np.full(len(row_idx), num_pivots), SCORES_PER_BLOCK
            ):
                neg_cosines = -(to_unit_vectors(vectors.take(row_idx[span])) @ pivots.T)
                nearest = np.argpartition(neg_cosines, self.described_by - 1)[
                    :, : self.described_by
                ]
                order = np.argsort(
                    np.take_along_axis(neg_cosines, nearest, axis=1), kind="stable"
                )
                signatures[row_idx[span]] = np.take_along_axis(nearest, order, axis=1)
        return signatures


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    config: PermutationConfig = PermutationConfig(),
) -> DataFrame:
    """Cluster near-duplicates, returning vec_id, n_links, component_id and kept per input row.

    Two rows are linked if their labels are equal and the index finds a cosine similarity of at
    least ``min_cosine`` between their embeddings. Pairs below the threshold are never linked.
    ``n_links`` counts the other rows linked directly. ``component_id`` is the smallest vec_id in
    the connected component, and the row with that id is marked ``kept``.

    Null labels are never linked, nor are vectors that are null, zero, of different lengths, or have
    a null or non-finite component. Duplicate rows link to each other and all appear in the result.
    A row with a null vec_id is linked as usual but never kept. Empty input gives an empty result,
    and columns other than vec_id, embedding and label are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    df = vectors.select("vec_id", "label", "embedding")
    is_valid = col("label").isNotNull() & is_valid_vector()
    max_label_count = df.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    layout = config.layout_for(max_label_count)
    distinct_df = (
        df.where(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("length", size("embedding"))
        .withColumn("pivots", _pivots_column(config, layout.pivots))
        # Node ids are non-deterministic, but stable once the DataFrame is staged.
        .withColumn("node", monotonically_increasing_id())
    )
    with releasing_shuffles(vectors.sparkSession):
        distinct_df = stage(distinct_df, "permutations")
        links = _link_within_lists(distinct_df, layout, config.min_shared, min_cosine)
        links = stage(links, "vector-links")

    neighbour_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    edges = links.where(col("node") != col("low")).select(
        col("node").alias("high"), "low"
    )
    nodes = distinct_df.select(
        "node", "first_id", "copies", _content_hash().alias("content")
    )
    components = with_component_id(nodes, edges).join(neighbour_counts, "node", "left")

    keyed_df = df.select("vec_id", when(is_valid, _content_hash()).alias("content"))
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("partners", lit(0))
    component_id = coalesce("component_id", "vec_id")
    return skew_join(keyed_df, components, ["content"], "left").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots shared by each row of ``left`` and each row of ``right``.

    The left pivots are looked up in an inverted index of the right rows. High-frequency pivots,
    which are typical of near-duplicates, are counted with a matrix product instead.
    """
    order = np.argsort(right, axis=None)
    sorted_pivots = right.ravel()[order]
    right_rows = order // right.shape[1]
    starts = np.searchsorted(sorted_pivots, left.ravel())
    lengths = np.searchsorted(sorted_pivots, left.ravel(), side="right") - starts
    is_common = lengths > COMMON_PIVOT_SHARE * len(right)
    lengths[is_common] = 0
    pair_idx = right_rows[concat_ranges(starts, lengths)]
    pair_idx += np.repeat(np.arange(left.size) // left.shape[1] * len(right), lengths)
    counts = np.bincount(pair_idx, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )

    common_pivots = np.unique(left.ravel()[is_common])
    in_left, in_right = (
        (rows[:, :, None] == common_pivots).any(axis=1) for rows in (left, right)
    )
    return counts + np.matmul(in_left, in_right.T, dtype=np.float32).astype(np.int64)


def _content_hash() -> Column:
    """Hash the label and embedding into a 128-bit join key, to avoid reshuffling embeddings."""
    return struct(
        *(xxhash64(lit(salt), "label", "embedding").alias(salt) for salt in "ab")
    )


def _pivots_column(config: PermutationConfig, num_pivots: int) -> Column:
    def nearest_pivots(vectors: pa.Array) -> pa.Array:
        signatures = config.describe(vectors, num_pivots)
        return pack_lists(
            signatures.ravel(), np.full(len(vectors), config.described_by)
        )

    return arrow_udf(nearest_pivots, "array<smallint>")("embedding")


def _link_within_lists(
    distinct_df: DataFrame, layout: PostingLayout, min_shared: int, min_cosine: float
) -> DataFrame:
    """Return one row per linked ``node`` in each tile or clique.

    ``partners`` is the node's neighbour count there, and ``low`` is a node in the same component.
    """
    columns = "node", "label", "length", "pivots", "copies", "clique"
    if centres := find_dense_centres(distinct_df, SLICE_SIZE):
        signatures = stage(
            with_cliques(distinct_df, centres, min_cosine).select(*columns), "cliques"
        )
    else:
        signatures = distinct_df.withColumn(
            "clique", lit(NO_CLIQUE).cast("long")
        ).select(*columns)
    tiles = _assign_tiles(layout.postings(signatures.drop("copies")))
    match = partial(_find_candidate_pairs, layout=layout, min_shared=min_shared)
    candidates = _apply_per_tile(
        tiles, partial(_select_candidate_rows, match=match), tiles.drop("pivots").schema
    )
    vectors = distinct_df.select("node", "copies", "pivots", "embedding")
    candidate_vectors = stage(candidates, "vector-candidates").join(vectors, "node")
    verify = partial(_link_tile, match=match, min_cosine=min_cosine)
    links = _apply_per_tile(
        candidate_vectors, verify, "node long, partners long, low long"
    )
    return links.unionByName(build_clique_edges(signatures)) if centres else links


def _assign_tiles(postings: DataFrame) -> DataFrame:
    """Replicate each posting to every tile that includes its ``slice``.

    A tile is a pair of slices, ``left`` and ``right``. A short list has a single slice and so a
    single tile. Each clique in a list gets its own slices, which are paired only with slices
    outside that clique.
    """
    num_slices = ceil(count("*") / SLICE_SIZE).alias("slices")
    slice_counts = map_from_entries(collect_list(struct("clique", "slices"))).alias(
        "parts"
    )
    is_split = ((F.sum("slices") > 1) | (F.max("clique") != NO_CLIQUE)).alias("is_cut")
    list_stats = (
        postings.groupBy(*_POSTING_LIST_KEY, "clique")
        .agg(num_slices)
        .groupBy(*_POSTING_LIST_KEY)
        .agg(slice_counts, is_split)
    )
    joined_df = SizeAwareLookup(
        list_stats.where("is_cut").drop("is_cut"), _POSTING_LIST_KEY
    ).join(postings, "left")

    def get_slice_ids(clique: Column) -> Column:
        return sequence(
            shiftleft(clique, 32), shiftleft(clique, 32) + slices_by_clique[clique] - 1
        )

    own_clique = col("clique")
    default_slices = create_map(lit(NO_CLIQUE), lit(1)).cast("map<long,long>")
    slices_by_clique = coalesce("parts", default_slices)
    paired_cliques = F.filter(
        map_keys(slices_by_clique),
        lambda clique: (clique != own_clique) | (own_clique == NO_CLIQUE),
    )
    return (
        joined_df.withColumn(
            "slice",
            shiftleft(own_clique, 32)
            + pmod(xxhash64("node"), slices_by_clique[own_clique]),
        )
        .withColumn("other", explode(flatten(transform(paired_cliques, get_slice_ids))))
        .withColumns(
            {"left": least("slice", "other"), "right": greatest("slice", "other")}
        )
        .drop("other", "parts", "clique")
    )


def _apply_per_tile(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    grouped = spread(df, *_TILE_KEY).groupBy(*_TILE_KEY)
    return grouped.applyInArrow(
        lambda tile: func(tile.sort_by("node").combine_chunks()), schema
    )


def _find_candidate_pairs(
    tile: pa.Table, layout: PostingLayout, min_shared: int
) -> tuple[np.ndarray, ...]:
    """Return the left and right row indices that have a candidate, and their candidate pair mask."""
    list_id, left_slice, right_slice = (
        tile[name][0].as_py() for name in ("list", "left", "right")
    )
    slices = tile["slice"].to_numpy()
    left = np.flatnonzero(slices == left_slice)
    right = np.flatnonzero(slices == right_slice)
    pivots = tile["pivots"].chunk(0).flatten().to_numpy().reshape(len(tile), -1)

    candidate_mask = count_shared_pivots(pivots[left], pivots[right]) >= min_shared
    if left_slice == right_slice:
        candidate_mask = np.triu(candidate_mask, 1)
    if candidate_mask.any():
        # A pair can occur in several lists. Count it only in the list of its lowest shared pivots.
        posted = pivots[:, : layout.posted]
        lower_pivots = np.where(posted <= list_id % layout.pivots, posted, -1)
        candidate_mask &= (
            count_shared_pivots(lower_pivots[left], posted[right]) == layout.per_list
        )
    left_mask = candidate_mask.any(axis=1)
    right_mask = candidate_mask.any(axis=0)
    return left[left_mask], right[right_mask], candidate_mask[left_mask][:, right_mask]


def _select_candidate_rows(tile: pa.Table, match: Callable) -> pa.Table:
    left, right, _ = match(tile)
    return tile.drop_columns("pivots").take(np.union1d(left, right))


def _link_tile(tile: pa.Table, match: Callable, min_cosine: float) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right, candidate_mask = match(tile)
    vectors = to_scaled_matrix(tile["embedding"])
    norms = row_norms(vectors)
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    rows, columns = np.nonzero(candidate_mask & (cosines >= min_cosine))
    left, right = left[rows], right[columns]

    neighbour_counts = np.zeros(len(tile), np.int64)
    np.add.at(
        neighbour_counts,
        np.concatenate((left, right)),
        copies[np.concatenate((right, left))],
    )
    roots = nodes[find_local_roots(len(tile), left, right)]
    is_linked = neighbour_counts > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "partners": neighbour_counts[is_linked],
            "low": roots[is_linked],
        }
    )
