"""Near-duplicate document detection using SimHash (Charikar, 2002) and sharded BK-trees.

Grouping reads the texts once and never shuffles them. Fingerprints are deduplicated first, so any
number of exact copies becomes a single node. Distinct fingerprints are sharded by blocks of bits
(Manku et al., 2007), so that any two within the Hamming radius share at least one shard.
A skewed shard is split into several trees of bounded size, which are searched in separate tasks.
Members of a large near-duplicate group skip further searches once they are known to be connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from seepmeter.llm import bk_trees
from seepmeter.llm.batches import (
    Batches,
    pack_lists,
    map_text_batches,
    split_by_cost,
    unpack_lists,
)
from seepmeter.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    with_component_id,
)
from seepmeter.llm.spreading import spread, with_salt_slices
from seepmeter.plans.skew import SizeAwareLookup, skew_join
from seepmeter.plans.staging import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
FINGERPRINT_BITS = 64

SHINGLES_PER_CHUNK = 65_536
TARGET_SHARD_SIZE = 256
TREE_SIZE = 1024
INITIAL_PROBE_TREES = 8
BYTES_PER_NODE = 12
BYTES_PER_TREE = 80
BROADCAST_FOREST_BYTES = 10 * 2**20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace, and A-Z is lowercased. A text shorter than a shingle is treated as one shingle,
    and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, with no false
    negatives. The component id is the smallest doc_id in the document's connected component.

    Null and blank texts have fingerprint zero, which is matched like any other. Duplicate rows are
    preserved. A null doc_id is assigned to its group but is never chosen as the component id.
    Empty input gives an empty result, and columns other than doc_id and text are ignored.
    """
    fingerprints = docs.select("doc_id", _fingerprint_column(shingle_words))
    return _with_component_ids(fingerprints, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` group.

    The row with the smallest doc_id is kept, with nulls ordered last. Duplicate rows are reduced
    to one row, as are all null and blank texts.
    """
    # Use two plain columns rather than a struct, so the join and deduplication share one shuffle.
    join_keys = ["id_text", "text_hash"]
    key_columns = (
        coalesce(col("doc_id").cast("string"), lit("")).alias("id_text"),
        xxhash64("text").alias("text_hash"),
    )
    fingerprints = docs.select(
        "doc_id", *key_columns, _fingerprint_column(shingle_words)
    )
    representatives = (
        _with_component_ids(fingerprints, max_distance)
        .where(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("root")
        .agg(F.min(struct(*join_keys)).alias("keeper"))
        .select("keeper.*")
    )
    keyed_docs = docs.select(*key_columns, struct("*").alias("row"))
    return (
        skew_join(keyed_docs, representatives, join_keys)
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def build_shard_masks(max_distance: int, count: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    If the bits are split into ``max_distance + n`` blocks, at least n blocks must be identical. A
    larger fingerprint ``count`` uses a larger n, giving more and wider masks to keep shards small.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    n_matching = 1
    while count > TARGET_SHARD_SIZE * 2 ** (
        FINGERPRINT_BITS * n_matching / (max_distance + n_matching)
    ):
        n_matching += 1
    block_bits = np.array_split(np.arange(FINGERPRINT_BITS), max_distance + n_matching)
    block_masks = [sum(1 << int(bit) for bit in bits) for bits in block_bits]
    masks = [sum(combination) for combination in combinations(block_masks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def link_fingerprints(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect all distinct fingerprints in ``node`` within ``max_distance``.

    Each fingerprint first probes its own tree and a few preceding ones, which fully covers a
    typical shard. In a skewed shard this connects most fingerprints, and only those outside the
    largest component then probe every tree. Any pair that is skipped is thus already connected.

    The trees are broadcast if their total size is at most ``BROADCAST_FOREST_BYTES``. Otherwise,
    each tree is shuffled only to the task that probes it.
    """
    masks = build_shard_masks(max_distance, nodes.count())
    shard_keys = [xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks]
    sharded_nodes = nodes.select("node", explode(array(*shard_keys)).alias("shard"))
    tree_nodes = (
        with_salt_slices(sharded_nodes, ["shard"], "node", TREE_SIZE)
        .groupBy("shard", "slice", "slices")
        .agg(sort_array(collect_set("node")).alias("nodes"))
        .where((size("nodes") > 1) | (col("slices") > 1))
    )
    trees = stage(tree_nodes.withColumn("edges", _edges_column()), "bk-trees")
    tree_bytes = size("nodes") * BYTES_PER_NODE + BYTES_PER_TREE
    forest_bytes, max_trees_per_shard = trees.select(
        F.sum(tree_bytes), F.max("slices")
    ).first()
    forest = trees.drop("slices")
    if (forest_bytes or 0) <= BROADCAST_FOREST_BYTES:
        forest = broadcast(forest)

    def probe_trees(df: DataFrame, first_tree: Column, last_tree: Column) -> DataFrame:
        target_slice = explode(sequence(first_tree, last_tree)).alias("slice")
        probes = df.select("shard", target_slice, col("nodes").alias("probes"))
        joined = spread(probes, "shard", "slice").join(forest, ["shard", "slice"])
        return joined.mapInArrow(
            partial(_search_trees, radius=max_distance), EDGE_SCHEMA
        )

    current_slice = col("slice")
    edges = probe_trees(
        trees, greatest(current_slice - INITIAL_PROBE_TREES + 1, lit(0)), current_slice
    )
    if (max_trees_per_shard or 0) <= INITIAL_PROBE_TREES:
        return edges
    roots = connected_components(edges)
    remaining_nodes = stage(
        _find_nodes_outside_largest_component(
            trees.where(col("slices") > INITIAL_PROBE_TREES), roots
        ),
        "strays",
    )
    known_edges = roots.toDF("high", "low").where(col("high") != col("low"))
    return known_edges.unionByName(
        probe_trees(remaining_nodes, lit(0), col("trees") - 1)
    )


def _find_nodes_outside_largest_component(
    trees: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the ``nodes`` outside each shard's largest component, in arrays of bounded size."""
    shard_nodes = (
        trees.select(
            "shard", col("slices").alias("trees"), explode("nodes").alias("node")
        )
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    component_sizes = shard_nodes.groupBy("shard", "root").count()
    largest_components = component_sizes.groupBy("shard").agg(
        F.max(struct("count", "root"))["root"].alias("root")
    )
    remaining_nodes = SizeAwareLookup(largest_components, ["shard", "root"]).join(
        shard_nodes, "left_anti"
    )
    salted = with_salt_slices(remaining_nodes, ["shard"], "node", TREE_SIZE)
    return salted.groupBy("shard", "slice", "trees").agg(
        collect_list("node").alias("nodes")
    )


def _fingerprint_column(shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    compute_fingerprint = partial(fingerprint, shingle_words=shingle_words)
    return map_text_batches(compute_fingerprint, pa.int64()).alias("node")


def _with_component_ids(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    fingerprints = stage(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    nodes = stage(nodes, "distinct-fingerprints")
    groups = with_component_id(nodes, link_fingerprints(nodes, max_distance))
    # Materialising both sides lets Spark also split large groups that are not quite hot keys.
    groups = stage(groups.drop("first_id"), "fingerprint-groups")
    return skew_join(fingerprints, groups, ["node"]).withColumnRenamed(
        "node", "fingerprint"
    )


def _edges_column() -> Column:
    def build_edges(trees: pa.Array) -> pa.Array:
        nodes, tree_sizes = unpack_lists(trees)
        return pack_lists(bk_trees.build_trees(nodes, tree_sizes), tree_sizes)

    return arrow_udf(build_edges, "array<int>")("nodes")


def _search_trees(batches: Batches, radius: int) -> Iterator[pa.RecordBatch]:
    """Search the trees and reduce the matches to at most one edge per fingerprint per chunk."""
    for batch in batches:
        search_costs = (
            unpack_lists(batch["nodes"])[1] * unpack_lists(batch["probes"])[1]
        )
        for span in split_by_cost(search_costs, TREE_SIZE**2):
            nodes, tree_sizes = unpack_lists(batch["nodes"][span])
            edges, _ = unpack_lists(batch["edges"][span])
            probes, probe_counts = unpack_lists(batch["probes"][span])
            yield build_star_edges(
                *bk_trees.search(nodes, edges, tree_sizes, probes, probe_counts, radius)
            )
