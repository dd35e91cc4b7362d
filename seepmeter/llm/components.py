"""Distributed connected components, for graphs that need not fit on one machine.

Each iteration contracts the edges within each partition into stars, then redirects every edge to
the parent of its lower endpoint. Both steps preserve the components and never increase the edge
count. Long chains shrink geometrically, and every iteration is materialised to shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from seepmeter.llm.batches import Batches
from seepmeter.plans.skew import skew_join
from seepmeter.plans.staging import stage

EDGE_SCHEMA = "high long, low long"
EDGES_PER_CONTRACTION = 500_000


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using in-memory union-find."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to its root, preserving the components."""
    nodes, inverse = np.unique(np.concatenate((left, right)), return_inverse=True)
    roots = nodes[
        find_local_roots(len(nodes), inverse[: len(left)], inverse[len(left) :])
    ]
    return pa.record_batch(
        {"high": nodes[nodes != roots], "low": roots[nodes != roots]}
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, its smallest reachable node. Edges must have ``high > low``."""
    while True:
        edges_df = stage(
            edges_df.hint("rebalance", "high").mapInArrow(_contract_edges, EDGE_SCHEMA),
            "links",
        )
        nodes_df = stage(_describe_nodes(edges_df), "linked-nodes")
        if nodes_df.where("unsettled").isEmpty():
            return nodes_df.select("node", col("parent").alias("root"))
        edges_df = _shortcut_edges(edges_df, nodes_df)


def with_component_id(members_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``root`` and ``component_id``, the smallest reachable ``node`` and ``first_id``.

    ``members_df`` must be unique by ``node``. A node without edges forms its own component.
    """
    roots_df = connected_components(edges_df)
    first_ids_df = members_df.select("node", "first_id").join(roots_df, "node")
    component_ids_df = first_ids_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    joined_df = members_df.join(
        skew_join(roots_df, component_ids_df, ["root"]), "node", "left"
    )
    return joined_df.withColumns(
        {
            "root": coalesce("root", "node"),
            "component_id": coalesce("component_id", "first_id"),
        }
    )


def _contract_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    def contract(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(buffer)
        return build_star_edges(edges["high"].to_numpy(), edges["low"].to_numpy())

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_CONTRACTION:
            yield contract(buffer)
            buffer = []
    if buffer:
        yield contract(buffer)


def _describe_nodes(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``parent``, the minimum of itself and its neighbours.

    ``unsettled`` flags nodes that are not yet a leaf or the centre of a star.
    """
    endpoints_df = edges_df.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints_df.groupBy("node").agg(
        F.min("low").alias("parent"), (F.min("low") != F.max("low")).alias("unsettled")
    )


def _shortcut_edges(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Redirect parent edges to the grandparent, and other edges to their endpoints' parents."""

    def get_parents(endpoint: str) -> DataFrame:
        return nodes_df.select(
            col("node").alias(endpoint), col("parent").alias(f"above_{endpoint}")
        )

    joined_df = skew_join(edges_df, get_parents("low"), ["low"]).join(
        get_parents("high"), "high"
    )
    is_parent_edge = col("low") == col("above_high")
    endpoints = when(is_parent_edge, col("high")).otherwise(col("above_high")), col(
        "above_low"
    )
    redirected_df = joined_df.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    return redirected_df.where(col("high") != col("low"))
