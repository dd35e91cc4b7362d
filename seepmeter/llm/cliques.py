"""Link large clusters of near-duplicate embeddings without pairwise comparison.

By the triangle inequality, vectors within half the threshold angle of a centre are all within the
threshold angle of each other, so they form a clique. Its edges can be counted in a single pass,
whereas a pairwise search would be quadratic in the cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, row_number, xxhash64

from seepmeter.llm.vectors import to_unit_vectors, row_norms
from seepmeter.plans.skew import SizeAwareLookup

NO_CLIQUE = 0
MAX_CENTRES = 256
VECTORS_PER_CENTRE = 32
# Prevents floating-point error from admitting a pair just below the threshold.
MARGIN = 1e-9


def find_dense_centres(vectors_df: DataFrame, size_threshold: int) -> list[np.ndarray]:
    """Return unit-length centres of the largest cells with over ``size_threshold`` vectors.

    Vectors in a cell share a label and nearest pivot. At most ``MAX_CENTRES`` times
    ``VECTORS_PER_CENTRE`` vectors are collected to the driver. A cluster with a missing or
    inaccurate centre loses no edges, as it falls back to pairwise search.
    """
    cell = xxhash64("label", col("pivots")[0]).alias("cell")
    cells_df = vectors_df.select(cell, "length", "embedding")
    group_keys = ["cell", "length"]
    sizes_df = (
        cells_df.groupBy(*group_keys).count().where(col("count") > size_threshold)
    )
    largest_cells = (
        sizes_df.orderBy(desc("count"), *group_keys)
        .select(*group_keys)
        .take(MAX_CENTRES)
    )
    if not largest_cells:
        return []
    sample_rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(xxhash64("embedding"))
    )
    dense_df = cells_df.where(
        col("cell").isin([row.cell for row in largest_cells])
    ).withColumn("draw", sample_rank)
    sampled = dense_df.where(col("draw") <= VECTORS_PER_CENTRE).toArrow()
    cells, lengths = (sampled[name].to_numpy() for name in group_keys)
    samples = (
        sampled["embedding"].filter((cells == c) & (lengths == n))
        for c, n in largest_cells
    )
    medians = (
        np.median(to_unit_vectors(sample), axis=0, keepdims=True) for sample in samples
    )
    return [
        median[0] / row_norms(median)
        for median in medians
        if row_norms(median) > MARGIN
    ]


def with_cliques(
    df: DataFrame, centres: Sequence[np.ndarray], min_cosine: float
) -> DataFrame:
    """Add ``clique``: the 1-based index of the first centre within range, or ``NO_CLIQUE``."""
    centres_bc = df.sparkSession.sparkContext.broadcast(list(centres))
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + MARGIN

    def assign_cliques(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        clique_ids = np.full(len(vectors), NO_CLIQUE, np.int64)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            unit_vectors = to_unit_vectors(vectors.take(indices))
            for clique_id, centre in reversed(list(enumerate(centres_bc.value, 1))):
                if len(centre) == length:
                    clique_ids[indices[unit_vectors @ centre >= half_angle_cosine]] = (
                        clique_id
                    )
        return pa.array(clique_ids)

    return df.withColumn("clique", arrow_udf(assign_cliques, "long")("embedding"))


def build_clique_edges(df: DataFrame) -> DataFrame:
    """Return each clique ``node`` with its ``partners`` count and lowest node, within its label."""
    join_keys = ["label", "clique"]
    members_df = df.where(col("clique") != NO_CLIQUE)
    totals_df = members_df.groupBy(*join_keys).agg(
        F.sum("copies").alias("total"), F.min("node").alias("low")
    )
    partner_count = (col("total") - col("copies")).alias("partners")
    return (
        SizeAwareLookup(totals_df, join_keys)
        .join(members_df)
        .select("node", partner_count, "low")
    )
