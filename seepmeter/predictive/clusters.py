"""Cluster customers by revenue, payment failure rate and discount usage."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    stddev_pop,
    transform,
)

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero, ratio, sum_if
from seepmeter.plans.staging import cached, run_concurrently
from seepmeter.sources.tables import replace_table

NUM_CLUSTERS = 5
FEATURES = ("log_revenue", "failure_share", "discount_share")
SEEDS = (1, 2, 3)
GRID_CELLS_PER_STDDEV = 10
# Fixed for reproducibility, because k-means samples its initial centroids per partition.
NUM_GRID_PARTITIONS = 2
# Partial sums are merged in nondeterministic order; rounding removes the floating-point noise.
_ROUNDING_DECIMALS = 9


def customer_value_clusters(
    payments: DataFrame, output_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign each customer with a payment attempt to one of ``k`` clusters.

    Features are standardised before clustering. The assignments and each cluster's centroid and
    size are written to ``output_dir``.
    """
    with cached(_build_customer_features(payments)) as features_df:
        points = features_df.withColumn("point", _standardise_features(features_df))
        if points.isEmpty():
            assignments = points.withColumn("cluster", lit(0))
        else:
            vectors = points.withColumn("features", array_to_vector("point"))
            assignments = _fit_kmeans(points, k).transform(vectors)
        saved_df = replace_table(
            assignments.select(*features_df.columns, "cluster"),
            f"{output_dir}/customers",
        )
    centroids = saved_df.groupBy("cluster").agg(
        count("*").alias("customers"),
        *(avg(name).alias(name) for name in ("revenue", *FEATURES)),
    )
    replace_table(centroids, f"{output_dir}/centres")
    return saved_df.drop("log_revenue")


def _build_customer_features(payments: DataFrame) -> DataFrame:
    return (
        payments.select(
            "payment_id", "customer_id", "status", "net_amount", "discount_pct"
        )
        .distinct()
        .groupBy("customer_id")
        .agg(
            or_zero(sum_if(billing.is_success(), "net_amount")).alias("revenue"),
            ratio(count_if(billing.is_failed()), count("*")).alias("failure_share"),
            ratio(count_if(col("discount_pct") > 0), count("*")).alias(
                "discount_share"
            ),
        )
        .withColumn("log_revenue", log1p(greatest("revenue", lit(0))))
    )


def _standardise_features(features_df: DataFrame) -> Column:
    """Return the features as an array of z-scores; a constant feature maps to 0."""
    stat_exprs = (
        [F.round(f(name), _ROUNDING_DECIMALS) for f in (avg, stddev_pop)]
        for name in FEATURES
    )
    stats = features_df.select(*map(array, stat_exprs)).first()
    return array(
        *(
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, stats)
        )
    )


def _fit_kmeans(points: DataFrame, k: int) -> KMeansModel:
    """Fit k-means once per seed and return the model with the lowest training cost.

    Points are binned into a fine grid, with each cell weighted by its customer count. Every
    customer contributes, but the iterations scan only the cells, whose number grows slowly.
    """
    cell = transform(
        "point", lambda x: F.round(x * GRID_CELLS_PER_STDDEV) / GRID_CELLS_PER_STDDEV
    )
    cells = (
        points.groupBy(cell.alias("cell"))
        .count()
        .repartition(NUM_GRID_PARTITIONS, "cell")
        .sortWithinPartitions("cell")
        .withColumn("features", array_to_vector("cell"))
    )
    with cached(cells):
        estimators = (
            KMeans(k=k, seed=s, weightCol="count", predictionCol="cluster")
            for s in SEEDS
        )
        models = run_concurrently(
            points.sparkSession, (partial(kmeans.fit, cells) for kmeans in estimators)
        )
    return min(
        models,
        key=lambda model: float(f"{model.summary.trainingCost:.{_ROUNDING_DECIMALS}g}"),
    )
