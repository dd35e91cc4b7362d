"""Skew handling for row-level operations where one key may hold a large share of the rows.

Rows are split into hot and non-hot keys. Non-hot keys use the standard plan, while hot keys use a
plan that never shuffles all rows of a key to one partition. If there are no hot keys, only the
standard plan runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from seepmeter.plans.staging import checkpoint

# A key is hot if it would fill a shuffle partition on its own, within these limits.
FEWEST_HOT_ROWS = 20_000
MAX_NON_HOT_KEY_SHARE = 0.01
MIN_HOT_KEY_SHARE = 0.0001
PROBED_SHARE = 0.01
BROADCAST_BYTES = 32 * 2**20
NUM_SALT_BUCKETS = 256

Transform = Callable[[DataFrame], DataFrame]


class KeySkewProfile:
    """The hot keys of ``df``, detected in one pass over its key columns.

    Key frequencies are estimated from a random sample. Sampling only determines which of two
    equivalent plans a key uses and never affects the result. There are at most
    ``1 / MIN_HOT_KEY_SHARE`` hot keys at any scale.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]) -> None:
        self.key = list(key)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_key_share = max(
            MIN_HOT_KEY_SHARE, min(MAX_NON_HOT_KEY_SHARE, 1 / num_partitions)
        )
        sample_df = df.select(*key).sample(PROBED_SHARE, seed=0)
        counts_df = sample_df.groupBy(xxhash64(*key).alias("hash")).count()
        threshold = greatest(
            counts_df.agg(F.sum("count")).scalar() * hot_key_share,
            lit(FEWEST_HOT_ROWS * PROBED_SHARE),
        )
        self._hot = sorted(
            row.hash for row in counts_df.where(col("count") > threshold).collect()
        )

    def is_hot(self) -> Column:
        """Return a non-null boolean column that is true for rows with a hot key."""
        return xxhash64(*self.key).isin(self._hot)

    def split(self, df: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply ``ordinary`` to non-hot keys and ``hot`` to hot keys, and union the results."""
        if not self._hot:
            return ordinary(df)
        return ordinary(df.where(~self.is_hot())).unionByName(
            hot(df.where(self.is_hot()))
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows. If no key is hot, partition by key so later steps reuse the shuffle."""
        return df.distinct() if self._hot else df.repartition(*self.key).distinct()


def skew_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has a bounded number of rows per key.

    The result is the same as ``df.join(lookup_df, key, how)``. Lookup rows for hot keys are
    broadcast to avoid shuffling the hot rows. If they exceed ``BROADCAST_BYTES``, the hot keys are
    salted instead. ``df`` is scanned eagerly to detect hot keys, so join before any expensive step.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the unmatched lookup rows")
    profile = KeySkewProfile(df, key)

    def join_hot_keys(hot_df: DataFrame) -> DataFrame:
        hot_lookup = SizeAwareLookup(lookup_df.where(profile.is_hot()), key)
        if hot_lookup.is_small:
            return hot_lookup.join(hot_df, how)
        replicated_df = hot_lookup.rows.withColumn(
            "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
        )
        salted_df = hot_df.withColumn("_salt", spark_partition_id() % NUM_SALT_BUCKETS)
        return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")

    return profile.split(
        df,
        lambda non_hot_df: non_hot_df.join(lookup_df, profile.key, how),
        join_hot_keys,
    )


class SizeAwareLookup:
    """A lookup table that is derived from a large table or a stream, but is usually small.

    Spark would estimate its size from its source and choose a shuffle join. This class materializes
    the lookup once, measures it, and broadcasts it only if it fits within ``BROADCAST_BYTES``.
    """

    def __init__(self, lookup_df: DataFrame, key: Sequence[str]) -> None:
        self.rows = checkpoint(lookup_df)
        self.key = list(key)
        size_expr = F.sum(octet_length(to_json(struct("*"))))
        self.count, size_bytes = self.rows.select(count("*"), size_expr).first()
        self.is_small = (size_bytes or 0) <= BROADCAST_BYTES

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup, using a broadcast join if it is small or else a skew join."""
        if self.is_small:
            return df.join(broadcast(self.rows), self.key, how)
        return skew_join(df, self.rows, self.key, how)
