"""Repartitioning, salting and sampling helpers that bound task and model input under data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from seepmeter.plans.skew import SizeAwareLookup

_FRACTION_BITS = 53


def unit_hash(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudo-random number in [0, 1)."""
    return (
        shiftrightunsigned(xxhash64(*columns), 64 - _FRACTION_BITS)
        / 2.0**_FRACTION_BITS
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with a fixed partition count, for compute-heavy work on small rows.

    Adaptive execution would otherwise coalesce small partitions and leave most cores idle. Spark
    skips the repartition if the data was just partitioned by the same keys, so call this before
    grouping, not after.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def with_salt_slices(
    df: DataFrame, keys: Sequence[str], id_column: str, slice_size: int
) -> DataFrame:
    """Salt each key into slices of about ``slice_size`` rows by hashing a unique ``id_column``.

    Adds ``slices``, the number of slices for the row's key, and ``slice``, its zero-based salt.
    """
    slice_counts = df.groupBy(*keys).agg(
        ceil(count("*") / slice_size).cast("int").alias("slices")
    )
    joined = SizeAwareLookup(slice_counts.where(col("slices") > 1), keys).join(
        df, "left"
    )
    n_slices = coalesce("slices", lit(1))
    salt = pmod(xxhash64(id_column), n_slices).cast("int")
    return joined.withColumns({"slice": salt, "slices": n_slices})


def bounded_sample(df: DataFrame, key: str, total_rows: int, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` of ``total_rows`` rows by hashing ``key``.

    Rows are first filtered by a hash threshold, so the sort scales with the sample size.
    """
    sample_hash = unit_hash(key, lit("sample"))
    return (
        df.where(sample_hash < (2 * limit + 50) / max(total_rows, 1))
        .orderBy(sample_hash)
        .limit(limit)
    )
