"""Deterministic IDs, labels and samples, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    length,
    lit,
    lpad,
    min_by,
    struct,
)

from seepmeter.functions.arithmetic import ColumnOrName
from seepmeter.functions.hashing import uniform, weighted_choice
from seepmeter.plans.ordering import with_row_number


def assign_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[ColumnOrName],
    prefix: str,
    width: int,
) -> DataFrame:
    """Add a consecutive ``sequence_no`` and a formatted ID derived from it."""
    numbered_df = with_row_number(df, "sequence_no", order_by)
    return numbered_df.withColumn(
        id_col, formatted_id(col("sequence_no"), prefix, width)
    )


def formatted_id(number: Column, prefix: str, width: int) -> Column:
    """Return the prefix followed by the number, zero-padded to ``width`` but never truncated."""
    digits = number.cast("string")
    return concat(lit(prefix), lpad(digits, greatest(length(digits), lit(width)), "0"))


def weighted_assign(
    df: DataFrame,
    label_col: str,
    key_cols: Sequence[str],
    weights: Mapping[object, float],
    seed: int,
) -> DataFrame:
    """Add a label sampled in proportion to ``weights``, deterministic for a given key and seed."""
    return df.withColumn(label_col, weighted_choice(weights, seed, *key_cols))


def sample_per_group(
    df: DataFrame, group_cols: Sequence[str], key_cols: Sequence[str], seed: int
) -> DataFrame:
    """Sample one row per group, uniformly over its keys, and add ``group_size``."""
    payload = struct(*(name for name in df.columns if name not in group_cols))
    sort_key = struct(uniform(seed, *group_cols, *key_cols), *key_cols)
    return (
        df.groupBy(*group_cols)
        .agg(min_by(payload, sort_key).alias("_picked"), count("*").alias("group_size"))
        .select(*group_cols, "_picked.*", "group_size")
    )
