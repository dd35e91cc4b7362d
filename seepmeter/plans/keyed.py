"""Aggregations by key. Each aggregates map-side before the shuffle, so hot keys cause no skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from seepmeter.functions.arithmetic import ColumnOrName


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame for selecting literals."""
    return spark.range(1, numPartitions=1)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by an aggregation combines metrics from several tables without a join.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row for each key, sorted by ``order_by`` ascending with nulls first."""
    non_key_struct = struct(*(name for name in df.columns if name not in key))
    return (
        df.groupBy(*key)
        .agg(max_by(non_key_struct, struct(*order_by)).alias("_latest"))
        .select(*key, "_latest.*")
    )


def sum_by_customer_attributes(
    df: DataFrame,
    customers_df: DataFrame,
    aggregations: Mapping[str, Column],
    by: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Compute additive aggregates grouped by ``by`` and the attribute columns of ``customers_df``.

    The customer table grows with the business, so it cannot be broadcast, and one reseller may
    account for much of a fact table. Pre-aggregating per customer removes that skew before the
    join. Unmatched customers get null attributes, or are dropped if ``how`` is ``"inner"``.
    """
    attribute_cols = [name for name in customers_df.columns if name != "customer_id"]
    return (
        df.groupBy("customer_id", *by)
        .agg(*alias_columns(aggregations))
        .join(customers_df, "customer_id", how)
        .groupBy(*attribute_cols, *by)
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )
