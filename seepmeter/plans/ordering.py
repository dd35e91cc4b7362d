"""Distributed window functions for window partitions that are too large for one task.

Spark evaluates each window partition in a single task, which fails for a whole table or a hot
key. Such rows are split into range partitions of similar size instead. Each partition is computed
independently and then adjusted with a few carry values from the other partitions.

Spark picks range boundaries by random sampling, so the partitioned data is checkpointed: both
passes, and any task retried after executor loss, see the same partitions. The sort order must
have no ties.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from seepmeter.functions.arithmetic import ColumnOrName, or_zero
from seepmeter.plans.skew import KeySkewProfile
from seepmeter.plans.staging import checkpoint

_PARTITION_ID_COL = "_block"
_CARRY_COL = "_carry"


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a global row number that starts at 1 and has no gaps."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        _PARTITION_ID_COL: spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    partitioned_df = checkpoint(sorted_df.withColumns(id_columns))
    offsets_df = (
        partitioned_df.groupBy(_PARTITION_ID_COL)
        .agg(count("*").alias("size"), F.min(output_col).alias("first"))
        .withColumn(
            "before", or_zero(F.sum("size").over(_preceding_partitions_window([])))
        )
        .withColumn(_CARRY_COL, col("before") - col("first") + 1)
    )
    return (
        _join_carry_values(partitioned_df, offsets_df, [])
        .withColumn(output_col, col(output_col) + col(_CARRY_COL))
        .drop(_PARTITION_ID_COL, _CARRY_COL)
    )


def with_running_sums(
    df: DataFrame,
    values: Mapping[str, ColumnOrName],
    order_by: Sequence[ColumnOrName],
    per: KeySkewProfile | None = None,
) -> DataFrame:
    """Add cumulative sums of ``values`` through the current row, globally or ``per`` key."""
    key = per.key if per else []

    def add_sums(subset_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*key, *partition_cols).orderBy(*order_by)
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return subset_df.withColumns(
            {n: or_zero(F.sum(v).over(running_window)) for n, v in values.items()}
        )

    def add_sums_distributed(subset_df: DataFrame) -> DataFrame:
        partitioned_df = _range_partition(subset_df, key, order_by)
        preceding_window = _preceding_partitions_window(key)
        carry_struct = struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in values)
        )
        carry_df = (
            partitioned_df.groupBy(*key, _PARTITION_ID_COL)
            .agg(*(F.sum(value).alias(name) for name, value in values.items()))
            .withColumn(_CARRY_COL, carry_struct)
        )
        return (
            _join_carry_values(
                add_sums(partitioned_df, _PARTITION_ID_COL), carry_df, key
            )
            .withColumns(
                {name: col(name) + or_zero(col(_CARRY_COL)[name]) for name in values}
            )
            .drop(_PARTITION_ID_COL, _CARRY_COL)
        )

    return (
        per.split(df, add_sums, add_sums_distributed)
        if per
        else add_sums_distributed(df)
    )


def with_next_row(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], per: KeySkewProfile
) -> DataFrame:
    """Add each row's ascending ``position`` within its key and ``columns`` of the ``next`` row.

    ``next`` is a struct, and is null for the last row of each key.
    """
    lead_struct = struct(*columns)

    def add_lead(subset_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*per.key, *partition_cols).orderBy(*order_by)
        position = row_number().over(window).cast("long")
        return subset_df.withColumns(
            {"position": position, "next": lead(lead_struct).over(window)}
        )

    def add_lead_distributed(subset_df: DataFrame) -> DataFrame:
        partitioned_df = _range_partition(subset_df, per.key, order_by)
        carry_struct = struct(
            or_zero(F.sum("size").over(_preceding_partitions_window(per.key))).alias(
                "before"
            ),
            lead("head")
            .over(Window.partitionBy(*per.key).orderBy(_PARTITION_ID_COL))
            .alias("after"),
        )
        carry_df = (
            partitioned_df.groupBy(*per.key, _PARTITION_ID_COL)
            .agg(
                count("*").alias("size"),
                min_by(lead_struct, struct(*order_by)).alias("head"),
            )
            .withColumn(_CARRY_COL, carry_struct)
        )
        return (
            _join_carry_values(
                add_lead(partitioned_df, _PARTITION_ID_COL), carry_df, per.key
            )
            .withColumn("position", col("position") + col(_CARRY_COL)["before"])
            .withColumn("next", coalesce("next", col(_CARRY_COL)["after"]))
            .drop(_PARTITION_ID_COL, _CARRY_COL)
        )

    return per.split(df, add_lead, add_lead_distributed)


def _range_partition(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    partitioned_df = df.repartitionByRange(*key, *order_by)
    return checkpoint(
        partitioned_df.withColumn(_PARTITION_ID_COL, spark_partition_id())
    )


def _preceding_partitions_window(key: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy(_PARTITION_ID_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_carry_values(
    df: DataFrame, carry_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join each row to the carry values for its key and partition.

    ``carry_df`` has at most one row per shuffle partition plus one per hot key, so it is broadcast.
    The join key is a struct, which makes the join null-safe.
    """
    join_key = struct(*key, _PARTITION_ID_COL).alias("_part")
    lookup_df = broadcast(carry_df.select(join_key, _CARRY_COL))
    return df.select("*", join_key).join(lookup_df, "_part").drop("_part")
