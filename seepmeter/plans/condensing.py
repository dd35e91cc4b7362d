"""Pre-aggregation helpers that let several aggregations share a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from seepmeter.functions.arithmetic import ColumnOrName, or_zero, sum_if
from seepmeter.plans.staging import checkpoint

_ROW_COUNT_COL = "_rows"


def preaggregate(
    df: DataFrame, by: Sequence[ColumnOrName], sums: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per group and checkpoint it. The ``sums`` columns keep their names.

    Sums and :func:`count_rows` at this grain or coarser give the same results as on the input.
    """
    sum_exprs = (F.sum(name).alias(name) for name in (_ROW_COUNT_COL, *sums))
    return checkpoint(ensure_row_count_column(df).groupBy(*by).agg(*sum_exprs))


def ensure_row_count_column(df: DataFrame) -> DataFrame:
    """Add the row count column required by :func:`count_rows`, unless it already exists."""
    return df if _ROW_COUNT_COL in df.columns else df.withColumn(_ROW_COUNT_COL, lit(1))


def count_rows(condition: Column | None = None) -> Column:
    """Count the original rows before pre-aggregation, optionally filtered by ``condition``."""
    return or_zero(
        F.sum(_ROW_COUNT_COL)
        if condition is None
        else sum_if(condition, _ROW_COUNT_COL)
    )
