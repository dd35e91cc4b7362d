"""Time series over integer periods, built from aggregates so each has one row per period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from seepmeter.functions.arithmetic import or_zero
from seepmeter.plans.keyed import alias_columns


def explode_range(start: Column, end: Column) -> Column:
    """Generate one row per integer from ``start`` to ``end`` inclusive, or none if ``end < start``.

    An unguarded ``sequence`` would produce a descending range in that case.
    """
    return explode(when(start <= end, sequence(start, end)))


def explode_rows(*rows: Mapping[str, Column]) -> Column:
    """Explode each input row into the given rows, filling missing columns with null."""
    null_defaults = {name: lit(None) for row in rows for name in row}
    return inline(
        array(*(struct(*alias_columns({**null_defaults, **row})) for row in rows))
    )


def cumulative_window(period_col: str, by: Sequence[str] = ()) -> WindowSpec:
    """Return a window over all periods of a series up to and including the current one."""
    return (
        Window.partitionBy(*by)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def sum_per_period(
    df: DataFrame,
    period_col: str,
    by: Sequence[str] = (),
    through: Column | None = None,
) -> DataFrame:
    """Sum all other columns per ``by`` and ``period_col``, filling missing periods with zeros.

    Each series runs from its first period with data to its last, or to ``through`` if given.
    Rows with a null period are ignored.
    """
    value_cols = [name for name in df.columns if name not in (*by, period_col)]
    last_period = col(period_col) if through is None else through
    gap_end = lead(period_col).over(Window.partitionBy(*by).orderBy(period_col)) - 1
    return (
        df.where(col(period_col) <= last_period)
        .groupBy(*by, period_col)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .withColumn("_until", coalesce(gap_end, last_period))
        .withColumnRenamed(period_col, "_moved")
        .withColumn(period_col, explode_range(col("_moved"), col("_until")))
        .withColumns(
            {
                n: or_zero(when(col(period_col) == col("_moved"), col(n)))
                for n in value_cols
            }
        )
        .select(*by, period_col, *value_cols)
    )
