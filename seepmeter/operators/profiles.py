"""Lightweight table profiling for validating loads and exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    length,
    lit,
    struct,
    unix_date,
)
from pyspark.sql.types import DateType, StringType, StructField

from seepmeter.functions.arithmetic import or_zero
from seepmeter.model import BillingModel
from seepmeter.operators.reports import REPORTS
from seepmeter.plans.keyed import union_by_name
from seepmeter.schemas import STAR_TABLES


def value_counts(df: DataFrame, column: str, *group_by: str) -> DataFrame:
    """Count each non-null value of ``column`` per group, most frequent first."""
    return (
        df.where(col(column).isNotNull())
        .groupBy(*group_by, column)
        .agg(count("*").alias("row_count"))
        .orderBy(*group_by, desc("row_count"), column)
    )


def status_mix(model: BillingModel) -> DataFrame:
    """Count the raw status values of subscriptions and payments, including invalid ones."""
    statuses = union_by_name(
        model.tables[name].select(lit(name).alias("table_name"), "status")
        for name in ("fact_subscriptions", "fact_payments")
    )
    return value_counts(statuses, "status", "table_name")


def build_row_count(df: DataFrame, **labels: object) -> DataFrame:
    """Return a single row with ``labels`` as literal columns and the ``row_count`` of ``df``."""
    label_columns = (lit(value).alias(name) for name, value in labels.items())
    return df.select(*label_columns, count("*").alias("row_count"))


def dataset_manifest(
    model: BillingModel, reports: Mapping[str, DataFrame]
) -> DataFrame:
    """List the name, title and row count of each base table and report view."""
    tables = (
        build_row_count(model.tables[n], dataset=n, title="Base table")
        for n in STAR_TABLES
    )
    views = (
        build_row_count(reports[r.view], dataset=r.view, title=r.title) for r in REPORTS
    )
    return union_by_name([*tables, *views])


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count and checksum of every column, in one scan per table.

    ``control_total`` sums numeric values, string lengths, or dates as days since the Unix epoch.
    """
    return union_by_name(
        df.agg(array(*map(_column_totals, df.schema)).alias("columns")).select(
            lit(name).alias("table_name"), inline("columns")
        )
        for name, df in tables.items()
    )


def _column_totals(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        numeric_value = length(field.name)
    elif isinstance(field.dataType, DateType):
        numeric_value = unix_date(field.name)
    else:
        numeric_value = col(field.name)
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        (count("*") - count(field.name)).alias("null_count"),
        or_zero(F.sum(numeric_value)).cast("decimal(38,4)").alias("control_total"),
    )
