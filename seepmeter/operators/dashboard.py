"""Datasets for the dashboard's charts. Most of them reshape a standard report."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    desc,
    lit,
    rank,
    row_number,
    when,
)

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero, percent, sum_if
from seepmeter.functions.dates import month_label, month_start
from seepmeter.operators.reports import LEAKAGE_CATEGORIES, aggregate_discounts_by_band
from seepmeter.plans.series import cumulative_window

# Lifetime values equal to this many decimal places differ only by floating-point error.
_RANK_DECIMAL_PLACES = 9


def revenue_trend(payments: DataFrame) -> DataFrame:
    """Compute collected revenue by month, omitting months with no successful payments."""
    return (
        payments.where(billing.is_success())
        .groupBy(month_start("payment_date").alias("month"))
        .agg(F.sum("net_amount").alias("revenue_collected"))
        .withColumn("month", month_label("month"))
        .orderBy("month")
    )


def discount_band_summary(payments: DataFrame) -> DataFrame:
    """Compute net revenue and effective discount per band over all plans, even unknown ones."""
    return aggregate_discounts_by_band(payments).select(
        "discount_band", "payments", "net_revenue", "effective_discount_pct"
    )


def expired_arr_matrix(expired_df: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Pivot the expiry report's missed ARR into one row per segment and one column per region.

    Null and unlisted regions go into ``other_regions``, so the totals reconcile with the report.
    """
    region = col("region")
    region_sums = (
        sum_if(region == name, "missed_arr").alias(re.sub(r"\W+", "_", name.lower()))
        for name in regions
    )
    is_other_region = region.isNull() | ~region.isin(list(regions))
    return expired_df.groupBy("segment").agg(
        *region_sums, sum_if(is_other_region, "missed_arr").alias("other_regions")
    )


def leakage_share(root_cause_df: DataFrame) -> DataFrame:
    """Compute the share and rank of each of the five categories in the root-cause report."""
    losses_df = root_cause_df.withColumnRenamed("monthly_loss", "loss")
    return losses_df.select(
        "*", F.sum("loss").over(Window.partitionBy()).alias("total")
    ).select(
        "leakage_category",
        "loss",
        percent("loss", "total", 1).alias("share_pct"),
        rank().over(Window.orderBy(desc("loss"))).alias("loss_rank"),
    )


def leakage_waterfall(root_cause_df: DataFrame) -> DataFrame:
    """Compute the waterfall chart's cumulative start and end values for the five categories."""
    step = array_position(
        lit(list(LEAKAGE_CATEGORIES.values())), col("leakage_category")
    )
    running_total = F.sum("loss").over(cumulative_window("step"))
    return root_cause_df.select(
        step.cast("int").alias("step"),
        "leakage_category",
        or_zero("monthly_loss").alias("loss"),
    ).withColumns(
        {"running_start": running_total - col("loss"), "running_end": running_total}
    )


def top_failure_reasons(failure_reasons: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent reasons in the failure reasons report."""
    return _top_k_reasons(
        failure_reasons, "failure_reason", "occurrences", "revenue_at_risk", k
    )


def top_churn_reasons(churn_reasons: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent reasons in the churn reasons report."""
    return _top_k_reasons(
        churn_reasons, "cancel_reason", "churned_customers", "mrr_lost", k
    )


def involuntary_churn(churn_reasons: DataFrame) -> DataFrame:
    """Split the churn reasons report into churn through payment failure and all the rest."""
    is_involuntary = col("cancel_reason") == billing.INVOLUNTARY_REASON
    churn_type = when(is_involuntary, "involuntary").otherwise("voluntary")
    return churn_reasons.groupBy(churn_type.alias("churn_type")).agg(
        F.sum("churned_customers").alias("churned_subs"),
        F.sum("mrr_lost").alias("mrr_lost"),
    )


def segment_risk(segment_measures_df: DataFrame) -> DataFrame:
    """Rank segments by lifetime value (descending) and by retention rate (ascending).

    The input is already aggregated, so the unpartitioned windows process only one row per segment.
    """
    clv_window = Window.orderBy(F.round("clv", _RANK_DECIMAL_PLACES).desc())
    return segment_measures_df.select(
        "segment",
        "retention_rate",
        "clv",
        rank().over(clv_window).alias("clv_rank"),
        rank().over(Window.orderBy("retention_rate")).alias("weakness_rank"),
    )


def _top_k_reasons(
    df: DataFrame, reason_col: str, count_col: str, value_col: str, k: int
) -> DataFrame:
    sort_order = (desc(count_col), asc_nulls_last(reason_col))
    position = row_number().over(Window.orderBy(*sort_order))
    return (
        df.orderBy(*sort_order)
        .limit(k)
        .select(position.alias("position"), reason_col, count_col, value_col)
    )
