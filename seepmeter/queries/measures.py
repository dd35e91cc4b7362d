"""Queries that aggregate measures by the dashboard's dimensions or by caller-specified ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seepmeter.measures import MEASURES, measures_by, measures_with_subtotals
from seepmeter.measures.catalog import LOSSES
from seepmeter.measures.evaluate import Filters
from seepmeter.model import BillingModel
from seepmeter.queries.registry import query


@query
def adhoc_measure_request(
    spark: SparkSession,
    data_dir: str,
    *,
    names: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("segment", "billing_cycle"),
    where: Filters | None = None,
    **assumptions,
) -> DataFrame:
    """Compute measures for any dimensions and filters (default: all, by segment and cycle)."""
    return measures_by(
        BillingModel.from_folder(spark, data_dir, **assumptions), names, by, where
    )


@query
def revenue_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, MRR, ARR, active subscribers and discounts by segment and region."""
    names = ["total_revenue", "mrr", "arr", "active_subscribers", "total_discounts"]
    return measures_by(
        BillingModel.from_folder(spark, data_dir), names, ["segment", "region"]
    )


@query
def failed_payment_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment failure and recovery measures by acquisition channel and plan name."""
    names = [
        "failed_payments",
        "payment_failure_rate",
        "failed_revenue",
        "recovered_revenue",
        "unrecovered_revenue",
        "recovery_rate",
    ]
    model = BillingModel.from_folder(spark, data_dir)
    return measures_by(model, names, ["acquisition_channel", "plan_name"])


@query
def churn_expiry_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn and expiry measures by acquisition channel and the plan's billing cycle."""
    names = [
        "churned_subscribers",
        "churned_mrr",
        "churn_rate",
        "expired_subscriptions",
        "missed_renewal_mrr",
        "missed_renewal_arr",
    ]
    model = BillingModel.from_folder(spark, data_dir)
    return measures_by(model, names, ["acquisition_channel", "billing_cycle"])


@query
def downgrade_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute downgrade counts and lost revenue by segment and previous plan."""
    names = ["downgrade_count", "downgrade_mrr", "downgrade_annual_loss"]
    return measures_by(
        BillingModel.from_folder(spark, data_dir), names, ["segment", "plan_name"]
    )


@query
def discount_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross revenue and effective discount by region and payment month."""
    names = ["gross_revenue", "total_discounts", "effective_discount"]
    return measures_by(
        BillingModel.from_folder(spark, data_dir), names, ["region", "month"]
    )


@query
def retention_measures(spark: SparkSession, data_dir: str, **assumptions) -> DataFrame:
    """Compute retention rate, renewal rate, ARPU, average lifetime and CLV by region and plan."""
    names = ["retention_rate", "renewal_rate", "arpu", "avg_lifetime_months", "clv"]
    model = BillingModel.from_folder(spark, data_dir, **assumptions)
    return measures_by(model, names, ["region", "plan_name"])


@query
def leakage_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five loss measures, their total and its share of revenue by segment and plan."""
    names = [*LOSSES, "total_leakage", "total_revenue", "leakage_share_of_revenue"]
    return measures_by(
        BillingModel.from_folder(spark, data_dir), names, ["segment", "plan_name"]
    )


@query
def filtered_measures(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: Sequence[str] = ("Eastshore", "Southvale"),
    lowest_tier: int = 2,
) -> DataFrame:
    """Compute measures from all four fact tables by segment, filtered by region and plan tier."""
    names = [
        "total_revenue",
        "mrr",
        "active_subscribers",
        "downgrade_count",
        "renewal_rate",
        "total_leakage",
    ]
    filters = {"region": list(regions), "tier_rank": lambda tier: tier >= lowest_tier}
    return measures_by(
        BillingModel.from_folder(spark, data_dir), names, ["segment"], filters
    )


@query
def measure_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measures with all subtotals over region, segment and plan name for drill-down."""
    names = [
        "total_revenue",
        "mrr",
        "retention_rate",
        "payment_failure_rate",
        "renewal_rate",
        "total_leakage",
    ]
    model = BillingModel.from_folder(spark, data_dir)
    return measures_with_subtotals(model, names, ["region", "segment", "plan_name"])
