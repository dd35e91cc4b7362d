"""Queries for the individual dashboard chart datasets and the full dashboard refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seepmeter.jobs.dashboard import refresh_dashboard
from seepmeter.measures import measures_by
from seepmeter.model import BillingModel
from seepmeter.operators import dashboard, reports
from seepmeter.plans.staging import new_staging_path
from seepmeter.queries.registry import query

# Sales regions used as pivot columns in the expired ARR matrix.
REGIONS = ("Northmoor", "Eastshore", "Southvale", "Westridge", "Outer Isles")


@query
def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    regions: Sequence[str] = REGIONS,
    **assumptions,
) -> DataFrame:
    """Write the dashboard's measures, cards and page datasets, and return the cards."""
    model = BillingModel.from_folder(spark, data_dir, **assumptions)
    return refresh_dashboard(
        model, regions, output_dir or new_staging_path(spark, "dashboard")
    )


@query
def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collected revenue by month."""
    return dashboard.revenue_trend(BillingModel.from_folder(spark, data_dir).payments)


@query
def expired_arr_matrix(
    spark: SparkSession, data_dir: str, *, regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Pivot ARR lost to expiry, with segments as rows and regions as columns."""
    expired = reports.expired_subscriptions(BillingModel.from_folder(spark, data_dir))
    return dashboard.expired_arr_matrix(expired, regions)


@query
def discount_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net revenue and effective discount by discount band."""
    return dashboard.discount_band_summary(
        BillingModel.from_folder(spark, data_dir).payments
    )


@query
def leakage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank leakage categories by their share of total leakage."""
    model = BillingModel.from_folder(spark, data_dir)
    return dashboard.leakage_share(reports.leakage_root_cause(model))


@query
def leakage_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return waterfall chart data that breaks total leakage down into its five categories."""
    model = BillingModel.from_folder(spark, data_dir)
    return dashboard.leakage_waterfall(reports.leakage_root_cause(model))


@query
def top_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent payment failure reasons."""
    model = BillingModel.from_folder(spark, data_dir)
    return dashboard.top_failure_reasons(reports.failed_payment_reasons(model))


@query
def top_churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent cancellation reasons."""
    model = BillingModel.from_folder(spark, data_dir)
    return dashboard.top_churn_reasons(reports.churn_reasons(model))


@query
def involuntary_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn caused by payment failure, next to churn that customers chose."""
    model = BillingModel.from_folder(spark, data_dir)
    return dashboard.involuntary_churn(reports.churn_reasons(model))


@query
def segment_risk(spark: SparkSession, data_dir: str, **assumptions) -> DataFrame:
    """Rank segments by highest lifetime value and by lowest retention."""
    model = BillingModel.from_folder(spark, data_dir, **assumptions)
    return dashboard.segment_risk(
        measures_by(model, ["retention_rate", "clv"], ["segment"])
    )
