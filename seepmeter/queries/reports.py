"""Queries for the 13 standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seepmeter.model import BillingModel
from seepmeter.operators import reports
from seepmeter.queries.registry import query

FAILURES_VS_CHURN_SQL = """
    SELECT month, total_attempts, failed_count, unrecovered_revenue, churned_subs, churned_mrr_lost
    FROM v_failed_payments FULL JOIN v_churn_monthly USING (month)
    WHERE month IS NOT NULL
    ORDER BY month
"""


@query
def kpi_summary(spark: SparkSession, data_dir: str, **assumptions) -> DataFrame:
    """Return the executive summary as a single row of nine KPIs."""
    return reports.kpi_summary(BillingModel.from_folder(spark, data_dir, **assumptions))


@query
def revenue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return collected revenue, recurring revenue, active subscribers and total discounts."""
    return reports.revenue_overview(BillingModel.from_folder(spark, data_dir))


@query
def failed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly trend of payment failures, and of the revenue recovered or still lost."""
    return reports.failed_payments(BillingModel.from_folder(spark, data_dir))


@query
def failed_payment_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed payment counts and amounts by plan and billing cycle."""
    return reports.failed_payment_by_plan(BillingModel.from_folder(spark, data_dir))


@query
def failed_payment_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, amount and share of failed payments by failure reason."""
    return reports.failed_payment_reasons(BillingModel.from_folder(spark, data_dir))


@query
def churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations, churned MRR and new subscriptions by month."""
    return reports.churn_monthly(BillingModel.from_folder(spark, data_dir))


@query
def churn_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, lost revenue and share for each cancellation reason."""
    return reports.churn_reasons(BillingModel.from_folder(spark, data_dir))


@query
def expired_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurring revenue lost to expiry by customer segment and region."""
    return reports.expired_subscriptions(BillingModel.from_folder(spark, data_dir))


@query
def downgrade_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downgrades and lost recurring revenue by old and new plan."""
    return reports.downgrade_analysis(BillingModel.from_folder(spark, data_dir))


@query
def discount_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue lost to discounts by plan name and discount band."""
    return reports.discount_leakage(BillingModel.from_folder(spark, data_dir))


@query
def retention_metrics(spark: SparkSession, data_dir: str, **assumptions) -> DataFrame:
    """Return retention rate, renewal rate, ARPU, average lifetime and CLV."""
    return reports.retention_metrics(
        BillingModel.from_folder(spark, data_dir, **assumptions)
    )


@query
def leakage_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lost revenue for each of the five leakage categories."""
    return reports.leakage_root_cause(BillingModel.from_folder(spark, data_dir))


@query
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate and retained MRR of each signup cohort."""
    return reports.cohort_retention(BillingModel.from_folder(spark, data_dir))


@query
def report_views_query(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = FAILURES_VS_CHURN_SQL,
    **assumptions,
) -> DataFrame:
    """SQL over the tables and the report views; by default, payment failures next to churn."""
    reports.register_reports(BillingModel.from_folder(spark, data_dir, **assumptions))
    return spark.sql(sql)
