"""Audit queries and analyses of collections, discounts, retention and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seepmeter.model import BillingModel
from seepmeter.operators import (
    accounts,
    billing_audits,
    discounts,
    dunning,
    estimates,
    history,
    integrity,
    profiles,
    retention,
    revenue,
)
from seepmeter.plans.staging import new_staging_path
from seepmeter.queries.registry import query
from seepmeter.sources.tables import replace_table, table_path


@query
def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each subscription and payment status, including non-standard spellings."""
    return profiles.status_mix(BillingModel.from_folder(spark, data_dir))


@query
def model_integrity_audit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write fact rows that fail key, status or arithmetic checks, and count them per check."""
    violations = integrity.find_violations(BillingModel.from_folder(spark, data_dir))
    return integrity.count_violations(_store(violations, output_dir, "violations"))


@query
def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each headline total is missing from its breakdown report."""
    return integrity.report_reconciliation(BillingModel.from_folder(spark, data_dir))


@query
def billing_gap_audit(spark: SparkSession, data_dir: str, **assumptions) -> DataFrame:
    """Find billing cycles that were never billed, billed twice or billed when not due."""
    model = BillingModel.from_folder(spark, data_dir, **assumptions)
    return billing_audits.billing_gap_audit(model)


@query
def charge_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose price differs from that of the plan in effect on the payment date."""
    return billing_audits.charge_price_audit(BillingModel.from_folder(spark, data_dir))


@query
def dunning_worklist(spark: SparkSession, data_dir: str, **assumptions) -> DataFrame:
    """Rank active subscriptions with unrecovered failed payments by collection priority."""
    return dunning.dunning_worklist(
        BillingModel.from_folder(spark, data_dir, **assumptions)
    )


@query
def retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recovery rate of failed payments by failure reason and retry count."""
    return dunning.retry_recovery(BillingModel.from_folder(spark, data_dir).payments)


@query
def failures_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise churn that followed an unrecovered failed payment, by stated reason."""
    return dunning.failures_before_churn(BillingModel.from_folder(spark, data_dir))


@query
def receivables_aging(spark: SparkSession, data_dir: str, **assumptions) -> DataFrame:
    """Summarise unrecovered failed payments by customer segment and time outstanding."""
    return dunning.receivables_aging(
        BillingModel.from_folder(spark, data_dir, **assumptions)
    )


@query
def failure_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which payment failures spiked relative to the preceding four weeks."""
    return dunning.failure_spike_days(
        BillingModel.from_folder(spark, data_dir).payments
    )


@query
def discount_retention_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention of initially discounted subscriptions with their undiscounted cohort."""
    return discounts.discount_retention_lift(BillingModel.from_folder(spark, data_dir))


@query
def discount_cap_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue per plan that a 15% or 30% discount cap would have saved."""
    return discounts.discount_cap_savings(BillingModel.from_folder(spark, data_dir))


@query
def mrr_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's MRR change into new business, downgrades, churn and expiry."""
    return revenue.mrr_bridge(BillingModel.from_folder(spark, data_dir))


@query
def revenue_retention(spark: SparkSession, data_dir: str, **assumptions) -> DataFrame:
    """Compute year-over-year MRR retention per segment, net of churn and downgrades."""
    return revenue.revenue_retention(
        BillingModel.from_folder(spark, data_dir, **assumptions)
    )


@query
def revenue_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly recognised and deferred revenue, prorating payments over their service days."""
    return revenue.revenue_recognition(BillingModel.from_folder(spark, data_dir))


@query
def monthly_churn_rate(spark: SparkSession, data_dir: str, **assumptions) -> DataFrame:
    """Compute monthly cancellations divided by subscriptions active at month start, per segment."""
    return retention.monthly_churn_rate(
        BillingModel.from_folder(spark, data_dir, **assumptions)
    )


@query
def cohort_retention_triangle(
    spark: SparkSession, data_dir: str, **assumptions
) -> DataFrame:
    """Compute the monthly retention rate of each signup cohort."""
    model = BillingModel.from_folder(spark, data_dir, **assumptions)
    return retention.cohort_retention_triangle(model)


@query
def survival_curve(spark: SparkSession, data_dir: str, **assumptions) -> DataFrame:
    """Estimate subscription survival by age and segment, accounting for right-censoring."""
    return retention.survival_curve(
        BillingModel.from_folder(spark, data_dir, **assumptions)
    )


@query
def customer_winback(spark: SparkSession, data_dir: str, **assumptions) -> DataFrame:
    """Report when customers fully churned, with the date and MRR of any reactivation."""
    return retention.customer_winback(
        BillingModel.from_folder(spark, data_dir, **assumptions)
    )


@query
def plan_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each subscription's plan and MRR history."""
    versions = history.plan_history(BillingModel.from_folder(spark, data_dir))
    return _store(versions, output_dir, "plan_history")


@query
def customer_leakage_ledger(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's revenue and losses in the five leakage categories."""
    ledger = accounts.customer_leakage_ledger(BillingModel.from_folder(spark, data_dir))
    return _store(ledger, output_dir, "customer_ledger")


@query
def leakage_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest set of customers that accounts for 80% of all leakage."""
    return accounts.leakage_concentration(BillingModel.from_folder(spark, data_dir))


@query
def approx_paying_customers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per region and month, and estimate distinct payers with period rollups."""
    sketches = estimates.paying_customer_sketches(
        BillingModel.from_folder(spark, data_dir)
    )
    return estimates.paying_customers(_store(sketches, output_dir, "payer_sketches"))


@query
def approx_customer_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of revenue per customer in each segment."""
    return estimates.customer_value_quantiles(BillingModel.from_folder(spark, data_dir))


@query
def approx_failure_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts responsible for a large share of all failed payments."""
    return estimates.failure_heavy_hitters(
        BillingModel.from_folder(spark, data_dir).payments
    )


def _store(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    return replace_table(
        df, table_path(output_dir or new_staging_path(df.sparkSession, name), name)
    )
