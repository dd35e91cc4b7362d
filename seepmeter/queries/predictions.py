"""Predictive model queries. By default, each model is evaluated on the last months of data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seepmeter.model import BillingModel
from seepmeter.plans.staging import new_staging_path
from seepmeter.predictive import (
    campaign,
    churn_risk,
    clusters,
    discount_uplift,
    forecast,
    lifetimes,
    payment_recovery,
    projection,
)
from seepmeter.queries.registry import query
from seepmeter.sources.tables import read_table, replace_table


@query
def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 6, 30),
    output_dir: str | None = None,
    **assumptions,
) -> DataFrame:
    """Score churn or expiry risk for subscriptions active at the cutoff, with actual outcomes."""
    model = BillingModel.from_folder(spark, data_dir, **assumptions)
    return churn_risk.churn_risk_model(
        model, cutoff, output_dir or new_staging_path(spark, "churn-risk")
    )


@query
def payment_recovery_model(
    spark: SparkSession,
    data_dir: str,
    *,
    scored_from: date = date(2024, 7, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the recovery probability of recent failed payments, training on earlier ones."""
    model = BillingModel.from_folder(spark, data_dir)
    target_dir = output_dir or new_staging_path(spark, "payment-recovery")
    return payment_recovery.payment_recovery_model(model, scored_from, target_dir)


@query
def discount_uplift_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **assumptions
) -> DataFrame:
    """Estimate the uplift in each subscription's six-month retention from an initial discount."""
    model = BillingModel.from_folder(spark, data_dir, **assumptions)
    return discount_uplift.discount_uplift_model(
        model, output_dir or new_staging_path(spark, "uplift")
    )


@query
def promotion_effects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **assumptions
) -> DataFrame:
    """Test whether each discount band improves retention, adjusting for selection bias."""
    model = BillingModel.from_folder(spark, data_dir, **assumptions)
    target_dir = output_dir or new_staging_path(spark, "promotions")
    return replace_table(
        discount_uplift.promotion_effects(model), f"{target_dir}/promotions"
    )


@query
def campaign_uplift(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **assumptions
) -> DataFrame:
    """Estimate retention discount uplift per active subscription, based on the last campaign."""
    model = BillingModel.from_folder(spark, data_dir, **assumptions)
    offers = read_table(spark, data_dir, "discount_offers")
    return campaign.campaign_uplift(
        model, offers, output_dir or new_staging_path(spark, "campaign")
    )


@query
def customer_value_clusters(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Five groups of customers by revenue, payment failures and use of discounts."""
    payments = BillingModel.from_folder(spark, data_dir).payments
    return clusters.customer_value_clusters(
        payments, output_dir or new_staging_path(spark, "clusters")
    )


@query
def revenue_forecast(
    spark: SparkSession, data_dir: str, *, first_month: date = date(2024, 10, 1)
) -> DataFrame:
    """Forecast one quarter's revenue per plan from prior months, alongside actual revenue."""
    return forecast.revenue_forecast(
        BillingModel.from_folder(spark, data_dir), first_month
    )


@query
def lifetime_curve_fit(spark: SparkSession, data_dir: str, **assumptions) -> DataFrame:
    """Fit a Weibull survival curve per segment and estimate CLV, accounting for right censoring."""
    return lifetimes.lifetime_curve_fit(
        BillingModel.from_folder(spark, data_dir, **assumptions)
    )


@query
def plan_state_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project current monthly subscribers and their MRR twelve billing cycles ahead."""
    return projection.plan_state_projection(BillingModel.from_folder(spark, data_dir))
