"""Predict which active subscriptions are likely to churn or expire soon."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    log1p,
    max_by,
    struct,
)

from seepmeter.functions import billing
from seepmeter.model import BillingModel
from seepmeter.plans.skew import skew_join
from seepmeter.predictive.learning import fit_classifier, save_model_outputs, with_score

# Six months, measured from June 30 to December 31.
HORIZON = timedelta(days=184)
RECENT_DAYS = 90
FEATURES = (
    "segment",
    "acquisition_channel",
    "plan_name",
    "billing_cycle",
    "age_years",
    "failure_share",
    "discount_share",
    "recent_failures",
    "recent_misses",
    "refused_renewals",
    "downgrades",
)


def churn_risk_model(
    model: BillingModel, cutoff: date, output_dir: str, horizon: timedelta = HORIZON
) -> DataFrame:
    """Predict the probability of churn within ``horizon`` for subscriptions active at ``cutoff``.

    The classifier is trained on the period of the same length ending at the cutoff, which prevents
    data leakage. ``lost`` is the actual outcome, or null if the horizon extends past
    ``model.as_of``. The classifier, scores and evaluation metrics are written to ``output_dir``.
    """
    if cutoff > model.as_of:
        raise ValueError("the cutoff must not lie after the date of the snapshot")
    classifier = fit_classifier(
        build_examples_as_of(model, cutoff - horizon, cutoff), FEATURES, "lost"
    )
    active_df = build_examples_as_of(model, cutoff, cutoff + horizon)
    if cutoff + horizon > model.as_of:
        active_df = active_df.withColumn("lost", lit(None).cast("boolean"))
    scores = with_score(active_df, classifier, "loss_probability")
    scores = scores.select("subscription_id", "loss_probability", "lost")
    return save_model_outputs(
        classifier, scores, "loss_probability", "lost", output_dir
    )


def build_examples_as_of(
    model: BillingModel, as_of: date, label_date: date
) -> DataFrame:
    """Build point-in-time features and the ``lost`` label for subscriptions active on ``as_of``.

    Uses the last billed plan, because the plan in the snapshot reflects later downgrades.
    """
    active_df = model.subscriptions.where(
        (col("start_date") <= lit(as_of)) & ~billing.is_churned_by(as_of)
    ).select(
        "subscription_id",
        "customer_id",
        F.round(datediff(lit(as_of), "start_date") / billing.DAYS_PER_YEAR, 1).alias(
            "age_years"
        ),
        billing.is_churned_by(label_date).alias("lost"),
    )
    customers = model.customers.select("customer_id", "segment", "acquisition_channel")
    return (
        skew_join(active_df, customers, ["customer_id"], "left")
        .dropDuplicates(["subscription_id"])
        .join(
            _payment_history_features(model.payments, as_of), "subscription_id", "left"
        )
        .join(
            _declined_renewal_features(model.renewals, as_of), "subscription_id", "left"
        )
        .join(_downgrade_features(model.downgrades, as_of), "subscription_id", "left")
        .join(
            model.plans.select("plan_id", "plan_name", "billing_cycle"),
            "plan_id",
            "left",
        )
    )


def _in_trailing_window(date_col: str, days: int, as_of: date) -> Column:
    return col(date_col).between(as_of - timedelta(days=days - 1), as_of)


def _payment_history_features(payments: DataFrame, as_of: date) -> DataFrame:
    is_recent = _in_trailing_window("payment_date", RECENT_DAYS, as_of)
    return (
        payments.where(col("payment_date") <= lit(as_of))
        .select(
            "payment_id",
            "subscription_id",
            "payment_date",
            "plan_id",
            billing.is_failed().alias("failed"),
            billing.is_unrecovered().alias("missed"),
            (col("discount_pct") > 0).alias("discounted"),
        )
        .distinct()
        .groupBy("subscription_id")
        .agg(
            max_by("plan_id", struct("payment_date", "payment_id")).alias("plan_id"),
            F.round(count_if("failed") / count("*"), 1).alias("failure_share"),
            F.round(count_if("discounted") / count("*"), 1).alias("discount_share"),
            log1p(count_if(is_recent & col("failed"))).alias("recent_failures"),
            log1p(count_if(is_recent & col("missed"))).alias("recent_misses"),
        )
    )


def _declined_renewal_features(renewals: DataFrame, as_of: date) -> DataFrame:
    is_declined = (col("renewed") == 0) & _in_trailing_window(
        "renewal_date", billing.DAYS_PER_MONTH, as_of
    )
    return (
        renewals.where(is_declined)
        .groupBy("subscription_id")
        .agg(log1p(count_distinct("renewal_id")).alias("refused_renewals"))
    )


def _downgrade_features(downgrades: DataFrame, as_of: date) -> DataFrame:
    return (
        downgrades.where(col("downgrade_date") <= lit(as_of))
        .groupBy("subscription_id")
        .agg(log1p(count_distinct("downgrade_id")).alias("downgrades"))
    )
