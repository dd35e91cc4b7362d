"""Failed payment analysis: dunning worklist, retry recovery, churn, aging and failure spikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    log,
    max_by,
    signum,
    sqrt,
    struct,
    unix_date,
    when,
)

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero, ratio, sum_if
from seepmeter.model import BillingModel
from seepmeter.plans.keyed import sum_by_customer_attributes
from seepmeter.plans.ordering import with_row_number

LOOKBACK_DAYS = 90
AGE_LIMITS = (30, 60, 90)
BASELINE_DAYS = 28
SPIKE_Z_THRESHOLD = 4


def dunning_worklist(model: BillingModel) -> DataFrame:
    """Rank active subscriptions with unrecovered failed payments by open amount, descending."""
    open_balances = (
        model.payments.where(billing.is_unrecovered())
        .select(
            "payment_id",
            "subscription_id",
            "payment_date",
            "net_amount",
            "failure_reason",
        )
        .distinct()
        .groupBy("subscription_id")
        .agg(
            count("*").alias("open_count"),
            or_zero(F.sum("net_amount")).alias("open_amount"),
            datediff(lit(model.as_of), F.min("payment_date")).alias("days_overdue"),
            max_by("failure_reason", struct("payment_date", "payment_id")).alias(
                "last_reason"
            ),
        )
    )
    active = model.subscriptions.where(billing.is_active()).select(
        "subscription_id", "customer_id"
    )
    worklist = active.dropDuplicates(["subscription_id"]).join(
        open_balances, "subscription_id"
    )
    return with_row_number(
        worklist, "priority", [desc("open_amount"), "subscription_id"]
    )


def retry_recovery(payments: DataFrame) -> DataFrame:
    """Compute the recovery rate of failed payments by failure reason and retry count."""
    by_reason = Window.partitionBy("failure_reason")
    return (
        payments.where(billing.is_failed())
        .select(
            "payment_id",
            "status",
            "failure_reason",
            "retry_count",
            "recovered",
            "net_amount",
        )
        .distinct()
        .groupBy("failure_reason", "retry_count")
        .agg(
            count("*").alias("failed_count"),
            count_if(billing.is_recovered()).alias("recovered_count"),
            or_zero(sum_if(billing.is_recovered(), "net_amount")).alias(
                "recovered_revenue"
            ),
        )
        .withColumn("recovery_share", ratio("recovered_count", "failed_count"))
        .withColumn(
            "reason_recovery_share",
            ratio(
                F.sum("recovered_count").over(by_reason),
                F.sum("failed_count").over(by_reason),
            ),
        )
    )


def failures_before_churn(
    model: BillingModel, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Summarize possibly involuntary churn (after an unrecovered failure) by cancel reason."""
    churned = (
        model.subscriptions.where(billing.is_churned() & col("end_date").isNotNull())
        .select("subscription_id", "cancel_reason", "end_date", "mrr")
        .dropDuplicates(["subscription_id"])
    )
    # Deduplicate to one row per subscription and day, regardless of how many payments failed.
    failure_dates = (
        model.payments.where(billing.is_unrecovered())
        .select("subscription_id", "payment_date")
        .distinct()
    )
    gap_days = datediff("end_date", "payment_date")
    return (
        churned.join(failure_dates, "subscription_id", "left")
        .groupBy("subscription_id", "cancel_reason", "mrr")
        .agg(F.min(when(gap_days.between(0, lookback_days), gap_days)).alias("days"))
        .groupBy("cancel_reason")
        .agg(
            count("*").alias("churned_subs"),
            count("days").alias("preceded_subs"),
            or_zero(sum_if(col("days").isNotNull(), "mrr")).alias("preceded_mrr"),
            avg("days").alias("avg_days_to_churn"),
        )
    )


def receivables_aging(model: BillingModel) -> DataFrame:
    """Aggregate unrecovered failed payments by segment and age band.

    Older receivables are rarely collected. Payments dated after ``as_of`` are not yet due and
    are excluded. Payments with a null date get a null age band.
    """
    age = datediff(lit(model.as_of), "payment_date")
    age_band = coalesce(
        *(when(age <= limit, f"up to {limit} days") for limit in AGE_LIMITS),
        when(age.isNotNull(), f"over {AGE_LIMITS[-1]} days"),
    )
    receivables = (
        model.payments.where(billing.is_unrecovered() & (age.isNull() | (age >= 0)))
        .select("payment_id", "customer_id", "net_amount", age_band.alias("age_band"))
        .distinct()
    )
    return sum_by_customer_attributes(
        receivables,
        model.customers.select("customer_id", "segment"),
        {"open_count": count("*"), "open_amount": or_zero(F.sum("net_amount"))},
        by=["age_band"],
    )


def failure_spike_days(
    payments: DataFrame, z_threshold: float = SPIKE_Z_THRESHOLD
) -> DataFrame:
    """Detect days whose payment failure rate far exceeds the trailing baseline, as in an outage.

    ``z_score`` is the signed root of the likelihood-ratio statistic for the day and its baseline
    having different failure rates, and can be read as a number of standard deviations. It also
    accounts for sampling error in the baseline: after weeks without a failure, an outage is
    flagged but a single failure is not. Days with an empty baseline window are never flagged.
    """
    trailing = Window.orderBy(unix_date("payment_date")).rangeBetween(
        -BASELINE_DAYS, -1
    )
    failed = col("failed_count")
    attempts = col("attempts")
    prior_failed = F.sum(failed).over(trailing)
    prior_attempts = F.sum(attempts).over(trailing)
    log_likelihood_ratio = (
        _log_likelihood(failed, attempts)
        + _log_likelihood(prior_failed, prior_attempts)
        - _log_likelihood(failed + prior_failed, attempts + prior_attempts)
    )
    sign = signum(failed / attempts - col("baseline_rate"))
    return (
        payments.where(col("payment_date").isNotNull())
        .select("payment_id", "payment_date", billing.is_failed().alias("failed"))
        .distinct()
        .groupBy("payment_date")
        .agg(count("*").alias("attempts"), count_if("failed").alias("failed_count"))
        .withColumn("baseline_rate", prior_failed / prior_attempts)
        .withColumn("z_score", F.round(sign * sqrt(2 * F.abs(log_likelihood_ratio)), 6))
        .where(col("z_score") >= z_threshold)
    )


def _log_likelihood(failed: Column, attempts: Column) -> Column:
    """Return the Bernoulli log-likelihood at the observed failure rate, treating 0 log 0 as 0."""
    return sum(or_zero(n * log(n / attempts)) for n in (failed, attempts - failed))
