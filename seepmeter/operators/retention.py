"""Churn, retention and survival metrics over time.

Subscriptions are not exploded into one row per active month. Each emits one delta at its start
and one at its end, and cumulative sums of those deltas give the counts per period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    floor,
    greatest,
    isnull,
    lead,
    least,
    lit,
    product,
    struct,
    when,
)

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero, ratio
from seepmeter.functions.dates import month_number, month_number_label
from seepmeter.model import BillingModel
from seepmeter.plans.keyed import union_by_name, sum_by_customer_attributes
from seepmeter.plans.series import explode_rows, cumulative_window, sum_per_period


def monthly_churn_rate(model: BillingModel) -> DataFrame:
    """Compute churn per segment and month: cancellations / subscriptions active at month start."""
    intervals_df = (
        model.subscriptions.where(col("start_date").isNotNull())
        .select(
            "subscription_id",
            "customer_id",
            "status",
            (month_number("start_date") + 1).alias("first_month"),
            month_number(billing.churn_date()).alias("last_month"),
        )
        .where(isnull("last_month") | (col("last_month") >= col("first_month")))
        .distinct()
    )
    counts_df = sum_by_customer_attributes(
        intervals_df,
        model.customers.select("customer_id", "segment"),
        {
            "subs": count("*"),
            "churned": count_if(billing.is_churned()),
            "expired": count_if(billing.is_expired()),
        },
        by=["first_month", "last_month"],
    )
    deltas_df = counts_df.select(
        "segment",
        explode_rows(
            {"month": col("first_month"), "change": col("subs")},
            {"month": col("last_month") + 1, "change": -col("subs")},
            {
                "month": col("last_month"),
                "churned_subs": col("churned"),
                "expired_subs": col("expired"),
            },
        ),
    )
    return (
        sum_per_period(
            deltas_df, "month", ["segment"], through=month_number(lit(model.as_of))
        )
        .withColumn(
            "opening_subs",
            F.sum("change").over(cumulative_window("month", ["segment"])),
        )
        .where(col("opening_subs") > 0)
        .select(
            "segment",
            month_number_label("month").alias("month"),
            "opening_subs",
            "churned_subs",
            "expired_subs",
            ratio("churned_subs", "opening_subs").alias("churn_rate"),
        )
    )


def cohort_retention_triangle(model: BillingModel) -> DataFrame:
    """Compute the share of each signup cohort with an active subscription at each month end.

    A customer with overlapping subscriptions is counted once, and may reactivate after a gap.
    """
    last_month = month_number(lit(model.as_of))
    cohorts_df = model.customers.select(
        "customer_id", month_number("signup_date").alias("cohort")
    ).where(col("cohort") <= last_month)
    signups_df = cohorts_df.select(
        "cohort", col("cohort").alias("month"), lit(1).alias("signups")
    )
    deltas_df = (
        _merge_subscription_intervals(model.subscriptions, last_month + 1)
        .join(cohorts_df, "customer_id")
        .select(
            "cohort",
            explode_rows(
                {"month": greatest("since", "cohort"), "change": lit(1)},
                {"month": greatest("until", "cohort"), "change": lit(-1)},
            ),
        )
    )
    cohort_window = cumulative_window("month", ["cohort"])
    return (
        sum_per_period(
            union_by_name([signups_df, deltas_df]),
            "month",
            ["cohort"],
            through=last_month,
        )
        .select(
            month_number_label("cohort").alias("cohort_month"),
            (col("month") - col("cohort")).alias("months_since"),
            F.sum("signups").over(cohort_window).alias("cohort_size"),
            F.sum("change").over(cohort_window).alias("retained_customers"),
        )
        .withColumn("retention_rate", ratio("retained_customers", "cohort_size"))
    )


def observed_lifetimes(model: BillingModel) -> DataFrame:
    """Count total and lost subscriptions per segment and observed duration in ``days``.

    Subscriptions not lost by ``as_of`` are right-censored at that date. For lifetime value, the
    result also includes ``active_mrr`` and ``priced``, the number of active subscriptions with a
    non-null MRR.
    """
    is_lost = billing.is_churned_by(model.as_of)
    observation_end = when(is_lost, col("end_date")).otherwise(model.as_of)
    lifetimes_df = (
        model.subscriptions.select(
            "subscription_id",
            "customer_id",
            datediff(observation_end, "start_date").alias("days"),
            is_lost.alias("is_lost"),
            when(billing.is_active(), col("mrr")).alias("mrr"),
        )
        .where(col("days") >= 0)
        .distinct()
    )
    return sum_by_customer_attributes(
        lifetimes_df,
        model.customers.select("customer_id", "segment"),
        {
            "subscriptions": count("*"),
            "lost": count_if("is_lost"),
            "active_mrr": F.sum("mrr"),
            "priced": count("mrr"),
        },
        by=["days"],
    )


def survival_curve(model: BillingModel) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for each segment, in 30-day periods."""
    period = floor(col("days") / billing.DAYS_PER_MONTH).cast("int")
    deltas_df = observed_lifetimes(model).select(
        "segment",
        explode_rows(
            {"period": lit(0), "entered": col("subscriptions")},
            {"period": period, "stopped": col("subscriptions"), "lost": col("lost")},
        ),
    )
    segment_window = cumulative_window("period", ["segment"])
    remaining = F.sum(col("entered") - col("stopped")).over(segment_window)
    return (
        sum_per_period(deltas_df, "period", ["segment"])
        .select(
            "segment", "period", (remaining + col("stopped")).alias("at_risk"), "lost"
        )
        .withColumn(
            "survival", product(1 - ratio("lost", "at_risk")).over(segment_window)
        )
    )


def _merge_subscription_intervals(
    subscriptions_df: DataFrame, horizon: Column
) -> DataFrame:
    """Return disjoint month intervals ``[since, until)`` with an active month-end subscription."""
    interval_end = least(month_number(billing.churn_date()), horizon)
    # Keep only the longest interval per start month, so that even a reseller's window partition
    # has at most one row per month.
    longest_intervals_df = (
        subscriptions_df.where(col("start_date").isNotNull())
        .groupBy("customer_id", month_number("start_date").alias("since"))
        .agg(F.max(interval_end).alias("until"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("since")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    return longest_intervals_df.withColumn(
        "since", greatest("since", F.max("until").over(preceding_window))
    ).where(col("since") < col("until"))


def customer_winback(model: BillingModel) -> DataFrame:
    """Return one row each time a customer's last subscription ended, with any reactivation.

    ``left_on`` is the last day covered. The status and reason come from the subscription with the
    highest id among those that ended that day. ``returned_on`` is the next start date, reported
    with ``days_away`` and the MRR that started that day; all three are null if the customer has
    not reactivated by ``as_of``.

    Start and end events are aggregated per customer and day before windowing, so even the largest
    reseller has at most one row per day.
    """
    is_lost = billing.is_churned_by(model.as_of)
    day_after_end = date_add(when(is_lost, greatest("end_date", "start_date")), 1)
    daily_deltas_df = (
        model.subscriptions.where(col("start_date") <= lit(model.as_of))
        .drop("plan_id", "billing_cycle", "auto_renew")
        .distinct()
        .select(
            "customer_id",
            explode_rows(
                {
                    "day": col("start_date"),
                    "step": lit(1),
                    "won": col("current_monthly_value"),
                },
                {
                    "day": day_after_end,
                    "step": lit(-1),
                    "lost": col("mrr"),
                    "ending": struct("subscription_id", "status", "cancel_reason"),
                },
            ),
        )
        .where(col("day").isNotNull())
        .groupBy("customer_id", "day")
        .agg(
            *(or_zero(F.sum(name)).alias(name) for name in ("step", "won", "lost")),
            F.max("ending").alias("ending"),
        )
    )
    # Once the active count reaches zero, the next event can only be a subscription start.
    next_event = lead(struct("day", "won")).over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    active_count = F.sum("step").over(cumulative_window("day", ["customer_id"]))
    return (
        daily_deltas_df.withColumns(
            {
                "live": active_count,
                "comeback": next_event,
                "left_on": date_sub("day", 1),
            }
        )
        .where(col("live") == 0)
        .select(
            "customer_id",
            "left_on",
            "ending.status",
            "ending.cancel_reason",
            col("lost").alias("mrr_lost"),
            col("comeback.day").alias("returned_on"),
            datediff("comeback.day", "left_on").alias("days_away"),
            col("comeback.won").alias("mrr_regained"),
        )
    )
