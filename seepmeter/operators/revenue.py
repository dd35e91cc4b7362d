"""MRR movements, revenue retention and revenue recognition."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    least,
    lit,
    when,
)

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero, ratio, sum_if
from seepmeter.functions.dates import (
    month_number,
    month_number_label,
    month_number_start,
)
from seepmeter.model import BillingModel
from seepmeter.plans.keyed import union_by_name, sum_by_customer_attributes
from seepmeter.plans.series import (
    explode_range,
    explode_rows,
    cumulative_window,
    sum_per_period,
)


def mrr_bridge(model: BillingModel) -> DataFrame:
    """Break down each month's change in MRR into new business, downgrades, churn and expiry."""
    mrr = col("mrr")
    subscription_deltas_df = (
        model.subscriptions.select(
            "subscription_id",
            "status",
            "start_date",
            "end_date",
            "current_monthly_value",
            "mrr",
        )
        .distinct()
        .select(
            explode_rows(
                {
                    "month": month_number("start_date"),
                    "new_mrr": col("current_monthly_value"),
                },
                {
                    "month": month_number(billing.churn_date()),
                    "churned_mrr": when(billing.is_churned(), mrr),
                    "expired_mrr": when(billing.is_expired(), mrr),
                },
            )
        )
    )
    downgrade_deltas_df = (
        model.downgrades.select("downgrade_id", "downgrade_date", "mrr_lost")
        .distinct()
        .select(month_number("downgrade_date").alias("month"), "mrr_lost")
        .withColumnRenamed("mrr_lost", "downgrade_mrr")
    )
    net_change = (
        col("new_mrr") - col("downgrade_mrr") - col("churned_mrr") - col("expired_mrr")
    )
    return (
        sum_per_period(
            union_by_name([subscription_deltas_df, downgrade_deltas_df]), "month"
        )
        .withColumn("closing_mrr", F.sum(net_change).over(cumulative_window("month")))
        .select(
            month_number_label("month").alias("month"),
            (col("closing_mrr") - net_change).alias("opening_mrr"),
            "new_mrr",
            "downgrade_mrr",
            "churned_mrr",
            "expired_mrr",
            "closing_mrr",
        )
    )


def revenue_retention(
    model: BillingModel, days: int = billing.DAYS_PER_YEAR
) -> DataFrame:
    """Compute the MRR retained per segment from subscriptions active ``days`` before ``as_of``.

    Unlike count-based retention, this weights subscriptions by price and includes downgrades. A
    subscription's historical MRR is its current MRR plus the MRR lost to downgrades since then.
    Losses and downgrades after ``as_of`` are treated as not having happened yet.
    """
    period_start = model.as_of - timedelta(days=days)
    opening_subscriptions_df = (
        model.subscriptions.where(
            (col("start_date") <= lit(period_start))
            & ~billing.is_churned_by(period_start)
        )
        .withColumn("lost", billing.is_churned_by(model.as_of))
        .select("subscription_id", "customer_id", "mrr", "lost")
        .dropDuplicates(["subscription_id"])
    )
    is_after_as_of = col("downgrade_date") > lit(model.as_of)
    downgrade_totals_df = (
        model.downgrades.where(col("downgrade_date") > lit(period_start))
        .select("downgrade_id", "subscription_id", "downgrade_date", "mrr_lost")
        .distinct()
        .groupBy("subscription_id")
        .agg(
            sum_if(~is_after_as_of, "mrr_lost").alias("downgraded"),
            sum_if(is_after_as_of, "mrr_lost").alias("downgraded_later"),
        )
    )
    closing_mrr = or_zero("mrr") + or_zero("downgraded_later")
    segment_totals_df = sum_by_customer_attributes(
        opening_subscriptions_df.join(downgrade_totals_df, "subscription_id", "left"),
        model.customers.select("customer_id", "segment"),
        {
            "opening_mrr": F.sum(closing_mrr + or_zero("downgraded")),
            "downgrade_mrr": or_zero(F.sum("downgraded")),
            "lost_mrr": or_zero(sum_if(col("lost"), closing_mrr)),
            "retained_mrr": or_zero(sum_if(~col("lost"), closing_mrr)),
        },
    )
    return segment_totals_df.withColumn(
        "revenue_retention", ratio("retained_mrr", "opening_mrr")
    )


def revenue_recognition(model: BillingModel) -> DataFrame:
    """Compute monthly cash ``collected``, revenue ``earned`` and the ``deferred`` balance.

    Each payment is recognized on a straight-line basis over the days of its billing cycle, so the
    series extends until the last annual payment is fully recognized. Payments are aggregated per
    day and cycle before they are prorated. Rounding is applied to the cumulative amount, so the
    monthly amounts reconcile to the cent.

    The billing cycle comes from the billed plan. The payment's own ``billing_cycle`` is used only
    if its plan is unknown.
    """
    plan_cycles_df = model.plans.select(
        "plan_id", col("billing_cycle").alias("plan_cycle")
    )
    cycle_days = col("cycle_days")
    first_month = month_number("payment_date")
    last_month = month_number(date_add("payment_date", cycle_days - 1))

    def revenue_earned_before(month: Column) -> Column:
        elapsed_days = datediff(month_number_start(month), "payment_date")
        return F.round(
            col("net") * least(greatest(elapsed_days, lit(0)), cycle_days) / cycle_days,
            2,
        )

    month = col("month")
    monthly_amounts_df = (
        model.payments.where(billing.is_success() & col("payment_date").isNotNull())
        .join(plan_cycles_df, "plan_id", "left")
        .withColumn("billing_cycle", coalesce("plan_cycle", "billing_cycle"))
        .withColumn("cycle_days", billing.cycle_days())
        .select("payment_id", "payment_date", "net_amount", "cycle_days")
        .distinct()
        .groupBy("payment_date", "cycle_days")
        .agg(F.sum("net_amount").alias("net"))
        .withColumn("month", explode_range(first_month, last_month))
        .select(
            month,
            when(month == first_month, col("net")).alias("collected"),
            (revenue_earned_before(month + 1) - revenue_earned_before(month)).alias(
                "earned"
            ),
        )
    )
    return (
        sum_per_period(monthly_amounts_df, "month")
        .withColumn(
            "deferred",
            F.sum(col("collected") - col("earned")).over(cumulative_window("month")),
        )
        .withColumn("month", month_number_label("month"))
    )
