"""Detect subscriptions in arrears from consecutive payment failures and unpaid renewals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, unix_date, when

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero
from seepmeter.plans.keyed import union_by_name
from seepmeter.plans.membership import KeySet
from seepmeter.plans.ordering import with_running_sums
from seepmeter.plans.skew import KeySkewProfile, SizeAwareLookup

GRACE_DAYS = 7
MIN_STREAK_LENGTH = 2


def settled_payments(payments: DataFrame) -> DataFrame:
    """Return payments with a date and a final status, projected for streak detection."""
    is_miss = billing.is_unrecovered().eqNullSafe(True)
    is_settled = (billing.is_success() | billing.is_failed()) & col(
        "payment_date"
    ).isNotNull()
    return payments.where(is_settled).select(
        "payment_id",
        "subscription_id",
        "payment_date",
        is_miss.alias("is_miss"),
        when(is_miss, col("net_amount")).alias("missed_amount"),
    )


def failure_streaks(settled_df: DataFrame) -> DataFrame:
    """Find streaks of consecutive unrecovered failures in deduplicated :func:`settled_payments`.

    ``is_open`` is true if no payment follows the streak. This is a gaps-and-islands query: a
    running count of paid payments, newest first, gives all failures in a streak the same group
    ID, which is 0 for an open streak. Only subscriptions with enough failures are sorted.

    A failure row may carry a pre-aggregated streak, up to and including itself, in
    ``streak_so_far``: a struct of first_payment_id, first_date, misses and amount_at_risk.
    """
    partial_streak = struct(
        col("payment_id").alias("first_payment_id"),
        col("payment_date").alias("first_date"),
        lit(1).cast("long").alias("misses"),
        col("missed_amount").alias("amount_at_risk"),
    )
    if "streak_so_far" in settled_df.columns:
        partial_streak = coalesce("streak_so_far", partial_streak)
    miss_count = F.sum(partial_streak["misses"]).alias("misses")
    miss_counts_df = (
        settled_df.where("is_miss").groupBy("subscription_id").agg(miss_count)
    )
    at_risk_df = miss_counts_df.where(col("misses") >= MIN_STREAK_LENGTH)
    payments = KeySet(at_risk_df, "subscription_id", may_be_hot=True).matching(
        settled_df
    )
    numbered_df = with_running_sums(
        payments,
        {"paid_since": (~col("is_miss")).cast("long")},
        order_by=[desc("payment_date"), desc("payment_id")],
        per=KeySkewProfile(payments, ["subscription_id"]),
    )
    streak_start = F.min(
        struct(
            partial_streak["first_date"].alias("on"),
            partial_streak["first_payment_id"].alias("id"),
        )
    )
    return (
        numbered_df.where("is_miss")
        .groupBy("subscription_id", "paid_since")
        .agg(
            streak_start["id"].alias("first_payment_id"),
            streak_start["on"].alias("first_date"),
            F.max("payment_date").alias("last_date"),
            miss_count,
            or_zero(F.sum(partial_streak["amount_at_risk"])).alias("amount_at_risk"),
        )
        .where(col("misses") >= MIN_STREAK_LENGTH)
        .withColumn("is_open", col("paid_since") == 0)
        .drop("paid_since")
    )


def granted_renewals(renewals: DataFrame) -> DataFrame:
    """Return renewals that have a date and are marked as renewed, so a payment is expected."""
    granted = renewals.where(billing.is_renewed() & col("renewal_date").isNotNull())
    return granted.select("renewal_id", "subscription_id", "renewal_date", "mrr")


def payment_attempts(payments: DataFrame) -> DataFrame:
    """Return payments with a date, flagged ``is_paid`` if they succeeded or were recovered."""
    is_paid = (billing.is_success() | billing.is_recovered()).eqNullSafe(True)
    return payments.where(col("payment_date").isNotNull()).select(
        "payment_id", "subscription_id", "payment_date", is_paid.alias("is_paid")
    )


def unpaid_renewals(
    granted: DataFrame, attempts: DataFrame, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Return renewals with no paid attempt from the renewal date through ``grace_days`` days later.

    Expects deduplicated :func:`granted_renewals` and :func:`payment_attempts`. To avoid the
    fan-out of a join, the inputs are unioned into one timeline per subscription and aggregated
    over a sliding window.
    """
    timeline_df = union_by_name(
        [
            granted.withColumn("day", unix_date("renewal_date")),
            attempts.select(
                "subscription_id",
                unix_date("payment_date").alias("day"),
                lit(1).alias("attempts"),
                col("is_paid").cast("int").alias("paid"),
            ),
        ]
    )
    count_cols = ("attempts", "paid")

    def sum_over_grace_period(df: DataFrame) -> DataFrame:
        grace_window = (
            Window.partitionBy("subscription_id")
            .orderBy("day")
            .rangeBetween(0, grace_days)
        )
        return df.withColumns(
            {name: or_zero(F.sum(name).over(grace_window)) for name in count_cols}
        )

    def sum_daily_over_grace_period(df: DataFrame) -> DataFrame:
        """Pre-aggregate hot keys by day, apply the window, and join the totals back."""
        daily_df = df.groupBy("subscription_id", "day").agg(
            *(F.sum(n).alias(n) for n in count_cols)
        )
        totals_lookup = SizeAwareLookup(
            sum_over_grace_period(daily_df), ["subscription_id", "day"]
        )
        return totals_lookup.join(df.drop(*count_cols))

    return (
        KeySkewProfile(timeline_df, ["subscription_id"])
        .split(
            timeline_df, ordinary=sum_over_grace_period, hot=sum_daily_over_grace_period
        )
        .where(col("renewal_id").isNotNull() & (col("paid") == 0))
        .select(*granted.columns, "attempts")
    )
