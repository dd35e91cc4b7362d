"""Billing, renewal and reminder schedules for subscriptions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    lit,
    when,
)

from seepmeter.functions import billing
from seepmeter.functions.dates import whole_periods_between
from seepmeter.plans.series import explode_range
from seepmeter.plans.skew import skew_join

REMINDER_DAYS = (30, 7, 1)


def cycle_number(date_col: Column | str) -> Column:
    """Return the zero-based number of the billing cycle that contains the given date."""
    return whole_periods_between("start_date", date_col, billing.cycle_days())


def last_billed_cycle(as_of: date) -> Column:
    """Return the number of the last billed cycle, or a negative number if there is none."""
    return cycle_number(billing.end_date_or_as_of(as_of))


def cycle_start(cycle_no: Column) -> Column:
    """Return the start date of the given billing cycle."""
    return date_add("start_date", cycle_no * billing.cycle_days())


def lapse_start_date(as_of: date) -> Column:
    """Return the date from which a lost subscription's renewals lapse, or null if it is not lost.

    This is one cycle before its end date, so if its lifetime is a whole number of cycles, its last
    two renewals count as lapsed.
    """
    return when(
        billing.is_lost(),
        date_sub(billing.end_date_or_as_of(as_of), billing.cycle_days()),
    )


def billing_schedule(subscriptions_df: DataFrame, as_of: date) -> DataFrame:
    """Explode each subscription into one row per ``cycle_no`` and ``billing_date``.

    A subscription is billed through its end date, or through ``as_of`` if it has none.
    """
    cycle_numbers = explode_range(lit(0), last_billed_cycle(as_of))
    return subscriptions_df.withColumn("cycle_no", cycle_numbers).withColumn(
        "billing_date", cycle_start(col("cycle_no"))
    )


def with_charge_amount(subscriptions_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Add ``charge_amount``: the current plan's price for one of the subscription's cycles."""
    return (
        subscriptions_df.join(
            plans_df.select("plan_id", "monthly_price"), "plan_id", "left"
        )
        .withColumn("charge_amount", billing.cycle_charge("monthly_price"))
        .drop("monthly_price")
    )


def renewal_schedule(subscriptions_df: DataFrame, as_of: date) -> DataFrame:
    """Return each billing cycle after the first, with its ``renewal_no`` and ``renewal_date``."""
    return (
        billing_schedule(subscriptions_df, as_of)
        .where(col("cycle_no") > 0)
        .withColumnsRenamed({"cycle_no": "renewal_no", "billing_date": "renewal_date"})
    )


def flag_lapsed_renewals(
    renewals_df: DataFrame, subscriptions_df: DataFrame, as_of: date
) -> DataFrame:
    """Flag lost subscriptions' final renewals as ``lapsed`` and not renewed, then deduplicate."""
    lapse_dates_df = (
        subscriptions_df.where(billing.is_lost())
        .select("subscription_id", lapse_start_date(as_of).alias("_lapses_from"))
        .dropDuplicates(["subscription_id"])
    )
    is_lapsed = coalesce(col("renewal_date") >= col("_lapses_from"), lit(False))
    return (
        skew_join(renewals_df, lapse_dates_df, ["subscription_id"], "left")
        .select(*renewals_df.columns, is_lapsed.alias("lapsed"))
        .withColumn("renewed", when(col("lapsed"), 0).otherwise(col("renewed")))
        .distinct()
    )


def renewal_reminders(
    subscriptions_df: DataFrame, as_of: date, days_before: Sequence[int] = REMINDER_DAYS
) -> DataFrame:
    """Return the pending reminders for each active subscription's next renewal.

    ``needs_action`` flags subscriptions whose auto-renewal is disabled or unknown.
    """
    next_cycle = greatest(cycle_number(lit(as_of)) + 1, lit(1))
    upcoming_renewals_df = (
        subscriptions_df.where(billing.is_active() & col("start_date").isNotNull())
        .select(
            "subscription_id",
            "customer_id",
            cycle_start(next_cycle).alias("renewal_date"),
            (~col("auto_renew").eqNullSafe(1)).alias("needs_action"),
            billing.annualised("mrr").alias("arr_at_stake"),
        )
        .distinct()
    )
    return (
        upcoming_renewals_df.withColumn("days_before", explode(lit(list(days_before))))
        .select(
            "subscription_id",
            "days_before",
            "customer_id",
            "renewal_date",
            date_sub("renewal_date", "days_before").alias("reminder_date"),
            "needs_action",
            "arr_at_stake",
        )
        .where(col("reminder_date") >= lit(as_of))
    )
