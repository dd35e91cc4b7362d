"""Discount effectiveness: retention lift and savings from discount caps."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero, ratio, sum_if
from seepmeter.functions.dates import month_label, month_start
from seepmeter.model import BillingModel

CAP_PERCENTAGES = (15, 30)


def get_first_payments(payments: DataFrame, *columns: str) -> DataFrame:
    """Return the date, ID and ``columns`` of each subscription's earliest payment with a date."""
    return (
        payments.where(col("payment_date").isNotNull())
        .groupBy("subscription_id")
        .agg(F.min(struct("payment_date", "payment_id", *columns)).alias("first"))
        .select("subscription_id", "first.*")
    )


def discount_retention_lift(model: BillingModel) -> DataFrame:
    """Compute retention by start month and discount band of the first successful payment.

    ``lift`` is relative to the month's undiscounted subscriptions, so 1 means no difference.
    """
    cohorts_df = (
        model.subscriptions.where(col("start_date").isNotNull())
        .select(
            "subscription_id", "status", month_start("start_date").alias("start_month")
        )
        .dropDuplicates(["subscription_id"])
    )
    first_payments_df = get_first_payments(
        model.payments.where(billing.is_success()), "discount_pct"
    )
    undiscounted_rate = when(
        col("discount_band") == billing.NO_DISCOUNT, col("retention_rate")
    )
    baseline_rate = F.max(undiscounted_rate).over(Window.partitionBy("start_month"))
    return (
        cohorts_df.join(first_payments_df, "subscription_id")
        .groupBy("start_month", billing.discount_band().alias("discount_band"))
        .agg(
            count("*").alias("subscriptions"),
            ratio(count_if(billing.is_active()), count("*")).alias("retention_rate"),
        )
        .withColumn("lift", ratio("retention_rate", baseline_rate))
        .withColumn("start_month", month_label("start_month"))
    )


def discount_cap_savings(
    model: BillingModel, caps: Sequence[int] = CAP_PERCENTAGES
) -> DataFrame:
    """Compute the revenue that each discount cap percentage would have saved, per plan name."""
    # Payments that exceed no cap are only needed to keep their plan in the output. Nulling their
    # details lets partial aggregation collapse them to one row per plan before the dedup shuffle.
    payment_details = struct(
        "payment_id", "customer_id", "gross_amount", "discount_pct", "discount_amount"
    )
    exceeds_any_cap = col("discount_pct") > Decimal(min(caps)) / 100
    payments = (
        model.payments.where(billing.is_success())
        .where(col("gross_amount").isNotNull() & col("discount_amount").isNotNull())
        .select("plan_id", when(exceeds_any_cap, payment_details).alias("payment"))
        .select("plan_id", "payment.*")
        .distinct()
    )
    cap_rate = col("cap_pct") * Decimal("0.01")
    is_capped = col("discount_pct") > cap_rate
    savings = col("discount_amount") - billing.discount_amount("gross_amount", cap_rate)
    return (
        payments.join(model.plans.select("plan_id", "plan_name"), "plan_id", "left")
        .withColumn("cap_pct", explode(lit(list(caps))))
        .groupBy("cap_pct", "plan_name")
        .agg(
            count_if(is_capped).alias("capped_payments"),
            count_distinct(when(is_capped, col("customer_id"))).alias(
                "customers_affected"
            ),
            or_zero(sum_if(is_capped, savings)).alias("savings"),
        )
    )
