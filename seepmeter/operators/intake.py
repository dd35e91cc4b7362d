"""Transform signed contracts into subscriptions with pricing, status and end date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, date_add, datediff, least, lit, when

from seepmeter.functions import billing

# Terminal contract outcomes. Any other outcome leaves the contract active.
OUTCOME_CHURNED = "churned"
OUTCOME_PAYMENT_FAILED_CHURN = "payment_failed_churn"
OUTCOME_EXPIRED = "expired"


def customer_tenure(customers: DataFrame, as_of: date) -> DataFrame:
    """Add ``tenure_days``, the days from signup to ``as_of``; negative for a later signup."""
    return customers.withColumn("tenure_days", datediff(lit(as_of), "signup_date"))


def price_subscriptions(contracts: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the plan's ``billing_cycle``, ``mrr``, ``charge_amount`` and ``cycle_days``.

    Contracts with an unknown plan are kept, with nulls in these four columns.
    """
    plan_prices = plans.select(
        "plan_id",
        "billing_cycle",
        col("monthly_price").alias("mrr"),
        billing.cycle_charge("monthly_price").alias("charge_amount"),
        billing.cycle_days().alias("cycle_days"),
    )
    return contracts.join(plan_prices, "plan_id", "left")


def resolve_lifecycle(contracts: DataFrame, as_of: date) -> DataFrame:
    """Derive ``status``, ``end_date`` and ``cancel_reason`` for each contract.

    These replace ``outcome``, ``months_active`` and ``stated_reason``. For an ended contract,
    ``end_date`` is the start date plus the term, capped at ``as_of``, or ``as_of`` if the term is
    null. Expired contracts have ``auto_renew`` set to 0.
    """
    outcome = col("outcome")
    status = (
        when(
            outcome.isin(OUTCOME_CHURNED, OUTCOME_PAYMENT_FAILED_CHURN), billing.CHURNED
        )
        .when(outcome == OUTCOME_EXPIRED, billing.EXPIRED)
        .otherwise(billing.ACTIVE)
    )
    # Cap the day count rather than the date so that an extremely long term cannot overflow.
    term_days = col("months_active").cast("long") * billing.DAYS_PER_MONTH
    days_active = least(term_days, datediff(lit(as_of), "start_date")).try_cast("int")
    end_date = coalesce(date_add("start_date", days_active), lit(as_of))
    reason = when(
        outcome == OUTCOME_PAYMENT_FAILED_CHURN, billing.INVOLUNTARY_REASON
    ).when(outcome == OUTCOME_CHURNED, col("stated_reason"))
    return contracts.withColumns(
        {
            "status": status,
            "end_date": when(status != billing.ACTIVE, end_date),
            "cancel_reason": reason,
            "auto_renew": when(outcome == OUTCOME_EXPIRED, 0).otherwise(
                col("auto_renew")
            ),
        }
    ).drop("outcome", "months_active", "stated_reason")
