"""Constants and column expressions for billing statuses, cycles, charges and discounts.

Labels are matched exactly. A difference in case or whitespace creates a distinct label, which the
reports show unchanged and the integrity audit counts. Predicates use the model's column names.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from seepmeter.functions.arithmetic import ColumnOrName, as_column

ACTIVE = "Active"
CHURNED = "Churned"
EXPIRED = "Expired"
SUCCESS, FAILED = "Success", "Failed"
MONTHLY, ANNUAL = "Monthly", "Annual"
INVOLUNTARY_REASON = "Payment Failure"

# Billing cycles are a fixed number of days, not calendar months.
DAYS_PER_MONTH = 30
DAYS_PER_YEAR = 365
MONTHS_PER_YEAR = 12

# Discount band labels, and the inclusive upper bounds of the low and medium bands.
NO_DISCOUNT = "No Discount"
LOW_DISCOUNT = "Low (<=15%)"
MEDIUM_DISCOUNT = "Medium (16-30%)"
HIGH_DISCOUNT = "High (>30%)"
LOW_LIMIT = Decimal("0.15")
MEDIUM_LIMIT = Decimal("0.30")


def is_active() -> Column:
    """True if the subscription is active."""
    return col("status") == ACTIVE


def is_churned() -> Column:
    """True if the subscription was cancelled."""
    return col("status") == CHURNED


def is_expired() -> Column:
    """True if the subscription expired without being renewed."""
    return col("status") == EXPIRED


def is_lost() -> Column:
    """True if the subscription churned or expired."""
    return col("status").isin(CHURNED, EXPIRED)


def churn_date() -> Column:
    """Return ``end_date`` for churned or expired subscriptions, and null for all others."""
    return when(is_lost(), col("end_date"))


def is_churned_by(day: date) -> Column:
    """True if the subscription churned or expired on or before ``day``. False if unknown."""
    return coalesce(churn_date() <= lit(day), lit(False))


def end_date_or_as_of(as_of: date) -> Column:
    """Return the subscription's end date, or ``as_of`` if it is null."""
    return coalesce("end_date", lit(as_of))


def is_success() -> Column:
    """True if the payment succeeded on the first attempt."""
    return col("status") == SUCCESS


def is_failed() -> Column:
    """True if the payment failed, whether or not it was recovered later."""
    return col("status") == FAILED


def is_recovered() -> Column:
    """True if the payment failed but was collected later. It is neither revenue nor leakage."""
    return is_failed() & (col("recovered") == 1)


def is_unrecovered() -> Column:
    """True if the payment failed and is known to be still unpaid."""
    return is_failed() & (col("recovered") == 0)


def is_renewed() -> Column:
    """True if the renewal opportunity resulted in a renewal."""
    return col("renewed") == 1


def annualised(monthly: ColumnOrName) -> Column:
    """Convert a monthly amount to an annual amount."""
    return as_column(monthly) * MONTHS_PER_YEAR


def cycle_days() -> Column:
    """Return the ``billing_cycle`` length in days: 30 if it is monthly, otherwise 365."""
    return when(col("billing_cycle") == MONTHLY, DAYS_PER_MONTH).otherwise(
        DAYS_PER_YEAR
    )


def cycle_charge(monthly_price: ColumnOrName) -> Column:
    """Return the invoice amount: the monthly price, annualised if ``billing_cycle`` is annual."""
    price = as_column(monthly_price)
    return when(col("billing_cycle") == ANNUAL, annualised(price)).otherwise(price)


def discount_amount(gross: ColumnOrName, fraction: ColumnOrName) -> Column:
    """Return the discount, rounded half away from zero to the cent. A null fraction counts as 0."""
    fraction = coalesce(fraction, lit(Decimal(0)))
    return F.round(as_column(gross) * fraction, 2)


def discount_band(fraction: ColumnOrName = "discount_pct") -> Column:
    """Return the first matching discount band. Negative discounts are low and nulls are high."""
    fraction = as_column(fraction)
    return (
        when(fraction == 0, NO_DISCOUNT)
        .when(fraction <= LOW_LIMIT, LOW_DISCOUNT)
        .when(fraction <= MEDIUM_LIMIT, MEDIUM_DISCOUNT)
        .otherwise(HIGH_DISCOUNT)
    )
