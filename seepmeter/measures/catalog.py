"""Measure definitions.

A *base aggregate* is a sum or count over one fact table, so it is additive across slices. A
*measure* is a formula over base aggregates. Rates and means are therefore correct at every level
of aggregation: the base aggregates are summed first and the division is applied last.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import add_known, ratio, sum_if
from seepmeter.functions.dates import calendar_months_between
from seepmeter.model import BillingModel
from seepmeter.plans.condensing import count_rows

SUBSCRIPTIONS = "fact_subscriptions"
PAYMENTS = "fact_payments"
DOWNGRADES = "fact_downgrades"
RENEWALS = "fact_renewals"

Condition = Callable[[], Column]


@dataclass(frozen=True)
class BaseAggregate:
    """An additive aggregate over one fact table.

    On empty input, a count is 0 and a sum is null. With ``per_id``, the aggregate is computed for
    each fact id and then summed. Rows that share an id are duplicates and fall into the same
    slice, which makes even a distinct count of ids additive.
    """

    fact: str
    aggregate: Callable[[BillingModel], Column]
    is_count: bool = False
    per_id: bool = False


@dataclass(frozen=True)
class Measure:
    """A measure whose ``formula`` takes the base aggregate columns named in ``tallies``."""

    title: str
    tallies: tuple[str, ...]
    formula: Callable[..., Column] = lambda aggregate: aggregate


def _always_true() -> Column:
    return lit(True)


def _sum_aggregate(
    fact: str, column: str, where: Condition = _always_true
) -> BaseAggregate:
    return BaseAggregate(fact, lambda _: sum_if(where(), column))


def _row_count_aggregate(fact: str, where: Condition = _always_true) -> BaseAggregate:
    return BaseAggregate(fact, lambda _: count_rows(where()), is_count=True)


def _distinct_id_aggregate(fact: str, where: Condition = _always_true) -> BaseAggregate:
    return BaseAggregate(
        fact, lambda _: F.max(where().cast("long")), is_count=True, per_id=True
    )


def _is_active_and_priced() -> Column:
    return billing.is_active() & col("mrr").isNotNull()


def _has_started() -> Column:
    return col("start_date").isNotNull()


def _active_margin(model: BillingModel) -> Column:
    return sum_if(billing.is_active(), "mrr") * Decimal(str(model.gross_margin))


def _lifetime_days(model: BillingModel) -> Column:
    return F.sum(datediff(billing.end_date_or_as_of(model.as_of), "start_date"))


def _lifetime_months(model: BillingModel) -> Column:
    return F.sum(
        calendar_months_between("start_date", billing.end_date_or_as_of(model.as_of))
    )


def _lifetime_value(
    margin: Column, priced: Column, months: Column, started: Column
) -> Column:
    return ratio(margin, priced) * ratio(months, started)


def _leakage_share(collected: Column, *losses: Column) -> Column:
    return ratio(add_known(*losses), collected)


BASE_AGGREGATES = {
    "subscription_rows": _row_count_aggregate(SUBSCRIPTIONS),
    "active_rows": _row_count_aggregate(SUBSCRIPTIONS, billing.is_active),
    "churned_rows": _row_count_aggregate(SUBSCRIPTIONS, billing.is_churned),
    "expired_rows": _row_count_aggregate(SUBSCRIPTIONS, billing.is_expired),
    "lost_rows": _row_count_aggregate(SUBSCRIPTIONS, billing.is_lost),
    "priced_rows": _row_count_aggregate(SUBSCRIPTIONS, _is_active_and_priced),
    "started_rows": _row_count_aggregate(SUBSCRIPTIONS, _has_started),
    "subscription_ids": _distinct_id_aggregate(SUBSCRIPTIONS),
    "active_ids": _distinct_id_aggregate(SUBSCRIPTIONS, billing.is_active),
    "active_mrr": _sum_aggregate(SUBSCRIPTIONS, "mrr", billing.is_active),
    "churned_mrr": _sum_aggregate(SUBSCRIPTIONS, "mrr", billing.is_churned),
    "expired_mrr": _sum_aggregate(SUBSCRIPTIONS, "mrr", billing.is_expired),
    "active_margin": BaseAggregate(SUBSCRIPTIONS, _active_margin),
    "lifetime_days": BaseAggregate(SUBSCRIPTIONS, _lifetime_days),
    "lifetime_months": BaseAggregate(SUBSCRIPTIONS, _lifetime_months),
    "payment_rows": _row_count_aggregate(PAYMENTS),
    "failed_rows": _row_count_aggregate(PAYMENTS, billing.is_failed),
    "collected_gross": _sum_aggregate(PAYMENTS, "gross_amount", billing.is_success),
    "collected_discount": _sum_aggregate(
        PAYMENTS, "discount_amount", billing.is_success
    ),
    "collected_net": _sum_aggregate(PAYMENTS, "net_amount", billing.is_success),
    "failed_net": _sum_aggregate(PAYMENTS, "net_amount", billing.is_failed),
    "recovered_net": _sum_aggregate(PAYMENTS, "net_amount", billing.is_recovered),
    "unrecovered_net": _sum_aggregate(PAYMENTS, "net_amount", billing.is_unrecovered),
    "downgrade_rows": _row_count_aggregate(DOWNGRADES),
    "downgraded_mrr": _sum_aggregate(DOWNGRADES, "mrr_lost"),
    "renewal_rows": _row_count_aggregate(RENEWALS),
    "renewed_rows": _row_count_aggregate(RENEWALS, billing.is_renewed),
}

# The five revenue leakage categories, in reporting order, mapped to their base aggregates.
LOSSES = {
    "churn_loss": "churned_mrr",
    "failed_payment_loss": "unrecovered_net",
    "expired_loss": "expired_mrr",
    "downgrade_loss": "downgraded_mrr",
    "discount_loss": "collected_discount",
}
LOSS_AGGREGATES = tuple(LOSSES.values())

MEASURES = {
    "total_revenue": Measure("Revenue collected", ("collected_net",)),
    "mrr": Measure("Monthly recurring revenue", ("active_mrr",)),
    "arr": Measure("Annual recurring revenue", ("active_mrr",), billing.annualised),
    "active_subscribers": Measure("Distinct active subscriptions", ("active_ids",)),
    "total_discounts": Measure(
        "Discounts on collected payments", ("collected_discount",)
    ),
    "failed_payments": Measure("Failed payments", ("failed_rows",)),
    "payment_failure_rate": Measure(
        "Share of payments that failed", ("failed_rows", "payment_rows"), ratio
    ),
    "failed_revenue": Measure("Value of failed payments", ("failed_net",)),
    "recovered_revenue": Measure(
        "Value of failed payments recovered", ("recovered_net",)
    ),
    "unrecovered_revenue": Measure(
        "Value of failed payments still open", ("unrecovered_net",)
    ),
    "recovery_rate": Measure(
        "Share of the failed value recovered", ("recovered_net", "failed_net"), ratio
    ),
    "churned_subscribers": Measure("Cancelled subscriptions", ("churned_rows",)),
    "churned_mrr": Measure("MRR of cancelled subscriptions", ("churned_mrr",)),
    "churn_rate": Measure(
        "Share of subscriptions cancelled or expired",
        ("lost_rows", "subscription_rows"),
        ratio,
    ),
    "expired_subscriptions": Measure("Expired subscriptions", ("expired_rows",)),
    "missed_renewal_mrr": Measure("MRR of expired subscriptions", ("expired_mrr",)),
    "missed_renewal_arr": Measure(
        "ARR of expired subscriptions", ("expired_mrr",), billing.annualised
    ),
    "downgrade_count": Measure("Downgrades", ("downgrade_rows",)),
    "downgrade_mrr": Measure("MRR lost to downgrades", ("downgraded_mrr",)),
    "downgrade_annual_loss": Measure(
        "ARR lost to downgrades", ("downgraded_mrr",), billing.annualised
    ),
    "gross_revenue": Measure(
        "Revenue collected, before discounts", ("collected_gross",)
    ),
    "effective_discount": Measure(
        "Discounts as a share of gross revenue",
        ("collected_discount", "collected_gross"),
        ratio,
    ),
    "retention_rate": Measure(
        "Share of subscriptions still active", ("active_ids", "subscription_ids"), ratio
    ),
    "renewal_rate": Measure(
        "Share of renewal opportunities taken", ("renewed_rows", "renewal_rows"), ratio
    ),
    "arpu": Measure(
        "Mean MRR of an active subscription", ("active_mrr", "priced_rows"), ratio
    ),
    "avg_lifetime_months": Measure(
        "Mean lifetime in calendar months", ("lifetime_months", "started_rows"), ratio
    ),
    "clv": Measure(
        "Customer lifetime value: ARPU times gross margin times mean lifetime",
        ("active_margin", "priced_rows", "lifetime_months", "started_rows"),
        _lifetime_value,
    ),
    "churn_loss": Measure("Leakage through cancellations", ("churned_mrr",)),
    "failed_payment_loss": Measure(
        "Leakage through failed payments", ("unrecovered_net",)
    ),
    "expired_loss": Measure("Leakage through expiry", ("expired_mrr",)),
    "downgrade_loss": Measure("Leakage through downgrades", ("downgraded_mrr",)),
    "discount_loss": Measure("Leakage through discounts", ("collected_discount",)),
    "total_leakage": Measure(
        "The five kinds of leakage together", LOSS_AGGREGATES, add_known
    ),
    "leakage_share_of_revenue": Measure(
        "Leakage as a share of revenue",
        ("collected_net", *LOSS_AGGREGATES),
        _leakage_share,
    ),
}
