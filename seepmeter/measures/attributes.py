"""Dimension attributes for slicing and filtering measures."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from seepmeter.functions.billing import discount_band
from seepmeter.functions.dates import month_label, month_start
from seepmeter.measures.catalog import DOWNGRADES, PAYMENTS, RENEWALS, SUBSCRIPTIONS


@dataclass(frozen=True)
class Attribute:
    """A dimension attribute: ``bucket`` derives a column's grouping key and ``label`` formats it.

    ``is_period`` marks day and month attributes, where a customer has about one row per value.
    """

    column: str
    bucket: Callable[[str], Column] = col
    label: Callable[[Column], Column] = lambda bucket: bucket
    is_period: bool = False

    def grouping(self) -> Column:
        """Return the grouping key expression."""
        return self.bucket(self.column)

    def value(self) -> Column:
        """Return the display value that callers see and filter on."""
        return self.label(self.grouping())


@dataclass(frozen=True)
class Fact:
    """A fact table's id column, foreign key to the plan dimension and fact-specific attributes."""

    id_column: str
    plan_column: str
    attributes: Mapping[str, Attribute]


def _column_attributes(*columns: str) -> dict[str, Attribute]:
    return {column: Attribute(column) for column in columns}


def _month(column: str) -> Attribute:
    return Attribute(column, month_start, month_label, is_period=True)


def _date_attributes(column: str) -> dict[str, Attribute]:
    return {column: Attribute(column, is_period=True), "month": _month(column)}


CUSTOMER_ATTRIBUTES = {
    **_column_attributes(
        "customer_id", "region", "segment", "acquisition_channel", "signup_date"
    ),
    "signup_month": _month("signup_date"),
}
PLAN_ATTRIBUTES = _column_attributes(
    "plan_id", "plan_name", "billing_cycle", "tier_rank", "monthly_price"
)

FACTS = {
    SUBSCRIPTIONS: Fact(
        "subscription_id",
        "plan_id",
        {
            **_column_attributes("cancel_reason", "auto_renew"),
            "start_month": _month("start_date"),
            "end_month": _month("end_date"),
        },
    ),
    PAYMENTS: Fact(
        "payment_id",
        "plan_id",
        {
            **_date_attributes("payment_date"),
            **_column_attributes("failure_reason", "retry_count"),
            "discount_band": Attribute("discount_pct", discount_band),
        },
    ),
    # A downgrade is attributed to the previous plan.
    DOWNGRADES: Fact(
        "downgrade_id",
        "old_plan_id",
        {**_date_attributes("downgrade_date"), **_column_attributes("new_plan_id")},
    ),
    RENEWALS: Fact("renewal_id", "plan_id", _date_attributes("renewal_date")),
}

# The measures already filter on these columns, so slicing by them is meaningless
# (e.g. revenue of failed payments).
RESERVED_COLUMNS = ("status", "recovered", "renewed")
