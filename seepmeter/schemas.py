"""Schemas for the star schema tables, billing inputs and change feeds.

Monetary columns are decimals, so sums are exact and independent of row order.
The first column of every table is its primary key; rows with the same key are duplicates.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)
FRACTION = DecimalType(5, 4)
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields of ``schema``, in the given order."""
    return StructType([schema[name] for name in names])


PLANS = build_schema(
    plan_id=TEXT,
    plan_name=TEXT,
    billing_cycle=TEXT,
    monthly_price=MONEY,
    tier_rank=INT,
)
CUSTOMERS = build_schema(
    customer_id=TEXT,
    signup_date=DATE,
    region=TEXT,
    segment=TEXT,
    acquisition_channel=TEXT,
)
SUBSCRIPTIONS = build_schema(
    subscription_id=TEXT,
    customer_id=TEXT,
    plan_id=TEXT,
    billing_cycle=TEXT,
    start_date=DATE,
    status=TEXT,
    end_date=DATE,
    cancel_reason=TEXT,
    current_monthly_value=MONEY,
    mrr=MONEY,
    auto_renew=INT,
)
PAYMENTS = build_schema(
    payment_id=TEXT,
    subscription_id=TEXT,
    customer_id=TEXT,
    plan_id=TEXT,
    billing_cycle=TEXT,
    payment_date=DATE,
    gross_amount=MONEY,
    discount_pct=FRACTION,
    discount_amount=MONEY,
    net_amount=MONEY,
    status=TEXT,
    failure_reason=TEXT,
    retry_count=INT,
    recovered=INT,
)
DOWNGRADES = build_schema(
    downgrade_id=TEXT,
    subscription_id=TEXT,
    customer_id=TEXT,
    downgrade_date=DATE,
    old_plan_id=TEXT,
    new_plan_id=TEXT,
    old_mrr=MONEY,
    new_mrr=MONEY,
    mrr_lost=MONEY,
)
RENEWALS = build_schema(
    renewal_id=TEXT,
    subscription_id=TEXT,
    customer_id=TEXT,
    renewal_date=DATE,
    plan_id=TEXT,
    renewed=INT,
    mrr=MONEY,
)

INTAKE = build_schema(
    subscription_id=TEXT,
    customer_id=TEXT,
    plan_id=TEXT,
    start_date=DATE,
    outcome=TEXT,
    months_active=INT,
    stated_reason=TEXT,
    auto_renew=INT,
)
PLAN_CHANGES = build_schema(
    change_id=LONG,
    subscription_id=TEXT,
    change_date=DATE,
    old_plan_id=TEXT,
    new_plan_id=TEXT,
)
CHARGE_ATTEMPTS = build_schema(
    attempt_id=LONG,
    subscription_id=TEXT,
    charge_date=DATE,
    gross_amount=MONEY,
    discount_pct=FRACTION,
    failed=BOOLEAN,
    gateway_reason=TEXT,
    retry_count=INT,
    recovered=INT,
)
DISCOUNT_OFFERS = build_schema(
    offer_id=LONG,
    subscription_id=TEXT,
    assignment=TEXT,
    discount_pct=FRACTION,
    stayed=INT,
)

EVENT = build_schema(
    event_id=LONG, event_time=TIMESTAMP_NTZ, received_at=TIMESTAMP_NTZ, op=TEXT
)
PAYMENT_FEED = build_schema(EVENT, PAYMENTS)
SUBSCRIPTION_FEED = build_schema(EVENT, SUBSCRIPTIONS)

CSV_LINES = build_schema(
    line_id=LONG, table_name=TEXT, file_name=TEXT, line_no=INT, raw_line=TEXT
)

STAR_TABLES = {
    "dim_plans": PLANS,
    "dim_customers": CUSTOMERS,
    "fact_subscriptions": SUBSCRIPTIONS,
    "fact_payments": PAYMENTS,
    "fact_downgrades": DOWNGRADES,
    "fact_renewals": RENEWALS,
}
TABLES = {
    **STAR_TABLES,
    "subscription_intake": INTAKE,
    "plan_changes": PLAN_CHANGES,
    "charge_attempts": CHARGE_ATTEMPTS,
    "discount_offers": DISCOUNT_OFFERS,
    "payment_feed": PAYMENT_FEED,
    "subscription_feed": SUBSCRIPTION_FEED,
    "csv_lines": CSV_LINES,
}
