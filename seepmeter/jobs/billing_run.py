"""Build the four fact tables from new contracts, plan change requests and gateway results."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, when

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero, sum_if
from seepmeter.operators.assignment import assign_ids, formatted_id
from seepmeter.operators.downgrades import (
    apply_downgrades,
    latest_change,
    price_downgrades,
)
from seepmeter.operators.intake import price_subscriptions, resolve_lifecycle
from seepmeter.operators.invoices import classify_payments, price_invoices
from seepmeter.operators.schedules import (
    billing_schedule,
    lapse_start_date,
    last_billed_cycle,
    renewal_schedule,
    with_charge_amount,
)
from seepmeter.plans.keyed import latest_per_key
from seepmeter.plans.ordering import with_running_sums
from seepmeter.plans.staging import checkpoint, run_concurrently
from seepmeter.schemas import STAR_TABLES
from seepmeter.sources.csv import write_csv

# The prefix and number of digits for each id type.
PAYMENT_ID_FORMAT = ("PAY", 7)
RENEWAL_ID_FORMAT = ("RN", 6)
DOWNGRADE_ID_FORMAT = ("DG", 5)


def run_billing(
    intake: DataFrame,
    changes: DataFrame,
    attempts: DataFrame,
    plans: DataFrame,
    horizon: date,
    output_dir: str,
) -> DataFrame:
    """Bill the contracts through ``horizon`` and return the totals per subscription.

    The four fact tables are written to ``output_dir`` as CSV, overwriting any previous run.
    Unbillable contracts are written to ``set_aside.csv`` with a rejection reason. Downgrades are
    applied before billing, so all invoices of a subscription use the price of its final plan.
    """
    contracts = price_subscriptions(intake, plans).withColumn(
        "reason",
        when(isnull("start_date"), "no_start_date").when(isnull("mrr"), "unknown_plan"),
    )
    rejected = contracts.where(col("reason").isNotNull()).select(
        *intake.columns, "reason"
    )
    valid_contracts = (
        resolve_lifecycle(contracts.where(isnull("reason")), horizon)
        .withColumn("current_monthly_value", col("mrr"))
        .select(*STAR_TABLES["fact_subscriptions"].names)
    )
    downgrades, with_offsets = run_concurrently(
        intake.sparkSession,
        [
            lambda: _get_latest_downgrades(valid_contracts, changes, plans, horizon),
            lambda: _with_id_offsets(valid_contracts, horizon),
        ],
    )
    subscriptions = checkpoint(apply_downgrades(with_offsets, downgrades))
    payments = checkpoint(_payments(subscriptions, attempts, plans, horizon))
    facts = {
        "fact_subscriptions": subscriptions,
        "fact_downgrades": downgrades,
        "fact_payments": payments,
        "fact_renewals": _renewals(subscriptions, horizon),
    }
    outputs = {name: df.select(*STAR_TABLES[name].names) for name, df in facts.items()}
    outputs["set_aside"] = rejected
    run_concurrently(
        intake.sparkSession,
        (
            partial(write_csv, df, f"{output_dir}/{name}.csv")
            for name, df in outputs.items()
        ),
    )
    return _totals(subscriptions, payments)


def _get_latest_downgrades(
    contracts: DataFrame, changes: DataFrame, plans: DataFrame, horizon: date
) -> DataFrame:
    """Return each contract's latest dated change to a plan below its original plan."""
    # Only the latest request per target plan can matter, which bounds the rows per contract.
    requests = latest_change(
        changes.where(col("change_date").isNotNull())
        .join(
            plans.select(col("plan_id").alias("new_plan_id")),
            "new_plan_id",
            "left_semi",
        )
        .drop("old_plan_id"),
        "new_plan_id",
    )
    old_plans = contracts.select(
        "subscription_id", "customer_id", col("plan_id").alias("old_plan_id")
    )
    priced = price_downgrades(
        requests.join(old_plans, "subscription_id"), plans, horizon
    )
    return assign_ids(
        latest_change(priced), "downgrade_id", ["subscription_id"], *DOWNGRADE_ID_FORMAT
    )


def _with_id_offsets(contracts: DataFrame, horizon: date) -> DataFrame:
    """Add the cumulative invoice and renewal counts of all contracts with lower ids.

    Ids are ordered by subscription and date, so these offsets number both fact tables without
    sorting either.
    """
    counts = {
        "invoices_before": greatest(last_billed_cycle(horizon) + 1, lit(0)),
        "renewals_before": greatest(last_billed_cycle(horizon), lit(0)),
    }
    totals = with_running_sums(contracts, counts, ["subscription_id"])
    return totals.withColumns(
        {name: col(name) - count for name, count in counts.items()}
    )


def _payments(
    subscriptions: DataFrame, attempts: DataFrame, plans: DataFrame, horizon: date
) -> DataFrame:
    """Build one payment per invoice, joined to the last attempt on its charge date, if any."""
    join_keys = ["subscription_id", "charge_date"]
    latest_attempts = latest_per_key(
        attempts.drop("gross_amount"), join_keys, ["attempt_id"]
    )
    payment_number = col("invoices_before") + col("cycle_no") + 1
    invoices = billing_schedule(
        with_charge_amount(subscriptions, plans), horizon
    ).select(
        formatted_id(payment_number, *PAYMENT_ID_FORMAT).alias("payment_id"),
        "subscription_id",
        "customer_id",
        "plan_id",
        "billing_cycle",
        col("billing_date").alias("charge_date"),
        col("charge_amount").alias("gross_amount"),
    )
    return (
        invoices.join(latest_attempts, join_keys, "left")
        .fillna({"discount_pct": 0})
        .transform(price_invoices)
        .transform(classify_payments)
        .withColumnRenamed("charge_date", "payment_date")
    )


def _renewals(subscriptions: DataFrame, horizon: date) -> DataFrame:
    renewed = when(col("renewal_date") >= lapse_start_date(horizon), 0).otherwise(1)
    renewal_id = formatted_id(
        col("renewals_before") + col("renewal_no"), *RENEWAL_ID_FORMAT
    )
    renewals = renewal_schedule(subscriptions, horizon)
    return renewals.withColumns({"renewal_id": renewal_id, "renewed": renewed})


def _totals(subscriptions: DataFrame, payments: DataFrame) -> DataFrame:
    payment_totals = payments.groupBy("subscription_id").agg(
        F.count("*").alias("invoices"),
        F.sum("gross_amount").alias("gross"),
        sum_if(billing.is_success(), "net_amount").alias("net"),
    )
    return subscriptions.join(payment_totals, "subscription_id", "left").select(
        "subscription_id",
        "status",
        "plan_id",
        or_zero("invoices").alias("invoice_count"),
        or_zero("gross").alias("gross_billed"),
        or_zero(col("invoices") - 1).alias("renewal_count"),
        or_zero("net").alias("net_collected"),
    )
