"""Queries for the individual billing rules and the end-to-end billing run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from seepmeter.jobs.billing_run import PAYMENT_ID_FORMAT, run_billing
from seepmeter.model import DEFAULT_AS_OF, BillingModel
from seepmeter.operators import assignment, downgrades, intake, invoices, schedules
from seepmeter.plans.staging import new_staging_path
from seepmeter.queries.registry import query
from seepmeter.sources.tables import TableCatalog, read_table, replace_table, table_path

SEED = 42
# Maps each promotion tier's discount rate to the fraction of charges assigned to it.
PROMOTION_WEIGHTS = {
    0.0: 0.72,
    0.10: 0.084,
    0.15: 0.07,
    0.20: 0.056,
    0.25: 0.0336,
    0.30: 0.0224,
    0.50: 0.014,
}


@query
def billing_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Bill new contracts, write the four fact tables, and return totals per subscription."""
    tables = TableCatalog(spark, data_dir)
    return run_billing(
        tables["subscription_intake"],
        tables["plan_changes"],
        tables["charge_attempts"],
        tables["dim_plans"],
        as_of,
        output_dir or new_staging_path(spark, "billing-run"),
    )


@query
def customer_tenure(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each customer's tenure in days since signup."""
    customers = read_table(spark, data_dir, "dim_customers").select(
        "customer_id", "signup_date"
    )
    return intake.customer_tenure(customers, as_of)


@query
def price_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MRR, invoice amount and billing cycle length of each new contract."""
    tables = TableCatalog(spark, data_dir)
    return intake.price_subscriptions(
        tables["subscription_intake"], tables["dim_plans"]
    ).select(
        "subscription_id",
        "plan_id",
        "billing_cycle",
        "mrr",
        "charge_amount",
        "cycle_days",
    )


@query
def resolve_lifecycle(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the status, end date, cancellation reason and auto-renew flag of each new contract."""
    resolved = intake.resolve_lifecycle(
        read_table(spark, data_dir, "subscription_intake"), as_of
    )
    return resolved.select(
        "subscription_id", "status", "end_date", "cancel_reason", "auto_renew"
    )


@query
def downgrade_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lower-tier plans available to each active subscription and their revenue impact."""
    model = BillingModel.from_folder(spark, data_dir)
    return downgrades.downgrade_candidates(model.subscriptions, model.plans)


@query
def pick_downgrade_offer(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Sample one downgrade offer per active subscription, uniformly and deterministically."""
    model = BillingModel.from_folder(spark, data_dir)
    candidates = downgrades.downgrade_candidates(model.subscriptions, model.plans)
    return downgrades.pick_downgrade_offer(candidates, seed)


@query
def price_downgrades(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the requested plan changes that are downgrades, with the old and new MRR."""
    tables = TableCatalog(spark, data_dir)
    return downgrades.price_downgrades(
        tables["plan_changes"], tables["dim_plans"], as_of
    ).select(
        "change_id",
        "subscription_id",
        "downgrade_date",
        "old_plan_id",
        "new_plan_id",
        "old_mrr",
        "new_mrr",
        "mrr_lost",
    )


@query
def apply_downgrades(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the subscription table with each subscription's latest downgrade applied."""
    tables = TableCatalog(spark, data_dir)
    priced = downgrades.price_downgrades(
        tables["plan_changes"], tables["dim_plans"], date.max
    )
    subscriptions = tables["fact_subscriptions"].dropDuplicates(["subscription_id"])
    updated = downgrades.apply_downgrades(subscriptions, priced)
    target_dir = output_dir or new_staging_path(spark, "downgraded")
    return replace_table(
        updated, table_path(target_dir, "updated_subscriptions")
    ).select(
        "subscription_id",
        "plan_id",
        "mrr",
        "current_monthly_value",
        "applied_change_id",
    )


@query
def billing_schedule(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the scheduled billing dates and charge amounts for each subscription."""
    model = BillingModel.from_folder(spark, data_dir)
    terms = model.subscriptions.select(
        "subscription_id", "plan_id", "billing_cycle", "start_date", "end_date"
    ).distinct()
    schedule = schedules.billing_schedule(
        schedules.with_charge_amount(terms, model.plans), as_of
    )
    return schedule.select(
        "subscription_id", "cycle_no", "billing_date", "charge_amount"
    )


@query
def renewal_schedule(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the renewal opportunities for each new contract with a known plan."""
    tables = TableCatalog(spark, data_dir)
    priced = intake.price_subscriptions(
        tables["subscription_intake"], tables["dim_plans"]
    )
    resolved = intake.resolve_lifecycle(priced.where(col("mrr").isNotNull()), as_of)
    return schedules.renewal_schedule(resolved, as_of).select(
        "subscription_id", "renewal_no", "renewal_date", "mrr"
    )


@query
def flag_lapsed_renewals(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return all renewals, marking the final renewals of ended subscriptions as not renewed."""
    model = BillingModel.from_folder(spark, data_dir)
    renewals = model.renewals.select(
        "renewal_id", "subscription_id", "renewal_date", "renewed"
    )
    flagged = schedules.flag_lapsed_renewals(renewals, model.subscriptions, as_of)
    return flagged.select("renewal_id", "subscription_id", "lapsed", "renewed")


@query
def renewal_reminders(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the reminders due 30, 7 and 1 days before each active subscription's next renewal."""
    return schedules.renewal_reminders(
        read_table(spark, data_dir, "fact_subscriptions"), as_of
    )


@query
def price_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the discount and net amount of each charge, rounded to the cent."""
    charges = _distinct_attempts(spark, data_dir, "gross_amount", "discount_pct")
    return invoices.price_invoices(charges).drop("discount_pct")


@query
def classify_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each gateway result to a payment status, clearing failure details on success."""
    gateway_results = _distinct_attempts(
        spark, data_dir, "failed", "gateway_reason", "retry_count", "recovered"
    )
    return invoices.classify_payments(gateway_results).select(
        "attempt_id", "status", "failure_reason", "retry_count", "recovered"
    )


@query
def assign_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive payment IDs to charges, ordered by subscription and charge date."""
    charges = _distinct_attempts(spark, data_dir, "subscription_id", "charge_date")
    order_by = ["subscription_id", asc_nulls_last("charge_date"), "attempt_id"]
    numbered = assignment.assign_ids(
        charges, "payment_id", order_by, *PAYMENT_ID_FORMAT
    )
    return numbered.select("attempt_id", "sequence_no", "payment_id")


@query
def assign_promotion_tiers(
    spark: SparkSession, data_dir: str, *, seed: int = SEED
) -> DataFrame:
    """Deterministically assign each charge a promotion tier, weighted by ``PROMOTION_WEIGHTS``."""
    charges = _distinct_attempts(spark, data_dir)
    return assignment.weighted_assign(
        charges, "promotion_pct", ["attempt_id"], PROMOTION_WEIGHTS, seed
    )


def _distinct_attempts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "charge_attempts")
        .select("attempt_id", *columns)
        .distinct()
    )
