"""Identify, price and apply plan downgrades."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from seepmeter.functions import billing
from seepmeter.operators.assignment import sample_per_group
from seepmeter.plans.keyed import latest_per_key


def downgrade_candidates(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the lower-tier plans available to each active subscription, with the MRR at risk."""
    return (
        subscriptions.where(billing.is_active())
        .select("subscription_id", col("plan_id").alias("old_plan_id"))
        .distinct()
        .join(_select_plans_with_prefix(plans, "old"), "old_plan_id")
        .join(_select_plans_with_prefix(plans, "new"), _is_downgrade())
        .select(
            "subscription_id",
            col("old_plan_id").alias("plan_id"),
            col("new_plan_id").alias("candidate_plan_id"),
            (col("old_mrr") - col("new_mrr")).alias("mrr_at_risk"),
        )
    )


def pick_downgrade_offer(candidates: DataFrame, seed: int) -> DataFrame:
    """Sample one of each subscription's :func:`downgrade_candidates` uniformly and reproducibly."""
    return sample_per_group(
        candidates, ["subscription_id"], ["candidate_plan_id"], seed
    ).select(
        "subscription_id",
        "plan_id",
        col("group_size").cast("int").alias("candidate_count"),
        col("candidate_plan_id").alias("offer_plan_id"),
    )


def price_downgrades(changes: DataFrame, plans: DataFrame, as_of: date) -> DataFrame:
    """Filter plan changes to downgrades, deduplicate them, and add the old and new MRR.

    ``downgrade_date`` is ``change_date`` capped at ``as_of``.
    """
    is_future_dated = col("change_date") > lit(as_of)
    return (
        changes.join(_select_plans_with_prefix(plans, "old"), "old_plan_id")
        .join(_select_plans_with_prefix(plans, "new"), "new_plan_id")
        .where(_is_downgrade())
        .select(*changes.columns, "old_mrr", "new_mrr")
        .distinct()
        .withColumn("mrr_lost", col("old_mrr") - col("new_mrr"))
        .withColumn(
            "downgrade_date", when(is_future_dated, as_of).otherwise(col("change_date"))
        )
    )


def latest_change(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each subscription's latest change by ``change_date`` (nulls oldest), then ``change_id``."""
    return latest_per_key(
        changes, ["subscription_id", *extra_keys], ["change_date", "change_id"]
    )


def apply_downgrades(subscriptions: DataFrame, downgrades: DataFrame) -> DataFrame:
    """Update each subscription's plan and MRR from its latest priced downgrade.

    ``applied_change_id`` identifies that downgrade. ``current_monthly_value`` keeps the old
    price. The operation is idempotent and expects deduplicated subscriptions.
    """
    latest_df = latest_change(downgrades).select(
        "subscription_id", "change_id", "new_plan_id", "new_mrr"
    )
    return (
        subscriptions.join(latest_df, "subscription_id", "left")
        .withColumns(
            {
                "plan_id": coalesce("new_plan_id", "plan_id"),
                "mrr": coalesce("new_mrr", "mrr"),
                "applied_change_id": col("change_id"),
            }
        )
        .drop("change_id", "new_plan_id", "new_mrr")
    )


def _select_plans_with_prefix(plans: DataFrame, prefix: str) -> DataFrame:
    return plans.select("plan_id", "billing_cycle", "tier_rank", "monthly_price").toDF(
        f"{prefix}_plan_id", f"{prefix}_cycle", f"{prefix}_tier", f"{prefix}_mrr"
    )


def _is_downgrade() -> Column:
    return (col("new_cycle") == col("old_cycle")) & (col("new_tier") < col("old_tier"))
