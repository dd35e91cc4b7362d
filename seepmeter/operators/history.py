"""Reconstruct the plan history (SCD Type 2) that the subscription snapshot does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, isnull, when

from seepmeter.model import BillingModel
from seepmeter.plans.keyed import union_by_name
from seepmeter.plans.ordering import with_next_row
from seepmeter.plans.skew import KeySkewProfile, skew_join


def plan_history(model: BillingModel) -> DataFrame:
    """Return each subscription's plan and MRR over time as numbered versions.

    Version 1 is valid from the start date and uses the first downgrade's old plan and MRR, if
    there is a downgrade. Each downgrade on or after the start date adds a version, even if
    another follows on the same day. The last version is valid until the end date, if any.
    """
    subscriptions = (
        model.subscriptions.where(col("start_date").isNotNull())
        .select("subscription_id", "start_date", "end_date", "plan_id", "mrr")
        .distinct()
    )
    downgrades = model.downgrades.select(
        "subscription_id",
        "downgrade_id",
        col("downgrade_date").alias("valid_from"),
        col("new_plan_id").alias("plan_id"),
        col("new_mrr").alias("mrr"),
        "old_plan_id",
        "old_mrr",
    )
    later_versions = (
        skew_join(downgrades, subscriptions.drop("plan_id", "mrr"), ["subscription_id"])
        .where(col("valid_from") >= col("start_date"))
        .drop("start_date")
        .distinct()
    )
    # The first version has a null downgrade_id, so it sorts before a downgrade on the start date.
    versions = with_next_row(
        union_by_name(
            [
                subscriptions.withColumnRenamed("start_date", "valid_from"),
                later_versions,
            ]
        ),
        ["valid_from", "old_plan_id", "old_mrr"],
        order_by=["valid_from", "downgrade_id"],
        per=KeySkewProfile(downgrades, ["subscription_id"]),
    )
    is_last = isnull("next")
    needs_backfill = (col("position") == 1) & ~is_last
    end_date = when(col("end_date").isNotNull(), greatest("end_date", "valid_from"))
    return versions.select(
        "subscription_id",
        col("position").cast("int").alias("version"),
        when(needs_backfill, col("next.old_plan_id"))
        .otherwise(col("plan_id"))
        .alias("plan_id"),
        when(needs_backfill, col("next.old_mrr")).otherwise(col("mrr")).alias("mrr"),
        "valid_from",
        coalesce("next.valid_from", end_date).alias("valid_to"),
        is_last.alias("is_last"),
    )
