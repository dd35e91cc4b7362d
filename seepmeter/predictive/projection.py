"""Project current monthly subscribers forward with a Markov chain over the monthly plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_distinct,
    element_at,
    isnull,
    lit,
    posexplode,
    when,
)

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero, ratio
from seepmeter.model import BillingModel
from seepmeter.plans.keyed import union_by_name
from seepmeter.plans.ordering import with_next_row
from seepmeter.plans.skew import KeySkewProfile
from seepmeter.plans.staging import checkpoint

PROJECTION_STEPS = 12


def plan_state_projection(
    model: BillingModel, steps: int = PROJECTION_STEPS
) -> DataFrame:
    """Return expected subscribers and MRR per monthly plan, now and after each billing cycle.

    Assumes no new subscribers and treats churn as an absorbing state. The fact tables are read
    once; each step uses a transition table with one row per pair of plans.
    """
    plans = _monthly_plans(model)
    transitions = checkpoint(
        plan_transitions(model).where(col("to_plan_id").isNotNull())
    )
    active_by_plan = model.subscriptions.where(billing.is_active()).groupBy("plan_id")
    # Accumulate each plan's counts in an array so the query plan stays linear instead of branching.
    paths = plans.join(
        active_by_plan.agg(count_distinct("subscription_id").alias("subs")),
        "plan_id",
        "left",
    ).select("plan_id", array(or_zero("subs").cast("double")).alias("path"))
    current_path = F.max(when(col("plan_id") == col("to_plan_id"), col("path")))
    next_count = F.sum(element_at("path", -1) * col("share"))
    for _ in range(steps):
        paths = (
            paths.join(transitions, "plan_id")
            .groupBy("to_plan_id")
            .agg(array_append(current_path, next_count))
            .toDF("plan_id", "path")
        )
    return (
        paths.join(plans, "plan_id")
        .select(
            "plan_id",
            "monthly_price",
            posexplode("path").alias("step", "expected_subs"),
        )
        .withColumn("expected_mrr", col("expected_subs") * col("monthly_price"))
        .drop("monthly_price")
    )


def plan_transitions(model: BillingModel) -> DataFrame:
    """Return the transition probability (``share``) from each monthly plan to each ``to_plan_id``.

    A transition links consecutive renewals of a subscription. The last renewal of a churned
    subscription transitions to a null plan. Every plan has a self-transition row, with a share of
    1 if no transition from that plan was observed.
    """
    plans = _monthly_plans(model).select("plan_id")
    renewals = (
        model.renewals.where(col("renewal_date").isNotNull())
        .join(plans, "plan_id", "left_semi")
        .select("subscription_id", "renewal_date", "renewal_id", "plan_id")
    )
    skew = KeySkewProfile(renewals, ["subscription_id"])
    transitions = with_next_row(
        skew.distinct(renewals), ["plan_id"], ["renewal_date", "renewal_id"], skew
    )
    # Only last renewals need the subscription status, so pre-aggregate the rest before the join.
    transition_counts = transitions.groupBy(
        "plan_id",
        col("next.plan_id").alias("to_plan_id"),
        when(isnull("next"), col("subscription_id")).alias("subscription_id"),
    ).count()
    churned_df = model.subscriptions.where(billing.is_lost()).select(
        "subscription_id", "status"
    )
    observed_df = transition_counts.join(
        churned_df.distinct(), "subscription_id", "left"
    ).where(col("to_plan_id").isNotNull() | billing.is_lost())
    plan_total = F.sum("moves").over(Window.partitionBy("plan_id"))
    return (
        union_by_name([observed_df, plans.withColumn("to_plan_id", col("plan_id"))])
        .groupBy("plan_id", "to_plan_id")
        .agg(or_zero(F.sum("count")).alias("moves"))
        .withColumn("share", coalesce(ratio("moves", plan_total), lit(1.0)))
    )


def _monthly_plans(model: BillingModel) -> DataFrame:
    monthly_plans = model.plans.where(col("billing_cycle") == billing.MONTHLY)
    return monthly_plans.select("plan_id", "monthly_price")
