"""Audits for billing gaps and incorrectly priced charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    first,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero
from seepmeter.model import BillingModel
from seepmeter.operators.schedules import cycle_number, cycle_start
from seepmeter.plans.keyed import union_by_name
from seepmeter.plans.skew import KeySkewProfile, SizeAwareLookup


def billing_gap_audit(model: BillingModel) -> DataFrame:
    """Find billing cycles that were ``unbilled``, ``double_billed``, or collected but ``not_due``.

    Cycles are due from the subscription's start date through its end date or ``as_of``, whichever
    is earlier. A payment is assigned to the cycle containing its date, so late billing within a
    cycle is not flagged.
    """
    terms_df = (
        model.subscriptions.where(col("start_date").isNotNull())
        .select(
            "subscription_id",
            "start_date",
            "billing_cycle",
            cycle_number(least("end_date", lit(model.as_of))).alias("last_due"),
        )
        .dropDuplicates(["subscription_id"])
    )
    billed_df = _aggregate_billed_cycles(
        _build_timeline(terms_df, _get_collected_payments(model.payments))
    )
    is_billed = col("cycle").eqNullSafe(col("billed"))
    is_due = col("cycle").between(0, col("last_due"))
    finding = (
        when(is_due & ~is_billed, "unbilled")
        .when(is_due & (col("successes") > 1), "double_billed")
        .when(~is_due & (col("successes") > 0), "not_due")
    )
    return (
        _with_skipped_cycles(billed_df)
        .select(
            "subscription_id",
            cycle_start(col("cycle")).alias("cycle_start"),
            finding.alias("finding"),
            or_zero(when(is_billed, col("successes"))).alias("success_count"),
            or_zero(when(is_billed, col("net"))).alias("net_collected"),
        )
        .where(col("finding").isNotNull())
    )


def charge_price_audit(model: BillingModel) -> DataFrame:
    """Find payments whose amount differs from the price of the plan in effect on the payment date.

    ``shortfall`` is negative if the customer was overcharged.
    """
    prices_df = model.plans.select(
        col("plan_id").alias("plan_in_force"),
        billing.cycle_charge("monthly_price").alias("expected_amount"),
    )
    payments = model.payments.select(
        "payment_id", "subscription_id", "payment_date", "gross_amount"
    ).where(col("payment_date").isNotNull() & col("gross_amount").isNotNull())
    payment_date = col("payment_date")
    is_in_effect = (isnull("since") | (payment_date >= col("since"))) & (
        isnull("until") | (payment_date < col("until"))
    )
    periods_df = _build_plan_periods(model).join(prices_df, "plan_in_force")

    def join_effective_plan(df: DataFrame) -> DataFrame:
        return df.join(periods_df, "subscription_id").where(is_in_effect)

    def join_effective_plan_by_day(df: DataFrame) -> DataFrame:
        """Run the range join for hot keys once per distinct date rather than once per payment."""
        dates_df = df.select("subscription_id", "payment_date").distinct()
        return SizeAwareLookup(join_effective_plan(dates_df), dates_df.columns).join(df)

    return (
        KeySkewProfile(payments, ["subscription_id"])
        .split(payments, ordinary=join_effective_plan, hot=join_effective_plan_by_day)
        .where(col("gross_amount") != col("expected_amount"))
        .select(
            "payment_id",
            "subscription_id",
            "plan_in_force",
            "gross_amount",
            "expected_amount",
        )
        .distinct()
        .withColumn("shortfall", col("expected_amount") - col("gross_amount"))
    )


def _get_collected_payments(payments: DataFrame) -> DataFrame:
    """Return ``successes`` and ``net`` for each payment with a date. Duplicates may remain.

    Payments for hot keys are deduplicated and pre-aggregated by day, which limits each of those
    subscriptions to one row per date.
    """
    dated_df = payments.where(
        col("subscription_id").isNotNull() & col("payment_date").isNotNull()
    ).select(
        "payment_id",
        "subscription_id",
        "payment_date",
        billing.is_success().cast("long").alias("successes"),
        when(billing.is_success(), col("net_amount")).alias("net"),
    )

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy("subscription_id", "payment_date")
            .agg(F.sum("successes").alias("successes"), F.sum("net").alias("net"))
            .withColumn("payment_id", lit(None))
        )

    skew_profile = KeySkewProfile(dated_df, ["subscription_id"])
    return skew_profile.split(dated_df, ordinary=lambda df: df, hot=aggregate_by_day)


def _build_timeline(terms_df: DataFrame, payments: DataFrame) -> DataFrame:
    """Deduplicate payments and forward-fill subscription terms from a null-dated header row.

    A single sort puts the header row first and makes duplicates adjacent, and later windows
    ordered by date reuse it. A join, ``distinct`` or aggregation would each buffer a task's
    payments in memory again.
    """
    dedup_cols = ("payment_date", "payment_id", "successes", "net")
    window = Window.partitionBy("subscription_id").orderBy(*dedup_cols)
    previous_row = struct(*(lag(name).over(window).alias(name) for name in dedup_cols))
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    terms_struct = struct(*terms_df.drop("subscription_id").columns).alias("terms")
    return (
        union_by_name([terms_df.select("subscription_id", terms_struct), payments])
        .withColumns(
            {
                "terms": first("terms").over(running_window),
                "is_copy": col("payment_date").isNotNull()
                & (struct(*dedup_cols) == previous_row),
            }
        )
        .where(col("terms").isNotNull() & ~col("is_copy"))
        .select("subscription_id", "terms.*", "payment_date", "successes", "net")
    )


def _aggregate_billed_cycles(timeline_df: DataFrame) -> DataFrame:
    """Total ``successes`` and ``net`` per ``billed`` cycle, and add the ``next_billed`` cycle.

    Cycle totals are the differences between the running totals at the last row of each cycle,
    which is exact for decimals. The header row is kept, with a null ``billed``.
    """
    date_window = Window.partitionBy("subscription_id").orderBy("payment_date")
    sum_cols = ("successes", "net")
    running_totals = {name: or_zero(F.sum(name).over(date_window)) for name in sum_cols}
    cycle_totals = {name: col(name) - lag(name).over(date_window) for name in sum_cols}
    return (
        timeline_df.withColumn("billed", cycle_number("payment_date"))
        .withColumns(
            {**running_totals, "next_billed": lead("billed").over(date_window)}
        )
        .where(isnull("billed") | ~col("billed").eqNullSafe(col("next_billed")))
        .withColumns(cycle_totals)
    )


def _with_skipped_cycles(billed_df: DataFrame) -> DataFrame:
    """Explode each row into its own ``cycle`` and any due cycles in the gap that follows it.

    This avoids materializing the full billing schedule, which is as large as the payments table.
    """
    gap_start = greatest(col("billed") + 1, lit(0))
    gap_end = least(col("next_billed") - 1, "last_due")
    billed_cycle = array("billed")
    cycles = when(
        gap_start <= gap_end, array_union(billed_cycle, sequence(gap_start, gap_end))
    ).otherwise(billed_cycle)
    return billed_df.withColumn("cycle", explode(cycles))


def _build_plan_periods(model: BillingModel) -> DataFrame:
    """Build the plan history of each known subscription as ``[since, until)`` intervals.

    A null bound means the interval is open-ended. Only the last downgrade of each day takes
    effect, so at most one period starts per day, however many downgrades a subscription has.
    """
    daily_changes_df = (
        model.downgrades.where(col("downgrade_date").isNotNull())
        .groupBy("subscription_id", col("downgrade_date").alias("since"))
        .agg(
            min_by("old_plan_id", "downgrade_id").alias("plan_before"),
            max_by("new_plan_id", "downgrade_id").alias("plan_id"),
        )
    )
    initial_periods_df = model.subscriptions.select(
        "subscription_id", "plan_id"
    ).distinct()
    date_window = Window.partitionBy("subscription_id").orderBy("since")
    # Subscriptions store only the current plan, so the initial plan is the first downgrade's old plan.
    is_before_first_downgrade = isnull("since") & col("until").isNotNull()
    effective_plan = when(is_before_first_downgrade, col("plan_left")).otherwise(
        col("plan_id")
    )
    return (
        union_by_name([initial_periods_df, daily_changes_df])
        .withColumns(
            {
                "until": lead("since").over(date_window),
                "plan_left": lead("plan_before").over(date_window),
                "is_known": first("since").over(date_window).isNull(),
            }
        )
        .where("is_known")
        .select(
            "subscription_id", "since", "until", effective_plan.alias("plan_in_force")
        )
    )
