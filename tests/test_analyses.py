"""Tests for the revenue, retention and collections analyses against hand-computed results."""

import math
from dataclasses import replace
from datetime import date, timedelta

import pytest

from seepmeter.operators import (
    accounts,
    billing_audits,
    dunning,
    history,
    retention,
    revenue,
)
from tests.small_business import PLANS
from tests.support import (
    assert_same_rows,
    make_df,
    make_model,
    make_records,
    collect_rows,
)

SUBSCRIPTION_COLUMNS = "subscription_id customer_id start_date status end_date"


def test_annual_payment_is_fully_recognised_over_one_year(spark):
    payment = make_records(
        "payment_id billing_cycle payment_date status net_amount",
        ("P1", "Annual", "2024-01-22", "Success", 1000),
    )
    monthly_rows = collect_rows(
        revenue.revenue_recognition(make_model(spark, fact_payments=payment * 2))
    )
    assert monthly_rows[:2] == [
        ("2024-01", 1000, 27.4, 972.6),
        ("2024-02", 0, 79.45, 893.15),
    ]
    assert monthly_rows[-1] == ("2025-01", 0, 54.79, 0)


def test_revenue_recognition_prefers_plan_cycle_over_payment_cycle(spark):
    payments = make_records(
        "payment_id plan_id billing_cycle payment_date status net_amount",
        ("P1", "SEED_M", None, "2024-01-22", "Success", 30),
        ("P2", "SEED_M", "monthly ", "2024-01-22", "Success", 60),
        ("P3", "GONE", "Monthly", "2024-01-22", "Success", 90),
    )
    monthly_df = revenue.revenue_recognition(
        make_model(spark, dim_plans=PLANS, fact_payments=payments)
    )
    assert collect_rows(monthly_df) == [
        ("2024-01", 180, 60, 120),
        ("2024-02", 0, 120, 0),
    ]


def test_revenue_retention_ignores_events_after_as_of_date(small):
    # As of 13 February, S2 has not yet downgraded from 99 to 49 and S3 has not yet expired.
    assert_same_rows(
        revenue.revenue_retention(
            replace(small, as_of=date(2024, 2, 13)), days=1
        ).collect(),
        [("Shop", 99, 0, 0, 99, 1), ("Studio", 19, 0, 0, 19, 1)],
    )


def test_revenue_retention_includes_downgrades_and_churn(small):
    # S2 and S3 were active on 12 February; S2 then downgraded from 99 to 49, and S3 expired.
    days = (small.as_of - date(2024, 2, 12)).days
    assert_same_rows(
        revenue.revenue_retention(small, days).collect(),
        [("Shop", 99, 50, 0, 49, 49 / 99), ("Studio", 19, 0, 19, 0, 0)],
    )


def test_churn_rate_divides_by_subscriptions_active_at_month_start(small):
    rates_df = retention.monthly_churn_rate(small).where(
        "segment = 'Shop' AND month <= '2024-03'"
    )
    assert collect_rows(rates_df, "month", "opening_subs", "churn_rate") == [
        ("2024-02", 2, 0.5),
        ("2024-03", 1, 0),
    ]


def test_cohort_retention_counts_distinct_customers_and_allows_reactivation(spark):
    subscriptions = make_records(
        SUBSCRIPTION_COLUMNS,
        ("S1", "C1", "2024-07-05", "Churned", "2024-09-30"),
        ("S2", "C1", "2024-08-01", "Expired", "2024-09-02"),
        ("S3", "C1", "2024-11-30", "Paused", "2024-12-01"),
    )
    customers = make_records(
        "customer_id signup_date", ("C1", "2024-08-20"), ("C2", "2024-08-01")
    )
    model = make_model(spark, fact_subscriptions=subscriptions, dim_customers=customers)
    rates = collect_rows(
        retention.cohort_retention_triangle(model), "months_since", "retention_rate"
    )
    assert rates == [(0, 0.5), (1, 0), (2, 0), (3, 0.5), (4, 0.5)]


def test_survival_curve_censors_active_subscriptions(spark):
    subscriptions = make_records(
        SUBSCRIPTION_COLUMNS,
        ("S1", "C1", "2024-01-01", "Churned", "2024-01-30"),
        ("S2", "C1", "2024-12-15", "Active", None),
        ("S3", "C1", "2024-01-01", "Expired", "2024-03-01"),
        ("S4", "C1", "2024-11-01", "Churned", "2025-01-01"),
    )
    curve_df = retention.survival_curve(
        make_model(spark, fact_subscriptions=subscriptions)
    )
    assert collect_rows(curve_df.drop("segment")) == [
        (0, 4, 1, 0.75),
        (1, 2, 0, 0.75),
        (2, 2, 1, 0.375),
    ]


def test_plan_history_recovers_initial_plan_overwritten_in_snapshot(small):
    versions_df = (
        history.plan_history(small)
        .where("subscription_id = 'S2'")
        .drop("subscription_id")
    )
    assert collect_rows(versions_df) == [
        (1, "TREE_M", 99, "2024-01-15", "2024-02-14", False),
        (2, "BUSH_M", 49, "2024-02-14", None, True),
    ]


def test_billing_gap_audit_detects_each_gap_type(spark):
    (subscription,) = make_records(
        SUBSCRIPTION_COLUMNS, ("S1", "C1", "2024-01-01", "Churned", "2024-04-30")
    )
    payments = make_records(
        "payment_id subscription_id payment_date status net_amount",
        ("P0", "S1", "2023-12-31", "Success", 1),
        ("P1", "S1", "2024-01-30", "Success", 2),
        ("P1", "S1", "2024-01-30", "Success", 2),
        ("P2", "S1", "2024-03-01", "Success", 4),
        ("P3", "S1", "2024-03-02", "Success", 8),
        ("P4", "S1", "2024-03-31", "Failed", 16),
    )
    monthly_subscription = subscription | {"billing_cycle": "Monthly"}
    model = make_model(
        spark, fact_subscriptions=[monthly_subscription], fact_payments=payments
    )
    assert sorted(
        collect_rows(billing_audits.billing_gap_audit(model).drop("subscription_id"))
    ) == [
        ("2023-12-02", "not_due", 1, 1),
        ("2024-01-31", "unbilled", 0, 0),
        ("2024-03-01", "double_billed", 2, 12),
        ("2024-04-30", "unbilled", 0, 0),
    ]


@pytest.mark.parametrize("copies", [2, 20], ids=["ordinary", "hot"])
def test_billing_gap_audit_sums_deduplicated_payments_per_cycle(
    spark, like_a_cluster, copies
):
    subscriptions = make_records(
        "subscription_id billing_cycle start_date end_date",
        ("S1", "Monthly", "2024-01-01", "2024-03-01"),
        ("S2", None, "2023-06-01", None),
        ("S3", "Monthly", None, None),
        ("S4", "Monthly", "2025-01-01", None),
        (None, "Monthly", "2024-12-31", None),
    )
    payments = make_records(
        "payment_id subscription_id payment_date status net_amount",
        ("P1", "S1", "2024-01-01", "Success", "0.10"),
        ("P2", "S1", "2024-01-01", "Success", "0.10"),
        ("P2", "S1", "2024-01-01", "Success", "0.20"),
        ("P3", "S1", "2024-01-30", "Failed", 1),
        (None, "S1", "2024-01-31", None, None),
        ("P4", "S1", None, "Success", 2),
        ("P5", "S1", "2024-03-31", "Success", None),
        ("P6", "S1", "2024-06-01", "Success", -4),
        ("P7", "S3", "2024-01-01", "Success", 8),
        ("P8", "S9", "2024-01-01", "Success", 16),
        ("P9", None, "2024-12-31", "Success", 32),
    )
    model = make_model(
        spark, fact_subscriptions=subscriptions * 2, fact_payments=payments * copies
    )
    assert sorted(collect_rows(billing_audits.billing_gap_audit(model)), key=str) == [
        ("S1", "2024-01-01", "double_billed", 3, 0.4),
        ("S1", "2024-03-01", "unbilled", 0, 0),
        ("S1", "2024-03-31", "not_due", 1, 0),
        ("S1", "2024-05-30", "not_due", 1, -4),
        ("S2", "2023-06-01", "unbilled", 0, 0),
        ("S2", "2024-05-31", "unbilled", 0, 0),
        (None, "2024-12-31", "unbilled", 0, 0),
    ]


def test_downgrade_takes_effect_on_downgrade_date(spark):
    (downgrade,) = make_records(
        "downgrade_id subscription_id downgrade_date old_plan_id new_plan_id",
        ("D1", "S1", "2024-02-14", "TREE_M", "BUSH_M"),
    )
    payments = make_records(
        "payment_id subscription_id payment_date gross_amount",
        ("P1", "S1", "2024-02-13", 49),
        ("P2", "S1", "2024-02-14", 49),
        ("P3", "S1", "2024-02-14", 99),
    )
    model = make_model(
        spark,
        dim_plans=PLANS,
        fact_subscriptions=[{"subscription_id": "S1", "plan_id": "SEED_M"}],
        fact_downgrades=[downgrade],
        fact_payments=payments,
    )
    findings = collect_rows(
        billing_audits.charge_price_audit(model), "payment_id", "shortfall"
    )
    assert dict(findings) == {"P1": 50, "P3": -50}


@pytest.mark.parametrize(("losses", "listed"), [((50, 30, 20), 2), ((50, 29, 21), 3)])
def test_leakage_concentration_stops_at_cumulative_share_threshold(
    spark, losses, listed
):
    downgrades = [
        {"customer_id": f"C{loss}", "mrr_lost": loss} for loss in (*losses, -40)
    ]
    ranked_df = accounts.leakage_concentration(
        make_model(spark, fact_downgrades=downgrades)
    )
    assert (
        sorted(collect_rows(ranked_df, "position", "total_leakage"))
        == [*enumerate(losses, 1)][:listed]
    )


def test_failure_spike_days_flags_only_the_outage_day(spark):
    payments = [
        {
            "payment_id": f"P{day}-{i}",
            "payment_date": date(2024, 3, 1) + timedelta(days=day),
            "status": "Failed" if i < (30 if day == 20 else 4 + day % 3) else "Success",
        }
        for day in range(40)
        for i in range(50)
    ]
    spikes_df = dunning.failure_spike_days(make_df(spark, "fact_payments", payments))
    assert collect_rows(spikes_df, "payment_date", "failed_count") == [
        ("2024-03-21", 30)
    ]


@pytest.mark.parametrize("failures", [1, 50])
def test_zero_failure_baseline_flags_outage_but_not_single_failure(spark, failures):
    payments = [
        {
            "payment_id": f"P{day}-{i}",
            "payment_date": date(2024, 3, 1) + timedelta(days=day),
            "status": "Failed" if day == 30 and i < failures else "Success",
        }
        for day in range(31)
        for i in range(50)
    ]
    spikes = collect_rows(
        dunning.failure_spike_days(make_df(spark, "fact_payments", payments))
    )
    # Score 50 failures and 1,400 successes against the pooled failure rate of 1 in 29.
    z_score = pytest.approx(
        math.sqrt(2 * (50 * math.log(29) + 1400 * math.log(29 / 28)))
    )
    assert spikes == ([("2024-03-31", 50, 50, 0, z_score)] if failures == 50 else [])
