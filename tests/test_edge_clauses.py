"""Tests for query edge cases (boundaries, ties, nulls and gaps) against hand-computed values."""

from datetime import date

import pytest

from seepmeter.queries import QUERIES
from tests.small_business import PLANS
from tests.support import assert_same_rows, make_records, collect_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that collects a query's rows over the given tables (others are empty)."""

    def run_query(name: str, options: dict | None = None, **tables) -> list[tuple]:
        return collect_rows(
            QUERIES[name](spark, write_tables(tmp_path, tables), **(options or {}))
        )

    return run_query


def test_involuntary_churn_requires_exact_cancel_reason(run):
    subscriptions = make_records(
        "subscription_id status cancel_reason mrr",
        *[("S1", "Churned", "Payment Failure", None)] * 2,
        ("S2", "Churned", "payment failure", 10),
        ("S3", "Churned", None, 5),
        ("S4", "Expired", "Payment Failure", 99),
    )
    actual = run("involuntary_churn", fact_subscriptions=subscriptions)
    assert_same_rows(actual, [("involuntary", 2, None), ("voluntary", 2, 15)])


def test_tied_segments_share_rank_and_nulls_rank_last(run):
    customers = make_records(
        "customer_id segment", ("A", "Shop"), ("B", "Studio"), ("C", "Mill")
    )
    subscriptions = make_records(
        "subscription_id customer_id status start_date end_date mrr",
        ("S1", "A", "Active", "2024-10-31", None, 50),
        ("S2", "B", "Active", "2024-11-01", None, 100),
        ("S3", "C", "Active", "2024-09-01", None, 10),
        ("S4", "C", "Churned", "2024-03-01", "2024-02-29", 99),
        ("S5", "unknown", "Expired", "2024-01-01", "2024-06-01", 10),
    )
    assert_same_rows(
        run("segment_risk", dim_customers=customers, fact_subscriptions=subscriptions),
        [("Shop", 1, 80, 1, 3), ("Studio", 1, 80, 1, 3), ("Mill", 0.5, 8, 3, 2)]
        + [(None, 0, None, 4, 1)],
    )


def test_tenure_may_be_zero_negative_or_null(run):
    tenure_days = {"2024-01-01": 365, "2024-12-31": 0, "2025-01-02": -2, None: None}
    expected = [
        (f"C{n}", signup, tenure)
        for n, (signup, tenure) in enumerate(tenure_days.items())
    ]
    customers = make_records("customer_id signup_date", *(row[:2] for row in expected))
    assert_same_rows(run("customer_tenure", dim_customers=customers), expected)


def test_reminders_start_on_as_of_date_and_skip_renewals_due_that_day(run):
    subscriptions = make_records(
        "subscription_id status billing_cycle start_date auto_renew mrr",
        *[("S1", "Active", "Monthly", "2024-12-01", 1, 10)] * 2,
        ("S2", "Active", None, "2024-01-05", None, None),
        ("S3", "Churned", "Monthly", "2024-12-20", 0, 10),
    )
    assert_same_rows(
        run("renewal_reminders", fact_subscriptions=subscriptions),
        [
            ("S1", 30, None, "2025-01-30", "2024-12-31", False, 120),
            ("S1", 7, None, "2025-01-30", "2025-01-23", False, 120),
            ("S1", 1, None, "2025-01-30", "2025-01-29", False, 120),
            ("S2", 1, None, "2025-01-04", "2025-01-03", True, None),
        ],
    )


def test_status_mix_groups_by_exact_value_and_excludes_nulls(run):
    statuses = ["Failed", "failed", "Failed", "Failed ", "", None]
    actual = run("status_mix", fact_payments=make_records("status", *zip(statuses)))
    assert actual[0] == ("fact_payments", "Failed", 2)
    assert_same_rows(
        actual[1:], [("fact_payments", s, 1) for s in ("failed", "Failed ", "")]
    )


def test_dunning_worklist_keeps_null_latest_reason_and_breaks_ties_by_id(run):
    subscriptions = make_records(
        "subscription_id customer_id status",
        *((f"S{n}", f"C{n}", "Active") for n in (1, 2, 3)),
        ("S4", "C4", "Churned"),
    )
    payments = make_records(
        "payment_id subscription_id payment_date status recovered net_amount failure_reason",
        *[("P1", "S2", "2024-12-01", "Failed", 0, 20, "Old card")] * 2,
        ("P2", "S2", "2024-12-01", "Failed", 0, None, None),
        ("P3", "S2", None, "Failed", 0, 10, "Undated"),
        ("P4", "S1", None, "Failed", 0, 30, "No funds"),
        ("P5", "S3", "2024-12-01", "Failed", None, 99, "No funds"),
        ("P6", "S4", "2024-12-01", "Failed", 0, 99, "No funds"),
    )
    assert_same_rows(
        run(
            "dunning_worklist", fact_subscriptions=subscriptions, fact_payments=payments
        ),
        [("S1", "C1", 1, 30, None, "No funds", 1), ("S2", "C2", 3, 30, 30, None, 2)],
    )


def test_retry_recovery_treats_null_reason_as_separate_group(run):
    payments = make_records(
        "payment_id status failure_reason retry_count recovered net_amount",
        *[("P1", "Failed", None, 1, 1, 10)] * 2,
        ("P2", "Failed", None, 1, None, 20),
        ("P3", "Failed", None, None, 1, None),
        ("P4", "Failed", "Old card", 1, 0, 40),
        ("P5", "Success", None, 1, 1, 80),
    )
    assert_same_rows(
        run("retry_recovery", fact_payments=payments),
        [(None, 1, 2, 1, 10, 0.5, 2 / 3), (None, None, 1, 1, 0, 1, 2 / 3)]
        + [("Old card", 1, 1, 0, 0, 0, 0)],
    )


def test_failures_before_churn_uses_inclusive_90_day_lookback(run):
    failure_dates = {
        "S0": "2024-06-30",
        "S90": "2024-04-01",
        "S91": "2024-03-31",
        "S-1": "2024-07-01",
    }
    subscriptions = make_records(
        "subscription_id status end_date cancel_reason mrr",
        *(
            (subscription_id, "Churned", "2024-06-30", "Price", 10)
            for subscription_id in failure_dates
        ),
        ("Never", "Churned", "2024-06-30", None, 10),
    )
    payments = make_records(
        "subscription_id payment_date status recovered",
        *(
            (subscription_id, day, "Failed", 0)
            for subscription_id, day in failure_dates.items()
        ),
        ("S0", "2024-06-01", "Failed", 0),
        ("Never", "2024-06-01", "Failed", 1),
    )
    assert_same_rows(
        run(
            "failures_before_churn",
            fact_subscriptions=subscriptions,
            fact_payments=payments,
        ),
        [("Price", 4, 2, 20, 45), (None, 1, 0, 0, None)],
    )


def test_receivables_aging_uses_as_of_date_and_excludes_later_payments(run):
    payment_dates = [
        "2024-07-01",
        "2024-06-30",
        "2024-05-31",
        "2024-05-30",
        "2024-04-01",
        "2024-03-31",
    ]
    payments = make_records(
        "payment_id payment_date status recovered net_amount",
        *(
            (f"P{n}", day, "Failed", 0, 2**n)
            for n, day in enumerate([*payment_dates, None])
        ),
    )
    actual = run(
        "receivables_aging", {"as_of": date(2024, 6, 30)}, fact_payments=payments * 2
    )
    assert {bucket: (count, amount) for _, bucket, count, amount in actual} == {
        "up to 30 days": (2, 2 + 4),
        "up to 60 days": (1, 8),
        "up to 90 days": (1, 16),
        "over 90 days": (1, 32),
        None: (1, 64),
    }


def test_retention_lift_is_null_without_retained_undiscounted_subscriptions(run):
    rows = make_records(
        "subscription_id start_date discount_pct outcome",
        ("S1", "2024-01-05", 0, "Active"),
        ("S2", "2024-01-05", 0, "Churned"),
        ("S3", "2024-01-05", 0.15, "Active"),
        ("S4", "2024-02-05", None, "Active"),
        ("S5", "2024-03-05", 0, "Churned"),
        ("S6", "2024-03-05", 0.3, "Active"),
    )
    payment_fields = {"status": "Success", "payment_date": "2024-04-01"}
    actual = run(
        "discount_retention_lift",
        fact_subscriptions=[row | {"status": row["outcome"]} for row in rows],
        fact_payments=[
            row | payment_fields | {"payment_id": row["subscription_id"]}
            for row in rows
        ],
    )
    assert sorted(actual) == [
        ("2024-01", "Low (<=15%)", 1, 1, 2),
        ("2024-01", "No Discount", 2, 0.5, 1),
        ("2024-02", "High (>30%)", 1, 1, None),
        ("2024-03", "Medium (16-30%)", 1, 1, None),
        ("2024-03", "No Discount", 1, 0, None),
    ]


def test_discount_cap_savings_skips_discounts_at_cap_and_rounds_half_up(run):
    payments = make_records(
        "payment_id customer_id plan_id status gross_amount discount_pct discount_amount",
        *[("P1", "C1", "SEED_M", "Success", 10.10, 0.3, 3.03)] * 2,
        ("P2", "C1", "SEED_A", "Success", 100, 0.5, 20),
        ("P3", "C2", "GONE", "Success", 100, None, 50),
    )
    # At 15%, P1's cap of 1.515 rounds to 1.52. At 30%, P2's discount amount is below its cap.
    assert_same_rows(
        run("discount_cap_savings", dim_plans=PLANS, fact_payments=payments),
        [(15, "Seed", 2, 1, 1.51 + 5), (30, "Seed", 1, 1, -10)]
        + [(15, None, 0, 0, 0), (30, None, 0, 0, 0)],
    )


def test_mrr_bridge_carries_balance_through_month_without_movements(run):
    subscriptions = make_records(
        "subscription_id status start_date end_date current_monthly_value mrr",
        *[("S1", "Churned", "2024-01-10", "2024-04-02", 100, 60)] * 2,
        ("S2", "Active", "2024-01-31", "2024-02-15", 10, 10),
        ("S3", "Expired", None, "2024-04-30", 5, 5),
    )
    downgrades = make_records(
        "downgrade_id downgrade_date mrr_lost", ("D1", "2024-03-01", 40)
    )
    bridge = run(
        "mrr_bridge", fact_subscriptions=subscriptions, fact_downgrades=downgrades
    )
    assert sorted(bridge) == [
        ("2024-01", 0, 110, 0, 0, 0, 110),
        ("2024-02", 110, 0, 0, 0, 0, 110),
        ("2024-03", 110, 0, 40, 0, 0, 70),
        ("2024-04", 70, 0, 0, 60, 5, 5),
    ]


def test_leakage_ledger_includes_inactive_and_unmatched_customers_and_counts_duplicates(
    run,
):
    actual = run(
        "customer_leakage_ledger",
        dim_customers=make_records(
            "customer_id segment", ("C1", "Shop"), ("Idle", "Mill")
        ),
        fact_subscriptions=make_records(
            "customer_id status mrr", ("C1", "Churned", 1), ("C1", "Expired", 2)
        ),
        fact_payments=make_records(
            "payment_id customer_id status recovered discount_amount net_amount",
            *[("P1", "C1", "Success", 0, 4, 100)] * 2,
            ("P2", "C1", "Failed", 0, 50, 16),
            ("P3", "C1", "Failed", 1, 50, 500),
        ),
        fact_downgrades=make_records("customer_id mrr_lost", ("Stranger", 32)),
    )
    assert sorted(actual) == [
        ("C1", "Shop", 200, 1, 16, 2, 0, 8, 27),
        ("Idle", "Mill", 0, 0, 0, 0, 0, 0, 0),
        ("Stranger", None, 0, 0, 0, 0, 32, 0, 32),
    ]


def test_customer_churns_only_when_no_subscription_covers_next_day(run):
    subscriptions = make_records(
        "subscription_id customer_id status start_date end_date cancel_reason"
        " current_monthly_value mrr",
        ("S1", "C1", "Churned", "2024-01-01", "2024-01-31", "Seamless", 1, 1),
        *[("S2", "C1", "Churned", "2024-02-01", "2024-03-10", "Price", 9, 2)] * 2,
        ("S3", "C1", "Expired", "2024-02-20", "2024-03-10", None, 9, 4),
        ("S4", "C1", "Churned", "2024-03-12", "2025-01-01", "Too late", 30, 8),
        ("S5", "C1", "Churned", "2024-03-12", "2024-04-01", "Covered", None, 8),
        ("S6", "C2", "Churned", "2024-05-05", "2024-05-01", "Backwards", 7, None),
        ("S7", "C2", "Active", "2025-01-01", None, None, 7, 7),
        ("S8", "C3", "Active", "2024-01-01", "2024-02-01", None, 7, 7),
    )
    assert sorted(run("customer_winback", fact_subscriptions=subscriptions)) == [
        ("C1", "2024-03-10", "Expired", None, 6, "2024-03-12", 2, 30),
        ("C2", "2024-05-05", "Churned", "Backwards", 0, None, None, None),
    ]
