"""Test reports and dashboard datasets against hand-computed values."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from seepmeter.operators import dashboard, reports
from seepmeter.queries import QUERIES
from tests.support import assert_same_rows, collect_rows


def test_revenue_excludes_recovered_payments(small):
    assert collect_rows(reports.revenue_overview(small)) == [
        (2642.95, 257, 3084, 2, 39.05)
    ]


def test_root_causes_are_sorted_in_reporting_order(small):
    assert collect_rows(reports.leakage_root_cause(small)) == [
        ("Churn Loss", 68),
        ("Failed Payment Loss", 68),
        ("Expired Subscription Loss", 19),
        ("Downgrade Loss", 50),
        ("Discount Loss", 39.05),
    ]


def test_lifetime_value_uses_unrounded_lifetime(small):
    assert collect_rows(reports.retention_metrics(small)) == [
        (2, 3, 5, 40, 50, 128.5, 5.2, 532.5)
    ]


def test_snapshot_date_and_gross_margin_are_configurable(small):
    model = replace(small, as_of=date(2024, 7, 1), gross_margin=Decimal("0.5"))
    # Lifetimes of 1, 168, 90, 122 and 30 days are 2.74 months on average.
    assert collect_rows(
        reports.retention_metrics(model), "avg_lifetime_months", "clv"
    ) == [(2.7, 176.05)]


def test_churn_rate_includes_expired_subscriptions(small):
    assert collect_rows(reports.kpi_summary(small)) == [
        (2642.95, 257, 3084, 2, 40, 50, 532.5, 244.05, 60)
    ]


def test_unknown_plan_is_excluded_only_from_plan_report(small):
    assert collect_rows(reports.failed_payment_by_plan(small)) == [
        ("Bush", "Monthly", 1, 49, 49),
        ("Seed", "Monthly", 1, 17.1, 0),
    ]
    assert collect_rows(reports.failed_payment_reasons(small)) == [
        ("Old card", 2, 68, 66.67),
        ("No funds", 1, 17.1, 33.33),
    ]


def test_months_with_signups_but_no_churn_are_omitted(small):
    assert collect_rows(reports.churn_monthly(small)) == [
        ("2024-02", 1, 49, 1),
        ("2024-07", 1, 19, 0),
    ]


def test_cohorts_count_subscriptions_rather_than_customers(small):
    assert collect_rows(reports.cohort_retention(small)) == [
        ("2024-01", 3, 1, 33.3, 49),
        ("2024-02", 1, 0, 0, 0),
        ("2024-03", 1, 1, 100, 208),
    ]


def test_expiry_and_downgrade_losses_are_annualised(small):
    assert collect_rows(reports.expired_subscriptions(small)) == [
        ("Studio", "West", 1, 19, 228, 90)
    ]
    assert collect_rows(reports.downgrade_analysis(small)) == [
        ("Tree", "Bush", 1, 50, 600)
    ]


def test_effective_discount_is_ratio_of_sums(small):
    assert collect_rows(reports.discount_leakage(small)) == [
        ("Tree", "Low (<=15%)", 1, 99, 14.85, 84.15, 15),
        ("Bush", "Medium (16-30%)", 1, 49, 14.7, 34.3, 30),
        ("Seed", "High (>30%)", 2, 38, 9.5, 28.5, 25),
        ("Forest", "No Discount", 1, 2496, 0, 2496, 0),
    ]


def test_tied_losses_share_a_rank(small):
    shares = dashboard.leakage_share(reports.leakage_root_cause(small))
    assert_same_rows(
        collect_rows(shares, "share_pct", "loss_rank"),
        [(27.9, 1), (27.9, 1), (20.5, 3), (16.0, 4), (7.8, 5)],
    )


def test_waterfall_ends_at_total_leakage(small):
    waterfall = dashboard.leakage_waterfall(reports.leakage_root_cause(small))
    assert collect_rows(waterfall, "running_start", "running_end") == [
        (0, 68),
        (68, 136),
        (136, 155),
        (155, 205),
        (205, 244.05),
    ]


def test_expired_arr_matrix_groups_unlisted_regions_as_other(small):
    matrix = dashboard.expired_arr_matrix(
        reports.expired_subscriptions(small), ["Far & Wide"]
    )
    assert matrix.columns == ["segment", "far_wide", "other_regions"]
    assert collect_rows(matrix) == [("Studio", None, 228)]


def test_top_failure_reasons_breaks_ties_by_code_point_with_nulls_last(spark):
    reasons = spark.sql(
        "VALUES (NULL, 2, 0), ('b', 2, 0), ('Z', 2, 0), ('a', 1, 0)"
    ).toDF("failure_reason", "occurrences", "revenue_at_risk")
    top_reasons = dashboard.top_failure_reasons(reasons)
    assert collect_rows(top_reasons, "position", "failure_reason") == [
        (1, "Z"),
        (2, "b"),
        (3, None),
    ]


def test_register_reports_replaces_existing_views(spark, small, empty_dir):
    QUERIES["report_views_query"](spark, empty_dir)
    reports.register_reports(small)
    assert spark.table("fact_payments").count() == 8
    for report in reports.REPORTS:
        assert collect_rows(spark.table(report.view)) == collect_rows(
            report.build(small)
        )


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("failed_payments", "month", False),
        ("churn_monthly", "month", False),
        ("revenue_trend", "month", False),
        ("cohort_retention", "cohort_month", False),
        ("failed_payment_by_plan", "failed_revenue", True),
        ("failed_payment_reasons", "occurrences", True),
        ("churn_reasons", "churned_customers", True),
        ("expired_subscriptions", "missed_mrr", True),
        ("downgrade_analysis", "monthly_mrr_lost", True),
        ("discount_leakage", "discount_given", True),
    ],
)
def test_report_sort_order(
    spark, like_a_cluster, awkward_dir, name, column, descending
):
    rows = QUERIES[name](spark, awkward_dir).collect()
    values = [row[column] for row in rows if row[column] is not None]
    assert values == sorted(values, reverse=descending)
