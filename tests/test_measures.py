import pytest
from pyspark.sql import functions as F

from seepmeter import BillingModel
from seepmeter.measures import (
    MEASURES,
    MeasureError,
    measures_by,
    measures_by_each,
    measures_with_subtotals,
)
from seepmeter.measures.attributes import CUSTOMER_ATTRIBUTES, PLAN_ATTRIBUTES
from seepmeter.queries import QUERIES
from tests import small_business
from tests.support import assert_same_rows, make_model, physical_plan, collect_rows

ALL_MEASURES = list(MEASURES)


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return BillingModel.from_folder(spark, awkward_dir)


def test_all_measures_match_hand_computed_values(small):
    totals = dict(zip(ALL_MEASURES, collect_rows(measures_by(small, ALL_MEASURES))[0]))
    assert totals == pytest.approx(
        {
            "total_revenue": 2642.95,
            "mrr": 257,
            "arr": 3084,
            "active_subscribers": 2,
            "total_discounts": 39.05,
            "failed_payments": 3,
            "payment_failure_rate": 3 / 8,
            "failed_revenue": 85.1,
            "recovered_revenue": 17.1,
            "unrecovered_revenue": 68,
            "recovery_rate": 17.1 / 85.1,
            "churned_subscribers": 2,
            "churned_mrr": 68,
            "churn_rate": 0.6,
            "expired_subscriptions": 1,
            "missed_renewal_mrr": 19,
            "missed_renewal_arr": 228,
            "downgrade_count": 1,
            "downgrade_mrr": 50,
            "downgrade_annual_loss": 600,
            "gross_revenue": 2682,
            "effective_discount": 39.05 / 2682,
            "retention_rate": 0.4,
            "renewal_rate": 0.5,
            "arpu": 128.5,
            "avg_lifetime_months": 5,
            "clv": 514,
            "churn_loss": 68,
            "failed_payment_loss": 68,
            "expired_loss": 19,
            "downgrade_loss": 50,
            "discount_loss": 39.05,
            "total_leakage": 244.05,
            "leakage_share_of_revenue": 244.05 / 2642.95,
        }
    )


def test_duplicate_subscription_affects_sums_but_not_distinct_counts(spark):
    subscriptions = small_business.SUBSCRIPTIONS
    model = make_model(spark, fact_subscriptions=[*subscriptions, subscriptions[1]])
    result = measures_by(model, ["mrr", "active_subscribers", "retention_rate"])
    assert collect_rows(result) == [(306, 2, 0.4)]


def test_group_missing_from_fact_table_has_zero_counts_and_null_sums(small):
    result = measures_by(
        small, ["downgrade_count", "downgrade_mrr", "renewal_rate"], ["region"]
    )
    assert_same_rows(result.collect(), [("East", 1, 50, 1.0), ("West", 0, None, 1 / 3)])


def test_downgrades_are_attributed_to_previous_plan(small):
    assert collect_rows(measures_by(small, ["downgrade_mrr"], ["plan_name"])) == [
        ("Tree", 50)
    ]


@pytest.mark.parametrize("attribute", [*CUSTOMER_ATTRIBUTES, *PLAN_ATTRIBUTES])
def test_additive_measures_sum_to_grand_total(awkward, attribute):
    measures = ["total_revenue", "active_subscribers", "total_leakage"]
    grouped_df = measures_by(awkward, measures, [attribute])
    assert collect_rows(grouped_df.agg(*map(F.sum, measures))) == collect_rows(
        measures_by(awkward, measures)
    )


def test_filtered_measures_match_corresponding_group(awkward):
    filtered_df = measures_by(
        awkward, ALL_MEASURES, where={"segment": "Solo", "billing_cycle": "Annual"}
    )
    grouped_df = measures_by(awkward, ALL_MEASURES, ["segment", "billing_cycle"])
    expected_df = grouped_df.where("segment = 'Solo' AND billing_cycle = 'Annual'")
    assert collect_rows(filtered_df) == collect_rows(expected_df, *ALL_MEASURES)


@pytest.mark.parametrize(
    ("where", "failures"),
    [
        ({"tier_rank": lambda tier: tier >= 1}, 2),
        ({"month": ["2024-01", "2024-07"]}, 2),
        ({"signup_month": "2024-02"}, 1),
        ({"acquisition_channel": None}, 3),
        ({"failure_reason": {"No funds", None}}, 1),
        ({"region": []}, 0),
    ],
)
def test_supported_filter_types(small, where, failures):
    assert collect_rows(measures_by(small, ["failed_payments"], where=where)) == [
        (failures,)
    ]


def test_measures_can_be_grouped_by_attributes_of_same_fact_table(small):
    result = measures_by(
        small, ["failed_payments"], ["discount_band"], {"region": "West"}
    )
    assert_same_rows(
        result.collect(), [("No Discount", 0), ("Low (<=15%)", 1), ("High (>30%)", 0)]
    )


def test_subtotals_and_measures_by_each_match_measures_by(awkward):
    expected = measures_by(awkward, ALL_MEASURES, ["region"]).collect()
    subtotals = measures_with_subtotals(awkward, ALL_MEASURES, ["region", "plan_name"])
    slices = measures_by_each(awkward, ALL_MEASURES, ["region", "plan_name"])
    assert_same_rows(
        collect_rows(subtotals.where("rolled_up = 1"), "region", *ALL_MEASURES),
        expected,
    )
    assert_same_rows(
        collect_rows(slices.where("slice_by = 'region'"), "slice_value", *ALL_MEASURES),
        expected,
    )


@pytest.mark.parametrize(
    ("request_", "complaint"),
    [
        ({"names": []}, "at least one"),
        ({"names": ["profit"]}, "unknown measure"),
        ({"names": ["mrr", "mrr"]}, "more than once"),
        ({"by": ["region", "region"]}, "more than once"),
        ({"by": ["colour"]}, "unknown attribute"),
        ({"names": ["mrr"], "by": ["status"]}, "ambiguous"),
        ({"names": ["failed_revenue"], "where": {"recovered": 1}}, "ambiguous"),
        ({"names": ["total_leakage"], "by": ["month"]}, "ambiguous"),
        ({"names": ["mrr"], "where": {"failure_reason": "No funds"}}, "ambiguous"),
    ],
)
def test_invalid_or_ambiguous_requests_are_rejected(
    spark, small_dir, request_, complaint
):
    with pytest.raises(MeasureError, match=complaint):
        QUERIES["adhoc_measure_request"](spark, small_dir, **request_)


def test_request_scans_only_required_tables_once(small):
    assert (
        physical_plan(measures_by(small, ALL_MEASURES, ["region", "plan_name"])).count(
            "FileScan"
        )
        == 6
    )
    assert (
        physical_plan(measures_by(small, ["mrr", "churn_rate", "clv"])).count(
            "FileScan"
        )
        == 1
    )
