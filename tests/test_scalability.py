"""Check physical plans for scalability problems that small test datasets would not reveal."""

import re
from inspect import signature
from itertools import takewhile

import pytest

from seepmeter import BillingModel
from seepmeter.operators.arrears import (
    granted_renewals,
    payment_attempts,
    unpaid_renewals,
)
from seepmeter.plans import skew, staging
from seepmeter.queries import QUERIES
from tests.support import physical_plan, recorded_plans, downstream_operators

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "output_dir" not in signature(query).parameters
]
FORBIDDEN_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture
def one_action_at_a_time(monkeypatch) -> None:
    """Run Spark actions serially so that plans captured from stdout do not interleave."""
    monkeypatch.setattr(staging, "CONCURRENT_ACTIONS", 1)


def get_query_plan(spark, data_dir: str, query_name: str) -> str:
    return physical_plan(QUERIES[query_name](spark, data_dir))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_dir, name):
    assert not FORBIDDEN_OPERATORS.search(get_query_plan(spark, small_dir, name))


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("kpi_summary", 4),
        ("leakage_root_cause", 3),
        ("churn_monthly", 1),
        ("measure_subtotals", 6),
    ],
)
def test_each_table_is_scanned_once(spark, small_dir, name, scans):
    assert get_query_plan(spark, small_dir, name).count("FileScan") == scans


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, configure, small_dir):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_query_plan(spark, small_dir, "revenue_trend")
    assert "EqualTo(status,Success)" in plan
    assert "struct<payment_date:date,net_amount:decimal(18,2),status:string>" in plan


@pytest.mark.parametrize("name", ["billing_gap_audit", "charge_price_audit"])
def test_payments_are_shuffled_once_without_hot_keys(
    spark, like_a_cluster, small_dir, name
):
    (operators,) = downstream_operators(
        get_query_plan(spark, small_dir, name), r"parquet \[payment_id"
    )
    assert sum(op.startswith("Exchange") for op in operators) == 1


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_gap_audit_buffers_payments_once(spark, like_a_cluster, request, folder):
    plan = get_query_plan(spark, request.getfixturevalue(folder), "billing_gap_audit")
    non_skewed_operators = next(downstream_operators(plan, r"parquet \[payment_id"))
    operator_names = [re.match(r"\w+", op).group() for op in non_skewed_operators]
    assert [
        name for name in operator_names if re.search("Sort|Aggregate|Join", name)
    ] == ["Sort"]


@pytest.mark.parametrize("name", ["discount_measures", "approx_paying_customers"])
def test_month_slices_shuffle_only_non_skewed_payments_once_before_join(
    spark, like_a_cluster, monkeypatch, sample_dir, name
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    with recorded_plans(spark) as plans:
        plans.append(get_query_plan(spark, sample_dir, name))
    shuffle_counts = []
    for operators in downstream_operators(
        "\n".join(plans), r"FileScan parquet \[\S*payment_date"
    ):
        pre_join_operators = takewhile(lambda op: "Join" not in op, operators)
        shuffle_counts.append(
            sum(op.startswith("Exchange") for op in pre_join_operators)
        )
    assert sorted(shuffle_counts) == [0, 1]


def test_cleanup_shuffles_fact_ids_instead_of_full_rows(
    spark, configure, one_action_at_a_time, awkward_dir, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)
    with recorded_plans(spark) as plans:
        QUERIES["model_cleanup"](spark, awkward_dir, output_dir=str(tmp_path))
    scans = downstream_operators("\n".join(plans), re.escape(f"{awkward_dir}/fact_"))
    shuffles = [
        op for operators in scans for op in operators if op.startswith("Exchange")
    ]
    shuffle_keys = set(re.findall(r"(\w+)#", " ".join(shuffles)))
    assert {key for key in shuffle_keys if not key.endswith("_id")} == {
        "column_name",
        "spelling",
    }


def test_dashboard_does_not_reshuffle_facts_for_customer_join(
    spark, like_a_cluster, configure, one_action_at_a_time, small_dir, tmp_path
):
    # Disable AQE because an adaptive plan only shows exchange reuse after execution.
    configure("spark.sql.adaptive.enabled", False)
    with recorded_plans(spark) as plans:
        QUERIES["dashboard_refresh"](spark, small_dir, output_dir=str(tmp_path))
    plans = "\n".join(plans)
    shuffle_counts = {}
    for column in ("net_amount", "renewed", "mrr_lost"):
        (operators,) = downstream_operators(
            plans, rf"FileScan parquet \[customer_id\S*{column}"
        )
        pre_join_operators = takewhile(lambda op: "Join" not in op, operators)
        shuffle_counts[column] = sum(
            op.startswith("Exchange") for op in pre_join_operators
        )
    assert set(shuffle_counts.values()) == {1}
    assert plans.count("FileScan parquet [subscription_id") == 1


def test_hot_subscription_days_are_not_broadcast_above_threshold(
    spark, like_a_cluster, awkward_dir
):
    model = BillingModel.from_folder(spark, awkward_dir)
    unpaid_df = unpaid_renewals(
        granted_renewals(model.renewals), payment_attempts(model.payments)
    )
    for plan in physical_plan(unpaid_df), get_query_plan(
        spark, awkward_dir, "charge_price_audit"
    ):
        assert "SortMergeJoin" in plan and "Union" in plan
        assert "Broadcast" not in plan
