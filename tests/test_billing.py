"""Tests for billing rule boundary conditions and the end-to-end billing run."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, desc, floor, lit

from seepmeter.jobs.billing_run import run_billing
from seepmeter.operators import downgrades, schedules
from seepmeter.operators.assignment import assign_ids, sample_per_group, weighted_assign
from seepmeter.operators.intake import resolve_lifecycle
from seepmeter.queries import QUERIES
from seepmeter.queries.billing import PROMOTION_WEIGHTS
from seepmeter.schemas import STAR_TABLES
from seepmeter.sources.csv import read_csv
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    make_records,
    collect_rows,
)

CHANGE_COLUMNS = "change_id subscription_id change_date old_plan_id new_plan_id"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def count_rows_per_subscription(df) -> dict:
    return dict(df.groupBy("subscription_id").count().collect())


def assert_matches_distribution(observed: Counter, probabilities: dict) -> None:
    assert observed.keys() <= probabilities.keys()
    for label, prob in probabilities.items():
        expected = observed.total() * prob
        assert (
            abs(observed[label] - expected) <= 5 * math.sqrt(expected * (1 - prob)) + 2
        )


def test_billing_schedule_includes_end_date(small):
    schedule_df = schedules.billing_schedule(small.subscriptions, small.as_of)
    assert count_rows_per_subscription(schedule_df) == {
        "S1": 1,
        "S2": 12,
        "S3": 4,
        "S4": 1,
        "S5": 2,
    }


def test_subscriptions_shorter_than_a_cycle_never_renew(small):
    renewals_df = schedules.renewal_schedule(small.subscriptions, small.as_of)
    assert count_rows_per_subscription(renewals_df) == {"S2": 11, "S3": 3, "S5": 1}


def test_last_two_renewals_lapse_when_lifetime_is_multiple_of_cycle(small):
    renewals_df = small.renewals.withColumn("renewed", lit(1))
    flagged_df = schedules.flag_lapsed_renewals(
        renewals_df, small.subscriptions, small.as_of
    )
    assert dict(collect_rows(flagged_df, "renewal_id", "renewed")) == {
        "R1": 1,
        "R2": 0,
        "R3": 0,
        "R4": 1,
    }


def test_very_long_term_is_capped_at_snapshot_date(spark):
    contract = {
        "start_date": "2024-01-01",
        "outcome": "expired",
        "months_active": 2**31 - 1,
    }
    resolved_df = resolve_lifecycle(
        make_df(spark, "subscription_intake", [contract]), date(2024, 6, 1)
    )
    assert collect_rows(resolved_df, "status", "end_date", "auto_renew") == [
        ("Expired", "2024-06-01", 0)
    ]


def test_apply_downgrades_picks_latest_by_uncapped_date_and_is_idempotent(spark, small):
    changes = make_records(
        CHANGE_COLUMNS,
        (1, "S2", "2025-03-01", "TREE_M", "SEED_M"),
        (2, "S2", "2025-02-01", "TREE_M", "BUSH_M"),
        (3, "S2", None, "TREE_M", "BUSH_M"),
    )
    priced_df = downgrades.price_downgrades(
        make_df(spark, "plan_changes", changes), small.plans, small.as_of
    )
    result_df = downgrades.apply_downgrades(small.subscriptions, priced_df)
    changed_df = result_df.where("applied_change_id IS NOT NULL")
    assert collect_rows(changed_df, "subscription_id", "plan_id", "mrr") == [
        ("S2", "SEED_M", 19)
    ]
    assert_same_rows(
        downgrades.apply_downgrades(result_df, priced_df).collect(), result_df.collect()
    )


def test_apply_downgrades_preserves_other_columns(spark, awkward_dir, tmp_path):
    QUERIES["apply_downgrades"](spark, awkward_dir, output_dir=str(tmp_path))
    output_df = spark.read.parquet(str(tmp_path / "updated_subscriptions.parquet"))
    expected_sql = "SELECT DISTINCT * EXCLUDE (plan_id, mrr) FROM fact_subscriptions"
    actual_df = output_df.drop("plan_id", "mrr", "applied_change_id")
    assert_same_rows(
        actual_df.collect(), connect_duckdb(awkward_dir).sql(expected_sql).fetchall()
    )


def test_ids_exceeding_pad_width_are_not_truncated(spark, like_a_cluster):
    numbered_df = assign_ids(spark.range(120), "label", [desc("id")], "N%", 2)
    assert dict(collect_rows(numbered_df, "id", "label")) == {
        n: f"N%{120 - n:02}" for n in range(120)
    }


def test_promotion_tiers_match_weights_overall_and_per_month(spark, folder):
    tiers = dict(QUERIES["assign_promotion_tiers"](spark, folder).collect())
    monthly_attempts = connect_duckdb(folder).sql(
        "SELECT list(DISTINCT attempt_id) FROM charge_attempts GROUP BY last_day(charge_date)"
    )
    monthly_attempts = [attempts for (attempts,) in monthly_attempts.fetchall()]
    assert len(tiers) == sum(map(len, monthly_attempts))
    for attempts in [tiers, *monthly_attempts]:
        assert_matches_distribution(
            Counter(tiers[attempt] for attempt in attempts), PROMOTION_WEIGHTS
        )


def test_offers_are_uniformly_distributed_over_candidates(spark, folder):
    candidates = defaultdict(set)
    offer_counts = defaultdict(Counter)
    candidate_rows = QUERIES["downgrade_candidates"](spark, folder).collect()
    for row in candidate_rows:
        candidates[row.plan_id].add(row.candidate_plan_id)
    offer_rows = QUERIES["pick_downgrade_offer"](spark, folder).collect()
    eligible_ids = {row.subscription_id for row in candidate_rows}
    assert sorted(row.subscription_id for row in offer_rows) == sorted(eligible_ids)
    for row in offer_rows:
        assert row.candidate_count == len(candidates[row.plan_id])
        offer_counts[row.plan_id][row.offer_plan_id] += 1
    for plan, lower_plans in candidates.items():
        assert_matches_distribution(
            offer_counts[plan], dict.fromkeys(lower_plans, 1 / len(lower_plans))
        )


def test_weighted_assign_depends_only_on_key_and_seed(spark):
    def assign_labels(df, seed):
        return set(
            weighted_assign(df, "label", ["id"], {"a": 1, "b": 1}, seed).collect()
        )

    subset_df = spark.range(200)
    full_df = spark.range(400).repartition(7)
    assert assign_labels(subset_df, 1) < assign_labels(full_df, 1)
    assert assign_labels(subset_df, 1) != assign_labels(subset_df, 2)


def test_sample_per_group_depends_only_on_group_and_seed(spark):
    def sample_rows(df, seed):
        grouped_df = df.withColumn("group", floor(col("id") / 4))
        return set(sample_per_group(grouped_df, ["group"], ["id"], seed).collect())

    subset_df = spark.range(200)
    full_df = spark.range(400).repartition(7)
    assert sample_rows(subset_df, 1) < sample_rows(full_df, 1)
    assert sample_rows(subset_df, 1) != sample_rows(subset_df, 2)


def test_billing_run_writes_four_fact_tables_and_overwrites_on_rerun(
    spark, small, tmp_path
):
    intake = make_records(
        "subscription_id customer_id plan_id start_date outcome months_active",
        ("A", "C1", "TREE_M", "2024-01-01", "payment_failed_churn", 3),
        ("B", "C2", "SEED_A", "2024-02-01", "active", 1),
        ("C", "C3", "GONE", "2024-02-01", "active", 1),
        ("D", "C4", "SEED_M", None, "active", 1),
    )
    changes = make_records(
        CHANGE_COLUMNS,
        (1, "A", "2024-02-01", "TREE_M", "SEED_M"),
        (2, "A", "2026-01-01", None, "BUSH_M"),
        (3, "A", "2026-02-01", "TREE_M", "SEED_A"),
    )
    attempts = make_records(
        "attempt_id subscription_id charge_date discount_pct failed gateway_reason",
        (1, "A", "2024-01-01", None, True, "No funds"),
        (2, "A", "2024-01-01", 0.125, False, "Stale"),
        (3, "A", "2024-01-31", None, True, "No funds"),
    )
    inputs = (
        make_df(spark, "subscription_intake", intake),
        make_df(spark, "plan_changes", changes),
        make_df(spark, "charge_attempts", attempts),
        small.plans,
    )
    run_billing(*inputs, date(2030, 1, 1), str(tmp_path))
    totals_df = run_billing(*inputs, date(2024, 12, 31), str(tmp_path))

    def read_output(name, columns):
        df = read_csv(spark, str(tmp_path / f"{name}.csv"), STAR_TABLES.get(name))
        return sorted(collect_rows(df, *columns.split()))

    assert sorted(collect_rows(totals_df)) == [
        ("A", "Churned", "BUSH_M", 4, 196, 3, 42.87),
        ("B", "Active", "SEED_A", 1, 180, 0, 0),
    ]
    assert read_output("set_aside", "subscription_id reason") == [
        ("C", "unknown_plan"),
        ("D", "no_start_date"),
    ]
    assert read_output(
        "fact_subscriptions", "mrr current_monthly_value end_date cancel_reason"
    ) == [
        (15, 15, None, None),
        (49, 99, "2024-03-31", "Payment Failure"),
    ]
    assert read_output(
        "fact_downgrades", "downgrade_id customer_id downgrade_date mrr_lost"
    ) == [("DG00001", "C1", "2024-12-31", 50)]
    assert read_output(
        "fact_payments", "payment_id payment_date net_amount status failure_reason"
    ) == [
        ("PAY0000001", "2024-01-01", 42.87, "Success", None),
        ("PAY0000002", "2024-01-31", 49, "Failed", "No funds"),
        ("PAY0000003", "2024-03-01", 49, None, None),
        ("PAY0000004", "2024-03-31", 49, None, None),
        ("PAY0000005", "2024-02-01", 180, None, None),
    ]
    assert read_output("fact_renewals", "renewal_id renewal_date renewed") == [
        ("RN000001", "2024-01-31", 1),
        ("RN000002", "2024-03-01", 0),
        ("RN000003", "2024-03-31", 0),
    ]
