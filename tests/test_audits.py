"""Tests for the integrity audit, reconciliation and dashboard refresh, which needs valid keys."""

import pytest

from seepmeter.jobs.dashboard import SLICERS, refresh_dashboard
from seepmeter.measures import MEASURES, measures_by_each
from seepmeter.measures.attributes import FACTS
from seepmeter.operators import integrity
from tests import awkward, small_business
from tests.support import assert_same_rows, make_model, make_records, collect_rows


def test_find_violations_reports_offending_rows(spark):
    valid_renewal = small_business.RENEWALS[0]
    orphan = valid_renewal | {
        "renewal_id": "R9",
        "subscription_id": "S9",
        "customer_id": None,
    }
    tables = small_business.TABLES | {
        "fact_renewals": [valid_renewal, orphan, orphan, orphan]
    }
    assert_same_rows(
        integrity.find_violations(make_model(spark, **tables)).collect(),
        [
            ("fact_payments", "unknown_plan", "P8", 1),
            ("fact_renewals", "repeated_id", "R9", 2),
            ("fact_renewals", "unknown_customer", "R9", 3),
            ("fact_renewals", "unknown_subscription", "R9", 3),
        ],
    )


def test_reconciliation_differs_only_by_payment_with_unknown_plan(small):
    differences_df = integrity.report_reconciliation(small).where("difference <> 0")
    assert dict(collect_rows(differences_df, "identity", "difference")) == {
        "failed_count": 1,
        "failed_revenue": 19,
    }


@pytest.mark.parametrize("table", ["dim_customers", "dim_plans"])
def test_dashboard_refresh_fails_on_duplicate_dimension_keys(spark, tmp_path, table):
    tables = small_business.TABLES | {table: small_business.TABLES[table] * 2}
    with pytest.raises(integrity.IntegrityError, match=table):
        refresh_dashboard(make_model(spark, **tables), [], str(tmp_path))
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "facts", [FACTS, ["fact_renewals"], []], ids=["all", "one", "none"]
)
def test_stored_measures_match_single_query_over_all_slicers(
    spark, configure, tmp_path, facts
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = awkward.tables()
    first_customer_id, second_customer_id = (
        row["customer_id"] for row in tables["dim_customers"][:2]
    )
    plan_id = tables["dim_plans"][0]["plan_id"]
    # Synthetic rows: null keys, and one subscription id with several customers, plans and statuses.
    tables["fact_subscriptions"] += make_records(
        "subscription_id customer_id plan_id status mrr",
        ("SX", first_customer_id, plan_id, "Active", 10),
        ("SX", first_customer_id, plan_id, "Churned", 10),
        ("SX", first_customer_id, None, "Active", 20),
        ("SX", second_customer_id, plan_id, "Active", 30),
        *[(None, None, None, "Active", None)] * 2,
    )
    tables["fact_payments"] += [{"status": "Success", "net_amount": 5}]
    tables["fact_renewals"] += [{"renewed": 1}]
    model = make_model(
        spark, **{name: tables[name] for name in ("dim_plans", "dim_customers", *facts)}
    )
    refresh_dashboard(model, [], str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "measures"))
    expected_df = measures_by_each(model, list(MEASURES), SLICERS)
    assert stored_df.dtypes == expected_df.dtypes
    assert_same_rows(stored_df.collect(), expected_df.collect())
