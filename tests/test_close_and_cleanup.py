"""Tests for the month-end close and model cleanup jobs: metrics, side outputs and reruns."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from seepmeter import BillingModel
from seepmeter.operators.reports import retention_metrics
from seepmeter.queries import QUERIES
from seepmeter.schemas import STAR_TABLES
from seepmeter.sources.csv import read_csv
from tests import small_business
from tests.support import (
    assert_same_rows,
    make_records,
    collect_rows,
    stopped_at,
    write_tables,
)

PAYMENT_EVENTS = make_records(
    "event_id event_time received_at op payment_id status discount_amount net_amount recovered",
    (1, "2025-01-02", "2025-01-02", "upsert", "P1", "Failed", 0, 49, 1),
    (2, "2025-01-03", "2025-01-03", "delete", "P2", None, None, None, None),
    (3, "2025-01-31", "2025-01-31 23:59:59", "upsert", "P9", "Success", 5, 45, 0),
    (4, "2025-01-31", "2025-02-01", "delete", "P9", None, None, None, None),
)
SUBSCRIPTION_EVENTS = make_records(
    "event_id event_time received_at op subscription_id status mrr",
    (1, "2025-01-10", "2025-01-10", "upsert", "S2", "Churned", 49),
    (2, "2025-01-09", "2025-01-20", "upsert", "S2", "Active", 19),
)


def test_close_reconciles_metrics_and_recovers_from_interruption(spark, tmp_path):
    feeds = {
        "payment_feed": PAYMENT_EVENTS * 2,
        "subscription_feed": SUBSCRIPTION_EVENTS,
    }
    duplicates = {"fact_payments": small_business.PAYMENTS * 2}
    input_dir = write_tables(
        tmp_path / "in", small_business.TABLES | duplicates | feeds
    )
    output_dir = tmp_path / "out"

    def read_output(name: str, *columns: str) -> list[tuple]:
        return collect_rows(spark.read.parquet(str(output_dir / name)), *columns)

    with stopped_at(DataFrameWriter, "parquet", call=4):
        QUERIES["month_end_close"](spark, input_dir, output_dir=str(output_dir))
    assert_same_rows(
        QUERIES["month_end_close"](
            spark, input_dir, output_dir=str(output_dir)
        ).collect(),
        [
            ("total_revenue", 2642.95, 45, 84.15, 0, 2603.8),
            ("discount_loss", 39.05, 5, 14.85, 0, 29.2),
            ("failed_payment_loss", 68, 0, 0, -49, 19),
            ("mrr", 257, 0, 0, -49, 208),
            ("churn_loss", 68, 0, 0, 49, 117),
            ("expired_loss", 19, 0, 0, 0, 19),
        ],
    )
    assert sorted(read_output("movements")) == [
        ("P1", "failed_payment_loss", 49, 0),
        ("P2", "discount_loss", 14.85, None),
        ("P2", "total_revenue", 84.15, None),
        ("P9", "discount_loss", None, 5),
        ("P9", "total_revenue", None, 45),
        ("S2", "churn_loss", 0, 49),
        ("S2", "mrr", 49, 0),
    ]
    assert set(read_output("carried_forward/payment_feed.parquet", "event_id")) == {
        (4,)
    }
    assert len(read_output("tables/fact_payments.parquet")) == 8
    closed_model = BillingModel.from_folder(
        spark, str(output_dir / "tables"), as_of=date(2025, 1, 31)
    )
    published_df = read_csv(
        spark, str(output_dir / "reports" / "v_retention_metrics.csv")
    )
    assert_same_rows(published_df.collect(), retention_metrics(closed_model).collect())


def test_next_close_applies_carried_forward_events_and_skips_stale_events(
    spark, tmp_path
):
    columns = "event_id event_time received_at op subscription_id status mrr"
    events = make_records(
        columns,
        (1, "2025-01-10", "2025-01-10", "upsert", "S1", "Churned", 10),
        (2, "2025-01-09", "2025-02-02", "upsert", "S1", "Active", 99),
        (3, "2025-01-20", "2025-01-20", "delete", "S2", None, None),
        (4, "2025-01-31", "2025-02-01", "upsert", "S3", "Active", 35),
    )
    late_events = make_records(
        columns, (5, "2025-01-19", "2025-02-05", "upsert", "S2", "Active", 20)
    )
    snapshot = [
        {"subscription_id": f"S{n}", "status": "Active", "mrr": 10 * n}
        for n in (1, 2, 3)
    ]
    jan_tables = {"fact_subscriptions": snapshot, "subscription_feed": events}
    feb_input_dir = write_tables(
        tmp_path / "second", {"subscription_feed": late_events}
    )
    jan_output_dir = str(tmp_path / "january")
    feb_output_dir = str(tmp_path / "february")
    run_close = partial(QUERIES["month_end_close"], spark)
    run_next_close = partial(
        run_close, feb_input_dir, previous_dir=jan_output_dir, output_dir=feb_output_dir
    )

    run_close(write_tables(tmp_path / "first", jan_tables), output_dir=jan_output_dir)
    with pytest.raises(ValueError, match="no finished close before 2025-02-01"):
        run_next_close()
    bridge = {
        name: amounts
        for name, *amounts in run_next_close(cutoff=date(2025, 3, 1)).collect()
    }
    assert bridge["mrr"] == [30, 0, 0, 5, 35] and bridge["churn_loss"] == [
        10,
        0,
        0,
        0,
        10,
    ]
    applied_df = spark.read.parquet(
        f"{feb_output_dir}/applied/fact_subscriptions.parquet"
    )
    assert dict(collect_rows(applied_df, "subscription_id", "last_event_id")) == {
        "S1": 1,
        "S2": 3,
        "S3": 4,
    }


def test_cleanup_records_changes_and_is_idempotent(spark, tmp_path):
    tables = {
        "dim_customers": make_records(
            "customer_id region",
            ("C1", "île"),
            ("C2", "Île"),
            ("C3", "  "),
            ("C4", "\tîle"),
        ),
        "fact_payments": make_records(
            "payment_id customer_id status",
            *[("P1", "C1", "FAILED")] * 3,
            ("P2", "C9", "Failed "),
            ("P3", "C9", "Failed"),
        ),
    }
    first_run_dir = tmp_path / "once"
    rerun_dir = tmp_path / "twice"
    input_dir = write_tables(tmp_path / "in", tables)
    labels_df = QUERIES["model_cleanup"](
        spark, input_dir, output_dir=str(first_run_dir)
    )
    assert_same_rows(
        collect_rows(
            labels_df.where("column_name IN ('region', 'status')").select(
                labels_df.columns[2:]
            )
        ),
        [("Île", 2, 1), ("\tîle", 1, 0), (None, 2, 1), ("Failed", 3, 2)],
    )
    replacements = collect_rows(
        spark.read.parquet(str(first_run_dir / "replaced_spellings")),
        "spelling",
        "label",
    )
    assert dict(replacements) == {
        "île": "Île",
        "  ": None,
        "FAILED": "Failed",
        "Failed ": "Failed",
    }
    changes = {
        name: counts
        for name, *counts in spark.read.parquet(
            f"{first_run_dir}/row_changes"
        ).collect()
    }
    no_changes = dict.fromkeys(STAR_TABLES, [0, 0])
    assert changes == no_changes | {"dim_customers": [0, 1], "fact_payments": [2, 0]}

    rerun_df = QUERIES["model_cleanup"](
        spark, str(first_run_dir / "tables"), output_dir=str(rerun_dir)
    )
    assert rerun_df.where("mended_count > 0").isEmpty()
    assert_same_rows(
        rerun_df.drop("mended_count").collect(),
        labels_df.drop("mended_count").collect(),
    )


def test_cleanup_keeps_distinct_rows_with_duplicate_or_missing_ids(spark, tmp_path):
    # Synthetic data: IDs that are null, empty, or shared by non-duplicate rows.
    payments = make_records(
        "payment_id customer_id status net_amount",
        *[(None, "C1", "Failed", 1)] * 2,
        (None, "C1", "Failed", 2),
        *[("", "C1", "Failed", 3)] * 2,
        ("P1", "C1", "Failed", 4),
        ("P1", "C1", "Failed", 5),
        ("P2", "C1", "Failed", 6),
        ("P2", "C1", "failed ", 6),
        ("P3", None, None, 7),
    )
    customers = make_records("customer_id region", *[("C1", "East")] * 2)
    input_dir = write_tables(
        tmp_path / "in", {"fact_payments": payments, "dim_customers": customers}
    )
    output_dir = str(tmp_path / "out")
    labels_df = QUERIES["model_cleanup"](spark, input_dir, output_dir=output_dir)
    statuses = collect_rows(
        labels_df.where("column_name = 'status'"), *labels_df.columns[2:]
    )
    assert_same_rows(statuses, [("Failed", 5, 1), (None, 1, 0)])
    cleaned_model = BillingModel.from_folder(spark, f"{output_dir}/tables")
    assert_same_rows(
        collect_rows(cleaned_model.payments, "payment_id", "net_amount"),
        [(None, 1), (None, 2), ("", 3), ("P1", 4), ("P1", 5), ("P2", 6), ("P3", 7)],
    )
    assert_same_rows(
        collect_rows(cleaned_model.customers, "customer_id"), [("C1",), (None,)]
    )
    changes = {
        name: counts
        for name, *counts in spark.read.parquet(f"{output_dir}/row_changes").collect()
    }
    assert changes["fact_payments"] == [3, 0] and changes["dim_customers"] == [1, 1]


def test_cleanup_does_not_duplicate_null_customer(spark, tmp_path):
    tables = {"dim_customers": [{}], "fact_payments": [{"payment_id": "P1"}]}
    input_dir = write_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    labels_df = QUERIES["model_cleanup"](spark, input_dir, output_dir=output_dir)
    assert {row.row_count for row in labels_df.collect()} == {1}
    assert (
        BillingModel.from_folder(spark, f"{output_dir}/tables").customers.count() == 1
    )
    changes_df = spark.read.parquet(f"{output_dir}/row_changes").where(
        "table_name = 'dim_customers'"
    )
    assert collect_rows(changes_df, "copies_dropped", "rows_added") == [(1, 1)]


@pytest.mark.parametrize("name", ["model_cleanup", "month_end_close"])
def test_jobs_refuse_to_overwrite_input_tables(spark, tmp_path, name):
    with pytest.raises(ValueError, match="must lie outside"):
        QUERIES[name](spark, str(tmp_path / "tables"), output_dir=str(tmp_path))
