"""Check that streams match batch results across batch splits, reordering, duplicates and restarts."""

import pytest
from pyspark.sql import DataFrameWriter

from seepmeter.queries import QUERIES, plain_sql
from seepmeter.sources.tables import read_table, stream_table
from seepmeter.streaming.failure_monitor import FailureMonitor
from seepmeter.streaming.failure_streaks import FailureStreakJob
from seepmeter.streaming.renewal_match import RenewalMatchJob
from seepmeter.streaming.subscription_state import SubscriptionStateJob
from tests import awkward
from tests.support import (
    append_table_file,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_records,
    collect_rows,
    stopped_at,
    write_tables,
)

STREAMED_TABLES = {
    "stream_payment_ingest": ["payment_feed"],
    "stream_subscription_state": ["subscription_feed"],
    "stream_failure_monitor": ["payment_feed"],
    "stream_leakage_by_segment": ["fact_payments"],
    "stream_failure_streaks": ["fact_payments"],
    "stream_renewal_payment_match": ["fact_renewals", "fact_payments"],
}
PAYMENT_COLUMNS = "payment_id subscription_id payment_date status recovered net_amount"


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_stream_recovers_from_mid_batch_and_pre_commit_failures(
    spark, tmp_path, name, streamed
):
    tables = awkward.tables()
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    write_tables(data_dir, tables | {table: tables[table][0::3] for table in streamed})

    def run_query():
        return QUERIES[name](spark, str(data_dir), output_dir=str(output_dir))

    def append_batch(batch_index):
        for table in streamed:
            append_table_file(
                data_dir, table, tables[table][batch_index::3] + tables[table][:20]
            )

    run_query()
    append_batch(1)
    last_write_call = 1 if name == "stream_payment_ingest" else 2
    with stopped_at(DataFrameWriter, "parquet", call=last_write_call):
        run_query()
    assert_matches_sql(run_query(), name, data_dir)

    # Delete the commit log entry so that Spark replays a batch that was already fully written.
    for commit_file in ("1", ".1.crc"):
        (output_dir / "checkpoint" / "commits" / commit_file).unlink()
    append_batch(2)
    assert_matches_sql(run_query(), name, data_dir)


def test_subscription_changes_are_visible_immediately_but_merged_in_bulk(
    spark, tmp_path
):
    tables = awkward.tables()
    events = tables.pop("subscription_feed")
    data_dir = write_tables(tmp_path / "data", tables)
    job = SubscriptionStateJob(spark, str(tmp_path / "out"), backlog_share=1)
    job.seed(read_table(spark, data_dir, "fact_subscriptions"))

    def process_and_verify_batch(batch):
        append_table_file(tmp_path / "data", "subscription_feed", batch)
        job.catch_up(stream_table(spark, data_dir, "subscription_feed"))
        expected = connect_duckdb(data_dir).sql(plain_sql("stream_subscription_state"))
        assert_same_rows(job.read().collect(), expected.fetchall())
        return set((tmp_path / "out" / "subscriptions" / "data").rglob("*.parquet"))

    initial_files = process_and_verify_batch(events[:40])
    assert process_and_verify_batch(events[40:80]) == initial_files
    job.backlog_share = 0
    assert process_and_verify_batch(events[80:]) != initial_files
    job.backlog_share = 1
    process_and_verify_batch(events[:40])


def test_late_payments_extend_close_and_split_a_streak(spark, tmp_path):
    def process_batch(*payments):
        append_table_file(
            tmp_path, "fact_payments", make_records(PAYMENT_COLUMNS, *payments)
        )
        job = FailureStreakJob(spark, str(tmp_path / "out"))
        streaks_df = job.catch_up(stream_table(spark, str(tmp_path), "fact_payments"))
        return collect_rows(
            streaks_df, "first_payment_id", "misses", "amount_at_risk", "is_open"
        )

    def make_failed_payment(month):
        return (f"M{month}", "S1", f"2024-0{month}-01", "Failed", 0, 10)

    def make_successful_payment(month):
        return (f"P{month}", "S1", f"2024-0{month}-01", "Success", 0, 10)

    assert process_batch(make_failed_payment(3), make_failed_payment(5)) == [
        ("M3", 2, 20, True)
    ]
    assert process_batch(make_failed_payment(1)) == [("M1", 3, 30, True)]
    assert process_batch(make_successful_payment(6)) == [("M1", 3, 30, False)]
    assert process_batch(make_successful_payment(2), make_successful_payment(4)) == []


def test_late_payment_in_next_month_settles_renewal(spark, tmp_path):
    renewals = make_records(
        "renewal_id subscription_id renewal_date renewed", ("R1", "S1", "2024-01-30", 1)
    )
    data_dir = write_tables(tmp_path, {"fact_renewals": renewals})

    def process_batch(*payments):
        append_table_file(
            tmp_path, "fact_payments", make_records(PAYMENT_COLUMNS, *payments)
        )
        streams = (
            stream_table(spark, data_dir, name)
            for name in ("fact_renewals", "fact_payments")
        )
        return collect_rows(
            RenewalMatchJob(spark, str(tmp_path / "out")).catch_up(*streams), "attempts"
        )

    assert process_batch(("P1", "S1", "2024-02-07", "Success", 0, 10)) == [(0,)]
    assert process_batch(("P2", "S1", "2024-01-30", "Failed", 0, 10)) == [(1,)]
    assert process_batch(("P3", "S1", "2024-02-06", "Failed", 1, 10)) == []


def test_in_order_payments_extend_streak_without_reading_earlier_months(
    spark, tmp_path
):
    def process_month(month, *statuses):
        """Process a month's payments, first corrupting earlier files so that reading them fails."""
        for parquet_file in (tmp_path / "out" / "payments").rglob("*.parquet"):
            parquet_file.write_bytes(b"made unreadable for this test")
        payments = (
            (f"P{month}-{n}", f"S{n}", f"2024-0{month}-01", status, 0, 10)
            for n, status in enumerate(statuses)
        )
        append_table_file(
            tmp_path, "fact_payments", make_records(PAYMENT_COLUMNS, *payments)
        )
        job = FailureStreakJob(spark, str(tmp_path / "out"))
        streaks_df = job.catch_up(stream_table(spark, str(tmp_path), "fact_payments"))
        return sorted(
            collect_rows(
                streaks_df, "first_payment_id", "misses", "amount_at_risk", "is_open"
            )
        )

    assert process_month(1, "Failed", "Success") == []
    assert process_month(2, "Failed", "Failed") == [("P1-0", 2, 20, True)]
    assert process_month(3, "Failed", "Failed") == [
        ("P1-0", 3, 30, True),
        ("P2-1", 2, 20, True),
    ]
    assert process_month(4, "Success") == [
        ("P1-0", 3, 30, False),
        ("P2-1", 2, 20, True),
    ]


def test_monitor_handles_out_of_order_files_and_duplicate_events(
    spark, sample_dir, tmp_path
):
    feed = connect_duckdb(sample_dir).sql("FROM payment_feed ORDER BY received_at DESC")
    events = [dict(zip(feed.columns, row)) for row in feed.fetchall()]
    for start in range(0, len(events), 500):
        append_table_file(
            tmp_path, "payment_feed", events[start : start + 500] + events[:50]
        )
    job = FailureMonitor(spark, str(tmp_path / "out"))
    windows_df = job.catch_up(
        stream_table(spark, str(tmp_path), "payment_feed", files_per_batch=1)
    )
    expected = (
        connect_duckdb(sample_dir).sql(plain_sql("stream_failure_monitor")).fetchall()
    )
    assert_same_rows(windows_df.collect(), expected)


@pytest.mark.parametrize("newest", ["2025-04-01", "2099-01-01"])
def test_backfill_triggers_alerts_after_much_newer_events(spark, tmp_path, newest):
    def process_batch(event_date, event_ids):
        events = (
            (event_id, "upsert", "Failed", event_date, event_date)
            for event_id in event_ids
        )
        columns = "event_id op status event_time received_at"
        append_table_file(tmp_path, "payment_feed", make_records(columns, *events))
        job = FailureMonitor(spark, str(tmp_path / "out"))
        windows_df = job.catch_up(stream_table(spark, str(tmp_path), "payment_feed"))
        return sorted(collect_rows(windows_df, "attempts", "alert"))

    assert process_batch(newest, [0]) == [(1, False)] * 4
    assert (
        process_batch("2025-01-06", range(1, 31)) == [(1, False)] * 4 + [(30, True)] * 4
    )


def test_stream_table_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "payment_feed")


def test_monitor_counts_event_with_epoch_zero_timestamps(spark, tmp_path):
    event = {"event_id": 1, "op": "upsert", "status": "Failed"}
    epoch_timestamps = dict.fromkeys(["event_time", "received_at"], "1970-01-01")
    data_dir = write_tables(tmp_path, {"payment_feed": [event | epoch_timestamps]})
    assert (
        collect_rows(QUERIES["stream_failure_monitor"](spark, data_dir), "attempts")
        == [(1,)] * 4
    )
