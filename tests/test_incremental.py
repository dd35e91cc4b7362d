"""Test incremental updates for idempotency, out-of-order events and crash recovery."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from seepmeter.jobs import payment_updates
from seepmeter.jobs.payment_updates import FailureReport, merge_payment_feed
from seepmeter.schemas import LONG, PAYMENTS, build_schema
from seepmeter.sources import partitioned
from seepmeter.sources.changes import CurrentStateTable
from seepmeter.sources.partitioned import PartitionedTable
from seepmeter.sources.tables import read_table
from tests.support import (
    counting_calls,
    make_df,
    recorded_plans,
    make_records,
    collect_rows,
    operators_before_shuffle,
    stopped_at,
)

EVENT_COLUMNS = (
    "event_id event_time op payment_id payment_date status net_amount recovered"
)
# P1 is recovered, P8 (the only July payment) moves to August, and P7 (June) is deleted.
EVENTS = make_records(
    EVENT_COLUMNS,
    (1, "2025-01-02", "upsert", "P1", "2024-01-31", "Failed", 49, 1),
    (2, "2025-01-02", "upsert", "P8", "2024-08-01", "Failed", 19, 0),
    (3, "2025-01-03", "delete", "P7", None, None, None, None),
)
EXPECTED_REPORT = [
    ("2024-01", 2, 1, 50, 49, 0),
    ("2024-02", 2, 0, 0, 0, 0),
    ("2024-03", 2, 1, 50, 17.1, 0),
    ("2024-08", 1, 1, 100, 0, 19),
]


def feed(spark, events):
    return make_df(
        spark, "payment_feed", [e | {"received_at": e["event_time"]} for e in events]
    )


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.fixture
def payments(spark, small, tmp_path) -> CurrentStateTable:
    table = CurrentStateTable(spark, str(tmp_path), PAYMENTS, "payment_date")
    table.seed(small.payments)
    return table


def test_merge_rewrites_only_affected_partitions(spark, payments, tmp_path):
    files_before = list_parquet_files(tmp_path / "data")
    affected_partitions = payments.merge(feed(spark, EVENTS))
    assert affected_partitions == [
        "2024-01",
        "2024-06",
        "2024-07",
        "2024-08",
        "undated",
    ]
    written_dirs = {
        file.parents[1].name for file in list_parquet_files(tmp_path) - files_before
    }
    assert written_dirs == {"month=2024-01", "month=2024-08", "month=undated"}
    assert files_before <= list_parquet_files(tmp_path)


def test_merge_writes_once_and_replay_is_noop(spark, payments, tmp_path):
    with counting_calls(DataFrameWriter, "parquet") as writes:
        payments.merge(feed(spark, EVENTS))
        files_after_merge = list_parquet_files(tmp_path)
        assert payments.merge(feed(spark, EVENTS)) == []
    assert len(writes) == 1
    assert list_parquet_files(tmp_path) == files_after_merge


def test_large_batch_prefilters_stored_payments_before_shuffle(
    spark, like_a_cluster, sample_dir, tmp_path
):
    snapshot, events = (
        read_table(spark, sample_dir, n) for n in ("fact_payments", "payment_feed")
    )
    table = CurrentStateTable(spark, str(tmp_path / "table"), PAYMENTS, "payment_date")
    report = FailureReport(spark, str(tmp_path / "report"))
    table.seed(snapshot)
    report.seed(snapshot)
    with recorded_plans(spark) as plans:
        table.merge(events)
        report.apply("everything", events)
    scan_pattern = "FileScan.*last_event_id"
    operator_paths = [
        path for plan in plans for path in operators_before_shuffle(plan, scan_pattern)
    ]
    assert len(operator_paths) >= 3
    assert all(any("_bits" in operator for operator in path) for path in operator_paths)


def test_deleted_row_is_restored_only_by_newer_event(spark, payments):
    delete, late, restore = make_records(
        EVENT_COLUMNS,
        (5, "2025-01-05", "delete", "P1", None, None, None, None),
        (9, "2025-01-04", "upsert", "P1", "2024-01-31", "Failed", 1, 0),
        (6, "2025-01-05", "upsert", "P1", "2024-05-05", "Success", 2, 0),
    )
    for event, expected in (
        (delete, []),
        (late, []),
        (restore, [(2, 6)]),
        (delete, [(2, 6)]),
    ):
        payments.merge(feed(spark, [event]))
        current_df = payments.read().where("payment_id = 'P1'")
        assert collect_rows(current_df, "net_amount", "last_event_id") == expected


def test_second_merge_preserves_earlier_updates(spark, small, tmp_path):
    merge_payment_feed(small.payments, feed(spark, EVENTS[:1]), str(tmp_path))
    merged_df = merge_payment_feed(
        small.payments, feed(spark, EVENTS[1:]), str(tmp_path)
    )
    versions = dict(collect_rows(merged_df, "payment_id", "last_event_id"))
    assert versions == {"P1": 1, "P8": 2} | dict.fromkeys(
        ["P2", "P3", "P4", "P5", "P6"]
    )


@pytest.fixture
def halves(spark, tmp_path) -> PartitionedTable:
    table = PartitionedTable(spark, str(tmp_path), build_schema(id=LONG, part=LONG))
    table.append(["0", "1"], spark.range(4).withColumn("part", col("id") % 2))
    return table


def times_ten(rows):
    return rows.withColumn("id", col("id") * 10)


def test_rewrite_commits_only_after_manifest_is_fully_written(halves, tmp_path):
    with stopped_at(partitioned, "write_note"):
        halves.rewrite(["1"], times_ten, batch_id=7)
    (tmp_path / "manifest-0.json").write_text('{"version": 2, "slo')
    assert sorted(collect_rows(halves.read())) == [(0, 0), (1, 1), (2, 0), (3, 1)]
    for _ in range(2):
        halves.rewrite(["1"], times_ten, batch_id=7)
    assert sorted(collect_rows(halves.read())) == [(0, 0), (2, 0), (10, 1), (30, 1)]


def test_checkpoint_reset_raises_instead_of_skipping_batch(halves):
    halves.rewrite([], times_ten, batch_id=7)
    with pytest.raises(RuntimeError, match="checkpoint reset"):
        halves.rewrite(["1"], times_ten, batch_id=0)


def test_emptied_partition_does_not_expose_stale_data(halves):
    halves.rewrite(["1"], times_ten)
    halves.rewrite(["0", "1"], lambda rows: rows.where("part = 0"))
    assert halves.partitions() == ["0"]
    assert sorted(collect_rows(halves.read())) == [(0, 0), (2, 0)]


def test_rewrite_rejects_rows_outside_target_partitions(halves):
    with pytest.raises(Exception, match="outside the partitions"):
        halves.rewrite(["1"], lambda rows: rows.withColumn("part", col("id")))


def test_repeated_appends_compact_small_files(spark, halves, tmp_path):
    for row_id in range(4, 24):
        halves.append(["0"], spark.range(row_id, row_id + 1).withColumn("part", lit(0)))
    assert sorted(collect_rows(halves.read(), "id")) == [
        (row_id,) for row_id in range(24)
    ]
    assert len(list_parquet_files(tmp_path)) <= 6


@pytest.mark.parametrize("write", range(1, 5))
def test_report_recovers_from_crash_before_each_write(spark, small, tmp_path, write):
    def run_report() -> FailureReport:
        report = FailureReport(spark, str(tmp_path))
        report.seed(small.payments)
        report.apply_weekly(feed(spark, EVENTS))
        return report

    with stopped_at(DataFrameWriter, "parquet", call=write):
        run_report()
    assert collect_rows(run_report().read()) == EXPECTED_REPORT


def test_applied_week_is_skipped_unless_it_has_new_events(spark, small, tmp_path):
    report = FailureReport(spark, str(tmp_path))
    report.seed(small.payments)
    report.apply_weekly(feed(spark, EVENTS[:2]))
    files_before = list_parquet_files(tmp_path)
    report.apply_weekly(feed(spark, EVENTS[:2]))
    assert list_parquet_files(tmp_path) == files_before
    report.apply_weekly(feed(spark, EVENTS))
    assert collect_rows(report.read()) == EXPECTED_REPORT


def test_distinct_feeds_with_same_week_and_size_are_both_applied(
    spark, small, tmp_path
):
    def make_upsert_feed(event_time, *ids):
        events = (
            (n, event_time, "upsert", f"N{n}", "2025-01-06", "Success", 1, 0)
            for n in ids
        )
        return feed(spark, make_records(EVENT_COLUMNS, *events))

    def apply_and_count_january_attempts(events):
        report = FailureReport(spark, str(tmp_path))
        report.seed(small.payments)
        report.apply_weekly(events)
        return report.read().where("month = '2025-01'").first().total_attempts

    assert apply_and_count_january_attempts(make_upsert_feed("2025-01-06", 1, 2)) == 2
    assert apply_and_count_january_attempts(make_upsert_feed("2025-01-07", 3, 4)) == 4
    files_before = list_parquet_files(tmp_path)
    assert (
        apply_and_count_january_attempts(make_upsert_feed("2025-01-06", 2, 1, 1)) == 4
    )
    assert list_parquet_files(tmp_path) == files_before


def test_correct_version_is_retracted_after_journal_compaction(
    spark, small, monkeypatch, tmp_path
):
    monkeypatch.setattr(payment_updates, "JOURNALS_PER_FOLD", 2)
    superseded, stale = make_records(
        EVENT_COLUMNS,
        (8, "2025-01-01", "upsert", "P8", "2024-09-01", "Failed", 500, 0),
        (9, "2025-01-01", "upsert", "P7", "2024-06-01", "Failed", 700, 0),
    )
    report = FailureReport(spark, str(tmp_path))
    report.seed(small.payments)
    for batch_id, events in enumerate([[superseded], EVENTS[2:], [*EVENTS[:2], stale]]):
        report.apply(f"batch {batch_id}", feed(spark, events))
    assert (tmp_path / "step-2" / "folded").is_dir()
    assert collect_rows(report.read()) == EXPECTED_REPORT
