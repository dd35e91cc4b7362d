"""Incrementally update the payments table and the payment failure report."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, row_number, trunc, xxhash64

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero, percent, sum_if
from seepmeter.functions.dates import month_label, month_start
from seepmeter.plans.keyed import latest_per_key, union_by_name
from seepmeter.plans.membership import KeySet
from seepmeter.schemas import INT, PAYMENTS, TIMESTAMP_NTZ, build_schema, select_fields
from seepmeter.sources.changes import (
    VERSION_SCHEMA,
    CurrentStateTable,
    snapshot_to_versions,
    get_latest_versions,
    latest_version_ordering,
)
from seepmeter.sources.files import read_metadata, write_note
from seepmeter.sources.tables import replace_table

JOURNALS_PER_FOLD = 8

_REPORT_COLUMNS = ("payment_id", "payment_date", "net_amount", "status", "recovered")
_JOURNAL_SCHEMA = build_schema(
    select_fields(PAYMENTS, *_REPORT_COLUMNS), VERSION_SCHEMA, sign=INT
)


def merge_payment_feed(
    snapshot_df: DataFrame, feed_df: DataFrame, folder: str
) -> DataFrame:
    """Merge the change feed into the payments table in ``folder`` and return that table.

    The first run seeds the table from the snapshot. Later runs rewrite only the affected months.
    """
    table = CurrentStateTable(
        snapshot_df.sparkSession, folder, PAYMENTS, "payment_date"
    )
    table.seed(snapshot_df)
    table.merge(feed_df)
    return table.read()


class FailureReport:
    """The monthly failure report, maintained incrementally from batches of change events.

    Step 0 is the snapshot, and each batch adds a step. A step writes a ``journal``, which inserts
    the new version of each changed payment and retracts the previous one, and the ``report`` with
    that delta applied. Payments are never rewritten, so writes are proportional to the batch size.
    Stored versions are filtered by the batch's ids during the scan, which avoids shuffling them.
    Every ``JOURNALS_PER_FOLD`` steps, versions added since the snapshot are compacted into one table.

    A step is committed once its batch is recorded as ``applied``. Until then its output is not
    visible to readers, so an interrupted run can safely retry it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        commit_markers = (
            read_metadata(spark, self._path(step, "applied.json")) for step in count()
        )
        self.applied: list[str] = list(takewhile(bool, commit_markers))

    def read(self) -> DataFrame:
        """Return the report as of the last applied batch."""
        return self.spark.read.parquet(
            self._path(len(self.applied) - 1, "report")
        ).orderBy("month")

    def seed(self, snapshot_df: DataFrame) -> None:
        """Initialise the report from the snapshot, unless it is already seeded."""
        if not self.applied:
            self._post(
                "snapshot",
                snapshot_to_versions(snapshot_df, _REPORT_COLUMNS).withColumn(
                    "sign", lit(1)
                ),
            )

    def apply(self, batch_name: str, events_df: DataFrame) -> None:
        """Update the months affected by a batch, skipping batch names already applied."""
        if not self.applied:
            raise RuntimeError("seed the report with a snapshot first")
        if batch_name not in self.applied:
            self._post(batch_name, self._entries(events_df))

    def apply_weekly(self, feed_df: DataFrame) -> None:
        """Apply the feed in one batch per week of arrival, Monday to Sunday.

        Each batch name includes a digest of its distinct event ids, so replays are idempotent
        regardless of event order or duplicates. A different set of events forms a new batch.
        """
        week_start = trunc(col("received_at").cast("date"), "week").alias("monday")
        digest = F.sum(xxhash64("event_id").cast("decimal(38,0)"))
        by_week = feed_df.select(week_start, "event_id").distinct().groupBy("monday")
        for week, event_count, hash_sum in sorted(
            by_week.agg(F.count("*"), digest).collect()
        ):
            batch_name = f"week of {week}, {event_count} events, digest {int(hash_sum) % 2**64:016x}"
            self.apply(batch_name, _filter_received_in_week(feed_df, week))

    def _entered(self, through: int) -> list[DataFrame]:
        """Return the snapshot's versions, followed by those inserted up to step ``through``."""
        last_compaction = through - through % JOURNALS_PER_FOLD
        paths = [self._path(0, "journal")]
        paths += [self._path(last_compaction, "folded")] if last_compaction else []
        paths += [
            self._path(step, "journal")
            for step in range(last_compaction + 1, through + 1)
        ]
        reader = self.spark.read.schema(_JOURNAL_SCHEMA)
        return [reader.parquet(path).where(col("sign") == 1) for path in paths]

    def _entries(self, events_df: DataFrame) -> DataFrame:
        """Return new latest versions of payments, plus retractions of the versions they supersede."""
        changes_df = get_latest_versions(events_df, _REPORT_COLUMNS)
        history_df = union_by_name(self._entered(len(self.applied) - 1))
        existing_df = KeySet(events_df, "payment_id").matching(history_df)
        # At most one version per payment per step. A tie means a redelivery, so the change is dropped.
        window = Window.partitionBy("payment_id").orderBy(
            *latest_version_ordering(), "sign"
        )
        has_newer_version = first("sign").over(window) == 1
        return (
            union_by_name(
                [
                    existing_df.withColumn("sign", lit(-1)),
                    changes_df.withColumn("sign", lit(1)),
                ]
            )
            .withColumn("_enter", has_newer_version & (row_number().over(window) <= 2))
            .where("_enter")
            .drop("_enter")
        )

    def _post(self, batch_name: str, entries_df: DataFrame) -> None:
        step = len(self.applied)
        journal_df = replace_table(entries_df, self._path(step, "journal"))
        if step and step % JOURNALS_PER_FOLD == 0:
            changed_df = union_by_name(
                [*self._entered(step - 1)[1:], journal_df.where(col("sign") == 1)]
            )
            latest_df = latest_per_key(
                changed_df, ["payment_id"], ["last_event_time", "last_event_id"]
            )
            replace_table(latest_df, self._path(step, "folded"))
        delta_df = _compute_monthly_delta(journal_df)
        report_df = (
            union_by_name([self.read(), delta_df] if step else [delta_df])
            .groupBy("month")
            .agg(*(or_zero(F.sum(name)).alias(name) for name in delta_df.columns[1:]))
            .where(col("total_attempts") > 0)
            .select(
                "month",
                "total_attempts",
                "failed_count",
                percent("failed_count", "total_attempts").alias("failure_rate_pct"),
                "recovered_revenue",
                "unrecovered_revenue",
            )
        )
        replace_table(report_df, self._path(step, "report"))
        write_note(self.spark, self._path(step, "applied.json"), batch_name)
        self.applied.append(batch_name)

    def _path(self, step: int, name: str) -> str:
        return f"{self.folder}/step-{step}/{name}"


def _compute_monthly_delta(journal_df: DataFrame) -> DataFrame:
    signed_amount = col("sign") * col("net_amount")
    return (
        journal_df.where("is_current")
        .groupBy(month_start("payment_date").alias("month"))
        .agg(
            F.sum("sign").alias("total_attempts"),
            sum_if(billing.is_failed(), "sign").alias("failed_count"),
            sum_if(billing.is_recovered(), signed_amount).alias("recovered_revenue"),
            sum_if(billing.is_unrecovered(), signed_amount).alias(
                "unrecovered_revenue"
            ),
        )
        .withColumn("month", month_label("month"))
    )


def _filter_received_in_week(feed_df: DataFrame, week_start: date) -> DataFrame:
    start, end = (
        lit(day).cast(TIMESTAMP_NTZ)
        for day in (week_start, week_start + timedelta(weeks=1))
    )
    return feed_df.where((col("received_at") >= start) & (col("received_at") < end))
