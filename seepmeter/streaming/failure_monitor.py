"""Watch the payment failure rate over sliding windows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero, sum_if
from seepmeter.functions.dates import month_partition
from seepmeter.plans.keyed import union_by_name
from seepmeter.plans.staging import checkpoint
from seepmeter.schemas import (
    BOOLEAN,
    DATE,
    LONG,
    MONEY,
    MONEY_SUM,
    TEXT,
    TIMESTAMP_NTZ,
    build_schema,
)
from seepmeter.sources.changes import DELETE
from seepmeter.sources.partitioned import PartitionedTable, get_partition_names
from seepmeter.streaming.base import StreamJob
from seepmeter.streaming.landing import LandingTable
from seepmeter.streaming.payment_ingest import LATE_AFTER_SECONDS, arrival_delay_seconds

WINDOW_DURATION = "24 hours"
SLIDE_DURATION = "6 hours"
ALERT_MIN_ATTEMPTS = 20
ALERT_FAILURE_RATE = Decimal("0.15")


class FailureMonitor(StreamJob):
    """Counts attempts and failures per window, setting ``alert`` on high volume and failure rate.

    Only initial, on-time outcomes are counted; deletes, recoveries and late events are excluded.

    There is no watermark, so files may arrive out of order and arbitrarily late. Each batch is
    deduplicated against the event IDs in its day partitions, and new events are added to the stored
    window aggregates. Windows never close, but there are only four per day.
    """

    _EVENTS = build_schema(
        event_id=LONG, event_time=TIMESTAMP_NTZ, status=TEXT, net_amount=MONEY, day=DATE
    )
    _WINDOWS = build_schema(
        window_start=TIMESTAMP_NTZ,
        attempts=LONG,
        failed_count=LONG,
        failed_revenue=MONEY_SUM,
        alert=BOOLEAN,
        month=TEXT,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._events = LandingTable(spark, f"{folder}/events", self._EVENTS)
        self._windows = PartitionedTable(spark, f"{folder}/windows", self._WINDOWS)

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        is_eligible = (
            (col("op") != DELETE)
            & (billing.is_success() | billing.is_failed())
            & ~col("recovered").eqNullSafe(1)
            & (arrival_delay_seconds() <= LATE_AFTER_SECONDS)
        )
        events_df = feed_df.where(is_eligible).withColumn(
            "day", col("event_time").cast(DATE)
        )
        return events_df.select(*self._EVENTS.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self._events.brought_by(
            batch_id, self._events.land(batch_df, batch_id)
        )
        increments_df = checkpoint(
            new_df.groupBy(
                window("event_time", WINDOW_DURATION, SLIDE_DURATION).start.alias(
                    "window_start"
                )
            )
            .agg(
                count("*").alias("attempts"),
                count_if(billing.is_failed()).alias("failed_count"),
                or_zero(sum_if(billing.is_failed(), "net_amount")).alias(
                    "failed_revenue"
                ),
            )
            .withColumn("month", month_partition(col("window_start").cast(DATE)))
        )

        def merge_increments(windows_df: DataFrame) -> DataFrame:
            attempts = col("attempts")
            failures = col("failed_count")
            should_alert = (attempts >= ALERT_MIN_ATTEMPTS) & (
                failures > attempts * ALERT_FAILURE_RATE
            )
            return (
                union_by_name([windows_df, increments_df])
                .groupBy("window_start", "month")
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("attempts", "failed_count", "failed_revenue")
                    )
                )
                .withColumn("alert", should_alert)
            )

        self._windows.rewrite(
            get_partition_names(increments_df, self._WINDOWS),
            merge_increments,
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._windows.read().drop("month")
