"""Ingest the payment change feed with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor

from seepmeter.schemas import BOOLEAN, DATE, LONG, PAYMENT_FEED, build_schema
from seepmeter.streaming.base import StreamJob
from seepmeter.streaming.landing import LandingTable

LATE_AFTER_SECONDS = 2 * 60 * 60


def arrival_delay_seconds() -> Column:
    """Return the seconds between event time and arrival, with microsecond precision."""
    return (col("received_at") - col("event_time")).cast("decimal(20,6)")


class PaymentIngestJob(StreamJob):
    """Stores deduplicated events partitioned by ``event_date``. Late events are kept and flagged."""

    _EVENTS = build_schema(
        PAYMENT_FEED, delay_seconds=LONG, is_late=BOOLEAN, event_date=DATE
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._events = LandingTable(spark, f"{folder}/events", self._EVENTS)

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        delay_seconds = floor(arrival_delay_seconds()).cast(LONG)
        return feed_df.withColumns(
            {
                "delay_seconds": delay_seconds,
                "is_late": delay_seconds > LATE_AFTER_SECONDS,
                "event_date": col("event_time").cast(DATE),
            }
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.land(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._events.read()
