"""Queries that run the streaming jobs until all available input files have been processed.

Pass the same ``output_dir`` again to resume and process only the new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seepmeter.plans.staging import new_staging_path
from seepmeter.queries.registry import query
from seepmeter.sources.tables import read_table, stream_table
from seepmeter.streaming.failure_monitor import FailureMonitor
from seepmeter.streaming.failure_streaks import FailureStreakJob
from seepmeter.streaming.payment_ingest import PaymentIngestJob
from seepmeter.streaming.renewal_match import RenewalMatchJob
from seepmeter.streaming.segment_leakage import SegmentLeakageJob
from seepmeter.streaming.subscription_state import SubscriptionStateJob


@query
def stream_payment_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the payment feed exactly once, deduplicating redeliveries and flagging late events."""
    job = PaymentIngestJob(
        spark, output_dir or new_staging_path(spark, "payment-ingest")
    )
    return job.catch_up(stream_table(spark, data_dir, "payment_feed")).select(
        "event_id", "payment_id", "op", "event_date", "delay_seconds", "is_late"
    )


@query
def stream_subscription_state(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain the subscription table from a change feed with out-of-order updates and deletes."""
    job = SubscriptionStateJob(
        spark, output_dir or new_staging_path(spark, "subscription-state")
    )
    job.seed(read_table(spark, data_dir, "fact_subscriptions"))
    return job.catch_up(stream_table(spark, data_dir, "subscription_feed"))


@query
def stream_failure_monitor(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Watch the payment failure rate over sliding 24-hour windows, and flag spikes."""
    job = FailureMonitor(
        spark, output_dir or new_staging_path(spark, "failure-monitor")
    )
    return job.catch_up(stream_table(spark, data_dir, "payment_feed"))


@query
def stream_leakage_by_segment(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate revenue and payment losses by segment and month."""
    customers = read_table(spark, data_dir, "dim_customers")
    job = SegmentLeakageJob(
        spark, output_dir or new_staging_path(spark, "segment-leakage"), customers
    )
    return job.catch_up(stream_table(spark, data_dir, "fact_payments"))


@query
def stream_failure_streaks(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Track consecutive unrecovered failures per subscription from the payment stream."""
    job = FailureStreakJob(
        spark, output_dir or new_staging_path(spark, "failure-streaks")
    )
    return job.catch_up(stream_table(spark, data_dir, "fact_payments"))


@query
def stream_renewal_payment_match(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Match the renewal and payment streams to find renewals that were granted but not paid."""
    job = RenewalMatchJob(spark, output_dir or new_staging_path(spark, "renewal-match"))
    return job.catch_up(
        stream_table(spark, data_dir, "fact_renewals"),
        stream_table(spark, data_dir, "fact_payments"),
    )
