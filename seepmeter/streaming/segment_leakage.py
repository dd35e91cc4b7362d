"""Running totals of revenue and payment losses per customer segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero, sum_if
from seepmeter.functions.dates import UNDATED, month_partition
from seepmeter.plans.keyed import union_by_name, sum_by_customer_attributes
from seepmeter.schemas import (
    LONG,
    MONEY_SUM,
    PAYMENTS,
    TEXT,
    build_schema,
    select_fields,
)
from seepmeter.sources.partitioned import PartitionedTable
from seepmeter.streaming.base import StreamJob
from seepmeter.streaming.landing import LandingTable


class SegmentLeakageJob(StreamJob):
    """Maintains totals per segment and month, counting each payment exactly once.

    Each batch adds only previously unseen payments. The totals table records the last committed
    batch ID, so a replayed batch is not double-counted.
    """

    _PAYMENTS = build_schema(
        select_fields(PAYMENTS, "payment_id", "customer_id", "status", "recovered"),
        select_fields(PAYMENTS, "discount_amount", "net_amount"),
        month=TEXT,
    )
    _TOTALS = build_schema(
        segment=TEXT,
        payments=LONG,
        total_revenue=MONEY_SUM,
        discount_loss=MONEY_SUM,
        failed_payment_loss=MONEY_SUM,
        month=TEXT,
    )

    def __init__(
        self, spark: SparkSession, folder: str, customers_df: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._segments = customers_df.select("customer_id", "segment")
        self._payments = LandingTable(spark, f"{folder}/payments", self._PAYMENTS)
        self._totals = PartitionedTable(spark, f"{folder}/totals", self._TOTALS)

    def prepare(self, payments_df: DataFrame) -> DataFrame:
        with_month_df = payments_df.withColumn("month", month_partition("payment_date"))
        return with_month_df.select(*self._PAYMENTS.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        months = self._payments.land(batch_df, batch_id)
        new_df = self._payments.brought_by(batch_id, months)
        aggregations = _leakage_aggregations()
        increments_df = sum_by_customer_attributes(
            new_df, self._segments, aggregations, by=["month"]
        )

        def merge_increments(totals_df: DataFrame) -> DataFrame:
            grouped = union_by_name([totals_df, increments_df]).groupBy(
                "segment", "month"
            )
            return grouped.agg(*(F.sum(name).alias(name) for name in aggregations))

        self._totals.rewrite(months, merge_increments, batch_id)

    def read(self) -> DataFrame:
        month = nullif(col("month"), lit(UNDATED)).alias("month")
        return self._totals.read().select("segment", month, *_leakage_aggregations())


def _leakage_aggregations() -> dict[str, Column]:
    return {
        "payments": count("*"),
        "total_revenue": or_zero(sum_if(billing.is_success(), "net_amount")),
        "discount_loss": or_zero(sum_if(billing.is_success(), "discount_amount")),
        "failed_payment_loss": or_zero(sum_if(billing.is_unrecovered(), "net_amount")),
    }
