"""Transform invoices and payment gateway responses into payment records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from seepmeter.functions import billing


def price_invoices(invoices: DataFrame) -> DataFrame:
    """Split ``gross_amount`` into a ``discount_amount`` and a ``net_amount`` that add up to it."""
    discounted = invoices.withColumn(
        "discount_amount", billing.discount_amount("gross_amount", "discount_pct")
    )
    return discounted.withColumn(
        "net_amount", col("gross_amount") - col("discount_amount")
    )


def classify_payments(attempts: DataFrame) -> DataFrame:
    """Derive the payment ``status`` from the gateway's ``failed`` flag.

    For successful payments, stale ``failure_reason``, ``retry_count`` and ``recovered`` values
    are reset. If the flag is null, all four columns are null.
    """

    def when_failed(failure_value: Column, success_value: object) -> Column:
        return when(col("failed"), failure_value).when(~col("failed"), success_value)

    return attempts.withColumns(
        {
            "status": when_failed(lit(billing.FAILED), billing.SUCCESS),
            "failure_reason": when_failed(col("gateway_reason"), None),
            "retry_count": when_failed(col("retry_count"), 0),
            "recovered": when_failed(col("recovered"), 0),
        }
    ).drop("failed", "gateway_reason")
