"""Approximate aggregations using mergeable sketches, for metrics that are expensive to compute."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from seepmeter.functions import billing
from seepmeter.functions.dates import month_label, month_start
from seepmeter.model import BillingModel
from seepmeter.plans.skew import skew_join

# 2^15 registers: at most 32 KB per sketch, for a standard error of 0.6%.
SKETCH_PRECISION = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_MIN_SHARE = Decimal("0.005")


def paying_customer_sketches(model: BillingModel) -> DataFrame:
    """Count successful payments and build a HyperLogLog customer sketch per region and month."""
    successful = model.payments.where(
        billing.is_success() & col("payment_date").isNotNull()
    )
    customer_regions = model.customers.select("customer_id", "region")
    return (
        skew_join(successful, customer_regions, ["customer_id"], "left")
        .groupBy("region", month_start("payment_date").alias("month"))
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg(xxhash64("customer_id"), SKETCH_PRECISION).alias(
                "customers"
            ),
        )
    )


def paying_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct paying customers per region by month, year and ``all``."""
    periods = array(month_label("month"), date_format("month", "yyyy"), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("region", "period")
        .agg(
            F.sum("payments").alias("payments"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("paying_customers"),
        )
    )


def customer_value_quantiles(model: BillingModel) -> DataFrame:
    """Estimate the median and upper percentiles of collected revenue per customer, by segment."""
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        model.payments.where(billing.is_success() & col("net_amount").isNotNull())
        .select("payment_id", "customer_id", "net_amount")
        .distinct()
        .groupBy("customer_id")
        .agg(F.sum("net_amount").cast("double").alias("value"))
        .join(model.customers.select("customer_id", "segment"), "customer_id", "left")
        .groupBy("segment")
        .agg(
            count("*").alias("customers"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def failure_heavy_hitters(
    payments: DataFrame, min_share: Decimal = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the customers that account for at least ``min_share`` of all failed payments.

    A frequent-items pass yields at most ``1 / min_share`` candidates with no false negatives. A
    second pass counts only those candidates, so the long tail of customers is never shuffled and
    the resulting counts are exact.
    """
    failed = payments.where(billing.is_failed()).select("customer_id")
    candidates = failed.freqItems(["customer_id"], float(min_share)).select(
        explode("customer_id_freqItems").alias("customer_id")
    )
    return (
        failed.join(broadcast(candidates), "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(count("*").alias("failed_estimate"))
        .withColumn("total_failed", failed.agg(count("*")).scalar())
        .where(col("failed_estimate") >= col("total_failed") * min_share)
    )
