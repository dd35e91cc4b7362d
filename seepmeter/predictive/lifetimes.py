"""Fit a Weibull distribution to subscription lifetimes in each segment.

The mean lifetime in the reports treats active subscriptions as if they had just ended, which
understates lifetime value. This fit treats them as right-censored observations instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count_if,
    exp,
    lit,
    log,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import ratio
from seepmeter.model import BillingModel
from seepmeter.operators.retention import observed_lifetimes

MIN_DISTINCT_LOSS_DURATIONS = 10
SHAPE_RANGE = (1e-3, 1e5)
# Enough iterations to narrow SHAPE_RANGE to double precision.
BISECTION_ITERATIONS = 60


def lifetime_curve_fit(model: BillingModel) -> DataFrame:
    """Return the maximum-likelihood ``shape``, ``scale`` (in months) and implied lifetime value.

    The likelihood depends only on the subscription counts per lifetime in days. The fit therefore
    runs on one histogram per segment, whose size is bounded by the date range of the data.
    """
    max_days = F.max("days").over(Window.partitionBy("segment"))
    histograms = (
        observed_lifetimes(model)
        .where(col("days") > 0)
        # Normalise by the maximum so that raising a duration to a power cannot overflow.
        .withColumn("log_duration", log(col("days") / max_days))
        .groupBy("segment")
        .agg(
            F.sum("subscriptions").alias("subscriptions"),
            F.sum("lost").alias("lost"),
            count_if(col("lost") > 0).alias("loss_durations"),
            (F.max("days") / billing.DAYS_PER_MONTH).alias("longest_months"),
            ratio(F.sum("active_mrr"), F.sum("priced")).alias("arpu"),
            sort_array(
                collect_list(struct("log_duration", "subscriptions", "lost"))
            ).alias("bins"),
        )
        .where(col("loss_durations") >= MIN_DISTINCT_LOSS_DURATIONS)
    )
    shape = col("shape")
    exposure = _sum_over_bins(lambda bin_: _exposure(bin_, shape))
    return (
        histograms.withColumn("shape", _solve_weibull_shape())
        .withColumn(
            "scale", col("longest_months") * (exposure / col("lost")) ** (1 / shape)
        )
        .withColumn("expected_lifetime_months", col("scale") * _gamma(1 + 1 / shape))
        .withColumn(
            "clv",
            col("arpu") * float(model.gross_margin) * col("expected_lifetime_months"),
        )
        .select(
            "segment",
            "subscriptions",
            "lost",
            "shape",
            "scale",
            "expected_lifetime_months",
            "clv",
        )
    )


def _sum_over_bins(term: Callable[[Column], Column]) -> Column:
    return aggregate("bins", lit(0.0), lambda acc, bin_: acc + term(bin_))


def _exposure(bin_: Column, shape: Column) -> Column:
    return bin_.subscriptions * exp(shape * bin_.log_duration)


def _solve_weibull_shape() -> Column:
    """Bisect for the root of the profile log-likelihood's derivative, which decreases with shape."""

    def derivative(shape: Column) -> Column:
        mean_log_duration = _sum_over_bins(
            lambda bin_: bin_.lost * bin_.log_duration
        ) / col("lost")
        weighted_sum = _sum_over_bins(
            lambda bin_: _exposure(bin_, shape) * bin_.log_duration
        )
        return (
            1 / shape
            + mean_log_duration
            - weighted_sum / _sum_over_bins(lambda bin_: _exposure(bin_, shape))
        )

    def bisect_step(bounds: Column, _: Column) -> Column:
        midpoint = sqrt(bounds[0] * bounds[1])
        upper_half = array(midpoint, bounds[1])
        lower_half = array(bounds[0], midpoint)
        return when(derivative(midpoint) > 0, upper_half).otherwise(lower_half)

    iterations = sequence(lit(1), lit(BISECTION_ITERATIONS))
    return aggregate(iterations, lit(list(SHAPE_RANGE)), bisect_step)[0]


def _gamma(x: Column) -> Column:
    """Approximate the gamma function to 12 digits.

    Evaluates Stirling's series at ``x + 15``, then applies the recurrence relation back to ``x``.
    """
    shift = 15
    z = x + shift
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    log_gamma = (z - 0.5) * log(z) - z + math.log(2 * math.pi) / 2 + series
    return exp(log_gamma - sum(log(x + step) for step in range(shift)))
