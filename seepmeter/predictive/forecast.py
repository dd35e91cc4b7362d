"""Short-term forecast of collected revenue per plan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    dayofmonth,
    greatest,
    lag,
    last_day,
    lit,
    regr_intercept,
    regr_slope,
    when,
)

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero
from seepmeter.functions.dates import month_label, month_start
from seepmeter.model import BillingModel
from seepmeter.plans.series import explode_range

FORECAST_MONTHS = 3
TREND_MONTHS = 9


def revenue_forecast(
    model: BillingModel, first_month: date, months: int = FORECAST_MONTHS
) -> DataFrame:
    """Forecast revenue per plan name from ``first_month`` onwards, alongside actual revenue.

    Each plan's daily revenue follows a linear trend fitted to the preceding months. Annual plans
    bill the same subscribers again a year later, so their trend is fitted to the year-over-year
    change. Payments from ``first_month`` onwards never affect the forecast.
    """
    if not 0 < months <= billing.MONTHS_PER_YEAR:
        raise ValueError("a forecast covers 1 to 12 months")
    min_offset = -(TREND_MONTHS + billing.MONTHS_PER_YEAR)
    origin = lit(first_month.replace(day=1))
    payment_date = col("payment_date")
    monthly_revenue = (
        model.payments.where(billing.is_success())
        .where(
            (payment_date >= add_months(origin, min_offset))
            & (payment_date < add_months(origin, months))
        )
        .select(
            "payment_id",
            "plan_id",
            month_start(payment_date).alias("month"),
            "net_amount",
        )
        .distinct()
        .groupBy("plan_id", "month")
        .agg(F.sum("net_amount").alias("revenue"))
    )
    offset = col("offset")
    days_in_month = dayofmonth(last_day("month"))
    plan_window = Window.partitionBy("plan_id")
    prior_year = lag("daily", billing.MONTHS_PER_YEAR).over(
        plan_window.orderBy("offset")
    )
    trend_target = when(offset.between(-TREND_MONTHS, -1), col("daily") - col("base"))
    slope = regr_slope(trend_target, offset).over(plan_window)
    trend = regr_intercept(trend_target, offset).over(plan_window) + slope * offset
    return (
        model.plans.withColumn(
            "offset", explode_range(lit(min_offset), lit(months - 1))
        )
        .withColumn("month", add_months(origin, offset))
        .join(monthly_revenue, ["plan_id", "month"], "left")
        .withColumn("daily", or_zero("revenue").cast("double") / days_in_month)
        .withColumn(
            "base", or_zero(when(col("billing_cycle") == billing.ANNUAL, prior_year))
        )
        .withColumn(
            "forecast", greatest((col("base") + trend) * days_in_month, lit(0.0))
        )
        .where(offset >= 0)
        .groupBy("plan_name", month_label("month").alias("month"))
        .agg(
            F.round(F.sum("forecast"), 2).alias("forecast_revenue"),
            or_zero(F.sum("revenue")).alias("actual_revenue"),
        )
    )
