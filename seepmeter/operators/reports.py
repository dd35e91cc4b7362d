"""The 13 standard reports.

Unless a report states otherwise, sums ignore nulls and are null when there are no values.
Percentages range from 0 to 100 and are rounded last. Sort ties are broken by the report's key.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    datediff,
    desc,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import (
    add_known,
    or_zero,
    percent,
    rounded_ratio,
    sum_if,
)
from seepmeter.functions.dates import month_label, month_start
from seepmeter.measures.catalog import LOSS_AGGREGATES, LOSSES, PAYMENTS, RENEWALS
from seepmeter.measures.evaluate import compute_base_aggregates
from seepmeter.model import BillingModel
from seepmeter.plans.condensing import preaggregate, count_rows, ensure_row_count_column
from seepmeter.plans.keyed import alias_columns, sum_by_customer_attributes

# Display label for each leakage category, in reporting order.
LEAKAGE_CATEGORIES = {
    "churn_loss": "Churn Loss",
    "failed_payment_loss": "Failed Payment Loss",
    "expired_loss": "Expired Subscription Loss",
    "downgrade_loss": "Downgrade Loss",
    "discount_loss": "Discount Loss",
}

_RETENTION_BASE_MEASURES = (
    "subscription_rows",
    "active_rows",
    "lost_rows",
    "priced_rows",
    "started_rows",
    "active_mrr",
    "active_margin",
    "lifetime_days",
    "renewal_rows",
    "renewed_rows",
)


def kpi_summary(model: BillingModel) -> DataFrame:
    """Return the nine headline KPIs as a single row, scanning each fact table once."""
    retention = _retention_metrics()
    return compute_base_aggregates(
        model, ["collected_net", *_RETENTION_BASE_MEASURES, *LOSS_AGGREGATES]
    ).select(
        col("collected_net").alias("total_revenue"),
        col("active_mrr").alias("mrr"),
        billing.annualised("active_mrr").alias("arr"),
        col("active_rows").alias("active_subscribers"),
        *(
            retention[n].alias(n)
            for n in ("retention_rate_pct", "renewal_rate_pct", "clv")
        ),
        add_known(*LOSS_AGGREGATES).alias("total_revenue_leakage"),
        percent("lost_rows", "subscription_rows").alias("churn_rate_pct"),
    )


def revenue_overview(model: BillingModel) -> DataFrame:
    """Return collected revenue, MRR, ARR, active subscribers and discounts as a single row."""
    aggregate_names = [
        "collected_net",
        "collected_discount",
        "active_mrr",
        "active_rows",
    ]
    return compute_base_aggregates(model, aggregate_names).select(
        col("collected_net").alias("total_revenue_collected"),
        col("active_mrr").alias("current_mrr"),
        billing.annualised("active_mrr").alias("current_arr"),
        col("active_rows").alias("active_subscribers"),
        col("collected_discount").alias("total_discounts_given"),
    )


def failed_payments(model: BillingModel) -> DataFrame:
    """Aggregate payment failures and recovered revenue by month. Empty sums default to 0."""
    failed_count = count_rows(billing.is_failed())
    return (
        ensure_row_count_column(model.payments)
        .groupBy(month_start("payment_date").alias("month"))
        .agg(
            count_rows().alias("total_attempts"),
            failed_count.alias("failed_count"),
            count_rows(billing.is_success()).alias("success_count"),
            percent(failed_count, count_rows()).alias("failure_rate_pct"),
            or_zero(sum_if(billing.is_failed(), "net_amount")).alias("failed_revenue"),
            or_zero(sum_if(billing.is_recovered(), "net_amount")).alias(
                "recovered_revenue"
            ),
            or_zero(sum_if(billing.is_unrecovered(), "net_amount")).alias(
                "unrecovered_revenue"
            ),
        )
        .withColumn("month", month_label("month"))
        .orderBy("month")
    )


def failed_payment_by_plan(model: BillingModel) -> DataFrame:
    """Aggregate failed payments by the plan's name and billing cycle, excluding unknown plans."""
    return (
        ensure_row_count_column(model.payments)
        .where(billing.is_failed())
        .drop("billing_cycle")
        .join(model.plans, "plan_id")
        .groupBy("plan_name", "billing_cycle")
        .agg(
            count_rows().alias("failed_count"),
            F.sum("net_amount").alias("failed_revenue"),
            or_zero(sum_if(billing.is_unrecovered(), "net_amount")).alias(
                "unrecovered_revenue"
            ),
        )
        .orderBy(desc("failed_revenue"), "plan_name", "billing_cycle")
    )


def failed_payment_reasons(model: BillingModel) -> DataFrame:
    """Aggregate failed payments by reason. ``revenue_at_risk`` includes recovered amounts."""
    failed = ensure_row_count_column(model.payments).where(billing.is_failed())
    return (
        failed.groupBy("failure_reason")
        .agg(
            count_rows().alias("occurrences"),
            F.sum("net_amount").alias("revenue_at_risk"),
        )
        .transform(_with_percent_of, failed, "occurrences", "pct_of_failures")
        .orderBy(desc("occurrences"), asc_nulls_last("failure_reason"))
    )


def churn_monthly(model: BillingModel) -> DataFrame:
    """Aggregate cancellations and new subscriptions by month, omitting months without churn."""
    churn_month = when(billing.is_churned(), month_start("end_date"))
    event_months = array(month_start("start_date"), churn_month)
    is_start = col("event") == 0
    return (
        model.subscriptions.select(
            "mrr", posexplode(event_months).alias("event", "month")
        )
        .where(col("month").isNotNull())
        .groupBy("month")
        .agg(
            count_if(~is_start).alias("churned_subs"),
            or_zero(sum_if(~is_start, "mrr")).alias("churned_mrr_lost"),
            count_if(is_start).alias("new_subs"),
        )
        .where(col("churned_subs") > 0)
        .withColumn("month", month_label("month"))
        .orderBy("month")
    )


def churn_reasons(model: BillingModel) -> DataFrame:
    """Aggregate churn by cancel reason. ``churned_customers`` counts subscription rows."""
    churned = model.subscriptions.where(billing.is_churned())
    return (
        churned.groupBy("cancel_reason")
        .agg(F.count("*").alias("churned_customers"), F.sum("mrr").alias("mrr_lost"))
        .withColumn("arr_lost", billing.annualised("mrr_lost"))
        .transform(_with_percent_of, churned, "churned_customers", "pct_of_churn")
        .orderBy(desc("churned_customers"), asc_nulls_last("cancel_reason"))
    )


def expired_subscriptions(model: BillingModel) -> DataFrame:
    """Aggregate revenue lost to expiry by segment and region, excluding unknown customers."""
    lifetime_days = datediff("end_date", "start_date")
    totals = sum_by_customer_attributes(
        model.subscriptions.where(billing.is_expired()),
        model.customers.select("customer_id", "segment", "region"),
        {
            "expired_subs": F.count("*"),
            "missed_mrr": F.sum("mrr"),
            "days": F.sum(lifetime_days),
            "dated": F.count(lifetime_days),
        },
        how="inner",
    )
    return (
        totals.withColumn("missed_arr", billing.annualised("missed_mrr"))
        .withColumn("avg_lifetime_days", rounded_ratio("days", "dated", 0))
        .drop("days", "dated")
        .orderBy(desc("missed_mrr"), "segment", "region")
    )


def downgrade_analysis(model: BillingModel) -> DataFrame:
    """Aggregate downgrades by old and new plan name, excluding unknown plans."""
    plan_names = model.plans.select("plan_id", "plan_name")
    return (
        model.downgrades.join(
            plan_names.toDF("old_plan_id", "from_plan"), "old_plan_id"
        )
        .join(plan_names.toDF("new_plan_id", "to_plan"), "new_plan_id")
        .groupBy("from_plan", "to_plan")
        .agg(
            F.count("*").alias("downgrade_count"),
            F.sum("mrr_lost").alias("monthly_mrr_lost"),
        )
        .withColumn("annual_revenue_lost", billing.annualised("monthly_mrr_lost"))
        .orderBy(desc("monthly_mrr_lost"), "from_plan", "to_plan")
    )


def discount_leakage(model: BillingModel) -> DataFrame:
    """Aggregate discounts on successful payments by plan name and band, excluding unknown plans."""
    with_plan = model.payments.join(
        model.plans.select("plan_id", "plan_name"), "plan_id"
    )
    return aggregate_discounts_by_band(with_plan, "plan_name").orderBy(
        desc("discount_given"), "plan_name", "discount_band"
    )


def aggregate_discounts_by_band(payments: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate successful payments by the ``group_by`` columns and discount band.

    The effective discount is a ratio of sums.
    """
    return (
        ensure_row_count_column(payments)
        .where(billing.is_success())
        .groupBy(*group_by, billing.discount_band().alias("discount_band"))
        .agg(
            count_rows().alias("payments"),
            F.sum("gross_amount").alias("gross_revenue"),
            F.sum("discount_amount").alias("discount_given"),
            F.sum("net_amount").alias("net_revenue"),
        )
        .withColumn(
            "effective_discount_pct", percent("discount_given", "gross_revenue")
        )
    )


def retention_metrics(model: BillingModel) -> DataFrame:
    """Return retention rate, renewal rate, ARPU, average lifetime and CLV as a single row.

    Lifetime is measured in 30-day months here, whereas the measures use calendar months.
    """
    return compute_base_aggregates(model, _RETENTION_BASE_MEASURES).select(
        col("active_rows").alias("active_subs"),
        col("lost_rows").alias("lost_subs"),
        col("subscription_rows").alias("total_subs"),
        *alias_columns(_retention_metrics()),
    )


def leakage_root_cause(model: BillingModel) -> DataFrame:
    """Return revenue leakage by category, always with all five categories in reporting order.

    ``monthly_loss`` mixes units. Churn, expiry and downgrades are monthly recurring revenue,
    while failed payments and discounts are amounts summed over all history.
    """
    categories = (
        struct(
            lit(label).alias("leakage_category"),
            col(LOSSES[loss]).alias("monthly_loss"),
        )
        for loss, label in LEAKAGE_CATEGORIES.items()
    )
    return compute_base_aggregates(model, LOSS_AGGREGATES).select(
        inline(array(*categories))
    )


def cohort_retention(model: BillingModel) -> DataFrame:
    """Compute subscription retention and retained MRR for each monthly signup cohort."""
    totals = sum_by_customer_attributes(
        model.subscriptions,
        model.customers.select(
            "customer_id", month_start("signup_date").alias("cohort")
        ),
        {
            "cohort_size": F.count("*"),
            "still_active": count_if(billing.is_active()),
            "retained_mrr": sum_if(billing.is_active(), "mrr"),
        },
        how="inner",
    )
    return totals.select(
        month_label("cohort").alias("cohort_month"),
        "cohort_size",
        "still_active",
        percent("still_active", "cohort_size", 1).alias("retention_pct"),
        or_zero("retained_mrr").alias("retained_mrr"),
    ).orderBy("cohort_month")


def _with_percent_of(
    groups: DataFrame, rows: DataFrame, count: str, name: str
) -> DataFrame:
    """Add column ``name`` with each group's ``count`` as a percentage of all ``rows``.

    Uses a scalar subquery because reasons can be high-cardinality free text, so an unpartitioned
    window over all groups could overload a single task.
    """
    return (
        groups.withColumn(
            "_all", ensure_row_count_column(rows).agg(count_rows()).scalar()
        )
        .withColumn(name, percent(count, "_all"))
        .drop("_all")
    )


def _retention_metrics() -> dict[str, Column]:
    # Cast to decimal because the product of two large counts can overflow a long.
    lifetime_divisor = (
        col("started_rows").cast("decimal(20,0)") * billing.DAYS_PER_MONTH
    )
    lifetime_margin = col("active_margin") * col("lifetime_days")
    return {
        "retention_rate_pct": percent("active_rows", "subscription_rows"),
        "renewal_rate_pct": percent("renewed_rows", "renewal_rows"),
        "arpu_monthly": rounded_ratio("active_mrr", "priced_rows", 2),
        "avg_lifetime_months": rounded_ratio("lifetime_days", lifetime_divisor, 1),
        "clv": rounded_ratio(lifetime_margin, lifetime_divisor * col("priced_rows"), 2),
    }


@dataclass(frozen=True)
class Report:
    """A standard report and the title of its section in the bundle."""

    build: Callable[[BillingModel], DataFrame]
    title: str

    @property
    def name(self) -> str:
        return self.build.__name__

    @property
    def view(self) -> str:
        return f"v_{self.name}"


REPORTS = (
    Report(kpi_summary, "Executive summary"),
    Report(revenue_overview, "Revenue"),
    Report(failed_payments, "Payment failures by month"),
    Report(failed_payment_by_plan, "Payment failures by plan"),
    Report(failed_payment_reasons, "Why payments fail"),
    Report(churn_monthly, "Cancellations by month"),
    Report(churn_reasons, "Why customers cancel"),
    Report(expired_subscriptions, "Missed renewals"),
    Report(downgrade_analysis, "Downgrades from plan to plan"),
    Report(discount_leakage, "Discounts by plan and band"),
    Report(retention_metrics, "Retention and lifetime value"),
    Report(leakage_root_cause, "Where revenue is lost"),
    Report(cohort_retention, "Signup cohorts"),
)


def preaggregate_for_reports(model: BillingModel) -> BillingModel:
    """Return the model with payments and renewals pre-aggregated to the reporting grain.

    Building multiple reports on the result scans the two large fact tables once rather than once
    per report. Their record and customer ids are dropped, so the result supports measures by
    plan, but not measures by customer or the analyses.
    """
    month = month_start("payment_date").alias("payment_date")
    payments = preaggregate(
        model.payments,
        by=[month, "plan_id", "status", "recovered", "failure_reason", "discount_pct"],
        sums=["gross_amount", "discount_amount", "net_amount"],
    )
    renewals = preaggregate(model.renewals, by=["plan_id", "renewed"])
    preaggregated = {PAYMENTS: payments, RENEWALS: renewals}
    return replace(model, tables=ChainMap(preaggregated, model.tables))


def register_reports(model: BillingModel) -> None:
    """Register the six tables and the 13 reports as temporary views, replacing existing ones."""
    model.register_tables()
    for report in REPORTS:
        report.build(model).createOrReplaceTempView(report.view)
