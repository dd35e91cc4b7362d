"""Refresh all dashboard datasets."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seepmeter.measures import MEASURES, measures_by_each
from seepmeter.measures.evaluate import TOTAL_SLICE
from seepmeter.model import BillingModel
from seepmeter.operators import dashboard
from seepmeter.operators.integrity import require_unique_keys
from seepmeter.operators.reports import REPORTS, preaggregate_for_reports
from seepmeter.plans.staging import run_concurrently
from seepmeter.sources.tables import replace_table

CUSTOMER_SLICERS = ("region", "segment", "acquisition_channel", "signup_month")
PLAN_SLICERS = ("plan_id", "plan_name", "billing_cycle", "tier_rank", "monthly_price")
SLICERS = (*CUSTOMER_SLICERS, *PLAN_SLICERS)
CARD_SLICES = (TOTAL_SLICE, "region", "segment")
CARD_MEASURES = (
    "total_revenue",
    "mrr",
    "arr",
    "active_subscribers",
    "churn_rate",
    "retention_rate",
    "renewal_rate",
    "total_leakage",
    "clv",
)

# The datasets used by each page. They are written to ``pages/<page>/<dataset>``.
PAGES = {
    "executive": ("kpi_summary",),
    "revenue": ("revenue_overview", "revenue_trend"),
    "failed_payments": (
        "failed_payments",
        "failed_payment_by_plan",
        "failed_payment_reasons",
    ),
    "churn": ("churn_monthly", "churn_reasons"),
    "expiry": ("expired_subscriptions", "expired_arr_matrix"),
    "downgrades": ("downgrade_analysis",),
    "discounts": ("discount_leakage", "discount_band_summary"),
    "retention": ("retention_metrics",),
    "leakage": ("leakage_root_cause", "leakage_share", "leakage_waterfall"),
    "cohorts": ("cohort_retention",),
    "findings": (
        "top_failure_reasons",
        "top_churn_reasons",
        "involuntary_churn",
        "segment_risk",
    ),
}
_DATASET_PATHS = {
    name: f"pages/{page}/{name}" for page, names in PAGES.items() for name in names
}


def refresh_dashboard(
    model: BillingModel, regions: Sequence[str], output_dir: str
) -> DataFrame:
    """Write the ``measures``, the executive ``cards`` and the ``pages``; return the cards.

    Datasets that read the fact tables are written first, and the rest are derived from them.
    ``regions`` are the columns of the expiry matrix.
    """
    require_unique_keys(model)
    aggregated = preaggregate_for_reports(model)

    def write_all(
        datasets: Mapping[str, Callable[[], DataFrame]],
    ) -> dict[str, DataFrame]:
        def write(name: str) -> tuple[str, DataFrame]:
            return name, replace_table(
                datasets[name](), f"{output_dir}/{_DATASET_PATHS.get(name, name)}"
            )

        return dict(
            run_concurrently(model.spark, (partial(write, name) for name in datasets))
        )

    base_datasets = write_all(
        {
            "measures": lambda: _compute_measures(model, aggregated),
            **{report.name: partial(report.build, aggregated) for report in REPORTS},
            "revenue_trend": lambda: dashboard.revenue_trend(aggregated.payments),
            "discount_band_summary": lambda: dashboard.discount_band_summary(
                aggregated.payments
            ),
        }
    )
    measures = base_datasets["measures"]
    root_cause = base_datasets["leakage_root_cause"]
    failures = base_datasets["failed_payment_reasons"]
    churn = base_datasets["churn_reasons"]
    expired = base_datasets["expired_subscriptions"]
    derived_datasets = write_all(
        {
            "cards": lambda: _build_cards(measures),
            "segment_risk": lambda: dashboard.segment_risk(
                _select_slice(measures, "segment")
            ),
            "expired_arr_matrix": lambda: dashboard.expired_arr_matrix(
                expired, regions
            ),
            "leakage_share": lambda: dashboard.leakage_share(root_cause),
            "leakage_waterfall": lambda: dashboard.leakage_waterfall(root_cause),
            "top_failure_reasons": lambda: dashboard.top_failure_reasons(failures),
            "top_churn_reasons": lambda: dashboard.top_churn_reasons(churn),
            "involuntary_churn": lambda: dashboard.involuntary_churn(churn),
        }
    )
    return derived_datasets["cards"]


def _compute_measures(model: BillingModel, aggregated: BillingModel) -> DataFrame:
    """Compute all measures in total and by each of the ``SLICERS``.

    No slice needs both customer and plan attributes. Facts aggregated by customer alone join to
    the customers without another shuffle, and the plan slices can use the pre-aggregated facts.
    """
    # Customer keys are unique, so a shuffle hash join spreads them evenly across tasks. It uses
    # less memory than sorting the partial aggregates, which have several wide rows per customer.
    customers = {"dim_customers": model.customers.hint("shuffle_hash")}
    hinted = replace(model, tables=ChainMap(customers, model.tables))
    by_customer = measures_by_each(
        hinted, list(MEASURES), CUSTOMER_SLICERS, share_ids=True
    )
    by_plan = measures_by_each(aggregated, list(MEASURES), PLAN_SLICERS, share_ids=True)
    return by_customer.unionByName(by_plan.where(col("slice_by") != TOTAL_SLICE))


def _build_cards(measures: DataFrame) -> DataFrame:
    card_slices = measures.where(col("slice_by").isin(*CARD_SLICES))
    return card_slices.select("slice_by", "slice_value", *CARD_MEASURES)


def _select_slice(measures: DataFrame, attribute: str) -> DataFrame:
    sliced = measures.where(col("slice_by") == attribute)
    return sliced.withColumnRenamed("slice_value", attribute)
