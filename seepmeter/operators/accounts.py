"""Revenue leakage per customer, for account management teams."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from seepmeter.functions.arithmetic import add_known, or_zero, ratio
from seepmeter.measures.catalog import LOSSES, BASE_AGGREGATES
from seepmeter.model import BillingModel
from seepmeter.plans.keyed import union_by_name
from seepmeter.plans.ordering import with_running_sums

CONCENTRATION_SHARE = Decimal("0.80")


def customer_leakage_ledger(model: BillingModel) -> DataFrame:
    """Compute revenue and the five losses for every customer in the dimension or a fact table.

    Each loss column reconciles with its category in the root-cause report. Null sums become 0.
    """
    agg_names_by_alias = {"total_revenue": "collected_net", **LOSSES}
    return (
        model.customers.select("customer_id", "segment")
        .join(_aggregate_per_customer(model, agg_names_by_alias), "customer_id", "full")
        .withColumns({name: or_zero(name) for name in agg_names_by_alias})
        .withColumn("total_leakage", add_known(*LOSSES))
    )


def leakage_concentration(
    model: BillingModel, share: Decimal = CONCENTRATION_SHARE
) -> DataFrame:
    """Return the smallest set of customers that accounts for ``share`` of all positive leakage."""
    leakage_df = (
        _aggregate_per_customer(model, LOSSES)
        .select("customer_id", add_known(*LOSSES).alias("total_leakage"))
        .where(col("total_leakage") > 0)
    )
    ranked_df = with_running_sums(
        leakage_df,
        {"position": lit(1), "cumulative": "total_leakage"},
        order_by=[desc("total_leakage"), "customer_id"],
    )
    return (
        ranked_df.withColumn(
            "grand_total", ranked_df.agg(F.sum("total_leakage")).scalar()
        )
        .where(col("cumulative") - col("total_leakage") < col("grand_total") * share)
        .select(
            "customer_id",
            "position",
            "total_leakage",
            ratio("cumulative", "grand_total").alias("cumulative_share"),
        )
    )


def _aggregate_per_customer(
    model: BillingModel, agg_names_by_alias: dict[str, str]
) -> DataFrame:
    """Compute base aggregates by each fact row's customer ID, even if not in the dimension."""
    exprs_by_fact = defaultdict(list)
    for alias, agg_name in agg_names_by_alias.items():
        exprs_by_fact[BASE_AGGREGATES[agg_name].fact].append(
            BASE_AGGREGATES[agg_name].aggregate(model).alias(alias)
        )
    return (
        union_by_name(
            model.tables[f].groupBy("customer_id").agg(*exprs)
            for f, exprs in exprs_by_fact.items()
        )
        .groupBy("customer_id")
        .agg(*(F.sum(alias).alias(alias) for alias in agg_names_by_alias))
    )
