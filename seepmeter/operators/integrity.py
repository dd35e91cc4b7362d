"""Data quality checks that validate the model before its reports are used."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero
from seepmeter.measures.catalog import DOWNGRADES, PAYMENTS, RENEWALS, SUBSCRIPTIONS
from seepmeter.measures.evaluate import compute_base_aggregates
from seepmeter.model import BillingModel
from seepmeter.operators import reports
from seepmeter.plans.keyed import single_row_df, union_by_name
from seepmeter.plans.skew import SizeAwareLookup
from seepmeter.schemas import STAR_TABLES

_COMMON_CHECKS = ("repeated_id", "unknown_customer", "unknown_plan")
CHECKS = {
    SUBSCRIPTIONS: (*_COMMON_CHECKS, "bad_status", "bad_dates"),
    PAYMENTS: (*_COMMON_CHECKS, "unknown_subscription", "bad_status", "bad_amounts"),
    DOWNGRADES: (*_COMMON_CHECKS, "unknown_subscription", "bad_amounts"),
    RENEWALS: (*_COMMON_CHECKS, "unknown_subscription"),
}

# Totals that each report must reconcile to, as (identity, report column, base aggregate).
RECONCILIATION_RULES = {
    reports.failed_payment_by_plan: (
        ("failed_count", "failed_count", "failed_rows"),
        ("failed_revenue", "failed_revenue", "failed_net"),
    ),
    reports.discount_leakage: (
        ("revenue", "net_revenue", "collected_net"),
        ("discounts", "discount_given", "collected_discount"),
    ),
    reports.churn_monthly: (("churn_mrr", "churned_mrr_lost", "churned_mrr"),),
    reports.expired_subscriptions: (("expired_mrr", "missed_mrr", "expired_mrr"),),
    reports.cohort_retention: (
        ("active_mrr", "retained_mrr", "active_mrr"),
        ("subscriptions", "cohort_size", "subscription_rows"),
    ),
    reports.downgrade_analysis: (
        ("downgrade_mrr", "monthly_mrr_lost", "downgraded_mrr"),
    ),
}


class IntegrityError(ValueError):
    """Raised when the model violates a constraint that reports depend on for correct results."""


def require_unique_keys(model: BillingModel) -> None:
    """Raise on duplicate customer or plan ids, which would fan out joins with the fact tables."""
    keys = union_by_name(
        model.tables[name].select(lit(name).alias("table_name"), col(key).alias("key"))
        for name, key in (("dim_customers", "customer_id"), ("dim_plans", "plan_id"))
    )
    duplicate = (
        keys.groupBy("table_name", "key").count().where(col("count") > 1).first()
    )
    if duplicate:
        raise IntegrityError(
            f"{duplicate.table_name} has the key {duplicate.key!r} more than once"
        )


def find_violations(model: BillingModel) -> DataFrame:
    """Return the ``record_id`` of every fact row that fails one of the ``CHECKS``.

    ``violations`` is the number of rows with that id that fail the check.
    """
    row_violations = union_by_name(_find_row_violations(model))
    record_violations = row_violations.groupBy(
        "table_name", "check_name", "record_id"
    ).agg(count("*").alias("violations"))
    duplicates = (
        union_by_name(_select_fact_records(model, fact) for fact in CHECKS)
        .groupBy("table_name", "record_id")
        .agg((count("*") - 1).alias("violations"))
        .where(col("violations") > 0)
        .withColumn("check_name", lit("repeated_id"))
    )
    return union_by_name([record_violations, duplicates])


def count_violations(violations: DataFrame) -> DataFrame:
    """Count the failing rows for each of the ``CHECKS``, reporting 0 for checks that pass."""
    check_structs = (
        struct(lit(fact).alias("table_name"), lit(check).alias("check_name"))
        for fact, check_names in CHECKS.items()
        for check in check_names
    )
    all_checks = single_row_df(violations.sparkSession).select(
        inline(array(*check_structs))
    )
    return (
        union_by_name([violations, all_checks])
        .groupBy("table_name", "check_name")
        .agg(or_zero(F.sum("violations")).alias("violations"))
    )


def report_reconciliation(model: BillingModel) -> DataFrame:
    """Reconcile the sums of the breakdown reports against the headline totals.

    Differences come from rows that a breakdown excludes: those with an unknown plan or customer,
    or churn without an end date. On clean data, all differences are 0.
    """
    model = reports.preaggregate_for_reports(model)
    headline = {
        name: agg for rules in RECONCILIATION_RULES.values() for name, _, agg in rules
    }
    totals = [
        _unpivot_totals(
            compute_base_aggregates(model, headline.values()), headline, "headline"
        )
    ]
    for report, rules in RECONCILIATION_RULES.items():
        columns = {name: column for name, column, _ in rules}
        totals.append(_unpivot_totals(report(model), columns, "breakdown"))
    return (
        union_by_name(totals)
        .groupBy("identity")
        .agg(
            *(
                or_zero(F.sum(source)).alias(source)
                for source in ("headline", "breakdown")
            )
        )
        .withColumn("difference", col("headline") - col("breakdown"))
    )


def _unpivot_totals(
    df: DataFrame, columns: dict[str, str], value_column: str
) -> DataFrame:
    totals = (
        F.sum(column).cast("decimal(38,2)").alias(name)
        for name, column in columns.items()
    )
    return df.agg(*totals).unpivot([], list(columns), "identity", value_column)


def _select_fact_records(model: BillingModel, fact: str, *columns: str) -> DataFrame:
    record_id = col(STAR_TABLES[fact].names[0]).alias("record_id")
    return model.tables[fact].select(lit(fact).alias("table_name"), record_id, *columns)


def _find_row_violations(model: BillingModel) -> Iterator[DataFrame]:
    """Yield the violations of all checks except ``repeated_id``, in one scan per fact table."""
    parent_keys = {
        "unknown_customer": model.customers.select("customer_id"),
        "unknown_subscription": model.subscriptions.select("subscription_id"),
    }
    orphans = {
        check: _find_orphan_keys(model, check, ids)
        for check, ids in parent_keys.items()
    }
    for fact, rules in _build_row_rules().items():
        df = _select_fact_records(model, fact, "*")
        for check, orphan_lookup in orphans.items():
            if check in CHECKS[fact]:
                df = orphan_lookup.join(df, "left")
                rules[check] = col(check) | isnull(*orphan_lookup.key)
        plan_columns = [
            name for name in STAR_TABLES[fact].names if name.endswith("plan_id")
        ]
        for name in plan_columns:
            known_plans = model.plans.select(col("plan_id").alias(f"known_{name}"))
            df = df.join(known_plans, col(name) == col(f"known_{name}"), "left")
        rules["unknown_plan"] = reduce(
            or_, (isnull(f"known_{name}") for name in plan_columns)
        )
        failed_checks = array(
            *(when(violated, check) for check, violated in rules.items())
        )
        yield (
            df.where(reduce(or_, rules.values()))
            .select(
                "table_name", "record_id", explode(failed_checks).alias("check_name")
            )
            .where(col("check_name").isNotNull())
        )


def _build_row_rules() -> dict[str, dict[str, Column]]:
    def is_not_true(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    start = col("start_date")
    end = col("end_date")
    bad_dates = (
        start.isNull()
        | (end < start)
        | (billing.is_active() & end.isNotNull())
        | (billing.is_lost() & end.isNull())
    )
    expected_net = col("gross_amount") - col("discount_amount")
    expected_mrr_lost = col("old_mrr") - col("new_mrr")
    return {
        SUBSCRIPTIONS: {
            "bad_status": is_not_true(billing.is_active() | billing.is_lost()),
            "bad_dates": bad_dates,
        },
        PAYMENTS: {
            "bad_status": is_not_true(billing.is_success() | billing.is_failed()),
            "bad_amounts": is_not_true(expected_net == col("net_amount")),
        },
        DOWNGRADES: {"bad_amounts": is_not_true(expected_mrr_lost == col("mrr_lost"))},
        RENEWALS: {},
    }


def _find_orphan_keys(
    model: BillingModel, check: str, parent_keys: DataFrame
) -> SizeAwareLookup:
    """Find foreign keys missing from ``parent_keys``. They are usually few enough to broadcast."""
    (key,) = parent_keys.columns
    foreign_keys = [
        model.tables[fact].select(key) for fact in CHECKS if check in CHECKS[fact]
    ]
    orphan_keys = (
        union_by_name(
            [*foreign_keys, parent_keys.select(key, lit(True).alias("known"))]
        )
        .groupBy(key)
        .agg((count("known") == 0).alias(check))
        .where(check)
    )
    return SizeAwareLookup(orphan_keys, [key])
