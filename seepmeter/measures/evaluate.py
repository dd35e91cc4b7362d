"""Evaluate measures grouped by the requested attributes.

Fact tables are never joined to each other, because the fan-out would inflate their sums. Each
required fact table is scanned once and pre-aggregated by customer and plan. The results are
unioned, joined to the dimensions, and rolled up to the requested grain. Pre-aggregating before
the customer join reduces a reseller with a third of all payments to one row per plan.

Pre-aggregating by customer and month barely reduces the row count. At that grain, the fact rows
are joined directly to the customers with a skew join that handles resellers separately, which
saves a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, grouping_id, inline, lit, struct

from seepmeter.functions.arithmetic import or_zero
from seepmeter.measures.attributes import (
    CUSTOMER_ATTRIBUTES,
    FACTS,
    PLAN_ATTRIBUTES,
    RESERVED_COLUMNS,
    Attribute,
)
from seepmeter.measures.catalog import MEASURES, BASE_AGGREGATES
from seepmeter.model import BillingModel
from seepmeter.plans.condensing import ensure_row_count_column
from seepmeter.plans.keyed import alias_columns, single_row_df, union_by_name
from seepmeter.plans.skew import skew_join

Filters = Mapping[str, object]

TOTAL_SLICE = "all"


class MeasureError(ValueError):
    """Raised when a measure request is invalid or ambiguous."""


def measures_by(
    model: BillingModel,
    names: Sequence[str],
    by: Sequence[str] = (),
    where: Filters | None = None,
) -> DataFrame:
    """Compute the measures for each group with fact rows, or as a single row if ``by`` is empty.

    Customers and plans missing from their dimension have null attributes, and nulls form their
    own group. ``where`` maps each attribute to a value, a collection of values, or a function
    that builds a predicate from a column. Customer and plan filters apply to every fact table and
    always exclude rows with no match in that dimension.

    Fact-specific attributes, such as ``month``, can only be used if all the measures come from
    that fact table. Otherwise the request is ambiguous and raises :class:`MeasureError`.
    """
    return compute_base_aggregates(
        model, _get_required_aggregates(names), by, where
    ).select(*by, *_measure_columns(names))


def measures_with_subtotals(
    model: BillingModel,
    names: Sequence[str],
    by: Sequence[str],
    where: Filters | None = None,
) -> DataFrame:
    """Compute the measures for every subset of ``by`` using a cube.

    ``rolled_up`` is the grouping ID: a bitmask of the rolled-up attributes, with the first
    attribute as the most significant bit. It distinguishes subtotals from null attribute values.
    """
    agg_names = _get_required_aggregates(names)
    return (
        compute_base_aggregates(model, agg_names, by, where)
        .cube(*by)
        .agg(grouping_id().cast("int").alias("rolled_up"), *_rollup_columns(agg_names))
        .select("rolled_up", *by, *_measure_columns(names))
    )


def measures_by_each(
    model: BillingModel,
    names: Sequence[str],
    by: Sequence[str],
    where: Filters | None = None,
    share_ids: bool = False,
) -> DataFrame:
    """Compute the measures by each attribute separately, plus a grand total, in a single pass.

    ``slice_by`` is the attribute name and ``slice_value`` is its value as a string. The grand
    total has ``slice_by`` set to ``"all"`` and is returned even if the fact tables are empty. See
    :func:`compute_base_aggregates` for ``share_ids``.
    """
    agg_names = _get_required_aggregates(names)
    base_df = compute_base_aggregates(
        model, agg_names, by, where, share_ids
    ).withColumn(TOTAL_SLICE, lit(None))
    slices = array(
        *(
            struct(
                lit(name).alias("slice_by"),
                col(name).cast("string").alias("slice_value"),
            )
            for name in (TOTAL_SLICE, *by)
        )
    )
    total_df = single_row_df(base_df.sparkSession).select(
        lit(TOTAL_SLICE).alias("slice_by")
    )
    return (
        union_by_name([base_df.select(inline(slices), *agg_names), total_df])
        .groupBy("slice_by", "slice_value")
        .agg(*_rollup_columns(agg_names))
        .select("slice_by", "slice_value", *_measure_columns(names))
    )


def compute_base_aggregates(
    model: BillingModel,
    agg_names: Iterable[str],
    by: Sequence[str] = (),
    where: Filters | None = None,
    share_ids: bool = False,
) -> DataFrame:
    """Compute the sums and counts underlying the measures, for use in custom formulas.

    With ``share_ids``, IDs are deduplicated by both customer and plan even if the request uses
    only one of them. Requests by customer and by plan then count IDs the same way and can reuse
    that shuffle.
    """
    agg_names, where = list(dict.fromkeys(agg_names)), where or {}
    facts = list(dict.fromkeys(BASE_AGGREGATES[name].fact for name in agg_names))
    attributes = _resolve_attributes(facts, by, where)
    customer_selection = _Selection(CUSTOMER_ATTRIBUTES, by, where)
    plan_selection = _Selection(PLAN_ATTRIBUTES, by, where)
    join_type = "inner" if customer_selection.filters else "left"
    by_period = any(
        attributes[name].is_period for name in by if name not in CUSTOMER_ATTRIBUTES
    )

    def pre_aggregate(fact: str) -> DataFrame:
        fact_selection = _Selection(FACTS[fact].attributes, by, where)
        grain = fact_selection.slices | _dimension_keys(
            fact, customer_selection.used, plan_selection.used
        )
        df = fact_selection.passing(
            ensure_row_count_column(model.tables[fact])
        ).withColumns(grain)
        if plan_selection.filters:
            df = plan_selection.join(df, model.plans, "plan_id", "left_semi")
        if customer_selection.used and by_period:
            lookup_df = customer_selection.lookup(model.customers, "customer_id")
            df = skew_join(
                df.drop("customer_id"), lookup_df, ["_customer_id"], join_type
            )
            del grain["_customer_id"]
            grain |= customer_selection.slices
        fact_agg_names = [
            name for name in agg_names if BASE_AGGREGATES[name].fact == fact
        ]
        return _aggregate_fact(model, df, fact, list(grain), fact_agg_names, share_ids)

    partial_df = union_by_name(map(pre_aggregate, facts))
    if customer_selection.used and not by_period:
        partial_df = customer_selection.join(
            partial_df, model.customers, "customer_id", join_type
        )
    if plan_selection.slices:
        partial_df = plan_selection.join(partial_df, model.plans, "plan_id", "left")
    return (
        partial_df.groupBy(*by)
        .agg(*_rollup_columns(agg_names))
        .withColumns({name: attributes[name].label(col(name)) for name in by})
    )


class _Selection:
    """The grouping columns and filters of a request that apply to a single table."""

    def __init__(
        self, attributes: Mapping[str, Attribute], by: Sequence[str], where: Filters
    ) -> None:
        self.slices = {
            name: attributes[name].grouping() for name in by if name in attributes
        }
        self.filters = [
            _filter_condition(attributes[n].value(), spec)
            for n, spec in where.items()
            if n in attributes
        ]
        self.used = bool(self.slices or self.filters)

    def passing(self, df: DataFrame) -> DataFrame:
        return df.where(reduce(and_, self.filters)) if self.filters else df

    def lookup(self, dim_df: DataFrame, key: str) -> DataFrame:
        """Build a lookup keyed by ``_<key>``, so that ``key`` itself can be a grouping column."""
        return self.passing(dim_df).select(
            col(key).alias(f"_{key}"), *alias_columns(self.slices)
        )

    def join(self, df: DataFrame, dim_df: DataFrame, key: str, how: str) -> DataFrame:
        return df.join(self.lookup(dim_df, key), f"_{key}", how)


def _dimension_keys(
    fact: str, include_customer: bool = True, include_plan: bool = True
) -> dict[str, Column]:
    keys = {}
    if include_customer:
        keys["_customer_id"] = col("customer_id")
    if include_plan:
        keys["_plan_id"] = col(FACTS[fact].plan_column)
    return keys


def _aggregate_fact(
    model: BillingModel,
    df: DataFrame,
    fact: str,
    grain: Sequence[str],
    agg_names: Sequence[str],
    share_ids: bool,
) -> DataFrame:
    agg_exprs = [
        BASE_AGGREGATES[name].aggregate(model).alias(name) for name in agg_names
    ]
    if any(BASE_AGGREGATES[name].per_id for name in agg_names):
        dedup_grain = grain
        if share_ids:
            # Spark reuses a shuffle only if its columns are in the same order.
            keys = _dimension_keys(fact)
            df = df.drop(*keys).withColumns(keys)
            dedup_grain = sorted({*grain, *keys})
        df = df.groupBy(*dedup_grain, FACTS[fact].id_column).agg(*agg_exprs)
        agg_exprs = _rollup_columns(agg_names)
    return df.groupBy(*grain).agg(*agg_exprs)


def _rollup_columns(agg_names: Sequence[str]) -> list[Column]:
    return [
        (or_zero(F.sum(name)) if BASE_AGGREGATES[name].is_count else F.sum(name)).alias(
            name
        )
        for name in agg_names
    ]


def _measure_columns(names: Sequence[str]) -> list[Column]:
    return [MEASURES[n].formula(*map(col, MEASURES[n].tallies)).alias(n) for n in names]


def _filter_condition(column: Column, spec: object) -> Column:
    if callable(spec):
        return spec(column)
    allowed = list(spec) if isinstance(spec, list | tuple | set | frozenset) else [spec]
    is_allowed = column.isin([item for item in allowed if item is not None])
    return is_allowed | column.isNull() if None in allowed else is_allowed


def _get_required_aggregates(names: Sequence[str]) -> list[str]:
    if not names:
        raise MeasureError("name at least one measure")
    _validate_unique_names(names)
    for name in names:
        if name not in MEASURES:
            raise MeasureError(
                f"unknown measure {name!r}; choose from {', '.join(MEASURES)}"
            )
    return list(
        dict.fromkeys(agg_name for name in names for agg_name in MEASURES[name].tallies)
    )


def _resolve_attributes(
    facts: Sequence[str], by: Sequence[str], where: Filters
) -> Mapping[str, Attribute]:
    _validate_unique_names(by)
    fact_attributes = FACTS[facts[0]].attributes if len(facts) == 1 else {}
    available = {**CUSTOMER_ATTRIBUTES, **PLAN_ATTRIBUTES, **fact_attributes}
    for name in (*by, *where):
        if name in available:
            continue
        if name in RESERVED_COLUMNS:
            raise MeasureError(
                f"{name!r} is ambiguous: the measures select on it themselves"
            )
        if any(name in fact.attributes for fact in FACTS.values()):
            raise MeasureError(
                f"{name!r} is ambiguous for measures of {' and '.join(facts)}"
            )
        raise MeasureError(
            f"unknown attribute {name!r}; choose from {', '.join(available)}"
        )
    return available


def _validate_unique_names(names: Sequence[str]) -> None:
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise MeasureError(f"named more than once: {', '.join(duplicates)}")
