"""Estimate the effect of an initial discount on a subscription's retention probability.

Discounts are not randomly assigned, so a raw retention comparison suffers from selection bias.
This module uses a doubly robust learner (Kennedy, 2023): it fits a propensity model and an outcome
model, and is consistent if either is correctly specified. It only adjusts for ``FEATURES``, so any
other confounder of discounts and retention still biases the estimate.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    greatest,
    least,
    lit,
    sqrt,
    trunc,
    when,
)

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import ratio, sum_if
from seepmeter.model import BillingModel
from seepmeter.operators.discounts import get_first_payments
from seepmeter.plans.series import explode_rows
from seepmeter.plans.skew import skew_join
from seepmeter.plans.staging import checkpoint, run_concurrently
from seepmeter.predictive.learning import fit_classifier, fit_regressor, with_score
from seepmeter.sources.tables import replace_table

RETENTION_DAYS = 180
FEATURES = (
    "segment",
    "region",
    "acquisition_channel",
    "plan_name",
    "billing_cycle",
    "quarter",
)
# Maps each discount band to the column holding its propensity score versus no discount.
BAND_PROPENSITY_COLUMNS = {
    billing.LOW_DISCOUNT: "chance_of_low",
    billing.MEDIUM_DISCOUNT: "chance_of_medium",
    billing.HIGH_DISCOUNT: "chance_of_high",
}
# Clip propensities so that one subscription with an extreme weight cannot dominate an estimate.
PROPENSITY_RANGE = (0.02, 0.98)
# Regularise lightly: shrinking propensities would upweight controls unlike the band's customers.
PROPENSITY_PENALTY = 1.0
# Regularise heavily: effects are small relative to outcome noise, so differences need many examples.
EFFECT_PENALTY = 2000.0
Z_CRITICAL_95 = 1.96


def discount_uplift_model(
    model: BillingModel, output_dir: str, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Estimate each billed subscription's ``uplift`` in retention probability at ``retention_days``.

    ``stayed`` is null for subscriptions too recent to have an outcome; these are scored but
    excluded from training. The scores, the effect model and the :func:`promotion_effects` are
    written to ``output_dir``.
    """
    population = _with_nuisance_estimates(
        model, retention_days, stay_with_discount=col("discounted")
    )
    odds = sum(_propensity_odds(band) for band in BAND_PROPENSITY_COLUMNS)
    population = population.withColumn("propensity", clip_propensity(odds / (1 + odds)))
    population = checkpoint(population.withColumn("effect", doubly_robust_effect()))

    regressor = fit_regressor(population, FEATURES, "effect", EFFECT_PENALTY)
    regressor.write().overwrite().save(f"{output_dir}/model")
    scores = with_score(population, regressor, "uplift").select(
        "subscription_id",
        "discount_band",
        "discounted",
        "stayed",
        "propensity",
        "stay_without_discount",
        "uplift",
    )
    replace_table(_estimate_band_effects(population), f"{output_dir}/promotions")
    return replace_table(scores, f"{output_dir}/scores")


def promotion_effects(
    model: BillingModel, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Estimate each discount band's average retention effect on the treated, with a ``verdict``.

    ``effect`` is the band's observed retention minus its predicted retention without a discount,
    less the same residual for propensity-weighted undiscounted subscriptions. The verdict is
    ``helps`` or ``hurts`` if the 95% confidence interval excludes zero, and ``unproven`` otherwise.
    """
    return _estimate_band_effects(_with_nuisance_estimates(model, retention_days))


def verdict() -> Column:
    """Classify ``effect`` by its sign and statistical significance, given ``standard_error``."""
    effect = col("effect")
    margin = Z_CRITICAL_95 * col("standard_error")
    return (
        when(effect > margin, "helps")
        .when(effect < -margin, "hurts")
        .otherwise("unproven")
    )


def _with_nuisance_estimates(
    model: BillingModel, retention_days: int, **outcome_groups: Column
) -> DataFrame:
    """Return the study population with per-band propensity scores and retention predictions.

    One outcome model is fitted on the undiscounted subscriptions, and one for each entry in
    ``outcome_groups``, which maps an output column name to a training filter.
    """
    population = checkpoint(_build_study_population(model, retention_days))
    labelled_df = population.where(col("stayed").isNotNull())
    is_control = ~col("discounted")
    fit_tasks = {}
    for band, name in BAND_PROPENSITY_COLUMNS.items():
        training_df = labelled_df.where(is_control | (col("discount_band") == band))
        fit_tasks[name] = partial(
            fit_classifier, training_df, FEATURES, "discounted", PROPENSITY_PENALTY
        )
    for name, in_group in {
        "stay_without_discount": is_control,
        **outcome_groups,
    }.items():
        fit_tasks[name] = partial(
            fit_classifier, labelled_df.where(in_group), FEATURES, "stayed"
        )
    for name, classifier in zip(
        fit_tasks, run_concurrently(model.spark, fit_tasks.values())
    ):
        population = with_score(population, classifier, name)
    return population


def clip_propensity(propensity: Column) -> Column:
    """Clip a propensity score to ``PROPENSITY_RANGE``."""
    lower_bound, upper_bound = map(lit, PROPENSITY_RANGE)
    return least(greatest(propensity, lower_bound), upper_bound)


def _propensity_odds(band: str) -> Column:
    """Return the odds of receiving a discount in ``band`` versus no discount."""
    propensity = least(BAND_PROPENSITY_COLUMNS[band], lit(PROPENSITY_RANGE[1]))
    return propensity / (1 - propensity)


def _estimate_band_effects(population: DataFrame) -> DataFrame:
    """Compare each band's subscriptions with all controls, weighted by the band's propensity odds."""
    is_treated = col("discounted")
    weight = col("weight")
    band_weights = (
        {
            "band": lit(band),
            "weight": when(~is_treated, _propensity_odds(band)).when(
                col("discount_band") == band, 1.0
            ),
        }
        for band in BAND_PROPENSITY_COLUMNS
    )
    residual = col("stayed").cast("int") - col("stay_without_discount")

    def mean(in_group: Column) -> Column:
        return ratio(sum_if(in_group, weight * residual), sum_if(in_group, weight))

    def variance(in_group: Column) -> Column:
        return ratio(
            sum_if(in_group, (weight * residual) ** 2), sum_if(in_group, weight) ** 2
        )

    return (
        population.where(col("stayed").isNotNull())
        .select(
            "discounted", "stayed", "stay_without_discount", explode_rows(*band_weights)
        )
        .groupBy(col("band").alias("discount_band"))
        .agg(
            count_if(is_treated & weight.isNotNull()).alias("subscriptions"),
            (mean(is_treated) - mean(~is_treated)).alias("effect"),
            sqrt(variance(is_treated) + variance(~is_treated)).alias("standard_error"),
        )
        .where(col("subscriptions") > 0)
        .withColumn("verdict", verdict())
    )


def _build_study_population(model: BillingModel, retention_days: int) -> DataFrame:
    """Return subscriptions with the plan and discount of their first payment, successful or not."""
    label_date = date_add("start_date", retention_days)
    is_churned = coalesce(billing.churn_date() <= label_date, lit(False))
    subscriptions = model.subscriptions.where(col("start_date").isNotNull()).select(
        "subscription_id",
        "customer_id",
        trunc("start_date", "quarter").cast("string").alias("quarter"),
        when(label_date <= lit(model.as_of), ~is_churned).alias("stayed"),
    )
    first_payments = get_first_payments(
        model.payments, "plan_id", "discount_pct"
    ).withColumn("discount_pct", greatest("discount_pct", lit(0)))
    return (
        skew_join(subscriptions, model.customers, ["customer_id"], "left")
        .dropDuplicates(["subscription_id"])
        .join(first_payments, "subscription_id")
        .join(model.plans, "plan_id", "left")
        .select(
            "subscription_id",
            billing.discount_band().alias("discount_band"),
            (col("discount_pct") > 0).alias("discounted"),
            "stayed",
            *FEATURES,
        )
    )


def doubly_robust_effect() -> Column:
    """Return the predicted effect plus the inverse-propensity-weighted residual (AIPW)."""
    outcome = col("stayed").cast("int")
    propensity = col("propensity")
    treated_pred = col("stay_with_discount")
    control_pred = col("stay_without_discount")
    correction = when(
        col("discounted"), (outcome - treated_pred) / propensity
    ).otherwise((control_pred - outcome) / (1 - propensity))
    return treated_pred - control_pred + correction
