"""Uplift model for targeting retention discounts, trained on a completed campaign.

Part of the campaign assigned discounts at random with probability 0.5. In the rest, account teams
favoured at-risk subscriptions, so selection bias makes retention lower among the discounted ones
even where discounts work. Both parts train a single doubly robust learner, with a known propensity
for the randomized part and an estimated one for the observational part. A subset of the randomized
part is held out for an unbiased evaluation of the model's recommendations.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, sqrt, var_samp, when, xxhash64

from seepmeter.functions.arithmetic import ratio
from seepmeter.model import BillingModel
from seepmeter.plans.keyed import latest_per_key
from seepmeter.plans.staging import checkpoint, run_concurrently
from seepmeter.predictive.churn_risk import FEATURES, build_examples_as_of
from seepmeter.predictive.discount_uplift import (
    clip_propensity,
    doubly_robust_effect,
    verdict,
)
from seepmeter.predictive.learning import fit_classifier, fit_regressor, with_score
from seepmeter.sources.tables import replace_table

RANDOM_ASSIGNMENT = "random"
HOLDOUT_MODULUS = 3
EFFECT_PENALTY = 300.0


def campaign_uplift(
    model: BillingModel, offers_df: DataFrame, output_dir: str
) -> DataFrame:
    """Estimate each active subscription's ``uplift`` in retention probability from a discount.

    ``model`` is the pre-campaign snapshot. Only the latest offer per subscription is used, and a
    negative discount counts as no discount. Subscriptions with a missing offer, discount or outcome
    are scored but excluded from training.

    Writes ``model``, ``scores`` and ``validation`` (see :func:`evaluate_holdout_uplift`) to
    ``output_dir``.
    """
    outcomes_df = latest_per_key(offers_df, ["subscription_id"], ["offer_id"]).select(
        "subscription_id",
        (col("assignment") == RANDOM_ASSIGNMENT).alias("by_coin"),
        (col("discount_pct") > 0).alias("discounted"),
        when(col("discount_pct").isNotNull(), col("stayed") == 1).alias("stayed"),
    )
    is_randomized = col("by_coin").eqNullSafe(True)
    examples_df = checkpoint(
        build_examples_as_of(model, model.as_of, model.as_of)
        .join(outcomes_df, "subscription_id", "left")
        .withColumn(
            "held_out",
            is_randomized & (xxhash64("subscription_id") % HOLDOUT_MODULUS == 0),
        )
    )
    is_training = col("stayed").isNotNull() & ~col("held_out")
    nuisance_specs = {
        "propensity": (examples_df.where(is_training & ~is_randomized), "discounted"),
        "stay_with_discount": (
            examples_df.where(is_training & col("discounted")),
            "stayed",
        ),
        "stay_without_discount": (
            examples_df.where(is_training & ~col("discounted")),
            "stayed",
        ),
    }
    fit_actions = (
        partial(fit_classifier, df, FEATURES, label)
        for df, label in nuisance_specs.values()
    )
    for name, classifier in zip(
        nuisance_specs, run_concurrently(model.spark, fit_actions)
    ):
        examples_df = with_score(examples_df, classifier, name)
    propensity = when(is_randomized, 0.5).otherwise(clip_propensity(col("propensity")))
    examples_df = examples_df.withColumn("propensity", propensity).withColumn(
        "effect", doubly_robust_effect()
    )

    regressor = fit_regressor(
        examples_df.where(is_training), FEATURES, "effect", EFFECT_PENALTY
    )
    regressor.write().overwrite().save(f"{output_dir}/model")
    scores_df = with_score(examples_df, regressor, "uplift").select(
        "subscription_id",
        "discounted",
        "stayed",
        "held_out",
        "stay_without_discount",
        "uplift",
    )
    saved_scores_df = replace_table(scores_df, f"{output_dir}/scores")
    replace_table(evaluate_holdout_uplift(saved_scores_df), f"{output_dir}/validation")
    return saved_scores_df


def evaluate_holdout_uplift(scores_df: DataFrame) -> DataFrame:
    """Measure the discount effect on the randomized holdout, by whether one is ``advised``."""

    def retention_mean_and_variance(in_group: Column) -> tuple[Column, Column]:
        stayed = when(in_group, col("stayed").cast("int"))
        return avg(stayed), ratio(var_samp(stayed), count(stayed))

    treatment = retention_mean_and_variance(col("discounted"))
    control = retention_mean_and_variance(~col("discounted"))
    return (
        scores_df.where(col("held_out") & col("stayed").isNotNull())
        .groupBy((col("uplift") > 0).alias("advised"))
        .agg(
            count("*").alias("subscriptions"),
            (treatment[0] - control[0]).alias("effect"),
            sqrt(treatment[1] + control[1]).alias("standard_error"),
        )
        .withColumn("verdict", verdict())
    )
