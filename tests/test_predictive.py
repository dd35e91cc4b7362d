"""Test predictive models for holdout accuracy, agreement with known results and data leakage."""

import calendar
import math
import random
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from seepmeter import BillingModel
from seepmeter.predictive import churn_risk
from seepmeter.predictive.clusters import customer_value_clusters
from seepmeter.predictive.discount_uplift import (
    discount_uplift_model,
    promotion_effects,
)
from seepmeter.predictive.forecast import revenue_forecast
from seepmeter.predictive.learning import with_score
from seepmeter.predictive.lifetimes import lifetime_curve_fit
from seepmeter.predictive.payment_recovery import payment_recovery_model
from seepmeter.predictive.projection import plan_state_projection
from seepmeter.queries import QUERIES
from tests.small_business import PLANS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_model,
    make_records,
    collect_rows,
)

CUTOFF = date(2024, 6, 30)
LIVE_AT_CUTOFF_SQL = """
    SELECT DISTINCT subscription_id, (ended <= DATE '2024-12-31') IS TRUE
    FROM (SELECT *, if(status IN ('Churned', 'Expired'), end_date, NULL) AS ended
          FROM fact_subscriptions)
    WHERE start_date <= DATE '2024-06-30' AND (ended <= DATE '2024-06-30') IS NOT TRUE
"""
RANDOMISED_EFFECT_SQL = """
    SELECT avg(stayed) FILTER (discount_pct > 0) - avg(stayed) FILTER (discount_pct <= 0)
    FROM discount_offers
    WHERE assignment = 'random'
"""
LATER_FAILURES_SQL = """
    SELECT DISTINCT payment_id FROM fact_payments
    WHERE status = 'Failed' AND payment_date >= DATE '2024-07-01'
"""
CUSTOMER_FEATURES_SQL = """
    SELECT customer_id, coalesce(sum(net_amount) FILTER (status = 'Success'), 0),
           avg(if(status = 'Failed', 1, 0)), avg(if(discount_pct > 0, 1, 0))
    FROM (SELECT DISTINCT * FROM fact_payments)
    GROUP BY 1
"""


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return BillingModel.from_folder(spark, sample_dir)


def with_tables(model: BillingModel, **tables) -> BillingModel:
    return replace(model, tables={**model.tables, **tables})


def update_where(df, condition, **values):
    """Set columns to the given values in rows that match the condition."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    margins = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(margins).mean() + 1) / 2


@pytest.mark.parametrize(
    ("name", "columns", "expected", "score", "highest"),
    [
        (
            "churn_risk_model",
            "subscription_id lost",
            LIVE_AT_CUTOFF_SQL,
            "loss_probability",
            1,
        ),
        (
            "payment_recovery_model",
            "payment_id",
            LATER_FAILURES_SQL,
            "recovery_probability",
            1,
        ),
        (
            "customer_value_clusters",
            "customer_id revenue failure_share discount_share",
            CUSTOMER_FEATURES_SQL,
            "cluster",
            4,
        ),
    ],
    ids=["churn", "recovery", "clusters"],
)
def test_each_edge_case_row_is_scored_once(
    spark, like_a_cluster, awkward_dir, name, columns, expected, score, highest
):
    result = QUERIES[name](spark, awkward_dir)
    assert_same_rows(
        collect_rows(result, *columns.split()),
        connect_duckdb(awkward_dir).sql(expected).fetchall(),
    )
    assert all(0 <= value <= highest for (value,) in collect_rows(result, score))


def test_churn_labels_are_null_at_snapshot_date(small, tmp_path):
    scores = churn_risk.churn_risk_model(small, small.as_of, str(tmp_path))
    assert dict(collect_rows(scores, "subscription_id", "lost")) == {
        "S2": None,
        "S4": None,
    }


def test_churn_risk_meets_holdout_auc_and_calibration_targets(
    spark, sample, sample_dir, tmp_path
):
    scores = churn_risk.churn_risk_model(sample, CUTOFF, str(tmp_path)).toPandas()
    active_at_cutoff = connect_duckdb(sample_dir).sql(LIVE_AT_CUTOFF_SQL).fetchall()
    assert_same_rows(zip(scores.subscription_id, scores.lost), active_at_cutoff)
    auc = roc_auc(scores.loss_probability, scores.lost)
    assert auc >= 0.62
    assert scores.loss_probability.mean() == pytest.approx(scores.lost.mean(), abs=0.06)
    metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert metrics.roc_auc == pytest.approx(auc, abs=1e-3)

    saved_model = PipelineModel.load(str(tmp_path / "model"))
    rescored_df = with_score(
        churn_risk.build_examples_as_of(sample, CUTOFF, sample.as_of),
        saved_model,
        "score",
    )
    assert_same_rows(
        collect_rows(rescored_df, "subscription_id", "score"),
        zip(scores.subscription_id, scores.loss_probability),
    )


def test_churn_risk_ignores_data_unavailable_at_cutoff(sample, tmp_path):
    ends_after_cutoff = col("end_date") > CUTOFF
    subscriptions = update_where(
        sample.subscriptions, ends_after_cutoff, status="Active", end_date=None
    )
    cutoff_snapshot = with_tables(
        sample,
        fact_subscriptions=subscriptions.drop(
            "plan_id", "mrr", "auto_renew", "cancel_reason"
        ),
        fact_payments=sample.payments.where(col("payment_date") <= CUTOFF).repartition(
            5
        ),
        fact_renewals=sample.renewals.where(col("renewal_date") <= CUTOFF),
        fact_downgrades=sample.downgrades.where(col("downgrade_date") <= CUTOFF),
    )
    scores = [
        churn_risk.churn_risk_model(model, CUTOFF, str(tmp_path)).drop("lost").collect()
        for model in (sample, cutoff_snapshot)
    ]
    assert_same_rows(*scores)


def test_payment_recovery_is_accurate_without_label_leakage(
    sample, sample_dir, tmp_path
):
    holdout_start = CUTOFF + timedelta(days=1)
    scores = payment_recovery_model(sample, holdout_start, str(tmp_path)).toPandas()
    assert_same_rows(
        zip(scores.payment_id),
        connect_duckdb(sample_dir).sql(LATER_FAILURES_SQL).fetchall(),
    )
    assert scores.recovery_probability.between(0, 1).all()
    labelled = scores.dropna()
    assert roc_auc(labelled.recovery_probability, labelled.recovered) >= 0.65
    assert labelled.recovery_probability.mean() == pytest.approx(
        labelled.recovered.mean(), abs=0.1
    )

    masked_df = update_where(
        sample.payments, col("payment_date") >= holdout_start, recovered=None
    )
    masked_sample = with_tables(sample, fact_payments=masked_df)
    rescored_df = payment_recovery_model(masked_sample, holdout_start, str(tmp_path))
    assert_same_rows(
        rescored_df.drop("recovered").collect(),
        zip(scores.payment_id, scores.recovery_probability),
    )


def test_uplift_recovers_simulated_effects_despite_confounding(spark, tmp_path):
    """High-churn-risk customers get most discounts and are the only ones with retention uplift."""
    rand = random.Random(3).random
    customers, subscriptions, payments = [], [], []
    for i in range(20_000):
        high_risk = i % 2 == 0
        discounted = rand() < (0.8 if high_risk else 0.2)
        retained = rand() < (0.3 + 0.2 * discounted if high_risk else 0.9)
        ids = {
            "customer_id": f"C{i}",
            "subscription_id": f"{'F' if high_risk else 'L'}{i}",
        }
        outcome = (
            {"status": "Active"}
            if retained
            else {"status": "Churned", "end_date": "2024-03-01"}
        )
        customers.append(ids | {"segment": "Flighty" if high_risk else "Loyal"})
        subscriptions.append(ids | outcome | {"start_date": "2024-01-01"})
        offer = {"payment_date": "2024-01-01", "discount_pct": 0.1 * discounted}
        payments.append(ids | offer | {"payment_id": f"P{i}"})
    model = make_model(
        spark,
        dim_customers=customers,
        fact_subscriptions=subscriptions,
        fact_payments=payments,
    )
    scores = discount_uplift_model(model, str(tmp_path)).toPandas()

    unadjusted_retention = scores.groupby("discounted").stayed.mean()
    assert unadjusted_retention[True] < unadjusted_retention[False]
    uplift = scores.groupby(scores.subscription_id.str[0]).uplift.mean()
    assert uplift.to_dict() == pytest.approx({"F": 0.2, "L": 0.0}, abs=0.04)
    (promotion,) = spark.read.parquet(str(tmp_path / "promotions")).collect()
    assert promotion.effect == pytest.approx(
        0.8 * 0.2, abs=3 * promotion.standard_error
    )
    assert promotion.verdict == "helps"


def test_promotion_effects_use_comparable_control_groups(spark):
    """Retention depends on a segment-region interaction that the outcome model cannot learn."""
    groups = [
        # segment, region, discount, subscription count, retained count
        ("Shop", "East", 0, 1000, 800),
        ("Shop", "West", 0, 1000, 300),
        ("Studio", "East", 0, 1000, 300),
        ("Studio", "West", 0, 1000, 800),
        ("Shop", "East", 0.1, 500, 400),
        ("Shop", "West", 0.5, 500, 300),
    ]
    rows = [
        dict.fromkeys(
            ["customer_id", "subscription_id", "payment_id"], f"{group_id}-{i}"
        )
        | dict.fromkeys(["start_date", "payment_date", "end_date"], "2024-01-01")
        | {"segment": segment, "region": region, "discount_pct": discount}
        | {"status": "Active" if i < num_retained else "Churned"}
        for group_id, (segment, region, discount, size, num_retained) in enumerate(
            groups
        )
        for i in range(size)
    ]
    model = make_model(
        spark, dim_customers=rows, fact_subscriptions=rows, fact_payments=rows
    )
    assert sorted(collect_rows(promotion_effects(model).drop("standard_error"))) == [
        ("High (>30%)", 500, pytest.approx(0.6 - 0.3, abs=0.02), "helps"),
        ("Low (<=15%)", 500, pytest.approx(0.8 - 0.8, abs=0.02), "unproven"),
    ]


def test_campaign_recommendations_generalise_to_randomised_holdout(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    scores = QUERIES["campaign_uplift"](
        spark, data_dir, output_dir=str(tmp_path)
    ).toPandas()
    [(randomised_effect,)] = (
        connect_duckdb(data_dir).sql(RANDOMISED_EFFECT_SQL).fetchall()
    )
    assert scores.subscription_id.is_unique
    assert scores.uplift.mean() == pytest.approx(randomised_effect, abs=0.02)
    untargeted, targeted = sorted(
        spark.read.parquet(str(tmp_path / "validation")).collect()
    )
    assert targeted.verdict == "helps" != untargeted.verdict
    assert (
        targeted.effect
        > randomised_effect
        > untargeted.effect + 2 * untargeted.standard_error
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_within_cluster_variance_is_low(spark, data_root, tmp_path, scale):
    data_dir = str(data_root / scale)
    customers = QUERIES["customer_value_clusters"](
        spark, data_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(
        customers.drop("cluster").collect(),
        connect_duckdb(data_dir).sql(CUSTOMER_FEATURES_SQL).fetchall(),
    )

    pdf = customers.toPandas()
    features = pdf[["failure_share", "discount_share"]].assign(
        r=np.log1p(pdf.revenue.clip(0))
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.cluster).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == pdf.cluster).mean() >= 0.9
    assert (
        distances[pdf.index, pdf.cluster].sum() <= 0.33 * (features**2).to_numpy().sum()
    )
    sizes = collect_rows(
        spark.read.parquet(str(tmp_path / "centres")), "cluster", "customers"
    )
    assert dict(sizes) == pdf.cluster.value_counts().to_dict()


def test_clusters_are_independent_of_partitioning(sample, configure, tmp_path):
    first = customer_value_clusters(sample.payments, str(tmp_path)).collect()
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    second = customer_value_clusters(
        sample.payments.repartition(7), str(tmp_path)
    ).collect()
    assert_same_rows(first, second)


def test_forecast_is_accurate_without_lookahead_bias(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    quarter_start = date(2024, 10, 1)
    model = BillingModel.from_folder(spark, data_dir)
    forecast = collect_rows(revenue_forecast(model, quarter_start))
    actual = connect_duckdb(data_dir).sql("""
        SELECT plan_name, strftime(payment_date, '%Y-%m'), sum(net_amount)
        FROM (SELECT DISTINCT * FROM fact_payments) JOIN dim_plans USING (plan_id)
        WHERE status = 'Success' AND payment_date BETWEEN '2024-10-01' AND '2024-12-31'
        GROUP BY 1, 2
        """)
    assert_same_rows([(*row[:2], row[3]) for row in forecast], actual.fetchall())
    assert sum(abs(row[2] - row[3]) for row in forecast) <= 0.15 * sum(
        row[3] for row in forecast
    )

    history = with_tables(
        model, fact_payments=model.payments.where(col("payment_date") < quarter_start)
    )
    assert_same_rows(
        revenue_forecast(history, quarter_start).collect(),
        [(*r[:3], 0) for r in forecast],
    )


def test_forecast_captures_trend_and_annual_seasonality(spark):
    days = {month: calendar.monthrange(2024, month)[1] for month in range(1, 10)}
    payments = make_records(
        "payment_id plan_id payment_date status net_amount",
        *((f"P{m}", "BUSH_M", date(2024, m, 9), "Success", m * days[m]) for m in days),
        ("peak", "FOREST_A", "2023-11-20", "Success", 6000),
        ("failed", "BUSH_M", "2024-09-09", "Failed", 999),
        ("undated", "BUSH_M", None, "Success", 999),
        ("unpriced", "BUSH_M", "2024-09-09", "Success", None),
        ("unplanned", "GONE", "2024-09-09", "Success", 999),
    )
    model = make_model(spark, dim_plans=PLANS, fact_payments=payments * 2)
    forecast = revenue_forecast(model, date(2024, 10, 1)).where("forecast_revenue > 0")
    assert sorted(collect_rows(forecast.drop("actual_revenue"))) == [
        ("Bush", "2024-10", 10 * 31),
        ("Bush", "2024-11", 11 * 30),
        ("Bush", "2024-12", 12 * 31),
        ("Forest", "2024-11", 6000),
    ]


def test_forecast_is_clipped_at_zero_for_declining_plan(spark):
    payments = make_records(
        "payment_id plan_id payment_date status net_amount",
        *(
            (f"P{m}", "SEED_M", date(2024, m, 1), "Success", 1000 - 200 * m)
            for m in range(1, 5)
        ),
    )
    model = make_model(spark, dim_plans=PLANS, fact_payments=payments)
    assert (
        collect_rows(revenue_forecast(model, date(2024, 10, 1)), "forecast_revenue")
        == [(0,)] * 12
    )


def test_weibull_fit_maximises_censored_likelihood(spark):
    rng, as_of = random.Random(5), date(2024, 12, 31)
    subscriptions, observations = [], []
    for i in range(4000):
        age = rng.randint(1, 700)
        lifetime = math.ceil(30 * rng.weibullvariate(14, 1.6))
        start = as_of - timedelta(days=age)
        churn_fields = {
            "status": "Churned",
            "end_date": start + timedelta(days=lifetime),
        }
        row = {
            "subscription_id": f"S{i}",
            "customer_id": "C1",
            "start_date": start,
            "mrr": 50,
        }
        subscriptions.append(
            row | (churn_fields if lifetime <= age else {"status": "Active"})
        )
        observations.append((min(age, lifetime) / 30, lifetime <= age))
    undersized_segment = [
        row | {"subscription_id": f"T{i}", "customer_id": "C2"}
        for i, row in enumerate(subscriptions[:9])
    ]
    model = make_model(
        spark,
        fact_subscriptions=subscriptions + subscriptions[:500] + undersized_segment,
        dim_customers=[{"customer_id": "C2", "segment": "Rare"}],
    )
    (fit,) = lifetime_curve_fit(model).collect()
    months, churned = np.array(observations).T

    def log_likelihood(shape, scale):
        log_hazard = np.log(shape / scale) + (shape - 1) * np.log(months / scale)
        return (churned * log_hazard - (months / scale) ** shape).sum()

    assert (fit.segment, fit.subscriptions, fit.lost) == (None, 4000, churned.sum())
    assert (fit.shape, fit.scale) == pytest.approx((1.6, 14), rel=0.05)
    for factor in (0.99999, 1.00001):
        assert log_likelihood(fit.shape * factor, fit.scale) < log_likelihood(
            fit.shape, fit.scale
        )
        assert log_likelihood(fit.shape, fit.scale * factor) < log_likelihood(
            fit.shape, fit.scale
        )
    mean = fit.scale * math.gamma(1 + 1 / fit.shape)
    assert (fit.expected_lifetime_months, fit.clv) == pytest.approx(
        (mean, 40 * mean), rel=1e-11
    )


def test_projection_applies_observed_churn_rate(spark, small):
    """The lowest tier has a 2/3 self-transition rate; the next tier has no observed transitions."""
    subscriptions = update_where(
        small.subscriptions, col("subscription_id") == "S5", status="Active"
    )
    projected_df = plan_state_projection(
        with_tables(small, fact_subscriptions=subscriptions), steps=2
    )
    assert_same_rows(
        collect_rows(projected_df.where("step = 2"), "plan_id", "expected_subs"),
        [("SEED_M", 4 / 9), ("BUSH_M", 1), ("TREE_M", 0)],
    )
