"""Predict which failed payments are likely to be recovered."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, lower, trim

from seepmeter.functions import billing
from seepmeter.model import BillingModel
from seepmeter.plans.skew import skew_join
from seepmeter.predictive.learning import fit_classifier, save_model_outputs, with_score

FEATURES = ("reason", "retries", "amount", "plan_name", "billing_cycle", "segment")


def payment_recovery_model(
    model: BillingModel, cutoff: date, output_dir: str
) -> DataFrame:
    """Train on failed payments before ``cutoff`` and score those on or after it.

    The classifier, scores and evaluation metrics are written to ``output_dir``.
    """
    before_cutoff = col("payment_date") < lit(cutoff)
    training_df = _build_failure_examples(
        model, before_cutoff & col("recovered").isin(0, 1)
    )
    classifier = fit_classifier(training_df, FEATURES, "recovered")
    scores = with_score(
        _build_failure_examples(model, ~before_cutoff),
        classifier,
        "recovery_probability",
    )
    scores = scores.select("payment_id", "recovery_probability", "recovered")
    return save_model_outputs(
        classifier, scores, "recovery_probability", "recovered", output_dir
    )


def _build_failure_examples(model: BillingModel, condition: Column) -> DataFrame:
    failed_payments = model.payments.where(billing.is_failed() & condition).select(
        "payment_id",
        "customer_id",
        "plan_id",
        "recovered",
        lower(trim("failure_reason")).alias("reason"),
        col("retry_count").cast("string").alias("retries"),
        log10(F.abs("net_amount") + 1).alias("amount"),
    )
    segments = model.customers.select("customer_id", "segment")
    return (
        skew_join(failed_payments, segments, ["customer_id"], "left")
        .distinct()
        .join(
            model.plans.select("plan_id", "plan_name", "billing_cycle"),
            "plan_id",
            "left",
        )
    )
