"""Period close: roll the model forward to a cutoff and reconcile the changes in key metrics."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from seepmeter.functions import billing
from seepmeter.functions.arithmetic import or_zero, sum_if
from seepmeter.jobs.exports import report_bundle_export, invalidate_index
from seepmeter.model import BillingModel
from seepmeter.operators.reports import register_reports
from seepmeter.plans.keyed import alias_columns, union_by_name
from seepmeter.plans.membership import KeySet
from seepmeter.plans.series import explode_rows
from seepmeter.plans.staging import checkpoint, run_concurrently
from seepmeter.schemas import STAR_TABLES, TIMESTAMP_NTZ
from seepmeter.sources.changes import get_latest_versions
from seepmeter.sources.files import read_metadata, write_note
from seepmeter.sources.tables import replace_table, table_path

FEEDS = {"fact_payments": "payment_feed", "fact_subscriptions": "subscription_feed"}
# Per table, maps each metric to its row predicate and the column to sum.
BRIDGE_METRICS = {
    "fact_payments": {
        "total_revenue": (billing.is_success, "net_amount"),
        "discount_loss": (billing.is_success, "discount_amount"),
        "failed_payment_loss": (billing.is_unrecovered, "net_amount"),
    },
    "fact_subscriptions": {
        "mrr": (billing.is_active, "mrr"),
        "churn_loss": (billing.is_churned, "mrr"),
        "expired_loss": (billing.is_expired, "mrr"),
    },
}

_VERSION_COLUMNS = ("last_event_time", "last_event_id")


def close_period(
    opening: BillingModel,
    feeds: Mapping[str, DataFrame],
    cutoff: date,
    output_dir: str,
    previous_dir: str | None = None,
) -> DataFrame:
    """Apply the events received before ``cutoff``, 00:00 UTC, and return the metric bridge.

    The bridge reconciles each metric from ``opening`` to ``closing`` through the amounts of
    ``added``, ``removed`` and ``changed`` ids. It is written to ``output_dir`` as ``bridge``, along
    with the six closed ``tables``, the later events as ``carried_forward``, the ``movements`` of
    every id that changed a metric, and the ``reports`` as of the day before the cutoff.

    If the opening tables come from a previous close, pass its output directory as
    ``previous_dir``. Its carried-forward events are then included, and its ``applied`` versions
    prevent a late or duplicate event from overwriting a newer one. That close must have
    completed, with an earlier cutoff.

    The opening tables are never modified and every output is overwritten, so the job is
    idempotent and safe to rerun after a failure.
    """

    def read_previous(subdir: str, name: str) -> DataFrame:
        return spark.read.parquet(table_path(f"{previous_dir}/{subdir}", name))

    def write_output(df: DataFrame, subdir: str, name: str) -> DataFrame:
        return replace_table(df, table_path(f"{output_dir}/{subdir}", name))

    def close_table(name: str) -> tuple[DataFrame, DataFrame | None]:
        df, movements = opening.tables[name], None
        if name in FEEDS:
            feed, key = feeds[FEEDS[name]], df.columns[0]
            if previous_dir:
                feed = feed.unionByName(read_previous("carried_forward", FEEDS[name]))
            is_before_cutoff = col("received_at") < lit(cutoff).cast(TIMESTAMP_NTZ)
            write_output(
                feed.where(~is_before_cutoff).distinct(), "carried_forward", FEEDS[name]
            )
            versions = checkpoint(
                get_latest_versions(feed.where(is_before_cutoff), df.columns)
            )
            if previous_dir:
                versions = checkpoint(
                    _filter_newer_versions(
                        versions, read_previous("applied", name), key
                    )
                )
            changed_keys = KeySet(versions, key)
            applied = versions.select(key, *_VERSION_COLUMNS)
            if previous_dir:
                applied = applied.unionByName(
                    changed_keys.others(read_previous("applied", name))
                )
            write_output(applied, "applied", name)
            df, movements = _roll_forward(name, df, versions, changed_keys)
        return write_output(df.distinct(), "tables", name), movements

    spark = opening.spark
    if previous_dir:
        previous_cutoff = read_metadata(spark, f"{previous_dir}/cutoff.json")
        if previous_cutoff is None or date.fromisoformat(previous_cutoff) >= cutoff:
            raise ValueError(f"{previous_dir} holds no finished close before {cutoff}")
    write_note(spark, f"{output_dir}/cutoff.json", None)
    invalidate_index(spark, f"{output_dir}/reports")
    tables, movement_dfs = zip(
        *run_concurrently(spark, (partial(close_table, name) for name in STAR_TABLES))
    )
    closed = replace(
        opening, tables=dict(zip(STAR_TABLES, tables)), as_of=cutoff - timedelta(1)
    )

    def write_bridge() -> DataFrame:
        all_movements = union_by_name(df for df in movement_dfs if df is not None)
        movements = replace_table(all_movements, f"{output_dir}/movements")
        return replace_table(_build_bridge(closed, movements), f"{output_dir}/bridge")

    publish = partial(report_bundle_export, closed, f"{output_dir}/reports")
    bridge, *_ = run_concurrently(
        spark, [write_bridge, publish, partial(register_reports, closed)]
    )
    write_note(spark, f"{output_dir}/cutoff.json", cutoff.isoformat())
    return bridge


def _metric_amounts(table: str) -> dict[str, Column]:
    """Return expressions for a row's contribution to each of the table's metrics."""
    return {
        metric: or_zero(when(predicate(), col(column)))
        for metric, (predicate, column) in BRIDGE_METRICS[table].items()
    }


def _filter_newer_versions(
    versions: DataFrame, applied: DataFrame, key: str
) -> DataFrame:
    """Keep the versions that are newer than any applied to the same id by previous closes."""
    version = struct(*_VERSION_COLUMNS)
    previous = KeySet(versions, key).matching(applied).select(key, version.alias("was"))
    joined = versions.join(previous, key, "left")
    return joined.where(isnull("was") | (version > col("was"))).drop("was")


def _roll_forward(
    table: str, df: DataFrame, versions: DataFrame, changed_keys: KeySet
) -> tuple[DataFrame, DataFrame]:
    """Apply upserts and deletes, and return the closing rows and the metric movements.

    Movements hold the opening and closing amounts for each metric and id whose amount changed.
    An amount is null if the row does not exist on that side.
    """
    key = df.columns[0]
    current = versions.where("is_current").select(*df.columns)
    amounts = struct(*alias_columns(_metric_amounts(table)))
    opening_amounts = (
        changed_keys.matching(df).select(key, amounts.alias("opening")).distinct()
    )
    metric_rows = (
        {
            "figure": lit(name),
            **{side: col(side)[name] for side in ("opening", "closing")},
        }
        for name in BRIDGE_METRICS[table]
    )
    movements = (
        opening_amounts.join(current.select(key, amounts.alias("closing")), key, "full")
        .select(col(key).alias("record_id"), explode_rows(*metric_rows))
        .where(or_zero("opening") != or_zero("closing"))
    )
    return changed_keys.others(df).unionByName(current), movements


def _build_bridge(closed: BillingModel, movements: DataFrame) -> DataFrame:
    """Build the bridge. Amounts are exact, so opening is derived as closing minus net movements."""
    totals = (
        closed.tables[table]
        .agg(
            *(
                F.sum(amount).alias(metric)
                for metric, amount in _metric_amounts(table).items()
            )
        )
        .unpivot([], list(BRIDGE_METRICS[table]), "figure", "total")
        for table in BRIDGE_METRICS
    )
    net_change = or_zero(F.sum("closing")) - or_zero(F.sum("opening"))
    added = or_zero(sum_if(isnull("opening"), "closing"))
    removed = or_zero(sum_if(isnull("closing"), "opening"))
    closing = or_zero(F.max("total"))
    return (
        union_by_name([movements, *totals])
        .groupBy("figure")
        .agg(
            (closing - net_change).alias("opening"),
            added.alias("added"),
            removed.alias("removed"),
            (net_change - added + removed).alias("changed"),
            closing.alias("closing"),
        )
    )
