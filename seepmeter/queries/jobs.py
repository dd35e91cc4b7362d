"""Queries that run loads, exports and incremental updates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seepmeter.jobs import exports
from seepmeter.jobs.cleanup import clean_model
from seepmeter.jobs.close import close_period
from seepmeter.jobs.load import load_delivery, scan_table
from seepmeter.jobs.payment_updates import FailureReport, merge_payment_feed
from seepmeter.jobs.warehouse import rebuild_warehouse
from seepmeter.model import BillingModel
from seepmeter.operators import profiles
from seepmeter.operators.reports import REPORTS, preaggregate_for_reports
from seepmeter.plans.staging import new_staging_path
from seepmeter.queries.registry import query
from seepmeter.schemas import STAR_TABLES
from seepmeter.sources.delivery import read_delivery
from seepmeter.sources.files import require_output_outside_input
from seepmeter.sources.tables import TableCatalog, read_table


@query
def warehouse_rebuild(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **assumptions
) -> DataFrame:
    """Load a CSV delivery, create the views and run all exports; return the root cause report."""
    target_dir = output_dir or new_staging_path(spark, "warehouse")
    return rebuild_warehouse(spark, data_dir, target_dir, **assumptions).reports[
        "v_leakage_root_cause"
    ]


@query
def csv_rebuild_by_name(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **assumptions
) -> DataFrame:
    """Rebuild from CSV files that may have reordered or extra columns; return control totals."""
    target_dir = output_dir or new_staging_path(spark, "warehouse")
    tables = rebuild_warehouse(
        spark, data_dir, target_dir, by_name=True, **assumptions
    ).model.tables
    return profiles.control_totals(
        {n: tables[n].select(*s.names) for n, s in STAR_TABLES.items()}
    )


@query
def model_cleanup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate rows, normalize labels and add missing customers; return the labels."""
    target_dir = output_dir or new_staging_path(spark, "cleanup")
    require_output_outside_input(spark, f"{target_dir}/tables", data_dir)
    return clean_model(BillingModel.from_folder(spark, data_dir), target_dir)


@query
def month_end_close(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2025, 2, 1),
    previous_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply both change feeds up to a cutoff, republish the reports, and return a KPI bridge.

    The opening state is the prior close in ``previous_dir`` if given, otherwise the snapshot.
    """
    target_dir = output_dir or new_staging_path(spark, "close")
    require_output_outside_input(spark, f"{target_dir}/tables", data_dir)
    opening_dir = f"{previous_dir}/tables" if previous_dir else data_dir
    require_output_outside_input(spark, f"{target_dir}/tables", opening_dir)
    opening_model = BillingModel.from_folder(spark, opening_dir)
    return close_period(
        opening_model, TableCatalog(spark, data_dir), cutoff, target_dir, previous_dir
    )


@query
def csv_model_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load a CSV delivery's valid records, and count its lines by file and validation result."""
    target_dir = output_dir or new_staging_path(spark, "load")
    require_output_outside_input(spark, target_dir, data_dir)
    return load_delivery(spark, read_delivery(spark, data_dir), target_dir).verdicts


@query
def payments_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a CSV delivery's payments into typed rows, and log the rejected record count."""
    records, _ = scan_table(read_delivery(spark, data_dir), "fact_payments")
    return records


@query
def report_bundle_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, **assumptions
) -> DataFrame:
    """Export the 13 reports as CSV datasets, and return the bundle index."""
    model = BillingModel.from_folder(spark, data_dir, **assumptions)
    return exports.report_bundle_export(
        model, output_dir or new_staging_path(spark, "reports")
    )


@query
def star_schema_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the six tables as CSV, and return control totals computed from the exported files."""
    target_dir = output_dir or new_staging_path(spark, "star")
    require_output_outside_input(spark, target_dir, data_dir)
    return exports.star_schema_export(
        BillingModel.from_folder(spark, data_dir), target_dir
    )


@query
def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the six tables and 13 reports without exporting them."""
    model = BillingModel.from_folder(spark, data_dir)
    preaggregated = preaggregate_for_reports(model)
    reports = {report.view: report.build(preaggregated) for report in REPORTS}
    return profiles.dataset_manifest(model, reports)


@query
def payment_feed_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge new, corrected, recovered and deleted payments into the stored payment table."""
    return merge_payment_feed(
        read_table(spark, data_dir, "fact_payments"),
        read_table(spark, data_dir, "payment_feed"),
        output_dir or new_staging_path(spark, "payments"),
    )


@query
def failed_payments_incremental(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored monthly failure report from the feed in weekly batches."""
    report = FailureReport(
        spark, output_dir or new_staging_path(spark, "failure-report")
    )
    report.seed(read_table(spark, data_dir, "fact_payments"))
    report.apply_weekly(read_table(spark, data_dir, "payment_feed"))
    return report.read()
