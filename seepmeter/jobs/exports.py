"""Publish the reports and the base tables as CSV datasets for a BI tool."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from seepmeter.model import BillingModel
from seepmeter.operators.profiles import control_totals, build_row_count
from seepmeter.operators.reports import REPORTS, Report, preaggregate_for_reports
from seepmeter.plans.keyed import union_by_name
from seepmeter.plans.staging import run_concurrently
from seepmeter.schemas import STAR_TABLES
from seepmeter.sources.csv import truncate_csv, read_header, write_csv


def export_reports(model: BillingModel, output_dir: str) -> dict[str, DataFrame]:
    """Write each report to ``<output_dir>/<view>.csv`` and return the DataFrames read back."""
    aggregated = preaggregate_for_reports(model)

    def export(report: Report) -> tuple[str, DataFrame]:
        return report.view, write_csv(
            report.build(aggregated), f"{output_dir}/{report.view}.csv"
        )

    return dict(
        run_concurrently(model.spark, (partial(export, report) for report in REPORTS))
    )


def export_tables(model: BillingModel, output_dir: str) -> dict[str, DataFrame]:
    """Write each table to ``<output_dir>/<table>.csv`` and return the DataFrames read back."""

    def export(name: str) -> tuple[str, DataFrame]:
        return name, write_csv(model.tables[name], f"{output_dir}/{name}.csv")

    return dict(
        run_concurrently(model.spark, (partial(export, name) for name in STAR_TABLES))
    )


def invalidate_index(spark: SparkSession, output_dir: str) -> None:
    """Truncate the index to mark any existing bundle in ``output_dir`` as invalid."""
    truncate_csv(spark, f"{output_dir}/index.csv")


def report_bundle_export(model: BillingModel, output_dir: str) -> DataFrame:
    """Publish the 13 reports with an index file, and return the index.

    The index is built by reading the exported files back. It is truncated first and written last,
    so it has rows only if the bundle is complete.
    """
    invalidate_index(model.spark, output_dir)
    exported = export_reports(model, output_dir)

    def build_index_entry(position: int, report: Report) -> DataFrame:
        header = read_header(model.spark, f"{output_dir}/{report.view}.csv")
        return build_row_count(
            exported[report.view],
            report=report.view,
            position=position,
            section_title=report.title,
            header=",".join(header),
        )

    entries = run_concurrently(
        model.spark, (partial(build_index_entry, *e) for e in enumerate(REPORTS, 1))
    )
    index = union_by_name(entries).repartition(1).sortWithinPartitions("position")
    return write_csv(index, f"{output_dir}/index.csv")


def star_schema_export(model: BillingModel, output_dir: str) -> DataFrame:
    """Export the six tables and return control totals computed from the exported files.

    The totals are written with the export so that consumers can reconcile their import.
    """
    truncate_csv(model.spark, f"{output_dir}/control_totals.csv")
    totals = control_totals(export_tables(model, output_dir))
    return write_csv(totals.repartition(1), f"{output_dir}/control_totals.csv")
