"""Full warehouse refresh, from raw CSV files to stored tables, views and exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seepmeter.jobs.exports import export_reports, export_tables
from seepmeter.jobs.load import load_delivery
from seepmeter.model import BillingModel
from seepmeter.operators.profiles import dataset_manifest
from seepmeter.operators.reports import register_reports
from seepmeter.plans.staging import run_concurrently
from seepmeter.sources.csv import truncate_csv, write_csv
from seepmeter.sources.delivery import read_delivery
from seepmeter.sources.files import require_output_outside_input


@dataclass(frozen=True)
class RebuildResult:
    """The stored model, and the reports read back from their exports, keyed by view name."""

    model: BillingModel
    reports: dict[str, DataFrame]


def rebuild_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    by_name: bool = False,
    **assumptions,
) -> RebuildResult:
    """Rebuild the warehouse from the delivery in ``input_dir``.

    Writes to ``output_dir`` the stored ``tables``, the load's ``quarantine`` and ``verdicts``,
    every table and report as CSV in ``export``, and their row counts in ``manifest.csv``. Each run
    overwrites all of these, leaving no stale output from earlier or interrupted runs. The manifest
    is truncated first and written last, so it has rows only if all other outputs are complete.

    Files must have exactly the declared columns, unless columns are resolved ``by_name``.
    """
    require_output_outside_input(spark, output_dir, input_dir)
    delivery = read_delivery(spark, input_dir)
    truncate_csv(spark, f"{output_dir}/manifest.csv")
    model = load_delivery(spark, delivery, output_dir, by_name, **assumptions).model
    reports, *_ = run_concurrently(
        spark,
        [
            lambda: export_reports(model, f"{output_dir}/export"),
            lambda: export_tables(model, f"{output_dir}/export"),
            lambda: register_reports(model),
        ],
    )
    write_csv(
        dataset_manifest(model, reports).repartition(1), f"{output_dir}/manifest.csv"
    )
    return RebuildResult(model, reports)
