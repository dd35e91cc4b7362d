"""Load a delivery of CSV files into typed tables, recording a verdict for every line."""

from __future__ import annotations

import logging
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from seepmeter.model import BillingModel
from seepmeter.plans.keyed import union_by_name
from seepmeter.plans.staging import cached, run_concurrently, stage
from seepmeter.schemas import STAR_TABLES
from seepmeter.sources.delivery import FILE_KEY, Delivery
from seepmeter.sources.line_checks import LOADED, REJECTION_REASONS, CsvLineValidator
from seepmeter.sources.tables import replace_table, table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The outputs of a load: the model, the rejected lines, and the line counts by verdict."""

    model: BillingModel
    quarantine: DataFrame
    verdicts: DataFrame


def load_delivery(
    spark: SparkSession,
    delivery: Delivery,
    output_dir: str,
    by_name: bool = False,
    **assumptions,
) -> LoadResult:
    """Overwrite the six ``tables`` with the valid records and register them by name.

    Rejected lines are written to ``quarantine`` with their file, line number and verdict, and
    ``verdicts`` counts all lines. A table missing from the delivery ends up empty. With
    ``by_name``, files may have their columns in any order, and extra columns are preserved.

    Each line is validated and cast once. The raw text of valid lines is dropped at that point.
    """
    validator = CsvLineValidator(delivery, by_name=by_name)
    with ExitStack() as stack:

        def load_table(name: str) -> tuple[DataFrame, DataFrame]:
            validated_df = stack.enter_context(cached(validator.check(name)))
            path = table_path(f"{output_dir}/tables", name)
            return replace_table(
                _filter_loaded(validated_df).select("record.*"), path
            ), validated_df.drop("record")

        tables, audit_dfs = zip(
            *run_concurrently(spark, (partial(load_table, n) for n in STAR_TABLES))
        )
        lines_df = union_by_name([*audit_dfs, validator.strays()])
        not_loaded_df = validator.not_loaded(lines_df)
        by_verdict = union_by_name([_filter_loaded(lines_df), not_loaded_df]).groupBy(
            *FILE_KEY, "verdict"
        )
        counts_df = by_verdict.agg(count("*").alias("line_count"))
        quarantine_df, verdicts_df = run_concurrently(
            spark,
            [
                partial(
                    replace_table,
                    _filter_rejected(not_loaded_df),
                    f"{output_dir}/quarantine",
                ),
                partial(replace_table, counts_df, f"{output_dir}/verdicts"),
            ],
        )
    model = BillingModel(dict(zip(STAR_TABLES, tables)), **assumptions)
    model.register_tables()
    return LoadResult(model, quarantine_df, verdicts_df)


def scan_table(delivery: Delivery, table: str) -> tuple[DataFrame, int]:
    """Return one table's valid records with their ``file_name``, and the rejected line count."""
    validator = CsvLineValidator(delivery, [table])
    validated_df = stage(validator.check(table), table)
    rejected_count = _filter_rejected(validator.not_loaded(validated_df)).count()
    log.log(
        logging.WARNING if rejected_count else logging.INFO,
        "%s: %d rejected",
        table,
        rejected_count,
    )
    return _filter_loaded(validated_df).select("file_name", "record.*"), rejected_count


def _filter_loaded(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(col("verdict") == LOADED)


def _filter_rejected(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(col("verdict").isin(*REJECTION_REASONS))
