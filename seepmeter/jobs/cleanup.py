"""Clean raw records for reporting: deduplicate, standardize labels and add missing customers."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    lower,
    nullif,
    struct,
    trim,
    when,
)

from seepmeter.functions.arithmetic import or_zero, sum_if
from seepmeter.model import BillingModel
from seepmeter.operators.profiles import build_row_count
from seepmeter.plans.keyed import union_by_name
from seepmeter.plans.membership import KeySet
from seepmeter.plans.skew import SizeAwareLookup
from seepmeter.plans.staging import checkpoint, run_concurrently, stage
from seepmeter.schemas import STAR_TABLES
from seepmeter.sources.tables import replace_table, table_path

LABEL_COLUMNS = {
    "dim_customers": ("region", "segment", "acquisition_channel"),
    "fact_subscriptions": ("billing_cycle", "status", "cancel_reason"),
    "fact_payments": ("billing_cycle", "status", "failure_reason"),
}

_COLUMN_KEY = ("table_name", "column_name")


class _DuplicateSplit(NamedTuple):
    """A table split into duplicate candidates (``suspects``) and unique-id rows (``singles``)."""

    suspects: DataFrame
    singles: DataFrame


def clean_model(model: BillingModel, output_dir: str) -> DataFrame:
    """Write the cleaned tables and return the total and corrected row counts per label.

    Duplicate rows are dropped, and customers found only in fact tables are added with null
    attributes. Labels are trimmed, empty labels become null, and case variants are replaced by
    the most frequent spelling. Nothing else changes, so cleaning is idempotent.

    Writes the six ``tables``, the ``replaced_spellings`` mapped to their standardized labels, and
    the ``row_changes`` per table to ``output_dir``. Every run overwrites them.
    """
    facts = (name for name in STAR_TABLES if name.startswith("fact_"))
    customer_ids = union_by_name(
        model.tables[name].select("customer_id") for name in facts
    ).distinct()
    missing_customers = checkpoint(
        customer_ids.join(model.customers, "customer_id", "left_anti")
    )
    tables = {name: model.tables[name] for name in STAR_TABLES}
    tables["dim_customers"] = union_by_name([model.customers, missing_customers])
    split_tasks = (
        partial(_split_duplicate_candidates, tables[name], name) for name in STAR_TABLES
    )
    splits = dict(zip(STAR_TABLES, run_concurrently(model.spark, split_tasks)))

    label_mapping = checkpoint(_build_label_mapping(splits))
    is_corrected = ~col("spelling").eqNullSafe(col("label"))
    replaced = replace_table(
        label_mapping.where(is_corrected), f"{output_dir}/replaced_spellings"
    )
    # Wrap the label in a struct to distinguish a null replacement from a lookup miss.
    replacements = SizeAwareLookup(
        replaced.select(*_COLUMN_KEY, "spelling", struct("label").alias("replacement")),
        [*_COLUMN_KEY, "spelling"],
    )

    def write_cleaned_table(name: str) -> DataFrame:
        """Write the cleaned table and return its duplicate candidates after deduplication."""
        candidates, unique = (
            _standardize_labels(df, name, replacements) for df in splits[name]
        )
        deduped = stage(candidates.distinct(), "kept")
        replace_table(
            union_by_name([unique, deduped]), table_path(f"{output_dir}/tables", name)
        )
        return deduped

    deduped = run_concurrently(
        model.spark, (partial(write_cleaned_table, name) for name in STAR_TABLES)
    )
    candidates = {name: split.suspects for name, split in splits.items()}
    changes = _count_row_changes(
        candidates, dict(zip(STAR_TABLES, deduped)), missing_customers
    )
    replace_table(changes, f"{output_dir}/row_changes")
    return label_mapping.groupBy(*_COLUMN_KEY, "label").agg(
        F.sum("row_count").alias("row_count"),
        or_zero(sum_if(is_corrected, "row_count")).alias("mended_count"),
    )


def _split_duplicate_candidates(rows: DataFrame, table: str) -> _DuplicateSplit:
    """Split off potential duplicates, so that only the id is shuffled for all other rows."""
    key = STAR_TABLES[table].names[0]
    duplicate_keys = rows.groupBy(key).count().where(col("count") > 1)
    candidates, unique = KeySet(duplicate_keys, key).sift(rows)
    return _DuplicateSplit(stage(candidates, "suspects"), unique)


def _build_label_mapping(splits: dict[str, _DuplicateSplit]) -> DataFrame:
    """Map each ``spelling`` to its standardized ``label``, with its distinct row count."""

    def deduplicate(name: str) -> DataFrame:
        key = STAR_TABLES[name].names[0]
        candidates, unique = (
            df.select(key, *LABEL_COLUMNS[name]) for df in splits[name]
        )
        return union_by_name([unique, candidates.distinct()])

    counts = union_by_name(
        deduplicate(name)
        .unpivot([], columns, "column_name", "spelling")
        .groupBy(lit(name).alias("table_name"), "column_name", "spelling")
        .agg(count("*").alias("row_count"))
        for name, columns in LABEL_COLUMNS.items()
    )
    trimmed = nullif(trim("spelling"), lit(""))
    counts = checkpoint(
        counts.withColumns({"trimmed": trimmed, "folded": lower(trimmed)})
    )
    labels = (
        counts.groupBy(*_COLUMN_KEY, "folded", "trimmed")
        .agg((-F.sum("row_count")).alias("rarity"))
        .groupBy(*_COLUMN_KEY, "folded")
        .agg(F.min(struct("rarity", "trimmed"))["trimmed"].alias("label"))
    )
    labelled = counts.join(labels, [*_COLUMN_KEY, "folded"], "left")
    return labelled.select(*_COLUMN_KEY, "spelling", "label", "row_count")


def _standardize_labels(
    rows: DataFrame, table: str, replacements: SizeAwareLookup
) -> DataFrame:
    for column in LABEL_COLUMNS.get(table, ()):
        key = {
            "table_name": lit(table),
            "column_name": lit(column),
            "spelling": col(column),
        }
        label = when(isnull("replacement"), col(column)).otherwise(
            col("replacement.label")
        )
        joined = replacements.join(rows.withColumns(key), "left")
        rows = joined.withColumn(column, label).select(*rows.columns)
    return rows


def _count_row_changes(
    candidates: dict[str, DataFrame],
    deduped: dict[str, DataFrame],
    added_customers: DataFrame,
) -> DataFrame:
    counts = [
        build_row_count(df, table_name=name, copies=1, new=0)
        for name, df in candidates.items()
    ]
    counts += [
        build_row_count(df, table_name=name, copies=-1, new=0)
        for name, df in deduped.items()
    ]
    counts += [
        build_row_count(added_customers, table_name="dim_customers", copies=0, new=1)
    ]
    return (
        union_by_name(counts)
        .groupBy("table_name")
        .agg(
            F.sum(col("copies") * col("row_count")).alias("copies_dropped"),
            F.sum(col("new") * col("row_count")).alias("rows_added"),
        )
    )
