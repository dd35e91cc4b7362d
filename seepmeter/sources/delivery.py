"""Read external CSV deliveries as lines. Multiline records are not supported.

Large files are read in splits, and a split does not know how many lines precede it. Each line is
therefore identified by its ``split`` and ``counter``; line numbers are computed only where needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)

from seepmeter.plans.series import cumulative_window
from seepmeter.plans.skew import SizeAwareLookup
from seepmeter.schemas import STAR_TABLES
from seepmeter.sources.files import exists
from seepmeter.sources.tables import read_table, table_path

FILE_KEY = ("table_name", "file_name")
LINE_POSITION_KEY = (*FILE_KEY, "split", "counter")


@dataclass(frozen=True)
class LineTableDelivery:
    """A delivery stored as a table of ``table_name``, ``file_name``, ``line_no`` and ``raw_line``."""

    rows: DataFrame

    def lines(self, table_filter: Column) -> DataFrame:
        """Return ``LINE_POSITION_KEY`` and ``raw_line`` for the tables matching the filter."""
        position_cols = lit(0).alias("split"), col("line_no").alias("counter")
        return self.rows.where(table_filter).select(
            *FILE_KEY, *position_cols, "raw_line"
        )

    def first_lines(self, table_filter: Column) -> DataFrame:
        """Return line 1 of each matching file, if present."""
        return self.rows.where(table_filter & (col("line_no") == 1)).select(
            *FILE_KEY, "raw_line"
        )

    def numbered(self, lines_df: DataFrame, among: DataFrame) -> DataFrame:
        """Add ``line_no`` to ``lines_df``. ``among`` holds every line position in the same files."""
        return lines_df.withColumn("line_no", col("counter"))


@dataclass(frozen=True)
class CsvFolderDelivery:
    """A delivery of ``*.csv`` files, with the same interface as :class:`LineTableDelivery`.

    A file's table is inferred from the prefix of its name, falling back to its folder's name:
    ``fact_payments.csv``, ``fact_payments_07.csv`` or ``fact_payments/part-7.csv``. Spark applies
    the table filter to file paths, so files of other tables are pruned without being opened.
    """

    text: DataFrame

    def lines(self, table_filter: Column) -> DataFrame:
        path = col("_metadata.file_path")
        table_name = regexp_extract(
            path, rf".*/({'|'.join(STAR_TABLES)})[^/]*(?:/[^/]*)?\z", 1
        )
        lines_df = self.text.select(
            table_name.alias("table_name"),
            path.alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            col("value").alias("raw_line"),
        )
        return lines_df.where(table_filter).withColumn(
            "counter", monotonically_increasing_id()
        )

    def first_lines(self, table_filter: Column) -> DataFrame:
        first_splits_df = self.lines(table_filter).where(col("split") == 0)
        # Aggregating the text itself would make Spark sort every line of these splits.
        min_counters_df = first_splits_df.groupBy("file_name").agg(
            F.min("counter").alias("counter")
        )
        headers_df = SizeAwareLookup(min_counters_df, ["file_name", "counter"]).join(
            first_splits_df
        )
        return headers_df.select(*FILE_KEY, "raw_line")

    def numbered(self, lines_df: DataFrame, among: DataFrame) -> DataFrame:
        offsets_df = (
            among.groupBy("file_name", "split")
            .agg(count("*").alias("size"), F.max("counter").alias("last"))
            .withColumn(
                "shift",
                F.sum("size").over(cumulative_window("split", ["file_name"]))
                - col("last"),
            )
        )
        joined_df = SizeAwareLookup(offsets_df, ["file_name", "split"]).join(lines_df)
        return joined_df.select(
            *lines_df.columns, (col("counter") + col("shift")).alias("line_no")
        )


Delivery = LineTableDelivery | CsvFolderDelivery


def read_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Read the folder's ``csv_lines`` table if it exists, otherwise its CSV files recursively."""
    if exists(spark, table_path(folder, "csv_lines")):
        return LineTableDelivery(read_table(spark, folder, "csv_lines"))
    return CsvFolderDelivery(
        spark.read.text(folder, recursiveFileLookup=True, pathGlobFilter="*.csv")
    )
