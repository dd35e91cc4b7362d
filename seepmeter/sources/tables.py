"""Read and write tables stored as files or folders named ``<table>.parquet`` or ``<table>.csv``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from seepmeter.schemas import TABLES
from seepmeter.sources.csv import read_csv_columns
from seepmeter.sources.files import exists


def table_path(folder: str, name: str) -> str:
    """Return the path of the named Parquet table in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema from Parquet, falling back to CSV.

    CSV input is assumed to be clean: columns are matched by header, and malformed values raise.
    """
    parquet_path = table_path(folder, name)
    csv_path = f"{folder}/{name}.csv"
    if not exists(spark, parquet_path) and exists(spark, csv_path):
        return read_csv_columns(spark, csv_path, TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(parquet_path)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream, in arrival order."""
    if not exists(spark, table_path(folder, name)):
        raise FileNotFoundError(table_path(folder, name))
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a folder, whereas a glob can also match a single file.
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it has not been written yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return empty_df(spark, schema)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser prunes from any query plan."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*null_cols).limit(0)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class TableCatalog(Mapping[str, DataFrame]):
    """A lazy mapping from table name to DataFrame for the tables in a folder.

    A table's files are listed once, on first access, so everything computed from the same
    ``TableCatalog`` sees the same input, and tables that no job reads need not exist.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(name, read_table(self._spark, self._folder, name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)
