"""Read and write RFC 4180 CSV datasets with a header row.

Values round-trip unchanged, including leading and trailing whitespace, quotes, backslashes and
line breaks. The exception is the empty string, which is read back as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from seepmeter.schemas import TEXT
from seepmeter.sources.files import exists

# Multiline CSV files are not splittable, so each must be small enough for a single task to read.
RECORDS_PER_FILE = 1_000_000

_DIALECT_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
}
_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
_WRITE_OPTIONS = {
    **_DIALECT_OPTIONS,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": RECORDS_PER_FILE,
}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV dataset whose headers match ``schema``, or infer the schema if none is given."""
    return spark.read.options(**_READ_OPTIONS).csv(
        path, schema=schema, inferSchema=schema is None
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names in the dataset's header, or an empty list if the file is blank."""
    return spark.read.options(**_READ_OPTIONS).csv(path).columns


def read_csv_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema`` by name, ignoring column order and any extra columns."""
    header = read_header(spark, path) or schema.names
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    file_schema = StructType(
        [schema[n] if n in schema.names else StructField(n, TEXT) for n in header]
    )
    return read_csv(spark, path, file_schema).select(*schema.names)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at ``path``, and return a DataFrame that reads the written files.

    Part files are numbered in row order.
    """
    rows.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def truncate_csv(spark: SparkSession, path: str) -> None:
    """Overwrite the dataset at ``path``, if it exists, with an empty one that has no header."""
    if exists(spark, path):
        spark.range(0).write.csv(path, mode="overwrite")
