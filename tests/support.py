"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from itertools import count, takewhile
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from seepmeter.model import BillingModel
from seepmeter.plans import skew
from seepmeter.queries import plain_sql
from seepmeter.schemas import STAR_TABLES, TABLES

Record = Mapping[str, object]

_PARSERS = {
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
    DecimalType: Decimal,
}
_SQL_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert rows to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(name: str, rows: Iterable[Record]) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Missing columns default to null. Dates and decimals may be given as strings.
    """

    def cast_value(value: object, data_type: DataType) -> object:
        parse = _PARSERS.get(type(data_type))
        return parse(str(value)) if parse and value is not None else value

    schema = TABLES[name]
    typed_rows = [
        {f.name: cast_value(row.get(f.name), f.dataType) for f in schema}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, name: str, rows: Iterable[Record]) -> DataFrame:
    """Build a DataFrame with the named table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def make_model(spark: SparkSession, **tables: Iterable[Record]) -> BillingModel:
    """Build a billing model from the given tables. Omitted tables are empty."""
    return BillingModel(
        {name: make_df(spark, name, tables.get(name, [])) for name in STAR_TABLES}
    )


def append_table_file(data_dir: Path, name: str, rows: Iterable[Record]) -> None:
    """Append the rows to the named table as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Record]]) -> str:
    """Write every table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in TABLES:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def collect_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order as tuples, converting decimals to floats and dates to ISO strings."""
    selected_df = result.select(*columns) if columns else result
    return [tuple(map(_normalise_value, row)) for row in selected_df.collect()]


def force_cluster_planning(set_conf: Callable, monkeypatch: pytest.MonkeyPatch) -> None:
    """Force large-table plans: shuffle joins, no partition coalescing and hot-key isolation."""
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "FEWEST_HOT_ROWS", 12)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 100)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    return stdout.getvalue()


def operators_before_shuffle(plan: str, pattern: str) -> list[list[str]]:
    """List the operators between each operator matching ``pattern`` and the next shuffle."""
    return [
        list(takewhile(lambda operator: not operator.startswith("Exchange"), operators))
        for operators in downstream_operators(plan, pattern)
    ]


def downstream_operators(plan: str, pattern: str) -> Iterator[list[str]]:
    """Yield the ancestors of each operator matching ``pattern``, found by decreasing indent."""
    operators = re.findall(r"^([ :+-]*)(.+)$", plan, re.MULTILINE)
    for position, (indent, operator) in enumerate(operators):
        if re.search(pattern, operator):
            depth, ancestors = len(indent), []
            for candidate_indent, candidate in reversed(operators[:position]):
                if len(candidate_indent) < depth:
                    depth = len(candidate_indent)
                    ancestors.append(candidate)
            yield ancestors


@contextmanager
def counting_calls(owner: object, name: str, note: Callable = id) -> Iterator[list]:
    """Spy on ``owner.<name>``, recording ``note(first_arg)`` for each call in the block."""
    original, calls = getattr(owner, name), []

    def spy(first_arg, *args, **kwargs):
        calls.append(note(first_arg))
        return original(first_arg, *args, **kwargs)

    with patch.object(owner, name, spy):
        yield calls


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans of all checkpoints and Parquet writes in the block.

    The yielded list is only populated once the block exits.
    """
    plans = []
    with (
        counting_calls(
            type(spark.range(0)), "checkpoint", physical_plan
        ) as checkpoint_plans,
        counting_calls(
            DataFrameWriter, "parquet", lambda writer: physical_plan(writer._df)
        ) as write_plans,
    ):
        yield plans
    plans += checkpoint_plans + write_plans


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Inject a crash before call number ``call`` to ``owner.<name>`` and assert the block fails."""
    original = getattr(owner, name)
    call_counter = count(1)

    def maybe_crash(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, name, maybe_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    actual, expected = (
        sorted((tuple(map(_normalise_value, row)) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, name: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match the query's reference SQL run on ``data_dir``."""
    expected = connect_duckdb(data_dir).sql(plain_sql(name))
    actual_schema = [(column, _SQL_TYPES[dtype]) for column, dtype in result.dtypes]
    assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(result.collect(), expected.fetchall())


def _normalise_value(value: object) -> object:
    if isinstance(value, Decimal):
        return float(value)
    return value.isoformat() if isinstance(value, date) else value


def _sort_key(row: tuple) -> tuple:
    non_numeric = [repr(value) for value in row if not isinstance(value, float | int)]
    return non_numeric, [
        round(value, 6) for value in row if isinstance(value, float | int)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
