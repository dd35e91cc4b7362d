"""The queries by name, and the plain SQL that states what they return."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

Query = Callable[..., DataFrame]

QUERIES: dict[str, Query] = {}


def query(build: Query) -> Query:
    """List a query in ``QUERIES``, and turn its exact decimals into doubles as the last step."""

    @wraps(build)
    def run(*args, **kwargs) -> DataFrame:
        rows = build(*args, **kwargs)
        decimals = (
            field.name
            for field in rows.schema
            if isinstance(field.dataType, DecimalType)
        )
        return rows.withColumns({name: col(name).cast("double") for name in decimals})

    QUERIES[build.__name__] = run
    return run


def plain_sql(name: str) -> str | None:
    """A query's result stated in DuckDB SQL with no regard for scale, if SQL can state it.

    The tests compare each query with this statement. Estimates and fitted models have none.
    """
    source = files(__package__) / "sql" / f"{name}.sql"
    return source.read_text(encoding="utf-8") if source.is_file() else None
