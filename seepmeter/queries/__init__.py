"""Predefined queries over a directory of tables, called as ``query(spark, data_dir)``.

Queries pass the tables to the operators and jobs, and return monetary columns as doubles. Those
that write accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from seepmeter.queries import (
    analyses,
    billing,
    dashboard,
    jobs,
    measures,
    predictions,
    reports,
    streams,
)
from seepmeter.queries.registry import QUERIES, plain_sql

__all__ = [
    "QUERIES",
    "analyses",
    "billing",
    "dashboard",
    "jobs",
    "measures",
    "plain_sql",
    "predictions",
    "reports",
    "streams",
]
