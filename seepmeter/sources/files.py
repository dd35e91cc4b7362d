"""Path and metadata file utilities for any Hadoop file system that Spark reads from."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def require_output_outside_input(
    spark: SparkSession, output_dir: str, input_dir: str
) -> None:
    """Raise if a job could overwrite its input or read its own output on the next run."""
    resolved_paths = (
        _resolve_hadoop_path(spark, folder) for folder in (output_dir, input_dir)
    )
    output_uri, input_uri = (
        f"{fs.makeQualified(path).toString().rstrip('/')}/"
        for fs, path in resolved_paths
    )
    if output_uri.startswith(input_uri):
        raise ValueError(f"the output folder {output_dir} must lie outside {input_dir}")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder tree in bytes, or 0 if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.getContentSummary(hadoop_path).getLength()
        if exists(spark, path)
        else 0
    )


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small value to a JSON metadata file, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str, default: Any = None) -> Any:
    """Return the value written by :func:`write_note`, or ``default`` if missing or incomplete."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return default
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return default
    finally:
        stream.close()
