"""Helpers for Arrow batches within a task: ragged arrays, size-bounded chunks and text UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 4 * 2**20


def as_utf8_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def map_text_batches(
    func: Callable[[bytes], Any], return_type: pa.DataType, column: str = "text"
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each full text, using an Arrow UDF."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(
            (func(text.as_py()) for text in texts), return_type, size=len(texts)
        )

    return arrow_udf(apply, from_arrow_type(return_type))(
        as_utf8_text(column).cast("binary")
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def unpack_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()


def pack_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and lengths; the inverse of :func:`unpack_lists`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices that each cost at most ``limit``, excluding their first item."""
    if len(costs):
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(costs, dtype=np.int64) // limit)) + 1
        )
        yield from (
            slice(start, stop) for start, stop in pairwise([0, *boundaries, len(costs)])
        )


def rechunk_batches(
    batches: Batches, column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``limit`` bytes of ``column``, which must have no nulls."""
    for batch in batches:
        for span in split_by_cost(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[span]
