"""Deterministic sampling by key hash, because ``rand(seed)`` depends on the partitioning."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, when, xxhash64

from seepmeter.functions.arithmetic import ColumnOrName

_DOUBLE_BITS = 53


def uniform(seed: int, *key: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def weighted_choice(
    weights: Mapping[object, float], seed: int, *key: ColumnOrName
) -> Column:
    """Sample a label from ``weights`` with probability proportional to its weight."""
    if not weights or min(weights.values()) < 0 or max(weights.values()) == 0:
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    draw = uniform(seed, *key)
    bounds = list(accumulate(weights.values()))
    return coalesce(
        *(
            when(draw < bound / bounds[-1], lit(label))
            for label, bound in zip(weights, bounds)
        )
    )
