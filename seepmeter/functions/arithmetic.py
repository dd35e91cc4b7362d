"""Sums, ratios and exact rounding."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    nullif,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``; null if there are no non-null values."""
    return F.sum(when(condition, as_column(value)))


def add_known(*terms: ColumnOrName) -> Column:
    """Add the non-null terms. The result is null only if all terms are null."""
    return when(coalesce(*terms).isNotNull(), reduce(add, map(or_zero, terms)))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without rounding; null if either operand is null or the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Divide two integers or decimals, rounding half away from zero.

    Floating-point division would round twice: 2287 / 4000 is exactly 57.175%, but the nearest
    double is slightly lower. Integer division of the exact operands rounds every tie correctly.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    scale = 10**places
    divisor = nullif(F.abs(denominator), lit(0))
    scaled = call_function(
        "div", F.abs(numerator) * Decimal(2 * scale) + divisor, divisor * Decimal(2)
    )
    return when((numerator < 0) == (denominator < 0), scaled).otherwise(
        -scaled
    ) / float(scale)


def percent(part: ColumnOrName, total: ColumnOrName, places: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded exactly; null if ``total`` is 0."""
    return rounded_ratio(as_column(part) * 100, total, places)
