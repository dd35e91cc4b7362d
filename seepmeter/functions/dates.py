"""Calendar months as dates, labels and consecutive numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_format,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    month,
    trunc,
    year,
)

from seepmeter.functions.arithmetic import ColumnOrName, as_column

UNDATED = "undated"


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to its month. Date formatting is slow, so group by this and format after."""
    return trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def month_partition(day: ColumnOrName) -> Column:
    """Return the month's partition value, or ``UNDATED`` for a null date."""
    return coalesce(month_label(day), lit(UNDATED))


def month_number(day: ColumnOrName) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (year(day) - 1970) * 12 + month(day) - 1


def month_number_start(number: ColumnOrName) -> Column:
    """Convert a :func:`month_number` to the first day of that month."""
    return add_months(date_from_unix_date(lit(0)), as_column(number))


def month_number_label(number: ColumnOrName) -> Column:
    """Format a :func:`month_number` as ``yyyy-MM``."""
    return month_label(month_number_start(number))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count month boundaries from ``start`` to ``end``: 31 January to 1 February is 1."""
    return month_number(end) - month_number(start)


def whole_periods_between(
    start: ColumnOrName, end: ColumnOrName, days: Column | int
) -> Column:
    """Count full periods of ``days`` from ``start`` to ``end``; negative if ``end`` is earlier."""
    return floor(datediff(end, start) / days).cast("int")
