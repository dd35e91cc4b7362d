"""The 34 dashboard measures, which can be evaluated under any slices and filters."""

from seepmeter.measures.catalog import MEASURES
from seepmeter.measures.evaluate import (
    MeasureError,
    measures_by,
    measures_by_each,
    measures_with_subtotals,
)

__all__ = [
    "MEASURES",
    "MeasureError",
    "measures_by",
    "measures_by_each",
    "measures_with_subtotals",
]
