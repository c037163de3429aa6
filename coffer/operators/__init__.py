"""Reusable DataFrame operators.

Each takes and returns DataFrames; none collects rows to the driver.
"""

from coffer.operators.calendar import date_spine, fill_months
from coffer.operators.fill import forward_fill
from coffer.operators.gaps import gap_days
from coffer.operators.ranking import newest_first, top_n_per_group
from coffer.operators.stats import (
    describe_columns,
    equal_width_histogram,
    max_and_mean_of_rest,
)

__all__ = [
    "date_spine", "fill_months", "forward_fill", "gap_days",
    "newest_first", "top_n_per_group",
    "describe_columns", "equal_width_histogram", "max_and_mean_of_rest",
]
