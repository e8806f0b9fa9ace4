"""Ratio expressions of the coverage reports.

A ratio is NULL when either side is NULL or the divisor is 0; a rate is
1 - weak / count, so a cell without any weak sample (weak NULL) has a NULL
rate, as the reports have always shown it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def rate(weak: Column, count: Column) -> Column:
    return F.lit(1.0) - safe_div(weak, count)


def rate_filled(weak: Column, count: Column) -> Column:
    """Rate with a missing weak count read as 0 (the corrected reading)."""
    return F.lit(1.0) - safe_div(F.coalesce(weak, F.lit(0.0)), count)
