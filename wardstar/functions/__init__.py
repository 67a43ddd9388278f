"""Column expressions shared by the jobs: cleaning, canonical codes, periods and ratios."""

from wardstar.functions.columns import (
    age_years,
    canonical,
    canonical_nospace,
    day_of,
    minutes_between,
    month_str,
    ratio,
    rtrim,
    trimmed_int,
)

__all__ = [
    "age_years",
    "canonical",
    "canonical_nospace",
    "day_of",
    "minutes_between",
    "month_str",
    "ratio",
    "rtrim",
    "trimmed_int",
]
