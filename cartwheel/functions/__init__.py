"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Calendar arithmetic works on zoneless timestamps and never
passes through the session time zone.
"""

from cartwheel.functions.calendar import (
    day_of, days_between, hour_of, hour_start, hours_between, month_start,
    months_between, ntz_literal, week_start,
)
from cartwheel.functions.money import as_double, mean, ratio, spend_segment

__all__ = [
    "as_double", "day_of", "days_between", "hour_of", "hour_start", "hours_between",
    "mean", "month_start", "months_between", "ntz_literal", "ratio", "spend_segment", "week_start",
]
