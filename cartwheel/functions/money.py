"""Money arithmetic: exact decimal sums, converted to double only at the end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spend segment labels and their lower bounds.
NO_SPEND = "No spend"
LOW_VALUE = "Low value"
MEDIUM_VALUE = "Medium value"
HIGH_VALUE = "High value"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: str | Column) -> Column:
    return _col(c).cast("double")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator in double precision; null when the denominator
    is null or zero (instead of an error or infinity)."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def mean(c: str | Column) -> Column:
    """Aggregate: the mean of the non-null values, from an exact decimal sum.

    ``avg`` on decimals rounds its result to a fixed scale; summing exactly and
    dividing once in double precision gives the correctly rounded mean.
    """
    return ratio(F.sum(_col(c)), F.count(_col(c)))


def spend_segment(total: str | Column, low: float = 100, high: float = 500) -> Column:
    """'No spend' for null or 0, 'Low value' below ``low``, 'Medium value'
    below ``high``, else 'High value'."""
    t = _col(total)
    return (F.when(t.isNull() | (t == 0), F.lit(NO_SPEND))
            .when(t < low, F.lit(LOW_VALUE))
            .when(t < high, F.lit(MEDIUM_VALUE))
            .otherwise(F.lit(HIGH_VALUE)))
