"""Numeric expressions that return null for undefined results, never NaN, infinity or an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_CORRELATION_PAIRS = 3


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def relative_change(start: Column, end: Column) -> Column:
    """Return the change from ``start`` to ``end`` as a fraction of ``start``."""
    return finite_or_null(F.try_divide(end - start, start))


def has_multiple_values(col_name: str) -> Column:
    """Return an aggregate that checks whether a column has at least two distinct values.

    Unlike a variance check, this is not affected by rounding error.
    """
    return F.min(col_name) < F.max(col_name)


def correlation(x: str, y: str) -> Column:
    """Return an aggregate for the Pearson correlation of non-null pairs.

    The result is null if there are too few pairs or either column is constant.
    """
    is_defined = (
        (F.count("*") >= MIN_CORRELATION_PAIRS)
        & has_multiple_values(x)
        & has_multiple_values(y)
    )
    return F.when(
        is_defined, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
