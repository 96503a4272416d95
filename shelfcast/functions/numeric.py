"""Numeric helpers: clipping, stable rounding and safe division."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Machine epsilon of a 64-bit float; the floor of the MAPE denominator.
EPSILON = 2.220446049250313e-16


def non_negative(x: Column) -> Column:
    """Clip at zero, keeping NULL as NULL (``greatest`` would turn NULL into 0)."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def round_half_up(x: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero."""
    return F.round(x, places)


def stable_ceil(x: Column, places: int = 6) -> Column:
    """Ceiling after rounding to ``places`` decimals, so summation noise cannot cross an integer."""
    return F.ceil(F.round(x, places)).cast("long")


def stable_trunc(x: Column, places: int = 6) -> Column:
    """Truncation toward zero after rounding to ``places`` decimals."""
    return F.round(x, places).cast("long")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is zero."""
    return F.try_divide(num, den)
