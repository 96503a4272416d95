"""Column expressions used inside the table operators.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; the library needs no Python UDF.
"""

from shelfcast.functions.calendar import (
    HOLIDAYS,
    SHOPPING_WEEKDAYS,
    day_of_week,
    is_holiday,
    is_shopping_day,
    with_calendar,
)
from shelfcast.functions.numeric import (
    EPSILON,
    non_negative,
    round_half_up,
    safe_ratio,
    stable_ceil,
    stable_trunc,
)

__all__ = [
    "HOLIDAYS",
    "SHOPPING_WEEKDAYS",
    "day_of_week",
    "is_holiday",
    "is_shopping_day",
    "with_calendar",
    "EPSILON",
    "non_negative",
    "round_half_up",
    "safe_ratio",
    "stable_ceil",
    "stable_trunc",
]
