"""Calendar parts and the holiday and shopping-day flags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed (month, day) holidays that repeat every year: New Year, Valentine's eve
# and day, Independence Day eve and day, Halloween eve and day, the
# Thanksgiving pair, Christmas eve-eve to Christmas and New Year's eve-eve and eve.
HOLIDAYS: tuple[tuple[int, int], ...] = (
    (1, 1),
    (2, 13),
    (2, 14),
    (7, 3),
    (7, 4),
    (10, 30),
    (10, 31),
    (11, 23),
    (11, 24),
    (12, 23),
    (12, 24),
    (12, 25),
    (12, 30),
    (12, 31),
)

# Weekdays with peak shopping, Monday = 0: Friday and Saturday.
SHOPPING_WEEKDAYS: tuple[int, ...] = (4, 5)


def day_of_week(date: Column) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(date)


def is_holiday(date: Column, days: Iterable[tuple[int, int]] = HOLIDAYS) -> Column:
    """1 when the (month, day) of ``date`` is one of ``days``, else 0."""
    codes = sorted(m * 100 + d for m, d in days)
    return (F.month(date) * 100 + F.dayofmonth(date)).isin(codes).cast("int")


def is_shopping_day(date: Column, weekdays: Iterable[int] = SHOPPING_WEEKDAYS) -> Column:
    """1 on Friday and Saturday (by default), else 0."""
    return day_of_week(date).isin(list(weekdays)).cast("int")


def with_calendar(df: DataFrame, date_col: str = "date", with_day: bool = True) -> DataFrame:
    """Add day, day_of_week, month, year, is_holiday and is_shopping_day of ``date_col``."""
    d = F.col(date_col)
    cols = []
    if with_day:
        cols.append(F.dayofmonth(d).alias("day"))
    cols += [
        day_of_week(d).alias("day_of_week"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        is_holiday(d).alias("is_holiday"),
        is_shopping_day(d).alias("is_shopping_day"),
    ]
    return df.select("*", *cols)
