"""Time splits: holdout cutoff, ratio split, validation slice and monthly folds.

Cutoffs are scalars computed by a small aggregate (one column of the table)
and then used as literals, so date filters on a split reach the Parquet scan
as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def holdout_cutoff(clean: DataFrame, days_back: int = 30) -> dt.date:
    """First day of the month that contains ``max(date) - days_back``."""
    row = clean.agg(F.trunc(F.date_sub(F.max("date"), days_back), "month").alias("c")).first()
    if row is None or row["c"] is None:
        raise ValueError("cannot choose a holdout cutoff on an empty table")
    return row["c"]


def holdout_split(clean: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Label rows 'test' on or after the cutoff, else 'train', and repeat the cutoff."""
    c = cutoff or holdout_cutoff(clean)
    return clean.select(
        "*",
        F.when(F.col("date") >= F.lit(c), F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.lit(c).alias("cutoff"),
    )


def _cut_rank(df: DataFrame, n_first: int, level_cols: list[str]) -> tuple[list, int]:
    """Find the prefix of ``df`` ordered by ``level_cols`` that holds ``n_first`` rows.

    Returns the cut values per level and the rows to take of the final group.
    Each level counts rows per value of one column inside the group where the
    cut falls (days, then stores of that day, then items of that store-day), so
    no window ever spans the whole table or a whole day.
    """
    cut = []
    remaining = n_first
    scope = df
    for col in level_cols:
        counts = scope.groupBy(col).count()
        w = Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = counts.select(col, "count", F.sum("count").over(w).alias("cum"))
        row = cum.where(F.col("cum") >= remaining).orderBy(col).first()
        if row is None:
            return cut + [None], 0
        before = row["cum"] - row["count"]
        remaining -= before
        cut.append(row[col])
        scope = scope.where(F.col(col) == F.lit(row[col]))
    return cut, remaining


def first_rows_flag(df: DataFrame, n_first: int, order: list[str]) -> DataFrame:
    """Add ``_first``: true on the first ``n_first`` rows in ``order`` (a unique key order).

    The whole order is never materialised.  Rows before the cut group are
    flagged by comparison with the cut values, so the job is a few small
    aggregates plus one projection.
    """
    if n_first <= 0:
        return df.withColumn("_first", F.lit(False))
    cut, remaining = _cut_rank(df.select(*order), n_first, order)
    if cut[-1] is None:
        return df.withColumn("_first", F.lit(True))
    # Lexicographic comparison of the row key with the cut key.
    before = F.lit(False)
    equal_prefix = F.lit(True)
    for col, value in zip(order[:-1], cut[:-1]):
        before = before | (equal_prefix & (F.col(col) < F.lit(value)))
        equal_prefix = equal_prefix & (F.col(col) == F.lit(value))
    last_col, last_value = order[-1], cut[-1]
    # Within the final group, ``remaining`` rows are taken; since the key is unique there,
    # that is every value up to and including the cut value.
    before = before | (equal_prefix & (F.col(last_col) <= F.lit(last_value)))
    del remaining
    return df.withColumn("_first", before)


def ratio_split(clean: DataFrame, share: float = 0.7) -> DataFrame:
    """The earliest ``floor(share * N)`` rows by (date, store, item) train, the rest test."""
    n = clean.count()
    n_train = int(Decimal(str(share)) * n)
    flagged = first_rows_flag(clean, n_train, ["date", "store", "item"])
    return flagged.select(
        *[c for c in clean.columns],
        F.when(F.col("_first"), F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def validation_slice(train: DataFrame, cutoff: dt.date, min_rows: int = 100, fallback_share: float = 0.8) -> DataFrame:
    """Mark rows on or after ``cutoff - 1 month`` as 'validation', the rest 'fit'.

    If fewer than ``min_rows`` rows would be validation, the latest
    ``1 - fallback_share`` of the rows (by date, store, item) are used instead.
    """
    start = F.add_months(F.lit(cutoff), -1)
    n_val = train.where(F.col("date") >= start).count()
    if n_val >= min_rows:
        role = F.when(F.col("date") >= start, F.lit("validation")).otherwise(F.lit("fit"))
        return train.select(*train.columns, role.alias("role"))
    n = train.count()
    flagged = first_rows_flag(train, int(Decimal(str(fallback_share)) * n), ["date", "store", "item"])
    return flagged.select(
        *train.columns,
        F.when(F.col("_first"), F.lit("fit")).otherwise(F.lit("validation")).alias("role"),
    )


def monthly_cutoffs(clean: DataFrame, warmup_months: int = 11) -> DataFrame:
    """Monthly walk-forward folds with the sizes of their sides.

    Candidate cutoffs are month starts from ``min(date) + warmup_months``
    (rounded up to a month start) to ``max(date)``.  Sizes come from per-month
    counts and a running sum over months, so the facts are scanned once.
    """
    per_month = (
        clean.groupBy(F.trunc("date", "month").alias("cutoff"))
        .agg(F.count(F.lit(1)).alias("test_rows"), F.count_distinct("store", "item").alias("test_series"))
    )
    bounds = clean.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    start = F.add_months(F.lit(bounds["lo"]).cast("date"), warmup_months)
    first_cut = F.when(F.dayofmonth(start) == 1, start).otherwise(F.add_months(F.trunc(start, "month"), 1))
    w = Window.orderBy("cutoff").rowsBetween(Window.unboundedPreceding, -1)
    folds = per_month.select(
        "cutoff",
        F.coalesce(F.sum("test_rows").over(w), F.lit(0)).cast("long").alias("train_rows"),
        "test_rows",
        "test_series",
    )
    return folds.where((F.col("cutoff") >= first_cut) & (F.col("cutoff") <= F.lit(bounds["hi"]).cast("date"))).select(
        "cutoff",
        F.date_format("cutoff", "yyyy-MM").alias("month"),
        "train_rows",
        F.col("test_rows").cast("long"),
        F.col("test_series").cast("long"),
    )
