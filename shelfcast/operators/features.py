"""Lag and trailing-mean features.

"Lag" has two meanings here, and they agree only on a dense series:

* row lags (training): n rows back in the series, whatever the calendar gap;
* calendar lags (recursive forecast): exactly n calendar days back.

Both are window functions partitioned by series.  A series holds at most one
row per day of the history span, so every window partition is bounded by the
span, however many series there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import with_calendar
from shelfcast.operators.cleaning import spread
from shelfcast.sources.sinks import scratch_table

SERIES = ["store", "item"]
LAGS = (1, 7, 30)
MEANS = (7, 30)
FEATURE_COLUMNS = [f"sales_lag_{n}" for n in LAGS] + [f"sales_rolling_mean_{n}" for n in MEANS]

# Model inputs, in model order: seven categorical-like inputs, then lags and means.
CATEGORICAL_INPUTS = ["store", "item", "day_of_week", "month", "year", "is_holiday", "is_shopping_day"]
MODEL_INPUTS = CATEGORICAL_INPUTS + [
    "sales_lag_1",
    "sales_lag_7",
    "sales_rolling_mean_7",
    "sales_rolling_mean_30",
    "sales_lag_30",
]


def row_lags(
    df: DataFrame,
    lags: Sequence[int] = LAGS,
    means: Sequence[int] = MEANS,
    keys: Sequence[str] = SERIES,
    partition_extra: Sequence[str] = (),
) -> DataFrame:
    """Sales n rows earlier, and the mean of the n previous rows (NULL unless all n exist).

    All expressions share one window specification, so Spark plans a single
    exchange, sort and window operator for them.
    """
    w = Window.partitionBy(*partition_extra, *keys).orderBy("date")
    cols = [F.lag("sales", n).over(w).alias(f"sales_lag_{n}") for n in lags]
    for n in means:
        frame = w.rowsBetween(-n, -1)
        cols.append(
            F.when(F.count("sales").over(frame) == n, F.avg("sales").over(frame)).alias(
                f"sales_rolling_mean_{n}"
            )
        )
    return df.select("*", *cols)


def calendar_lags(
    df: DataFrame,
    lags: Sequence[int] = LAGS,
    means: Sequence[int] = MEANS,
    keys: Sequence[str] = SERIES,
) -> DataFrame:
    """Sales exactly n days earlier (else NULL) and the mean of rows in [d - n, d) (NULL if none)."""
    w = Window.partitionBy(*keys).orderBy(F.unix_date("date"))
    cols = [F.first("sales").over(w.rangeBetween(-n, -n)).alias(f"sales_lag_{n}") for n in lags]
    cols += [F.avg("sales").over(w.rangeBetween(-n, -1)).alias(f"sales_rolling_mean_{n}") for n in means]
    return df.select("*", *cols)


def item_profile(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean sales and row count per item (and per ``keys``, such as a fold cutoff)."""
    return sales.groupBy(*keys, "item").agg(
        F.avg("sales").alias("item_avg_sales"), F.count(F.lit(1)).alias("rows")
    )


def store_profile(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Mean sales and row count per store (and per ``keys``)."""
    return sales.groupBy(*keys, "store").agg(
        F.avg("sales").alias("store_avg_sales"), F.count(F.lit(1)).alias("rows")
    )


def attach_profiles(df: DataFrame, history: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Left-join item and store means computed on ``history`` to ``df``.

    The profiles hold one row per item and per store.  They are stored first, so
    Spark knows their size when it plans the joins: small ones are broadcast
    and ``df`` isn't shuffled for them, larger ones are joined by key.
    """
    items = scratch_table(item_profile(history, keys).drop("rows"), "item_profile")
    stores = scratch_table(store_profile(history, keys).drop("rows"), "store_profile")
    return df.join(items, [*keys, "item"], "left").join(stores, [*keys, "store"], "left")


def feature_table(clean: DataFrame) -> DataFrame:
    """The training feature table: calendar parts, row lags, trailing means and profiles.

    Profiles are means over all clean rows, computed before the warm-up rows
    (those with a NULL lag or mean) are dropped.  ``clean`` is read several times,
    so it should be stored.  Calendar parts follow the lags, which sort the rows.
    """
    lagged = with_calendar(row_lags(spread(clean, *SERIES)))
    full = attach_profiles(lagged, clean)
    return full.dropna().select(
        "date",
        "store",
        "item",
        "sales",
        "day",
        "day_of_week",
        "month",
        "year",
        "sales_lag_1",
        "sales_lag_7",
        "sales_lag_30",
        "sales_rolling_mean_7",
        "sales_rolling_mean_30",
        "item_avg_sales",
        "store_avg_sales",
        "is_holiday",
        "is_shopping_day",
    )


def past_category_means(clean: DataFrame) -> DataFrame:
    """Clean rows with the mean sales, on earlier days only, of all rows that share each categorical input.

    Column ``mean_x`` belongs to input x and is NULL where no earlier row has the
    same value.  So a row never sees its own day or later ones, and the means can
    stand for the categories in training data without a leak.  The calendar
    inputs follow from the date, so one row per day of the history serves all
    five; stores and items have one row per day on which they sold.
    """
    before = [Window.unboundedPreceding, -1]

    def past_mean(value: str):
        w = Window.partitionBy(value).orderBy("date").rowsBetween(*before)
        return (F.sum("total").over(w) / F.sum("rows").over(w)).alias(f"mean_{value}")

    def per_day(*keys: str) -> DataFrame:
        return clean.groupBy(*keys, "date").agg(F.sum("sales").alias("total"), F.count("*").alias("rows"))

    calendar = [c for c in CATEGORICAL_INPUTS if c not in SERIES]
    days = with_calendar(per_day(), with_day=False).select("date", *map(past_mean, calendar))
    out = clean.select("date", *SERIES, "sales").join(F.broadcast(days), "date")  # at most one row per day of the span
    for key in SERIES:
        out = out.join(per_day(key).select(key, "date", past_mean(key)), [key, "date"])
    return out.select("date", *SERIES, "sales", *[f"mean_{c}" for c in CATEGORICAL_INPUTS])


def refresh_features(stored: DataFrame, clean: DataFrame, changed: DataFrame) -> DataFrame:
    """A stored feature table brought up to date with ``clean``, which holds new values in the ``changed`` series.

    Lags depend on their own series only, so just the changed series are
    computed again.  Item and store means can change on any row and are attached
    anew from one aggregate each.
    """
    kept = stored.drop("item_avg_sales", "store_avg_sales").join(changed, SERIES, "left_anti")
    again = with_calendar(row_lags(clean.join(changed, SERIES, "left_semi"))).dropna()
    return attach_profiles(kept.unionByName(again), clean).select(*stored.columns)


def fill_missing_days(clean: DataFrame, live_until=None, live_days: int = 30) -> DataFrame:
    """Dense daily panel per series from its first to its last day, unreported days as zero.

    With ``live_until``, series with a row in the ``live_days`` days ending
    there go on to that day.

    Each clean row emits itself and the unreported days up to the next row of
    its series (found with ``lead`` over the series window), so the panel is
    built in one window pass with no join to a calendar, and a series never
    gains days outside its own span.
    """
    w = Window.partitionBy(*SERIES).orderBy("date")
    nxt = F.lead("date").over(w)
    until = F.lit(live_until).cast("date")
    live = F.when(F.col("date") > F.date_sub(until, live_days), until)
    last_day = F.coalesce(F.date_sub(nxt, 1), live, F.col("date"))
    spans = clean.select("store", "item", "date", "sales", last_day.alias("_to"))
    days = spans.select(
        "store", "item", "sales", F.col("date").alias("_from"), F.explode(F.sequence("date", "_to")).alias("date")
    )
    filled = F.col("date") != F.col("_from")
    return days.select(
        "date",
        "store",
        "item",
        F.when(filled, F.lit(0.0)).otherwise(F.col("sales")).alias("sales"),
        filled.alias("filled"),
    )


def latest_rows(clean: DataFrame, as_of, n: int = 30, keys: Sequence[str] = SERIES) -> DataFrame:
    """The latest ``n`` rows of every series dated strictly before ``as_of``, with recency 1..n.

    ``row_number() <= n`` is planned as a window group limit, which keeps only
    the top n rows per series on the map side before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    before = clean.where(F.col("date") < F.lit(as_of).cast("date"))
    ranked = before.select(*keys, "date", "sales", F.row_number().over(w).alias("recency"))
    return ranked.where(F.col("recency") <= n)


def fold_features(clean: DataFrame, cutoff, keep_side: bool = True) -> DataFrame:
    """Features rebuilt inside one time fold.

    Train rows (date < cutoff) get row lags and means computed over train rows
    only, and rows with a NULL lag or mean are dropped.  Test rows get calendar
    parts and NULL lags and means.  Item and store means on both sides come
    from train rows only (NULL for an unseen item or store).
    """
    c = F.lit(cutoff).cast("date")
    train = clean.where(F.col("date") < c)
    test = clean.where(F.col("date") >= c)
    lagged = with_calendar(row_lags(train), with_day=False).dropna(subset=FEATURE_COLUMNS)
    nulls = [F.lit(None).cast("double").alias(f) for f in FEATURE_COLUMNS]
    test_rows = with_calendar(test.select("*", *nulls), with_day=False)
    both = lagged.withColumn("side", F.lit("train")).unionByName(test_rows.withColumn("side", F.lit("test")))
    full = attach_profiles(both, train)
    return full.select(
        "date", "store", "item", "sales", "side",
        "day_of_week", "month", "year", "is_holiday", "is_shopping_day",
        *FEATURE_COLUMNS, "item_avg_sales", "store_avg_sales",
    )
