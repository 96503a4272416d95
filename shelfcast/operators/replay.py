"""Replay the reorder rule over past forecast days, with stock carried over from day to day.

The closing stock of a day is the opening stock of the next, after a truncation
that no window function can carry.  Spark brings the days of each series
together in date order; a task then walks them once, holding one number per
series, so a series of any length needs no memory of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import non_negative

PLACES = 6
COVER_DAYS = 7
REORDER_BELOW_DAYS = 3

REPLAY_SCHEMA = (
    "store bigint, item bigint, date date, p98 double, opening_stock double, ordered bigint, "
    "demand double, lost double, closing_stock double"
)


def forecast_days(forecasts: DataFrame, clean: DataFrame) -> DataFrame:
    """Per series and day: p98 of the latest run dated on or before the day, and the day's demand (0 if unreported)."""
    known = forecasts.where(F.col("run_date") <= F.col("date"))
    latest = known.groupBy("store", "item", "date").agg(non_negative(F.max_by("p98", "run_date")).alias("p98"))
    sold = clean.select("store", "item", "date", "sales")
    demand = F.greatest(F.lit(0.0), F.coalesce(F.col("sales"), F.lit(0.0)))
    return latest.join(sold, ["store", "item", "date"], "left").select("store", "item", "date", "p98", demand.alias("demand"))


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    series, stock = None, 0.0
    for days in batches:
        steps = []
        for store, item, p98, demand in zip(days["store"], days["item"], days["p98"], days["demand"]):
            opening = stock if (store, item) == series else 0.0
            ordered = 0
            # A missing p98 is NaN here and fails the comparison: nothing is ordered.
            if opening < round(REORDER_BELOW_DAYS * p98, PLACES):
                ordered = max(0, int(round(COVER_DAYS * p98 - opening, PLACES)))
            left = round(opening + ordered - demand, PLACES)
            series, stock = (store, item), max(0.0, left)
            steps.append((opening, ordered, max(0.0, -left), stock))
        out = days.copy()
        out[["opening_stock", "ordered", "lost", "closing_stock"]] = pd.DataFrame(steps, index=days.index, columns=range(4))
        yield out.astype({"ordered": "int64"})


def replay_reorders(forecasts: DataFrame, clean: DataFrame) -> DataFrame:
    """One row per series and forecast day: stock at opening and closing, units ordered, asked for and lost.

    When the opening stock is below three days of p98, it is filled up to seven
    days of p98 in whole units before the day's sales.  A day without p98 orders
    nothing.  Stock starts at 0.
    """
    days = forecast_days(forecasts, clean)
    ordered = days.repartition("store", "item").sortWithinPartitions("store", "item", "date")
    return ordered.mapInPandas(_walk, REPLAY_SCHEMA)
