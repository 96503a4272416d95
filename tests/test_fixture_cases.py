"""Exact cases: the three meanings of lag, cold starts, cutoffs, stock KPIs and the reorder rule.

Inputs are small tables built here; the ramp is a single series whose sales
rise by one unit a day, so every lag and mean has a closed form.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import evaluation, features, splits, stock

D0 = dt.date(2023, 12, 1)
TARGET = dt.date(2024, 1, 10)


def ramp_rows(skip=(), start=D0, store=1, item=1):
    rows = []
    for i in range(46):
        d = D0 + dt.timedelta(days=i)
        if d < start or d in skip:
            continue
        rows.append((d, store, item, float(i)))
    return rows


def sales_df(spark, rows):
    return spark.createDataFrame(rows, "date date, store bigint, item bigint, sales double")


def features_at(df, date):
    r = df.where(F.col("date") == F.lit(date)).first()
    return [r[c] for c in ["sales_lag_1", "sales_lag_7", "sales_lag_30", "sales_rolling_mean_7", "sales_rolling_mean_30"]]


GAPPED = (dt.date(2024, 1, 5), dt.date(2024, 1, 9))
SHORT = dt.date(2024, 1, 7)


@pytest.mark.parametrize(
    "rows, expected",
    [
        (dict(), [39, 33, 10, 36, 24.5]),
        (dict(skip=GAPPED), [38, 31, 8, 34.428571, 22.6]),
        (dict(start=SHORT), [39, None, None, None, None]),
    ],
)
def test_row_lags(spark, rows, expected):
    got = features_at(features.row_lags(sales_df(spark, ramp_rows(**rows))), TARGET)
    assert got == pytest.approx(expected, abs=1e-6) if None not in expected else got == expected


@pytest.mark.parametrize(
    "rows, expected",
    [
        (dict(), [39, 33, 10, 36, 24.5]),
        (dict(skip=GAPPED), [None, 33, 10, 35.6, 23.607143]),
        (dict(start=SHORT), [39, None, None, 38, 38]),
    ],
)
def test_calendar_lags(spark, rows, expected):
    got = features_at(features.calendar_lags(sales_df(spark, ramp_rows(**rows))), TARGET)
    for g, e in zip(got, expected):
        assert (g is None and e is None) or g == pytest.approx(e, abs=1e-6)


def request_table(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, date date, store bigint, item bigint, current_stock bigint")


@pytest.mark.parametrize(
    "last, cutoff",
    [(dt.date(2017, 12, 31), dt.date(2017, 12, 1)), (dt.date(2017, 11, 30), dt.date(2017, 10, 1)), (dt.date(2001, 11, 4), dt.date(2001, 10, 1))],
)
def test_holdout_cutoff(spark, last, cutoff):
    df = sales_df(spark, [(last - dt.timedelta(days=400), 1, 1, 1.0), (last, 1, 1, 1.0)])
    assert splits.holdout_cutoff(df) == cutoff


@pytest.mark.parametrize(
    "p98, stock_on_hand, status, qty",
    [(10.0, 29, "REPLENISHMENT REQUIRED", 41), (10.0, 30, "OK", 0), (10.25, 0, "REPLENISHMENT REQUIRED", 71),
     (0.125, 0, "REPLENISHMENT REQUIRED", 0), (-1.0, 0, "OK", 0)],
)
def test_reorder_rule(spark, p98, stock_on_hand, status, qty):
    df = spark.createDataFrame([(p98, stock_on_hand)], "p98 double, current_stock bigint")
    r = df.select(
        stock.reorder_status(F.col("p98"), F.col("current_stock")).alias("s"),
        stock.reorder_quantity(F.col("p98"), F.col("current_stock")).alias("q"),
    ).first()
    assert (r["s"], r["q"]) == (status, qty)


def three_days(spark):
    rows = [(D0 + dt.timedelta(days=i), 1, 1, y, p60, p98) for i, (y, p60, p98) in enumerate(
        [(10.0, 8.0, 12.25), (20.0, 15.5, 17.5), (0.0, 1.0, 3.5)])]
    df = spark.createDataFrame(rows, "date date, store bigint, item bigint, sales double, p60 double, p98 double")
    return df.withColumn("run_date", F.lit(D0)).withColumn("p5", F.lit(0.0))


def test_accuracy_kpis_and_order(spark):
    ev = three_days(spark)
    acc = evaluation.accuracy_by(ev, ["run_date"]).first()
    assert (acc["mae"], acc["rmse"], acc["shifted_mape_pct"]) == pytest.approx((2.5, 2.901149, 46.536797), abs=1e-6)
    k = stock.dynamic_kpis(ev).first()
    assert (k["lost_units"], k["excess_units"]) == (2, 5)
    assert k["service_level_pct"] == pytest.approx(91.666667, abs=1e-6)
    assert stock.mean_safety_buffer(ev).first()["buffer"] == pytest.approx(2.916667, abs=1e-6)
    po = stock.purchase_order(ev.select("run_date", "store", "item", "date", "p5", "p60", "p98")).first()
    assert (po["predicted_sales_int"], po["order_volume"], po["safety_buffer"]) == (25, 34, 9)
