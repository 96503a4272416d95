"""Service-level buffers and the reorder replay against plain loops over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shelfcast.operators.replay import replay_reorders
from shelfcast.operators.stock import service_level_buffer
from shelfcast.sources.tables import DEMAND_FORECASTS_SCHEMA

START = dt.date(2023, 9, 1)
CLEAN = "date date, store long, item long, sales double"


def day(n):
    return START + dt.timedelta(days=n)


@pytest.mark.parametrize("target", [80, 99, 100])
def test_buffer_is_the_smallest_that_reaches_the_target(spark, target):
    rnd = random.Random(3)
    series = {i: [(float(rnd.randint(-2, 40)), rnd.uniform(0, 30)) for _ in range(25)] for i in range(6)}
    series[6] = [(0.0, 4.0), (0.0, 0.0)]
    series[7] = [(5.0, 9.0)]
    series[8] = [(9.0, 2.0)] * 4
    rows = [(1, i, y, p) for i, days in series.items() for y, p in days]
    got = service_level_buffer(spark.createDataFrame(rows, "store long, item long, sales double, p60 double"), target)

    def level(days, buffer):
        total = sum(y for y, _ in days)
        return 100 * (total - sum(max(0.0, y - p - buffer) for y, p in days)) / total

    found = {r["item"]: r for r in got.collect()}
    assert set(found) == set(series)
    for i, days in series.items():
        r = found[i]
        assert r["rows"] == len(days)
        if sum(y for y, _ in days) <= 0:
            assert r["buffer"] is None and r["service_level_pct"] is None
            continue
        assert r["service_level_pct"] == pytest.approx(level(days, 0))
        assert level(days, r["buffer"]) >= target - 1e-9
        assert r["buffer"] == 0 or level(days, r["buffer"] - 1e-4) < target


def test_replay_equals_a_loop_over_each_series(spark):
    rnd = random.Random(5)
    forecasts, sold = [], {}
    for item in range(5):
        for n in range(40):
            for run in (0, 20):
                p98 = None if rnd.random() < 0.1 else rnd.uniform(-1, 12)
                # The later run also holds days before its own date, which it must not decide.
                forecasts.append((day(run), 1, item, day(n), 0.0, 1.0, p98))
            if rnd.random() < 0.8:
                sold[item, n] = float(rnd.randint(-1, 20))
    f = spark.createDataFrame(forecasts + forecasts[:9], DEMAND_FORECASTS_SCHEMA)
    clean = spark.createDataFrame([(day(n), 1, i, y) for (i, n), y in sold.items()], CLEAN)
    got = {(r["item"], r["date"]): r for r in replay_reorders(f, clean).collect()}
    assert len(got) == 5 * 40

    p98_of = {(i, run, d): p for run, _, i, d, _, _, p in forecasts}
    for item in range(5):
        stock = 0.0
        for n in range(40):
            p98 = p98_of[item, day(20 if n >= 20 else 0), day(n)]
            p98 = None if p98 is None else max(0.0, p98)
            demand = max(0.0, sold.get((item, n), 0.0))
            ordered = int(max(0.0, 7 * p98 - stock)) if p98 is not None and stock < 3 * p98 else 0
            r = got[item, day(n)]
            assert (r["opening_stock"], r["ordered"], r["demand"]) == (pytest.approx(stock), ordered, demand)
            assert r["lost"] == pytest.approx(max(0.0, demand - stock - ordered))
            stock = max(0.0, stock + ordered - demand)
            assert r["closing_stock"] == pytest.approx(stock)
            assert r["opening_stock"] + r["ordered"] + r["lost"] == pytest.approx(demand + r["closing_stock"])


def test_replay_of_no_forecasts_is_empty(spark):
    none = spark.createDataFrame([], DEMAND_FORECASTS_SCHEMA)
    assert replay_reorders(none, spark.createDataFrame([], CLEAN)).count() == 0
