"""Fits of the walk-forward backtest go on while rounds bring small gains."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from shelfcast.models.point import fit_point, loss_per_round
from shelfcast.plans.modeling import BACKTEST


def test_gains_under_one_percent_do_not_end_a_fit(spark):
    inputs = ["sales_rolling_mean_7", "sales_rolling_mean_30"]
    x, y = F.col("id") % 97, F.col("id") % 89
    rows = spark.range(0, 6000, 1, 2).select(
        x.alias(inputs[0]), y.alias(inputs[1]), (50 + 20 * F.sin(x / 9) + 10 * F.cos(y / 7) + x * y / 200).alias("sales"),
        (F.col("id") % 5 == 0).alias("is_validation"),
    ).cache()
    model = fit_point(rows, replace(BACKTEST, rounds=60), validation_col="is_validation", inputs=inputs)
    loss = loss_per_round(model, rows.where("is_validation"), inputs=inputs)
    assert any(0 < before - after < 0.01 * after for before, after in zip(loss, loss[1:]))
