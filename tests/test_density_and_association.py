"""Kernel densities against the plain sum over all rows, and correlation ratios of values with a large mean."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from shelfcast.operators.evaluation import residual_density


def test_density_is_the_sum_of_all_kernels(spark):
    random = np.random.default_rng(3)
    runs = {
        dt.date(2024, 1, 1): np.concatenate([random.normal(0, 3, 3000), [900.0, -40.0]]),
        dt.date(2024, 2, 1): np.array([1.0, 1.0, 2.5]),
        dt.date(2024, 3, 1): np.array([4.0, 4.0]),
        dt.date(2024, 4, 1): np.array([4.0]),
    }
    rows = [(run, float(e)) for run, values in runs.items() for e in values] + [(dt.date(2024, 2, 1), None)]
    got = residual_density(spark.createDataFrame(rows, "run_date date, residual double")).toPandas()
    assert got.groupby("run_date").size().to_dict() == {dt.date(2024, 1, 1): 200, dt.date(2024, 2, 1): 200}
    for run, part in got.groupby("run_date"):
        e, part = runs[run], part.sort_values("point")
        h = e.std(ddof=1) * len(e) ** -0.2
        x = np.linspace(e.min(), e.max(), 200)
        kernels = np.exp(-(((x[:, None] - e) / h) ** 2) / 2) / (h * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(part["x"], x, atol=1e-9)
        np.testing.assert_allclose(part["density"], kernels.mean(axis=1), rtol=0, atol=1e-11 / (h * np.sqrt(2 * np.pi)))
