"""Profiling and approximate-quantile jobs checked against brute-force pandas versions.

These jobs have no compact SQL statement, so each test recomputes the same
numbers row by row in pandas over the dirty sample tables (NULLs, NaN,
repeated rows and repeated keys) and compares.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from shelfcast.plans import forecasts, sales
from shelfcast.sources.tables import TABLE_SCHEMAS


def _table(base_dir: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(base_dir, f"{name}.parquet"))
    # The library reads floating NaN as NULL; pandas already treats both as missing.
    return df[[f.name for f in TABLE_SCHEMAS[name].fields]]


def _close(a, b, tol=1e-9) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)


def _feature_frame(spark, base_dir) -> pd.DataFrame:
    return sales.feature_table_of(spark, base_dir).toPandas()


def _uncertainty(a: pd.Series, b: pd.Series) -> float:
    joint = pd.crosstab(a, b).to_numpy(dtype=float)
    n = joint.sum()
    pa = joint.sum(axis=1) / n
    h_a = -float(np.sum(pa * np.log(pa)))
    if h_a <= 0:
        return 1.0
    nb = joint.sum(axis=0)
    nz = joint > 0
    h_ab = -float(np.sum((joint[nz] / n) * np.log(joint[nz] / np.broadcast_to(nb, joint.shape)[nz])))
    return (h_a - h_ab) / h_a


def _eta(groups: pd.Series, values: pd.Series) -> float | None:
    total = float(((values - values.mean()) ** 2).sum())
    if total <= 0:
        return None
    means = values.groupby(groups).transform("mean")
    between = float(((means - values.mean()) ** 2).sum())
    return math.sqrt(max(0.0, min(1.0, between / total)))


def _rank_ok(values: np.ndarray, v: float, p: float, accuracy: int) -> bool:
    """``v`` is an input value whose rank is within the promised error of ``p * n``."""
    n = len(values)
    below, upto = int(np.sum(values < v)), int(np.sum(values <= v))
    slack = n / accuracy + 1
    return v in set(values.tolist()) and below - slack <= p * n <= upto + slack


def test_approx_describe_sales_against_exact_ranks(spark, odd_dir):
    clean = sales.clean_sales_of(spark, odd_dir).toPandas()
    got = sales.approx_describe_sales(spark, odd_dir).collect()
    assert {r["store"] for r in got} == set(clean["store"].dropna().unique()) | (
        {None} if clean["store"].isna().any() else set()
    )
    for r in got:
        part = clean[clean["store"] == r["store"]] if r["store"] is not None else clean[clean["store"].isna()]
        vals = part["sales"].to_numpy(dtype=float)
        assert r["rows"] == len(part)
        assert _close(r["mean"], float(vals.mean()), 1e-9)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(vals, r[name], p, 10000), (r["store"], name, r[name])


@pytest.mark.parametrize("accuracy", [10000, 20])
def test_approx_residual_quantiles_against_exact_ranks(spark, odd_dir, accuracy):
    ev = forecasts.evaluated_forecasts(spark, odd_dir).select("run_date", "residual").toPandas()
    got = forecasts.approx_residual_quantiles(spark, odd_dir, accuracy).collect()
    runs = set(ev["run_date"].unique())
    assert {r["run_date"] for r in got} == runs
    for r in got:
        vals = ev.loc[ev["run_date"] == r["run_date"], "residual"].dropna().to_numpy(dtype=float)
        assert _rank_ok(vals, r["value"], r["q"], accuracy), (r["run_date"], r["q"], r["value"])
