"""The flagship order report equals a brute-force ranking of the holdout forecast's order lines."""

from __future__ import annotations

import math

from shelfcast.plans import recursion


def _ceil6(x: float) -> int:
    return int(math.ceil(round(x, 6)))


def test_holdout_top_orders_equal_brute_force(spark, odd_dir):
    fc = recursion.recursive_forecast(spark, odd_dir).toPandas()
    sums = fc.groupby(["store", "item"], dropna=False).agg(p60=("predicted_sales", "sum"), p98=("upper_ci", "sum"))
    lines = [
        (store, item, _ceil6(r.p60), _ceil6(r.p98))
        for (store, item), r in sums.iterrows()
    ]
    lines.sort(key=lambda t: (-t[3], t[0], t[1]))
    expected = [(rank, s, i, pred, order, order - pred) for rank, (s, i, pred, order) in enumerate(lines[:10], start=1)]
    got = [
        (r["rank"], r["store"], r["item"], r["predicted_sales_int"], r["order_volume"], r["safety_buffer"])
        for r in recursion.holdout_top_orders(spark, odd_dir).orderBy("rank").collect()
    ]
    assert got == expected
