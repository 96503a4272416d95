"""Model jobs: held-out accuracy against naive forecasts, exact round trips and brute-force codes.

Fitted models have no fixed output, so each test checks what must hold for
any correct fit: a boosted model beats a constant on held-out days, a saved
and reloaded model scores identically, quantile bands are ordered, the
learning curve marks its minimum, and category codes follow frequency.
"""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.models.point import BoostingSettings, best_round, fit_point, fit_with_patience
from shelfcast.operators import splits
from shelfcast.operators.features import CATEGORICAL_INPUTS, MODEL_INPUTS
from shelfcast.plans import modeling, sales


@pytest.fixture(scope="module")
def holdout(spark, small_dir):
    ft = sales.feature_table_of(spark, small_dir)
    cutoff = splits.holdout_cutoff(ft)
    train = ft.where(F.col("date") < F.lit(cutoff))
    test = ft.where(F.col("date") >= F.lit(cutoff))
    return cutoff, train, test


def _mae(pdf: pd.DataFrame, pred: str) -> float:
    return float((pdf["sales"] - pdf[pred]).abs().mean())


@pytest.mark.parametrize("job", ["fit_point_model_squared", "fit_point_model_absolute"])
def test_point_models_beat_the_train_mean_on_held_out_days(spark, small_dir, holdout, job):
    _, train, test = holdout
    scored = getattr(modeling, job)(spark, small_dir).toPandas()
    assert len(scored) == test.count()
    mean = train.agg(F.avg("sales")).first()[0]
    scored["mean"] = mean
    assert _mae(scored, "prediction") < _mae(scored, "mean")


def test_feature_importance_ranks_every_input(spark, small_dir):
    rows = modeling.feature_importance(spark, small_dir).orderBy("rank").collect()
    assert sorted(r["feature"] for r in rows) == sorted(MODEL_INPUTS)
    assert [r["rank"] for r in rows] == list(range(1, len(MODEL_INPUTS) + 1))
    values = [r["importance"] for r in rows]
    assert values == sorted(values, reverse=True)
    assert math.isclose(sum(values), 1.0, abs_tol=1e-9)


def test_learning_curve_marks_its_minimum(spark, small_dir):
    rows = modeling.learning_curve(spark, small_dir).orderBy("round").collect()
    assert [r["round"] for r in rows] == list(range(1, len(rows) + 1))
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1
    assert best[0]["validation_loss"] == min(r["validation_loss"] for r in rows)


def test_early_stopped_model_stays_within_the_round_limit(spark, small_dir):
    row = modeling.early_stopped_point_model(spark, small_dir).first()
    assert 1 <= row["rounds"] <= modeling.EARLY_STOP.rounds
    assert row["validation_rmse"] is not None and row["holdout_rmse"] is not None


def test_a_fit_goes_on_while_validation_gains(spark):
    rows = spark.range(2000).selectExpr("double(id % 100) AS sales_rolling_mean_7", "0D AS sales_rolling_mean_30", "double(id % 100) AS sales", "id % 7 = 0 AS held")
    settings = BoostingSettings(rounds=20, rate=0.1, depth=3, min_leaf_rows=1)
    model = fit_with_patience(rows, "held", settings, patience=6, inputs=["sales_rolling_mean_7"], fit_losses=True)
    assert len(model.trees.roots) == len(model.validation_losses) == len(model.fit_losses) == 20
    # Losses go on from the trees before, and predictions are those of all parts together.
    assert model.fit_losses == sorted(model.fit_losses, reverse=True)
    loss = model.transform(rows.where("held")).agg(F.avg((F.col("sales") - F.col("prediction")) ** 2)).first()[0]
    assert math.isclose(loss, model.validation_losses[-1], rel_tol=1e-9)
    assert best_round([5.0, 4.0, 4.5, 4.2, 3.0], patience=2) == 2


def test_saved_model_scores_like_the_fitted_one(spark, small_dir, holdout):
    _, _, test = holdout
    pdf = modeling.model_save_reload(spark, small_dir).toPandas()
    assert len(pdf) == test.count()
    assert (pdf["p60_before"] == pdf["p60_after"]).all()


def test_category_codes_follow_frequency(spark, small_dir, holdout):
    _, train, _ = holdout
    t = train.select(*CATEGORICAL_INPUTS).toPandas()
    got = {(r["column"], r["value"]): (r["code"], r["frequency"]) for r in modeling.encode_categories(spark, small_dir).collect()}
    expected = {}
    for c in CATEGORICAL_INPUTS:
        counts = t[c].dropna().astype("int64").value_counts()
        order = sorted(counts.items(), key=lambda kv: (-kv[1], str(kv[0])))
        for code, (value, n) in enumerate(order):
            expected[(c, int(value))] = (code, int(n))
    assert got == expected


def test_batch_predict_scores_every_feature_row_once(spark, small_dir):
    ft_rows = sales.feature_table_of(spark, small_dir).count()
    scored = modeling.batch_predict(spark, small_dir)
    assert scored.count() == ft_rows
    assert scored.select("date", "store", "item").distinct().count() == ft_rows
    assert scored.where(~((F.col("p5") <= F.col("p60")) & (F.col("p60") <= F.col("p98")))).count() == 0


@pytest.mark.parametrize("job", ["holdout_quantile_forecast", "detrended_forecast"])
def test_quantile_forecasts_are_ordered_and_beat_each_series_mean(spark, small_dir, job):
    clean = sales.clean_sales_of(spark, small_dir)
    cutoff = splits.holdout_cutoff(clean)
    fc = getattr(modeling, job)(spark, small_dir).toPandas()
    held_out = clean.where(F.col("date") >= F.lit(cutoff)).count()
    assert len(fc) == held_out
    assert (fc["lower_ci"] >= 0).all()
    assert ((fc["lower_ci"] <= fc["predicted_sales"]) & (fc["predicted_sales"] <= fc["upper_ci"])).all()
    means = clean.where(F.col("date") < F.lit(cutoff)).groupBy("store", "item").agg(F.avg("sales").alias("mean")).toPandas()
    fc = fc.merge(means, on=["store", "item"])
    assert _mae(fc, "predicted_sales") < _mae(fc, "mean")


def test_yearly_backtest_covers_every_later_year(spark, small_dir):
    ft = sales.feature_table_of(spark, small_dir)
    per_year = {r["year"]: r["count"] for r in ft.groupBy("year").count().collect()}
    years = sorted(per_year)
    rows = {r["year"]: r for r in modeling.yearly_backtest(spark, small_dir).collect()}
    assert sorted(rows) == years[1:]
    for y, r in rows.items():
        assert r["test_rows"] == per_year[y]
        assert r["train_rows"] == sum(n for yy, n in per_year.items() if yy < y)
        assert r["mae"] is not None and r["mae"] >= 0


def test_quantile_model_bands_hold_out(spark, small_dir, holdout):
    _, train, test = holdout
    pdf = modeling.fit_quantile_model(spark, small_dir).toPandas()
    assert len(pdf) == test.count()
    assert ((pdf["p5"] <= pdf["p60"]) & (pdf["p60"] <= pdf["p98"])).all()
    pdf["mean"] = train.agg(F.avg("sales")).first()[0]
    assert _mae(pdf, "p60") < _mae(pdf, "mean")
    assert (pdf["sales"] <= pdf["p98"]).mean() >= 0.9


def _tiny_feed(spark) -> str:
    """Four series over 16 months with a NULL delivery, a repeated row and a late correction."""
    import datetime as dt
    import tempfile

    from shelfcast.sources.tables import DAILY_SALES_SCHEMA

    start, days = dt.date(2022, 1, 1), 485
    rows = []
    for store in (1, 2):
        for item in (1, 2):
            for d in range(days):
                day = start + dt.timedelta(days=d)
                value = float(10 * store + item + (d % 7) + d / 50)
                rows.append((day, store, item, value, dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=1)))
    day = start + dt.timedelta(days=400)
    loaded = dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=3)
    rows += [(day, 1, 1, None, loaded), rows[400], (day, 2, 2, 99.0, loaded)]
    folder = tempfile.mkdtemp(prefix="shelfcast-tiny-")
    spark.createDataFrame(rows, DAILY_SALES_SCHEMA).write.parquet(f"{folder}/daily_sales.parquet")
    return folder


def test_next_months_plan_covers_live_series_only(spark, tmp_path):
    feed = spark.read.parquet(f"{_tiny_feed(spark)}/daily_sales.parquet")
    # Store 2 stops selling item 2 long before the end; item 1 of store 1 misses its last ten days.
    feed.where(
        "NOT (store = 2 AND item = 2 AND date >= '2023-02-01') AND NOT (store = 1 AND item = 1 AND date >= '2023-04-21')"
    ).write.parquet(f"{tmp_path}/daily_sales.parquet")
    got = modeling.plan_next_month(spark, str(tmp_path)).toPandas()
    assert sorted(zip(got["store"], got["item"])) == [(1, 1), (1, 2), (2, 1)]
    assert {(str(a), str(b)) for a, b in zip(got["first_day"], got["last_day"])} == {("2023-05-01", "2023-05-31")}
    assert (got["predicted_sales_int"] >= 0).all()
    assert (got["order_volume"] - got["predicted_sales_int"] == got["safety_buffer"]).all() and (got["safety_buffer"] >= 0).all()
    recent = sales.clean_sales_of(spark, str(tmp_path)).where("date >= '2023-03-31'").agg(F.sum("sales")).first()[0]
    assert recent / 2 <= got["predicted_sales_int"].sum() <= recent * 2


def test_walk_forward_backtest_scores_every_fold_month(spark):
    base = _tiny_feed(spark)
    clean = sales.clean_sales_of(spark, base)
    folds = {r["month"] for r in splits.monthly_cutoffs(clean).collect()}
    assert len(folds) == 5
    got = {r["month"]: r for r in modeling.walk_forward_backtest(spark, base).collect()}
    assert set(got) == folds
    for r in got.values():
        assert r["mae"] >= 0 and r["rmse"] >= r["mae"] - 1e-9
    # A smooth weekly pattern is learnable: every fold's error stays far below the series level.
    assert max(r["mae"] for r in got.values()) < 10.0


def test_absolute_error_rounds_reach_far_levels(spark):
    rows = spark.range(4000).selectExpr(
        "double(id % 10) AS sales_rolling_mean_7", "double(id % 7) AS sales_rolling_mean_30",
        "IF(id % 10 > 4, 1000D, 0D) + IF(id % 7 > 2, 300D, 0D) AS sales")
    inputs = ["sales_rolling_mean_7", "sales_rolling_mean_30"]
    model = fit_point(rows, BoostingSettings(loss="absolute", rounds=12, depth=1, rate=0.5), inputs=inputs)
    assert model.transform(rows).agg(F.avg(F.abs(F.col("sales") - F.col("prediction")))).first()[0] < 60
