"""Model jobs: fits, scoring, early stopping, quantile forecasts, backtests and request answers.

Every fit is a distributed job over a stored feature table.  The month
before the cutoff decides when absolute-error, early-stopped and backtest fits
end; the rounds in their settings are only a limit.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import with_calendar
from shelfcast.functions.numeric import non_negative
from shelfcast.models.point import BoostingSettings, PointTrees, best_round, fit_point, fit_with_patience
from shelfcast.models.quantile import QuantileModel, QuantileSettings, fit_quantiles
from shelfcast.models.recursive import recursive_model_forecast
from shelfcast.operators import evaluation, features, profiling, requests as req, splits, stock
from shelfcast.operators.features import CATEGORICAL_INPUTS, MODEL_INPUTS
from shelfcast.operators.recursive import LOOKBACK
from shelfcast.plans import sales
from shelfcast.session import dataset_key, model_path, table_path
from shelfcast.sources.sinks import has_version, overwrite_parquet, scratch_table
from shelfcast.sources.tables import STOCK_REQUESTS_SCHEMA, read_stock_requests

#: A fixed number of rounds: bulk sales make the squared error of a single month too noisy to end a fit by.
SQUARED = BoostingSettings(loss="squared")
ABSOLUTE = BoostingSettings(loss="absolute", rounds=500, rate=0.3, validation_tol=0.0003)
EARLY_STOP = BoostingSettings(loss="squared", rounds=1000, rate=0.1)
PATIENCE = 50
BACKTEST = BoostingSettings(loss="squared", rounds=500, depth=4, rate=0.2)
BACKTEST_PATIENCE = 15
KEYS = ["store", "item"]


# ---------------------------------------------------------------- shared inputs

def holdout_inputs(spark: SparkSession, base_dir: str):
    """The stored feature table, its holdout cutoff, and its train and test rows."""
    ft = sales.stored_feature_table(spark, base_dir)
    cutoff = sales.latest_cutoff(spark, base_dir)
    c = F.lit(cutoff)
    return ft, cutoff, ft.where(F.col("date") < c), ft.where(F.col("date") >= c)


def with_roles(train: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train rows with ``is_validation``: the month before the cutoff (or the latest 20 percent)."""
    roles = splits.validation_slice(train, cutoff)
    return roles.select(*train.columns, (F.col("role") == "validation").alias("is_validation"))


def _load_or(spark: SparkSession, path: str, build):
    """The saved model, or a new one if none was saved; a model that can't be read is an error."""
    return QuantileModel.load(path) if has_version(spark, path) else build()


# ---------------------------------------------------------------- point models

def _fit_absolute(train: DataFrame, cutoff: dt.date) -> PointTrees:
    """An absolute-error model of rows before the cutoff, ended by the loss of the month before it."""
    return fit_point(with_roles(train, cutoff), ABSOLUTE, validation_col="is_validation")


def fit_point_model_squared(spark: SparkSession, base_dir: str) -> DataFrame:
    """One global boosted-tree model on squared error, scored one step ahead on the holdout."""
    ft, cutoff, train, test = holdout_inputs(spark, base_dir)
    return fit_point(train, SQUARED).transform(test).select("date", "store", "item", "sales", "prediction")


def fit_point_model_absolute(spark: SparkSession, base_dir: str) -> DataFrame:
    """One global boosted-tree model on absolute error, scored one step ahead on the holdout."""
    ft, cutoff, train, test = holdout_inputs(spark, base_dir)
    return _fit_absolute(train, cutoff).transform(test).select("date", "store", "item", "sales", "prediction")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model inputs ranked by importance in the squared-error point model."""
    ft, cutoff, train, test = holdout_inputs(spark, base_dir)
    model = fit_point(train, SQUARED)
    total = float(model.gains.sum())
    rows = [(name, float(v) / total if total > 0 else 0.0) for name, v in zip(MODEL_INPUTS, model.gains)]
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    data = [(name, imp, i + 1) for i, (name, imp) in enumerate(ranked)]
    return spark.createDataFrame(data, "feature string, importance double, rank int")


def encode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense integer codes of the seven categorical inputs, most frequent value first."""
    ft, cutoff, train, test = holdout_inputs(spark, base_dir)
    return profiling.frequency_codes(train, CATEGORICAL_INPUTS)


def encode_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table with its categorical inputs as codes learned before the holdout; the codes are stored."""
    ft, cutoff, train, test = holdout_inputs(spark, base_dir)
    codes = overwrite_parquet(profiling.frequency_codes(train, CATEGORICAL_INPUTS), table_path(spark, "category_codes", base_dir))
    return profiling.encode(ft, codes, CATEGORICAL_INPUTS).select(
        "date", "store", "item", "sales", *[f"code_{c}" for c in CATEGORICAL_INPUTS], *features.FEATURE_COLUMNS
    )


def _early_stopped(spark: SparkSession, base_dir: str, fit_losses: bool = False) -> tuple[PointTrees, DataFrame]:
    ft, cutoff, train, test = holdout_inputs(spark, base_dir)
    return fit_with_patience(with_roles(train, cutoff), "is_validation", EARLY_STOP, PATIENCE, fit_losses=fit_losses), test


def early_stopped_point_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point model with early stopping on the validation month: rounds used and its errors."""
    model, test = _early_stopped(spark, base_dir)
    holdout = model.transform(test).agg(evaluation.rmse("sales", "prediction")).first()[0]
    row = (len(model.trees.roots), float(min(model.validation_losses)) ** 0.5, holdout)
    return spark.createDataFrame([row], "rounds int, validation_rmse double, holdout_rmse double")


def learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean squared loss after each round on fit and validation rows, with the best round marked."""
    model, _ = _early_stopped(spark, base_dir, fit_losses=True)
    best = best_round(model.validation_losses, PATIENCE)
    losses = zip(model.fit_losses, model.validation_losses)
    data = [(k, float(fit), float(held), k == best) for k, (fit, held) in enumerate(losses, 1)]
    return spark.createDataFrame(data, "round int, train_loss double, validation_loss double, is_best boolean")


# ---------------------------------------------------------------- quantile models

def train_quantile_model(train: DataFrame, cutoff: dt.date, settings: QuantileSettings = QuantileSettings()) -> QuantileModel:
    """Fit on train rows, a stored table, outside the validation slice, whose loss ends the fit."""
    return fit_quantiles(with_roles(train, cutoff), "is_validation", settings)


def quantile_model(spark: SparkSession, base_dir: str) -> QuantileModel:
    """Fit the quantile model on feature rows before the cutoff and save it with its calibration."""
    ft, cutoff, train, test = holdout_inputs(spark, base_dir)
    model = train_quantile_model(train, cutoff)
    model.save(model_path(spark, f"quantile_model-{dataset_key(base_dir)}"))
    return model


def fit_quantile_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5/60/98 percent quantile model, saved, and its one-step-ahead scores on the holdout."""
    ft, cutoff, train, test = holdout_inputs(spark, base_dir)
    model = train_quantile_model(train, cutoff)
    model.save(model_path(spark, f"quantile_model-{dataset_key(base_dir)}"))
    return model.transform(test).select("date", "store", "item", "sales", "p5", "p60", "p98")


def batch_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the whole feature table with the saved quantile model (fitted first if none is saved)."""
    model = _load_or(spark, model_path(spark, f"quantile_model-{dataset_key(base_dir)}"), lambda: quantile_model(spark, base_dir))
    ft = sales.stored_feature_table(spark, base_dir)
    return model.transform(ft).select("date", "store", "item", "p5", "p60", "p98")


def model_save_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quantile model, read it back, and score the holdout with both copies."""
    ft, cutoff, train, test = holdout_inputs(spark, base_dir)
    model = train_quantile_model(train, cutoff)
    path = model_path(spark, f"quantile_model_copy-{dataset_key(base_dir)}")
    model.save(path)
    reloaded = QuantileModel.load(path)
    before = model.transform(test).withColumnRenamed("p60", "p60_before").drop("p5", "p98")
    after = reloaded.transform(before).withColumnRenamed("p60", "p60_after")
    return after.select("date", "store", "item", "p60_before", "p60_after")


def holdout_quantile_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the quantile model before the holdout, forecast the holdout recursively, report accuracy.

    Train features are rebuilt from train rows only; the fitted model is saved
    and MAE, RMSE and shifted MAPE of the median forecast are stored as a table.
    """
    ft, cutoff, _, _ = holdout_inputs(spark, base_dir)
    base = ft.select("date", "store", "item", "sales")
    fold = features.fold_features(base, cutoff)
    model = train_quantile_model(scratch_table(fold.where(F.col("side") == "train"), "fold_rows"), cutoff)
    model.save(model_path(spark, f"holdout_quantile_model-{dataset_key(base_dir)}"))
    rows = base.withColumn("cutoff", F.lit(cutoff))
    fc = recursive_model_forecast(model, rows).drop("cutoff")
    fc = overwrite_parquet(fc.select("date", "store", "item", "sales", "lower_ci", "predicted_sales", "upper_ci"),
                           table_path(spark, "holdout_forecast", base_dir))
    metrics = fc.agg(
        evaluation.mae("sales", "predicted_sales").alias("mae"),
        evaluation.rmse("sales", "predicted_sales").alias("rmse"),
        evaluation.shifted_mape("sales", "predicted_sales").alias("shifted_mape_pct"),
    )
    overwrite_parquet(metrics, table_path(spark, "holdout_metrics", base_dir))
    return fc


def detrended_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout quantile forecast on sales minus each series' linear trend, with the trend added back."""
    clean = sales.clean_sales_of(spark, base_dir)
    cutoff = sales.latest_cutoff(spark, base_dir)
    c = F.lit(cutoff)
    trend = profiling.linear_trend(clean.where(F.col("date") < c)).select("store", "item", "slope", "intercept")
    t = F.datediff("date", F.lit(profiling.TREND_ORIGIN).cast("date")).cast("double")
    level = F.coalesce(F.col("intercept") + F.col("slope") * t, F.lit(0.0))
    with_trend = clean.join(trend, KEYS, "left").select("date", "store", "item", "sales", level.alias("trend"))
    stored = overwrite_parquet(with_trend, table_path(spark, "detrended_sales", base_dir))
    detrended = stored.select("date", "store", "item", (F.col("sales") - F.col("trend")).alias("sales"))
    fold = features.fold_features(detrended, cutoff)
    model = train_quantile_model(scratch_table(fold.where(F.col("side") == "train"), "fold_rows"), cutoff)
    rows = detrended.withColumn("cutoff", c)
    fc = recursive_model_forecast(model, rows, clip=False).drop("cutoff", "sales")
    back = fc.join(stored.where(F.col("date") >= c), ["store", "item", "date"])
    return back.select(
        "date", "store", "item", "sales",
        non_negative(F.col("lower_ci") + F.col("trend")).alias("lower_ci"),
        non_negative(F.col("predicted_sales") + F.col("trend")).alias("predicted_sales"),
        non_negative(F.col("upper_ci") + F.col("trend")).alias("upper_ci"),
    )


def plan_next_month(spark: SparkSession, base_dir: str, days: int = 31) -> DataFrame:
    """Train on the full history, forecast the next ``days`` days of every live series, and order for them.

    Live series sold in the last 30 days of the history.  Their unreported days
    count as zero sales up to its end.  The model and the daily forecasts, in the
    layout of the stored demand forecasts, are kept next to the purchase order.
    """
    clean = sales.clean_sales_once(spark, base_dir)
    last = clean.agg(F.max("date").alias("d")).first()["d"]
    start = last + dt.timedelta(days=1)
    panel = overwrite_parquet(features.fill_missing_days(clean, last).drop("filled"), table_path(spark, "planning_sales", base_dir))
    lagged = features.row_lags(with_calendar(panel, with_day=False)).dropna(subset=features.FEATURE_COLUMNS)
    model = train_quantile_model(scratch_table(lagged, "planning_rows"), start)
    model.save(model_path(spark, f"planning_model-{dataset_key(base_dir)}"))
    # A live series has a row on the last day, the others don't.
    ahead = F.explode(F.sequence(F.lit(start), F.lit(last + dt.timedelta(days=days))))
    horizon = panel.where(F.col("date") == F.lit(last)).select(
        *KEYS, F.lit(start).alias("cutoff"), ahead.alias("date"), F.lit(None).cast("double").alias("sales")
    )
    recent = panel.where(F.col("date") >= F.lit(start - dt.timedelta(days=LOOKBACK))).withColumn("cutoff", F.lit(start))
    fc = recursive_model_forecast(model, recent, horizon).select(
        F.col("cutoff").alias("run_date"), *KEYS, "date",
        F.col("lower_ci").alias("p5"), F.col("predicted_sales").alias("p60"), F.col("upper_ci").alias("p98"),
    )
    fc = overwrite_parquet(fc, table_path(spark, "planned_demand", base_dir))
    order = stock.purchase_order(fc).select(
        *KEYS, F.col("run_date").alias("first_day"), F.date_add("run_date", days - 1).alias("last_day"),
        "predicted_sales_int", "order_volume", "safety_buffer",
    )
    return overwrite_parquet(order, table_path(spark, "planned_order", base_dir))


# ---------------------------------------------------------------- backtests

def yearly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each year after the first, an absolute-error model on earlier years scored on that year."""
    ft = sales.stored_feature_table(spark, base_dir)
    years = sorted(r[0] for r in ft.select("year").distinct().collect())
    out = []
    for y in years[1:]:
        train = ft.where(F.col("year") < y)
        test = ft.where(F.col("year") == y)
        model = _fit_absolute(train, dt.date(y, 1, 1))
        m = model.transform(test).agg(
            F.count(F.lit(1)).alias("test_rows"), evaluation.mae("sales", "prediction").alias("mae")
        ).first()
        out.append((int(y), train.count(), m["test_rows"], m["mae"]))
    return spark.createDataFrame(out, "year int, train_rows bigint, test_rows bigint, mae double")


def _fold_accuracy(clean: DataFrame, lagged: DataFrame, cutoff: dt.date) -> tuple:
    """Fit one fold's model on rows before its cutoff, forecast its month recursively, and score it."""
    c = F.lit(cutoff)
    flagged = with_roles(lagged.where(F.col("date") < c), cutoff)
    model = fit_with_patience(flagged, "is_validation", BACKTEST, BACKTEST_PATIENCE)
    near = clean.where((F.col("date") >= F.date_sub(c, LOOKBACK)) & (F.col("date") < F.add_months(c, 1)))
    fc = recursive_model_forecast(model, near.withColumn("cutoff", c), quantiles=False)
    fc = fc.withColumn("month", F.date_format("cutoff", "yyyy-MM"))
    return tuple(evaluation.fold_metrics(fc, ["month"], "sales", "predicted_sales").first())


def walk_forward_backtest(spark: SparkSession, base_dir: str, parallel_folds: int = 8) -> DataFrame:
    """Refit each monthly fold and forecast its month recursively; one row of accuracy per fold.

    Lags only look back, so one stored table of lag features serves every fold,
    cut at the fold's cutoff.  Nothing else is shared: each fold has its own
    validation rows, model and forecast state.  Folds are independent jobs,
    submitted a few at a time from driver threads, which get one row each back.
    """
    clean = overwrite_parquet(sales.clean_sales_of(spark, base_dir), table_path(spark, "walk_forward_clean", base_dir))
    lagged = features.row_lags(with_calendar(clean, with_day=False)).dropna(subset=features.FEATURE_COLUMNS)
    lagged = overwrite_parquet(lagged, table_path(spark, "walk_forward_features", base_dir))
    cutoffs = [r["cutoff"] for r in splits.monthly_cutoffs(clean).select("cutoff").orderBy("cutoff").collect()]
    with ThreadPoolExecutor(max_workers=parallel_folds) as pool:
        rows = list(pool.map(lambda c: _fold_accuracy(clean, lagged, c), cutoffs))
    return spark.createDataFrame(rows, "month string, mae double, rmse double, mape_pct double")


# ---------------------------------------------------------------- stock requests

def answer_messages(spark: SparkSession, messages: str, history: DataFrame, model: QuantileModel, out: str) -> DataFrame:
    """Answer JSON stock requests: one nested JSON object per request, with a forecast and decision or an error.

    ``messages`` is a folder of JSON lines with the fields of a stock request;
    the answers replace those in the folder ``out``.
    """
    raw = scratch_table(spark.read.schema(STOCK_REQUESTS_SCHEMA).json(messages), "request_messages")
    answers = req.answer_requests(model, req.request_features(req.parse_requests(raw), history))
    given = answers.select(
        "request_id",
        F.struct("p5_low", "p60_median", "p98_high").alias("forecast"),
        F.struct("status", "suggested_order_quantity", "reason").alias("business_decision"),
        F.lit(None).cast("string").alias("error"),
    )
    refused = req.reject_requests(raw, history).select("request_id", F.col("reason").alias("error"))
    both = given.unionByName(refused, allowMissingColumns=True)
    both.write.mode("overwrite").json(out)
    return spark.read.schema(both.schema).json(out)


def score_stock_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer stock requests with the saved holdout quantile model and the reorder rule.

    The model is loaded from the shared folder (fitted first if none is
    saved); answers and rejects are written as separate tables.
    """
    clean = sales.clean_sales_of(spark, base_dir)
    raw = read_stock_requests(spark, base_dir)
    model = holdout_model(spark, base_dir)
    answers = req.answer_requests(model, req.request_features(req.parse_requests(raw), clean))
    overwrite_parquet(req.reject_requests(raw, clean), table_path(spark, "request_rejects", base_dir))
    return overwrite_parquet(answers, table_path(spark, "request_answers", base_dir))


def holdout_model(spark: SparkSession, base_dir: str) -> QuantileModel:
    """The saved holdout quantile model of this input folder, fitted and saved first if there is none."""
    return _load_or(spark, model_path(spark, f"holdout_quantile_model-{dataset_key(base_dir)}"), lambda: _fit_holdout_model(spark, base_dir))


def _fit_holdout_model(spark: SparkSession, base_dir: str) -> QuantileModel:
    ft, cutoff, _, _ = holdout_inputs(spark, base_dir)
    fold = features.fold_features(ft.select("date", "store", "item", "sales"), cutoff)
    model = train_quantile_model(scratch_table(fold.where(F.col("side") == "train"), "fold_rows"), cutoff)
    model.save(model_path(spark, f"holdout_quantile_model-{dataset_key(base_dir)}"))
    return model
