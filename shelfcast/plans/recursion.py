"""Recursive horizon forecasts with the fixed formula model, for the holdout and every monthly fold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import evaluation, recursive, splits, stock
from shelfcast.plans.sales import clean_sales_of, latest_cutoff


def holdout_formula_forecast(
    clean: DataFrame, cutoff: dt.date | None = None, model: recursive.FormulaModel = recursive.DEFAULT_MODEL, quantiles: bool = True
) -> DataFrame:
    """Recursive forecast of every clean row on or after the holdout cutoff."""
    c = cutoff or splits.holdout_cutoff(clean)
    # The model looks back a fixed number of days; this filter reaches the scan.
    near = clean.where(F.col("date") >= F.lit(c - dt.timedelta(days=recursive.LOOKBACK)))
    rows = near.select("store", "item", "date", "sales", F.lit(c).alias("cutoff"))
    out = recursive.recursive_forecast(rows, model=model, quantiles=quantiles)
    return out.drop("cutoff")


def recursive_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series forecast day by day over the holdout, feeding its median forecast back."""
    return holdout_formula_forecast(clean_sales_of(spark, base_dir), latest_cutoff(spark, base_dir))


def recursive_point_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same recursion with a single point prediction per day."""
    return holdout_formula_forecast(clean_sales_of(spark, base_dir), latest_cutoff(spark, base_dir), quantiles=False)


def fold_rows(clean: DataFrame, folds: DataFrame) -> DataFrame:
    """History and horizon rows of every fold, tagged with the fold's cutoff and ``is_horizon``.

    A fold sees only the 30 days before its cutoff as history and its month as
    horizon.  Each clean row is the horizon of its own month's fold and may be
    history of the next fold, or of the one after (30 days back from a 1st
    reaches two months back only from March).  The candidates come from one
    ``explode`` per row, so the facts are scanned and shuffled once, and the
    fold list (one row per month) joins on the cutoff.
    """
    f = folds.select("cutoff")
    lookback = recursive.LOOKBACK
    month = F.trunc("date", "month")
    candidates = F.array(*[
        F.struct(F.add_months(month, n).alias("cutoff"), F.lit(n == 0).alias(recursive.HORIZON_ROLE))
        for n in range(3)
    ])
    tagged = clean.select("store", "item", "date", "sales", F.inline(candidates))
    tagged = tagged.where(F.col(recursive.HORIZON_ROLE) | (F.col("date") >= F.date_sub("cutoff", lookback)))
    return tagged.join(f, "cutoff")


def walk_forward_formula_backtest(spark: SparkSession, base_dir: str, warmup_months: int = 11) -> DataFrame:
    """Walk-forward backtest of the formula model over every monthly fold in one plan."""
    clean = clean_sales_of(spark, base_dir)
    folds = splits.monthly_cutoffs(clean, warmup_months)
    fc = recursive.recursive_forecast(fold_rows(clean, folds), quantiles=False)
    fc = fc.withColumn("month", F.date_format("cutoff", "yyyy-MM"))
    m = evaluation.fold_metrics(fc, ["month"], "sales", "predicted_sales", with_rows=True)
    return m.select("month", "rows", "mae", "rmse", "mape_pct")


def holdout_top_orders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Which series need the largest orders over the holdout: formula forecast, purchase order, top k."""
    fc = recursive_forecast(spark, base_dir)
    c = latest_cutoff(spark, base_dir)
    as_stored = fc.select(
        F.lit(c).alias("run_date"), "store", "item", "date",
        F.col("lower_ci").alias("p5"), F.col("predicted_sales").alias("p60"), F.col("upper_ci").alias("p98"),
    )
    return stock.top_orders(stock.purchase_order(as_stored), k)
