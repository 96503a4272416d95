"""Forecast evaluation: line forecasts up with actuals and score them.

Per-run aggregates are hash aggregates with map-side partial aggregation, so a
run holding most of the rows is still spread over every task.  Where a per-run
scalar (a deviation, a range) is needed on every row, it is computed as a
small aggregate, stored, and joined back.  The stored table's known size makes
that a broadcast join, so the rows are never gathered by run.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import EPSILON, non_negative
from shelfcast.operators.quantiles import exact_percentiles
from shelfcast.sources.sinks import scratch_table

FORECAST_KEY = ["run_date", "store", "item", "date"]
QUANTILE_LEVELS = ((0.05, "p5"), (0.6, "p60"), (0.98, "p98"))


def distinct_forecasts(forecasts: DataFrame) -> DataFrame:
    """Stored forecasts with exact repeated rows counted once."""
    return forecasts.dropDuplicates(FORECAST_KEY)


def clipped_forecasts(forecasts: DataFrame) -> DataFrame:
    """Distinct stored forecasts with p5, p60 and p98 clipped at zero (NULL stays NULL)."""
    return distinct_forecasts(forecasts).select(
        "run_date",
        "store",
        "item",
        "date",
        non_negative(F.col("p5")).alias("p5"),
        non_negative(F.col("p60")).alias("p60"),
        non_negative(F.col("p98")).alias("p98"),
    )


def actual_vs_forecast(forecasts: DataFrame, clean: DataFrame) -> DataFrame:
    """Forecast rows that have a clean actual, clipped, with the residual of the median forecast."""
    f = clipped_forecasts(forecasts)
    joined = f.join(clean.select("store", "item", "date", "sales"), ["store", "item", "date"], "inner")
    return joined.select(
        "run_date", "store", "item", "date", "sales", "p5", "p60", "p98",
        (F.col("sales") - F.col("p60")).alias("residual"),
    )


def _err(actual: str = "sales", predicted: str = "p60") -> Column:
    return F.col(actual) - F.col(predicted)


def mae(actual: str = "sales", predicted: str = "p60") -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(_err(actual, predicted)))


def rmse(actual: str = "sales", predicted: str = "p60") -> Column:
    """Root mean squared error."""
    e = _err(actual, predicted)
    return F.sqrt(F.avg(e * e))


def shifted_mape(actual: str = "sales", predicted: str = "p60") -> Column:
    """100 * mean(|e| / (y + 1)); rows with y + 1 = 0 are left out of the mean."""
    return F.lit(100.0) * F.avg(F.try_divide(F.abs(_err(actual, predicted)), F.col(actual) + 1))


def mape(actual: str = "sales", predicted: str = "p60") -> Column:
    """100 * mean(|e| / max(|y|, machine epsilon)); zero actuals make it very large."""
    return F.lit(100.0) * F.avg(F.abs(_err(actual, predicted)) / F.greatest(F.abs(F.col(actual)), F.lit(EPSILON)))


def accuracy_by(evaluated: DataFrame, keys: Sequence[str], actual: str = "sales", predicted: str = "p60") -> DataFrame:
    """Rows, MAE, RMSE and shifted MAPE per group."""
    return evaluated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        mae(actual, predicted).alias("mae"),
        rmse(actual, predicted).alias("rmse"),
        shifted_mape(actual, predicted).alias("shifted_mape_pct"),
    )


def fold_metrics(
    evaluated: DataFrame, keys: Sequence[str], actual: str = "sales", predicted: str = "p60", with_rows: bool = False
) -> DataFrame:
    """MAE, RMSE and ordinary MAPE per fold, as a walk-forward loop reports them (and its row count)."""
    rows = [F.count(F.lit(1)).alias("rows")] if with_rows else []
    return evaluated.groupBy(*keys).agg(
        *rows,
        mae(actual, predicted).alias("mae"),
        rmse(actual, predicted).alias("rmse"),
        mape(actual, predicted).alias("mape_pct"),
    )


def backtest_summary(metrics: DataFrame) -> DataFrame:
    """Unweighted mean of per-fold metrics: every fold weighs the same."""
    return metrics.agg(
        F.count(F.lit(1)).alias("folds"),
        F.avg("mae").alias("mae"),
        F.avg("rmse").alias("rmse"),
        F.avg("mape_pct").alias("mape_pct"),
    )


def pinball_loss(evaluated: DataFrame, levels=QUANTILE_LEVELS) -> DataFrame:
    """Quantile loss per run and level, and a level-NULL row with the mean of the level losses.

    The level-NULL row counts the evaluated rows of the run in ``rows``.
    """
    y = F.col("sales")
    per_level = []
    for a, q in levels:
        d = y - F.col(q)
        loss = F.greatest(F.lit(a) * d, F.lit(a - 1.0) * d)
        per_level += [
            F.count(F.col(q)).alias(f"n_{q}"),
            F.avg(loss).alias(f"l_{q}"),
        ]
    agg = evaluated.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_all"), *per_level)
    stacked = [
        F.struct(F.lit(a).alias("level"), F.col(f"n_{q}").alias("rows"), F.col(f"l_{q}").alias("loss"))
        for a, q in levels
    ]
    mean_loss = sum((F.col(f"l_{q}") for _, q in levels), F.lit(0.0)) / F.lit(float(len(levels)))
    stacked.append(
        F.struct(F.lit(None).cast("double").alias("level"), F.col("n_all").alias("rows"), mean_loss.alias("loss"))
    )
    return agg.select("run_date", F.inline(F.array(*stacked)))


def residual_stats(evaluated: DataFrame, keys: Sequence[str] = ("run_date",), col: str = "residual") -> DataFrame:
    """Per group: rows, mean, population deviation, interpolated quartiles and IQR.

    The quartiles come from a distributed selection, so a large group is never
    held in one aggregation buffer.
    """
    e = F.col(col)
    keys = list(keys)
    moments = evaluated.groupBy(*keys).agg(
        F.count(e).alias("rows"),
        F.avg(e).alias("mean"),
        F.stddev_pop(e).alias("std"),
    )
    quartiles = exact_percentiles(evaluated, keys, col, [0.25, 0.5, 0.75])
    agg = moments.join(quartiles, keys, "left")
    return agg.select(
        *keys, "rows", "mean", "std",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        (F.col("_q")[2] - F.col("_q")[0]).alias("iqr"),
    )


def approx_quantiles(evaluated: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group: each value is an actual input value whose rank is within n / accuracy of p * n."""
    agg = evaluated.groupBy(*keys).agg(F.percentile_approx(F.col(col), list(probs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("_v").alias("value"))
    return agg.select(*keys, F.inline(pairs))


def residual_histogram(evaluated: DataFrame, bins: int = 30, col: str = "residual") -> DataFrame:
    """Equal-width bins of the residual range per run, empty bins included."""
    ranges = scratch_table(evaluated.groupBy("run_date").agg(F.min(col).alias("lo"), F.max(col).alias("hi")))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    e = F.col(col)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((e - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    )
    counted = evaluated.join(ranges, "run_date").groupBy("run_date", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = ranges.select(
        "run_date", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return grid.join(counted, ["run_date", "bin"], "left").select(
        "run_date",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def residual_density(evaluated: DataFrame, points: int = 200, col: str = "residual", terms: int = 12) -> DataFrame:
    """Gaussian kernel density of the residuals per run on an evenly spaced grid.

    Bandwidth h is Scott's rule ``s * n^(-1/5)`` with the sample deviation.  The
    sums are a fast Gauss transform: residuals fall into boxes of width h / 2,
    of which only ``terms`` power sums are kept, and each box then adds its
    Taylor series to the grid.  Rows are aggregated once and never multiplied;
    boxes grow far more slowly than rows.  With 12 terms the density is within
    1e-11 of a single kernel's peak, ``1 / (h * sqrt(2 pi))``.  NULL residuals
    are left out.
    """
    evaluated = evaluated.select("run_date", F.col(col).cast("double").alias("e")).where("e is not null")
    stats = evaluated.groupBy("run_date").agg(
        F.count("e").alias("n"), F.stddev_samp("e").alias("s"), F.min("e").alias("lo"), F.max("e").alias("hi")
    )
    stats = stats.where(F.col("n") >= 2).withColumn("h", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    stats = scratch_table(stats.where(F.col("h") > 0))

    offset = (F.col("e") - F.col("lo")) / F.col("h")
    boxed = evaluated.join(stats, "run_date").select("run_date", F.round(2 * offset).alias("box"), offset.alias("offset"))
    inside = F.col("offset") - F.col("box") / 2
    weight = F.exp(-inside * inside / 2)
    boxes = boxed.groupBy("run_date", "box").agg(*[
        (F.sum(weight * F.pow(inside, F.lit(k))) / math.factorial(k)).alias(f"m{k}") for k in range(terms)
    ])

    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).withColumn(
        "x", F.when(F.col("point") == points - 1, F.col("hi")).otherwise(F.col("lo") + F.col("point") * step)
    )
    u = (F.col("x") - F.col("lo")) / F.col("h") - F.col("box") / 2
    near = boxes.join(grid, "run_date").withColumn("u", u)
    series = F.col(f"m{terms - 1}")
    for k in reversed(range(terms - 1)):
        series = F.col(f"m{k}") + F.col("u") * series
    total = F.sum(F.exp(-F.col("u") * F.col("u") / 2) * series)
    return near.groupBy("run_date", "point", "x").agg(
        (total / F.first(F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density")
    )


def normal_interval(evaluated: DataFrame, z: float = 1.96) -> DataFrame:
    """A symmetric interval p60 +- z * s around each forecast, s the run's residual deviation."""
    s = scratch_table(evaluated.groupBy("run_date").agg(F.stddev_pop(F.col("sales") - F.col("p60")).alias("_s")))
    lower = F.greatest(F.lit(0.0), F.col("p60") - F.lit(z) * F.col("_s"))
    upper = F.col("p60") + F.lit(z) * F.col("_s")
    out = evaluated.join(s, "run_date").select(
        "run_date", "store", "item", "date", "sales", "p60", lower.alias("lower"), upper.alias("upper")
    )
    inside = ((F.col("lower") <= F.col("sales")) & (F.col("sales") <= F.col("upper"))).cast("int")
    return out.select("*", F.coalesce(inside, F.lit(0)).alias("inside"))


def segment_bias(evaluated: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Signed error of the median forecast per run, store format and product category.

    ``bias`` is the mean of ``p60 - sales`` (positive: over-forecast),
    ``relative_bias_pct`` the summed error over summed sales (NULL when the
    segment sold nothing) and ``over_forecast_pct`` the share of rows forecast
    above their actual.  Rows are summed per (run, series) first, so the joins
    with the store and product masters see one row per series and run instead
    of one per day; series missing from a master fall in a NULL segment.
    """
    err = F.col("p60") - F.col("sales")
    per_series = evaluated.groupBy("run_date", "store", "item").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(err).alias("_err"),
        F.sum("sales").alias("_sales"),
        F.count(F.when(err > 0, F.lit(1))).alias("_over"),
    )
    tagged = per_series.join(stores.select("store", "format"), "store", "left").join(
        products.select("item", "category"), "item", "left"
    )
    agg = tagged.groupBy("run_date", "format", "category").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum("_n").alias("rows"),
        F.sum("_err").alias("_err"),
        F.sum("_sales").alias("_sales"),
        F.sum("_over").alias("_over"),
    )
    return agg.select(
        "run_date", "format", "category", "series", "rows",
        (F.col("_err") / F.col("rows")).alias("bias"),
        F.when(F.col("_sales") != 0, F.lit(100.0) * F.col("_err") / F.col("_sales")).alias("relative_bias_pct"),
        (F.lit(100.0) * F.col("_over") / F.col("rows")).alias("over_forecast_pct"),
    )
