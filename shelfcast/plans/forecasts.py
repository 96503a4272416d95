"""Jobs over stored quantile forecasts: evaluation, stocking policies and purchase orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators import evaluation, replay, stock
from shelfcast.plans.sales import clean_sales_of
from shelfcast.session import table_path
from shelfcast.sources.sinks import overwrite_csv, scratch_table
from shelfcast.sources.tables import read_demand_forecasts, read_products, read_stores

RESIDUAL_LEVELS = (0.05, 0.25, 0.5, 0.75, 0.95)


def evaluated_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored forecasts lined up with clean actuals (the evaluated forecasts)."""
    return evaluation.actual_vs_forecast(read_demand_forecasts(spark, base_dir), clean_sales_of(spark, base_dir))


def evaluated_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The evaluated forecasts, stored for jobs that read them several times."""
    return scratch_table(evaluated_forecasts(spark, base_dir), "evaluated_forecasts")


def actual_vs_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored forecasts with their actual sales and the median forecast's residual."""
    return evaluated_forecasts(spark, base_dir)


def forecast_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAE, RMSE and shifted MAPE of the median forecast per run."""
    return evaluation.accuracy_by(evaluated_forecasts(spark, base_dir), ["run_date"])


def forecast_run_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, the fold metrics a walk-forward loop reports (MAE, RMSE, ordinary MAPE)."""
    metrics = evaluation.fold_metrics(evaluated_forecasts(spark, base_dir), ["run_date"])
    return metrics.select(F.date_format("run_date", "yyyy-MM").alias("month"), "mae", "rmse", "mape_pct")


def backtest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted mean of the per-run metrics."""
    return evaluation.backtest_summary(forecast_run_metrics(spark, base_dir))


def approx_residual_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate residual percentiles per run, for inputs too large to sort."""
    return evaluation.approx_quantiles(evaluated_forecasts(spark, base_dir), ["run_date"], "residual", RESIDUAL_LEVELS, accuracy)


def pinball_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantile loss of the stored p5, p60 and p98 per run and level."""
    return evaluation.pinball_loss(evaluated_forecasts(spark, base_dir))


def residual_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, population deviation and interpolated quartiles of residuals per run."""
    return evaluation.residual_stats(evaluated_once(spark, base_dir))


def residual_histogram(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    """Equal-width residual bins per run."""
    return evaluation.residual_histogram(evaluated_once(spark, base_dir), bins)


def residual_density(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of residuals per run on a fixed grid."""
    return evaluation.residual_density(evaluated_once(spark, base_dir), points)


def normal_interval(spark: SparkSession, base_dir: str, z: float = 1.96) -> DataFrame:
    """A symmetric normal interval around each median forecast."""
    return evaluation.normal_interval(evaluated_once(spark, base_dir), z)


def stock_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lost sales, excess stock and service level when stocking the 98 percent forecast."""
    return stock.dynamic_kpis(evaluated_forecasts(spark, base_dir))


def fixed_buffer_kpis(spark: SparkSession, base_dir: str, units: float = 10) -> DataFrame:
    """Stock KPIs of the median forecast plus a fixed number of units."""
    return stock.fixed_buffer_kpis(evaluated_forecasts(spark, base_dir), units)


def mean_safety_buffer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average gap between the 98 percent and the median forecast per run."""
    return stock.mean_safety_buffer(evaluated_forecasts(spark, base_dir))


def equal_budget_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock KPIs of an even buffer with the dynamic policy's total stock."""
    return stock.equal_budget_kpis(evaluated_once(spark, base_dir))


def compare_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dynamic, fixed-buffer and equal-budget KPIs per run."""
    return stock.compare_policies(evaluated_once(spark, base_dir))


def service_level_buffer(spark: SparkSession, base_dir: str, target: float = 99) -> DataFrame:
    """Per series, the smallest fixed buffer that would have reached the target service level."""
    return stock.service_level_buffer(evaluated_forecasts(spark, base_dir), target)


def simulate_reorder_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day by day, what the reorder rule would have ordered, held and lost with stock carried over."""
    return replay.replay_reorders(read_demand_forecasts(spark, base_dir), clean_sales_of(spark, base_dir))


def replenishment_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected sales, target stock and safety stock per series and day."""
    return stock.replenishment_plan(read_demand_forecasts(spark, base_dir))


def purchase_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units to order per run and series."""
    return stock.purchase_order(read_demand_forecasts(spark, base_dir))


def top_orders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest order lines per run."""
    return stock.top_orders(purchase_order(spark, base_dir), k)


def export_purchase_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the latest run's order lines with product codes as a CSV folder; return what was written."""
    lines = stock.latest_run_order(purchase_order(spark, base_dir), read_products(spark, base_dir))
    return overwrite_csv(lines, table_path(spark, "purchase_order_export", base_dir))


def value_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lost sales and excess stock of the dynamic policy in money."""
    return stock.value_kpis(evaluated_forecasts(spark, base_dir), read_products(spark, base_dir))


def series_history(spark: SparkSession, base_dir: str, store: int | None = None, item: int | None = None) -> DataFrame:
    """One series' clean history next to its latest stored forecasts, in date order.

    By default the series with the most clean rows (ties to the smaller store,
    then item).  The series filter reaches both scans.
    """
    clean = clean_sales_of(spark, base_dir)
    if store is None or item is None:
        top = clean.groupBy("store", "item").count().orderBy(F.desc("count"), "store", "item").first()
        store, item = top["store"], top["item"]
    one = clean.where((F.col("store") == store) & (F.col("item") == item)).select("date", "sales")
    f = evaluation.clipped_forecasts(
        read_demand_forecasts(spark, base_dir).where((F.col("store") == store) & (F.col("item") == item))
    )
    latest = f.groupBy("date").agg(F.max_by("p60", "run_date").alias("p60"), F.max_by("p98", "run_date").alias("p98"))
    joined = one.join(latest, "date", "full")
    w = Window.orderBy("date")
    return joined.select(
        F.row_number().over(w).alias("position"), "date",
        F.lit(store).cast("long").alias("store"), F.lit(item).cast("long").alias("item"), "sales", "p60", "p98",
    )


def forecast_bias_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Systematic over- or under-forecasting of the median per run, store format and product category."""
    return evaluation.segment_bias(
        evaluated_forecasts(spark, base_dir), read_stores(spark, base_dir), read_products(spark, base_dir)
    )


def stockout_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which stocking the 98 percent forecast would have run out, with the units short."""
    return stock.stockout_days(evaluated_forecasts(spark, base_dir))
