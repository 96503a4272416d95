"""Stock planning: service-level KPIs, stocking policies, purchase orders and reorder decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import stable_ceil, stable_trunc
from shelfcast.functions.parsing import trimmed
from shelfcast.operators.evaluation import clipped_forecasts
from shelfcast.sources.sinks import scratch_table

REPLENISH = "REPLENISHMENT REQUIRED"
OK = "OK"


def policy_kpis(evaluated: DataFrame, stock: Column, policy: str, keys=("run_date",)) -> DataFrame:
    """Lost sales, excess stock and service level if each day's stock were ``stock``.

    No stock carries over between days.  The service level is computed from the
    unrounded sums; the unit totals are rounded to 6 decimals and then truncated.
    """
    y = F.col("sales")
    rows = evaluated.select(*keys, y, stock.alias("_stock"))
    lost = F.sum(F.greatest(F.lit(0.0), y - F.col("_stock")))
    excess = F.sum(F.greatest(F.lit(0.0), F.col("_stock") - y))
    agg = rows.groupBy(*keys).agg(lost.alias("_lost"), excess.alias("_excess"), F.sum(y).alias("_sales"))
    level = F.try_divide(F.lit(100.0) * (F.col("_sales") - F.col("_lost")), F.col("_sales"))
    return agg.select(
        *keys,
        F.lit(policy).alias("policy"),
        stable_trunc(F.col("_lost")).alias("lost_units"),
        stable_trunc(F.col("_excess")).alias("excess_units"),
        F.when(F.col("_sales") != 0, level).alias("service_level_pct"),
    )


def with_target(evaluated: DataFrame) -> DataFrame:
    """Evaluated forecasts that have a 98 percent forecast to stock against."""
    return evaluated.where(F.col("p98").isNotNull())


def stockout_days(evaluated: DataFrame) -> DataFrame:
    """Every evaluated day whose actual sales exceeded the stocked 98 percent forecast.

    ``shortfall`` is the units that stocking p98 would have lost that day;
    ``days_short`` and ``units_short`` total them over the series' run, from a
    window over one series and run (at most the run's horizon of rows).
    """
    short = with_target(evaluated).where(F.col("sales") > F.col("p98"))
    series_run = Window.partitionBy("run_date", "store", "item")
    gap = F.col("sales") - F.col("p98")
    return short.select(
        "run_date", "store", "item", "date", "sales", "p98", gap.alias("shortfall"),
        F.count(F.lit(1)).over(series_run).alias("days_short"),
        F.sum(gap).over(series_run).alias("units_short"),
    )


def service_level_buffer(evaluated: DataFrame, target: float = 99) -> DataFrame:
    """Per series: the smallest buffer on top of the median forecast that reaches a service level.

    With the k largest shortfalls of a series summing to D_k, a buffer b loses
    max over k of (D_k - k * b) units.  So the smallest b that loses at most
    the allowed L units is the largest (D_k - L) / k, or 0.  One window ranks
    the days of one series, at most one row per run and day.  Level and buffer
    are NULL for a series without positive total sales.
    """
    series = Window.partitionBy("store", "item")
    worst_first = series.orderBy(F.col("_short").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = evaluated.select("store", "item", "sales", F.greatest(F.lit(0.0), F.col("sales") - F.col("p60")).alias("_short"))
    ranked = rows.select(
        "*",
        F.sum("sales").over(series).alias("_sales"),
        F.sum("_short").over(worst_first).alias("_sum"),
        F.count(F.lit(1)).over(worst_first).alias("_k"),
    )
    allowed = F.col("_sales") * F.lit(1 - target / 100)
    agg = ranked.groupBy("store", "item").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("_sales").alias("_sales"),
        F.sum("_short").alias("_lost"),
        F.max((F.col("_sum") - allowed) / F.col("_k")).alias("_buffer"),
    )
    sold = F.col("_sales") > 0
    return agg.select(
        "store", "item", "rows",
        F.when(sold, F.lit(100.0) * (F.col("_sales") - F.col("_lost")) / F.col("_sales")).alias("service_level_pct"),
        F.when(sold, F.greatest(F.lit(0.0), F.col("_buffer"))).alias("buffer"),
    )


def dynamic_kpis(evaluated: DataFrame) -> DataFrame:
    """KPIs of the dynamic policy: stock the 98 percent forecast."""
    return policy_kpis(with_target(evaluated), F.col("p98"), "dynamic")


def fixed_buffer_kpis(evaluated: DataFrame, units: float = 10) -> DataFrame:
    """KPIs of the static policy: stock the median forecast plus a constant."""
    name = f"fixed_{int(units)}" if float(units).is_integer() else f"fixed_{units}"
    return policy_kpis(with_target(evaluated), F.col("p60") + F.lit(float(units)), name)


def mean_safety_buffer(evaluated: DataFrame) -> DataFrame:
    """Per run: rows and the mean gap between the 98 percent and the median forecast."""
    return with_target(evaluated).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("p98") - F.col("p60")).alias("buffer")
    )


def equal_budget_kpis(evaluated: DataFrame) -> DataFrame:
    """KPIs of an even buffer with the same total stock as the dynamic policy."""
    rows = with_target(evaluated)
    buffers = scratch_table(mean_safety_buffer(rows).select("run_date", "buffer"))
    return policy_kpis(rows.join(buffers, "run_date"), F.col("p60") + F.col("buffer"), "equal_budget")


def compare_policies(evaluated: DataFrame, units: float = 10) -> DataFrame:
    """Dynamic, fixed-buffer and equal-budget KPIs side by side, one row per run and policy."""
    return (
        dynamic_kpis(evaluated)
        .unionByName(fixed_buffer_kpis(evaluated, units))
        .unionByName(equal_budget_kpis(evaluated))
    )


def replenishment_plan(forecasts: DataFrame) -> DataFrame:
    """Per series and day: expected sales (p60), target stock (p98) and the safety stock between."""
    f = clipped_forecasts(forecasts)
    return f.select(
        "run_date", "store", "item", "date",
        F.col("p60").alias("expected_sales"),
        F.col("p98").alias("target_stock"),
        (F.col("p98") - F.col("p60")).alias("safety_stock"),
    )


def purchase_order(forecasts: DataFrame) -> DataFrame:
    """Units to order per run and series: ceilings of the summed p60 and p98 forecasts.

    The ceiling comes after the sum, never per day, and each sum is rounded to
    6 decimals first so summation order cannot move it across an integer.
    """
    f = clipped_forecasts(forecasts)
    agg = f.groupBy("run_date", "store", "item").agg(
        F.sum("p60").alias("_p60"), F.coalesce(F.sum("p98"), F.lit(0.0)).alias("_p98")
    )
    pred = stable_ceil(F.col("_p60"))
    order = stable_ceil(F.col("_p98"))
    return agg.select(
        "run_date", "store", "item",
        pred.alias("predicted_sales_int"),
        order.alias("order_volume"),
        (order - pred).alias("safety_buffer"),
    )


def top_orders(order: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest order lines per run by volume, ties by store then item.

    ``row_number() <= k`` is planned as a window group limit that keeps the top
    ``k`` per run on the map side, so a run never reaches one task whole.
    """
    w = Window.partitionBy("run_date").orderBy(F.col("order_volume").desc(), "store", "item")
    ranked = order.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
    return ranked.select(
        "run_date", "rank", "store", "item", "predicted_sales_int", "order_volume", "safety_buffer"
    )


def latest_run_order(order: DataFrame, products: DataFrame) -> DataFrame:
    """The latest run's order lines with a positive volume, with product code and trimmed name."""
    latest = order.agg(F.max("run_date").alias("run_date"))
    lines = order.join(latest, "run_date").where(F.col("order_volume") > 0)
    prods = products.select("item", "sku", trimmed(F.col("name")).alias("name"))
    return lines.join(prods, "item", "left").select(
        "store", "item", "sku", "name", "predicted_sales_int", "order_volume", "safety_buffer"
    )


def value_kpis(evaluated: DataFrame, products: DataFrame) -> DataFrame:
    """Lost sales and excess stock of the dynamic policy in money."""
    priced = with_target(evaluated).join(
        products.where(F.col("unit_price").isNotNull()).select("item", "unit_price"), "item", "inner"
    )
    y, s, p = F.col("sales"), F.col("p98"), F.col("unit_price")
    agg = priced.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(y * p).alias("sales_value"),
        F.sum(F.greatest(F.lit(0.0), y - s) * p).alias("lost_value"),
        F.sum(F.greatest(F.lit(0.0), s - y) * p).alias("excess_value"),
    )
    level = F.try_divide(F.lit(100.0) * (F.col("sales_value") - F.col("lost_value")), F.col("sales_value"))
    return agg.select(
        "run_date", "rows", "sales_value", "lost_value", "excess_value",
        F.when(F.col("sales_value") != 0, level).alias("service_level_pct"),
    )


def reorder_status(p98: Column, stock: Column, cover_days: int = 3) -> Column:
    """'REPLENISHMENT REQUIRED' when stock is strictly below ``cover_days`` days of p98, else 'OK'."""
    return F.when(stock < F.lit(cover_days) * p98, F.lit(REPLENISH)).otherwise(F.lit(OK))


def reorder_quantity(p98: Column, stock: Column, cover_days: int = 3, order_days: int = 7) -> Column:
    """``max(0, trunc(order_days * p98 - stock))`` when replenishment is required, else 0."""
    qty = F.greatest(F.lit(0), (F.lit(order_days) * p98 - stock).cast("long"))
    return F.when(stock < F.lit(cover_days) * p98, qty).otherwise(F.lit(0)).cast("long")


def reorder_reason(p98: Column, stock: Column, cover_days: int = 3, order_days: int = 7) -> Column:
    """Free text that matches the status."""
    return F.when(
        stock < F.lit(cover_days) * p98,
        F.format_string(
            "Current stock %d is below %d days of the p98 forecast (%.2f units); order covers %d days.",
            stock, F.lit(cover_days), F.lit(cover_days) * p98, F.lit(order_days),
        ),
    ).otherwise(
        F.format_string(
            "Current stock %d covers %d days of the p98 forecast (%.2f units).",
            stock, F.lit(cover_days), F.lit(cover_days) * p98,
        )
    )


def forecast_reorder_decisions(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """The reorder rule for each request, using the stored p98 of the latest run on or before its day.

    Forecasts are first reduced to one row per (store, item, date) holding the
    latest run's value; the requests then meet them in a many-to-one equi-join.
    """
    latest = (
        forecasts.where(F.col("run_date") <= F.col("date"))
        .groupBy("store", "item", "date")
        .agg(F.max_by("p98", "run_date").alias("p98"))
        .where(F.col("p98").isNotNull())
    )
    joined = requests.join(latest, ["store", "item", "date"], "inner")
    p98, stock = F.col("p98"), F.col("current_stock")
    return joined.select(
        "request_id", "store", "item", "date", "current_stock", "p98",
        reorder_status(p98, stock).alias("status"),
        reorder_quantity(p98, stock).alias("suggested_order_quantity"),
    )
