"""Jobs over stock requests: parsing, rejection, point-in-time features and decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import requests as req
from shelfcast.operators import stock
from shelfcast.plans.sales import clean_sales_of
from shelfcast.sources.tables import read_demand_forecasts, read_stock_requests


def parse_stock_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, deduplicated requests with defaults applied (read with a declared schema)."""
    return req.parse_requests(read_stock_requests(spark, base_dir))


def reject_stock_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that cannot be answered, with the reason."""
    return req.reject_requests(read_stock_requests(spark, base_dir), clean_sales_of(spark, base_dir))


def request_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve model inputs of each answerable request, as known before its date."""
    return req.request_features(parse_stock_requests(spark, base_dir), clean_sales_of(spark, base_dir))


def cold_start_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests for a series with no earlier history, answered from the store's recent rows."""
    return req.cold_start_requests(parse_stock_requests(spark, base_dir), clean_sales_of(spark, base_dir))


def forecast_reorder_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reorder rule for each request against the stored 98 percent forecast of its day."""
    return stock.forecast_reorder_decisions(parse_stock_requests(spark, base_dir), read_demand_forecasts(spark, base_dir))
