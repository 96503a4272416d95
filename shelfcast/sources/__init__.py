"""Readers with declared schemas and sinks for tables, CSV exports and models."""

from shelfcast.sources.tables import (
    DAILY_SALES_SCHEMA,
    DEMAND_FORECASTS_SCHEMA,
    PRODUCTS_SCHEMA,
    STOCK_REQUESTS_SCHEMA,
    STORES_SCHEMA,
    read_daily_sales,
    read_demand_forecasts,
    read_products,
    read_stock_requests,
    read_stores,
    read_table,
)
from shelfcast.sources.sinks import overwrite_csv, overwrite_parquet, read_version

__all__ = [
    "DAILY_SALES_SCHEMA",
    "DEMAND_FORECASTS_SCHEMA",
    "PRODUCTS_SCHEMA",
    "STOCK_REQUESTS_SCHEMA",
    "STORES_SCHEMA",
    "read_daily_sales",
    "read_demand_forecasts",
    "read_products",
    "read_stock_requests",
    "read_stores",
    "read_table",
    "overwrite_csv",
    "overwrite_parquet",
    "read_version",
]
