"""Typed readers for the five input tables.

Every reader declares its schema instead of inferring it, so a file with a
drifted type fails at read time rather than deep inside a job.  Floating NaN is
turned into NULL on read: the rest of the library treats a missing value as
NULL only.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAILY_SALES_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("store", T.LongType()),
        T.StructField("item", T.LongType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

STORES_SCHEMA = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("item", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

STOCK_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("store", T.LongType()),
        T.StructField("item", T.LongType()),
        T.StructField("current_stock", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

DEMAND_FORECASTS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("store", T.LongType()),
        T.StructField("item", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("p5", T.DoubleType()),
        T.StructField("p60", T.DoubleType()),
        T.StructField("p98", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "daily_sales": DAILY_SALES_SCHEMA,
    "stores": STORES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "stock_requests": STOCK_REQUESTS_SCHEMA,
    "demand_forecasts": DEMAND_FORECASTS_SCHEMA,
}


def nan_to_null(c: str) -> Column:
    """A double column with floating NaN replaced by NULL."""
    return F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c)).alias(c)


def without_nan(df: DataFrame) -> DataFrame:
    """``df`` with NaN turned into NULL in double columns; batch or stream."""
    return df.select(*[nan_to_null(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in df.schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema, turning NaN into NULL in double columns."""
    return without_nan(spark.read.schema(schema).parquet(path))


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw point-of-sale feed from CSV files with a header line and the columns of the Parquet feed in order."""
    return without_nan(spark.read.schema(DAILY_SALES_SCHEMA).option("header", True).csv(path))


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """CSV lines of the sales feed (column ``value``) with their typed columns and whether they are ``readable``.

    A line is unreadable if it has too few or too many fields, a value not of
    its column's type, or an empty field other than sales.  Header lines are left out.
    """
    names = DAILY_SALES_SCHEMA.fieldNames()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in DAILY_SALES_SCHEMA) + ", _damaged string"
    record = F.from_csv("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_damaged"})
    parsed = lines.where(F.col("value") != ",".join(names)).select("value", record.alias("r")).select("value", "r.*")
    filled = [F.col(c).isNotNull() for c in names if c != "sales"]
    readable = F.col("_damaged").isNull()
    for f in filled:
        readable = readable & f
    return without_nan(parsed.withColumn("readable", readable).drop("_damaged"))


def _path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw point-of-sale feed, one row per delivered record."""
    return read_table(spark, _path(base_dir, "daily_sales"), DAILY_SALES_SCHEMA)


def read_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store master."""
    return read_table(spark, _path(base_dir, "stores"), STORES_SCHEMA)


def read_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product master."""
    return read_table(spark, _path(base_dir, "products"), PRODUCTS_SCHEMA)


def read_stock_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw stock requests as the ordering service received them."""
    return read_table(spark, _path(base_dir, "stock_requests"), STOCK_REQUESTS_SCHEMA)


def read_demand_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored daily quantile forecasts of an upstream model."""
    return read_table(spark, _path(base_dir, "demand_forecasts"), DEMAND_FORECASTS_SCHEMA)
