"""Cleaning of the raw point-of-sale feed.

The feed delivers one row per record in arrival order.  A (store, item, date)
may arrive several times: exact repeats of a delivery, and corrections that
arrive later with another value (sometimes NULL).  The trusted value of a
series-day is the non-null value with the latest ``loaded_at``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("store", "item")
SALES_KEY = ("store", "item", "date")
#: The most records, on average, that a task groups by key; it holds them in memory.
RECORDS_PER_TASK = 1_000_000


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df``, a stored table, with the rows of each key in one task and about ``RECORDS_PER_TASK`` rows in each.

    Small tables stay as they are: Spark's own shuffle serves them.  It sizes tasks
    by compressed bytes, though, and many rows of a large table take few of those.
    """
    tasks, cores = math.ceil(df.count() / RECORDS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(tasks / cores), *keys) if tasks > 1 else df


def clean_sales(feed: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """One trusted sales value per (store, item, date).

    Rows with NULL sales are ignored; among the rest the latest ``loaded_at``
    wins.  Rows equal in key and ``loaded_at`` are copies, so the winner is
    unique.  ``max_by`` keeps primitive aggregation buffers, so Spark plans a
    hash aggregate.  Most keys arrive once, so a large feed is shuffled as it is:
    aggregated before the shuffle, a task would hold all keys of its part of a file.
    """
    agg = spread(feed, *SALES_KEY).where(F.col("sales").isNotNull()).groupBy(*SALES_KEY).agg(
        F.max_by("sales", "loaded_at").alias("sales"), F.max("loaded_at").alias("loaded_at")
    )
    cols = [F.col("date"), F.col("store"), F.col("item"), F.col("sales")]
    if keep_loaded_at:
        cols.append(F.col("loaded_at"))
    return agg.select(*cols)


def classify_deliveries(feed: DataFrame) -> DataFrame:
    """Every distinct delivery (copies folded) with its copy count and its role.

    Columns: date, store, item, loaded_at, sales, copies, latest (the winning
    ``loaded_at`` of its key, NULL when every value is NULL).  The feed is
    shuffled once, by key, which serves both the folding of copies and the
    window that finds the latest delivery of each key.
    """
    by_key = spread(feed, *SALES_KEY)
    deliveries = (feed.repartition(*SALES_KEY) if by_key is feed else by_key).groupBy(*SALES_KEY, "loaded_at").agg(
        F.first("sales").alias("sales"), F.count(F.lit(1)).alias("copies")
    )
    key = Window.partitionBy(*SALES_KEY)
    latest = F.max(F.when(F.col("sales").isNotNull(), F.col("loaded_at"))).over(key)
    return deliveries.withColumn("latest", latest)


def _reason():
    return (
        F.when(F.col("sales").isNull(), F.lit("null_sales"))
        .when(F.col("loaded_at") < F.col("latest"), F.lit("superseded"))
        .otherwise(F.lit("repeated"))
    )


def quarantine_records(feed: DataFrame) -> DataFrame:
    """Every delivered row that the cleaning step does not use, with the reason.

    'null_sales' for a NULL value, 'superseded' when a non-null row of the same
    key arrived later, else 'repeated' for an extra copy of the kept row.  Rows
    of the input = rows of :func:`clean_sales` + rows here.
    """
    d = classify_deliveries(feed).withColumn("reason", _reason())
    # The kept delivery contributes copies - 1 rows; every other one all its copies.
    d = d.withColumn(
        "n_out", F.when(F.col("reason") == "repeated", F.col("copies") - 1).otherwise(F.col("copies"))
    ).where(F.col("n_out") > 0)
    return d.select(
        "date",
        "store",
        "item",
        "sales",
        "loaded_at",
        "reason",
        F.explode(F.sequence(F.lit(1), F.col("n_out"))).alias("_copy"),
    ).drop("_copy")


def merge_clean_sales(existing: DataFrame, increment: DataFrame) -> DataFrame:
    """Merge an increment of feed rows into a clean table that keeps ``loaded_at``.

    ``existing`` has date, store, item, sales, loaded_at (one row per key);
    ``increment`` is raw feed rows.  The rule is that of :func:`clean_sales`, so
    the merge is idempotent and order-free: the union of a stored winner and
    new candidates is cleaned again, and an older record never replaces a newer
    one.
    """
    candidates = increment.select("date", "store", "item", "sales", "loaded_at")
    return clean_sales(existing.select(*candidates.columns).unionByName(candidates), keep_loaded_at=True)


def lateness_report(feed: DataFrame) -> DataFrame:
    """Per load day: rows, late rows, largest delay, NULL rows, repeats and corrections."""
    d = classify_deliveries(feed).withColumn("reason", _reason())
    copies = F.col("copies")
    is_kept = (F.col("reason") == "repeated")
    per_delivery = d.select(
        F.to_date("loaded_at").alias("load_day"),
        copies,
        F.when(F.col("loaded_at") >= F.date_add("date", 2).cast("timestamp_ntz"), copies)
        .otherwise(0)
        .alias("late"),
        F.datediff(F.to_date("loaded_at"), F.col("date")).alias("delay"),
        F.when(F.col("sales").isNull(), copies).otherwise(0).alias("nulls"),
        F.when(is_kept, copies - 1).otherwise(0).alias("repeated"),
        F.when(F.col("reason") == "superseded", copies).otherwise(0).alias("superseded"),
    )
    return per_delivery.groupBy("load_day").agg(
        F.sum("copies").alias("rows"),
        F.sum("late").cast("long").alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"),
        F.sum("nulls").cast("long").alias("null_rows"),
        F.sum("repeated").cast("long").alias("repeated_rows"),
        F.sum("superseded").cast("long").alias("superseded_rows"),
    )


CHANGES_SCHEMA = "date date, store bigint, item bigint, sales double, loaded_at timestamp_ntz"


def write_changes(records: DataFrame, table: str, part: str) -> None:
    """Add feed records to a clean table kept as parts, replacing an earlier write of the same part.

    No other part is read or written, so the cost follows the new records, and a
    write that breaks off is mended by repeating it.
    """
    clean_sales(records, keep_loaded_at=True).write.mode("overwrite").parquet(f"{table}/part={part}")


def read_changes(spark, table: str) -> DataFrame:
    """The clean table held by the parts of ``table``: the latest value of each series-day over all of them."""
    return clean_sales(spark.read.schema(CHANGES_SCHEMA).parquet(table), keep_loaded_at=True)
