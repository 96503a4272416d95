"""Jobs over the sales feed: cleaning, quarantine, incremental merge, features, splits and profiles.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the input
tables as ``<name>.parquet``.  Jobs that keep a table write it into the shared
folder named by ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import with_calendar
from shelfcast.operators import cleaning, features, profiling, splits
from shelfcast.session import input_version, table_path
from shelfcast.sources.sinks import has_version, overwrite_parquet, read_version, scratch_table
from shelfcast.sources.tables import parse_sales_lines, read_daily_sales

UPSERT_LOAD_TIME = dt.datetime(2023, 12, 1)
LATEST_AS_OF = dt.date(2024, 1, 1)


def clean_sales_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean sales table computed from the feed (not stored)."""
    return cleaning.clean_sales(read_daily_sales(spark, base_dir))


def clean_sales_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean sales table, written once to the shared folder for the time of the application.

    For jobs that read clean sales in several branches (lag windows and
    profiles, fold tagging and fold bounds): each branch would otherwise scan
    the raw feed and shuffle the cleaning aggregate again.
    """
    return scratch_table(clean_sales_of(spark, base_dir), "clean_sales")


def clean_daily_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw feed to one trusted value per series-day, store it, and store the quarantine.

    The clean table replaces any earlier version; the rejected rows go to
    their own table (see :func:`quarantine_sales_records`).
    """
    feed = read_daily_sales(spark, base_dir)
    overwrite_parquet(cleaning.quarantine_records(feed), table_path(spark, "sales_quarantine", base_dir))
    return overwrite_parquet(cleaning.clean_sales(feed), table_path(spark, "clean_daily_sales", base_dir))


def import_sales_csv(spark: SparkSession, delivery: str, table: str, quarantine: str) -> DataFrame:
    """Load CSV files of sales records from the folder ``delivery`` into the clean table at ``table``.

    Lines that can't be read go to ``quarantine`` as they were delivered; only their text is kept until then.
    """
    parsed = parse_sales_lines(spark.read.text(delivery))
    lines = scratch_table(parsed.withColumn("value", F.when(~F.col("readable"), F.col("value"))), "sales_lines")
    lines.where(~F.col("readable")).select("value").write.mode("overwrite").text(quarantine)
    return overwrite_parquet(cleaning.clean_sales(lines.where("readable")), table)


def quarantine_sales_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw record the cleaning step does not use, with the reason; stored as its own table."""
    feed = read_daily_sales(spark, base_dir)
    return overwrite_parquet(cleaning.quarantine_records(feed), table_path(spark, "sales_quarantine", base_dir))


def upsert_late_sales(spark: SparkSession, base_dir: str, load_time: dt.datetime = UPSERT_LOAD_TIME) -> DataFrame:
    """Merge the records loaded at or after ``load_time`` into the stored clean table of earlier loads.

    The stored table keeps ``loaded_at`` with each row and is kept as parts that
    are merged by key when it is read.  So the merge writes only the new records,
    can't damage earlier ones if it breaks off, and changes nothing when it is repeated.
    """
    feed = read_daily_sales(spark, base_dir)
    t = F.lit(load_time).cast("timestamp_ntz")
    path = table_path(spark, "merged_sales", base_dir)
    cleaning.write_changes(feed.where(F.col("loaded_at") < t), path, "base")
    cleaning.write_changes(feed.where(F.col("loaded_at") >= t), path, "late")
    return cleaning.read_changes(spark, path).drop("loaded_at")


def build_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training feature table, stored for this state of the feed."""
    table = features.feature_table(clean_sales_once(spark, base_dir))
    return overwrite_parquet(table, _feature_path(spark, base_dir))


def stored_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored feature table; it is built first if there is none or the feed has changed since."""
    path = _feature_path(spark, base_dir)
    return read_version(spark, path) if has_version(spark, path) else build_feature_table(spark, base_dir)


def _feature_path(spark: SparkSession, base_dir: str) -> str:
    version = input_version(spark, f"{base_dir}/daily_sales.parquet")
    return table_path(spark, f"feature_table-{version}", base_dir)


def refresh_feature_table(spark: SparkSession, base_dir: str, load_time: dt.datetime = UPSERT_LOAD_TIME) -> DataFrame:
    """Update the stored feature table of earlier loads with the records loaded at or after ``load_time``."""
    feed = read_daily_sales(spark, base_dir)
    t = F.lit(load_time).cast("timestamp_ntz")
    path = table_path(spark, "refreshed_feature_table", base_dir)
    earlier = scratch_table(cleaning.clean_sales(feed.where(F.col("loaded_at") < t), keep_loaded_at=True))
    stored = overwrite_parquet(features.feature_table(earlier.drop("loaded_at")), path)
    late = feed.where((F.col("loaded_at") >= t) & F.col("sales").isNotNull())
    clean = scratch_table(cleaning.merge_clean_sales(earlier, late).drop("loaded_at"))
    changed = scratch_table(late.select(*features.SERIES).distinct())
    return overwrite_parquet(features.refresh_features(stored, clean, changed), path)


def feature_table_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table computed from the feed (not stored)."""
    return features.feature_table(clean_sales_once(spark, base_dir))


def latest_cutoff(spark: SparkSession, base_dir: str) -> dt.date:
    """The holdout cutoff, from two columns of the feed: clean sales have the same days as its non-null records."""
    return splits.holdout_cutoff(read_daily_sales(spark, base_dir).where(F.col("sales").isNotNull()))


def past_category_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales with each categorical model input's mean sales on earlier days."""
    return features.past_category_means(clean_sales_once(spark, base_dir))


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales with calendar parts and holiday and shopping-day flags."""
    return with_calendar(clean_sales_of(spark, base_dir))


def row_lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-style lags and trailing means counted in rows of each series."""
    return features.row_lags(clean_sales_of(spark, base_dir))


def calendar_lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lags and trailing means counted in calendar days."""
    return features.calendar_lags(clean_sales_of(spark, base_dir))


def item_sales_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily sales of each item over all stores."""
    return features.item_profile(clean_sales_of(spark, base_dir))


def store_sales_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily sales per item-day row of each store."""
    return features.store_profile(clean_sales_of(spark, base_dir))


def fill_missing_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense daily panel per series with unreported days as zero sales."""
    return features.fill_missing_days(clean_sales_of(spark, base_dir))


def latest_series_rows(spark: SparkSession, base_dir: str, as_of: dt.date = LATEST_AS_OF, n: int = 30) -> DataFrame:
    """The latest ``n`` clean rows of every series before ``as_of``."""
    return features.latest_rows(clean_sales_of(spark, base_dir), as_of, n)


def holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean sales labelled train or test at the holdout cutoff."""
    return splits.holdout_split(clean_sales_of(spark, base_dir), latest_cutoff(spark, base_dir))


def ratio_split(spark: SparkSession, base_dir: str, share: float = 0.7) -> DataFrame:
    """Clean sales labelled so that the earliest ``share`` of rows train."""
    return splits.ratio_split(clean_sales_once(spark, base_dir), share)


def validation_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train rows of the holdout split, the month before the cutoff marked as validation."""
    clean = clean_sales_once(spark, base_dir)
    cutoff = latest_cutoff(spark, base_dir)
    train = clean.where(F.col("date") < F.lit(cutoff))
    return splits.validation_slice(train, cutoff)


def monthly_fold_cutoffs(spark: SparkSession, base_dir: str, warmup_months: int = 11) -> DataFrame:
    """The monthly walk-forward folds and the sizes of their sides."""
    return splits.monthly_cutoffs(clean_sales_of(spark, base_dir), warmup_months)


def fold_feature_table(spark: SparkSession, base_dir: str, cutoff: dt.date | None = None) -> DataFrame:
    """Features rebuilt inside one time fold; nothing on or after the cutoff reaches training."""
    clean = clean_sales_once(spark, base_dir)
    c = cutoff or latest_cutoff(spark, base_dir)
    return features.fold_features(clean, c)


def series_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' first and last day, rows and missing days."""
    return profiling.series_inventory(clean_sales_of(spark, base_dir))


def date_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounds and size of the clean history."""
    return profiling.date_bounds(clean_sales_of(spark, base_dir))


def seasonality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily sales by weekday, month and year."""
    return profiling.seasonality(clean_sales_of(spark, base_dir))


def linear_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Straight-line trend of every series."""
    return profiling.linear_trend(clean_sales_of(spark, base_dir))


def feed_lateness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late records arrive and how many are repeats or corrections, per load day."""
    return cleaning.lateness_report(read_daily_sales(spark, base_dir))


def approx_describe_sales(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact rows and mean with approximate quartiles of clean sales per store."""
    clean = clean_sales_of(spark, base_dir)
    agg = clean.groupBy("store").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("sales").alias("mean"),
        F.percentile_approx("sales", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select(
        "store", "rows", "mean", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )
