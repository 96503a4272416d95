"""A sales feed gives the same clean table from CSV files and as a stream, NaN included."""

from __future__ import annotations

import datetime as dt

from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.splits import monthly_cutoffs, ratio_split
from shelfcast.plans.sales import import_sales_csv
from shelfcast.sources.tables import DAILY_SALES_SCHEMA, read_daily_sales, read_sales_csv
from shelfcast.streaming.sales_feed import compact_clean_table, read_clean_table, start_sales_feed

DAY, LOADED = dt.date(2023, 5, 1), dt.datetime(2023, 5, 2, 6)
# Made-up records: the later correction of item 1 is NaN and must not win.
FEED = [
    (DAY, 1, 1, 4.0, LOADED),
    (DAY, 1, 1, float("nan"), LOADED + dt.timedelta(days=1)),
    (DAY, 1, 2, 5.5, LOADED),
    (DAY, 1, 2, 6.5, LOADED + dt.timedelta(days=1)),
]


def _key(df):
    return sorted(tuple(r) for r in df.select("date", "store", "item", "sales").collect())


def test_csv_and_stream_equal_the_parquet_feed(spark, tmp_path):
    feed = spark.createDataFrame(FEED, DAILY_SALES_SCHEMA)
    feed.write.parquet(f"{tmp_path}/in/daily_sales.parquet")
    feed.write.option("header", True).csv(f"{tmp_path}/csv")
    expected = _key(clean_sales(read_daily_sales(spark, f"{tmp_path}/in")))
    assert expected == [(DAY, 1, 1, 4.0), (DAY, 1, 2, 6.5)]
    assert _key(clean_sales(read_sales_csv(spark, f"{tmp_path}/csv"))) == expected
    table = f"{tmp_path}/clean"
    start_sales_feed(spark, f"{tmp_path}/in/daily_sales.parquet", table, f"{tmp_path}/progress").awaitTermination()
    assert _key(read_clean_table(spark, table)) == expected
    compact_clean_table(spark, table, f"{tmp_path}/compact")
    assert _key(read_clean_table(spark, f"{tmp_path}/compact")) == expected


def test_csv_lines_that_cannot_be_read_are_set_aside(spark, tmp_path):
    # Made-up delivery with deliberately damaged lines; only sales may be empty.
    lines = [
        "date,store,item,sales,loaded_at",
        "2023-05-01,1,1,0.1234567890123,2023-05-02 06:00:00.000123",
        "2023-05-01,1,2,,2023-05-02 06:00:00",
        "2023-05-01,1,x,1,2023-05-02 06:00:00",
        "2023-05-01,1",
        "2023-05-01,1,3,1,2023-05-02 06:00:00,more",
        "2023-05-01,1,,1,2023-05-02 06:00:00",
        "2023-02-30,1,4,1,2023-05-02 06:00:00",
    ]
    (tmp_path / "delivery").mkdir()
    (tmp_path / "delivery" / "a.csv").write_text("\n".join(lines))
    clean = import_sales_csv(spark, f"{tmp_path}/delivery", f"{tmp_path}/clean", f"{tmp_path}/unreadable")
    assert _key(clean) == [(DAY, 1, 1, 0.1234567890123)]
    assert sorted(r[0] for r in spark.read.text(f"{tmp_path}/unreadable").collect()) == sorted(lines[3:])


def test_ratio_split_counts_exactly(spark):
    rows = spark.createDataFrame([(DAY + dt.timedelta(days=i), 1, 1, 1.0) for i in range(90)], "date date, store long, item long, sales double")
    assert ratio_split(rows, 0.7).where("split = 'train'").count() == 63


def test_no_history_has_no_folds(spark):
    none = spark.createDataFrame([], "date date, store long, item long, sales double")
    folds = monthly_cutoffs(none)
    assert folds.columns == ["cutoff", "month", "train_rows", "test_rows", "test_series"] and folds.count() == 0
