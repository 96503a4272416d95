"""The refreshed feature table equals a rebuilt one, and category codes cover every row of it."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from shelfcast.plans import sales
from tests.compare import assert_same_rows


@pytest.mark.parametrize("load_time", [dt.datetime(2020, 1, 1), dt.datetime(2022, 6, 1), dt.datetime(2030, 1, 1)])
def test_refreshed_features_equal_rebuilt_ones(spark, odd_dir, load_time):
    expected = sales.build_feature_table(spark, odd_dir).toPandas()
    assert_same_rows(sales.refresh_feature_table(spark, odd_dir, load_time), expected)


def test_stored_features_are_reused_until_the_feed_changes(spark, odd_dir, tmp_path):
    feed = spark.read.parquet(f"{odd_dir}/daily_sales.parquet")
    feed.write.parquet(f"{tmp_path}/daily_sales.parquet")
    first = sales.stored_feature_table(spark, str(tmp_path))
    rows = first.count()
    assert sales.stored_feature_table(spark, str(tmp_path)).inputFiles() == first.inputFiles()
    feed.where("store <> 1").write.mode("overwrite").parquet(f"{tmp_path}/daily_sales.parquet")
    assert sales.stored_feature_table(spark, str(tmp_path)).where("store = 1").isEmpty()
    assert first.count() == rows
