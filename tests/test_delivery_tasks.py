"""A large feed is grouped by more tasks, so that none holds more than its share."""

from __future__ import annotations

from shelfcast.operators import cleaning, features
from tests.compare import assert_same_rows


def test_a_large_feed_gets_more_tasks(spark, monkeypatch):
    feed = spark.range(3000, numPartitions=2).selectExpr(
        "date_add(DATE'2023-01-01', int(id % 50)) AS date", "id % 7 AS store", "id % 5 AS item", "double(id % 3) AS sales",
        "TIMESTAMP_NTZ'2023-03-01 00:00:00' + make_dt_interval(int(id % 4)) AS loaded_at")
    feed = feed.dropDuplicates(["date", "store", "item", "loaded_at"])
    feed = feed.unionAll(feed.where("item = 1")).localCheckpoint()
    expected = [f(feed).toPandas() for f in (cleaning.quarantine_records, cleaning.lateness_report)]
    monkeypatch.setattr(cleaning, "RECORDS_PER_TASK", 100)
    assert cleaning.classify_deliveries(feed).rdd.getNumPartitions() >= feed.count() / 100 > 8
    for f, rows in zip((cleaning.quarantine_records, cleaning.lateness_report), expected):
        assert len(rows)
        assert_same_rows(f(feed), rows)


def test_cleaning_and_lags_of_a_large_feed_get_more_tasks(spark, monkeypatch):
    feed = spark.range(3000, numPartitions=2).selectExpr(
        "date_add(DATE'2023-01-01', int(id div 7 % 60)) AS date", "id % 7 AS store", "id % 7 % 3 AS item", "double(id % 11) AS sales",
        "TIMESTAMP_NTZ'2023-03-01 00:00:00' + make_dt_interval(int(id div 420)) AS loaded_at").localCheckpoint()

    def tables():
        clean = cleaning.clean_sales(feed).localCheckpoint()
        return clean, features.feature_table(clean)

    expected = [t.toPandas() for t in tables()]
    monkeypatch.setattr(cleaning, "RECORDS_PER_TASK", 20)
    clean, table = tables()
    assert clean.rdd.getNumPartitions() >= feed.count() / 20 > 8
    assert table.rdd.getNumPartitions() >= clean.count() / 20 > 8
    for found, rows in zip((clean, table), expected):
        assert len(rows)
        assert_same_rows(found, rows)
