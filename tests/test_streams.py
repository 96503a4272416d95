"""Streaming jobs: the streamed result equals the batch job's, however the input is cut into files.

The sample feed and requests are split into several files, in an order that
puts later deliveries and repeated request ids in earlier files, and streamed
one file per trigger.  The merge of the clean table must be order-free and a
request must be answered once across batches.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.errors import StreamingQueryException

from shelfcast.operators import cleaning
from shelfcast.plans import modeling, sales
from shelfcast.session import dataset_key, table_path
from shelfcast.streaming import request_stream, sales_feed
from tests.compare import assert_same_rows

OTHER_TABLES = ["stores", "products", "demand_forecasts"]


def _split_copy(src_dir: str, name: str, parts: int, dst_dir: str) -> None:
    """Write table ``name`` as ``parts`` files, rows dealt round-robin in reverse order."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    idx = list(range(table.num_rows))[::-1]
    for p in range(parts):
        rows = pa.array(idx[p::parts], type=pa.int64())
        pq.write_table(table.take(rows), os.path.join(dst_dir, f"{name}_{p}.parquet"))


@pytest.fixture(scope="module")
def split_dir(odd_dir):
    folder = tempfile.mkdtemp(prefix="shelfcast-split-")
    _split_copy(odd_dir, "daily_sales", 3, folder)
    _split_copy(odd_dir, "stock_requests", 3, folder)
    for t in OTHER_TABLES:
        pq.write_table(pq.read_table(os.path.join(odd_dir, f"{t}.parquet")), os.path.join(folder, f"{t}.parquet"))
    return folder


def test_streamed_clean_table_survives_a_crash_in_mid_merge(spark, odd_dir, split_dir, tmp_path, monkeypatch):
    expected = sales.clean_sales_of(spark, odd_dir).toPandas()

    def start():
        return sales_feed.start_sales_feed(
            spark, split_dir, f"{tmp_path}/table", f"{tmp_path}/progress", 1, file_filter="daily_sales*.parquet"
        )

    def break_off(records, table, part):
        # Half of the second batch's rows are stored when the job dies.
        cleaning.write_changes(records if part != "batch-1" else records.where("item % 2 = 0"), table, part)
        if part == "batch-1":
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as m:
        m.setattr(sales_feed, "write_changes", break_off)
        with pytest.raises(StreamingQueryException):
            start().awaitTermination()
    start().awaitTermination()
    got = sales_feed.read_clean_table(spark, f"{tmp_path}/table").drop("loaded_at")
    assert_same_rows(got, expected)


def test_request_stream_answers_each_request_once(spark, odd_dir, split_dir):
    # The split copy must use the same model as the batch job for answers to be comparable.
    model = modeling.holdout_model(spark, odd_dir)
    expected = modeling.score_stock_requests(spark, odd_dir).toPandas()

    key = dataset_key(split_dir)
    out_dir = table_path(spark, f"request_stream-{key}")
    query = request_stream.start_request_stream(
        spark, split_dir, sales.clean_sales_of(spark, odd_dir), model, out_dir,
        table_path(spark, f"request_stream_checkpoint-{key}"), max_files_per_trigger=1,
        file_filter="stock_requests*.parquet",
    )
    query.awaitTermination()
    got = request_stream.read_answers(spark, out_dir)
    assert got.count() == got.select("request_id").distinct().count()
    assert_same_rows(got, expected)
