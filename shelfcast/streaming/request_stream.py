"""Answer stock requests as they arrive, against frozen history and a saved model.

History states are computed once when the job starts and stored; the model is
loaded once.  Repeated deliveries of a request are dropped by a streaming
de-duplication on ``request_id``, so a request is answered once across batches
and restarts, however late it comes again.  The ids are kept in RocksDB: on
disk, with a bounded part in memory, and saved to the checkpoint as changes.
Each micro-batch writes
its answers and rejects to folders named by the batch id, replacing them if
the batch is replayed after a restart, which makes the sinks exactly-once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators import requests as req
from shelfcast.sources.sinks import overwrite_parquet
from shelfcast.sources.tables import STOCK_REQUESTS_SCHEMA

ANSWER_SCHEMA = (
    "request_id bigint, store bigint, item bigint, date date, current_stock bigint, p5_low double, "
    "p60_median double, p98_high double, status string, suggested_order_quantity bigint, reason string"
)
#: Settings of a stream whose state grows with the ids it has seen; they take effect when the stream starts.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
REJECT_SCHEMA = "request_id bigint, date_text string, store bigint, item bigint, reason string"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside a ``with`` block only."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def freeze_history(spark: SparkSession, history: DataFrame, folder: str):
    """Store the history's series states, store-day states and store first days; return them.

    The states are stored in buckets of stores, so a batch reads only those of its requests.
    """
    history = overwrite_parquet(history.select("store", "item", "date", "sales"), os.path.join(folder, "sales"))

    def in_buckets(states: DataFrame, name: str) -> DataFrame:
        rows = states.select("*", req.state_bucket()).hint("rebalance", F.col("bucket"))
        return overwrite_parquet(rows, os.path.join(folder, name), ["bucket"])

    s_states = in_buckets(req.series_states(history), "series_states")
    st_states = in_buckets(req.store_day_states(history), "store_states")
    first = overwrite_parquet(req.store_first_days(history), os.path.join(folder, "store_first_days"))
    return (s_states, st_states), first


def start_request_stream(
    spark: SparkSession,
    source: str,
    history: DataFrame,
    model,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_filter: str | None = None,
) -> StreamingQuery:
    """Start answering request files in the folder ``source`` (matching ``file_filter``); output goes under ``out_dir``."""
    states, first_days = freeze_history(spark, history, os.path.join(out_dir, "history"))
    reader = spark.readStream.schema(STOCK_REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    requests = reader.parquet(source).dropDuplicates(["request_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        parsed = req.parse_requests(batch)
        feats = req.request_features(parsed, states=states)
        answers = req.answer_requests(model, feats)
        answers.write.mode("overwrite").parquet(os.path.join(out_dir, "answers", f"batch={batch_id}"))
        rejects = req.reject_requests(batch, first_days=first_days)
        rejects.write.mode("overwrite").parquet(os.path.join(out_dir, "rejects", f"batch={batch_id}"))

    writer = requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with settings(spark, STATE_ON_DISK):
        return writer.start()


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """All answers written so far."""
    cols = [c.split()[0] for c in ANSWER_SCHEMA.split(", ")]
    return spark.read.schema(ANSWER_SCHEMA).parquet(os.path.join(out_dir, "answers")).select(*cols)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rejects written so far."""
    cols = [c.split()[0] for c in REJECT_SCHEMA.split(", ")]
    return spark.read.schema(REJECT_SCHEMA).parquet(os.path.join(out_dir, "rejects")).select(*cols)
