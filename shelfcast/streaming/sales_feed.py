"""Keep the clean sales table current as feed records arrive.

Each micro-batch is cleaned and stored as a part of its own, named by the batch;
reading the table merges the parts by the cleaning rule (NULL ignored, latest
``loaded_at`` wins).  Stored parts are never rewritten, so a crash can't damage
earlier data, and a batch replayed after a restart replaces its own part.  The
table doesn't depend on how the feed was cut into batches.  Progress lives in
the checkpoint location, which must be on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.cleaning import CHANGES_SCHEMA, read_changes, write_changes
from shelfcast.session import path_exists
from shelfcast.sources.tables import DAILY_SALES_SCHEMA, without_nan


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean table (date, store, item, sales, loaded_at) as of the last stored batch."""
    return read_changes(spark, table)


def compact_clean_table(spark: SparkSession, table: str, target: str) -> None:
    """Write the merged rows of ``table`` as the first part of the new table ``target``.

    After many batches this makes reads cheap again: stop the stream, compact,
    and start it on ``target`` with the same checkpoint.
    """
    write_changes(read_changes(spark, table), target, "base")


def start_sales_feed(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_filter: str | None = None,
) -> StreamingQuery:
    """Start the stream that merges feed files in the folder ``source`` (matching ``file_filter``) into ``table``."""
    if not path_exists(spark, table):
        write_changes(spark.createDataFrame([], CHANGES_SCHEMA), table, "base")
    reader = spark.readStream.schema(DAILY_SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    feed = without_nan(reader.parquet(source))

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, table, f"batch-{batch_id}")

    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
