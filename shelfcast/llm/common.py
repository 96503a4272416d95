"""What the text operators share: stored intermediates, word hashing and set-based filters."""

from __future__ import annotations

import uuid

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import shared_dir

#: Characters that separate words; every other code point belongs to a word.
WHITE_SPACE = " \t\n\x0b\f\r"
#: Key lists of up to this many rows (some tens of MB) are broadcast; longer ones are joined by shuffle.
BROADCAST_KEYS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared one and read it back.

    This cuts the lineage like a checkpoint, survives lost executors, and tells
    the planner the true size.  The folder goes when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/shelfcast/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def with_keys(df: DataFrame, keys: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Semi or anti join with a stored list of distinct keys, broadcast only if its counted size allows it."""
    small = keys.count() <= BROADCAST_KEYS
    return df.join(F.broadcast(keys) if small else keys, column, how)


def without_dropped(docs: DataFrame, verdict: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``verdict`` (doc_id, kept) keeps.

    Only the ids to drop are looked up.  Rows without an id stay.  Where an id
    has both kept and dropped rows (a repeated row), one row of each text stays.
    """
    marks = stored(
        verdict.where(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("kept").alias("any_kept"), F.min("kept").alias("all_kept"))
        .where(~F.col("all_kept"))
        .select("doc_id", "any_kept"),
        "dropped",
    )
    rest = with_keys(docs, marks.select("doc_id"), "doc_id", "left_anti")
    repeated = marks.where("any_kept").select("doc_id")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(with_keys(docs, repeated, "doc_id").dropDuplicates(["doc_id", "text"]))


def words_of(text: Column) -> Column:
    """The words of a text as an array; none for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of a UTF-8 text, A-Z lower-cased.

    Fewer words than ``width`` make one shingle of all of them; no words make none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - width + 1)
    out = np.full(n, min(len(words), width), np.uint64)
    for k in range(min(width, len(words))):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[k : k + n]
    return np.unique(mix(out))


def session(df: DataFrame) -> SparkSession:
    """The session of ``df``, with a reliable checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.sparkSession
