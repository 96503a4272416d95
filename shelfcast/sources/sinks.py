"""Table sinks.  A new version of a table takes the place of the one before it only when it is complete."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import path_exists, table_path

_VERSION = re.compile(r"\d{8}-[0-9a-f]{32}")
#: The version in use of each table that an application has written.
_WRITTEN: dict[tuple[str, str], list[str]] = {}


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of the table at ``path``, and read it back.

    Reading the written table back cuts the lineage: later steps start from the
    stored files instead of recomputing the plan.
    """
    folder = write_version(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version in the folder ``path``; returns the version's own folder.

    Spark marks a folder as complete with its last step, and only complete
    versions are read.  So a write that breaks off leaves the version before it
    in use.  Versions that this application wrote and replaced go when it ends,
    as queries may still be reading them; those of earlier applications stay.
    """
    spark = df.sparkSession
    number = max((int(v.split("-")[0]) for v in _versions(spark, path)), default=0) + 1
    folder = f"{path}/{number:08d}-{uuid.uuid4().hex}"
    df.write.parquet(folder, partitionBy=partition_by)
    replaced = _WRITTEN.setdefault((spark.sparkContext.applicationId, path), [])
    for old in replaced:
        _drop_at_end(spark, old)
    replaced[:] = [folder]
    return folder


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version in the folder ``path``."""
    complete = [v for v in _versions(spark, path) if path_exists(spark, f"{path}/{v}/_SUCCESS")]
    if not complete:
        raise FileNotFoundError(f"no complete version in {path}")
    return spark.read.parquet(f"{path}/{max(complete)}")


def has_version(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a complete version."""
    return any(path_exists(spark, f"{path}/{v}/_SUCCESS") for v in _versions(spark, path))


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all versions in ``path``, complete or not."""
    if not path_exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folder)
    return [name for f in files if _VERSION.fullmatch(name := f.getPath().getName())]


def _drop_at_end(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def scratch_table(df: DataFrame, name: str = "scratch") -> DataFrame:
    """Write an intermediate result once to a new folder in the shared folder and read it back.

    Like a checkpoint it cuts the lineage and survives lost executors.  Unlike
    one it tells the planner its true size, so a join with a few stored rows
    becomes a broadcast join, and its folder goes when the application ends.
    """
    spark = df.sparkSession
    path = table_path(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    _drop_at_end(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def overwrite_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a CSV folder with a header, replacing any earlier export, and read it back."""
    df.write.mode("overwrite").option("header", True).csv(path)
    spark: SparkSession = df.sparkSession
    return spark.read.schema(df.schema).option("header", True).csv(path)
