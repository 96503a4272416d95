"""Session helpers: where jobs keep their tables, checkpoints and models.

Jobs write their outputs and cut lineage in the shared folder the cluster names
in ``spark.checkpoint.dir``.  On a local master with no such setting a fresh
temporary folder is used; on a cluster the setting is required, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for tables and checkpoints, setting the checkpoint dir if needed."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if base is None:
        current = sc.getCheckpointDir()
        if current is not None:
            base = current.rsplit("/", 1)[0]
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder (for example on HDFS or object storage)"
            )
        base = _LOCAL_FALLBACK.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="shelfcast-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


def table_path(spark: SparkSession, name: str, base_dir: str | None = None) -> str:
    """Location of a job's output table ``name`` inside the shared folder.

    With ``base_dir``, the table is kept apart per input folder, so runs over
    different inputs never replace each other's tables.
    """
    leaf = name if base_dir is None else f"{name}-{dataset_key(base_dir)}"
    return os.path.join(shared_dir(spark), "shelfcast", "tables", leaf)


def model_path(spark: SparkSession, name: str) -> str:
    """Location of a saved model ``name`` inside the shared folder."""
    return os.path.join(shared_dir(spark), "shelfcast", "models", name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that ``path`` names."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark._jsc.hadoopConfiguration()).exists(file)


def input_version(spark: SparkSession, path: str) -> str:
    """A short key of a file or folder that changes when its size or modification time does."""
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = file.getFileSystem(spark._jsc.hadoopConfiguration())
    return f"{store.getContentSummary(file).getLength():x}-{store.getFileStatus(file).getModificationTime():x}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    shared_dir(spark)


def dataset_key(base_dir: str) -> str:
    """A short stable key of an input folder, so models and stream progress of different inputs never mix."""
    import hashlib

    return hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
