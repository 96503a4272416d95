"""Stored tables: a write that breaks off leaves the version before it readable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast.sources.sinks import has_version, overwrite_parquet, read_version


def test_a_failed_write_changes_nothing(spark, tmp_path):
    path = f"{tmp_path}/table"
    assert not has_version(spark, path)
    first = overwrite_parquet(spark.range(3), path)
    with pytest.raises(Exception, match="broken"):
        overwrite_parquet(spark.range(5).withColumn("x", F.raise_error(F.lit("broken"))), path)
    assert read_version(spark, path).count() == 3
    # A new version may read the one that it replaces, and readers of that one can go on.
    second = overwrite_parquet(first.union(first), path)
    assert (first.count(), second.count(), read_version(spark, path).count()) == (3, 6, 6)
