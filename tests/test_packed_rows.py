"""Trees on packed rows: splits and leaf quantiles against sums over the plain rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shelfcast.models.boosting import PackedRows, node_of


def test_a_tree_splits_where_the_target_jumps_and_reads_leaf_quantiles(spark):
    rows = spark.range(20_000, numPartitions=3).selectExpr(
        "double(id % 10) AS a", "double(id % 7) AS b", "IF(id % 10 > 4, 100D, 1D) + id % 97 AS y", "id % 5 = 0 AS held")
    packed = PackedRows(rows, [F.col("a"), F.col("b")], [F.col("y")], F.col("held"), 32)
    tree = packed.grow(lambda left: left[:, 0], 1, 100)
    fitted = rows.where("NOT held").toPandas()
    assert packed.trees(tree.levels, tree.means[:, None]).threshold[0] == 4 and tree.gains[1] == 0
    sides = [fitted["y"][fitted["a"] <= 4], fitted["y"][fitted["a"] > 4]]
    np.testing.assert_allclose(tree.means, [s.mean() for s in sides], rtol=1e-9)
    found = packed.leaf_quantiles(tree.levels, [0.6])
    np.testing.assert_allclose(found[:, 0], [s.quantile(0.6) for s in sides], rtol=0.03)
    packed.explain(tree.levels, tree.means[:, None])
    held = rows.where("held").toPandas()
    expected = (held["y"] - np.where(held["a"] <= 4, *tree.means)).abs().mean()
    np.testing.assert_allclose(packed.loss(lambda left: np.abs(left[:, 0]), held=True), expected, rtol=1e-9)
    assert node_of(np.array([[9, 0]], np.uint8), tree.levels).tolist() == [1]
    packed.release()


def test_a_tree_reads_only_the_outputs_it_is_fitted_to(spark):
    rows = spark.range(20_000, numPartitions=3).selectExpr(
        "double(id % 10) AS a", "double(id % 7) AS b", "IF(id % 7 > 2, 50D, 0D) + IF(id % 10 > 4, 9D, 0D) AS y", "id % 5 = 0 AS held")
    packed = PackedRows(rows, [F.col("a"), F.col("b")], [F.lit(0), F.col("y")], F.col("held"), 32)

    def target(left):
        assert left.shape[1] == 1
        return left[:, 0]

    tree = packed.grow(target, 2, 100, [1])
    # Both inputs are counted as digits of one number; each still gets its own sums.
    np.testing.assert_allclose(tree.means, [0, 9, 50, 59], atol=1e-9)
    packed.release()


def test_a_task_returns_its_sums_as_one_row(spark, monkeypatch):
    rows = spark.range(1000, numPartitions=3).selectExpr("double(id % 10) AS a", "double(id) AS y", "id % 5 = 0 AS held")
    packed = PackedRows(rows, [F.col("a")], [F.col("y")], F.col("held"), 32)
    found, to_arrow = [], type(rows).toArrow
    monkeypatch.setattr(type(rows), "toArrow", lambda df: found.append(to_arrow(df)) or found[-1])
    total = packed.sums(lambda codes, left: np.bincount(left[:, 0].astype(int), minlength=1000), 1000)
    np.testing.assert_array_equal(total, np.arange(1000) % 5 > 0)
    assert found[0].num_rows <= packed.state.rdd.getNumPartitions()
    packed.release()
