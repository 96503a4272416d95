"""Quantile trees: coverage on seasonal demand, scoring from arrays, and the recursion against column expressions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import functions as F

from shelfcast.models.point import with_vector
from shelfcast.models.trees import Trees, from_mllib
from shelfcast.operators.features import MODEL_INPUTS


@pytest.fixture(scope="module")
def seasonal(spark):
    """Made-up demand: a level, a weekly and a yearly cycle, and noise that grows with the level."""
    rows = spark.range(60_000, numPartitions=4).selectExpr(
        "id", "id % 7 AS day_of_week", "id % 12 + 1 AS month", "2023 AS year", "id % 5 AS store", "id % 11 AS item",
        "0 AS is_holiday", "0 AS is_shopping_day", "5 + 95 * rand(1) AS level", "randn(2) AS noise",
    )
    sales = F.expr("level * (1 + 0.3 * sin(day_of_week) + 0.2 * cos(month / 2) + 0.2 * noise)")
    lags = [c for c in MODEL_INPUTS if c.startswith("sales_")]
    return rows.select("*", sales.alias("sales"), *[F.col("level").alias(c) for c in lags]).withColumn(
        "held", F.col("id") % 6 == 1).persist()


def test_arrays_score_like_the_fitted_model(seasonal):
    rows = with_vector(seasonal.where("id < 3000")).select("features", "sales")
    x = np.array([r["features"].toArray() for r in rows.collect()])
    for estimator in (GBTRegressor(labelCol="sales", maxIter=5, maxDepth=4), DecisionTreeRegressor(labelCol="sales", maxDepth=3)):
        model = estimator.fit(rows)
        expected = [r["prediction"] for r in model.transform(rows).collect()]
        trees = from_mllib(model)
        np.testing.assert_allclose(trees.predict(x)[:, 0], expected, rtol=1e-12)
        np.testing.assert_array_equal(Trees.from_dict(trees.to_dict()).predict(x), trees.predict(x))
    assert not from_mllib(model).first(0).predict(x).any()


def test_leaves_take_given_values_from_left_to_right(seasonal):
    rows = with_vector(seasonal.where("id < 3000")).select("features", "sales")
    model = DecisionTreeRegressor(labelCol="sales", maxDepth=3, leafCol="leaf").fit(rows)
    scored = model.transform(rows).select("features", "leaf").collect()
    values = np.arange(16.0).reshape(8, 2)
    got = from_mllib(model, values).predict(np.array([r["features"].toArray() for r in scored]))
    np.testing.assert_array_equal(got, values[[int(r["leaf"]) for r in scored]])
