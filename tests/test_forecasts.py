"""Support-vector regression against NumPy, saved models, and the forecast of order days. Rows built here are made up."""

import os
from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tablelab.operators import models
from tablelab.operators.svr import fit_linear_svr


def descent(x, y, epsilon, penalty):
    """Plain gradient descent on the same loss."""
    x = np.hstack([np.ones((len(x), 1)), x])
    ridge = np.r_[0.0, np.full(x.shape[1] - 1, penalty)]
    rate, w = 1 / (np.linalg.eigvalsh(x.T @ x)[-1] + penalty), np.zeros(x.shape[1])
    for _ in range(20_000):
        error = x @ w - y
        w -= rate * (x.T @ (np.sign(error) * np.maximum(abs(error) - epsilon, 0)) + ridge * w)
    return w


@pytest.mark.parametrize("epsilon, penalty", [(0.5, 1.0), (0.0, 0.1), (3.0, 5.0)])
def test_weights_match_numpy(spark, epsilon, penalty):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 3))
    y = x @ [2.0, -1.0, 0.0] + 3 + rng.standard_t(2, 400)
    data = spark.createDataFrame([(r.tolist(), float(v)) for r, v in zip(x, y)], "f array<double>, label double") \
        .select(array_to_vector("f").alias("features"), "label")
    assert np.allclose(fit_linear_svr(data, epsilon, penalty), descent(x, y, epsilon, penalty), atol=1e-5)


@pytest.mark.parametrize("model", ["ridge", "tree", "svm", "poisson"])
def test_counted_rows_fit_like_repeated_ones(spark, model):
    counted = spark.createDataFrame([(float(i % 7), float(i % 5), i % 4 + i % 7, 1 + i % 3) for i in range(35)], "x double, z double, y long, n long")
    repeated = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    scores = [[r.prediction for r in models.fit(rows, "y", ["x", "z"], [], model, task="regression", times=times).score(counted).orderBy("x", "z").collect()]
              for rows, times in ((counted, "n"), (repeated, None))]
    assert np.allclose(*scores, rtol=1e-6)


@pytest.mark.parametrize("model, task", [("svm", "regression"), ("svm", "classification"), ("tree", "regression")])
def test_loaded_model_scores_as_before(spark, tmp_path, model, task):
    rows = [(i, float(i % 7), "ab"[i % 2], float(i % 2 if task == "classification" else i % 7)) for i in range(60)] + [(60, None, None, 1.0)]
    data = spark.createDataFrame(rows, "id long, x double, c string, y double")
    fitted = models.fit(data, "y", ["x"], ["c"], model, task=task)
    loaded = models.load_model(spark, models.save_model(fitted, spark, str(tmp_path / "model")))
    assert sorted(map(tuple, loaded.score(data).collect()), key=str) == sorted(map(tuple, fitted.score(data).collect()), key=str)
