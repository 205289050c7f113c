"""Data policies and feature drift against reference SQL; rows built here are made up."""

import os
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelab.operators.backtest import backtest_scores
from tablelab.operators.drift import feature_drift
from tablelab.operators.policy import Encode, Fill, Limit, Policy, Scale, prepare_and_save
from tablelab.plans import training
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(training.prepare_training_set, training.PREPARE_TRAINING_SET_SQL),
                                      (training.segment_drift, training.SEGMENT_DRIFT_SQL)])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    cols, rows = run_sql(d, sql)
    assert_same_rows(job(spark, d), cols, rows)


def test_loaded_policy_gives_equal_rows(spark):
    rows = [(i, float(i * i), "abc"[i % 3], 2.0) for i in range(20)] + [(20, None, None, None), (21, float("nan"), "a", 2.0)]
    late = [(30, 1e6, "new", 5.0), (31, None, None, float("nan"))]
    df = spark.createDataFrame(rows + late, "id long, x double, c string, k double")
    policy = Policy([Limit({"x": (0.1, 0.9)}), Fill({"x": "mean", "c": {"constant": "none"}, "k": "median"}), Encode(["c"]), Scale(["x", "k"])])
    table, folder = prepare_and_save(df, F.col("id") < 30, policy, "policies")
    again = Policy.load(spark, f"{folder}/policy").apply(df)
    found = {r.id: r for r in again.collect()}
    assert found == {r.id: r for r in table.drop("split").collect()}
    assert found[30].c == -1 and found[31].c == found[20].c == 3 and found[30].k == 3.0 and found[31].k == 0.0
    assert found[30].x == max(r.x for r in found.values()) == found[19].x  # limited to the training quantile
    with pytest.raises(ValueError):
        Policy([Fill({"x": "guess"})]).learn(df)


def test_drift_without_training_rows_or_values(spark):
    rows = [("a", None, 1.0), ("a", None, 2.0), ("a", 1, 2.0), ("a", 1, 3.0), ("b", 1, 1.0), (None, None, None), (None, 1, 4.0), ("c", None, 1.0)]
    df = spark.createDataFrame(rows, "g string, m int, x double")
    got = feature_drift(df, "g", F.when(F.col("m") == 1, F.lit(date(2022, 7, 1))), ["x"], [])
    assert sorted((tuple(r) for r in got.drop("period", "feature").collect()), key=str) == sorted([
        ("a", 2, 2, 0.5, 0.0, False), ("b", 0, 1, None, None, None), (None, 0, 1, None, -1.0, None)], key=str)


def exact_scores(train, test, numeric, categorical):
    """One fold fitted alone with pandas and Newton steps."""
    x, y = [], []
    for c in numeric:
        filled = train[c].fillna(train[c].median())
        spread = filled.std(ddof=0) if filled.min() < filled.max() else 1
        x.append((filled - filled.mean()) / spread)
        y.append((test[c].fillna(train[c].median()) - filled.mean()) / spread)
    for c in categorical:
        mode = train[c].value_counts().sort_index().idxmax()
        codes = {v: i for i, v in enumerate(sorted(set(train[c].fillna(mode))))}
        x.append(train[c].fillna(mode).map(codes))
        y.append(test[c].fillna(mode).map(lambda v: codes.get(v, -1)))
    x, y = (np.column_stack([np.ones(len(a[0])), *a]).astype(float) for a in (x, y))
    w, ridge = np.zeros(x.shape[1]), np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * p * (1 - p)) @ x + ridge, x.T @ (p - train["label"]) + ridge @ w)
    return 1 / (1 + np.exp(-y @ w))


def test_all_folds_at_once_match_single_fits(spark):
    rng = np.random.default_rng(2)
    n = 900
    data = pd.DataFrame({"id": np.arange(n), "period": rng.integers(1, 5, n), "a": rng.normal(5, 100, n), "k": 0.1,
                         "c": rng.choice(["x", "y", "Z"], n), "label": rng.integers(0, 2, n)})
    data["b"] = data["label"] * rng.random(n) + rng.normal(0, 1, n)
    data.loc[data["period"] == 3, "c"] = rng.choice(["new", "x"], int((data["period"] == 3).sum()))
    data.loc[rng.random(n) < 0.1, ["a", "c"]] = None
    rows = spark.createDataFrame([tuple(None if v is None or v != v else v for v in r) for r in data.astype(object).itertuples(index=False)],
                                 "id long, period int, a double, k double, c string, label long, b double")
    got = {r.id: (r.fold, r.score) for r in backtest_scores(rows.withColumnRenamed("label", "y"), 4, "y", ["a", "b", "k"], ["c"], ["id"]).collect()}
    for f in (1, 2, 3):
        test = data[data["period"] == f + 1]
        expected = exact_scores(data[data["period"] <= f], test, ["a", "b", "k"], ["c"])
        assert all(got[i][0] == f for i in test["id"])
        assert np.allclose([got[i][1] for i in test["id"]], expected, atol=1e-6)
    assert len(got) == (data["period"] > 1).sum()


def test_later_months_leave_earlier_folds_alone(spark, small_dir, tmp_path):
    rows = spark.read.parquet(f"{small_dir}/account_snapshots.parquet")
    first = training.backtest_churn_model(spark, small_dir).filter("fold = 1").collect()
    late = F.col("snapshot_at") >= F.lit("2022-06-01").cast("timestamp")
    rows.withColumn("churned", F.when(late, 1 - F.col("churned")).otherwise(F.col("churned"))).write.parquet(f"{tmp_path}/account_snapshots.parquet")
    again = training.backtest_churn_model(spark, str(tmp_path)).filter("fold = 1").collect()
    close = lambda rows: sorted([tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows], key=str)
    assert first and close(first) == close(again)
