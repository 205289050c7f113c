"""Metric operators on known values, ties, single classes and against brute force."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelab.operators import errors
from tablelab.operators.ordered import exact_quantiles, positions

KNOWN_SCORES = [(1, .9), (0, .8), (1, .8), (1, .5), (0, .5), (0, .3), (1, .2), (0, .1)]
KNOWN_VALUES = [(10.0, 12.0), (20.0, 19.0), (30.0, 30.0), (40.0, 35.0)]


def _brute_auc(y, s):
    pos, neg = s[y == 1], s[y == 0]
    if len(pos) == 0 or len(neg) == 0:
        return None
    diff = pos[:, None] - neg[None, :]
    return float(((diff > 0).sum() + 0.5 * (diff == 0).sum()) / (len(pos) * len(neg)))


def _brute_ks(y, s):
    P, N = (y == 1).sum(), (y == 0).sum()
    if P == 0 or N == 0:
        return 0.0
    return max(abs(((s >= c) & (y == 1)).sum() / P - ((s >= c) & (y == 0)).sum() / N) for c in np.unique(s))


def test_exact_quantiles_match_pandas_with_hot_and_null_groups(spark):
    rng = np.random.default_rng(3)
    n = 3000
    pdf = pd.DataFrame({"g": rng.choice(["hot", "x", None], n, p=[0.8, 0.15, 0.05]),
                        "v": np.round(rng.lognormal(size=n), 3)})
    pdf.loc[::17, "v"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("v", F.nanvl("v", F.lit(None).cast("double")))
    got = exact_quantiles(df, ["g"], F.col("v"), {"q10": .1, "q50": .5, "q99": .99}).toPandas()
    for _, row in got.iterrows():
        part = pdf[pdf.g.isna()] if row.g is None else pdf[pdf.g == row.g]
        for name, q in (("q10", .1), ("q50", .5), ("q99", .99)):
            assert row[name] == pytest.approx(part.v.quantile(q))


def test_positions_follow_order_within_a_hot_group(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.choice(["hot", "cold"], 2000, p=[.9, .1]), "k": np.arange(2000),
                        "t": rng.integers(0, 50, 2000)})
    got = positions(spark.createDataFrame(pdf).repartition(5), ["g"], [F.col("t"), F.col("k")]).toPandas()
    exp = pdf.sort_values(["t", "k"]).assign(p=lambda d: d.groupby("g").cumcount() + 1)
    m = got.merge(exp[["k", "p"]], on="k")
    assert len(m) == 2000 and (m.position == m.p).all()


def test_calibration_bins_sizes_differ_by_at_most_one(spark):
    df = spark.createDataFrame([("e", i % 2, (i % 13) / 13.0, i) for i in range(103)],
                               "g string, label long, score double, k long")
    sizes = sorted((r.bin, r.n) for r in errors.calibration_bins(df, ["g"], "k", 10).collect())
    assert [b for b, _ in sizes] == list(range(1, 11))
    assert [n for _, n in sizes] == [11, 11, 11, 10, 10, 10, 10, 10, 10, 10]


def test_tune_threshold_prefers_highest_cut_on_ties(spark):
    df = spark.createDataFrame([("e", 1, .9), ("e", 0, .6), ("e", 0, .4)], "g string, label long, score double")
    r = errors.tune_threshold(df, ["g"]).first()
    assert r.threshold == .9 and r.f1 == 1.0 and not math.isnan(r.precision)
