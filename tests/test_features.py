"""Feature operators: leakage laws, as-of lookups, families and TF-IDF against brute force."""

import math
import re
from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelab.operators import features, models, text
from tablelab.operators.families import connected_families, normalise_name


def _snapshots(spark, n=400, seed=0, flip=None):
    rng = np.random.default_rng(seed)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    seg = rng.choice(["a", "b", "c", None], n)
    y = (x1 + 0.5 * x2 + rng.normal(scale=0.5, size=n) > 0).astype(int)
    pdf = pd.DataFrame({"k": np.arange(n), "x1": x1, "x2": x2, "seg": seg, "y": y, "fold": np.arange(n) % 5,
                        "train": np.arange(n) < int(0.7 * n)})
    if flip is not None:
        pdf.loc[flip, "y"] = 1 - pdf.loc[flip, "y"]
    return spark.createDataFrame(pdf)


def test_target_encoding_ignores_own_label(spark):
    def enc(flip):
        d = _snapshots(spark, flip=flip)
        tr, ap = features.target_encode(d.filter("train"), d.filter("not train"), ["seg"], "y", "fold", 10.0)
        return {r.k: r.seg_te for r in tr.select("k", "seg_te").unionByName(ap.select("k", "seg_te")).collect()}
    base, flipped = enc(None), enc(3)
    assert base[3] == pytest.approx(flipped[3])
    assert any(abs(base[k] - flipped[k]) > 1e-12 for k in base if k != 3)


def test_scores_do_not_depend_on_other_test_rows(spark):
    d = _snapshots(spark)
    fitted = models.fit(d.filter("train"), "y", ["x1", "x2"], ["seg"], "logistic", task="classification")
    test = d.filter("not train")
    a = {r.k: r.score for r in fitted.score(test).collect()}
    changed = test.withColumn("x1", F.when(F.col("k") == 300, F.lit(100.0)).otherwise(F.col("x1")))
    b = {r.k: r.score for r in fitted.score(changed).collect()}
    assert all(a[k] == pytest.approx(b[k]) for k in a if k != 300) and a[300] != b[300]


def _auc(pdf, score="score", label="y"):
    r = pdf[score].rank()
    P = pdf[label].sum()
    N = len(pdf) - P
    return (r[pdf[label] == 1].sum() - P * (P + 1) / 2) / (P * N)


@pytest.mark.parametrize("family", ["logistic", "tree", "forest", "boosted", "svm"])
def test_classifiers_recover_a_planted_signal(spark, family):
    d = _snapshots(spark, n=600)
    fitted = models.fit(d.filter("train"), "y", ["x1", "x2"], ["seg"], family, task="classification",
                        numTrees=20, maxIter=20)
    p = fitted.score(d.filter("not train")).toPandas()
    assert p.score.between(0, 1).all() and _auc(p) > 0.8


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(1)
    n = 300
    pdf = pd.DataFrame({"a": rng.normal(size=n), "b": rng.normal(size=n) * 3})
    pdf["y"] = 2 * pdf.a - pdf.b + rng.normal(size=n)
    fitted = models.fit(spark.createDataFrame(pdf), "y", ["a", "b"], [], "ridge", task="regression", alpha=1.0)
    got = fitted.score(spark.createDataFrame(pdf)).toPandas().prediction.values
    X = pdf[["a", "b"]].values
    Xs = (X - X.mean(0)) / X.std(0)
    A = np.c_[np.ones(n), Xs]
    w = np.linalg.solve(A.T @ A + np.diag([0.0, 1.0, 1.0]), A.T @ pdf.y.values)
    assert np.allclose(got, A @ w, atol=1e-6)


def test_poisson_predictions_are_non_negative(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=400)
    pdf = pd.DataFrame({"x": x, "y": rng.poisson(np.exp(0.5 + 0.7 * x))})
    fitted = models.fit(spark.createDataFrame(pdf), "y", ["x"], [], "poisson", task="regression")
    p = fitted.score(spark.createDataFrame(pdf)).toPandas()
    assert (p.prediction >= 0).all() and np.corrcoef(p.prediction, pdf.y)[0, 1] > 0.5


def test_families_follow_chains(spark):
    # made-up accounts: 1-2 share a store code, 2-3 share a name up to spacing and case, 4 is alone
    rows = [(1, "S1", "Ann Lee"), (2, "S1", " BO  KIM "), (3, "S3", "bo kim"), (4, "S4", "Cy Poe"), (5, "S4", None)]
    df = spark.createDataFrame(rows, "id long, store string, name string")
    got = {r.id: (r.group_id, r.group_size) for r in connected_families(
        df, "id", {"store": F.col("store"), "name": normalise_name(F.col("name"))}).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2)}


def test_tfidf_matches_brute_force(spark):
    # made-up documents for the test, with accents, digits, repeats and an empty one
    docs = [(1, "Café café 42 naïve"), (2, "the café, the end"), (3, "..."), (4, "Zürich 42 42")]
    got = {(r.doc_id, r.term): r.weight for r in text.tfidf(
        spark.createDataFrame(docs, "doc_id long, text string"), "doc_id", "text").collect()}
    n = len(docs)
    toks = {d: re.findall(r"\w+", t.lower()) for d, t in docs}
    df = Counter(t for d in toks for t in set(toks[d]))
    exp = {}
    for d, ts in toks.items():
        tf = Counter(ts)
        w = {t: c * (math.log((1 + n) / (1 + df[t])) + 1) for t, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        exp.update({(d, t): v / norm for t, v in w.items()})
    assert got.keys() == exp.keys()
    assert all(got[k] == pytest.approx(exp[k]) for k in exp)


def test_pair_similarity_matches_numpy(spark):
    from tablelab.operators.ranking import pair_similarity
    vecs = [(1, [1.0, 0.0, 2.0]), (2, [2.0, 1.0, 0.0]), (3, [0.0, 0.0, 0.0]), (4, [1.0, 1.0])]
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 1), (1, 4)], "a long, b long")
    got = {(r.a, r.b): r.similarity for r in pair_similarity(
        pairs, spark.createDataFrame(vecs, "id long, v array<float>"), "a", "b", "id", "v").collect()}
    exp = 2.0 / (math.sqrt(5) * math.sqrt(5))
    assert got[(1, 2)] == pytest.approx(exp) and got[(2, 1)] == pytest.approx(exp)
    assert got[(1, 3)] is None and got[(1, 4)] is None


def test_category_codes_agree_with_and_without_broadcast(spark, monkeypatch):
    # a hot value holding most rows, a NULL (filled with the mode) and a value unseen in training
    train = spark.createDataFrame(
        [(i, "hot" if i % 5 else ("b" if i % 2 else "a"), float(i)) for i in range(1, 41)] + [(41, None, 1.0)],
        "k long, seg string, x double")
    applied = spark.createDataFrame([(1, "a"), (2, "hot"), (3, "zz"), (4, None)], "k long, seg string") \
        .withColumn("x", F.lit(1.0))
    prep = models.fit_prep(train, ["x"], ["seg"])
    assert prep.vocab_rows == 3

    def codes():
        out = models.apply_prep(prep, applied)
        return out, {r.k: r["__cat_seg"] for r in out.collect()}

    broadcast_plan, with_broadcast = codes()
    monkeypatch.setattr(models, "BROADCAST_VOCAB_ROWS", 0)
    _, with_shuffle = codes()
    # sorted training values a, b, hot get 0, 1, 2; unseen gets -1; NULL takes the mode (hot)
    assert with_broadcast == with_shuffle == {1: 0.0, 2: 2.0, 3: -1.0, 4: 2.0}
    # the rows meet the dictionary in a broadcast join, never shuffled by category value
    plan = broadcast_plan._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [__raw_seg" in plan and "SortMergeJoin [__raw_seg" not in plan
