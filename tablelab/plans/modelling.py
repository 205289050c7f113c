"""Model jobs on the churn modelling table: fit on training rows, score held-out rows.

Unless a job says otherwise: labelled rows only; training rows are snapshots
before 2022-06-01 and the rest are test rows; preparation is learned from the
training rows (see :mod:`tablelab.operators.models`).
"""

from __future__ import annotations

import hashlib
import json
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators import features, metrics, models, splits, timeseries
from tablelab.session import new_folder
from tablelab.sources.feed import read_current_orders
from tablelab.sources.ledger import log_event
from tablelab.sources.tables import read_table
from tablelab.functions.columns import utc_date, utc_ts

TRAIN_END = datetime(2022, 6, 1, tzinfo=timezone.utc)
KEY = "snapshot_id"
CHURN = "churned"
SPEND = "next_month_spend"
EXCLUDED = ["snapshot_id", "account_id", "snapshot_at", "winback_offer", "churned", "next_month_spend"]
NUMERIC = ["orders_90d", "spend_90d", "avg_basket", "days_since_last_order", "distinct_skus", "tenure_days",
           "support_tickets", "discount_share", "price_list"]
CATEGORICAL = ["segment", "channel_mix", "region"]
# Smallest shares of the training rows that a leaf of the churn tree may hold.
LEAF_SHARES = [0.001, 0.003, 0.01]
SPEND_NUMERIC = ["orders_90d", "spend_90d", "avg_basket", "days_since_last_order", "distinct_skus", "tenure_days",
                 "support_tickets", "discount_share"]


def _split(spark, data_dir, label):
    known = F.col(label).isNotNull() & ~F.isnan(F.col(label).cast("double"))
    d = read_table(spark, data_dir, "account_snapshots").filter(known)
    is_train = F.col("snapshot_at") < utc_ts(TRAIN_END)
    return d.filter(is_train), d.filter(~is_train)


def _classify(spark, data_dir, model, **params) -> DataFrame:
    train, test = _split(spark, data_dir, CHURN)
    fitted = models.fit(train, CHURN, NUMERIC, CATEGORICAL, model, task="classification", **params)
    return fitted.score(test).select(KEY, F.col(CHURN).alias("label"), "score")


def _regress(spark, data_dir, model, numeric=SPEND_NUMERIC, categorical=(), **params) -> DataFrame:
    train, test = _split(spark, data_dir, SPEND)
    fitted = models.fit(train, SPEND, list(numeric), list(categorical), model, task="regression", **params)
    return fitted.score(test).select(KEY, F.col(SPEND).alias("label"), "prediction")


def baseline_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-imputed, scaled numbers and mode-imputed, coded categories into an L2 logistic regression (C = 1)."""
    return _classify(spark, data_dir, "logistic", C=1.0)


def fit_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """A decision tree of at most five levels for churn.

    How large its leaves must be is chosen on the latest training month, with a tree fitted on the months before.
    """
    train, test = _split(spark, data_dir, CHURN)
    last = F.trunc(utc_date("snapshot_at"), "month") == F.lit(train.agg(F.max(F.trunc(utc_date("snapshot_at"), "month"))).first()[0])
    early, late = train.filter(~last), train.filter(last)
    prep, scores = models.fit_prep(train, NUMERIC, CATEGORICAL, scale=False), None
    fit = lambda rows, share: models.fit(rows, CHURN, NUMERIC, CATEGORICAL, "tree", task="classification", prep=prep,
                                         maxDepth=5, maxBins=128, leaf_share=share)
    for share in LEAF_SHARES:
        found = fit(early, share).score(late).select(F.lit(share).alias("share"), F.col(CHURN).alias("label"), "score")
        scores = found if scores is None else scores.unionByName(found)
    best = metrics.rank_metrics(scores, ["share"]).orderBy(F.desc_nulls_last("roc_auc"), "share").first()
    return fit(train, best.share if best else LEAF_SHARES[0]).score(test).select(KEY, F.col(CHURN).alias("label"), "score")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree random forest for churn (seed 0)."""
    return _classify(spark, data_dir, "forest", numTrees=100, seed=0)


def fit_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """A linear hinge-loss classifier with margins mapped to [0, 1] by a logistic fit."""
    return _classify(spark, data_dir, "svm")


def baseline_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression (alpha 1) of next-month spend on median-imputed, standardised numbers."""
    return _regress(spark, data_dir, "ridge", alpha=1.0)


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1-penalised linear model (alpha 1) of next-month spend."""
    return _regress(spark, data_dir, "lasso", alpha=1.0)


def fit_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (squared loss) of next-month spend with coded categories.

    Training spends count up to their 0.99 quantile: a single one a thousand times the usual would bend every tree.
    """
    train, test = _split(spark, data_dir, SPEND)
    most = features.column_quantiles(train, [SPEND], {"most": 0.99}).get((SPEND, "most"))
    limited = train.withColumn(SPEND, F.least(F.col(SPEND), F.lit(most)))
    fitted = models.fit(limited, SPEND, SPEND_NUMERIC, CATEGORICAL, "boosted", task="regression", maxIter=50, maxDepth=4, minInstancesPerNode=50)
    return fitted.score(test).select(KEY, F.col(SPEND).alias("label"), "prediction")


def log_target_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge fitted to log1p(spend) with predictions mapped back by expm1, floored at 0."""
    return _regress(spark, data_dir, "ridge", alpha=1.0, log_target=True)


def residual_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline ridge plus a shallow boosted model fitted on its training residuals.

    Leaves of at least 50 rows keep the second model from chasing single extreme spends.
    """
    train, test = _split(spark, data_dir, SPEND)
    first = models.fit(train, SPEND, SPEND_NUMERIC, [], "ridge", task="regression", alpha=1.0)
    tr = first.score(train).withColumn("__resid", F.col(SPEND) - F.col("prediction")).drop("prediction")
    second = models.fit(tr, "__resid", SPEND_NUMERIC, CATEGORICAL, "boosted", task="regression",
                        maxIter=20, maxDepth=3, stepSize=0.1, minInstancesPerNode=50)
    te = first.score(test).withColumnRenamed("prediction", "first_prediction")
    out = second.score(te)
    return out.select(KEY, F.col(SPEND).alias("label"), "first_prediction",
                      (F.col("first_prediction") + F.col("prediction")).alias("prediction"))


def fit_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson regression (log link) of remaining August order days on days so far,
    past order days and day of month; trained on 1-20 August, tested on 21-31."""
    o = read_current_orders(spark, data_dir, ["account_id", "order_at"])
    t = timeseries.remaining_active_days(o, "account_id", "order_at", date(2022, 8, 1), date(2022, 8, 31))
    t = t.withColumn("day_of_month", F.dayofmonth("day")).withColumn("__key", F.concat_ws(":", "account_id", "day"))
    feats = ["order_days_so_far", "past_order_days", "day_of_month"]
    train = t.filter(F.col("day") <= F.lit(date(2022, 8, 20)))
    test = t.filter(F.col("day") > F.lit(date(2022, 8, 20)))
    fitted = models.fit(train, "remaining_order_days", feats, [], "poisson", task="regression")
    return fitted.score(test).select("account_id", "day", F.col("remaining_order_days").alias("label"),
                                     "prediction")


def stack_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """A logistic meta-model on out-of-fold scores of logistic, tree and forest base models.

    Base models are fitted per fold (snapshot_id mod 5) for out-of-fold
    training scores and once on all training rows for test scores.
    """
    train, test = _split(spark, data_dir, CHURN)
    train = train.withColumn("__fold", F.pmod(F.col(KEY), F.lit(5)).cast("int"))
    bases = {"lr": ("logistic", {"C": 1.0}), "dt": ("tree", {"maxDepth": 5}),
             "rf": ("forest", {"numTrees": 20, "seed": 0})}
    prep = models.fit_prep(train, NUMERIC, CATEGORICAL, scale=True)
    oof = train.select(KEY, CHURN)
    scored_test = test.select(KEY, CHURN)
    for name, (family, params) in bases.items():
        s = models.out_of_fold_scores(train, KEY, CHURN, NUMERIC, CATEGORICAL, family, "__fold", 5, prep=prep,
                                      task="classification", **params)
        oof = oof.join(s.withColumnRenamed("score", f"base_{name}"), KEY)
        full = models.fit(train, CHURN, NUMERIC, CATEGORICAL, family, task="classification", prep=prep, **params)
        scored_test = scored_test.join(full.score(test).select(KEY, F.col("score").alias(f"base_{name}")), KEY)
    meta_cols = [f"base_{n}" for n in bases]
    meta = models.fit(oof, CHURN, meta_cols, [], "logistic", task="classification", C=1.0)
    return meta.score(scored_test).select(KEY, F.col(CHURN).alias("label"), "score")


def pseudo_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows plus unlabelled rows scored >= 0.9 (label 1) or <= 0.1 (label 0) by the baseline."""
    d = read_table(spark, data_dir, "account_snapshots")
    labelled = d.filter(F.col(CHURN).isNotNull())
    fitted = models.fit(labelled, CHURN, NUMERIC, CATEGORICAL, "logistic", task="classification", C=1.0)
    scored = fitted.score(d.filter(F.col(CHURN).isNull()))
    pseudo = scored.filter((F.col("score") >= 0.9) | (F.col("score") <= 0.1)).select(
        KEY, F.when(F.col("score") >= 0.9, 1).otherwise(0).cast("bigint").alias(CHURN), F.lit("pseudo").alias("source"))
    return labelled.select(KEY, CHURN, F.lit("label").alias("source")).unionByName(pseudo)


def _model_id(params: dict) -> str:
    """Content id of a model description (SHA-256 of its canonical JSON)."""
    text = json.dumps(params, sort_keys=True)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def batch_score_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlabelled snapshots with the baseline fitted on all labelled rows; write the
    scores partitioned by snapshot month and record the run in the event log."""
    d = read_table(spark, data_dir, "account_snapshots")
    spec = {"model": "logistic", "C": 1.0, "numeric": NUMERIC, "categorical": CATEGORICAL, "target": CHURN}
    exp_id = _model_id(spec)
    fitted = models.fit(d.filter(F.col(CHURN).isNotNull()), CHURN, NUMERIC, CATEGORICAL, "logistic",
                        task="classification", C=1.0)
    scores = fitted.score(d.filter(F.col(CHURN).isNull())).select(
        KEY, "score", F.lit(exp_id).alias("experiment_id"),
        F.date_format(utc_date("snapshot_at"), "yyyy-MM").alias("snapshot_month"))
    folder = new_folder(spark, "scores")
    scores.write.mode("overwrite").partitionBy("snapshot_month").parquet(f"{folder}/table")
    written = spark.read.parquet(f"{folder}/table")
    log_event(spark, f"{folder}/events", "batch_scored", experiment_id=exp_id, table=f"{folder}/table",
              rows=written.count())
    return written.select(KEY, "score", "experiment_id")


def class_weighted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline logistic regression trained with balanced class weights."""
    train, test = _split(spark, data_dir, CHURN)
    w = splits.class_weights(train, CHURN)
    fitted = models.fit(w, CHURN, NUMERIC, CATEGORICAL, "logistic", task="classification", weight="weight", C=1.0)
    return fitted.score(test).select(KEY, F.col(CHURN).alias("label"), "score")
