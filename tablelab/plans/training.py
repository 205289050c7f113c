"""Preparing training sets for churn models, and watching whether their features hold."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.columns import utc_date, utc_ts
from tablelab.operators.backtest import backtest_scores
from tablelab.operators.drift import feature_drift
from tablelab.operators.metrics import classification_metrics
from tablelab.operators.policy import Encode, Fill, Limit, Policy, Scale, prepare_and_save
from tablelab.plans.modelling import CATEGORICAL, NUMERIC
from tablelab.sources.tables import read_table

TRAIN_END = datetime(2022, 6, 1, tzinfo=timezone.utc)
BACKTEST = "fold int, segment_column string, segment_value string, test_month date, n_test bigint, roc_auc double, " \
    "average_precision double, ks_stat double, brier_score double, log_loss double"
SCALED = ["orders_90d", "spend_90d", "days_since_last_order", "distinct_skus", "tenure_days", "support_tickets", "discount_share"]


def churn_policy() -> Policy:
    """How the churn modelling table is prepared: extreme spends limited, gaps filled by column, text coded, numbers scaled."""
    return Policy([
        Limit({"spend_90d": (0.01, 0.99)}),
        Fill({"spend_90d": "median", "days_since_last_order": "mean", "segment": {"constant": "unknown"}, "region": "mode"}),
        Encode(["segment", "channel_mix", "region"]),
        Scale(SCALED),
    ])


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled snapshots prepared by the churn policy, which earlier months alone shaped; table and policy are saved."""
    rows = read_table(spark, data_dir, "account_snapshots").filter("churned is not null")
    table, _ = prepare_and_save(rows, F.col("snapshot_at") < utc_ts(TRAIN_END), churn_policy(), "training_sets")
    return table.select("snapshot_id", "split", "churned", *SCALED, "segment", "channel_mix", "region")


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each segment's features have moved in the months still to be scored, to tell which scores not to trust."""
    rows = read_table(spark, data_dir, "account_snapshots")
    month = F.when(F.col("churned").isNull(), F.trunc(utc_date("snapshot_at"), "month"))
    return feature_drift(rows, "segment", month, NUMERIC, [c for c in CATEGORICAL if c != "segment"]).withColumnRenamed("period", "month")


def backtest_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline churn model as it would have done month by month, overall and by segment and region.

    Each fold learns from all months before the one it is tested on. Folds that
    have seen one class only are left out, and so are segments whose test rows hold one class.
    """
    month = F.trunc(utc_date("snapshot_at"), "month")
    rows = read_table(spark, data_dir, "account_snapshots").filter("churned is not null").withColumn("month", month)
    months = rows.groupBy("month").agg(F.min("churned").alias("low"), F.max("churned").alias("high")) \
        .orderBy("month").collect()  # one row a month
    if len(months) < 2:
        return spark.createDataFrame([], BACKTEST)
    number = F.array_position(F.array(*(F.lit(m.month) for m in months)), F.col("month")).cast("int")
    both = [f for f in range(1, len(months)) if min(m.low for m in months[:f]) < max(m.high for m in months[:f])]
    segments = [c for c in CATEGORICAL if c != "channel_mix"]
    scores = backtest_scores(rows.withColumn("period", number), len(months), "churned", NUMERIC, CATEGORICAL, ["month", *segments])
    scores = scores.filter(F.col("fold").isin(both)).checkpoint()
    names = [F.struct(F.lit("all").alias("c"), F.lit("all").alias("v"))] + [F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in segments]
    long = scores.select("fold", "month", "label", "score", F.explode(F.array(*names)).alias("s")).filter("s.v is not null") \
        .select("fold", F.col("s.c").alias("segment_column"), F.col("s.v").alias("segment_value"), F.col("month").alias("test_month"), "label", "score")
    found = classification_metrics(long, ["fold", "segment_column", "segment_value", "test_month"])
    return found.filter("segment_column = 'all' or roc_auc is not null").select(
        "fold", "segment_column", "segment_value", "test_month", F.col("n").alias("n_test"), "roc_auc", "average_precision", "ks_stat", "brier_score", "log_loss")


def _number(c: str) -> str:
    """NaN as null, in DuckDB; tested by its text form, as Parquet statistics leave NaN out."""
    return f"CASE WHEN CAST({c} AS VARCHAR) <> 'nan' THEN CAST({c} AS DOUBLE) END"


_SPEND = "CASE WHEN spend_90d < lo THEN lo WHEN spend_90d > hi THEN hi ELSE spend_90d END"
PREPARE_TRAINING_SET_SQL = f"""
WITH t AS (SELECT snapshot_id, churned, CASE WHEN snapshot_at < TIMESTAMPTZ '2022-06-01 00:00:00+00' THEN 'train' ELSE 'test' END AS split,
             segment, channel_mix, region, {', '.join(f'{_number(c)} AS {c}' for c in SCALED)}
           FROM account_snapshots WHERE churned IS NOT NULL),
l AS (SELECT t.* REPLACE ({_SPEND} AS spend_90d) FROM t,
        (SELECT quantile_cont(spend_90d, 0.01) AS lo, quantile_cont(spend_90d, 0.99) AS hi FROM t WHERE split = 'train')),
f AS (SELECT l.* REPLACE (coalesce(spend_90d, s) AS spend_90d, coalesce(days_since_last_order, d) AS days_since_last_order,
                          coalesce(segment, 'unknown') AS segment, coalesce(region, r) AS region)
      FROM l, (SELECT quantile_cont(spend_90d, 0.5) AS s, avg(days_since_last_order) AS d FROM l WHERE split = 'train'),
           (SELECT region AS r FROM l WHERE split = 'train' AND region IS NOT NULL GROUP BY region ORDER BY count(*) DESC, region LIMIT 1)),
m AS (SELECT {', '.join(f'avg({c}) AS m_{c}, CASE WHEN min({c}) < max({c}) THEN stddev_pop({c}) ELSE 1 END AS s_{c}' for c in SCALED)}
      FROM f WHERE split = 'train')
SELECT snapshot_id, split, churned, {', '.join(f'({c} - m_{c}) / s_{c} AS {c}' for c in SCALED)},
  {', '.join(f'''CASE WHEN {c} IN (SELECT {c} FROM f WHERE split = 'train') THEN
    (SELECT count(DISTINCT g.{c}) FROM f g WHERE g.split = 'train' AND g.{c} < f.{c}) ELSE -1 END AS {c}''' for c in CATEGORICAL)}
FROM f, m
"""
_VALUES = " UNION ALL ".join(
    [f"SELECT segment, month, '{c}' AS feature, {_number(c)} AS x, NULL AS t FROM s" for c in NUMERIC]
    + [f"SELECT segment, month, '{c}', NULL, {c} FROM s" for c in CATEGORICAL if c != "segment"])
SEGMENT_DRIFT_SQL = f"""
WITH s AS (SELECT *, CASE WHEN churned IS NULL THEN CAST(date_trunc('month', snapshot_at) AS DATE) END AS month FROM account_snapshots),
v AS ({_VALUES}),
p AS (SELECT DISTINCT segment, month, feature FROM v WHERE month IS NOT NULL),
b AS (SELECT p.segment, p.month, p.feature, v.x, v.t, v.month IS NULL AS train
      FROM p JOIN v ON v.segment IS NOT DISTINCT FROM p.segment AND v.feature = p.feature AND (v.month IS NULL OR v.month = p.month)),
n AS (SELECT segment, month, feature, count(coalesce(CAST(x AS VARCHAR), t)) FILTER (train) AS n_train, count(*) FILTER (train) AS r_train,
        count(coalesce(CAST(x AS VARCHAR), t)) FILTER (NOT train) AS n_score, count(*) FILTER (NOT train) AS r_score FROM b GROUP BY ALL),
c AS (SELECT segment, month, feature, x, t, count(*) FILTER (train) AS a, count(*) FILTER (NOT train) AS z
      FROM b WHERE x IS NOT NULL OR t IS NOT NULL GROUP BY ALL),
u AS (SELECT *, sum(a) OVER w AS ua, sum(z) OVER w AS uz FROM c WINDOW w AS (PARTITION BY segment, month, feature ORDER BY x, t)),
d AS (SELECT n.*, (SELECT max(CASE WHEN u.x IS NOT NULL THEN abs(ua / n_train - uz / n_score) ELSE abs(a / n_train - z / n_score) END)
                   FROM u WHERE u.segment IS NOT DISTINCT FROM n.segment AND u.month = n.month AND u.feature = n.feature) AS far FROM n)
SELECT segment, month, feature, n_train, n_score, CASE WHEN n_train > 0 AND n_score > 0 THEN far END AS shift,
  CASE WHEN r_train > 0 THEN (r_score - n_score) / r_score - (r_train - n_train) / r_train END AS missing_shift,
  CASE WHEN n_train > 0 AND n_score > 0 THEN far > 1.628 * sqrt((n_train + n_score) / (n_train * n_score)) END AS drifted
FROM d
"""
