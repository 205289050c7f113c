"""Jobs over held-out scores (``class_scores``) and predictions (``value_predictions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.operators import errors, metrics
from tablelab.sources.tables import read_table

EXP = ["experiment_id"]
SEGMENTS = ["segment", "channel"]


def _scores(spark, data_dir):
    return read_table(spark, data_dir, "class_scores")


def _values(spark, data_dir):
    return read_table(spark, data_dir, "value_predictions")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten classification metrics of each experiment's held-out churn scores."""
    return metrics.classification_metrics(_scores(spark, data_dir), EXP)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """rmse, mse, mae, mape, r2, median_ae and max_error of each experiment's spend predictions."""
    return metrics.regression_metrics(_values(spark, data_dir), EXP)


def segment_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification metrics per experiment and value of segment or channel (uncrossed)."""
    return metrics.segment_classification_metrics(_scores(spark, data_dir), EXP, SEGMENTS)


def segment_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression metrics per experiment and value of segment or channel (uncrossed)."""
    return metrics.segment_regression_metrics(_values(spark, data_dir), EXP, SEGMENTS)


def confusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts with precision and recall at the 0.5 cut per experiment."""
    return errors.confusion_summary(_scores(spark, data_dir), EXP)


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against positive rate in ten equal-count score bins per experiment."""
    return errors.calibration_bins(_scores(spark, data_dir), EXP, "row_key", 10)


def confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each experiment's ten most confident false positives and false negatives, with features."""
    errs = errors.confident_errors(_scores(spark, data_dir), EXP, "row_key", 10)
    snaps = read_table(spark, data_dir, "account_snapshots").select(
        F.col("snapshot_id").alias("row_key"), "orders_90d", "spend_90d", "days_since_last_order", "segment")
    return errs.select("experiment_id", "kind", "row_key", "label", "score").join(snaps, "row_key", "left") \
        .select("experiment_id", "kind", "row_key", "label", "score", "orders_90d", "spend_90d",
                "days_since_last_order", "segment")


def classification_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive rate, mean score, precision and recall per experiment and category."""
    return errors.classification_breakdown(_scores(spark, data_dir), EXP, SEGMENTS)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score counts in ten equal-width buckets on [0, 1] per experiment and class."""
    return errors.score_histogram(_scores(spark, data_dir), EXP, 10)


def residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual moments and absolute-error quantiles per regression experiment."""
    return errors.residual_stats(_values(spark, data_dir), EXP)


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest absolute errors per regression experiment, with row features."""
    worst = errors.worst_errors(_values(spark, data_dir), EXP, "row_key", 10)
    snaps = read_table(spark, data_dir, "account_snapshots").select(
        F.col("snapshot_id").alias("row_key"), "orders_90d", "spend_90d", F.col("segment").alias("__snap_segment"))
    return worst.join(snaps, "row_key", "left").select(
        "experiment_id", "row_key", "label", "prediction", "abs_error", "orders_90d", "spend_90d",
        F.col("__snap_segment").alias("segment"))


def regression_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, MAE and RMSE per experiment and category."""
    return errors.regression_breakdown(_values(spark, data_dir), EXP, SEGMENTS)


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual counts in ten equal-width buckets between each experiment's extremes."""
    return errors.residual_histogram(_values(spark, data_dir), EXP, 10)


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The F1-maximising score cut per experiment."""
    return errors.tune_threshold(_scores(spark, data_dir), EXP)


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores shifted to a 10% prevalence per experiment and segment."""
    out = errors.calibrate_scores(_scores(spark, data_dir), EXP + ["segment"], prior=0.1)
    return out.select("experiment_id", "row_key", "score", "calibrated_score")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 highest-scored negatives per experiment, for retraining."""
    return errors.hard_negatives(_scores(spark, data_dir), EXP, "row_key", 100) \
        .select("experiment_id", "row_key", "score", F.col("rank").cast("int"))


def fold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of roc_auc, f1 and log_loss across five row-key folds per experiment."""
    s = _scores(spark, data_dir).withColumn("fold", F.pmod("row_key", F.lit(5)))
    return errors.fold_stability(s, EXP, "fold", ["roc_auc", "f1", "log_loss"])


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-weight mean of every experiment's score per row."""
    return errors.blend_predictions(_scores(spark, data_dir), "row_key")


def attach_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and channel mix of the snapshot behind each scored row."""
    scores = _scores(spark, data_dir).select("experiment_id", "row_key", "label", "score")
    snaps = read_table(spark, data_dir, "account_snapshots")
    return errors.attach_segments(scores, snaps, "row_key", "snapshot_id", ["region", "channel_mix"], EXP) \
        .select("experiment_id", "row_key", "label", "score", "region", "channel_mix")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each job returns, used by the test suite.

_CLASSIFICATION_METRICS_BODY = """
WITH s AS (SELECT {keys}, label, score FROM {source} WHERE score IS NOT NULL),
c AS (
  SELECT {keys}, count(*) AS n,
    count(*) FILTER (WHERE label = 1 AND score >= 0.5)::DOUBLE AS tp,
    count(*) FILTER (WHERE label <> 1 AND score >= 0.5)::DOUBLE AS fp,
    count(*) FILTER (WHERE label <> 1 AND score < 0.5)::DOUBLE AS tn,
    count(*) FILTER (WHERE label = 1 AND score < 0.5)::DOUBLE AS fn,
    avg((score - label) * (score - label)) AS brier_score,
    avg(-(label * ln(greatest(least(score, 1 - 2.220446049250313e-16), 2.220446049250313e-16))
          + (1 - label) * ln(1 - greatest(least(score, 1 - 2.220446049250313e-16), 2.220446049250313e-16))))
      AS log_loss
  FROM s GROUP BY ALL),
cur AS (
  SELECT {keys}, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::DOUBLE AS pos,
         sum(CASE WHEN label <> 1 THEN 1 ELSE 0 END)::DOUBLE AS neg
  FROM s GROUP BY ALL),
run AS (
  SELECT *, sum(pos) OVER w AS ctp, sum(neg) OVER w AS cfp,
         sum(pos) OVER (PARTITION BY {keys}) AS P, sum(neg) OVER (PARTITION BY {keys}) AS N
  FROM cur WINDOW w AS (PARTITION BY {keys} ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
r AS (
  SELECT {keys},
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (ctp - pos / 2)) / (max(P) * max(N)) END AS roc_auc,
    coalesce(sum(CASE WHEN P > 0 THEN (pos / P) * ctp / (ctp + cfp) END), 0.0) AS average_precision,
    max(CASE WHEN P = 0 OR N = 0 THEN 0.0 ELSE abs(ctp / P - cfp / N) END) AS ks_stat
  FROM run GROUP BY ALL)
SELECT {keys}, n, roc_auc, average_precision, ks_stat,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
  (tp + tn) / (tp + fp + tn + fn) AS accuracy,
  CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2
       WHEN tp + fn > 0 THEN tp / (tp + fn) WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS balanced_accuracy,
  brier_score, log_loss
FROM c JOIN r USING ({keys})
"""

CLASSIFICATION_METRICS_SQL = _CLASSIFICATION_METRICS_BODY.format(keys="experiment_id", source="class_scores")

SEGMENT_CLASSIFICATION_METRICS_SQL = _CLASSIFICATION_METRICS_BODY.format(
    keys="experiment_id, segment_column, segment_value",
    source="""(SELECT * FROM (
        SELECT experiment_id, 'segment' AS segment_column, segment AS segment_value, label, score FROM class_scores
        UNION ALL
        SELECT experiment_id, 'channel', channel, label, score FROM class_scores) u
      WHERE segment_value IS NOT NULL AND score IS NOT NULL
        AND (experiment_id, segment_column, segment_value) IN (
          SELECT (experiment_id, segment_column, segment_value) FROM (
            SELECT experiment_id, 'segment' AS segment_column, segment AS segment_value, label, score
            FROM class_scores UNION ALL SELECT experiment_id, 'channel', channel, label, score FROM class_scores) v
          WHERE score IS NOT NULL GROUP BY ALL HAVING min(label) <> max(label)))""")

_REGRESSION_METRICS_BODY = """
WITH e AS (SELECT {keys}, label, label - prediction AS err FROM {source})
SELECT {keys}, count(*) AS n, sqrt(avg(err * err)) AS rmse,{mse}
  avg(abs(err)) AS mae, avg(abs(err) / greatest(abs(label), 2.220446049250313e-16)) AS mape,
  CASE WHEN count(*) < 2 THEN NULL
       WHEN var_pop(label) = 0 THEN CASE WHEN sum(err * err) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum(err * err) / (var_pop(label) * count(*)) END AS r2,
  quantile_cont(abs(err), 0.5) AS median_ae, max(abs(err)) AS max_error
FROM e GROUP BY ALL
"""

REGRESSION_METRICS_SQL = _REGRESSION_METRICS_BODY.format(
    keys="experiment_id", source="value_predictions", mse=" avg(err * err) AS mse,")

SEGMENT_REGRESSION_METRICS_SQL = _REGRESSION_METRICS_BODY.format(
    keys="experiment_id, segment_column, segment_value", mse="",
    source="""(SELECT * FROM (
        SELECT experiment_id, 'segment' AS segment_column, segment AS segment_value, label, prediction
        FROM value_predictions UNION ALL
        SELECT experiment_id, 'channel', channel, label, prediction FROM value_predictions) u
      WHERE segment_value IS NOT NULL)""")

CONFUSION_SUMMARY_SQL = """
WITH c AS (
  SELECT experiment_id,
    count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp,
    count(*) FILTER (WHERE label <> 1 AND score >= 0.5) AS fp,
    count(*) FILTER (WHERE label <> 1 AND score < 0.5) AS tn,
    count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn
  FROM class_scores WHERE score IS NOT NULL GROUP BY experiment_id)
SELECT experiment_id, tp, fp, tn, fn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
FROM c
"""

SCORE_HISTOGRAM_SQL = """
SELECT experiment_id, label, CAST(least(floor(score * 10) + 1, 10) AS INTEGER) AS bucket, count(*) AS n
FROM class_scores WHERE score IS NOT NULL GROUP BY ALL
"""

CLASSIFICATION_BREAKDOWN_SQL = """
WITH u AS (
  SELECT experiment_id, 'segment' AS segment_column, segment AS segment_value, label, score FROM class_scores
  UNION ALL SELECT experiment_id, 'channel', channel, label, score FROM class_scores),
a AS (
  SELECT experiment_id, segment_column, segment_value, count(*) AS n, avg(label::DOUBLE) AS positive_rate,
    avg(score) AS mean_score,
    count(*) FILTER (WHERE label = 1 AND score >= 0.5)::DOUBLE AS tp,
    count(*) FILTER (WHERE label <> 1 AND score >= 0.5)::DOUBLE AS fp,
    count(*) FILTER (WHERE label = 1 AND score < 0.5)::DOUBLE AS fn
  FROM u WHERE score IS NOT NULL GROUP BY ALL)
SELECT experiment_id, segment_column, segment_value, n, positive_rate, mean_score,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
FROM a
"""

REGRESSION_BREAKDOWN_SQL = """
WITH u AS (
  SELECT experiment_id, 'segment' AS segment_column, segment AS segment_value, label - prediction AS e
  FROM value_predictions
  UNION ALL SELECT experiment_id, 'channel', channel, label - prediction FROM value_predictions)
SELECT experiment_id, segment_column, segment_value, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM u GROUP BY ALL
"""

RESIDUAL_STATS_SQL = """
WITH r AS (SELECT experiment_id, label - prediction AS r FROM value_predictions)
SELECT experiment_id, avg(r) AS mean_residual, stddev_samp(r) AS std_residual, min(r) AS min_residual,
  max(r) AS max_residual, quantile_cont(abs(r), 0.25) AS abs_q25, quantile_cont(abs(r), 0.5) AS abs_q50,
  quantile_cont(abs(r), 0.75) AS abs_q75, quantile_cont(abs(r), 0.9) AS abs_q90,
  quantile_cont(abs(r), 0.99) AS abs_q99
FROM r GROUP BY experiment_id
"""

RESIDUAL_HISTOGRAM_SQL = """
WITH r AS (SELECT experiment_id, label - prediction AS r FROM value_predictions),
b AS (SELECT experiment_id, min(r) AS lo, max(r) AS hi FROM r GROUP BY experiment_id),
k AS (
  SELECT experiment_id, lo, hi,
    CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((r - lo) / ((hi - lo) / 10)) + 1, 10) END AS INTEGER) AS bucket
  FROM r JOIN b USING (experiment_id))
SELECT experiment_id, bucket, any_value(lo) + (bucket - 1) * ((any_value(hi) - any_value(lo)) / 10) AS lower,
  any_value(lo) + bucket * ((any_value(hi) - any_value(lo)) / 10) AS upper, count(*) AS n
FROM k GROUP BY experiment_id, bucket
"""

WORST_ERRORS_SQL = """
WITH e AS (
  SELECT experiment_id, row_key, label, prediction, abs(label - prediction) AS abs_error,
    row_number() OVER (PARTITION BY experiment_id ORDER BY abs(label - prediction) DESC, row_key) AS rn
  FROM value_predictions)
SELECT experiment_id, row_key, label, prediction, abs_error, s.orders_90d, s.spend_90d, s.segment
FROM e LEFT JOIN account_snapshots s ON s.snapshot_id = e.row_key WHERE rn <= 10
"""

HARD_NEGATIVES_SQL = """
SELECT * FROM (
  SELECT experiment_id, row_key, score,
    CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY score DESC, row_key) AS INTEGER) AS rank
  FROM class_scores WHERE label = 0 AND score IS NOT NULL) WHERE rank <= 100
"""

CALIBRATION_DECILES_SQL = """
WITH b AS (
  SELECT experiment_id, label, score,
    CAST(ntile(10) OVER (PARTITION BY experiment_id ORDER BY score, row_key) AS INTEGER) AS bin
  FROM class_scores WHERE score IS NOT NULL)
SELECT experiment_id, bin, count(*) AS n, avg(score) AS mean_score, avg(label::DOUBLE) AS positive_rate,
  min(score) AS min_score, max(score) AS max_score
FROM b GROUP BY experiment_id, bin
"""

TUNE_THRESHOLD_SQL = """
WITH cur AS (
  SELECT experiment_id, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END)::DOUBLE AS pos,
         sum(CASE WHEN label <> 1 THEN 1 ELSE 0 END)::DOUBLE AS neg
  FROM class_scores WHERE score IS NOT NULL GROUP BY ALL),
run AS (
  SELECT experiment_id, score,
    sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY experiment_id) AS P
  FROM cur WINDOW w AS (PARTITION BY experiment_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (
  SELECT experiment_id, score AS threshold,
    CASE WHEN tp + fp + P > 0 THEN 2 * tp / (tp + fp + P) ELSE 0.0 END AS f1,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
    CASE WHEN P > 0 THEN tp / P ELSE 0.0 END AS recall
  FROM run)
SELECT experiment_id, threshold, f1, precision, recall FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY f1 DESC, threshold DESC) AS rn FROM m)
WHERE rn = 1
"""

CALIBRATE_SCORES_SQL = """
WITH r AS (SELECT experiment_id, segment, avg(label::DOUBLE) AS r FROM class_scores GROUP BY ALL)
SELECT c.experiment_id, c.row_key, c.score,
  CASE WHEN r.r <= 0 OR r.r >= 1 THEN c.score
       ELSE c.score * (0.1 / r.r) / (c.score * (0.1 / r.r) + (1 - c.score) * ((1 - 0.1) / (1 - r.r))) END
    AS calibrated_score
FROM class_scores c JOIN r ON c.experiment_id = r.experiment_id AND c.segment IS NOT DISTINCT FROM r.segment
"""

BLEND_PREDICTIONS_SQL = """
SELECT row_key, max(label) AS label, avg(score) AS blended_score, count(score) AS n_models
FROM class_scores GROUP BY row_key
"""

ATTACH_SEGMENTS_SQL = """
WITH bad AS (
  SELECT DISTINCT c.experiment_id FROM class_scores c
  WHERE NOT EXISTS (SELECT 1 FROM account_snapshots s WHERE s.snapshot_id = c.row_key))
SELECT c.experiment_id, c.row_key, c.label, c.score,
  CASE WHEN bad.experiment_id IS NULL THEN s.region END AS region,
  CASE WHEN bad.experiment_id IS NULL THEN s.channel_mix END AS channel_mix
FROM class_scores c LEFT JOIN account_snapshots s ON s.snapshot_id = c.row_key
LEFT JOIN bad ON bad.experiment_id = c.experiment_id
"""

CONFIDENT_ERRORS_SQL = """
WITH s AS (SELECT * FROM class_scores WHERE score IS NOT NULL),
fp AS (
  SELECT experiment_id, 'false_positive' AS kind, row_key, label, score,
    row_number() OVER (PARTITION BY experiment_id ORDER BY score DESC, row_key) AS rn
  FROM s WHERE label = 0 AND score >= 0.5),
fn AS (
  SELECT experiment_id, 'false_negative' AS kind, row_key, label, score,
    row_number() OVER (PARTITION BY experiment_id ORDER BY score, row_key) AS rn
  FROM s WHERE label = 1 AND score < 0.5),
e AS (SELECT * FROM fp WHERE rn <= 10 UNION ALL SELECT * FROM fn WHERE rn <= 10)
SELECT e.experiment_id, e.kind, e.row_key, e.label, e.score, a.orders_90d, a.spend_90d,
  a.days_since_last_order, a.segment
FROM e LEFT JOIN account_snapshots a ON a.snapshot_id = e.row_key
"""

FOLD_STABILITY_SQL = """
WITH f AS ({per_fold}),
long AS (
  SELECT experiment_id, 'roc_auc' AS metric, roc_auc AS v FROM f UNION ALL
  SELECT experiment_id, 'f1', f1 FROM f UNION ALL SELECT experiment_id, 'log_loss', log_loss FROM f)
SELECT experiment_id, metric, count(v) AS n_folds, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  max(v) AS max
FROM long WHERE v IS NOT NULL GROUP BY ALL
""".format(per_fold=_CLASSIFICATION_METRICS_BODY.format(
    keys="experiment_id, fold", source="(SELECT *, row_key % 5 AS fold FROM class_scores)"))
