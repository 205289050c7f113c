"""Error analysis of scored (classification) and predicted (regression) rows.

Conventions: residual = label - prediction; every top-k breaks ties by the
row key, so results are deterministic. Top-k selections use
``row_number() <= k`` over a group, which Spark plans with a partial
per-task group limit before the shuffle, so a large group never ships more
than k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.columns import null_safe_join
from tablelab.functions.stats import safe_ratio
from tablelab.operators.metrics import (
    classification_metrics,
    confusion_counts,
    score_curve,
    unpivot_segments,
)
from tablelab.operators.ordered import exact_quantiles, positions


def top_k(df: DataFrame, by: list[str], order: list, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order`` with their 1-based rank."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def confusion_summary(preds: DataFrame, by: list[str], label="label", score="score",
                      threshold: float = 0.5) -> DataFrame:
    """tp, fp, tn, fn with precision and recall at the cut (0 on zero denominators)."""
    c = confusion_counts(preds.filter(F.col(score).isNotNull()), by, label, score, threshold)
    tp, fp, fn = (F.col(x).cast("double") for x in ("tp", "fp", "fn"))
    return c.select(*by, "tp", "fp", "tn", "fn",
                    safe_ratio(tp, tp + fp).alias("precision"),
                    safe_ratio(tp, tp + fn).alias("recall"))


def calibration_bins(preds: DataFrame, by: list[str], key: str, bins: int = 10,
                     label="label", score="score") -> DataFrame:
    """Mean score against positive rate in ``bins`` equal-count bins per group.

    Rows are ordered by score then key; bin sizes differ by at most one with
    earlier (lower-score) bins larger, as ``ntile`` assigns them.
    """
    scored = preds.filter(F.col(score).isNotNull())
    ranked = positions(scored, by, [F.col(score), F.col(key)], "__pos")
    counts = scored.groupBy(*by).agg(F.count("*").alias("__n"))
    r = null_safe_join(ranked, counts, by)
    q = F.floor(F.col("__n") / bins)
    rem = F.col("__n") - q * bins
    big = rem * (q + 1)
    p = F.col("__pos")
    bin_no = F.when(p <= big, F.ceil(p / (q + 1))).otherwise(rem + F.ceil((p - big) / q))
    r = r.withColumn("bin", bin_no.cast("int"))
    return r.groupBy(*by, "bin").agg(
        F.count("*").alias("n"),
        F.avg(score).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("positive_rate"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"))


def confident_errors(preds: DataFrame, by: list[str], key: str, k: int = 10,
                     label="label", score="score", threshold: float = 0.5) -> DataFrame:
    """Highest-scored false positives and lowest-scored false negatives per group."""
    scored = preds.filter(F.col(score).isNotNull())
    fp = top_k(scored.filter((F.col(label) == 0) & (F.col(score) >= threshold)), by,
               [F.col(score).desc(), F.col(key)], k, "__rank").withColumn("kind", F.lit("false_positive"))
    fn = top_k(scored.filter((F.col(label) == 1) & (F.col(score) < threshold)), by,
               [F.col(score).asc(), F.col(key)], k, "__rank").withColumn("kind", F.lit("false_negative"))
    return fp.unionByName(fn).drop("__rank")


def classification_breakdown(preds: DataFrame, by: list[str], segment_cols: list[str],
                             label="label", score="score", threshold: float = 0.5) -> DataFrame:
    """Positive rate, mean score, precision and recall per segment value (NULL is a value)."""
    long = unpivot_segments(preds.filter(F.col(score).isNotNull()), by + [label, score], segment_cols)
    keys = by + ["segment_column", "segment_value"]
    y = F.col(label) == 1
    p = F.col(score) >= threshold
    agg = long.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.avg(F.col(label).cast("double")).alias("positive_rate"),
        F.avg(score).alias("mean_score"),
        F.count_if(y & p).cast("double").alias("__tp"),
        F.count_if(~y & p).cast("double").alias("__fp"),
        F.count_if(y & ~p).cast("double").alias("__fn"))
    return agg.select(*keys, "n", "positive_rate", "mean_score",
                      safe_ratio(F.col("__tp"), F.col("__tp") + F.col("__fp")).alias("precision"),
                      safe_ratio(F.col("__tp"), F.col("__tp") + F.col("__fn")).alias("recall"))


def score_histogram(preds: DataFrame, by: list[str], bins: int = 10, label="label", score="score") -> DataFrame:
    """Counts in ``bins`` equal-width buckets on [0, 1] per group and class; 1.0 is in the last."""
    bucket = F.when(F.col(score).isNotNull(), F.least(F.floor(F.col(score) * bins) + 1, F.lit(bins))).cast("int")
    return (preds.filter(F.col(score).isNotNull()).withColumn("bucket", bucket)
            .groupBy(*by, label, "bucket").agg(F.count("*").alias("n")))


def residual_stats(preds: DataFrame, by: list[str], label="label", prediction="prediction") -> DataFrame:
    """Residual mean, sample std, min, max and exact quantiles of the absolute residual."""
    r = preds.select(*by, (F.col(label) - F.col(prediction)).alias("__r"))
    moments = r.groupBy(*by).agg(
        F.avg("__r").alias("mean_residual"), F.stddev_samp("__r").alias("std_residual"),
        F.min("__r").alias("min_residual"), F.max("__r").alias("max_residual"))
    qs = exact_quantiles(r, by, F.abs(F.col("__r")), {
        "abs_q25": 0.25, "abs_q50": 0.5, "abs_q75": 0.75, "abs_q90": 0.9, "abs_q99": 0.99})
    return null_safe_join(moments, qs, by, "left")


def worst_errors(preds: DataFrame, by: list[str], key: str, k: int = 10,
                 label="label", prediction="prediction") -> DataFrame:
    """The ``k`` rows with the largest absolute error per group, ties by key."""
    e = preds.withColumn("abs_error", F.abs(F.col(label) - F.col(prediction)))
    return top_k(e, by, [F.col("abs_error").desc(), F.col(key)], k, "__rank").drop("__rank")


def regression_breakdown(preds: DataFrame, by: list[str], segment_cols: list[str],
                         label="label", prediction="prediction") -> DataFrame:
    """Count, MAE and RMSE per segment value (NULL is a value of its own)."""
    long = unpivot_segments(preds, by + [label, prediction], segment_cols)
    e = F.col(label) - F.col(prediction)
    return long.groupBy(*by, "segment_column", "segment_value").agg(
        F.count("*").alias("n"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))


def residual_histogram(preds: DataFrame, by: list[str], bins: int = 10,
                       label="label", prediction="prediction") -> DataFrame:
    """Equal-width residual buckets from the group's minimum to maximum."""
    r = preds.select(*by, (F.col(label) - F.col(prediction)).alias("__r"))
    bounds = r.groupBy(*by).agg(F.min("__r").alias("__min"), F.max("__r").alias("__max"))
    j = null_safe_join(r, bounds, by)
    w = (F.col("__max") - F.col("__min")) / bins
    bucket = F.when(F.col("__r").isNull(), F.lit(None)).when(F.col("__max") == F.col("__min"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("__r") - F.col("__min")) / w) + 1, F.lit(bins))).cast("int")
    j = j.withColumn("bucket", bucket)
    agg = j.groupBy(*by, "bucket").agg(F.count("*").alias("n"), F.first("__min").alias("__min"),
                                        F.first("__max").alias("__max"))
    w = (F.col("__max") - F.col("__min")) / bins
    return agg.select(*by, "bucket", (F.col("__min") + (F.col("bucket") - 1) * w).alias("lower"),
                      (F.col("__min") + F.col("bucket") * w).alias("upper"), "n")


def tune_threshold(preds: DataFrame, by: list[str], label="label", score="score") -> DataFrame:
    """The distinct-score cut with the best F1 per group, ties to the highest cut."""
    curve = score_curve(preds.filter(F.col(score).isNotNull()), by, label, score)
    totals = curve.groupBy(*by).agg(F.sum("pos").alias("__P"))
    c = null_safe_join(curve, totals, by)
    tp, fp, P = F.col("tp"), F.col("fp"), F.col("__P")
    c = c.select(*by, F.col(score).alias("threshold"),
                 safe_ratio(2 * tp, tp + fp + P).alias("f1"),
                 safe_ratio(tp, tp + fp).alias("precision"),
                 safe_ratio(tp, P).alias("recall"))
    best = c.groupBy(*by).agg(F.max(F.struct("f1", "threshold", "precision", "recall")).alias("__b"))
    return best.select(*by, "__b.threshold", "__b.f1", "__b.precision", "__b.recall")


def calibrate_scores(preds: DataFrame, by: list[str], prior: float, label="label", score="score") -> DataFrame:
    """Shift score odds so each group's positive rate r maps to ``prior``.

    adjusted = p a / (p a + (1 - p) b), a = prior / r, b = (1 - prior) / (1 - r);
    groups with r of 0 or 1 keep their scores, NULL scores stay NULL.
    """
    rates = preds.groupBy(*by).agg(F.avg(F.col(label).cast("double")).alias("__r"))
    j = null_safe_join(preds, rates, by)
    r = F.col("__r")
    a = F.lit(prior) / r
    b = F.lit(1 - prior) / (1 - r)
    p = F.col(score)
    adjusted = F.when((r <= 0) | (r >= 1), p).otherwise(p * a / (p * a + (1 - p) * b))
    return j.withColumn("calibrated_score", adjusted).drop("__r")


def hard_negatives(preds: DataFrame, by: list[str], key: str, k: int = 100,
                   label="label", score="score") -> DataFrame:
    """The ``k`` highest-scored negatives per group (rank 1 highest, ties by key)."""
    neg = preds.filter((F.col(label) == 0) & F.col(score).isNotNull())
    return top_k(neg, by, [F.col(score).desc(), F.col(key)], k, "rank")


def fold_stability(preds: DataFrame, by: list[str], fold: str, metrics: list[str],
                   label="label", score="score") -> DataFrame:
    """Mean, sample std, min and max of each metric across folds, over defined values."""
    m = classification_metrics(preds, by + [fold], label, score)
    long = m.select(*by, F.explode(F.array(*[
        F.struct(F.lit(x).alias("metric"), F.col(x).alias("value")) for x in metrics])).alias("__m"))
    long = long.select(*by, "__m.metric", "__m.value").filter(F.col("value").isNotNull())
    return long.groupBy(*by, "metric").agg(
        F.count("*").alias("n_folds"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))


def blend_predictions(preds: DataFrame, key: str, weights: DataFrame | None = None,
                      model: str = "experiment_id", label="label", score="score") -> DataFrame:
    """Weighted mean of non-null scores per row across models (weight 1 unless given).

    ``weights`` is a table (model, weight); the per-row result also reports
    how many scores were used (0 and a NULL score when none).
    """
    p = preds
    if weights is not None:
        p = p.join(weights, model, "left")
        wcol = F.coalesce(F.col("weight"), F.lit(1.0))
    else:
        wcol = F.lit(1.0)
    has = F.col(score).isNotNull()
    return p.groupBy(key).agg(
        F.max(label).alias(label),
        (F.sum(F.when(has, wcol * F.col(score))) / F.sum(F.when(has, wcol))).alias("blended_score"),
        F.count_if(has).alias("n_models"))


def attach_segments(preds: DataFrame, table: DataFrame, key: str, table_key: str,
                    cols: list[str], by: list[str]) -> DataFrame:
    """Look up raw segment values for scored rows by key.

    Unknown columns are skipped. When any scored row of a group has no match
    in ``table``, every attached segment of that group is NULL, so a partial
    lookup never passes for a complete one.
    """
    cols = [c for c in cols if c in table.columns]
    lookup = table.select(F.col(table_key).alias(key), *cols)
    unmatched = preds.join(lookup.select(key), key, "left_anti").select(*by).distinct() \
        .withColumn("__unmatched", F.lit(True))
    j = preds.join(lookup, key, "left")
    j = null_safe_join(j, unmatched, by, "left")
    bad = F.coalesce(F.col("__unmatched"), F.lit(False))
    for c in cols:
        j = j.withColumn(c, F.when(bad, F.lit(None).cast(table.schema[c].dataType)).otherwise(F.col(c)))
    return j.drop("__unmatched")
