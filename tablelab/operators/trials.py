"""Queries over the experiment ledger: improvement direction, keep-or-revert
decisions, best trials, constraint re-gating, diffs and reconciliation.

Rows repeated exactly count once. Windows are per run over its trials, a
group bounded by the run's trial budget.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablelab.functions.columns import lower_is_better

# Task types and the metric names valid for each.
CLASSIFICATION_METRIC_NAMES = [
    "roc_auc", "f1", "precision", "recall", "accuracy", "balanced_accuracy", "average_precision",
    "brier_score", "log_loss", "ks_stat",
]
REGRESSION_METRIC_NAMES = ["rmse", "mae", "mape", "r2", "median_ae", "max_error"]
TASK_TYPES = ["binary_classification", "regression"]
# Model family codes a mission may allow.
MODEL_FAMILIES = ["lr", "lgbm", "xgb", "rf", "dt", "lasso", "svm", "poisson"]
REQUIRED_MISSION_FIELDS = ["project_name", "task_type", "target_column", "train_path", "primary_metric",
                           "trial_budget", "allowed_models"]


def distinct_trials(ledger: DataFrame) -> DataFrame:
    """One row per (run_id, iteration): rows equal there are copies."""
    return ledger.dropDuplicates(["run_id", "iteration"])


def with_direction(trials: DataFrame, missions: DataFrame) -> DataFrame:
    """Attach the mission's primary metric and ``__sign`` (+1 larger-is-better, -1 smaller)."""
    m = missions.select("mission_id", F.col("primary_metric").alias("__metric"))
    t = trials.join(m, "mission_id", "left")
    return t.withColumn("__sign", F.when(lower_is_better("__metric"), F.lit(-1.0)).otherwise(F.lit(1.0)))


def is_improvement(new: Column, old: Column, metric: Column) -> Column:
    """Strictly better in the metric's direction; NULL when either value is NULL."""
    return F.when(lower_is_better(metric), new < old).otherwise(new > old)


def best_per_run(trials: DataFrame) -> DataFrame:
    """Best feasible trial per run (needs ``__sign``); ties to the lower iteration, null values last."""
    f = trials.filter("feasible")
    best = f.groupBy("run_id").agg(F.max(F.struct(
        (F.col("primary_metric_value") * F.col("__sign")).alias("s"), (-F.col("iteration")).alias("ni"),
        "iteration", "experiment_id", "primary_metric_value", "mission_id", "__sign")).alias("__b"))
    return best.select("run_id", "__b.iteration", "__b.experiment_id", "__b.primary_metric_value",
                       "__b.mission_id", "__b.__sign")


def keep_or_revert(trials: DataFrame) -> DataFrame:
    """decision keep/revert and best_so_far per trial (needs ``__sign``).

    A trial is kept when feasible and either nothing was kept before or it is
    strictly better than the best kept value so far. The best kept value so
    far always equals the best feasible value so far, so both come from one
    running aggregate per run.
    """
    w_before = Window.partitionBy("run_id").orderBy("iteration").rowsBetween(Window.unboundedPreceding, -1)
    w_incl = Window.partitionBy("run_id").orderBy("iteration").rowsBetween(Window.unboundedPreceding, 0)
    feasible = F.col("feasible") == F.lit(True)
    signed = F.when(feasible, F.col("primary_metric_value") * F.col("__sign"))
    t = (trials.withColumn("__best_before", F.max(signed).over(w_before))
         .withColumn("__n_feasible_before", F.count(F.when(feasible, 1)).over(w_before))
         .withColumn("__best_incl", F.max(signed).over(w_incl)))
    keep = feasible & ((F.col("__n_feasible_before") == 0)
                       | (F.col("primary_metric_value") * F.col("__sign") > F.col("__best_before")))
    return (t.withColumn("decision", F.when(F.coalesce(keep, F.lit(False)), "keep").otherwise("revert"))
            .withColumn("best_so_far", F.col("__best_incl") * F.col("__sign"))
            .drop("__best_before", "__n_feasible_before", "__best_incl"))


def previous_trial(trials: DataFrame) -> DataFrame:
    """Attach the previous trial's value and fields (by iteration) within each run."""
    w = Window.partitionBy("run_id").orderBy("iteration")
    out = trials
    for c in ("experiment_id", "iteration", "primary_metric_value", "status"):
        out = out.withColumn(f"__prev_{c}", F.lag(c).over(w))
    return out


def check_constraints(trials: DataFrame, missions: DataFrame) -> DataFrame:
    """Re-gate trials against the mission's hard constraints.

    Reasons in order: metric_below_threshold, metric_above_threshold,
    latency_exceeded, model_size_exceeded (MB = 1024^2 bytes); equality
    passes, a NULL limit is not checked, and a NULL measurement against a set
    limit violates it. Failed trials stay failed with no reasons.
    """
    m = missions.select("mission_id", F.col("hard_constraints").alias("__hc"))
    t = trials.join(m, "mission_id", "left")

    def violates(value: Column, limit: Column, above: bool) -> Column:
        bad = (value > limit) if above else (value < limit)
        return limit.isNotNull() & (value.isNull() | bad)

    v = F.col("primary_metric_value")
    reasons = F.array_compact(F.array(
        F.when(violates(v, F.col("__hc.min_primary_metric"), False), F.lit("metric_below_threshold")),
        F.when(violates(v, F.col("__hc.max_primary_metric"), True), F.lit("metric_above_threshold")),
        F.when(violates(F.col("latency_ms"), F.col("__hc.max_latency_ms"), True), F.lit("latency_exceeded")),
        F.when(violates(F.col("model_size_bytes").cast("double"), F.col("__hc.max_model_size_mb") * 1048576.0, True),
               F.lit("model_size_exceeded"))))
    failed = F.col("status") == "failed"
    empty = F.array().cast("array<string>")
    t = t.withColumn("reasons", F.when(failed, empty).otherwise(reasons))
    return (t.withColumn("feasible", F.when(failed, F.lit(False)).otherwise(F.size("reasons") == 0))
            .withColumn("status", F.when(failed, F.lit("failed"))
                        .when(F.size("reasons") == 0, F.lit("feasible")).otherwise(F.lit("infeasible")))
            .drop("__hc"))


def validate_missions(missions: DataFrame) -> DataFrame:
    """Error codes per mission, in rule order, with seeds defaulted to 42 and 0."""
    missing = None
    for c in REQUIRED_MISSION_FIELDS:
        cond = F.col(c).isNull()
        missing = cond if missing is None else missing | cond
    task = F.col("task_type")
    metric = F.col("primary_metric")
    valid_task = F.coalesce(task.isin(TASK_TYPES), F.lit(False))
    metric_ok = (F.when(task == "binary_classification", metric.isin(CLASSIFICATION_METRIC_NAMES))
                 .when(task == "regression", metric.isin(REGRESSION_METRIC_NAMES)))
    models = F.col("allowed_models")
    bad_model = F.exists(models, lambda x: ~F.coalesce(x.isin(MODEL_FAMILIES), F.lit(False)))
    errors = F.array_compact(F.array(
        F.when(missing, F.lit("missing_field")),
        F.when(~valid_task, F.lit("invalid_task_type")),
        F.when(F.col("trial_budget") < 1, F.lit("invalid_trial_budget")),
        F.when(F.size(models) == 0, F.lit("empty_allowed_models")),
        F.when(bad_model, F.lit("invalid_allowed_models")),
        F.when(valid_task & ~F.coalesce(metric_ok, F.lit(False)), F.lit("invalid_primary_metric"))))
    return missions.select(
        "mission_id", (F.size(errors) == 0).alias("valid"), errors.alias("errors"),
        F.coalesce(F.col("split_seed"), F.lit(42)).cast("bigint").alias("split_seed"),
        F.coalesce(F.col("model_seed"), F.lit(0)).cast("bigint").alias("model_seed"))


@F.pandas_udf(StringType())
def shortest_decimal_text(x: pd.Series) -> pd.Series:
    """The shortest decimal text that reads back to the same double, without an exponent."""
    return x.map(lambda v: None if pd.isna(v) else np.format_float_positional(float(v), trim="-"))


def field_text(c: Column, kind: str) -> Column:
    if kind == "double":
        return shortest_decimal_text(c)
    return c.cast("string")


def diff_consecutive(trials: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One row per (trial, field) whose value differs from the previous trial of the run
    (NULL equals NULL), with old and new values as text."""
    p = previous_trial(trials).filter(F.col("__prev_iteration").isNotNull())
    stack = F.array(*[F.struct(
        F.lit(f).alias("field"),
        (~F.col(f"__prev_{f}").eqNullSafe(F.col(f))).alias("changed"),
        field_text(F.col(f"__prev_{f}"), kind).alias("old_value"),
        field_text(F.col(f), kind).alias("new_value")) for f, kind in fields.items()])
    out = p.select("run_id", "iteration", F.explode(stack).alias("__d"))
    return out.filter("__d.changed").select("run_id", "iteration", "__d.field", "__d.old_value", "__d.new_value")


def recipe_lines(text: Column) -> Column:
    """Distinct lines of a recipe in order of appearance, without line ends, trailing blanks and empty lines."""
    bare = F.transform(F.split(text, r"\r?\n", -1), lambda line: F.regexp_replace(line, r"[ \t]+\z", ""))
    return F.array_distinct(F.filter(bare, lambda line: line != ""))


def explain_changes(trials: DataFrame, texts: DataFrame) -> DataFrame:
    """What each trial changed against the latest trial kept before it, and what that gained (needs ``__sign``).

    ``texts`` has one ``recipe_text`` per (``run_id``, ``iteration``). Trials without a
    kept one before them are left out. ``gain`` is positive when better, whatever the metric.
    """
    before = Window.partitionBy("run_id").orderBy("iteration").rowsBetween(Window.unboundedPreceding, -1)
    decided = keep_or_revert(trials).withColumn("kept", F.col("decision") == "keep")
    base = F.last(F.when(F.col("kept"), F.struct("iteration", "primary_metric_value")), ignorenulls=True).over(before)
    value = F.when(F.col("status") != "failed", F.col("primary_metric_value"))
    found = decided.withColumn("__base", base).filter("__base is not null").select(
        "run_id", "iteration", F.col("__base.iteration").alias("base_iteration"), "kept",
        ((value - F.col("__base.primary_metric_value")) * F.col("__sign")).alias("gain"))
    lines = texts.select("run_id", "iteration", recipe_lines(F.col("recipe_text")).alias("lines"))
    found = found.join(lines, ["run_id", "iteration"], "left") \
        .join(lines.toDF("run_id", "base_iteration", "base_lines"), ["run_id", "base_iteration"], "left")
    return found.select("run_id", "iteration", "base_iteration", "kept", "gain",
                        F.array_except("lines", "base_lines").alias("added_lines"),
                        F.array_except("base_lines", "lines").alias("removed_lines"))


def reconcile_events(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Trials that the ledger and the ``trial_end`` events of the run log disagree on.

    A trial is at odds when any of its events has another status than the ledger, or none.
    ``log_status`` is that of the latest such event.
    """
    logged = ledger.select("run_id", "iteration", F.col("status").alias("ledger_status"), F.lit(True).alias("logged")).distinct()
    ends = events.filter((F.col("event") == "trial_end") & F.col("iteration").isNotNull()) \
        .select("run_id", "iteration", "status", "ts", F.lit(True).alias("ended"))
    differs = F.col("ended") & (F.col("logged").isNull() | ~F.col("status").eqNullSafe(F.col("ledger_status")))
    found = logged.join(ends, ["run_id", "iteration"], "full").groupBy("run_id", "iteration", "ledger_status", "logged").agg(
        F.max("ended").alias("ended"), F.max(F.when(differs, F.struct("ts", "status"))).alias("last"))
    issue = F.when(F.col("ended").isNull(), "missing_in_log").when(F.col("logged").isNull(), "missing_in_ledger") \
        .when(F.col("last").isNotNull(), "status_mismatch")
    return found.withColumn("issue", issue).filter("issue is not null") \
        .select("run_id", "iteration", "issue", "ledger_status", F.col("last.status").alias("log_status"))
