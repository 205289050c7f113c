"""Model fitting on MLlib with leak-safe preparation.

Preparation (median/mode imputation, standard scaling, ordinal codes) is
learned from training rows only: per-column scalars reach the driver and are
inlined as literals, and category dictionaries stay DataFrames that are
joined, so a high-cardinality column never becomes a driver-side map. A
dictionary is broadcast when its counted size is at most
``BROADCAST_VOCAB_ROWS`` rows, so encoding does not shuffle the rows by
category value (where one value may hold a third of them); larger
dictionaries are joined by shuffle, with AQE splitting hot values.
Estimators are MLlib's distributed implementations; scoring is a plain
``transform`` and never looks at other rows, so changing one held-out row
cannot change another's score.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.columns import nan_to_null
from tablelab.operators.features import column_quantiles, scalar_row, training_mode
from tablelab.operators.ordered import positions
from tablelab.operators.svr import fit_linear_svr

# Category dictionaries up to this many (column, value) rows are broadcast to
# every task (a few MB); larger ones are joined by shuffle.
BROADCAST_VOCAB_ROWS = 200_000


@dataclass
class Prep:
    """Fitted preparation state."""

    numeric: list[str]
    categorical: list[str]
    scale: bool
    medians: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    vocab: DataFrame | None = None
    vocab_rows: int = 0

    @property
    def feature_columns(self) -> list[str]:
        return [f"__num_{c}" for c in self.numeric] + [f"__cat_{c}" for c in self.categorical]


def fit_prep(train: DataFrame, numeric: list[str], categorical: list[str], scale: bool = True, times: str | None = None) -> Prep:
    """Learn medians, means, population stds, modes and category codes from ``train``.

    ``times`` names a column that tells how often each row counts for the numeric columns.
    """
    prep = Prep(numeric, categorical, scale)
    if numeric:
        q = column_quantiles(train, numeric, {"q50": 0.5}, times)
        prep.medians = {c: q.get((c, "q50")) for c in numeric}
        imputed = [F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(prep.medians[c]).cast("double")).alias(c)
                   for c in numeric]
        if times:
            n = F.col("__times")
            t = train.select(*imputed, F.col(times).alias("__times"))
            means = scalar_row(t.agg(*[(F.sum(F.col(c) * n) / F.sum(n)).alias(c) for c in numeric]))
            mean = {c: F.lit(means.get(c)).cast("double") for c in numeric}
            average = {c: F.first(mean[c]) for c in numeric}
            spread = {c: F.sqrt(F.sum(F.pow(F.col(c) - mean[c], 2) * n) / F.sum(n)) for c in numeric}
        else:
            t = train.select(*imputed)
            average, spread = {c: F.avg(c) for c in numeric}, {c: F.stddev_pop(c) for c in numeric}
        s = scalar_row(t.agg(*[average[c].alias(f"m_{c}") for c in numeric],
                             # rounding can leave a constant column with a tiny spread
                             *[F.when(F.min(c) < F.max(c), spread[c]).alias(f"s_{c}") for c in numeric]))
        prep.means = {c: s.get(f"m_{c}") or 0.0 for c in numeric}
        prep.stds = {c: (s.get(f"s_{c}") or 1.0) or 1.0 for c in numeric}
    if categorical:
        prep.modes = {c: training_mode(train, c) for c in categorical}
        long = train.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.coalesce(F.col(c).cast("string"), F.lit(prep.modes[c])).alias("value"))
            for c in categorical])).alias("__c")).select("__c.column_name", "__c.value")
        vocab = long.filter(F.col("value").isNotNull()).distinct()
        prep.vocab = positions(vocab, ["column_name"], [F.col("value")], "__pos") \
            .select("column_name", "value", (F.col("__pos") - 1).cast("double").alias("code"))
        prep.vocab_rows = prep.vocab.count()
    return prep


def apply_prep(prep: Prep, df: DataFrame) -> DataFrame:
    """Add prepared feature columns and a ``features`` vector."""
    out = df
    for c in prep.numeric:
        x = F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(prep.medians[c]).cast("double"))
        if prep.scale:
            x = (x - F.lit(prep.means[c])) / F.lit(prep.stds[c])
        out = out.withColumn(f"__num_{c}", x)
    for c in prep.categorical:
        d = prep.vocab.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__cat_{c}"))
        if prep.vocab_rows <= BROADCAST_VOCAB_ROWS:
            d = F.broadcast(d)
        filled = F.coalesce(F.col(c).cast("string"), F.lit(prep.modes[c]))
        out = out.withColumn(f"__raw_{c}", filled).join(d, F.col(f"__raw_{c}") == F.col(f"__v_{c}"), "left")
        out = out.withColumn(f"__cat_{c}", F.coalesce(F.col(f"__cat_{c}"), F.lit(-1.0))).drop(f"__v_{c}", f"__raw_{c}")
    assembler = VectorAssembler(inputCols=prep.feature_columns, outputCol="features", handleInvalid="keep")
    return assembler.transform(out)


def positive_probability(pred: DataFrame, col: str = "probability") -> DataFrame:
    return pred.withColumn("score", vector_to_array(F.col(col))[1])


@dataclass
class FittedModel:
    prep: Prep
    model: object
    kind: str  # "classifier", "regressor" or "svm"
    calibrator: object = None
    log_target: bool = False

    def score(self, df: DataFrame, prepared: bool = False) -> DataFrame:
        """Add ``score`` (probability of class 1) or ``prediction`` to ``df``
        (``prepared``: ``df`` already carries the prepared ``features``)."""
        x = df if prepared else apply_prep(self.prep, df)
        p = self.model.transform(x)
        if self.kind == "classifier":
            return positive_probability(p).drop("features", "rawPrediction", "probability", "prediction",
                                                *self.prep.feature_columns)
        if self.kind == "svm":
            p = p.withColumn("margin", vector_to_array("rawPrediction")[1]).drop("prediction", "rawPrediction")
            m = VectorAssembler(inputCols=["margin"], outputCol="__mv").transform(p)
            c = self.calibrator.transform(m)
            return positive_probability(c).drop("features", "__mv", "rawPrediction", "probability", "prediction",
                                                "margin", *self.prep.feature_columns)
        p = p.drop("features", *self.prep.feature_columns)
        if self.log_target:
            p = p.withColumn("prediction", F.when(F.col("prediction").isNotNull(), F.greatest(F.expm1("prediction"), F.lit(0.0))))
        return p


def save_model(fitted: FittedModel, spark: SparkSession, folder: str) -> str:
    """Save a fitted model with its preparation below ``folder``, for ``load_model``."""
    stages = [m for m in (fitted.model, fitted.calibrator) if m is not None]
    PipelineModel(stages=stages).save(f"{folder}/stages")
    if fitted.prep.vocab is not None:
        fitted.prep.vocab.write.parquet(f"{folder}/categories")
    state = {"prep": asdict(replace(fitted.prep, vocab=None)), "kind": fitted.kind, "log_target": fitted.log_target}
    spark.createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.text(f"{folder}/state")
    return folder


def load_model(spark: SparkSession, folder: str) -> FittedModel:
    """A model saved by ``save_model``; it scores as the saved one did."""
    state = json.loads(spark.read.text(f"{folder}/state").first().value)
    prep, stages = Prep(**state["prep"]), PipelineModel.load(f"{folder}/stages").stages
    if prep.categorical:
        prep.vocab = spark.read.parquet(f"{folder}/categories")
    return FittedModel(prep, stages[0], state["kind"], stages[1] if len(stages) > 1 else None, state["log_target"])


def _label_std(train: DataFrame, label: str, times: str | None = None) -> float:
    if times:
        train = train.groupBy(label).agg(F.sum(times).alias("__n"))
        n, mean = train.agg(F.sum("__n"), F.sum(F.col(label) * F.col("__n")) / F.sum("__n")).first()
        spread = F.sqrt(F.sum(F.pow(F.col(label) - F.lit(mean), 2) * F.col("__n")) / F.lit(n))
    else:
        spread = F.stddev_pop(F.col(label).cast("double"))
    return scalar_row(train.agg(spread.alias("s"))).get("s") or 1.0


def fit(train: DataFrame, label: str, numeric: list[str], categorical: list[str], model: str,
        seed: int = 0, weight: str | None = None, scale: bool | None = None, prep: Prep | None = None,
        prepared: DataFrame | None = None, times: str | None = None, **params) -> FittedModel:
    """Fit one of the model families on prepared features.

    ``model`` is one of: logistic (L2, strength C), ridge (alpha), lasso
    (alpha), poisson, tree, forest, boosted, svm, each as classifier or
    regressor where that applies (``task`` = classification | regression).
    ``prepared`` rows that are cached already are read as they are. ``times`` names
    a column that tells how often each row counts, for tables of distinct rows.
    """
    task = params.pop("task", "classification")
    linear = model in ("logistic", "ridge", "lasso", "poisson", "svm")
    if prep is None:
        prep = fit_prep(train, numeric, categorical, scale=linear if scale is None else scale, times=times)
    x = prepared if prepared is not None else apply_prep(prep, train.filter(F.col(label).isNotNull()))
    # The prepared rows are read by the count, the fit and (for svm) the
    # calibration; keep them once instead of recomputing the preparation.
    # Nothing else than the features, the label and weights is read again.
    kept = x.select("features", F.col(label).cast("double").alias("label"), *{c for c in (weight, times) if c})
    if not x.is_cached:
        kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit_estimator(kept, model, task, seed, weight, prep, params, times)
    finally:
        if not x.is_cached:
            kept.unpersist()


def _fit_estimator(x: DataFrame, model: str, task: str, seed: int, weight: str | None, prep: Prep,
                   params: dict, times: str | None = None) -> FittedModel:
    n = x.agg(F.sum(times)).first()[0] if times else x.count()
    est: Estimator
    log_target = params.pop("log_target", False)
    if log_target:
        x = x.withColumn("label", F.log1p("label"))
    kind = "classifier" if task == "classification" else "regressor"
    if model == "logistic":
        c = params.get("C", 1.0)
        est = LogisticRegression(regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                                 maxIter=params.get("maxIter", 200), tol=1e-8)
    elif model == "ridge":
        sy = _label_std(x, "label", times)
        est = LinearRegression(regParam=params.get("alpha", 1.0) * sy / n, elasticNetParam=0.0,
                               standardization=False, solver="normal")
    elif model == "lasso":
        est = LinearRegression(regParam=params.get("alpha", 1.0), elasticNetParam=1.0,
                               standardization=False, maxIter=200)
    elif model == "poisson":
        est = GeneralizedLinearRegression(family="poisson", link="log", maxIter=50,
                                          regParam=params.get("regParam", 0.0))
    elif model == "tree":
        cls = DecisionTreeClassifier if task == "classification" else DecisionTreeRegressor
        est = cls(maxDepth=params.get("maxDepth", 5), minInstancesPerNode=max(1, int(params.get("leaf_share", 0) * n)),
                  maxBins=params.get("maxBins", 32), seed=seed)
    elif model == "forest":
        cls = RandomForestClassifier if task == "classification" else RandomForestRegressor
        est = cls(numTrees=params.get("numTrees", 100), maxDepth=params.get("maxDepth", 5), seed=seed)
    elif model == "boosted":
        if task == "classification":
            est = GBTClassifier(maxIter=params.get("maxIter", 50), maxDepth=params.get("maxDepth", 4),
                                stepSize=params.get("stepSize", 0.1), seed=seed)
        else:
            est = GBTRegressor(maxIter=params.get("maxIter", 50), maxDepth=params.get("maxDepth", 4),
                               stepSize=params.get("stepSize", 0.1), seed=seed,
                               minInstancesPerNode=params.get("minInstancesPerNode", 1),
                               lossType=params.get("lossType", "squared"))
    elif model == "svm" and task == "regression":
        intercept, *weights = fit_linear_svr(x, params.get("epsilon", 0.1), params.get("penalty", 1.0), times=times)
        terms = "".join(f" + {w!r}D * `{c}`" for w, c in zip(map(float, weights), prep.feature_columns))
        statement = f"SELECT *, {float(intercept)!r}D{terms} AS prediction FROM __THIS__"
        return FittedModel(prep, SQLTransformer(statement=statement), kind, None, log_target)
    elif model == "svm":
        est = LinearSVC(regParam=params.get("regParam", 1.0 / n), maxIter=200, standardization=False)
        kind = "svm"
    else:
        raise ValueError(f"unknown model family: {model}")
    if (weight or times) and hasattr(est, "setWeightCol"):
        est.setWeightCol(weight or times)
    fitted = est.fit(x)
    calibrator = None
    if kind == "svm":
        margins = fitted.transform(x).withColumn("margin", vector_to_array("rawPrediction")[1])
        margins = VectorAssembler(inputCols=["margin"], outputCol="__mv").transform(margins) \
            .drop("prediction", "rawPrediction", "features")
        calibrator = LogisticRegression(featuresCol="__mv", regParam=0.0).fit(margins)
    return FittedModel(prep, fitted, kind, calibrator, log_target)


def out_of_fold_scores(train: DataFrame, key: str, label: str, numeric, categorical, model: str,
                       fold: str, k: int, prep: Prep | None = None, **params) -> DataFrame:
    """Scores of each training row from a model fitted on the other folds (key, score).

    Preparation never looks at labels, so one ``prep`` learned on all training
    rows may be shared by the fold models without leaking any label.
    """
    linear = model in ("logistic", "ridge", "lasso", "poisson", "svm")
    prep = prep or fit_prep(train, numeric, categorical, scale=linear)
    x_all = apply_prep(prep, train.filter(F.col(label).isNotNull())).persist()
    parts = []
    for f in range(k):
        fitted = fit(None, label, numeric, categorical, model, prep=prep,
                     prepared=x_all.filter(F.col(fold) != f), **dict(params))
        parts.append(fitted.score(x_all.filter(F.col(fold) == f), prepared=True).select(key, "score"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
