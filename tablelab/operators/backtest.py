"""Backtests of a logistic model: fitted on all periods up to one, scored on the next, for every period.

Fitting each fold on its own would read the earlier periods again for every
fold. Here the preparation of all folds comes from one table of value counts per
period, and all folds take each Newton step in one pass over the rows: a row adds
to the sums of every fold that it trains. The passes therefore don't grow with
the number of periods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import nan_to_null
from tablelab.operators.features import lookup_table
from tablelab.operators.ordered import exact_quantiles, running_sums
from tablelab.session import new_folder


class Folds:
    """What each fold learned about the columns: arrays of folds by columns."""

    def __init__(self, folds: int, numeric: int, categorical: int):
        self.medians, self.means = np.zeros((folds, numeric)), np.zeros((folds, numeric))
        self.spreads = np.ones((folds, numeric))
        self.modes = np.zeros((folds, categorical))

    def features(self, fold: int, x: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """A leading 1, the filled and scaled numbers, and the filled codes of rows for one fold."""
        filled = np.where(np.isnan(x), self.medians[fold], x)
        coded = np.where(np.isnan(codes[:, :, fold]), self.modes[fold], codes[:, :, fold])
        return np.hstack([np.ones((len(x), 1)), (filled - self.means[fold]) / self.spreads[fold], coded])


def prepare_folds(rows: DataFrame, periods: int, label: str, numeric: list[str], categorical: list[str]) -> tuple[DataFrame, Folds]:
    """Stored rows with ``x`` (numbers) and ``codes`` (each category's code in every fold), and what the folds learned.

    ``rows`` has ``period`` from 1; fold f (from 0) learns from periods up to f + 1.
    """
    spark, folder, folds = rows.sparkSession, new_folder(rows.sparkSession, "backtests"), periods - 1
    number = {c: nan_to_null(F.col(c).cast("double")) for c in numeric}
    values = [F.struct(F.lit(i).alias("place"), x.alias("x"), F.lit(None).cast("string").alias("t")) for i, x in enumerate(number.values())] \
        + [F.struct(F.lit(len(numeric) + i).alias("place"), F.lit(None).cast("double").alias("x"), F.col(c).alias("t")) for i, c in enumerate(categorical)]
    rows.select("period", F.explode(F.array(*values)).alias("v")).groupBy("period", "v.place", "v.x", "v.t").agg(F.count("*").alias("n")) \
        .write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts").filter(F.col("period") <= folds)
    merged = counts.select(F.explode(F.sequence("period", F.lit(folds))).alias("fold"), "place", "x", "t", "n") \
        .groupBy("fold", "place", "x", "t").agg(F.sum("n").alias("n")).checkpoint()

    learned, numbers = Folds(folds, len(numeric), len(categorical)), merged.filter(F.col("place") < len(numeric))
    medians = exact_quantiles(numbers, ["fold", "place"], F.col("x"), {"median": 0.5}, times=F.col("n")).checkpoint()
    # moments around the median, which keeps them exact for constant columns and stable for others
    gap = F.coalesce("x", "median") - F.col("median")
    moments = numbers.join(F.broadcast(medians), ["fold", "place"]).groupBy("fold", "place", "median") \
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * gap).alias("first"), F.sum(F.col("n") * gap * gap).alias("second"))
    for r in moments.collect():  # one row per fold and column
        at, mean = (r.fold - 1, r.place), r.first / r.n
        learned.medians[at], learned.means[at] = r.median, r.median + mean
        learned.spreads[at] = np.sqrt(max(r.second / r.n - mean * mean, 0)) or 1.0

    # a value's code in a fold is the number of smaller values that the fold has seen
    seen = counts.filter("t is not null").groupBy("place", "t").agg(F.min("period").alias("first"))
    ranks = running_sums(seen, ["place"], [F.col("t")], {f"upto_{f}": F.when(F.col("first") <= f, 1).otherwise(0) for f in range(1, periods)})
    code = [F.when(F.col("first") <= f, F.col(f"upto_{f}") - 1).otherwise(-1).cast("double") for f in range(1, periods)]
    ranks = ranks.select("place", "t", F.array(*code).alias("codes")).checkpoint()
    top = merged.filter("t is not null").groupBy("fold", "place").agg(F.min(F.struct(-F.col("n"), "t")).alias("top")).select("fold", "place", F.col("top.t").alias("t"))
    for r in top.join(ranks, ["place", "t"]).select("fold", "place", F.get("codes", F.col("fold") - 1).alias("code")).collect():
        learned.modes[r.fold - 1, r.place - len(numeric)] = r.code

    unseen, coded = F.array_repeat(F.lit(-1.0), folds), rows
    for i, c in enumerate(categorical):
        own = lookup_table(ranks.filter(F.col("place") == len(numeric) + i).select(F.col("t").alias(f"__t{i}"), F.col("codes").alias(f"__c{i}")))
        coded = coded.join(own, F.col(c) == F.col(f"__t{i}"), "left").withColumn(
            f"__c{i}", F.when(F.col(c).isNull(), F.array_repeat(F.lit(None).cast("double"), folds)).otherwise(F.coalesce(f"__c{i}", unseen))).drop(f"__t{i}")
    coded.select("*", F.col(label).cast("double").alias("label"), F.array(*number.values()).alias("x"),
                 F.concat(*(F.col(f"__c{i}") for i in range(len(categorical)))).alias("codes")) \
        .drop(*(f"__c{i}" for i in range(len(categorical)))).write.parquet(f"{folder}/rows")
    return spark.read.parquet(f"{folder}/rows"), learned


def _arrays(batch: pa.RecordBatch, learned: Folds) -> tuple[np.ndarray, np.ndarray]:
    (folds, numeric), categorical = learned.means.shape, learned.modes.shape[1]
    x, codes = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(float) for c in ("x", "codes"))
    return x.reshape(-1, numeric), codes.reshape(-1, categorical, folds)


def _probability(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


def fit_folds(rows: DataFrame, learned: Folds, penalty: float = 1.0, steps: int = 30, tol: float = 1e-10) -> np.ndarray:
    """Weights of every fold, intercept first: the exact minimum of the summed log loss plus penalty / 2 |w|^2."""
    folds, p = len(learned.means), 1 + learned.means.shape[1] + learned.modes.shape[1]
    ridge = np.full(p, penalty)
    ridge[0] = 0.0

    def sums(weights: np.ndarray, busy: list[int]) -> dict[int, np.ndarray]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((folds, 1 + p + p * p))
            for batch in batches:
                (x, codes), period, y = _arrays(batch, learned), batch.column("period").to_numpy(), batch.column("label").to_numpy()
                for f in busy:
                    own = period <= f + 1
                    z = learned.features(f, x[own], codes[own])
                    margin = z @ weights[f]
                    chance = _probability(margin)
                    loss = np.logaddexp(0, margin).sum() - margin @ y[own]
                    total[f] += np.concatenate(([loss], z.T @ (chance - y[own]), ((z.T * (chance * (1 - chance))) @ z).ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

        found = np.zeros(folds * (1 + p + p * p))
        for r in rows.select("period", "label", "x", "codes").mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
            found[r.place] = r.value
        return dict(enumerate(found.reshape(folds, -1)))

    weights, best, size = np.zeros((folds, p)), np.full(folds, np.inf), np.ones(folds)
    base, step, busy = weights.copy(), np.zeros((folds, p)), list(range(folds))
    for _ in range(steps):
        found = sums(weights, busy)
        for f in list(busy):
            loss = found[f][0] + ridge @ weights[f] ** 2 / 2
            if loss > best[f] + 1e-9 * abs(best[f]):  # too far: half the last step
                size[f] /= 2
            else:
                best[f], base[f], size[f] = loss, weights[f], 1.0
                gradient = found[f][1:p + 1] + ridge * weights[f]
                step[f] = -np.linalg.lstsq(found[f][p + 1:].reshape(p, p) + np.diag(ridge), gradient, rcond=None)[0]
                if -(gradient @ step[f]) <= tol * max(loss, 1e-9):
                    busy.remove(f)
                    continue
            weights[f] = base[f] + size[f] * step[f]
        if not busy:
            break
    return weights


def backtest_scores(rows: DataFrame, periods: int, label: str, numeric: list[str], categorical: list[str], keep: list[str]) -> DataFrame:
    """``fold`` (from 1), ``keep``, ``label`` and ``score`` of every row after the first period, scored by the fold before it."""
    stored, learned = prepare_folds(rows, periods, label, numeric, categorical)
    weights = fit_folds(stored, learned)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (x, codes), period = _arrays(batch, learned), batch.column("period").to_numpy()
            found = np.zeros(len(period))
            for f in np.unique(period) - 2:
                own = period == f + 2
                found[own] = _probability(learned.features(f, x[own], codes[own]) @ weights[f])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in [*keep, "label"]), pa.array(period - 1), pa.array(found)], [*keep, "label", "fold", "score"])

    later = stored.filter("period > 1").select(*keep, "label", F.col("period").cast("int").alias("period"), "x", "codes")
    schema = later.select(*keep, "label", F.col("period").alias("fold"), F.lit(0.0).alias("score")).schema
    return later.mapInArrow(score, schema)
