"""Exploratory analysis: grouped statistics, distributions and association measures."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.columns import nan_to_null, null_safe_join
from tablelab.functions.stats import abs_pearson
from tablelab.operators.features import scalar_row
from tablelab.operators.ordered import exact_quantiles


def group_stats(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Rows, non-null values, mean, sample std, min, exact median and max of ``value`` per group."""
    x = nan_to_null(F.col(value).cast("double"))
    base = df.select(*by, x.alias("__x"))
    agg = base.groupBy(*by).agg(
        F.count("*").alias("n_rows"), F.count("__x").alias("n_values"), F.avg("__x").alias("mean"),
        F.stddev_samp("__x").alias("std"), F.min("__x").alias("min"), F.max("__x").alias("max"))
    med = exact_quantiles(base, by, F.col("__x"), {"median": 0.5})
    out = null_safe_join(agg, med, by, "left")
    return out.select(*by, "n_rows", "n_values", "mean", "std", "min", "median", "max")


def conditional_distribution(df: DataFrame, given: str, col: str) -> DataFrame:
    """Count and share of each ``col`` value within each ``given`` value (NULL is a value)."""
    counts = df.groupBy(given, col).agg(F.count("*").alias("n"))
    w = Window.partitionBy(given)
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def within_group_distribution(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Exact quartiles, IQR, sample variance and count of non-null values per group."""
    x = nan_to_null(F.col(value).cast("double"))
    base = df.select(*by, x.alias("__x"))
    agg = base.groupBy(*by).agg(F.count("__x").alias("n"), F.var_samp("__x").alias("variance"))
    qs = exact_quantiles(base, by, F.col("__x"), {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    out = null_safe_join(agg, qs, by, "left")
    return out.select(*by, "n", "q25", "q50", "q75", (F.col("q75") - F.col("q25")).alias("iqr"), "variance")


def validate_feature(df: DataFrame, feature, target: str, split: str) -> DataFrame:
    """Per split: coverage (non-null share), distinct values, abs(Pearson) with the target and a leak flag."""
    d = df.withColumn("__f", nan_to_null(feature.cast("double")))
    out = d.groupBy(split).agg(
        F.avg(F.col("__f").isNotNull().cast("double")).alias("coverage"),
        F.count_distinct("__f").alias("n_unique"),
        abs_pearson(F.col("__f"), F.col(target).cast("double")).alias("association"))
    return out.withColumn("leak", F.coalesce(F.col("association") > 0.95, F.lit(False)))


def crosstab(df: DataFrame, a: str, b: str) -> DataFrame:
    """Contingency counts with per-``a`` totals, per-``b`` totals and a grand total in long form."""
    return df.cube(a, b).agg(
        (F.grouping(a) == 1).alias("is_total_a"), (F.grouping(b) == 1).alias("is_total_b"),
        F.count("*").alias("n")).select(a, b, "is_total_a", "is_total_b", "n")


def equal_width_bins(df: DataFrame, cols: list[str], bins: int = 10) -> dict:
    """Per numeric column its (min, width) over ``df`` (width 0 for a constant column)."""
    stats = scalar_row(df.agg(*[F.min(nan_to_null(F.col(c).cast("double"))).alias(f"lo_{c}") for c in cols],
                              *[F.max(nan_to_null(F.col(c).cast("double"))).alias(f"hi_{c}") for c in cols]))
    return {c: (stats.get(f"lo_{c}"), stats.get(f"hi_{c}")) for c in cols}


def binned_long(df: DataFrame, numeric: list[str], categorical: list[str], keep: list[str],
                bins: int = 10) -> DataFrame:
    """Long table (keep..., feature, x) with numeric features in equal-width bins
    (max in the last bin, all bin 1 when constant) and categorical ones raw; NULL stays NULL."""
    edges = equal_width_bins(df, numeric, bins)
    parts = []
    for c in numeric:
        lo, hi = edges[c]
        x = nan_to_null(F.col(c).cast("double"))
        if lo is None or hi == lo:
            b = F.when(x.isNotNull(), F.lit(1))
        else:
            w = (hi - lo) / bins
            b = F.when(x.isNotNull(), F.least(F.floor((x - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)))
        parts.append(F.struct(F.lit(c).alias("feature"), b.cast("string").alias("x")))
    for c in categorical:
        parts.append(F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("x")))
    return df.select(*keep, F.explode(F.array(*parts)).alias("__f")).select(*keep, "__f.feature", "__f.x")


def mutual_information_long(long: DataFrame, by: list[str], y: str) -> DataFrame:
    """MI = sum p(x,y) ln(p(x,y) / (p(x) p(y))) per (by..., feature), NULL x a value of its own."""
    keys = by + ["feature"]
    return joint_information(long.groupBy(*keys, "x", y).agg(F.count("*").alias("n")), keys, y)


def joint_information(joint: DataFrame, keys: list[str], y: str) -> DataFrame:
    """MI per ``keys`` from the counts ``n`` of every pair of ``x`` and ``y``."""
    joint = joint.withColumn("__nxy", F.col("n").cast("double"))
    wx = Window.partitionBy(*[F.col(k) for k in keys], F.col("x"))
    wy = Window.partitionBy(*[F.col(k) for k in keys], F.col(y))
    wall = Window.partitionBy(*[F.col(k) for k in keys])
    j = (joint.withColumn("__nx", F.sum("__nxy").over(wx)).withColumn("__ny", F.sum("__nxy").over(wy))
         .withColumn("__n", F.sum("__nxy").over(wall)))
    term = (F.col("__nxy") / F.col("__n")) * F.log(F.col("__nxy") * F.col("__n") / (F.col("__nx") * F.col("__ny")))
    return j.groupBy(*keys).agg(F.sum(term).alias("mutual_information"))


def mutual_information(df: DataFrame, numeric: list[str], categorical: list[str], target: str,
                       bins: int = 10) -> DataFrame:
    """Mutual information (nats) between each feature and the target."""
    long = binned_long(df, numeric, categorical, [target], bins)
    return mutual_information_long(long, [], target)


def null_importance(df: DataFrame, numeric: list[str], categorical: list[str], target: str,
                    runs: int = 20, seed: int = 3, q: float = 0.9, bins: int = 10) -> DataFrame:
    """Actual MI against the ``q`` quantile of MI under ``runs`` label permutations.

    A permutation changes a feature's contingency table with the target, not its
    margins, and the tables of random permutations follow the multivariate
    hypergeometric distribution. So tables are drawn from the margins, and the
    rows are read once, to count.
    """
    joint = binned_long(df, numeric, categorical, [target], bins).groupBy("feature", "x", target).agg(F.count("*").alias("n")).checkpoint()
    actual = joint_information(joint, ["feature"], target)
    classes = [r.n for r in df.groupBy(target).agg(F.count("*").alias("n")).orderBy(target).collect()]
    margins = joint.groupBy("feature", "x").agg(F.sum("n").alias("n"))
    p = exact_quantiles(shuffled_information(margins, classes, runs, seed), ["feature"], F.col("mutual_information"), {"null_p90": q})
    out = actual.join(p, "feature", "left")
    return out.select("feature", F.col("mutual_information").alias("actual_mi"), "null_p90",
                      F.coalesce(F.col("mutual_information") > F.col("null_p90"), F.lit(False)).alias("keep"))


def shuffled_information(margins: DataFrame, classes: list[int], runs: int, seed: int) -> DataFrame:
    """(``feature``, ``run``, ``mutual_information``) of random tables with the margins (``feature``, ``x``, ``n``) and ``classes``.

    Values of a feature are drawn one after the other from what the earlier ones
    left, so a task holds a few numbers per run, however many values there are.
    """
    total = sum(classes)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, done = None, []
        for batch in batches:
            for feature, n in zip(batch.column("feature").to_pylist(), batch.column("n").to_pylist()):
                if feature != last:
                    last, rng = feature, np.random.default_rng([seed, zlib.crc32(feature.encode())])
                    left, found = np.tile(np.array(classes, np.int64), (runs, 1)), np.zeros(runs)
                    done.append((feature, found))
                open_ = np.full(runs, n)
                for y, size in enumerate(classes):
                    taken = _hypergeometric(rng, left[:, y].copy(), left[:, y + 1:].sum(axis=1), open_)
                    found += np.where(taken > 0, taken / total * np.log(np.maximum(taken, 1) / n * total / size), 0.0)
                    left[:, y] -= taken
                    open_ = open_ - taken
        for feature, found in done:
            yield pa.RecordBatch.from_arrays([pa.array([feature] * runs), pa.array(np.arange(1, runs + 1)), pa.array(found)], ["feature", "run", "mutual_information"])

    return margins.repartition("feature").sortWithinPartitions("feature", "x").select("feature", "n") \
        .mapInArrow(draw, "feature string, run long, mutual_information double")


def _hypergeometric(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """How many of ``sample`` rows are good. Beyond NumPy's limit of 10**9 rows, a normal draw with the same mean and variance."""
    if max(good.max(), bad.max()) < 10 ** 9:
        return rng.hypergeometric(good, bad, sample)
    rows = (good + bad).astype(float)
    share, rest = good / np.maximum(rows, 1), rows - sample
    spread = np.sqrt(np.maximum(sample * share * (1 - share) * rest / np.maximum(rows - 1, 1), 0))
    return np.clip(np.rint(rng.normal(sample * share, spread)), np.maximum(sample - bad, 0), np.minimum(good, sample)).astype(np.int64)
