"""How far the distributions of features have moved between training rows and later ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import nan_to_null, null_safe_join
from tablelab.operators.ordered import running_sums
from tablelab.session import new_folder

# Factor of the two-sample Kolmogorov-Smirnov bound at the 1 % level.
ONE_PERCENT = 1.628


def feature_drift(df: DataFrame, group: str, period: Column, numeric: list[str], text: list[str]) -> DataFrame:
    """One row per ``group``, ``period`` and feature: the shift of later rows against the group's training rows.

    ``period`` is null for training rows. ``shift`` is the largest distance of the two cumulative
    distributions for numbers, and of any value's two shares for text. Null or NaN values are gaps, which
    ``missing_shift`` compares. A null group is a group of its own.

    Rows are read once, into counts per distinct value; all distances come from these counts.
    """
    number = lambda c: nan_to_null(F.col(c).cast("double"))
    values = [F.struct(F.lit(c).alias("feature"), number(c).alias("x"), F.lit(None).cast("string").alias("t")) for c in numeric] \
        + [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("x"), F.col(c).alias("t")) for c in text]
    folder = new_folder(df.sparkSession, "drift")
    df.select(F.col(group).alias("group"), period.alias("period"), F.explode(F.array(*values)).alias("v")).select("group", "period", "v.*") \
        .groupBy("group", "period", "feature", "x", "t").agg(F.count("*").alias("n")).write.parquet(f"{folder}/counts")
    counts = df.sparkSession.read.parquet(f"{folder}/counts").withColumn("known", F.when(F.col("x").isNotNull() | F.col("t").isNotNull(), F.col("n")).otherwise(0))

    sizes = counts.groupBy("group", "period", "feature").agg(F.sum("n").alias("rows"), F.sum("known").alias("n_score"))
    train = sizes.filter("period is null").select("group", "feature", F.col("rows").alias("train_rows"), F.col("n_score").alias("n_train"))
    later = sizes.filter("period is not null")
    # training counts stand beside those of every later period of their group
    periods = later.select("group", "period").distinct()
    known = counts.filter("known > 0")
    before = null_safe_join(known.filter("period is null").drop("period"), periods, ["group"])
    both = before.select("group", "period", "feature", "x", "t", F.col("n").alias("a"), F.lit(0).cast("long").alias("b")).unionByName(
        known.filter("period is not null").select("group", "period", "feature", "x", "t", F.lit(0).cast("long").alias("a"), F.col("n").alias("b")))
    by = ["group", "period", "feature"]
    merged = both.groupBy(*by, "x", "t").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    summed = running_sums(merged, by, [F.col("x"), F.col("t")], {"upto_a": F.col("a"), "upto_b": F.col("b")}, total={"all_a": "upto_a", "all_b": "upto_b"})
    apart = lambda a, b: F.abs(F.col(a) / F.col("all_a") - F.col(b) / F.col("all_b"))
    distance = F.when(F.col("x").isNotNull(), apart("upto_a", "upto_b")).otherwise(apart("a", "b"))
    shifts = summed.filter("all_a > 0 and all_b > 0").groupBy(*by).agg(F.max(distance).alias("shift"))

    found = null_safe_join(null_safe_join(later, train, ["group", "feature"], "left"), shifts, by, "left")
    bound = ONE_PERCENT * F.sqrt((F.col("n_train") + F.col("n_score")) / (F.col("n_train") * F.col("n_score")))
    gaps = (1 - F.col("n_score") / F.col("rows")) - (1 - F.col("n_train") / F.col("train_rows"))
    return found.withColumn("n_train", F.coalesce("n_train", F.lit(0))).select(
        F.col("group").alias(group), "period", "feature", "n_train", "n_score", "shift", gaps.alias("missing_shift"),
        F.when(F.col("shift").isNotNull(), F.col("shift") > bound).alias("drifted"))
