"""Column profiling: semantic types, missingness, cardinality, spread,
association with the target and usability flags.

All per-column statistics of a table come from a fixed number of passes
(one wide aggregate, one long (column, value) aggregate for cardinality and
the correlation ratio), never a job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelab.functions.columns import nan_to_null, seeded_hash
from tablelab.functions.stats import abs_pearson, sample_kurtosis, sample_skewness
from tablelab.operators.errors import top_k
from tablelab.operators.features import scalar_row
from tablelab.operators.ordered import exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
TEXT_TYPES = (T.StringType, T.VarcharType, T.CharType)

# Thresholds of the usability flags (all strict).
HIGH_MISSING = 0.30
ID_LIKE_RATIO = 0.9
LEAK_ASSOCIATION = 0.95
HEAVY_SKEW = 1.5


def _value(df: DataFrame, c: str):
    dt = df.schema[c].dataType
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return nan_to_null(F.col(_q(c)))
    return F.col(_q(c))


def _q(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def column_types(df: DataFrame, columns: list[str] | None = None) -> dict[str, str]:
    """Semantic type per column: boolean, datetime, numeric, id-like or categorical.

    Boolean storage, or numeric values that are all 0 or 1 (all-NULL
    included), is boolean; timestamps and dates are datetime; other numbers
    are numeric; other columns are id-like when distinct non-null values
    exceed 0.9 of rows, else categorical. Nested and binary columns are
    ``other``.
    """
    cols = columns or df.columns
    checks = [F.count("*").alias("__rows")]
    for i, c in enumerate(cols):
        dt = df.schema[c].dataType
        if isinstance(dt, NUMERIC_TYPES):
            v = _value(df, c)
            checks.append(F.count_if(v.isNotNull() & ~v.isin(0, 1)).alias(f"n01_{i}"))
        elif isinstance(dt, TEXT_TYPES):
            checks.append(F.count_distinct(F.col(_q(c))).alias(f"nd_{i}"))
    stats = scalar_row(df.agg(*checks))
    rows = stats["__rows"]
    out = {}
    for i, c in enumerate(cols):
        dt = df.schema[c].dataType
        if isinstance(dt, T.BooleanType):
            out[c] = "boolean"
        elif isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            out[c] = "datetime"
        elif isinstance(dt, NUMERIC_TYPES):
            out[c] = "boolean" if stats[f"n01_{i}"] == 0 else "numeric"
        elif isinstance(dt, TEXT_TYPES):
            out[c] = "id-like" if rows and stats[f"nd_{i}"] / rows > ID_LIKE_RATIO else "categorical"
        else:
            out[c] = "other"
    return out


def profile_columns(df: DataFrame, target: str | None, key: str | None = None, task: str = "binary_classification",
                    types: dict | None = None) -> DataFrame:
    """One row per column (key and target left out) with type, missing fraction,
    distinct count, skewness, target association and flags.

    Types and per-column statistics come from two wide aggregates (moments and
    counts, then distinct counts); the correlation ratio of non-numeric columns
    adds one grouped pass. Without a target there are no association and leak columns.
    """
    spark = df.sparkSession
    cols = [c for c in df.columns if c not in (target, key)]
    y = nan_to_null(F.col(_q(target)).cast("double")) if target else None
    aggs = [F.count("*").alias("__rows")]
    distinct = []
    for i, c in enumerate(cols):
        dt = df.schema[c].dataType
        v = _value(df, c)
        aggs.append(F.count_if(v.isNull()).alias(f"miss_{i}"))
        distinct.append(F.count_distinct(v).alias(f"nu_{i}"))
        if isinstance(dt, NUMERIC_TYPES):
            aggs.append(F.count_if(v.isNotNull() & ~v.isin(0, 1)).alias(f"n01_{i}"))
            aggs.append(sample_skewness(v.cast("double")).alias(f"sk_{i}"))
        if isinstance(dt, NUMERIC_TYPES + (T.BooleanType,)) and target and task != "other":
            aggs.append(abs_pearson(v.cast("double"), y).alias(f"r_{i}"))
    # Distinct counts run as their own aggregate: mixed with the moments, Spark
    # would copy every row once per distinct column and carry all moment inputs along.
    stats = {**scalar_row(df.agg(*aggs)), **scalar_row(df.agg(*distinct))}
    rows = stats["__rows"]
    if types is None:
        types = {}
        for i, c in enumerate(cols):
            dt = df.schema[c].dataType
            if isinstance(dt, T.BooleanType):
                types[c] = "boolean"
            elif isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
                types[c] = "datetime"
            elif isinstance(dt, NUMERIC_TYPES):
                types[c] = "boolean" if stats[f"n01_{i}"] == 0 else "numeric"
            elif isinstance(dt, TEXT_TYPES):
                types[c] = "id-like" if rows and stats[f"nu_{i}"] / rows > ID_LIKE_RATIO else "categorical"
            else:
                types[c] = "other"
    eta_cols = [c for c in cols if types[c] in ("categorical", "id-like", "datetime")]
    etas = correlation_ratios(df, eta_cols, target) if eta_cols and target else {}
    out = []
    for i, c in enumerate(cols):
        t = types[c]
        mf = stats[f"miss_{i}"] / rows if rows else 0.0
        nu = stats[f"nu_{i}"]
        assoc = stats.get(f"r_{i}") if t in ("numeric", "boolean") else etas.get(c)
        out.append((c, t, float(mf), int(nu), stats.get(f"sk_{i}") if t == "numeric" else None,
                    assoc, mf > HIGH_MISSING, t == "id-like",
                    bool(t in ("numeric", "boolean") and assoc is not None and assoc > LEAK_ASSOCIATION),
                    bool(t == "categorical" and 2 < nu < rows / 2)))
    schema = ("column_name string, semantic_type string, missing_fraction double, n_unique bigint, "
              "skewness double, target_association double, high_missing boolean, likely_id boolean, "
              "leak boolean, grouping_key boolean")
    found = spark.createDataFrame(out, schema)
    return found if target else found.drop("target_association", "leak")


def correlation_ratios(df: DataFrame, cols: list[str], target: str) -> dict[str, float]:
    """Correlation ratio (eta) of each column with a numeric target.

    eta = sqrt(sum n_g (mean_g - mean)^2 / sum (y - mean)^2) over rows with a
    target; rows whose feature is NULL belong to no group but still count in
    the overall mean and the total sum of squares. 0.0 with fewer than two
    groups or a constant target.
    """
    y = nan_to_null(F.col(_q(target)).cast("double"))
    d = df.select(y.alias("__y"), *[F.col(_q(c)).alias(f"c{i}") for i, c in enumerate(cols)]) \
        .filter(F.col("__y").isNotNull())
    # rounding can leave a constant target with a tiny spread
    spread = F.when(F.min("__y") < F.max("__y"), F.var_pop("__y") * F.count("*"))
    tot = scalar_row(d.agg(F.avg("__y").alias("m"), spread.alias("sst")))
    mean, sst = tot.get("m"), tot.get("sst")
    if mean is None:
        return {c: None for c in cols}
    long = d.select("__y", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("string").alias("v"))
        for i, c in enumerate(cols)])).alias("__c")).select("__y", "__c.column_name", "__c.v")
    groups = long.filter(F.col("v").isNotNull()).groupBy("column_name", "v").agg(
        F.count("*").alias("n"), F.avg("__y").alias("m"))
    res = groups.groupBy("column_name").agg(
        F.count("*").alias("g"), F.sum(F.col("n") * F.pow(F.col("m") - F.lit(mean), 2)).alias("ssb")).collect()
    out = {c: 0.0 for c in cols}
    for r in res:
        if r["g"] >= 2 and sst and sst > 0:
            out[r["column_name"]] = float(min(1.0, (r["ssb"] / sst)) ** 0.5)
    return out


def class_distribution(df: DataFrame, target: str) -> DataFrame:
    """Count per non-null class and the imbalance ratio (largest / smallest; 1.0 under two classes)."""
    counts = df.filter(F.col(target).isNotNull()).groupBy(target).agg(F.count("*").alias("n"))
    ext = scalar_row(counts.agg(F.max("n").alias("hi"), F.min("n").alias("lo"), F.count("*").alias("k")))
    ratio = float(ext["hi"]) / ext["lo"] if ext.get("k", 0) >= 2 else 1.0
    return counts.withColumn("imbalance_ratio", F.lit(ratio))


def numeric_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """n, min, max, mean, exact median, sample std, q25 and q75 per column (NaN as NULL)."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(_q(c)).cast("double")).alias("v"))
        for c in cols])).alias("__c")).select("__c.column_name", "__c.v")
    m = long.groupBy("column_name").agg(
        F.count("v").alias("n"), F.min("v").alias("min"), F.max("v").alias("max"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"))
    q = exact_quantiles(long, ["column_name"], F.col("v"), {"median": 0.5, "q25": 0.25, "q75": 0.75})
    return m.join(q, "column_name", "left").select(
        "column_name", "n", "min", "max", "mean", "median", "std", "q25", "q75")


def target_stats(df: DataFrame, target: str) -> DataFrame:
    """Spread and shape of a continuous target over its non-null values."""
    y = nan_to_null(F.col(_q(target)).cast("double"))
    d = df.select(y.alias("y")).filter(F.col("y").isNotNull())
    m = d.agg(F.count("*").alias("n"), F.min("y").alias("min"), F.max("y").alias("max"),
              F.avg("y").alias("mean"), F.stddev_samp("y").alias("std"),
              sample_skewness(F.col("y")).alias("skewness"), sample_kurtosis(F.col("y")).alias("kurtosis"),
              F.avg((F.col("y") == 0).cast("double")).alias("pct_zeros"),
              F.avg((F.col("y") < 0).cast("double")).alias("pct_negative"))
    q = scalar_row(exact_quantiles(d, [], F.col("y"), {"median": 0.5, "q25": 0.25, "q75": 0.75}))
    out = m
    for name in ("median", "q25", "q75"):
        out = out.withColumn(name, F.lit(q.get(name)).cast("double"))
    return out.select("n", "min", "max", "mean", "median", "std", "q25", "q75", "skewness", "kurtosis",
                      "pct_zeros", "pct_negative",
                      F.coalesce(F.abs("skewness") > HEAVY_SKEW, F.lit(False)).alias("is_heavy_skew"))


def top_values(df: DataFrame, cols: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values (as text) per column, ties by value."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("string").alias("value")) for c in cols]))
        .alias("__c")).select("__c.column_name", "__c.value").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    return top_k(counts, ["column_name"], [F.col("n").desc(), F.col("value")], k, "rank") \
        .select("column_name", F.col("rank").cast("int"), "value", "n")


def column_samples(df: DataFrame, key: str, first_seen: list[str], drawn: list[str], k: int = 10,
                   seed: int = 42) -> DataFrame:
    """Example values per column.

    ``first_seen`` columns give their first ``k`` distinct non-null values by
    smallest key; ``drawn`` columns give ``k`` non-null values from rows picked
    by a seeded hash of the key (depending only on seed and key).
    """
    parts = []
    if first_seen:
        long = df.select(key, F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("string").alias("value"))
            for c in first_seen])).alias("__c")).select(key, "__c.column_name", "__c.value")
        firsts = long.filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
            F.min(key).alias("__first"))
        parts.append(top_k(firsts, ["column_name"], [F.col("__first"), F.col("value")], k, "position")
                     .select("column_name", "position", "value"))
    if drawn:
        long = df.select(seeded_hash(seed, key).alias("__h"), F.col(key).alias("__k"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("string").alias("value"))
            for c in drawn])).alias("__c")).select("__h", "__k", "__c.column_name", "__c.value")
        parts.append(top_k(long.filter(F.col("value").isNotNull()), ["column_name"],
                           [F.col("__h"), F.col("__k")], k, "position").select("column_name", "position", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("column_name", F.col("position").cast("int"), "value")


# Text pattern rules, in the order they are reported: (code, Java regex, share that fires it).
TEXT_PATTERNS = [
    ("name_with_title", r"(?U),\s+\w+\.", 0.5),
    ("letter_number", r"(?U)^[A-Za-z]\d", 0.5),
    ("slash_code", r"(?U)[^\W\d_]/[^\W_]", 0.3),
    ("numeric_string", r"(?U)^\d+(\.\d+)?$", 0.8),
    ("multi_word", r"(?U)\s", 0.7),
]


def text_pattern_hints(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pattern codes per text column over all its non-null values, joined by '; '.

    ``multi_word`` is reported only when no earlier code fired.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).alias("value")) for c in cols])).alias("__c")) \
        .select("__c.column_name", "__c.value").filter(F.col("value").isNotNull())
    shares = long.groupBy("column_name").agg(*[
        F.avg(F.col("value").rlike(rx).cast("double")).alias(code) for code, rx, _ in TEXT_PATTERNS])
    all_cols = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    s = all_cols.join(shares, "column_name", "left")
    fired = [F.when(F.col(code) > thr, F.lit(code)) for code, _, thr in TEXT_PATTERNS[:-1]]
    code, _, thr = TEXT_PATTERNS[-1]
    earlier = F.concat_ws("; ", *fired)
    last = F.when((earlier == "") & (F.col(code) > thr), F.lit(code))
    return s.select("column_name", F.concat_ws("; ", *fired, last).alias("hints"))
