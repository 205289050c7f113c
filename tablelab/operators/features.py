"""Feature builders. A ``(train, df, ...)`` signature learns its state from
``train`` only and applies it to ``df``, so held-out rows never shape their
own features.

Learned state is kept in one of two forms: a handful of scalars (means,
bounds, quantile edges) that are fetched to the driver and inlined as
literals, or a lookup table (per value or per group statistics) that stays a
DataFrame and is joined back; AQE decides at run time whether the lookup is
small enough to broadcast and splits hot join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.functions.columns import epoch_seconds, nan_to_null, null_safe_join, utc_date, utc_hour
from tablelab.operators.ordered import exact_quantiles, positions, previous_value, running_sums
from tablelab.session import shared_dir


def _num(c: str) -> Column:
    return nan_to_null(F.col(c).cast("double"))


def scalar_row(df: DataFrame) -> dict:
    """Fetch a one-row aggregate as a dict (per-column scalars only)."""
    row = df.first()
    return row.asDict() if row is not None else {}


# -- simple projections --------------------------------------------------------

def math_transforms(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """log, log1p and sqrt of ``col``; NULL outside each domain and for NULL input."""
    x = _num(col)
    return (df.withColumn(f"log_{prefix}", F.when(x > 0, F.log(x)))
            .withColumn(f"log1p_{prefix}", F.when(x > -1, F.log1p(x)))
            .withColumn(f"sqrt_{prefix}", F.when(x >= 0, F.sqrt(x))))


def missing_indicators(df: DataFrame, cols: list[str], suffix: str = "_missing") -> DataFrame:
    """A 0/1 flag per column, 1 when NULL (or NaN for floating columns)."""
    out = df
    for c in cols:
        dtype = df.schema[c].dataType.typeName()
        miss = F.col(c).isNull()
        if dtype in ("double", "float"):
            miss = miss | F.isnan(F.col(c))
        out = out.withColumn(f"{c}{suffix}", miss.cast("int"))
    return out


def interaction_terms(df: DataFrame, products=(), ratios=(), differences=(), crosses=(),
                      sep: str = "|") -> DataFrame:
    """Products, ratios (NULL on a zero or NULL denominator), differences and
    category crosses (NULL when either side is NULL) of column pairs.

    Each argument is a sequence of (output, left, right).
    """
    out = df
    for name, a, b in products:
        out = out.withColumn(name, F.col(a) * F.col(b))
    for name, a, b in ratios:
        out = out.withColumn(name, F.when(F.col(b) != 0, F.col(a) / F.col(b)))
    for name, a, b in differences:
        out = out.withColumn(name, F.col(a) - F.col(b))
    for name, a, b in crosses:
        out = out.withColumn(name, F.concat(F.col(a), F.lit(sep), F.col(b)))
    return out


def datetime_parts(df: DataFrame, ts: str) -> DataFrame:
    """UTC calendar parts: year, quarter, month, day, weekday (Monday 0), hour, days_to_month_end."""
    d = utc_date(ts)
    return (df.withColumn("__d", d)
            .withColumn("year", F.year("__d")).withColumn("quarter", F.quarter("__d"))
            .withColumn("month", F.month("__d")).withColumn("day", F.dayofmonth("__d"))
            .withColumn("weekday", F.weekday("__d")).withColumn("hour", utc_hour(ts))
            .withColumn("days_to_month_end", F.datediff(F.last_day("__d"), F.col("__d")))
            .drop("__d"))


def extract_text_parts(df: DataFrame, name: str, code: str, zone: str) -> DataFrame:
    """Title, first letter of a code, prefix before a slash, first and last word, word count.

    Words are runs of non-whitespace after trimming Unicode white space.
    """
    trimmed = F.regexp_replace(F.col(name), r"(?U)^\s+|\s+$", "")
    words = F.split(trimmed, r"(?U)\s+")
    has_words = F.length(trimmed) > 0
    title = F.regexp_extract(F.col(name), r"(?U), (\w+\.)", 1)
    return (df.withColumn("title", F.when(title != "", title))
            .withColumn("store_letter", F.substring(F.col(code), 1, 1))
            .withColumn("zone_prefix", F.when(F.instr(F.col(zone), "/") > 0,
                                              F.substring_index(F.col(zone), "/", 1)))
            .withColumn("first_word", F.when(has_words, F.element_at(words, 1)))
            .withColumn("last_word", F.when(has_words, F.element_at(words, -1)))
            .withColumn("word_count", F.when(has_words, F.size(words)).otherwise(F.lit(0)).cast("int")))


def cast_text_number(c: Column, integral: bool = False) -> Column:
    """Whole-text decimal numbers as numbers, anything else NULL (e.g. 'n/a')."""
    t = F.trim(c)
    if integral:
        return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))


def cast_columns(df: DataFrame, employees: str, store_code: str, zone: str) -> DataFrame:
    """Typed versions of text-coded account fields; unparseable values become NULL."""
    store_digits = F.substring(F.col(store_code), 2, 1 << 20)
    zone_digits = F.when(F.instr(F.col(zone), "/") > 0,
                         F.substring(F.col(zone), F.instr(F.col(zone), "/") + 1, 1 << 20))
    return (df.withColumn("employees", cast_text_number(F.col(employees)))
            .withColumn("store_number", F.when(store_digits.rlike(r"^[0-9]+$"), store_digits.try_cast("bigint")))
            .withColumn("zone_number", F.when(zone_digits.rlike(r"^[0-9]+$"), zone_digits.try_cast("bigint"))))


# -- learned scalars -------------------------------------------------------------

def standard_scale(train: DataFrame, df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - mean) / population std from training values; the std of a constant column counts as 1."""
    stats = scalar_row(train.agg(*[F.avg(_num(c)).alias(f"m_{c}") for c in cols],
                                 *[F.when(F.min(_num(c)) < F.max(_num(c)), F.stddev_pop(_num(c))).alias(f"s_{c}") for c in cols]))
    out = df
    for c in cols:
        m, s = stats.get(f"m_{c}"), stats.get(f"s_{c}")
        s = 1.0 if (s is None or s == 0) else s
        out = out.withColumn(c, (_num(c) - F.lit(m)) / F.lit(s))
    return out


def column_quantiles(train: DataFrame, cols: list[str], qs: dict[str, float], times: str | None = None) -> dict:
    """Exact training quantiles of several columns in one pass: {(col, name): value}; each row counts ``times`` times."""
    n = F.lit(1).cast("bigint") if times is None else F.col(times)
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _num(c).alias("v")) for c in cols])).alias("__c"), n.alias("__times"))
    long = long.select("__c.column_name", "__c.v", "__times")
    rows = exact_quantiles(long, ["column_name"], F.col("v"), qs, times=F.col("__times")).collect()
    out = {}
    for r in rows:
        for k in qs:
            out[(r["column_name"], k)] = r[k]
    return out


def robust_scale(train: DataFrame, df: DataFrame, cols: list[str]) -> DataFrame:
    """(x - median) / IQR from training values; an IQR of 0 counts as 1."""
    q = column_quantiles(train, cols, {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    out = df
    for c in cols:
        med = q.get((c, "q50"))
        iqr = None if med is None else q[(c, "q75")] - q[(c, "q25")]
        iqr = 1.0 if (iqr is None or iqr == 0) else iqr
        out = out.withColumn(c, (_num(c) - F.lit(med).cast("double")) / F.lit(iqr))
    return out


def impute_median(train: DataFrame, df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULL/NaN with the training median (mean of the two middle values)."""
    q = column_quantiles(train, cols, {"q50": 0.5})
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(_num(c), F.lit(q.get((c, "q50"))).cast("double")))
    return out


def training_mode(train: DataFrame, c: str):
    """Most frequent non-null training value, ties to the smallest."""
    top = (train.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count("*").alias("__n"))
           .orderBy(F.col("__n").desc(), F.col(c).asc()).limit(1).collect())
    return top[0][c] if top else None


def impute_mode(train: DataFrame, df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULL with the most frequent training value (ties to the smallest)."""
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(training_mode(train, c))))
    return out


def bin_numeric(train: DataFrame, df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bin (1..bins, clamped) and quantile bin (1 + edges passed) from training edges."""
    mm = scalar_row(train.agg(F.min(_num(col)).alias("lo"), F.max(_num(col)).alias("hi")))
    lo, hi = mm.get("lo"), mm.get("hi")
    qs = {f"e{i}": i / bins for i in range(1, bins)}
    edges = column_quantiles(train, [col], qs)
    x = _num(col)
    if lo is None:
        width = F.lit(None).cast("int")
    elif hi == lo:
        width = F.when(x.isNotNull(), F.lit(1))
    else:
        w = (hi - lo) / bins
        width = F.when(x.isNotNull(), F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(w)) + 1, F.lit(1)), F.lit(bins)))
    passed = [F.when(x >= F.lit(edges[(col, f"e{i}")]), 1).otherwise(0)
              for i in range(1, bins) if edges.get((col, f"e{i}")) is not None]
    qbin = F.when(x.isNotNull(), 1 + sum(passed[1:], passed[0]) if passed else F.lit(1))
    return df.withColumn("width_bin", width.cast("int")).withColumn("quantile_bin", qbin.cast("int"))


def iqr_bounds(train: DataFrame, col: str, k: float = 1.5) -> tuple:
    q = column_quantiles(train, [col], {"q25": 0.25, "q75": 0.75})
    q1, q3 = q.get((col, "q25")), q.get((col, "q75"))
    if q1 is None:
        return None, None
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def handle_outliers(train: DataFrame, df: DataFrame, col: str, action: str = "clip", k: float = 1.5) -> DataFrame:
    """Clip, flag or drop values beyond q1 - k IQR and q3 + k IQR of training values.

    ``clip`` adds ``clipped_<col>`` and ``is_outlier``; ``flag`` only the flag;
    ``drop`` removes flagged rows. NULLs stay NULL with a NULL flag.
    """
    lo, hi = iqr_bounds(train, col, k)
    x = _num(col)
    flag = F.when(x.isNotNull(), (x < F.lit(lo)) | (x > F.lit(hi)))
    out = df.withColumn("is_outlier", flag)
    if action == "drop":
        return out.filter(~F.coalesce(F.col("is_outlier"), F.lit(False))).drop("is_outlier")
    if action == "clip":
        out = out.withColumn(f"clipped_{col}", F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi))))
    return out


# -- learned lookup tables ---------------------------------------------------------

def ordinal_encode(train: DataFrame, df: DataFrame, cols: list[str], suffix: str = "_code") -> DataFrame:
    """Zero-based codes in ascending (binary) order of distinct training values.

    Unseen values get -1 and NULL stays NULL. The dictionary is a DataFrame
    built with distributed positions, so a high-cardinality column is never
    sorted in one task.
    """
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("__c"))
    vocab = long.select("__c.column_name", "__c.value").filter(F.col("value").isNotNull()).distinct()
    vocab = positions(vocab, ["column_name"], [F.col("value")], "__pos")
    out = df
    for c in cols:
        d = vocab.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"__v_{c}"), (F.col("__pos") - 1).cast("int").alias(f"{c}{suffix}"))
        out = out.join(d, F.col(c).cast("string") == F.col(f"__v_{c}"), "left").drop(f"__v_{c}")
        out = out.withColumn(f"{c}{suffix}", F.when(F.col(c).isNull(), F.lit(None).cast("int"))
                             .otherwise(F.coalesce(F.col(f"{c}{suffix}"), F.lit(-1))))
    return out


def frequency_encode(train: DataFrame, df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Training count and share of each value; unseen values 0 and 0.0, NULL stays NULL."""
    counts = train.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias(f"{prefix}_count"))
    total = scalar_row(train.agg(F.count(col).alias("n"))).get("n") or 0
    out = df.join(counts, col, "left")
    cnt = F.when(F.col(col).isNull(), F.lit(None).cast("bigint")).otherwise(F.coalesce(F.col(f"{prefix}_count"), F.lit(0)))
    out = out.withColumn(f"{prefix}_count", cnt)
    share = F.col(f"{prefix}_count") / F.lit(total) if total else F.lit(0.0)
    return out.withColumn(f"{prefix}_share", F.when(F.col(col).isNotNull(), share.cast("double")))


def group_aggregates(train: DataFrame, df: DataFrame, by: list[str], value: str, prefix: str = "") -> DataFrame:
    """Per-group count, mean, sample std, min and max of training values attached to rows.

    Groups without training rows get a count of 0 and NULL statistics.
    """
    x = _num(value)
    stats = train.groupBy(*by).agg(
        F.count("*").alias(f"{prefix}n_orders"), F.avg(x).alias(f"{prefix}mean_{value}"),
        F.stddev_samp(x).alias(f"{prefix}std_{value}"), F.min(x).alias(f"{prefix}min_{value}"),
        F.max(x).alias(f"{prefix}max_{value}"))
    out = df.join(stats, by, "left")
    return out.withColumn(f"{prefix}n_orders", F.coalesce(F.col(f"{prefix}n_orders"), F.lit(0)))


def group_relative(train: DataFrame, df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Value relative to its group's training statistics: ratio to mean,
    difference from the (exact, interpolated) median, and z-score (NULL in a
    group whose values are all equal)."""
    x = _num(value)
    moments = train.groupBy(*by).agg(F.avg(x).alias("__mean"), F.when(F.min(x) < F.max(x), F.stddev_samp(x)).alias("__std"))
    med = exact_quantiles(train, by, x, {"__median": 0.5})
    stats = moments.join(med, by, "left")
    out = df.join(stats, by, "left")
    return (out.withColumn("ratio_to_mean", F.when(F.col("__mean") != 0, x / F.col("__mean")))
            .withColumn("diff_to_median", x - F.col("__median"))
            .withColumn("zscore", F.when(F.col("__std") != 0, (x - F.col("__mean")) / F.col("__std")))
            .drop("__mean", "__std", "__median"))


def lookup_table(table: DataFrame, most_rows: int = 10_000) -> DataFrame:
    """An aggregated lookup, stored once and broadcast if it has at most ``most_rows`` rows.

    Joining on a column of a few values then does not shuffle the large side
    by them; a larger lookup is joined by shuffle.
    """
    shared_dir(table.sparkSession)
    stored = table.checkpoint()
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def target_encode(train: DataFrame, applied: DataFrame, cols: list[str], target: str, fold: str,
                  m: float = 10.0, suffix: str = "_te") -> tuple[DataFrame, DataFrame]:
    """Smoothed target mean (sum + m prior) / (n + m) per value.

    Training rows are encoded from the other folds only (prior included), so
    a row's own label never reaches its own encoding; applied rows use all
    training rows. Unseen and NULL values get the prior. Returns the encoded
    (train, applied) pair.
    """
    y = F.col(target).cast("double")
    fold_tot = lookup_table(train.groupBy(fold).agg(F.sum(y).alias("__Sf"), F.count("*").alias("__Nf")))
    grand = scalar_row(train.agg(F.sum(y).alias("S"), F.count("*").alias("N")))
    S, N = grand.get("S") or 0.0, grand.get("N") or 0
    prior_all = (S / N) if N else None
    tr = train.join(fold_tot, fold, "left").withColumn(
        "__prior", F.when(F.lit(N) - F.col("__Nf") > 0, (F.lit(S) - F.col("__Sf")) / (F.lit(N) - F.col("__Nf"))))
    ap = applied.withColumn("__prior", F.lit(prior_all).cast("double"))
    for c in cols:
        vf = lookup_table(train.filter(F.col(c).isNotNull()).groupBy(c, fold).agg(
            F.sum(y).alias("__svf"), F.count("*").alias("__nvf")))
        v = lookup_table(vf.groupBy(c).agg(F.sum("__svf").alias("__sv"), F.sum("__nvf").alias("__nv")))
        tr = tr.join(v, c, "left").join(vf, [c, fold], "left")
        s = F.coalesce(F.col("__sv"), F.lit(0.0)) - F.coalesce(F.col("__svf"), F.lit(0.0))
        n = F.coalesce(F.col("__nv"), F.lit(0)) - F.coalesce(F.col("__nvf"), F.lit(0))
        tr = tr.withColumn(f"{c}{suffix}", F.when(F.col(c).isNull() | (n == 0), F.col("__prior"))
                           .otherwise((s + m * F.col("__prior")) / (n + m)))
        tr = tr.drop("__sv", "__nv", "__svf", "__nvf")
        ap = ap.join(v, c, "left")
        ap = ap.withColumn(f"{c}{suffix}", F.when(F.col(c).isNull() | F.col("__nv").isNull(), F.col("__prior"))
                           .otherwise((F.col("__sv") + m * F.col("__prior")) / (F.col("__nv") + m)))
        ap = ap.drop("__sv", "__nv")
    return tr.drop("__prior", "__Sf", "__Nf"), ap.drop("__prior")


def category_pair_stats(train: DataFrame, df: DataFrame, a: str, b: str) -> DataFrame:
    """Training pair count, share of the pair within ``a``, and distinct ``b`` per ``a``.

    Unseen pairs get 0 and 0.0 with the ``a`` statistics (0 if ``a`` is
    unseen); rows with a NULL side get NULLs.
    """
    t = train.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = t.groupBy(a, b).agg(F.count("*").alias("pair_count"))
    per_a = pairs.groupBy(a).agg(F.sum("pair_count").alias("__a_n"), F.count("*").alias("regions_per_segment"))
    out = df.join(pairs, [a, b], "left").join(per_a, a, "left")
    null_side = F.col(a).isNull() | F.col(b).isNull()
    pc = F.coalesce(F.col("pair_count"), F.lit(0))
    return (out.withColumn("pair_count", F.when(~null_side, pc))
            .withColumn("pair_share", F.when(~null_side, F.coalesce(pc / F.col("__a_n"), F.lit(0.0))))
            .withColumn("regions_per_segment", F.when(~null_side, F.coalesce(F.col("regions_per_segment"), F.lit(0))))
            .drop("__a_n"))


# -- ordered features ----------------------------------------------------------

def time_position(df: DataFrame, by: list[str], ts: str, key: str) -> DataFrame:
    """Position in the group by (ts, key), seconds since the group's first and previous row."""
    order = [F.col(ts), F.col(key)]
    prev = previous_value(df, by, order, "__prev_ts", position="position")
    first = df.groupBy(*by).agg(F.min(ts).alias("__first_ts"))
    out = prev.join(first, by, "left")
    return (out.withColumn("seconds_since_first", epoch_seconds(ts) - epoch_seconds("__first_ts"))
            .withColumn("seconds_since_previous", epoch_seconds(ts) - epoch_seconds("__prev_ts"))
            .drop("__prev_ts", "__first_ts"))


def sessions(df: DataFrame, by: list[str], ts: str, key: str, gap_seconds: float) -> DataFrame:
    """Session number per group: a new session at the first row and after a gap
    strictly greater than ``gap_seconds`` (rows ordered by ts, then key)."""
    order = [F.col(ts), F.col(key)]
    prev = previous_value(df, by, order, "__prev_ts", position="__pos")
    starts = prev.withColumn("__start", F.when(
        F.col("__prev_ts").isNull() | ((epoch_seconds(ts) - epoch_seconds("__prev_ts")) > gap_seconds), 1)
        .otherwise(0).cast("bigint"))
    out = running_sums(starts, by, [F.col("__pos")], {"session_no": F.col("__start")})
    return out.drop("__prev_ts", "__start", "__pos")
