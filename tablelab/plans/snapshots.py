"""Jobs over the churn modelling table (``account_snapshots``) and the account master.

The modelling table has one row per account and month end. Its labels are
``churned`` (0/1) and ``next_month_spend``; the latest month is mostly
unlabelled. Training rows are snapshots before 2022-06-01 unless a job says
otherwise.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.columns import nan_to_null, utc_date, utc_ts
from tablelab.operators import eda, features, profile, splits, timeseries
from tablelab.sources.tables import read_table

TRAIN_END = datetime(2022, 6, 1, tzinfo=timezone.utc)
KEY = "snapshot_id"
TARGET = "churned"


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_snapshots")


def _is_train():
    return F.col("snapshot_at") < utc_ts(TRAIN_END)


def _labelled(spark, data_dir):
    return snapshots(spark, data_dir).filter(F.col(TARGET).isNotNull())


# -- profiling ----------------------------------------------------------------

def profile_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per column of the modelling table for the churn target, saved as a JSON report."""
    from tablelab.plans.reports import save_profile_report
    df = snapshots(spark, data_dir)
    prof = profile.profile_columns(df, TARGET, KEY)
    save_profile_report(spark, df, prof, TARGET, "account_snapshots")
    return prof


def profile_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per column of the modelling table for next-month spend, saved with statistics and examples as a report."""
    from tablelab.plans.reports import save_full_report
    df = snapshots(spark, data_dir)
    found = profile.profile_columns(df, "next_month_spend", KEY, "regression")
    save_full_report(df, found, KEY, "account_snapshots", profile.target_stats(df, "next_month_spend"))
    return found


def profile_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per column of the account master, which has no target, saved with statistics and examples as a report."""
    from tablelab.plans.reports import save_full_report
    df = read_table(spark, data_dir, "accounts")
    found = profile.profile_columns(df, None, "account_id")
    save_full_report(df, found, "account_id", "accounts")
    return found


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric, non-0/1 column of the modelling table."""
    df = snapshots(spark, data_dir)
    cols = [c for c in df.columns if c not in (KEY, TARGET)]
    types = profile.column_types(df, cols)
    numeric = [c for c in cols if types[c] == "numeric"]
    return profile.numeric_summary(df, numeric)


def spend_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread, shape, zero and negative shares of next-month spend."""
    return profile.target_stats(snapshots(spark, data_dir), "next_month_spend")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per churn class with the imbalance ratio."""
    return profile.class_distribution(snapshots(spark, data_dir), TARGET)


def leakage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """abs(Pearson) of every numeric or boolean column with churn on labelled rows, and a leak flag."""
    df = _labelled(spark, data_dir)
    from pyspark.sql import types as T
    from tablelab.functions.stats import abs_pearson
    cols = [f.name for f in df.schema.fields if f.name not in (KEY, TARGET)
            and isinstance(f.dataType, profile.NUMERIC_TYPES + (T.BooleanType,))]
    y = F.col(TARGET).cast("double")
    row = df.agg(*[abs_pearson(nan_to_null(F.col(c).cast("double")), y).alias(c) for c in cols]).first()
    rows = [(c, row[c], bool(row[c] is not None and row[c] > profile.LEAK_ASSOCIATION)) for c in cols]
    return spark.createDataFrame(rows, "column_name string, pearson double, leak boolean")


def drop_flagged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table without id-like, leaking, mostly-null and named columns."""
    df = snapshots(spark, data_dir)
    prof = profile.profile_columns(df, TARGET, KEY).collect()
    drop = {"next_month_spend", "snapshot_at"}
    for r in prof:
        if r["high_missing"] or r["likely_id"] or r["leak"]:
            drop.add(r["column_name"])
    keep = [c for c in df.columns if c not in drop or c in (KEY, TARGET)]
    keep = [c for c in keep if c != TARGET] + [TARGET]
    return df.select(*keep)


# -- splits -------------------------------------------------------------------

def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded holdout of exactly ceil(0.2 n) labelled snapshots."""
    return splits.random_split(_labelled(spark, data_dir).select(KEY), KEY, 0.2, 42)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded holdout of ceil(0.2 n) labelled snapshots keeping each class's share."""
    return splits.stratified_split(_labelled(spark, data_dir).select(KEY, TARGET), KEY, TARGET, 0.2, 42) \
        .select(KEY, TARGET, "split")


def group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout of a seeded fifth of accounts with all their snapshots."""
    return splits.group_split(snapshots(spark, data_dir).select(KEY, "account_id"), "account_id", 0.2, 42) \
        .select(KEY, "account_id", "split")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots before 2022-06-30T23:59:59Z train, later ones test."""
    cutoff = utc_ts(datetime(2022, 6, 30, 23, 59, 59, tzinfo=timezone.utc))
    return splits.time_split(snapshots(spark, data_dir).select(KEY, "snapshot_at"), "snapshot_at", cutoff)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five stratified folds of labelled snapshots, repeated twice."""
    d = _labelled(spark, data_dir).select(KEY, TARGET)
    return splits.kfold(d, KEY, 5, TARGET, 2, 42).select(KEY, "repeat", "fold")


def group_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five account-preserving folds balanced on size and churn rate."""
    d = _labelled(spark, data_dir).select(KEY, "account_id", TARGET)
    return splits.group_kfold(d, "account_id", TARGET, 5, 42).select(KEY, "account_id", "fold")


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding-window monthly folds: train on earlier months, test on the next."""
    d = snapshots(spark, data_dir).select(KEY, "snapshot_at")
    month = F.trunc(utc_date("snapshot_at"), "month")
    return splits.walk_forward_folds(d, month).select("fold", KEY, "role")


def downsample_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All positives and a seeded tenth of negatives, weighted to preserve totals."""
    d = _labelled(spark, data_dir).select(KEY, TARGET)
    return splits.downsample_negatives(d, KEY, TARGET, 0.1, 7)


def latency_probe_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """1,000 snapshot ids drawn with replacement (seed 0) for timing the scorer."""
    return splits.sample_with_replacement(snapshots(spark, data_dir).select(KEY), KEY, 1000, 0)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weight of each training snapshot."""
    d = _labelled(spark, data_dir).filter(_is_train()).select(KEY, TARGET)
    return splits.class_weights(d, TARGET).select(KEY, TARGET, "weight")


# -- features -------------------------------------------------------------------

def math_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """log, log1p and sqrt of 90-day spend."""
    return features.math_transforms(snapshots(spark, data_dir).select(KEY, "spend_90d"), "spend_90d", "spend") \
        .select(KEY, "log_spend", "log1p_spend", "sqrt_spend")


def bin_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width and ten quantile bins of tenure from training edges."""
    d = snapshots(spark, data_dir).select(KEY, "snapshot_at", "tenure_days")
    return features.bin_numeric(d.filter(_is_train()), d, "tenure_days", 10).select(KEY, "width_bin", "quantile_bin")


def interaction_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, ratios, differences and crosses of chosen feature pairs."""
    d = snapshots(spark, data_dir)
    out = features.interaction_terms(
        d, products=[("orders_x_tickets", "orders_90d", "support_tickets")],
        ratios=[("spend_per_order", "spend_90d", "orders_90d")],
        differences=[("sku_minus_orders", "distinct_skus", "orders_90d")],
        crosses=[("segment_region", "segment", "region")])
    return out.select(KEY, "orders_x_tickets", "spend_per_order", "sku_minus_orders", "segment_region")


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 missing flags of the nullable features."""
    cols = ["spend_90d", "avg_basket", "days_since_last_order", "segment", "region"]
    return features.missing_indicators(snapshots(spark, data_dir).select(KEY, *cols), cols) \
        .select(KEY, *[f"{c}_missing" for c in cols])


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features standardised with training mean and population std."""
    cols = ["orders_90d", "spend_90d", "tenure_days", "discount_share"]
    d = snapshots(spark, data_dir).select(KEY, "snapshot_at", *cols)
    return features.standard_scale(d.filter(_is_train()), d, cols).select(KEY, *cols)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features scaled by training median and IQR."""
    cols = ["orders_90d", "spend_90d", "tenure_days"]
    d = snapshots(spark, data_dir).select(KEY, "snapshot_at", *cols)
    return features.robust_scale(d.filter(_is_train()), d, cols).select(KEY, *cols)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-order codes of categorical features learned on training rows, unseen -1."""
    cols = ["segment", "channel_mix", "region"]
    d = snapshots(spark, data_dir).select(KEY, "snapshot_at", *cols)
    return features.ordinal_encode(d.filter(_is_train()), d, cols).select(KEY, *[f"{c}_code" for c in cols])


def impute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians for numbers and training modes for text filled into every row."""
    num = ["spend_90d", "avg_basket", "days_since_last_order"]
    cat = ["segment", "region"]
    d = snapshots(spark, data_dir).select(KEY, "snapshot_at", *num, *cat)
    train = d.filter(_is_train())
    out = features.impute_mode(train, features.impute_median(train, d, num), cat)
    return out.select(KEY, *num, *cat)


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold smoothed churn rate of segment and region."""
    d = _labelled(spark, data_dir).select(KEY, "snapshot_at", "segment", "region", TARGET) \
        .withColumn("__fold", F.pmod(F.col(KEY), F.lit(5)))
    tr, ap = features.target_encode(d.filter(_is_train()), d.filter(~_is_train()), ["segment", "region"],
                                    TARGET, "__fold", m=10.0)
    cols = [KEY, "segment_te", "region_te"]
    return tr.select(*cols).unionByName(ap.select(*cols))


def category_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training counts and shares of (segment, region) pairs attached to rows."""
    d = snapshots(spark, data_dir).select(KEY, "snapshot_at", "segment", "region")
    return features.category_pair_stats(d.filter(_is_train()), d, "segment", "region") \
        .select(KEY, "pair_count", "pair_share", "regions_per_segment")


def target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of each account's strictly earlier churn labels."""
    d = snapshots(spark, data_dir).select(KEY, "account_id", "snapshot_at", TARGET)
    return timeseries.prior_label_history(d, "account_id", "snapshot_at", TARGET) \
        .select(KEY, "prior_labels", "prior_churn_rate")


# -- exploratory analysis ------------------------------------------------------------

def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend statistics per (segment, region)."""
    d = snapshots(spark, data_dir).select("segment", "region", "spend_90d")
    return eda.group_stats(d, ["segment", "region"], "spend_90d")


def conditional_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each channel mix within each segment."""
    return eda.conditional_distribution(snapshots(spark, data_dir), "segment", "channel_mix")


def validate_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage, cardinality, churn association and leak flag of spend per order, per split."""
    d = _labelled(spark, data_dir).withColumn("split", F.when(_is_train(), "train").otherwise("test"))
    cand = F.when(F.col("orders_90d") != 0, F.col("spend_90d") / F.col("orders_90d"))
    return eda.validate_feature(d, cand, TARGET, "split").select(
        "split", "coverage", "n_unique", "association", "leak")


MI_NUMERIC = ["orders_90d", "spend_90d", "tenure_days"]
MI_CATEGORICAL = ["segment", "region"]


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual information of binned numbers and raw categories with churn."""
    return eda.mutual_information(_labelled(spark, data_dir), MI_NUMERIC, MI_CATEGORICAL, TARGET)


def null_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features whose mutual information with churn beats the 90th percentile under 20 shuffles."""
    return eda.null_importance(_labelled(spark, data_dir), MI_NUMERIC, MI_CATEGORICAL, TARGET, 20, 3)


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment by churn contingency counts with margins."""
    return eda.crosstab(_labelled(spark, data_dir), "segment", TARGET)


# -- account master ---------------------------------------------------------------

def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values of each categorical, boolean or id-like account column."""
    a = accounts(spark, data_dir)
    cols = [c for c in a.columns if c != "account_id"]
    types = profile.column_types(a, cols)
    return profile.top_values(a, [c for c in cols if types[c] in ("categorical", "boolean", "id-like")], 10)


def column_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten example values per account column for the profile report."""
    a = accounts(spark, data_dir)
    cols = [c for c in a.columns if c != "account_id"]
    types = profile.column_types(a, cols)
    text = [c for c in cols if types[c] in ("categorical", "id-like")]
    other = [c for c in cols if c not in text]
    return profile.column_samples(a, "account_id", text, other, 10, 42)


def text_pattern_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pattern codes of every text column of the account master."""
    a = accounts(spark, data_dir)
    cols = [f.name for f in a.schema.fields if isinstance(f.dataType, profile.TEXT_TYPES)]
    return profile.text_pattern_hints(a, cols)


def extract_text_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title, store letter, zone prefix, first and last word and word count of each account."""
    out = features.extract_text_parts(accounts(spark, data_dir), "account_name", "store_code", "zone")
    return out.select("account_id", "title", "store_letter", "zone_prefix", "first_word", "last_word", "word_count")


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed employees, store number and zone number of each account."""
    out = features.cast_columns(accounts(spark, data_dir), "employees_text", "store_code", "zone")
    return out.select("account_id", "employees", "store_number", "zone_number")


def fourier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (order 2) and yearly (order 1) sine and cosine terms per calendar day."""
    days = read_table(spark, data_dir, "calendar_days").select("day").distinct()
    return timeseries.fourier_terms(days, "day", [("week", 7.0, 2), ("year", 365.25, 1)])


def account_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families of accounts linked by equal store code or equal normalised name."""
    from tablelab.operators.families import connected_families, normalise_name
    a = accounts(spark, data_dir)
    return connected_families(a, "account_id", {
        "store": F.col("store_code"), "name": normalise_name(F.col("account_name"))})


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each job returns, used by the test suite.

_TRAIN = "snapshot_at < TIMESTAMPTZ '2022-06-01 00:00:00+00'"


def _nn(c: str) -> str:
    """NaN as NULL for a numeric column, in DuckDB.

    The test goes through the text form: DuckDB trusts Parquet min/max
    statistics, which leave NaN out, and would otherwise fold ``isnan`` away.
    """
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _seeded_hash_sql(seed: str, *keys: str) -> str:
    parts = " || ':' || ".join([f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"CAST(('0x' || substr(md5({parts}), 1, 8)) AS BIGINT)"


GROUP_STATS_SQL = f"""
SELECT segment, region, count(*) AS n_rows, count(s) AS n_values, avg(s) AS mean, stddev_samp(s) AS std,
  min(s) AS min, quantile_cont(s, 0.5) AS median, max(s) AS max
FROM (SELECT segment, region, {_nn('spend_90d')} AS s FROM account_snapshots) GROUP BY ALL
"""

CONDITIONAL_DISTRIBUTION_SQL = """
SELECT segment, channel_mix, n, n / sum(n) OVER (PARTITION BY segment) AS share
FROM (SELECT segment, channel_mix, count(*) AS n FROM account_snapshots GROUP BY segment, channel_mix)
"""

CROSSTAB_SQL = """
SELECT segment, churned, grouping(segment) = 1 AS is_total_a, grouping(churned) = 1 AS is_total_b, count(*) AS n
FROM account_snapshots WHERE churned IS NOT NULL GROUP BY CUBE (segment, churned)
"""

MATH_TRANSFORMS_SQL = f"""
SELECT snapshot_id, CASE WHEN x > 0 THEN ln(x) END AS log_spend, CASE WHEN x > -1 THEN ln(1 + x) END AS log1p_spend,
  CASE WHEN x >= 0 THEN sqrt(x) END AS sqrt_spend
FROM (SELECT snapshot_id, {_nn('spend_90d')} AS x FROM account_snapshots)
"""

INTERACTION_TERMS_SQL = """
SELECT snapshot_id, orders_90d * support_tickets AS orders_x_tickets,
  CASE WHEN orders_90d <> 0 THEN spend_90d / orders_90d END AS spend_per_order,
  distinct_skus - orders_90d AS sku_minus_orders, segment || '|' || region AS segment_region
FROM account_snapshots
"""

MISSING_INDICATORS_SQL = """
SELECT snapshot_id,
  CASE WHEN spend_90d IS NULL OR lower(CAST(spend_90d AS VARCHAR)) = 'nan' THEN 1 ELSE 0 END AS spend_90d_missing,
  CASE WHEN avg_basket IS NULL OR lower(CAST(avg_basket AS VARCHAR)) = 'nan' THEN 1 ELSE 0 END AS avg_basket_missing,
  CASE WHEN days_since_last_order IS NULL THEN 1 ELSE 0 END AS days_since_last_order_missing,
  CASE WHEN segment IS NULL THEN 1 ELSE 0 END AS segment_missing,
  CASE WHEN region IS NULL THEN 1 ELSE 0 END AS region_missing
FROM account_snapshots
"""

CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT churned, count(*) AS n FROM account_snapshots WHERE churned IS NOT NULL GROUP BY churned)
SELECT churned, n, CASE WHEN (SELECT count(*) FROM c) >= 2
  THEN (SELECT max(n) FROM c)::DOUBLE / (SELECT min(n) FROM c) ELSE 1.0 END AS imbalance_ratio
FROM c
"""

STANDARD_SCALE_SQL = f"""
WITH v AS (SELECT snapshot_id, snapshot_at, {_nn('orders_90d')} AS o, {_nn('spend_90d')} AS s,
             {_nn('tenure_days')} AS t, {_nn('discount_share')} AS d FROM account_snapshots),
m AS (SELECT avg(o) AS mo, stddev_pop(o) AS so, avg(s) AS ms, stddev_pop(s) AS ss, avg(t) AS mt,
        stddev_pop(t) AS st, avg(d) AS md, stddev_pop(d) AS sd FROM v WHERE {_TRAIN})
SELECT snapshot_id,
  (o - mo) / CASE WHEN coalesce(so, 0) = 0 THEN 1 ELSE so END AS orders_90d,
  (s - ms) / CASE WHEN coalesce(ss, 0) = 0 THEN 1 ELSE ss END AS spend_90d,
  (t - mt) / CASE WHEN coalesce(st, 0) = 0 THEN 1 ELSE st END AS tenure_days,
  (d - md) / CASE WHEN coalesce(sd, 0) = 0 THEN 1 ELSE sd END AS discount_share
FROM v, m
"""

ROBUST_SCALE_SQL = f"""
WITH v AS (SELECT snapshot_id, snapshot_at, {_nn('orders_90d')} AS o, {_nn('spend_90d')} AS s,
             {_nn('tenure_days')} AS t FROM account_snapshots),
q AS (SELECT quantile_cont(o, 0.5) AS mo, quantile_cont(o, 0.75) - quantile_cont(o, 0.25) AS io,
        quantile_cont(s, 0.5) AS ms, quantile_cont(s, 0.75) - quantile_cont(s, 0.25) AS is_,
        quantile_cont(t, 0.5) AS mt, quantile_cont(t, 0.75) - quantile_cont(t, 0.25) AS it
      FROM v WHERE {_TRAIN})
SELECT snapshot_id,
  (o - mo) / CASE WHEN coalesce(io, 0) = 0 THEN 1 ELSE io END AS orders_90d,
  (s - ms) / CASE WHEN coalesce(is_, 0) = 0 THEN 1 ELSE is_ END AS spend_90d,
  (t - mt) / CASE WHEN coalesce(it, 0) = 0 THEN 1 ELSE it END AS tenure_days
FROM v, q
"""

IMPUTE_COLUMNS_SQL = f"""
WITH t AS (SELECT * FROM account_snapshots WHERE {_TRAIN}),
q AS (SELECT quantile_cont({_nn('spend_90d')}, 0.5) AS ms, quantile_cont({_nn('avg_basket')}, 0.5) AS ma,
        quantile_cont({_nn('days_since_last_order')}, 0.5) AS md FROM t),
sg AS (SELECT segment AS v FROM t WHERE segment IS NOT NULL GROUP BY segment ORDER BY count(*) DESC, segment LIMIT 1),
rg AS (SELECT region AS v FROM t WHERE region IS NOT NULL GROUP BY region ORDER BY count(*) DESC, region LIMIT 1)
SELECT snapshot_id, coalesce({_nn('spend_90d')}, ms) AS spend_90d, coalesce({_nn('avg_basket')}, ma) AS avg_basket,
  coalesce({_nn('days_since_last_order')}, md) AS days_since_last_order,
  coalesce(segment, (SELECT v FROM sg)) AS segment, coalesce(region, (SELECT v FROM rg)) AS region
FROM account_snapshots, q
"""

ORDINAL_ENCODE_SQL = f"""
WITH t AS (SELECT * FROM account_snapshots WHERE {_TRAIN}),
a AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT segment AS v FROM t WHERE segment IS NOT NULL)),
b AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT channel_mix AS v FROM t WHERE channel_mix IS NOT NULL)),
c AS (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT region AS v FROM t WHERE region IS NOT NULL))
SELECT s.snapshot_id,
  CASE WHEN s.segment IS NULL THEN NULL ELSE coalesce(a.code, -1) END AS segment_code,
  CASE WHEN s.channel_mix IS NULL THEN NULL ELSE coalesce(b.code, -1) END AS channel_mix_code,
  CASE WHEN s.region IS NULL THEN NULL ELSE coalesce(c.code, -1) END AS region_code
FROM account_snapshots s LEFT JOIN a ON a.v = s.segment LEFT JOIN b ON b.v = s.channel_mix
LEFT JOIN c ON c.v = s.region
"""

CATEGORY_PAIR_STATS_SQL = f"""
WITH t AS (SELECT * FROM account_snapshots WHERE {_TRAIN} AND segment IS NOT NULL AND region IS NOT NULL),
p AS (SELECT segment, region, count(*) AS pair_count FROM t GROUP BY ALL),
g AS (SELECT segment, sum(pair_count) AS n, count(*) AS k FROM p GROUP BY segment)
SELECT s.snapshot_id,
  CASE WHEN s.segment IS NULL OR s.region IS NULL THEN NULL ELSE coalesce(p.pair_count, 0) END AS pair_count,
  CASE WHEN s.segment IS NULL OR s.region IS NULL THEN NULL
       ELSE coalesce(coalesce(p.pair_count, 0) / g.n, 0.0) END AS pair_share,
  CASE WHEN s.segment IS NULL OR s.region IS NULL THEN NULL ELSE coalesce(g.k, 0) END AS regions_per_segment
FROM account_snapshots s LEFT JOIN p ON p.segment = s.segment AND p.region = s.region
LEFT JOIN g ON g.segment = s.segment
"""

TARGET_ENCODE_SQL = f"""
WITH l AS (SELECT snapshot_id, segment, region, churned::DOUBLE AS y, snapshot_id % 5 AS fold,
             {_TRAIN} AS is_train FROM account_snapshots WHERE churned IS NOT NULL),
t AS (SELECT * FROM l WHERE is_train),
g AS (SELECT sum(y) AS S, count(*) AS N FROM t),
f AS (SELECT fold, sum(y) AS Sf, count(*) AS Nf FROM t GROUP BY fold),
sv AS (SELECT segment AS v, sum(y) AS s, count(*) AS n FROM t WHERE segment IS NOT NULL GROUP BY 1),
svf AS (SELECT segment AS v, fold, sum(y) AS s, count(*) AS n FROM t WHERE segment IS NOT NULL GROUP BY 1, 2),
rv AS (SELECT region AS v, sum(y) AS s, count(*) AS n FROM t WHERE region IS NOT NULL GROUP BY 1),
rvf AS (SELECT region AS v, fold, sum(y) AS s, count(*) AS n FROM t WHERE region IS NOT NULL GROUP BY 1, 2),
pri AS (SELECT l.*, CASE WHEN l.is_train THEN
          CASE WHEN g.N - coalesce(f.Nf, 0) > 0 THEN (g.S - coalesce(f.Sf, 0)) / (g.N - coalesce(f.Nf, 0)) END
        ELSE g.S / g.N END AS prior
        FROM l CROSS JOIN g LEFT JOIN f ON f.fold = l.fold)
SELECT p.snapshot_id,
  CASE WHEN p.segment IS NULL THEN p.prior
       WHEN p.is_train THEN CASE WHEN coalesce(sv.n, 0) - coalesce(svf.n, 0) = 0 THEN p.prior
            ELSE (coalesce(sv.s, 0) - coalesce(svf.s, 0) + 10 * p.prior) / (coalesce(sv.n, 0) - coalesce(svf.n, 0) + 10) END
       ELSE CASE WHEN sv.n IS NULL THEN p.prior ELSE (sv.s + 10 * p.prior) / (sv.n + 10) END END AS segment_te,
  CASE WHEN p.region IS NULL THEN p.prior
       WHEN p.is_train THEN CASE WHEN coalesce(rv.n, 0) - coalesce(rvf.n, 0) = 0 THEN p.prior
            ELSE (coalesce(rv.s, 0) - coalesce(rvf.s, 0) + 10 * p.prior) / (coalesce(rv.n, 0) - coalesce(rvf.n, 0) + 10) END
       ELSE CASE WHEN rv.n IS NULL THEN p.prior ELSE (rv.s + 10 * p.prior) / (rv.n + 10) END END AS region_te
FROM pri p LEFT JOIN sv ON sv.v = p.segment LEFT JOIN svf ON svf.v = p.segment AND svf.fold = p.fold
LEFT JOIN rv ON rv.v = p.region LEFT JOIN rvf ON rvf.v = p.region AND rvf.fold = p.fold
"""

TARGET_HISTORY_SQL = """
SELECT snapshot_id,
  count(churned) OVER w AS prior_labels, avg(churned::DOUBLE) OVER w AS prior_churn_rate
FROM account_snapshots
WINDOW w AS (PARTITION BY account_id ORDER BY epoch_us(snapshot_at)
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

CLASS_WEIGHTS_SQL = f"""
WITH t AS (SELECT snapshot_id, churned FROM account_snapshots WHERE churned IS NOT NULL AND {_TRAIN}),
c AS (SELECT churned, count(*) AS k FROM t GROUP BY churned)
SELECT t.snapshot_id, t.churned, (SELECT count(*) FROM t)::DOUBLE / (2 * c.k) AS weight
FROM t JOIN c USING (churned)
"""

VALIDATE_FEATURE_SQL = f"""
WITH l AS (SELECT CASE WHEN {_TRAIN} THEN 'train' ELSE 'test' END AS split,
             CASE WHEN orders_90d <> 0 THEN {_nn('spend_90d')} / orders_90d END AS f, churned::DOUBLE AS y
           FROM account_snapshots WHERE churned IS NOT NULL),
a AS (SELECT split, avg(CASE WHEN f IS NOT NULL THEN 1.0 ELSE 0.0 END) AS coverage, count(DISTINCT f) AS n_unique,
        CASE WHEN regr_sxx(y, f) > 0 AND regr_syy(y, f) > 0
             THEN abs(regr_sxy(y, f) / sqrt(regr_sxx(y, f) * regr_syy(y, f))) END AS association
      FROM l GROUP BY split)
SELECT split, coverage, n_unique, association, coalesce(association > 0.95, false) AS leak FROM a
"""

MUTUAL_INFORMATION_SQL = f"""
WITH l AS (SELECT {_nn('orders_90d')} AS o, {_nn('spend_90d')} AS s, {_nn('tenure_days')} AS t,
             segment, region, churned AS y FROM account_snapshots WHERE churned IS NOT NULL),
b AS (SELECT min(o) AS lo_o, max(o) AS hi_o, min(s) AS lo_s, max(s) AS hi_s, min(t) AS lo_t, max(t) AS hi_t FROM l),
long AS (
  SELECT 'orders_90d' AS feature, CAST(CASE WHEN o IS NULL THEN NULL WHEN hi_o = lo_o THEN 1
           ELSE least(floor((o - lo_o) / ((hi_o - lo_o) / 10)) + 1, 10) END AS BIGINT)::VARCHAR AS x, y FROM l, b
  UNION ALL
  SELECT 'spend_90d', CAST(CASE WHEN s IS NULL THEN NULL WHEN hi_s = lo_s THEN 1
           ELSE least(floor((s - lo_s) / ((hi_s - lo_s) / 10)) + 1, 10) END AS BIGINT)::VARCHAR, y FROM l, b
  UNION ALL
  SELECT 'tenure_days', CAST(CASE WHEN t IS NULL THEN NULL WHEN hi_t = lo_t THEN 1
           ELSE least(floor((t - lo_t) / ((hi_t - lo_t) / 10)) + 1, 10) END AS BIGINT)::VARCHAR, y FROM l, b
  UNION ALL SELECT 'segment', segment, y FROM l
  UNION ALL SELECT 'region', region, y FROM l),
j AS (SELECT feature, x, y, count(*)::DOUBLE AS nxy FROM long GROUP BY ALL),
m AS (SELECT *, sum(nxy) OVER (PARTITION BY feature, x) AS nx, sum(nxy) OVER (PARTITION BY feature, y) AS ny,
        sum(nxy) OVER (PARTITION BY feature) AS n FROM j)
SELECT feature, sum((nxy / n) * ln(nxy * n / (nx * ny))) AS mutual_information FROM m GROUP BY feature
"""

SPEND_TARGET_STATS_SQL = f"""
WITH v AS (SELECT y FROM (SELECT {_nn('next_month_spend')} AS y FROM account_snapshots) WHERE y IS NOT NULL),
a AS (SELECT count(*) AS n, min(y) AS min, max(y) AS max, avg(y) AS mean, quantile_cont(y, 0.5) AS median,
        stddev_samp(y) AS std, quantile_cont(y, 0.25) AS q25, quantile_cont(y, 0.75) AS q75,
        CASE WHEN count(*) < 3 THEN NULL WHEN min(y) = max(y) THEN 0.0 ELSE skewness(y) END AS skewness,
        CASE WHEN count(*) < 4 THEN NULL WHEN min(y) = max(y) THEN 0.0 ELSE kurtosis(y) END AS kurtosis,
        avg(CASE WHEN y = 0 THEN 1.0 ELSE 0.0 END) AS pct_zeros,
        avg(CASE WHEN y < 0 THEN 1.0 ELSE 0.0 END) AS pct_negative FROM v)
SELECT *, coalesce(abs(skewness) > 1.5, false) AS is_heavy_skew FROM a
"""

BIN_NUMERIC_SQL = f"""
WITH t AS (SELECT {_nn('tenure_days')} AS x FROM account_snapshots WHERE {_TRAIN}),
e AS (SELECT min(x) AS lo, max(x) AS hi,
        quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges FROM t)
SELECT snapshot_id,
  CAST(CASE WHEN x IS NULL THEN NULL WHEN hi = lo THEN 1
       ELSE least(greatest(floor((x - lo) / ((hi - lo) / 10)) + 1, 1), 10) END AS INTEGER) AS width_bin,
  CAST(CASE WHEN x IS NULL THEN NULL ELSE 1 + len(list_filter(edges, lambda q: x >= q)) END AS INTEGER) AS quantile_bin
FROM (SELECT snapshot_id, {_nn('tenure_days')} AS x FROM account_snapshots), e
"""

TIME_SPLIT_SQL = """
SELECT snapshot_id, snapshot_at,
  CASE WHEN snapshot_at < TIMESTAMPTZ '2022-06-30 23:59:59+00' THEN 'train' ELSE 'test' END AS split
FROM account_snapshots
"""

FOURIER_TERMS_SQL = """
WITH d AS (SELECT DISTINCT day, CAST(day - DATE '1970-01-01' AS DOUBLE) AS t FROM calendar_days)
SELECT day, sin(2 * pi() * t / 7) AS week_sin_1, cos(2 * pi() * t / 7) AS week_cos_1,
  sin(2 * pi() * 2 * t / 7) AS week_sin_2, cos(2 * pi() * 2 * t / 7) AS week_cos_2,
  sin(2 * pi() * t / 365.25) AS year_sin_1, cos(2 * pi() * t / 365.25) AS year_cos_1
FROM d
"""

WALK_FORWARD_FOLDS_SQL = """
WITH m AS (SELECT DISTINCT date_trunc('month', (DATE '1970-01-01' + CAST(floor(epoch_us(snapshot_at) / 86400000000)
             AS INTEGER))) AS month FROM account_snapshots),
i AS (SELECT month, row_number() OVER (ORDER BY month) AS k, count(*) OVER () AS K FROM m),
r AS (SELECT s.snapshot_id, i.k, i.K FROM account_snapshots s JOIN i ON date_trunc('month',
        (DATE '1970-01-01' + CAST(floor(epoch_us(s.snapshot_at) / 86400000000) AS INTEGER))) = i.month),
f AS (SELECT range AS fold FROM range(1, (SELECT max(K) FROM i)))
SELECT CAST(f.fold AS INTEGER) AS fold, r.snapshot_id, CASE WHEN r.k <= f.fold THEN 'train' ELSE 'test' END AS role
FROM r JOIN f ON r.k <= f.fold + 1
"""

DOWNSAMPLE_NEGATIVES_SQL = f"""
SELECT snapshot_id, churned, CASE WHEN churned = 1 THEN 1.0 ELSE 10.0 END AS weight
FROM account_snapshots
WHERE churned IS NOT NULL AND (churned = 1 OR {_seeded_hash_sql('7:neg', 'snapshot_id')} / 4294967296.0 < 0.1)
"""

RANDOM_SPLIT_SQL = f"""
WITH l AS (SELECT snapshot_id FROM account_snapshots WHERE churned IS NOT NULL)
SELECT snapshot_id, CASE WHEN row_number() OVER (ORDER BY {_seeded_hash_sql('42:split', 'snapshot_id')}, snapshot_id)
  <= ceil(0.2 * (SELECT count(*) FROM l)) THEN 'test' ELSE 'train' END AS split
FROM l
"""

KFOLD_ASSIGN_SQL = f"""
WITH l AS (SELECT snapshot_id, churned, r.range AS rep FROM account_snapshots, range(0, 2) r
           WHERE churned IS NOT NULL)
SELECT snapshot_id, CAST(rep AS INTEGER) AS repeat,
  CAST((row_number() OVER (PARTITION BY rep, churned ORDER BY {_seeded_hash_sql('42:fold', 'rep', 'snapshot_id')},
       snapshot_id) - 1) % 5 AS INTEGER) AS fold
FROM l
"""

LEAKAGE_SCAN_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, p AS pearson, coalesce(p > 0.95, false) AS leak FROM (
  SELECT CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
    THEN abs(regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x))) END AS p
  FROM (SELECT {_nn(c)} AS x, churned::DOUBLE AS y FROM account_snapshots WHERE churned IS NOT NULL))"""
    for c in ["account_id", "orders_90d", "spend_90d", "avg_basket", "days_since_last_order", "distinct_skus",
              "tenure_days", "support_tickets", "discount_share", "price_list", "winback_offer", "next_month_spend"])

STRATIFIED_SPLIT_SQL = f"""
WITH l AS (SELECT snapshot_id, churned FROM account_snapshots WHERE churned IS NOT NULL),
c AS (SELECT churned, count(*) AS n FROM l GROUP BY churned),
t AS (SELECT CAST(ceil(0.2 * sum(n)) AS BIGINT) AS tot_test, sum(n) AS tot_rows FROM c),
b AS (SELECT churned, floor(tot_test * n / tot_rows) AS base,
        tot_test * n / tot_rows - floor(tot_test * n / tot_rows) AS rem FROM c, t),
q AS (SELECT churned, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, churned)
        <= (SELECT tot_test FROM t) - (SELECT sum(base) FROM b) THEN 1 ELSE 0 END AS quota FROM b)
SELECT l.snapshot_id, l.churned,
  CASE WHEN row_number() OVER (PARTITION BY l.churned ORDER BY {_seeded_hash_sql('42:strat', 'l.snapshot_id')},
       l.snapshot_id) <= q.quota THEN 'test' ELSE 'train' END AS split
FROM l JOIN q USING (churned)
"""

GROUP_SPLIT_SQL = f"""
WITH g AS (SELECT DISTINCT account_id FROM account_snapshots),
r AS (SELECT account_id, row_number() OVER (ORDER BY {_seeded_hash_sql('42:group', 'account_id')}, account_id) AS p,
        count(*) OVER () AS n FROM g)
SELECT s.snapshot_id, s.account_id, CASE WHEN r.p <= floor(0.2 * r.n + 0.5) THEN 'test' ELSE 'train' END AS split
FROM account_snapshots s JOIN r USING (account_id)
"""

GROUP_KFOLD_SQL = f"""
WITH l AS (SELECT snapshot_id, account_id, churned FROM account_snapshots WHERE churned IS NOT NULL),
g AS (SELECT account_id, avg(churned::DOUBLE) AS rate, count(*) AS n FROM l GROUP BY account_id),
r AS (SELECT account_id, CAST((row_number() OVER (ORDER BY rate, n, {_seeded_hash_sql('42:gfold', 'account_id')},
        account_id) - 1) % 5 AS INTEGER) AS fold FROM g)
SELECT l.snapshot_id, l.account_id, r.fold FROM l JOIN r USING (account_id)
"""

LATENCY_PROBE_SAMPLE_SQL = f"""
WITH p AS (SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS pos FROM account_snapshots),
n AS (SELECT count(*) AS N FROM account_snapshots),
d AS (SELECT range AS position, CAST(floor({_seeded_hash_sql('0:draw', 'range')} / 4294967296.0 * N) AS BIGINT) + 1
        AS pos FROM range(1000), n)
SELECT d.position, p.snapshot_id FROM d JOIN p USING (pos)
"""

CAST_COLUMNS_SQL = """
SELECT account_id,
  CASE WHEN regexp_full_match(trim(employees_text, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
       THEN TRY_CAST(trim(employees_text, ' ') AS DOUBLE) END AS employees,
  CASE WHEN regexp_full_match(substr(store_code, 2), '[0-9]+') THEN TRY_CAST(substr(store_code, 2) AS BIGINT)
       END AS store_number,
  CASE WHEN strpos(zone, '/') > 0 AND regexp_full_match(substr(zone, strpos(zone, '/') + 1), '[0-9]+')
       THEN TRY_CAST(substr(zone, strpos(zone, '/') + 1) AS BIGINT) END AS zone_number
FROM accounts
"""
