"""Jobs over the raw order feed (``account_orders``) and its account master.

Every job that speaks of orders works on *current orders*: the newest
version of each order_id with a known order time (see
:mod:`tablelab.sources.feed`).
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.columns import epoch_seconds, nan_to_null, seeded_unit, utc_date, utc_ts
from tablelab.operators import features, ranking, timeseries
from tablelab.operators.features import scalar_row
from tablelab.sources.feed import first_arrivals, read_current_orders
from tablelab.session import new_folder
from tablelab.sources.tables import read_table

TRAIN_END = datetime(2022, 7, 1, tzinfo=timezone.utc)
PANEL_END = date(2022, 8, 31)
AUGUST = datetime(2022, 8, 1, tzinfo=timezone.utc)


def _orders(spark, data_dir, cols):
    return read_current_orders(spark, data_dir, cols)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values of every feed column, exact for small counts.

    One HyperLogLog++ pass (2% relative standard error, so 95% of estimates
    fall within 4%) over all columns;
    columns estimated at 100 or fewer values are then counted exactly with a
    second, bounded pass.
    """
    feed = read_table(spark, data_dir, "account_orders")
    cols = feed.columns
    est = scalar_row(feed.agg(*[F.approx_count_distinct(F.col(c), rsd=0.02).alias(c) for c in cols]))
    small = [c for c in cols if (est.get(c) or 0) <= 100]
    exact = {}
    if small:
        long = feed.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in small])).alias("__c"))
        long = long.select("__c.column_name", "__c.v").filter(F.col("v").isNotNull())
        for r in long.groupBy("column_name").agg(F.count_distinct("v").alias("n")).collect():
            exact[r["column_name"]] = r["n"]
    rows = [(c, int(exact.get(c, 0) if c in small else est[c])) for c in cols]
    return spark.createDataFrame(rows, "column_name string, approx_distinct bigint")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of order amount per account (mergeable sketches)."""
    o = _orders(spark, data_dir, ["account_id", "amount"]).filter(F.col("amount").isNotNull())
    q = o.groupBy("account_id").agg(
        F.count("*").alias("n"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000).alias("__q"))
    return q.select("account_id", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99"))


def top_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most ordered skus per normalised channel (trimmed, lower case)."""
    o = _orders(spark, data_dir, ["sku", "channel"]).filter(F.col("sku").isNotNull())
    counts = o.groupBy(F.lower(F.trim("channel")).alias("channel"), "sku").agg(F.count("*").alias("n_orders"))
    from tablelab.operators.errors import top_k
    return top_k(counts, ["channel"], [F.col("n_orders").desc(), F.col("sku")], 10, "rank") \
        .select("channel", F.col("rank").cast("int"), "sku", "n_orders")


def datetime_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar parts of each order time."""
    o = _orders(spark, data_dir, ["order_at"])
    return features.datetime_parts(o, "order_at").drop("order_at")


def group_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order amount relative to its account's training-period mean, median and spread."""
    o = _orders(spark, data_dir, ["account_id", "order_at", "amount"])
    train = o.filter(F.col("order_at") < utc_ts(TRAIN_END))
    return features.group_relative(train, o, ["account_id"], "amount").select(
        "order_id", "account_id", "ratio_to_mean", "diff_to_median", "zscore")


def time_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each order in its account's history and time since first and previous order."""
    o = _orders(spark, data_dir, ["account_id", "order_at"])
    return features.time_position(o, ["account_id"], "order_at", "order_id").select(
        "order_id", "account_id", F.col("position").cast("bigint"), "seconds_since_first",
        "seconds_since_previous")


def order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session number of each order within its account (new after a gap over 30 minutes)."""
    o = _orders(spark, data_dir, ["account_id", "order_at"])
    return features.sessions(o, ["account_id"], "order_at", "order_id", 30 * 60).select(
        "order_id", "account_id", "order_at", F.col("session_no").cast("bigint"))


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-period count and share of each order's sku."""
    o = _orders(spark, data_dir, ["order_at", "sku"])
    train = o.filter(F.col("order_at") < utc_ts(TRAIN_END))
    return features.frequency_encode(train, o, "sku", "sku").select("order_id", "sku", "sku_count", "sku_share")


def handle_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order amounts clipped to training IQR fences, with an outlier flag."""
    o = _orders(spark, data_dir, ["order_at", "amount"])
    train = o.filter(F.col("order_at") < utc_ts(TRAIN_END))
    out = features.handle_outliers(train, o, "amount", "clip")
    return out.select("order_id", "amount", F.col("clipped_amount"), "is_outlier")


def within_group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, IQR, sample variance and count of order amounts per channel."""
    from tablelab.operators.eda import within_group_distribution as wgd
    o = _orders(spark, data_dir, ["channel", "amount"])
    return wgd(o, ["channel"], "amount")


def late_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delay of each order's first arrival per order day and channel."""
    feed = read_table(spark, data_dir, "account_orders").select("order_id", "order_at", "ingested_at", "channel")
    first = first_arrivals(feed, ["order_id", "order_at", "ingested_at", "channel"]) \
        .filter(F.col("order_at").isNotNull())
    delay = epoch_seconds("ingested_at") - epoch_seconds("order_at")
    return (first.withColumn("__delay", delay).groupBy(utc_date("order_at").alias("day"), "channel")
            .agg(F.count("*").alias("n_orders"), F.count_if(F.col("__delay") > 259200).alias("n_late"),
                 F.max("__delay").alias("max_delay_seconds")))


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose first arrival came more than three days after they were placed."""
    feed = read_table(spark, data_dir, "account_orders")
    first = first_arrivals(feed).filter(F.col("order_at").isNotNull())
    delay = epoch_seconds("ingested_at") - epoch_seconds("order_at")
    return first.withColumn("delay_seconds", delay).filter(F.col("delay_seconds") > 259200)


def calendar_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday flag and promotion weight of each order day as known at the order time."""
    o = _orders(spark, data_dir, ["order_at"]).withColumn("day", utc_date("order_at"))
    cal = read_table(spark, data_dir, "calendar_days")
    return timeseries.as_of_lookup(o, "order_id", "day", "order_at", cal, "day", "published_at",
                                   ["is_holiday", "promo_weight"])


def hierarchical_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, total and mean amount by region, segment and account, rolled up."""
    o = _orders(spark, data_dir, ["account_id", "amount"])
    acc = read_table(spark, data_dir, "accounts").select("account_id", "region", "segment")
    j = o.join(acc, "account_id")
    out = timeseries.hierarchical_aggregates(j, ["region", "segment", "account_id"], "amount")
    return out.select("level", "region", "segment", "account_id", "n_orders", "total_amount", "mean_amount")


def _panel(spark, data_dir):
    o = _orders(spark, data_dir, ["account_id", "order_at", "amount"])
    return timeseries.daily_panel(o, "account_id", "order_at", "amount", PANEL_END)


def daily_order_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled per-account daily order counts and amounts up to 2022-08-31."""
    return _panel(spark, data_dir)


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts 1, 7 and 28 days earlier on each account's daily panel."""
    p = timeseries.lag_features(_panel(spark, data_dir), "account_id", "day", "n_orders", [1, 7, 28])
    return p.select("account_id", "day", "lag_1", "lag_7", "lag_28")


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7- and 28-day statistics of daily order counts, the day itself excluded."""
    p = timeseries.rolling_features(_panel(spark, data_dir), "account_id", "day", "n_orders", [7, 28])
    return p.select("account_id", "day", "mean_7", "std_7", "min_7", "max_7", "mean_28", "std_28",
                    "min_28", "max_28")


def horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count 1, 7 and 14 days after each origin day of each account."""
    return timeseries.horizon_targets(_panel(spark, data_dir), "account_id", "day", "n_orders", [1, 7, 14])


def remaining_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example mission's target: distinct order days left in August 2022 per account and day."""
    o = _orders(spark, data_dir, ["account_id", "order_at"])
    return timeseries.remaining_active_days(o, "account_id", "order_at", date(2022, 8, 1), PANEL_END)


def time_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later orders of a seeded fifth of accounts held out; their earlier orders excluded."""
    o = _orders(spark, data_dir, ["account_id", "order_at"])
    held = seeded_unit("42:accounts", "account_id") < 0.2
    late = F.col("order_at") >= utc_ts(TRAIN_END)
    split = F.when(held & late, "test").when(held, "excluded").otherwise("train")
    return o.select("order_id", "account_id", "order_at", split.alias("split"))


def group_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each snapshot with its account's order statistics from before 2022-06-01."""
    o = _orders(spark, data_dir, ["account_id", "order_at", "amount"])
    train = o.filter(F.col("order_at") < utc_ts(datetime(2022, 6, 1, tzinfo=timezone.utc)))
    snaps = read_table(spark, data_dir, "account_snapshots").select("snapshot_id", "account_id")
    out = features.group_aggregates(train, snaps, ["account_id"], "amount")
    return out.select("snapshot_id", "account_id", "n_orders", "mean_amount", "std_amount", "min_amount",
                      "max_amount")


# -- retrieval and ranking -------------------------------------------------------

def _interactions(spark, data_dir):
    return _orders(spark, data_dir, ["account_id", "order_at", "sku"])


def popular_recent_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty candidate skus per account as of 2022-08-01: recent ones, then decayed-popular ones."""
    o = _interactions(spark, data_dir)
    return ranking.popular_recent_candidates(o, "account_id", "sku", "order_at", AUGUST)


def covisitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sku's ten most frequent same-account, same-day partners."""
    return ranking.covisitation(_interactions(spark, data_dir), "account_id", "sku", "order_at")


def blend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent-popular and co-visitation candidates fused by weighted reciprocal rank."""
    o = _interactions(spark, data_dir)
    a = ranking.popular_recent_candidates(o, "account_id", "sku", "order_at", AUGUST)
    before = o.filter(F.col("order_at") < utc_ts(AUGUST))
    cov = ranking.covisitation(before, "account_id", "sku", "order_at")
    last = ranking.latest_item(o, "account_id", "sku", "order_at", AUGUST)
    b = last.join(cov, "sku").select("account_id", F.col("partner").alias("sku"), "rank")
    return ranking.blend_ranked_lists([(a, 1.0), (b, 0.5)], "account_id", "sku", 20)


def _august_truth(o):
    aug = (F.col("order_at") >= utc_ts(AUGUST)) & (F.col("order_at") < utc_ts(datetime(2022, 9, 1, tzinfo=timezone.utc)))
    return o.filter(aug & F.col("sku").isNotNull()).select("account_id", "sku").distinct()


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP, recall and NDCG at 20 of the candidate lists against August purchases."""
    o = _interactions(spark, data_dir)
    recs = ranking.popular_recent_candidates(o, "account_id", "sku", "order_at", AUGUST)
    return ranking.ranking_metrics(recs, _august_truth(o), "account_id", "sku", 20)


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's August candidates re-ordered by a learned model of purchase.

    Training examples are the candidate lists as of 2022-07-01 labelled by July
    purchases; the fitted boosted-tree model then scores the lists as of
    2022-08-01. Ranks follow the score, ties by sku.
    """
    from tablelab.operators import models
    from tablelab.operators.errors import top_k
    folder = new_folder(spark, "rerank")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    o = stored(_interactions(spark, data_dir), "orders")  # read many times below
    july = datetime(2022, 7, 1, tzinfo=timezone.utc)
    feats = ranking.CANDIDATE_FEATURES
    train = ranking.candidate_features(
        o, ranking.popular_recent_candidates(o, "account_id", "sku", "order_at", july),
        "account_id", "sku", "order_at", july)
    bought = ranking.purchased_in(o, "account_id", "sku", "order_at", july, AUGUST).withColumn("bought", F.lit(1))
    train = stored(train.join(bought, ["account_id", "sku"], "left").select(*feats, F.coalesce("bought", F.lit(0)).alias("bought")), "train")
    fitted = models.fit(train, "bought", feats, [], "boosted", task="classification", maxIter=30, maxDepth=3)
    aug = ranking.candidate_features(
        o, ranking.popular_recent_candidates(o, "account_id", "sku", "order_at", AUGUST),
        "account_id", "sku", "order_at", AUGUST)
    scored = fitted.score(aug)
    return top_k(scored, ["account_id"], [F.col("score").desc(), F.col("sku")], 20, "new_rank").select(
        "account_id", F.col("new_rank").cast("int").alias("rank"), "sku", "score", "source",
        F.col("rank").alias("list_rank"))


def ingest_order_feed(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the feed into a current-orders table (newest arrival per order wins) and
    set aside orders whose newest version has no order time.

    With the ``folder`` of an earlier run, the feed is merged into that run's table."""
    from tablelab.session import new_folder
    from tablelab.sources.feed import merge_feed_batch, quarantined_orders
    feed = read_table(spark, data_dir, "account_orders")
    folder = folder or new_folder(spark, "current_orders")
    current = merge_feed_batch(spark, feed, f"{folder}/table")
    quarantined_orders(spark, f"{folder}/table").write.mode("overwrite").parquet(f"{folder}/quarantine")
    return current


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each job returns, used by the test suite.


def _utc_day(c: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER))"


_CURRENT = """cur AS (
  SELECT order_id, account_id, order_at, ingested_at, sku, quantity,
         CASE WHEN lower(CAST(amount AS VARCHAR)) = 'nan' THEN NULL ELSE amount END AS amount, channel, promo_code, note
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM account_orders)
  WHERE rn = 1 AND order_at IS NOT NULL)"""

_TRAIN_ORDERS = "order_at < TIMESTAMPTZ '2022-07-01 00:00:00+00'"
_AUG = "TIMESTAMPTZ '2022-08-01 00:00:00+00'"

TOP_SKUS_SQL = f"""
WITH {_CURRENT},
c AS (SELECT lower(trim(channel)) AS channel, sku, count(*) AS n_orders FROM cur WHERE sku IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT channel, CAST(row_number() OVER (PARTITION BY channel ORDER BY n_orders DESC, sku) AS INTEGER)
  AS rank, sku, n_orders FROM c) WHERE rank <= 10
"""

DATETIME_PARTS_SQL = f"""
WITH {_CURRENT}, d AS (SELECT order_id, order_at, {_utc_day('order_at')} AS d FROM cur)
SELECT order_id, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
  CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) - 1 AS INTEGER) AS weekday,
  CAST(floor((epoch_us(order_at) % 86400000000) / 3600000000) AS INTEGER) AS hour,
  CAST(last_day(d) - d AS INTEGER) AS days_to_month_end
FROM d
"""

GROUP_RELATIVE_SQL = f"""
WITH {_CURRENT},
s AS (SELECT account_id, avg(amount) AS m, quantile_cont(amount, 0.5) AS med, stddev_samp(amount) AS sd
      FROM cur WHERE {_TRAIN_ORDERS} GROUP BY account_id)
SELECT order_id, account_id, CASE WHEN m <> 0 THEN amount / m END AS ratio_to_mean, amount - med AS diff_to_median,
  CASE WHEN sd <> 0 THEN (amount - m) / sd END AS zscore
FROM cur LEFT JOIN s USING (account_id)
"""

TIME_POSITION_SQL = f"""
WITH {_CURRENT}
SELECT order_id, account_id, row_number() OVER w AS position,
  (epoch_us(order_at) - min(epoch_us(order_at)) OVER (PARTITION BY account_id)) / 1e6 AS seconds_since_first,
  (epoch_us(order_at) - lag(epoch_us(order_at)) OVER w) / 1e6 AS seconds_since_previous
FROM cur WINDOW w AS (PARTITION BY account_id ORDER BY order_at, order_id)
"""

ORDER_SESSIONS_SQL = f"""
WITH {_CURRENT},
g AS (SELECT order_id, account_id, order_at,
        CASE WHEN lag(order_at) OVER w IS NULL
               OR (epoch_us(order_at) - lag(epoch_us(order_at)) OVER w) / 1e6 > 1800 THEN 1 ELSE 0 END AS s
      FROM cur WINDOW w AS (PARTITION BY account_id ORDER BY order_at, order_id))
SELECT order_id, account_id, order_at,
  sum(s) OVER (PARTITION BY account_id ORDER BY order_at, order_id ROWS UNBOUNDED PRECEDING) AS session_no
FROM g
"""

FREQUENCY_ENCODE_SQL = f"""
WITH {_CURRENT},
c AS (SELECT sku, count(*) AS k FROM cur WHERE {_TRAIN_ORDERS} AND sku IS NOT NULL GROUP BY sku),
t AS (SELECT count(sku) AS n FROM cur WHERE {_TRAIN_ORDERS})
SELECT order_id, cur.sku, CASE WHEN cur.sku IS NULL THEN NULL ELSE coalesce(c.k, 0) END AS sku_count,
  CASE WHEN cur.sku IS NULL THEN NULL ELSE coalesce(c.k, 0)::DOUBLE / t.n END AS sku_share
FROM cur LEFT JOIN c ON c.sku = cur.sku, t
"""

HANDLE_OUTLIERS_SQL = f"""
WITH {_CURRENT},
q AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM cur WHERE {_TRAIN_ORDERS}),
b AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT order_id, amount, CASE WHEN amount IS NULL THEN NULL ELSE least(greatest(amount, lo), hi) END AS clipped_amount,
  CASE WHEN amount IS NULL THEN NULL ELSE amount < lo OR amount > hi END AS is_outlier
FROM cur, b
"""

WITHIN_GROUP_DISTRIBUTION_SQL = f"""
WITH {_CURRENT}
SELECT channel, count(amount) AS n, quantile_cont(amount, 0.25) AS q25, quantile_cont(amount, 0.5) AS q50,
  quantile_cont(amount, 0.75) AS q75, quantile_cont(amount, 0.75) - quantile_cont(amount, 0.25) AS iqr,
  var_samp(amount) AS variance
FROM cur GROUP BY channel
"""

LATE_ORDER_REPORT_SQL = f"""
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at) AS rn FROM account_orders)
  WHERE rn = 1 AND order_at IS NOT NULL),
d AS (SELECT {_utc_day('order_at')} AS day, channel, (epoch_us(ingested_at) - epoch_us(order_at)) / 1e6 AS delay FROM f)
SELECT day, channel, count(*) AS n_orders, count(*) FILTER (WHERE delay > 259200) AS n_late,
  max(delay) AS max_delay_seconds
FROM d GROUP BY ALL
"""

CALENDAR_COVARIATES_SQL = f"""
WITH {_CURRENT}, o AS (SELECT order_id, order_at, {_utc_day('order_at')} AS day FROM cur),
m AS (SELECT o.order_id, o.day, c.is_holiday, c.promo_weight,
        row_number() OVER (PARTITION BY o.order_id ORDER BY c.published_at DESC) AS rn
      FROM o LEFT JOIN calendar_days c ON c.day = o.day AND c.published_at <= o.order_at)
SELECT order_id, day, is_holiday, promo_weight FROM m WHERE rn = 1
"""

HIERARCHICAL_AGGREGATES_SQL = f"""
WITH {_CURRENT}, j AS (SELECT a.region, a.segment, cur.account_id, cur.amount FROM cur JOIN accounts a USING (account_id))
SELECT CAST(3 - bit_count(grouping(region, segment, account_id)) AS INTEGER) AS level, region, segment, account_id,
  count(*) AS n_orders, sum(amount) AS total_amount, avg(amount) AS mean_amount
FROM j GROUP BY ROLLUP (region, segment, account_id)
"""

_PANEL = f"""daily AS (SELECT account_id, {_utc_day('order_at')} AS day, count(*) AS n_orders,
                    sum(coalesce(amount, 0.0)) AS amount FROM cur GROUP BY ALL),
first AS (SELECT account_id, min(day) AS d0 FROM daily GROUP BY account_id),
cal AS (SELECT account_id, CAST(unnest(generate_series(d0, DATE '2022-08-31', INTERVAL 1 DAY)) AS DATE) AS day
        FROM first WHERE d0 <= DATE '2022-08-31'),
panel AS (SELECT cal.account_id, cal.day, coalesce(daily.n_orders, 0) AS n_orders,
            coalesce(daily.amount, 0.0) AS amount FROM cal LEFT JOIN daily USING (account_id, day))"""

DAILY_ORDER_PANEL_SQL = f"""
WITH {_CURRENT}, {_PANEL}
SELECT account_id, day, n_orders, amount FROM panel
"""

LAG_FEATURES_SQL = f"""
WITH {_CURRENT}, {_PANEL}
SELECT p.account_id, p.day, a.n_orders AS lag_1, b.n_orders AS lag_7, c.n_orders AS lag_28
FROM panel p LEFT JOIN panel a ON a.account_id = p.account_id AND a.day = p.day - 1
LEFT JOIN panel b ON b.account_id = p.account_id AND b.day = p.day - 7
LEFT JOIN panel c ON c.account_id = p.account_id AND c.day = p.day - 28
"""

ROLLING_FEATURES_SQL = f"""
WITH {_CURRENT}, {_PANEL}
SELECT account_id, day,
  avg(n_orders) OVER w7 AS mean_7, stddev_samp(n_orders) OVER w7 AS std_7, min(n_orders) OVER w7 AS min_7,
  max(n_orders) OVER w7 AS max_7, avg(n_orders) OVER w28 AS mean_28, stddev_samp(n_orders) OVER w28 AS std_28,
  min(n_orders) OVER w28 AS min_28, max(n_orders) OVER w28 AS max_28
FROM panel
WINDOW w7 AS (PARTITION BY account_id ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
       w28 AS (PARTITION BY account_id ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

HORIZON_TARGETS_SQL = f"""
WITH {_CURRENT}, {_PANEL}, h AS (SELECT unnest([1, 7, 14]) AS horizon)
SELECT p.account_id, p.day AS origin, CAST(h.horizon AS INTEGER) AS horizon, p.n_orders AS origin_orders,
  t.n_orders AS target
FROM panel p CROSS JOIN h JOIN panel t ON t.account_id = p.account_id AND t.day = p.day + h.horizon
"""

REMAINING_ORDER_DAYS_SQL = f"""
WITH {_CURRENT}, d AS (SELECT DISTINCT account_id, {_utc_day('order_at')} AS day FROM cur),
past AS (SELECT account_id, count(*) AS past_order_days FROM d WHERE day < DATE '2022-08-01' GROUP BY account_id),
cal AS (SELECT account_id, past_order_days,
          CAST(unnest(generate_series(DATE '2022-08-01', DATE '2022-08-31', INTERVAL 1 DAY)) AS DATE) AS day FROM past)
SELECT c.account_id, c.day,
  (SELECT count(*) FROM d WHERE d.account_id = c.account_id AND d.day >= c.day AND d.day <= DATE '2022-08-31')
    AS remaining_order_days,
  (SELECT count(*) FROM d WHERE d.account_id = c.account_id AND d.day >= DATE '2022-08-01' AND d.day < c.day)
    AS order_days_so_far,
  c.past_order_days
FROM cal c
"""

GROUP_AGGREGATES_SQL = f"""
WITH {_CURRENT},
s AS (SELECT account_id, count(*) AS n_orders, avg(amount) AS mean_amount, stddev_samp(amount) AS std_amount,
        min(amount) AS min_amount, max(amount) AS max_amount
      FROM cur WHERE order_at < TIMESTAMPTZ '2022-06-01 00:00:00+00' GROUP BY account_id)
SELECT snapshot_id, a.account_id, coalesce(s.n_orders, 0) AS n_orders, mean_amount, std_amount, min_amount, max_amount
FROM account_snapshots a LEFT JOIN s USING (account_id)
"""

TIME_GROUP_SPLIT_SQL = f"""
WITH {_CURRENT},
h AS (SELECT *, CAST(('0x' || substr(md5('42:accounts:' || CAST(account_id AS VARCHAR)), 1, 8)) AS BIGINT)
        / 4294967296.0 < 0.2 AS held FROM cur)
SELECT order_id, account_id, order_at,
  CASE WHEN held AND order_at >= TIMESTAMPTZ '2022-07-01 00:00:00+00' THEN 'test' WHEN held THEN 'excluded'
       ELSE 'train' END AS split
FROM h
"""

COVISITATION_SQL = f"""
WITH {_CURRENT},
b AS (SELECT DISTINCT account_id, {_utc_day('order_at')} AS day, sku FROM cur WHERE sku IS NOT NULL),
ok AS (SELECT account_id, day FROM b GROUP BY ALL HAVING count(*) <= 30),
bb AS (SELECT b.* FROM b JOIN ok USING (account_id, day)),
p AS (SELECT x.sku, y.sku AS partner, count(*) AS n_baskets FROM bb x JOIN bb y
        ON x.account_id = y.account_id AND x.day = y.day AND x.sku <> y.sku GROUP BY ALL)
SELECT * FROM (SELECT sku, CAST(row_number() OVER (PARTITION BY sku ORDER BY n_baskets DESC, partner) AS INTEGER)
  AS rank, partner, n_baskets FROM p) WHERE rank <= 10
"""

_CANDIDATES = f"""before AS (SELECT * FROM cur WHERE order_at < {_AUG} AND sku IS NOT NULL),
last AS (SELECT account_id, sku, max(order_at) AS t FROM before GROUP BY ALL),
recent AS (SELECT * FROM (SELECT account_id, sku, row_number() OVER (PARTITION BY account_id ORDER BY t DESC, sku) AS rank
           FROM last) WHERE rank <= 5),
pop AS (SELECT sku, sum(pow(0.5, ((epoch_us({_AUG}) - epoch_us(order_at)) / 1e6 / 86400.0) / 14.0)) AS popularity
        FROM before GROUP BY sku),
nrec AS (SELECT account_id, count(*) AS k FROM recent GROUP BY account_id),
popc AS (SELECT n.account_id, p.sku, n.k,
           row_number() OVER (PARTITION BY n.account_id ORDER BY p.popularity DESC, p.sku) AS r
         FROM nrec n CROSS JOIN pop p
         WHERE NOT EXISTS (SELECT 1 FROM recent x WHERE x.account_id = n.account_id AND x.sku = p.sku)),
cands AS (SELECT account_id, CAST(rank AS INTEGER) AS rank, sku, 'recent' AS source FROM recent
          UNION ALL SELECT account_id, CAST(r + k AS INTEGER), sku, 'popular' FROM popc WHERE r + k <= 20)"""

POPULAR_RECENT_CANDIDATES_SQL = f"""
WITH {_CURRENT}, {_CANDIDATES}
SELECT account_id, rank, sku, source FROM cands
"""

RANKING_METRICS_SQL = f"""
WITH {_CURRENT}, {_CANDIDATES},
truth AS (SELECT DISTINCT account_id, sku FROM cur WHERE order_at >= {_AUG}
          AND order_at < TIMESTAMPTZ '2022-09-01 00:00:00+00' AND sku IS NOT NULL),
t AS (SELECT account_id, count(*) AS tn FROM truth GROUP BY account_id),
h AS (SELECT c.account_id, c.rank, CASE WHEN tr.sku IS NULL THEN 0 ELSE 1 END AS hit, t.tn
      FROM cands c JOIN t USING (account_id) LEFT JOIN truth tr ON tr.account_id = c.account_id AND tr.sku = c.sku),
r AS (SELECT *, sum(hit) OVER (PARTITION BY account_id ORDER BY rank ROWS UNBOUNDED PRECEDING) AS hits FROM h),
u AS (SELECT account_id, any_value(tn) AS tn,
        coalesce(sum(CASE WHEN hit = 1 THEN hits / rank END), 0) / least(any_value(tn), 20) AS ap,
        sum(hit) / any_value(tn) AS recall,
        coalesce(sum(CASE WHEN hit = 1 THEN 1 / log2(rank + 1) END), 0)
          / (SELECT sum(1 / log2(i + 1)) FROM range(1, least(any_value(tn), 20) + 1) g(i)) AS ndcg
      FROM r GROUP BY account_id)
SELECT count(*) AS n_users, avg(ap) AS map_at_k, avg(recall) AS recall_at_k, avg(ndcg) AS ndcg_at_k FROM u
"""

INGEST_ORDER_FEED_SQL = f"""
WITH {_CURRENT} SELECT * FROM cur
"""

ORDER_STREAM_DAILY_SQL = f"""
WITH {_CURRENT}
SELECT account_id, {_utc_day('order_at')} AS day, count(*) AS n_orders, sum(amount) AS amount
FROM cur GROUP BY ALL
"""
