"""Features of the modelling table from the order feed, as it was known at each snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.columns import nan_to_null, utc_date
from tablelab.operators.asof import history_at, version_intervals
from tablelab.sources.tables import read_table

ROWS_PER_TASK = 250_000


def snapshot_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order history of every snapshot's account, without anything that the feed delivered later.

    Training on current orders would leak: corrections and late orders arrive
    after the snapshot was scored. Counts are 0 without orders, other features null.
    """
    shots = read_table(spark, data_dir, "account_snapshots").select("snapshot_id", "account_id", "snapshot_at")
    feed = read_table(spark, data_dir, "account_orders").select("order_id", "account_id", "order_at", "ingested_at", "sku", "amount")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + feed.count() // ROWS_PER_TASK)
    found = history_at(
        version_intervals(feed, "order_id", "ingested_at"), shots, "account_id", "snapshot_at", "order_at", "ingested_at", "90 days",
        totals={"n_orders_total": F.count("*"), "last_order_at": F.max("order_at")},
        recents={"n_orders_90d": F.count("*"), "spend_90d": F.sum(nan_to_null("amount")),
                 "n_skus_90d": F.count_distinct("sku"), "order_days_90d": F.count_distinct(utc_date("order_at"))}, partitions=tasks)
    age = F.unix_micros("snapshot_at") - F.unix_micros("last_order_at")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return shots.join(found, ["account_id", "snapshot_at"], "left").select(
        "snapshot_id", "account_id", count("n_orders_total"), count("n_orders_90d"), "spend_90d", count("n_skus_90d"),
        count("order_days_90d"), F.floor(age / 86_400_000_000).cast("bigint").alias("days_since_last_order"))


SNAPSHOT_ORDER_FEATURES_SQL = """
WITH known AS (
  SELECT s.snapshot_id, s.snapshot_at, o.order_id, max_by(o, o.ingested_at) AS o
  FROM account_snapshots s JOIN (SELECT DISTINCT account_id, order_id FROM account_orders) a ON a.account_id = s.account_id
  JOIN account_orders o ON o.order_id = a.order_id AND o.ingested_at <= s.snapshot_at
  GROUP BY ALL
), history AS (
  SELECT snapshot_id, snapshot_at, o.account_id, o.order_at, o.sku,
         CASE WHEN o.amount::VARCHAR <> 'nan' THEN o.amount END AS amount,
         o.order_at > snapshot_at - INTERVAL 90 DAY AS recent
  FROM known WHERE o.order_at <= snapshot_at
)
SELECT s.snapshot_id, s.account_id, count(h.order_at) AS n_orders_total, count(h.order_at) FILTER (h.recent) AS n_orders_90d,
       sum(h.amount) FILTER (h.recent) AS spend_90d, count(DISTINCT h.sku) FILTER (h.recent) AS n_skus_90d,
       count(DISTINCT h.order_at::DATE) FILTER (h.recent) AS order_days_90d,
       (epoch_us(s.snapshot_at) - epoch_us(max(h.order_at))) // 86400000000 AS days_since_last_order
FROM account_snapshots s LEFT JOIN history h ON h.snapshot_id = s.snapshot_id AND h.account_id = s.account_id
GROUP BY s.snapshot_id, s.account_id, s.snapshot_at
"""
