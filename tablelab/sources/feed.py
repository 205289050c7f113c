"""The raw order feed: current versions, first arrivals, and a restartable upsert.

The feed re-sends and corrects orders, so every reader first reduces it to
one row per order. Both reductions are single hash aggregates keyed by
``order_id`` with partial (map-side) aggregation; order ids are not skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.columns import nan_to_null
from tablelab.sources.files import path_exists
from tablelab.sources.tables import SCHEMAS, read_table

FEED_COLUMNS = ["order_id", "account_id", "order_at", "ingested_at", "sku", "quantity", "amount",
                "channel", "promo_code", "note"]


def _pick(feed: DataFrame, agg, cols: list[str]) -> DataFrame:
    others = [c for c in cols if c != "order_id"]
    return (feed.groupBy("order_id")
            .agg(agg(F.struct(*others), "ingested_at").alias("__r"))
            .select("order_id", *[F.col(f"__r.{c}").alias(c) for c in others]))


def latest_versions(feed: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per order_id the row with the greatest ingested_at (rows tied there are identical)."""
    cols = cols or [c for c in FEED_COLUMNS if c in feed.columns]
    return _pick(feed, F.max_by, cols)


def first_arrivals(feed: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per order_id the row with the smallest ingested_at."""
    cols = cols or [c for c in FEED_COLUMNS if c in feed.columns]
    return _pick(feed, F.min_by, cols)


def current_orders(feed: DataFrame, cols: list[str] | None = None, nan_amount_to_null: bool = True) -> DataFrame:
    """Latest version of every order whose order time is known; NaN amounts become NULL."""
    cur = latest_versions(feed, cols).filter(F.col("order_at").isNotNull())
    if nan_amount_to_null and "amount" in cur.columns:
        cur = cur.withColumn("amount", nan_to_null("amount"))
    return cur


def read_current_orders(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    """Current orders of ``data_dir``'s feed, reading only the needed columns."""
    out = list(dict.fromkeys(["order_id"] + (cols or FEED_COLUMNS)))
    need = list(dict.fromkeys(["order_id", "ingested_at", "order_at"] + out))
    feed = read_table(spark, data_dir, "account_orders").select(*need)
    return current_orders(feed, need).select(*out)


# ---------------------------------------------------------------------------
# Restartable upsert of feed batches into a current-orders table.

N_BUCKETS = 64


def _bucket(col="order_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(N_BUCKETS)).cast("int")


def merge_feed_batch(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Upsert one batch of raw feed rows into the current-orders table at ``table_path``.

    The table is partitioned by a hash bucket of order_id; only buckets the
    batch touches are rewritten (dynamic partition overwrite), each with the
    newest version of every order. Because the merge keeps the greatest
    ingested_at per order and equal versions are identical, re-running a batch
    after a stop changes nothing, and merging the feed batch by batch in
    arrival order gives the same table as one merge of everything.
    Rows whose chosen version has no order time are kept in the table (so a
    later correction can replace them) and exposed through
    :func:`quarantined_orders`.
    """
    from tablelab.session import shared_dir

    shared_dir(spark)
    batch = batch.select(*FEED_COLUMNS).withColumn("amount", nan_to_null("amount"))
    batch = batch.withColumn("bucket", _bucket())
    touched = batch.select("bucket").distinct()
    merged_input = batch
    if path_exists(spark, table_path):  # any other trouble in reading the table must not empty it
        existing = spark.read.schema(SCHEMAS["account_orders"] + ", bucket INT").parquet(table_path)
        merged_input = existing.join(touched, "bucket", "left_semi").unionByName(batch)
    merged = latest_versions(merged_input, FEED_COLUMNS).withColumn("bucket", _bucket())
    # Cut lineage before overwriting partitions that the merge itself reads.
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(table_path))
    return read_merged(spark, table_path)


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    t = spark.read.schema(SCHEMAS["account_orders"] + ", bucket INT").parquet(table_path)
    return t.filter(F.col("order_at").isNotNull()).select(*FEED_COLUMNS)


def quarantined_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """Orders whose newest version has no order time."""
    t = spark.read.schema(SCHEMAS["account_orders"] + ", bucket INT").parquet(table_path)
    return t.filter(F.col("order_at").isNull()).select(*FEED_COLUMNS)
