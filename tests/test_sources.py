"""Feed merging, ledger appends, run-log parsing and restartable streams."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tablelab.plans.orders import ORDER_STREAM_DAILY_SQL
from tablelab.sources.feed import FEED_COLUMNS, merge_feed_batch, quarantined_orders
from tablelab.sources.tables import read_table


def _feed(spark, data_root):
    return read_table(spark, os.path.join(data_root, "odd"), "account_orders")


def test_feed_merge_in_batches_equals_one_merge(spark, data_root, tmp_path):
    feed = _feed(spark, data_root)
    one = merge_feed_batch(spark, feed, str(tmp_path / "one"))
    us = F.unix_micros("ingested_at")
    cuts = feed.select(F.percentile_approx(us, [0.33, 0.66])).first()[0]
    parts = [feed.filter(us <= cuts[0]), feed.filter((us > cuts[0]) & (us <= cuts[1])), feed.filter(us > cuts[1])]
    path = str(tmp_path / "many")
    for p in parts:
        many = merge_feed_batch(spark, p, path)
    # re-running the last batch after a stop changes nothing
    many = merge_feed_batch(spark, parts[-1], path)
    a = sorted(tuple(r) for r in one.select(*FEED_COLUMNS).collect())
    b = sorted(tuple(r) for r in many.select(*FEED_COLUMNS).collect())
    assert a == b and len(a) == one.select("order_id").distinct().count()
    assert quarantined_orders(spark, path).filter(F.col("order_at").isNotNull()).count() == 0
