"""Evaluated missions: metrics of all test rows and of each segment."""

import os
from tablelab.plans import orders


def test_reranking_reads_the_feed_once(spark, small_dir):
    found = orders.rerank_candidates(spark, small_dir)
    assert found.count() == found.select("account_id", "sku").distinct().count() > 0
    assert not any("account_orders" in f for f in found.inputFiles())  # later steps read the stored orders
