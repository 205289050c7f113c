"""TF-IDF tables, with texts made up for the tests."""

import math
import os
import re
from collections import Counter

import pytest

from tablelab.operators import text
from tablelab.session import shared_dir


def test_term_counts_are_stored_once_as_parquet(spark):
    folder = os.path.join(shared_dir(spark).removeprefix("file:"), "term_counts")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    docs = spark.createDataFrame([(1, "one Two two"), (2, "two"), (2, "two three"), (None, "one"), (3, None)], "doc_id long, text string")
    assert text.tfidf(docs, "doc_id", "text").count() == 5
    new, = set(os.listdir(folder)) - before
    got = {(r.doc_id, r.term): r.tf for r in spark.read.parquet(f"{folder}/{new}").collect()}
    assert got == {(1, "one"): 1, (1, "two"): 2, (2, "two"): 2, (2, "three"): 1, (None, "one"): 1}


def test_weights_come_from_tasks_of_a_bounded_amount_of_text(spark, monkeypatch):
    monkeypatch.setattr(text, "TEXT_BYTES_PER_TASK", 12)
    rows = [(1, "one Two two"), (2, "two"), (2, "two three"), (None, "one"), (None, "one four"), (3, None), (4, ""), (5, "- !"), (6, "ÄÖ 7 äö")]
    found = text.tfidf(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")  # 51 bytes of text
    assert re.search(r"RepartitionByExpression \[doc_id#\d+L\], 5\b", found._jdf.queryExecution().optimizedPlan().toString())
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()

    tf = Counter((key, term) for key, words in rows for term in re.findall(r"\w+", (words or "").lower()))
    df = Counter(term for _, term in tf)
    w = {(key, term): n * (math.log((1 + len(rows)) / (1 + df[term])) + 1) for (key, term), n in tf.items()}
    norms = {key: math.sqrt(sum(x * x for (k, _), x in w.items() if k == key)) for key, _ in w}
    assert {(r.doc_id, r.term): r.weight for r in found.collect()} == pytest.approx({k: x / norms[k[0]] for k, x in w.items()})
