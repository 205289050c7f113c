"""Candidate pairs of an exact set-similarity join, without listing whole groups of copies.

Each set's tokens follow one order, rare tokens first. Sets that are similar
enough share one of their first tokens (the prefix), and their first shared
token stands early enough in both for the rest to suffice. ``postings`` tables
hold one row per prefix token: ``token``, ``item`` (the set), ``size`` and
``place`` (from 1).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    """How many first tokens must be looked at for a Jaccard similarity of ``percent`` %."""
    return size - -(-percent * size // 100) + 1


def can_match(a: str, b: str, percent: int) -> Column:
    """Length and position filter for two postings of one token, taken as the first that the sets share."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    rest = 1 + F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))
    return (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)) \
        & ((100 + percent) * rest >= percent * (size_a + size_b))


def shared_postings(postings: DataFrame) -> DataFrame:
    """Only the postings whose token more than one set has."""
    shared = postings.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1").select("token")
    return postings.join(shared, "token")


def similar(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether intersection over union reaches ``percent`` %, in whole numbers."""
    return 100 * shared >= percent * (size_a + size_b - shared)
