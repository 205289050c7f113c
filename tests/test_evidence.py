"""Shuffled labels drawn from margins, and the text classifier. All rows are made up."""

import random

import numpy as np

from tablelab.operators.eda import _hypergeometric, shuffled_information
from tablelab.operators.text import classify_texts


def test_drawn_tables_behave_like_shuffled_labels(spark):
    rng = np.random.default_rng(1)
    x, y = rng.integers(0, 6, 500), (rng.random(500) < 0.3).astype(int)

    def information(x, y):
        table = np.histogram2d(x, y, bins=(6, 2))[0]
        p = table / table.sum()
        return (p[p > 0] * np.log((p / p.sum(1, keepdims=True) / p.sum(0))[p > 0])).sum()

    shuffled = [information(x, rng.permutation(y)) for _ in range(2000)]
    margins = spark.createDataFrame([("f", str(v), int((x == v).sum())) for v in range(6)] + [("g", None, 500)], "feature string, x string, n long")
    rows = shuffled_information(margins, [int((y == 0).sum()), int(y.sum())], 2000, 3).collect()
    drawn = [r.mutual_information for r in rows if r.feature == "f"]
    assert len(drawn) == 2000 and all(abs(r.mutual_information) < 1e-12 for r in rows if r.feature == "g")
    assert np.allclose(np.quantile(drawn, [0.1, 0.5, 0.9]), np.quantile(shuffled, [0.1, 0.5, 0.9]), atol=1e-3)


def test_draws_beyond_the_exact_limit(spark):
    rng = np.random.default_rng(1)
    good, bad = np.full(2000, 3 * 10 ** 9), np.full(2000, 10 ** 9)
    taken = _hypergeometric(rng, good, bad, np.full(2000, 10 ** 6))
    assert abs(taken.mean() - 750_000) < 60 and 380 < taken.std() < 480
    assert (_hypergeometric(rng, good, bad * 0, np.full(2000, 5)) == 5).all()
