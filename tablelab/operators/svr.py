"""Linear support-vector regression, which MLlib lacks.

Errors of up to ``epsilon`` cost nothing, larger ones the square of what
exceeds it, plus a penalty on the weights. The loss is quadratic between the
points where a row enters or leaves the margin, so Newton's method ends after a
few steps. Each step is one distributed aggregate: tasks send sums over their
rows whose size depends on the number of features alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def margin_sums(rows: DataFrame, weights: np.ndarray, epsilon: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, its gradient and second derivative, summed over ``rows`` (``x`` with a leading 1, ``label``, how many ``times`` it counts)."""
    p = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + p + p * p)
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, p)
            error = x @ weights - batch.column("label").to_numpy()
            over = np.sign(error) * np.maximum(np.abs(error) - epsilon, 0)
            times = batch.column("times").to_numpy()
            active, n = x[over != 0], times[over != 0, None]
            total += np.concatenate(([over @ (times * over) / 2], (times * over) @ x, (active.T @ (n * active)).ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = rows.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(1 + p + p * p)
    for row in found:
        total[row.place] = row.value
    return total[0], total[1:p + 1], total[p + 1:].reshape(p, p)


def fit_linear_svr(data: DataFrame, epsilon: float = 0.1, penalty: float = 1.0, steps: int = 50, tol: float = 1e-14,
                   times: str | None = None) -> np.ndarray:
    """Intercept and weights for ``features`` and ``label``; the intercept isn't penalised.

    Minimises penalty / 2 |w|^2 + 1/2 sum max(0, |error| - epsilon)^2. ``data`` should be stored, as every step reads it.
    ``times`` names a column that tells how often each row counts.
    """
    n = F.lit(1.0) if times is None else F.col(times).cast("double")
    rows = data.select(F.concat(F.array(F.lit(1.0)), vector_to_array("features")).alias("x"), F.col("label").cast("double").alias("label"), n.alias("times"))
    first = rows.first()
    if first is None:
        raise ValueError("no training rows")
    ridge = np.full(len(first.x), float(penalty))
    ridge[0] = 0.0

    def at(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, gradient, second = margin_sums(rows, w, epsilon)
        return loss + ridge @ (w * w) / 2, gradient + ridge * w, second + np.diag(ridge)

    w = np.zeros(len(ridge))
    loss, gradient, second = at(w)
    for _ in range(steps):
        step = -np.linalg.lstsq(second, gradient, rcond=None)[0]
        if -(gradient @ step) <= tol * max(loss, tol):
            break
        size = 1.0
        while (new := at(w + size * step))[0] > loss + 1e-4 * size * (gradient @ step) and size > 1e-6:
            size /= 2
        if new[0] >= loss:
            break
        w, (loss, gradient, second) = w + size * step, new
    return w
