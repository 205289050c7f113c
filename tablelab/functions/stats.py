"""Moment corrections that turn Spark's population moments into sample estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_skewness(x: Column) -> Column:
    """Bias-corrected skewness G1 = g1 * sqrt(n(n-1)) / (n-2).

    NULL for fewer than three values; 0.0 for a constant column.
    """
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    constant = F.min(x) == F.max(x)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(constant, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def sample_kurtosis(x: Column) -> Column:
    """Bias-corrected excess kurtosis ((n+1) g2 + 6)(n-1) / ((n-2)(n-3)).

    NULL for fewer than four values; 0.0 for a constant column.
    """
    n = F.count(x).cast("double")
    g2 = F.kurtosis(x)
    constant = F.min(x) == F.max(x)
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(constant, F.lit(0.0))
        .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    )


def abs_pearson(x: Column, y: Column) -> Column:
    """abs(Pearson correlation) over complete pairs; NULL when either side is constant.

    Built on the regression aggregates, which skip incomplete pairs and never
    divide by zero under ANSI mode.
    """
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    # rounding can leave a constant column with a tiny spread, so its ends are compared
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varied & (sxx > 0) & (syy > 0), F.abs(sxy / F.sqrt(sxx * syy)))


def safe_ratio(num: Column, den: Column, zero=0.0) -> Column:
    """num / den, or ``zero`` when den is 0 or NULL."""
    return F.coalesce(F.try_divide(num, den), F.lit(zero))
