"""Column expressions used across operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metric names whose smaller values are better; every other metric is larger-is-better.
LOWER_IS_BETTER = ["rmse", "mae", "mape", "median_ae", "max_error", "log_loss", "brier_score"]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass through (missing means NULL or NaN)."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def utc_ts(value: str | date | datetime) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time, whatever the session time zone."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01T00:00:00Z as a double, with microseconds."""
    return F.unix_micros(col(ts)) / F.lit(1_000_000.0)


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts) -> Column:
    micros = F.pmod(F.unix_micros(col(ts)), F.lit(86_400_000_000))
    return F.floor(micros / F.lit(3_600_000_000)).cast("int")


def days_between(later, earlier) -> Column:
    return F.datediff(col(later), col(earlier))


def seeded_hash(seed, *keys) -> Column:
    """A 32-bit non-negative integer drawn from ``seed`` and the key values only.

    It is the first 8 hex digits of md5('seed:key...'), so the same value can
    be computed in any engine and does not depend on partitioning or row order.
    """
    parts = [F.lit(str(seed))] + [col(k).cast("string") for k in keys]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8), 16, 10).cast("bigint")


def seeded_unit(seed, *keys) -> Column:
    """A uniform draw in [0, 1) from ``seed`` and the key values only."""
    return seeded_hash(seed, *keys) / F.lit(4294967296.0)


def lower_is_better(metric) -> Column:
    return col(metric).isin(LOWER_IS_BETTER)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keys appear once in the output."""
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])
