"""Column-expression helpers shared by the operators."""

from tablelab.functions.columns import (
    LOWER_IS_BETTER,
    days_between,
    epoch_seconds,
    lower_is_better,
    nan_to_null,
    null_safe_join,
    seeded_hash,
    seeded_unit,
    utc_date,
    utc_hour,
    utc_ts,
)

__all__ = [
    "LOWER_IS_BETTER", "days_between", "epoch_seconds", "lower_is_better", "nan_to_null",
    "null_safe_join", "seeded_hash", "seeded_unit", "utc_date", "utc_hour", "utc_ts",
]
