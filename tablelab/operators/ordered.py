"""Ordered computations that never put a whole group into one task.

A window partitioned by a group key sends every row of that group to one
task; one hot key holding a third of the rows would then dominate a job.
These helpers follow the distributed running-sum plan instead:

1. range-partition the rows on (group, order) so that a large group spans
   many consecutive partitions, and pin each row's partition ("slice") with a
   reliable checkpoint;
2. compute running sums inside each (group, partition) slice;
3. total each slice (a tiny table: at most groups + partitions rows), turn
   the totals into per-slice offsets with a window over that small table,
   and add the offsets back with an equi-join on (group, slice).

Slice boundaries only affect balance, never the result, so results are exact.
Exact quantiles, positions, lags and running counts are built on top.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.columns import null_safe_join
from tablelab.session import shared_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_sums(df: DataFrame, by: list[str], order: list[Column], sums: dict[str, Column],
                 partitions: int | None = None, total: dict[str, str] | None = None,
                 previous: str | None = None) -> DataFrame:
    """Add inclusive running sums of each ``sums`` expression within ``by`` groups.

    ``order`` must make rows of a group totally ordered (break ties with a key)
    when the caller needs a deterministic running value per row. ``total`` maps
    names of further columns to the running sums whose group totals they hold.
    ``previous`` names a column for the first ``order`` column's value on the
    preceding row (NULL on the first); that column must then be ascending.
    """
    total = total or {}
    n = _partitions(df, partitions)
    tmp = df
    for name, expr in sums.items():
        tmp = tmp.withColumn(f"__v_{name}", expr)
    if previous:
        tmp = tmp.withColumn("__first", order[0])
    # The slice of every row is fixed once and written to the shared checkpoint
    # folder: range bounds come from sampling, so two evaluations of the same
    # plan (or a retried stage) could otherwise cut slices differently.
    shared_dir(df.sparkSession)
    ranged = (tmp.repartitionByRange(n, *[F.col(b) for b in by], *order)
              .withColumn("__slice", F.spark_partition_id())
              .checkpoint(eager=True))
    w_local = (Window.partitionBy(*[F.col(b) for b in by], F.col("__slice")).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged
    for name in sums:
        local = local.withColumn(f"__l_{name}", F.sum(f"__v_{name}").over(w_local))
    totals = ranged.groupBy(*by, "__slice").agg(
        *[F.sum(f"__v_{name}").alias(f"__t_{name}") for name in sums],
        *([F.max("__first").alias("__end")] if previous else []))
    w_prev = (Window.partitionBy(*[F.col(b) for b in by]).orderBy("__slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    w_group = Window.partitionBy(*[F.col(b) for b in by])
    offsets = totals.select(
        *by, "__slice", *[F.sum(f"__t_{name}").over(w_group).alias(whole) for whole, name in total.items()],
        *([F.max("__end").over(w_prev).alias("__before")] if previous else []),
        *[F.coalesce(F.sum(f"__t_{name}").over(w_prev), F.lit(0)).alias(f"__o_{name}") for name in sums])
    if previous:
        w_order = Window.partitionBy(*[F.col(b) for b in by], F.col("__slice")).orderBy(*order)
        local = local.withColumn(previous, F.lag("__first").over(w_order))
    joined = null_safe_join(local, offsets, list(by) + ["__slice"])
    out = joined
    for name in sums:
        out = out.withColumn(name, F.col(f"__l_{name}") + F.col(f"__o_{name}"))
    if previous:
        # the rows are sorted, so the last value of the earlier slices is their largest
        out = out.withColumn(previous, F.coalesce(previous, "__before")).drop("__first", "__before")
    drop = ["__slice"] + [f"__{p}_{name}" for name in sums for p in ("v", "l", "o")]
    return out.drop(*drop)


def positions(df: DataFrame, by: list[str], order: list[Column], name: str = "position",
              partitions: int | None = None) -> DataFrame:
    """1-based position of each row in its ``by`` group under ``order``."""
    return running_sums(df, by, order, {name: F.lit(1).cast("bigint")}, partitions)


def previous_value(df: DataFrame, by: list[str], order: list[Column], name: str, position: str = "__pos") -> DataFrame:
    """Position of each row, and the value of the first ``order`` column on the preceding row (NULL for the first)."""
    return running_sums(df, by, order, {position: F.lit(1).cast("bigint")}, previous=name)


def exact_quantiles(df: DataFrame, by: list[str], value: Column, qs: dict[str, float],
                    partitions: int | None = None, with_count: str | None = None, times: Column | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    The quantile q of n sorted values sits at position h = q (n - 1); the result
    is x[floor h] + (x[floor h + 1] - x[floor h]) (h - floor h), the rule used
    by pandas and DuckDB's ``quantile_cont``. NULL values are ignored. Returns one
    row per group with a column per entry of ``qs`` (and the count when
    ``with_count`` names it). Equal values are counted first, so a value that
    fills the column is one row from then on; an order statistic is the value
    whose running count reaches its position. ``times`` tells how often each row's value counts (once by default).
    """
    times = F.lit(1).cast("bigint") if times is None else times
    counted = (df.select(*by, value.cast("double").alias("__x"), times.alias("__n")).filter(F.col("__x").isNotNull())
               .groupBy(*by, "__x").agg(F.sum("__n").alias("__c")))
    ranked = running_sums(counted, by, [F.col("__x")], {"__upto": F.col("__c")}, partitions, total={"__n": "__upto"})

    def value_at(position: Column) -> Column:
        here = (F.col("__upto") - F.col("__c") < position) & (position <= F.col("__upto"))
        return F.max(F.when(here, F.col("__x")))

    n, aggs = F.col("__n"), [F.max("__n").alias("__count")]
    for i, q in enumerate(qs.values()):
        low = F.floor(F.lit(float(q)) * (n - 1)).cast("bigint") + 1
        aggs += [value_at(low).alias(f"__lo{i}"), value_at(F.least(low + 1, n)).alias(f"__hi{i}")]
    found = ranked.groupBy(*by).agg(*aggs)
    out = []
    for i, (name, q) in enumerate(qs.items()):
        h = F.lit(float(q)) * (F.col("__count") - 1)
        low, high, part = F.col(f"__lo{i}"), F.col(f"__hi{i}"), h - F.floor(h)
        out.append(F.when(part == 0, low).otherwise(low + (high - low) * part).alias(name))
    if with_count:
        out.append(F.col("__count").alias(with_count))
    return found.select(*by, *out)
