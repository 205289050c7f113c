"""What a feed had delivered by given moments.

A feed re-sends and corrects its records, so the same record reads differently
at different times. Each delivered version counts from its arrival until the
next version of the same record arrives. Moments are matched with these
intervals per entity, by an equi-join with the entity's own moments, never by a
range join over the whole feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_intervals(feed: DataFrame, key: str, arrived: str) -> DataFrame:
    """Distinct versions of every record, with ``replaced_at``: when the next one arrived, null for the newest.

    Rows with equal ``key`` and ``arrived`` are copies of one version. They stand
    next to each other in order of arrival, so the last one of them is found by the
    same look at the next row that tells ``replaced_at``, with one shuffle for both.
    """
    w = Window.partitionBy(key).orderBy(arrived)
    is_copy = F.col("__more").isNotNull() & F.col("replaced_at").eqNullSafe(F.col(arrived))
    return feed.withColumn("replaced_at", F.lead(arrived).over(w)).withColumn("__more", F.lead(F.lit(1)).over(w)).filter(~is_copy).drop("__more")


def history_at(versions: DataFrame, moments: DataFrame, entity: str, moment: str, happened: str, arrived: str,
               recent: str, totals: dict[str, Column], recents: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Features of each distinct (``entity``, ``moment``) from what was known then.

    A version counts at a moment when it had arrived, was not yet replaced, and
    its event (``happened``) was not in the future; an unknown event time never
    counts. ``totals`` are aggregates over the whole history whose names tell how
    they add up over time: ``n_`` and ``sum_`` are summed, ``first_`` takes the
    smallest and ``last_`` the largest. ``recents`` are any aggregates over the
    events later than the moment less the interval ``recent``.

    A newest version counts from one moment on for good, so it is added once, at
    the first, and carried forward. Only replaced versions and recent events are listed for every moment.
    Listing and counting them takes memory in proportion to a task's events; ``partitions`` deals these to so many tasks.
    """
    times = moments.select(entity, moment).distinct()
    own = times.groupBy(entity).agg(F.array_sort(F.collect_list(moment)).alias("__times"))
    known = F.filter("__times", lambda t: (t >= F.col(arrived)) & (t >= F.col(happened))
                     & (F.col("replaced_at").isNull() | (t < F.col("replaced_at"))))
    seen = versions.filter(F.col(happened).isNotNull()).join(own, entity).withColumn("__known", known).filter(F.size("__known") > 0).drop("__times")

    at = [entity, moment]
    newest = F.col("replaced_at").isNull()
    counted = seen.withColumn("__newest", newest).withColumn(moment, F.explode(F.when(newest, F.slice("__known", 1, 1)).otherwise(F.col("__known")))) \
        .groupBy(*at, "__newest").agg(*(a.alias(n) for n, a in totals.items()))
    of = lambda name, kind: F.max(F.when(kind, F.col(name)))
    parts = counted.groupBy(*at).agg(*(of(n, F.col("__newest")).alias(n) for n in totals), *(of(n, ~F.col("__newest")).alias(f"__p_{n}") for n in totals))
    w = Window.partitionBy(entity).orderBy(moment).rowsBetween(Window.unboundedPreceding, 0)
    out = times.join(parts, at, "left")
    for name in totals:
        if name.startswith(("n_", "sum_")):
            both = F.coalesce(F.sum(name).over(w), F.lit(0)) + F.coalesce(f"__p_{name}", F.lit(0))
        elif name.startswith("last_"):
            both = F.greatest(F.max(name).over(w), f"__p_{name}")
        else:
            both = F.least(F.min(name).over(w), f"__p_{name}")
        out = out.withColumn(f"__t_{name}", both)
    out = out.select(*at, *(F.col(f"__t_{n}").alias(n) for n in totals))

    since = F.col(happened) + F.expr(f"interval {recent}")
    late = seen.withColumn("__end", since).withColumn("__known", F.filter("__known", lambda t: t < F.col("__end"))).filter(F.size("__known") > 0)
    if partitions:
        late = late.repartition(partitions, entity, happened)  # by time too, as one entity may have most events
    late = late.withColumn(moment, F.explode("__known"))
    return out.join(late.groupBy(*at).agg(*(a.alias(n) for n, a in recents.items())), at, "left")
