"""Candidate retrieval and ranking over (user, item, time) interactions.

Retrieval lists are small per user (tens of items); every top-k is a
``row_number() <= k`` filter, which Spark executes with a partial per-task
group limit, and the globally popular items are a bounded list (k plus the
number of recent items) fetched once and inlined, so no table of users is
ever joined to a table of items.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.columns import epoch_seconds, utc_date, utc_ts
from tablelab.operators.errors import top_k


def decayed_popularity(events: DataFrame, item: str, ts: str, as_of: datetime, half_life_days: float) -> DataFrame:
    """sum over an item's events of 0.5 ** (age / half_life), age measured back from ``as_of``."""
    age_days = (epoch_seconds(utc_ts(as_of)) - epoch_seconds(ts)) / F.lit(86400.0)
    return events.groupBy(item).agg(F.sum(F.pow(F.lit(0.5), age_days / F.lit(half_life_days))).alias("popularity"))


def popular_recent_candidates(events: DataFrame, user: str, item: str, ts: str, as_of: datetime,
                              k: int = 20, n_recent: int = 5, half_life_days: float = 14.0) -> DataFrame:
    """Per user: its ``n_recent`` latest distinct items (ties by item), then the most
    popular items it does not already hold (ties by item), ``k`` in all.

    Columns: user, rank (1..k), item, source ('recent' or 'popular').
    """
    before = events.filter((F.col(ts) < utc_ts(as_of)) & F.col(item).isNotNull())
    last = before.groupBy(user, item).agg(F.max(ts).alias("__last"))
    recent = top_k(last, [user], [F.col("__last").desc(), F.col(item)], n_recent, "rank") \
        .select(user, "rank", item, F.lit("recent").alias("source"))
    pop = decayed_popularity(before, item, ts, as_of, half_life_days)
    top_items = (pop.orderBy(F.col("popularity").desc(), F.col(item)).limit(k + n_recent)
                 .select(item).collect())
    popular_list = F.array(*[F.struct(F.lit(i + 1).alias("__prank"), F.lit(r[item]).alias(item))
                             for i, r in enumerate(top_items)]) if top_items else \
        F.array().cast(f"array<struct<__prank:int,{item}:string>>")
    users = recent.groupBy(user).agg(F.count("*").alias("__n_recent"))
    popular = (users.select(user, "__n_recent", F.explode(popular_list).alias("__p"))
               .select(user, "__n_recent", "__p.__prank", F.col(f"__p.{item}").alias(item))
               .join(recent.select(user, item), [user, item], "left_anti"))
    w = Window.partitionBy(user).orderBy("__prank")
    popular = (popular.withColumn("__r", F.row_number().over(w))
               .filter(F.col("__r") + F.col("__n_recent") <= k)
               .select(user, (F.col("__r") + F.col("__n_recent")).cast("int").alias("rank"), item,
                       F.lit("popular").alias("source")))
    return recent.select(user, F.col("rank").cast("int"), item, "source").unionByName(popular)


def covisitation(events: DataFrame, user: str, item: str, ts: str, k: int = 10,
                 max_basket: int = 30) -> DataFrame:
    """For each item, the ``k`` items most often in the same basket (user and UTC day).

    Baskets with more than ``max_basket`` distinct items are skipped, which
    bounds the pairs any basket can produce. Columns: item, rank, partner, n_baskets.
    """
    b = (events.filter(F.col(item).isNotNull() & F.col(ts).isNotNull())
         .select(user, utc_date(ts).alias("__day"), item).distinct())
    sizes = b.groupBy(user, "__day").agg(F.count("*").alias("__size")).filter(F.col("__size") <= max_basket)
    b = b.join(sizes.select(user, "__day"), [user, "__day"], "left_semi")
    left = b.select(user, "__day", F.col(item).alias("__a"))
    right = b.select(user, "__day", F.col(item).alias("__b"))
    pairs = left.join(right, [user, "__day"]).filter(F.col("__a") != F.col("__b"))
    counts = pairs.groupBy("__a", "__b").agg(F.count("*").alias("n_baskets"))
    ranked = top_k(counts, ["__a"], [F.col("n_baskets").desc(), F.col("__b")], k, "rank")
    return ranked.select(F.col("__a").alias(item), F.col("rank").cast("int"), F.col("__b").alias("partner"),
                         "n_baskets")


def latest_item(events: DataFrame, user: str, item: str, ts: str, as_of: datetime) -> DataFrame:
    """Each user's item of the latest event before ``as_of`` (ties by smallest item)."""
    before = events.filter((F.col(ts) < utc_ts(as_of)) & F.col(item).isNotNull())
    return top_k(before, [user], [F.col(ts).desc(), F.col(item)], 1, "__r").select(user, item)


def blend_ranked_lists(channels: list[tuple[DataFrame, float]], user: str, item: str, k: int = 20,
                       offset: float = 60.0) -> DataFrame:
    """Weighted reciprocal-rank fusion: score = sum of weight / (offset + rank); top ``k`` per user."""
    parts = [c.select(user, item, (F.lit(w) / (F.lit(offset) + F.col("rank"))).alias("__s")) for c, w in channels]
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    scored = allc.groupBy(user, item).agg(F.sum("__s").alias("score"))
    return top_k(scored, [user], [F.col("score").desc(), F.col(item)], k, "rank") \
        .select(user, F.col("rank").cast("int"), item, "score")


def ranking_metrics(recs: DataFrame, truth: DataFrame, user: str, item: str, k: int = 20) -> DataFrame:
    """MAP@k, recall@k and NDCG@k averaged over users having a list and a non-empty truth set."""
    t = truth.select(user, item).distinct()
    sizes = t.groupBy(user).agg(F.count("*").alias("__t"))
    r = recs.filter(F.col("rank") <= k).join(sizes, user)
    r = r.join(t.withColumn("__hit", F.lit(1)), [user, item], "left").withColumn("__hit", F.coalesce("__hit", F.lit(0)))
    w = Window.partitionBy(user).orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = r.withColumn("__hits_so_far", F.sum("__hit").over(w))
    per_user = r.groupBy(user).agg(
        F.first("__t").alias("__t"),
        F.sum(F.when(F.col("__hit") == 1, F.col("__hits_so_far") / F.col("rank"))).alias("__ap_num"),
        F.sum("__hit").alias("__hits"),
        F.sum(F.when(F.col("__hit") == 1, 1 / F.log2(F.col("rank") + 1))).alias("__dcg"))
    ideal = F.aggregate(F.sequence(F.lit(1), F.least(F.col("__t"), F.lit(k)).cast("int")), F.lit(0.0),
                        lambda acc, i: acc + 1 / F.log2(i + 1))
    per_user = per_user.select(
        (F.coalesce(F.col("__ap_num"), F.lit(0.0)) / F.least(F.col("__t"), F.lit(k))).alias("ap"),
        (F.col("__hits") / F.col("__t")).alias("recall"),
        (F.coalesce(F.col("__dcg"), F.lit(0.0)) / ideal).alias("ndcg"))
    return per_user.agg(F.count("*").alias("n_users"), F.avg("ap").alias("map_at_k"),
                        F.avg("recall").alias("recall_at_k"), F.avg("ndcg").alias("ndcg_at_k"))


def candidate_features(events: DataFrame, candidates: DataFrame, user: str, item: str, ts: str,
                       as_of: datetime, half_life_days: float = 14.0) -> DataFrame:
    """Pointwise features of (user, item) candidates from events before ``as_of``:
    list rank and source, the user's past orders of the item, days since the user's
    last order of it, the user's total orders and the item's decayed popularity."""
    before = events.filter((F.col(ts) < utc_ts(as_of)) & F.col(item).isNotNull())
    ui = before.groupBy(user, item).agg(F.count("*").alias("user_item_orders"), F.max(ts).alias("__last"))
    u = before.groupBy(user).agg(F.count("*").alias("user_orders"))
    pop = decayed_popularity(before, item, ts, as_of, half_life_days)
    c = candidates.join(ui, [user, item], "left").join(u, user, "left").join(pop, item, "left")
    days_since = (epoch_seconds(utc_ts(as_of)) - epoch_seconds("__last")) / F.lit(86400.0)
    return (c.withColumn("user_item_orders", F.coalesce("user_item_orders", F.lit(0)).cast("double"))
            .withColumn("days_since_item", F.coalesce(days_since, F.lit(365.0)))
            .withColumn("user_orders", F.coalesce("user_orders", F.lit(0)).cast("double"))
            .withColumn("popularity", F.coalesce("popularity", F.lit(0.0)))
            .withColumn("is_recent", (F.col("source") == "recent").cast("double"))
            .withColumn("list_rank", F.col("rank").cast("double"))
            .drop("__last"))


CANDIDATE_FEATURES = ["list_rank", "is_recent", "user_item_orders", "days_since_item", "user_orders", "popularity"]


def purchased_in(events: DataFrame, user: str, item: str, ts: str, start: datetime, end: datetime) -> DataFrame:
    """Distinct (user, item) pairs with an event in [start, end)."""
    return events.filter((F.col(ts) >= utc_ts(start)) & (F.col(ts) < utc_ts(end)) & F.col(item).isNotNull()) \
        .select(user, item).distinct()


def pair_similarity(pairs: DataFrame, vectors: DataFrame, left: str, right: str, key: str,
                    vector: str) -> DataFrame:
    """Cosine similarity of given candidate pairs (left, right) of vector ids.

    Two equi-joins attach the vectors, and the dot product and norms are
    array expressions, so only the listed pairs are ever compared. NULL when a
    norm is 0 or the lengths differ.
    """
    v = vectors.select(F.col(key), F.col(vector).cast("array<double>").alias("__v"))
    a = pairs.join(v.withColumnRenamed(key, left).withColumnRenamed("__v", "__a"), left)
    b = a.join(v.withColumnRenamed(key, right).withColumnRenamed("__v", "__b"), right)
    dot = F.aggregate(F.zip_with("__a", "__b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    na = F.sqrt(F.aggregate("__a", F.lit(0.0), lambda s, x: s + x * x))
    nb = F.sqrt(F.aggregate("__b", F.lit(0.0), lambda s, x: s + x * x))
    same = F.size("__a") == F.size("__b")
    return b.withColumn("similarity", F.when(same & (na > 0) & (nb > 0), dot / (na * nb))).drop("__a", "__b")
