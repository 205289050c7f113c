"""Families of linked records: connected components by iterated minimum labels.

Records sharing any link key (e.g. the same store code or the same
normalised name) belong to one family, chains included. Each key links its
records to the first of them, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.session import shared_dir


def normalise_name(c: Column) -> Column:
    """Trim and collapse Unicode white space, then lower-case."""
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of the edges; component is the smallest node it is connected with.

    In each round every component joins the smallest one that its nodes touch,
    and then the one that has joined, so the number of components falls by a
    factor. The loop ends when none touch. Each round is checkpointed to cut lineage.
    """
    shared_dir(edges.sparkSession)
    one_way = edges.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = one_way.unionByName(one_way.select(F.col("other").alias("node"), F.col("node").alias("other"))) \
        .filter("node != other").distinct().checkpoint()
    labels = edges.select(F.explode(F.array(a, b)).alias("node")).filter("node is not null").distinct() \
        .withColumn("component", F.col("node"))
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node") \
            .agg(F.min("component").alias("near"))
        hooks = labels.join(near, "node", "left").groupBy("component") \
            .agg(F.least("component", F.min("near")).alias("next")).checkpoint()
        if not hooks.filter("next < component").limit(1).count():
            return labels
        further = hooks.select(F.col("component").alias("next"), F.col("next").alias("last"))
        labels = labels.join(hooks.join(further, "next"), "component").select("node", F.col("last").alias("component")).checkpoint()


def connected_families(records: DataFrame, key: str, links: dict[str, Column]) -> DataFrame:
    """(key, group_id, group_size): group_id is the smallest key of the record's family."""
    keys = records.select(F.col(key).alias("node"), *links.values()).toDF("node", *links)
    edges = None
    for name in links:
        first = keys.filter(F.col(name).isNotNull()).groupBy(name).agg(F.min("node").alias("hub"))
        found = keys.join(first, name).select("node", "hub")
        edges = found if edges is None else edges.unionByName(found)
    labels = connected_components(edges, "node", "hub")
    found = keys.select("node").distinct().join(labels, "node", "left") \
        .select("node", F.coalesce("component", "node").alias("component"))
    sizes = found.groupBy("component").agg(F.count("*").alias("group_size"))
    return found.join(sizes, "component").select(F.col("node").alias(key), F.col("component").alias("group_id"),
                                                 "group_size")
