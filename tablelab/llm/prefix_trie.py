"""The prefix trie of many conversations: which openings they share, and what sharing them saves.

Every distinct sequence of first turns is a node. It is known by a 128-bit
digest, a running sum over its turns, so that a conversation of any length is
spread over many tasks. The smallest conversation that passes a node stands for
it; it then also stands for every later node on its own path that it passes as
the smallest, so its path gives the ancestors of all its nodes.

Totals of whole subtrees are rolled up in depth bands of fixed height. Within a
band, each path adds its nodes' values to its ancestors in that band only. The
first nodes of the bands form a smaller trie, which is rolled up in the same
way, and its complete totals go to the band above. Rounds therefore grow with
the logarithm of the longest conversation, and no node is added to more
ancestors than a band is high.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.llm.tables import keep
from tablelab.operators.ordered import positions, running_sums

VALUES = ["n_leaves", "saved_tokens"]
CHUNK_BITS = 12


def _digest(number: int, *columns: Column | str) -> Column:
    return F.xxhash64(F.lit(number), *columns)


def turn_paths(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``chars`` of the last text and ``n_turns`` for every turn of every conversation."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    said = turns.filter("conv_id is not null").select(
        "conv_id", "turn", _digest(0, role, text).alias("a"), _digest(1, role, text).alias("b"), F.length(text).cast("long").alias("chars"))
    placed = positions(said, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], "depth")
    # decimals, as sums of 64-bit numbers would overflow
    sums = {f"node_{s}": _digest(i, "depth", s).cast("decimal(20,0)") for i, s in enumerate("ab")}
    summed = running_sums(placed, ["conv_id"], [F.col("depth")], sums | {"upto": F.lit(1).cast("long")}, total={"n_turns": "upto"})
    whole = F.lit(1 << 62).cast("decimal(20,0)")
    node = F.struct(*((F.col(f"node_{s}") % whole).cast("long").alias(s) for s in "ab"))
    return summed.select("conv_id", "depth", node.alias("node"), "chars", "n_turns")


def subtree_sums(paths: DataFrame, height: int) -> DataFrame:
    """``depth``, ``node`` and the sums of VALUES over the node's subtree, itself included.

    ``paths`` has every node on the way of each ``conv_id`` from the root
    (depth 0); ``own`` is true, and VALUES may differ from 0, in one row of each node.
    """
    band = F.floor(F.col("depth") / height).cast("long")
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    if deepest >= height:
        first = F.col("depth") % height == 0
        tops = paths.groupBy("conv_id", band.alias("depth")).agg(
            F.max(F.when(first, F.col("node"))).alias("node"), F.max(F.when(first, F.col("own"))).alias("own"), *(F.sum(v).alias(v) for v in VALUES))
        tops = keep(tops, "bands")
        within = tops.groupBy("depth", "node").agg(*(F.sum(v).alias(v) for v in VALUES))
        own = tops.filter("own").drop(*VALUES).join(within, ["depth", "node"])
        upper = own.unionByName(tops.filter("not own").withColumns({v: F.lit(0).cast("long") for v in VALUES}))
        complete = subtree_sums(keep(upper, "band_tops"), height)
        # what lies below the last node of a band comes with the path that stands for the next band's first node
        below = own.select("conv_id", "depth", "node").filter("depth > 0").join(complete, ["depth", "node"]) \
            .select("conv_id", (F.col("depth") * height - 1).alias("depth"), *(F.col(v).alias(f"more_{v}") for v in VALUES))
        paths = paths.join(below, ["conv_id", "depth"], "left") \
            .withColumns({v: F.col(v) + F.coalesce(f"more_{v}", F.lit(0)) for v in VALUES})
    upwards = Window.partitionBy("conv_id", band).orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    return paths.select("depth", "node", *(F.sum(v).over(upwards).alias(v) for v in VALUES)) \
        .groupBy("depth", "node").agg(*(F.sum(v).alias(v) for v in VALUES))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ``conv_id`` of each (``depth``, ``node``).

    Ids are joined in chunks of at most 2**12 by many tasks; only these strings
    then pass the one digest of their node, one after the other.
    """
    chunk = F.shiftright("conv_id", CHUNK_BITS)
    chunks = ends.groupBy("depth", "node", chunk.alias("chunk")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, last, state = ["depth", "a", "b", "ends_sha256"], None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "a", "b", "ids"))):
                if key == last:
                    state.update(b"," + ids.encode())
                else:
                    if last:
                        done.append((*last, state.hexdigest()))
                    last, state = key, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*last, state.hexdigest())], names)

    found = chunks.select("depth", "node.a", "node.b", "chunk", "ids").repartition("depth", "a", "b") \
        .sortWithinPartitions("depth", "a", "b", "chunk").mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")
    return found.select("depth", F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = 16) -> DataFrame:
    """One row per distinct sequence of first turns (``role``, ``text``), the empty one included.

    ``conv_id`` is the smallest conversation that begins with it, ``n_convs``
    how many do, and ``parent_conv_id`` the same for the sequence without its
    last turn. ``n_children`` counts the sequences with one more turn,
    ``n_leaves`` those below that nothing continues. ``saved_tokens`` is what
    storing each sequence of the subtree once saves: its last text's characters,
    times its conversations but one. ``ends_sha256`` is of the conversations
    that end here.

    Turns are ordered by ``turn``, null first; null roles and texts count as
    empty, repeated rows as turns of their own, and turns without ``conv_id``
    are left out. ``conversations`` names further ``conv_id``, which may have no turns.
    An empty table has no nodes. Other columns are ignored.
    """
    paths = keep(turn_paths(turns), "turn_paths")
    ids = paths.filter("depth = 1").select("conv_id", "n_turns")
    if conversations is not None:
        known = conversations.filter("conv_id is not null").select("conv_id", F.lit(0).cast("long").alias("n_turns"))
        ids = ids.unionByName(known).groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"))
    zero = F.lit(0).cast("long")
    roots = ids.select("conv_id", zero.alias("depth"), F.struct(zero.alias("a"), zero.alias("b")).alias("node"), zero.alias("chars"), "n_turns")
    paths = keep(roots.unionByName(paths), "paths")

    nodes = keep(paths.groupBy("depth", "node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                                    F.min("chars").alias("chars")), "nodes")
    # the paths of conversations that stand for a node; all others are copies of openings
    ways = paths.select("conv_id", "depth", "node").join(nodes.select("conv_id").distinct(), "conv_id", "left_semi")
    ways = ways.join(nodes.select("conv_id", "depth", "n_convs", "chars"), ["conv_id", "depth"], "left")
    above = ways.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("n_convs").isNotNull().alias("same"))
    steps = keep(nodes.select("conv_id", "depth", "node").join(above, ["conv_id", "depth"]), "steps")
    children = steps.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    # a conversation that also stands for the node above is its own parent; only the others look it up
    parents = steps.filter("not same").select("depth", "node", "parent") \
        .join(nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), ["depth", "parent"]) \
        .select("depth", "node", "parent_conv_id")
    nodes = keep(nodes.join(children, ["depth", "node"], "left").withColumn("n_children", F.coalesce("n_children", zero)), "trie_nodes")

    values = nodes.select("conv_id", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    ways = ways.select("conv_id", "depth", "node", F.col("n_convs").isNotNull().alias("own")).join(values, ["conv_id", "depth"], "left") \
        .fillna(0, VALUES)
    totals = subtree_sums(keep(ways, "ways"), height)
    ends = end_digests(paths.filter("depth = n_turns").select("conv_id", "depth", "node"))
    return nodes.join(parents, ["depth", "node"], "left").join(totals, ["depth", "node"]).join(ends, ["depth", "node"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
