"""The trie of conversation beginnings, with totals over every subtree.

Conversations that begin with the same turns share the nodes of these turns.  A node is known
by a 128-bit hash of its turns and their places, so every conversation finds its nodes on its
own.  Totals over subtrees are rolled up in bands of ``BAND`` levels.  Within a band every node
adds its value to its ancestors there, at most ``BAND`` of them.  Then the bands follow from the
deepest up: each hands the finished totals of its topmost nodes to their ancestors in the band
above.  So the work for a node, and the number of rounds, stay small for deep conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import run_dir

BAND = 32
# Ids of conversations that end at one node are written out in ranges of so many.
ID_RANGE = 1000


def _key(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}h1").alias("h1"), F.col(f"{prefix}h2").alias("h2"))


def _places(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every node of every conversation: ``conv_id, depth, key, n_chars, is_last`` and the ``line`` above it.

    ``line`` holds the ancestors in the node's own band, or for a band's topmost node those in
    the band above.
    """
    filled = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.lit(1).alias("level"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ids = filled.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")))
    tops = ids.distinct().select("conv_id", F.lit(0).alias("level"), F.lit("").alias("role"), F.lit("").alias("text"))
    rows = filled.unionByName(tops, allowMissingColumns=True)

    order = Window.partitionBy("conv_id").orderBy("level", F.asc_nulls_first("turn"), "role", "text")
    placed = rows.select("conv_id", "role", "text", (F.row_number().over(order) - 1).alias("depth"))
    # from here the place in the conversation is the order
    order = Window.partitionBy("conv_id").orderBy("depth")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    value = lambda seed: F.when(F.col("depth") > 0, F.xxhash64(F.lit(seed), "depth", "role", "text")).otherwise(0)
    hashed = placed.select(
        "conv_id",
        "depth",
        F.length("text").cast("bigint").alias("n_chars"),
        F.bit_xor(value(1)).over(so_far).alias("h1"),
        F.bit_xor(value(2)).over(so_far).alias("h2"),
    )
    above = F.collect_list(_key()).over(order.rowsBetween(-BAND, -1))
    width = F.when(F.col("depth") % BAND == 0, F.size("line")).otherwise(F.col("depth") % BAND)
    return hashed.select(
        "conv_id", "depth", "n_chars", _key().alias("key"), above.alias("line"), F.lead("depth").over(order).isNull().alias("is_last")
    ).withColumn("line", F.slice("line", F.size("line") - width + 1, width))


def _digests(ends: DataFrame) -> DataFrame:
    """``key, ends_sha256``: a digest of the ids that end at each node, ascending and comma-joined.

    Ids are sorted and joined in ranges.  A node's ranges then pass through its digest one
    after the other, so any number of conversations may end at one node.
    """
    ranges = ends.groupBy("key", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(F.collect_list("conv_id").alias("ids"))
    joined = ranges.select("key.h1", "key.h2", "range", F.array_join(F.array_sort("ids").cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, last, state = ["h1", "h2", "ends_sha256"], None, None
        for batch in batches:
            out = []
            for h1, h2, ids in zip(*[batch.column(i).to_pylist() for i in (0, 1, 3)]):
                if (h1, h2) == last:
                    state.update(b"," + ids.encode())
                    continue
                if last:
                    out.append((*last, state.hexdigest()))
                last, state = (h1, h2), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema=schema)
        if last:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*last, state.hexdigest())))], schema=schema)

    schema = pa.schema([("h1", pa.int64()), ("h2", pa.int64()), ("ends_sha256", pa.string())])
    in_order = joined.repartition("h1", "h2").sortWithinPartitions("h1", "h2", "range")
    return in_order.mapInArrow(digest, "h1 long, h2 long, ends_sha256 string").select(_key().alias("key"), "ends_sha256")


def _rolled_up(nodes: DataFrame, folder: str) -> DataFrame:
    """``key, n_leaves, saved_tokens``: the sums of ``leaf`` and ``saved`` over each node's subtree."""
    spark = nodes.sparkSession
    sums = [F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")]
    top = F.col("depth") % BAND == 0
    line = F.when(top, F.array()).otherwise(F.col("line"))
    in_band = nodes.select(F.explode(F.concat(F.array("key"), line)).alias("key"), "leaf", "saved").groupBy("key").agg(*sums)
    in_band.write.parquet(f"{folder}/totals-own")

    tops = nodes.where(top & (F.col("depth") > 0)).select("key", "line", F.floor(F.col("depth") / BAND).alias("band"))
    deepest = tops.agg(F.coalesce(F.max("band"), F.lit(0))).first()[0]
    totals = spark.read.parquet(f"{folder}/totals-own")
    for band in range(deepest, 0, -1):
        # what the band's topmost nodes have by now is whole: their own band's sums and all that came from below
        done = tops.where(F.col("band") == band).join(totals.select("key", "leaf", "saved"), "key")
        handed = done.select(F.explode("line").alias("key"), "leaf", "saved").groupBy("key").agg(*sums)
        handed.write.parquet(f"{folder}/totals-{band}")
        totals = spark.read.parquet(f"{folder}/totals-own", f"{folder}/totals-{band}")
    every = spark.read.parquet(*[f"{folder}/totals-{band}" for band in ("own", *range(1, deepest + 1))])
    return every.groupBy("key").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further
    ``conv_id`` that have no turn.  Turns go by ``turn``, null first, then by role and text; a null
    role or text is empty, and repeated rows are turns of their own.  Rows without a ``conv_id``
    belong to no conversation.  Other columns are ignored.

    A node is called by the smallest conversation that begins so and its ``depth``, the number of
    turns; the root has none.  ``n_convs`` begin so, and those that end there are in
    ``ends_sha256``.  ``n_leaves`` and ``saved_tokens``, the characters that need no second
    reading, are sums over the subtree.  Without conversations there is no node.
    """
    folder = run_dir(turns.sparkSession, "prefix_trie")
    spark = turns.sparkSession
    _places(turns, conversations).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    shared = ("depth", "n_chars", "line")
    grouped = places.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.first(c).alias(c) for c in shared]
    )
    grouped.withColumn("parent", F.try_element_at("line", F.lit(-1))).write.parquet(f"{folder}/named")
    named = spark.read.parquet(f"{folder}/named")
    children = named.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = named.join(children, "key", "left").select(
        *named.columns,
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("bigint").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"),
    )
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    parents = nodes.where("leaf = 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop("leaf", "saved")
        .join(_rolled_up(nodes, folder), "key")
        .join(_digests(places.where("is_last").select("key", "conv_id")), "key", "left")
        .join(parents, "parent", "left")
        .select(
            "conv_id",
            F.col("depth").cast("bigint").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
