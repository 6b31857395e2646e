"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.session import run_dir


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node with an edge to another; ``component`` is the smallest node it reaches.

    ``edges`` has the columns ``a`` and ``b`` of one orderable type.  Each round hangs every
    node's neighbours on the smallest of them, first the larger ones and then the smaller ones,
    until every component is a star; the rounds grow with the logarithm of the nodes.  Only a
    minimum per node is gathered, so a node may have any number of neighbours.
    """
    spark, folder = edges.sparkSession, run_dir(edges.sparkSession, "components")
    a, b = F.col("a"), F.col("b")
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    last, turn = None, 0
    while True:
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select(a.alias("node"), b.alias("component")).unionByName(
                edges.select(b.alias("node"), b.alias("component")).distinct()
            )
        last, turn = state, turn + 1
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_least"))
        least = least.select("a", F.least("a", "_least").alias("_least"))
        larger = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("_least").alias("b"))
        # every edge now leads from a larger node to a smaller one
        larger = larger.unionByName(least.where("a != _least").select("a", F.col("_least").alias("b"))).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("_least"))
        smaller = larger.join(lowest, "a").select(b.alias("a"), F.col("_least").alias("b")).where("a != b")
        edges = smaller.unionByName(lowest.select("a", F.col("_least").alias("b"))).distinct()
