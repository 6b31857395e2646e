"""Mixes sources to target weights with a low-discrepancy schedule.

Every source's documents are put in a random order and cut into blocks of equally many
words.  Slot ``k`` of the schedule goes to the source in whose share of the cumulative
weights the point ``k * golden ratio (mod 1)`` falls, so every stretch of the schedule has
nearly the target proportions.  A source's slots take its blocks in turn, and start again
after the last one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import run_dir

WEIGHTS = (5, 2, 1)
# A source is repeated at most so many times.
MOST_REPEATS = 3
BLOCK_WORDS = 1024
# Parts into which a source, the schedule and the cumulative weights are cut for running counts.
PARTS = 1024
_SLOTS_PER_PART = 1 << 16
_GOLDEN = 2654435769  # 2**32 divided by the golden ratio


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words wanted of each source: from ``source, source_size`` to ``source, source_id, source_size, target``.

    Sources in code point order, null last, get the weights in turn and share the sum of all
    sizes.  A target stops at ``most_repeats`` times its source's size; the others share the
    excess by weight.  There is one row per source, so windows over all of them are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.withColumn("source_id", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_id") % len(weights) + 1)
    rows = rows.withColumns({"_weight": weight, "_most": most_repeats * F.col("source_size").cast("double")})
    # Sources reach their limit in this order as the level of target per weight rises.
    by_limit = Window.orderBy(F.col("_most") / F.col("_weight"), "source_id")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum(F.col("source_size").cast("double")).over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    sharing = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    rows = rows.withColumn("_level", left / sharing)
    below = F.when(F.col("_level") <= F.col("_most") / F.col("_weight"), F.struct(F.col("_most") / F.col("_weight"), "source_id", "_level"))
    level = F.min(below).over(everything)["_level"]
    target = F.least(F.col("_most"), F.coalesce(level * F.col("_weight"), F.col("_most")))
    return rows.withColumn("target", target).select("source", "source_id", "source_size", "target")


def schedule(wanted: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots ``slot, source_id, block, words``: which block comes when, and how many of its words.

    Only the last block of a source's pass, and the last slot of all, are shorter than a block.
    """
    spark = wanted.sparkSession
    size = F.col("source_size")
    total = F.round("target").cast("bigint")
    plan = wanted.where((size > 0) & (total > 0)).select(
        "source_id",
        size.alias("_size"),
        total.alias("_total"),
        F.ceil(size / block_words).alias("_blocks"),
        (F.floor(total / size) * F.ceil(size / block_words) + F.ceil((total % size) / block_words)).alias("_slots"),
    )
    path = run_dir(spark, "mixing_plan")
    plan.write.parquet(path)
    plan = spark.read.parquet(path)
    slots = plan.agg(F.coalesce(F.sum("_slots"), F.lit(0))).first()[0]

    upto = F.sum("_slots").over(Window.orderBy("source_id"))
    share = plan.withColumns({"_to": upto * (1 / max(slots, 1)), "_from": (upto - F.col("_slots")) * (1 / max(slots, 1))})
    cells = F.sequence(F.floor(F.col("_from") * PARTS), F.least(F.floor(F.col("_to") * PARTS), F.lit(PARTS)))
    share = share.select("*", F.explode(cells).alias("_cell"))
    point = ((F.col("id") % (1 << 31)) * _GOLDEN % (1 << 32)) / float(1 << 32)
    points = spark.range(slots).select(F.col("id").alias("slot"), point.alias("_point"))
    points = points.withColumn("_cell", F.floor(F.col("_point") * PARTS))
    here = (F.col("_point") >= F.col("_from")) & (F.col("_point") < F.col("_to"))
    dealt = points.join(share, "_cell").where(here).withColumn("_part", F.floor(F.col("slot") / _SLOTS_PER_PART))

    # A slot's rank among its source's slots: those in earlier parts, and those before it in its own.
    counts = dealt.groupBy("source_id", "_part").agg(F.count(F.lit(1)).alias("_n"))
    by_part = Window.partitionBy("source_id").orderBy("_part")
    earlier = counts.select("source_id", "_part", (F.sum("_n").over(by_part) - F.col("_n")).alias("_earlier"))
    within = F.row_number().over(Window.partitionBy("source_id", "_part").orderBy("slot")) - 1
    ranked = dealt.withColumn("_within", within).join(earlier, ["source_id", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_earlier") + F.col("_within")).where(F.col("_rank") < F.col("_slots"))

    # The points miss a source's share by a few slots at most; those come at the end.
    got = counts.groupBy("source_id").agg(F.sum("_n").alias("_got"))
    short = plan.join(got, "source_id", "left").withColumn("_got", F.coalesce("_got", F.lit(0)))
    late = short.where(F.col("_got") < F.col("_slots")).select(
        "*", F.explode(F.sequence(F.col("_got"), F.col("_slots") - 1)).alias("_rank")
    )
    columns = ["slot", "source_id", "_size", "_total", "_blocks", "_rank"]
    late = late.withColumn("slot", F.lit(slots) + F.col("_rank"))
    both = ranked.select(*columns).unionByName(late.select(*columns))
    block = F.col("_rank") % F.col("_blocks")
    before = F.floor(F.col("_rank") / F.col("_blocks")) * F.col("_size") + block * block_words
    words = F.least(F.lit(block_words), F.col("_size") - block * block_words, F.col("_total") - before)
    return both.select("slot", "source_id", block.alias("block"), words.cast("bigint").alias("words")).where("words > 0")


@dataclass
class Mix:
    """``documents``: the input's rows with ``size, source_size, target, taken``; ``schedule``: the slots."""

    documents: DataFrame
    schedule: DataFrame


def mix(
    df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
) -> Mix:
    """How many words the mix takes of each document, repeats counted.

    The documents come as ``key, source`` with sizes, without their other columns.  Null keys
    and repeated rows are documents of their own; texts without words have ``taken`` 0.
    """
    spark = df.sparkSession
    path = run_dir(spark, "mixing")
    chance = F.xxhash64(F.col(f"`{key_col}`"), F.lit(17))
    df.select(
        F.col(f"`{key_col}`").alias("key"),
        F.col(f"`{source_col}`").alias("source"),
        word_count(F.col(f"`{text_col}`")).alias("size"),
        chance.alias("_chance"),
        F.pmod(F.shiftright(chance, 20), F.lit(PARTS)).alias("_part"),
    ).write.parquet(f"{path}/sizes")
    rows = spark.read.parquet(f"{path}/sizes")
    parts = rows.groupBy("source", "_part").agg(F.sum("size").alias("_words"))
    targets(parts.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, most_repeats).write.parquet(f"{path}/targets")
    wanted = spark.read.parquet(f"{path}/targets")
    slots = schedule(wanted, block_words)

    # Where each document lies in its source's random order, in words.
    same = parts["source"].eqNullSafe(wanted["source"])
    by_part = Window.partitionBy("source_id").orderBy("_part")
    parts = parts.join(wanted, same).select(
        parts["source"].alias("_of"),
        F.col("_part").alias("_p"),
        "source_id",
        "source_size",
        "target",
        (F.sum("_words").over(by_part) - F.col("_words")).alias("_earlier"),
    )
    rows = rows.join(parts, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_part") == F.col("_p")))
    order = Window.partitionBy("source_id", "_part").orderBy("_chance", "key", "size")
    rows = rows.withColumn("_place", F.row_number().over(order)).withColumn(
        "_end", F.col("_earlier") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    begin = F.col("_end") - F.col("size")
    blocks = F.sequence(F.floor(begin / block_words), F.floor((F.col("_end") - 1) / block_words))
    pieces = rows.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, blocks)))
    taken_of = slots.groupBy("source_id", "block").agg(F.collect_list("words").alias("_takes"))
    first = F.greatest(begin - F.col("block") * block_words, F.lit(0))
    last = F.least(F.col("_end") - F.col("block") * block_words, F.lit(block_words))
    overlap = F.aggregate(
        F.col("_takes"), F.lit(0).cast("bigint"), lambda sum_, take: sum_ + F.greatest(F.least(last, take) - first, F.lit(0))
    )
    whole = ["source_id", "_part", "_place", "key", "source", "size", "source_size", "target"]
    documents = (
        pieces.join(taken_of, ["source_id", "block"], "left")
        .groupBy(*whole)
        .agg(F.coalesce(F.sum(overlap), F.lit(0)).alias("taken"))
        .select("key", "source", "size", "source_size", "target", "taken")
    )
    return Mix(documents, slots)
