"""Category counters and the hot-category rankings.

Counters are ``(category_id string, click_count, order_count, pay_count)``.
All aggregations are hash aggregations with a map-side partial phase, so a
hot category only ever moves one partial row per task through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.ranking import rank_all, top_n, top_n_per_group
from clickwise.functions.text import split_ids
from clickwise.operators import mentions as m

COUNT_COLUMNS = ("click_count", "order_count", "pay_count")
_BEHAVIOR_COUNT = {"click": "click_count", "order": "order_count", "payment": "pay_count"}


def ranking_order() -> list[Column]:
    """Clicks, then orders, then payments, all descending; ties by id text in byte order."""
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]


def count_mentions(mentions_df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Counters per category (and per group) from tagged mentions, in one aggregation."""
    b = F.col("behavior")
    return mentions_df.groupBy(*groups, "category_id").agg(
        F.count_if(b == "click").alias("click_count"),
        F.count_if(b == "order").alias("order_count"),
        F.count_if(b == "payment").alias("pay_count"),
    )


def category_counts(inp: DataFrame, mode: str = m.EXCLUSIVE, groups: Sequence[str] = ()) -> DataFrame:
    """Counters for every category named in a mention input."""
    return count_mentions(m.mentions(inp, mode, keep=list(groups)), groups)


def summed_indicators(indicator_rows: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Counters as sums of one-hot triples."""
    return indicator_rows.groupBy(*groups, "category_id").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])


def pivoted_counts(mentions_df: DataFrame) -> DataFrame:
    """Counters by pivoting tagged mentions on their behaviour, zeros where absent."""
    pivot = mentions_df.groupBy("category_id").pivot("behavior", list(_BEHAVIOR_COUNT)).count()
    return pivot.select(
        "category_id",
        *[F.coalesce(F.col(b), F.lit(0)).cast("bigint").alias(c) for b, c in _BEHAVIOR_COUNT.items()],
    )


def click_counts(inp: DataFrame) -> DataFrame:
    """Clicks per category: rows whose click is present, counted by click id."""
    return (
        inp.where(F.col("click_text").isNotNull())
        .groupBy(F.col("click_text").alias("category_id"))
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def _list_counts(inp: DataFrame, text: str, name: str) -> DataFrame:
    pieces = inp.where(F.col(text).isNotNull()).select(F.explode(split_ids(text)).alias("category_id"))
    return pieces.groupBy("category_id").agg(F.count(F.lit(1)).alias(name))


def order_counts(inp: DataFrame) -> DataFrame:
    """Order mentions per category: one per piece of every present order list."""
    return _list_counts(inp, "order_text", "order_count")


def payment_counts(inp: DataFrame) -> DataFrame:
    """Payment mentions per category: one per piece of every present payment list."""
    return _list_counts(inp, "pay_text", "pay_count")


def stacked_counts(counts: DataFrame) -> DataFrame:
    """Up to three rows per category, each with one behaviour's count and zeros for the others."""
    rows = [
        F.struct(*[(F.col(c) if c == own else F.lit(0).cast("bigint")).alias(c) for c in COUNT_COLUMNS])
        for own in COUNT_COLUMNS
    ]
    stacked = counts.select("category_id", F.inline(F.array(*rows)))
    return stacked.where(F.greatest(*COUNT_COLUMNS) > 0)


def merge_counts(*partials: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Add counter tables key by key; a key missing from a table adds 0.

    Addition is associative and commutative, so partial tables (per day, per
    month, per batch) may be merged in any order or grouping.
    """
    cols = [*groups, "category_id", *COUNT_COLUMNS]
    stacked = reduce(lambda a, b: a.unionByName(b), [p.select(*cols) for p in partials])
    return stacked.groupBy(*groups, "category_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])


def top_categories(counts: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` categories of the ranking, with their 1-based rank."""
    return top_n(counts, ranking_order(), n).select("rank", "category_id", *COUNT_COLUMNS)


def top_categories_per_group(counts: DataFrame, groups: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` categories within every group, ranked 1..n inside it."""
    ranked = top_n_per_group(counts, groups, ranking_order(), n)
    return ranked.select(*groups, "rank", "category_id", *COUNT_COLUMNS)


def rank_categories(counts: DataFrame) -> DataFrame:
    """Every category with its position in the ranking, 1..n without gaps."""
    return rank_all(counts, ranking_order()).select("rank", "category_id", *COUNT_COLUMNS)


def hot_categories(inp: DataFrame, n: int = 10, mode: str = m.EXCLUSIVE) -> DataFrame:
    """Top ``n`` categories of a mention input under the given counting rule."""
    return top_categories(category_counts(inp, mode), n)
