"""Products and sessions behind the hot categories, and categories bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.behavior import is_click, is_order, is_payment
from clickwise.functions.ranking import top_n_per_group
from clickwise.functions.text import split_ids
from clickwise.operators.categories import count_mentions
from clickwise.operators.mentions import independent_mentions
from clickwise.operators.quality import dedupe_actions


def product_mentions(actions: DataFrame) -> DataFrame:
    """``(product_id text, behavior)`` under independent counting of clicks, orders, payments."""
    inp = actions.select(
        F.when(is_click("click_product_id"), F.col("click_product_id").cast("string")).alias("click_text"),
        F.when(is_order("order_product_ids"), F.col("order_product_ids")).alias("order_text"),
        F.when(is_payment("pay_product_ids"), F.col("pay_product_ids")).alias("pay_text"),
    )
    return independent_mentions(inp, keep=[]).withColumnRenamed("category_id", "product_id")


def product_counts(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Counters per product text with the product's name (NULL when the text names none)."""
    counts = count_mentions(product_mentions(actions).withColumnRenamed("product_id", "category_id"))
    counts = counts.withColumnRenamed("category_id", "product_id")
    names = products.select(F.col("product_id").cast("string").alias("product_id"), "product_name")
    return counts.join(names, "product_id", "left").select(
        "product_id", "product_name", "click_count", "order_count", "pay_count"
    )


def click_rows(actions: DataFrame) -> DataFrame:
    """Click rows with the category and product as decimal text."""
    return actions.where(is_click()).select(
        F.col("click_category_id").cast("string").alias("category_id"),
        F.col("click_product_id").cast("string").alias("product_id"),
        "session_id",
    )


def top_clicked_per_category(clicks: DataFrame, top: DataFrame, item: str, n: int) -> DataFrame:
    """For each category of ``top``, its ``n`` items (product or session) with most clicks.

    ``top`` holds at most a handful of category ids (a top-k result), so it
    is broadcast to filter the clicks before they are counted.
    """
    hot = clicks.join(F.broadcast(top.select("category_id")), "category_id", "left_semi")
    counts = hot.groupBy("category_id", item).agg(F.count(F.lit(1)).alias("click_count"))
    ranked = top_n_per_group(counts, ["category_id"], [F.desc("click_count"), F.asc(item)], n)
    return ranked.select("category_id", "rank", item, "click_count")


def ordered_category_pairs(actions: DataFrame) -> DataFrame:
    """Unordered pairs of different categories ordered together, counted over orders.

    Each order's pieces are de-duplicated and empty pieces dropped; pairs are
    formed inside the order's own list, so no rows are joined together.
    """
    orders = dedupe_actions(actions.where(is_order())).select(
        F.array_sort(F.array_distinct(F.filter(split_ids("order_category_ids"), lambda x: x != ""))).alias("ids")
    )
    pairs = orders.select(
        F.explode(
            F.flatten(
                F.transform(
                    "ids",
                    lambda a, i: F.transform(
                        F.slice("ids", i + 2, F.greatest(F.size("ids") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
                    ),
                )
            )
        ).alias("p")
    ).select("p.category_a", "p.category_b")
    return pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("order_count"))


# Products of one session that are paired within one row; larger sessions are cut into blocks of so many.
PAIR_BLOCK = 256


def _product_blocks(actions: DataFrame) -> DataFrame:
    """Blocks ``(left, right)`` of products clicked in one session, which together hold each of its pairs.

    A session holds no more products than the shop sells.  Its products are
    sorted and cut into blocks, and every two blocks make a row of their own,
    so the pairs of a very large session are formed by many tasks.
    """
    clicks = actions.where(is_click("click_product_id")).select("session_id", "click_product_id")
    held = clicks.groupBy("session_id").agg(F.array_sort(F.collect_set("click_product_id")).alias("ids"))
    held = held.where(F.size("ids") > 1)
    small = held.where(F.size("ids") <= PAIR_BLOCK).select(F.col("ids").alias("left"), F.col("ids").alias("right"))
    starts = F.sequence(F.lit(1), F.size("ids"), F.lit(PAIR_BLOCK))
    large = (
        held.where(F.size("ids") > PAIR_BLOCK)
        .select("session_id", "ids", F.explode(starts).alias("i"))
        .select("session_id", "i", F.slice("ids", F.col("i"), PAIR_BLOCK).alias("left"), F.slice("ids", F.col("i"), F.size("ids")).alias("rest"))
        .select("session_id", "i", "left", F.posexplode(F.transform(F.sequence(F.lit(1), F.size("rest"), F.lit(PAIR_BLOCK)), lambda j: F.slice("rest", j, PAIR_BLOCK))).alias("j", "right"))
        .repartition("session_id", "i", "j")
    )
    return small.unionByName(large.select("left", "right"))


def also_clicked_products(actions: DataFrame, n: int = 10) -> DataFrame:
    """For each clicked product, the ``n`` products that most sessions clicked as well.

    Ties go to the smaller id.  A session counts once for a pair, however
    often it clicked the two.  Pairs are counted once, as (smaller, larger),
    with a partial count in every task, and turned around afterwards.
    """
    pairs = _product_blocks(actions).select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b"))
    counts = pairs.where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_sessions"))
    both = F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")),
    )
    partners = counts.select("shared_sessions", F.inline(both))
    ranked = top_n_per_group(partners, ["product_id"], [F.desc("shared_sessions"), F.asc("other_product_id")], n)
    return ranked.select("product_id", "rank", "other_product_id", "shared_sessions")
