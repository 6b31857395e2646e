"""Product jobs: product counters, hot products, top sessions and order baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.functions.sizing import spread
from clickwise.operators import products as p
from clickwise.operators import purchases
from clickwise.plans.categories import hot_categories_top10_pivoted
from clickwise.sources.tables import read_table


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    # these jobs first drop re-delivered copies by action id; spreading a
    # small input by that key also gives the de-duplication its partitioning
    return spread(read_table(spark, data_dir, "visit_actions"), "action_id")


def product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click, order and payment counts per product, independent counting, with names."""
    products = read_table(spark, data_dir, "products")
    return p.product_counts(_actions(spark, data_dir), products)


def hot_products_in_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most clicked products of each top-ten category."""
    top = hot_categories_top10_pivoted(spark, data_dir)
    return p.top_clicked_per_category(p.click_rows(_actions(spark, data_dir)), top, "product_id", 3)


def hot_category_top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sessions that clicked each top-ten category most."""
    top = hot_categories_top10_pivoted(spark, data_dir)
    ranked = p.top_clicked_per_category(p.click_rows(_actions(spark, data_dir)), top, "session_id", 10)
    return ranked.select("category_id", "rank", "session_id", "click_count")


def ordered_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories ordered together, counted over distinct orders."""
    return p.ordered_category_pairs(_actions(spark, data_dir))


def also_clicked_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most often clicked in the same sessions as each clicked product."""
    return p.also_clicked_products(read_table(spark, data_dir, "visit_actions"))


def order_payment_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered product with the first payment for it afterwards, if any."""
    return purchases.order_payment_followup(read_table(spark, data_dir, "visit_actions"))


def category_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per day and category of the paid products."""
    tables = [read_table(spark, data_dir, name) for name in ("visit_actions", "products", "categories")]
    return purchases.category_revenue_daily(*tables)


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paying user scored by how recently, how often and for how much they bought."""
    return purchases.customer_value_segments(*[read_table(spark, data_dir, name) for name in ("visit_actions", "products")])
