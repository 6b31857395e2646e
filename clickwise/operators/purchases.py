"""What users order and pay for: open orders and revenue.

Both read the product lists of orders and payments.  A list is split on
commas, empty pieces are dropped, and the others are compared as exact text.
Re-delivered copies are identical, so the few columns in use are made
distinct before anything is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.behavior import is_order, is_payment
from clickwise.functions.ranking import rank_all
from clickwise.session import run_dir


def listed_products(product_ids: str) -> Column:
    """The non-empty pieces of a comma-joined list, untrimmed and with repeats."""
    return F.filter(F.split(F.col(product_ids), ",", -1), lambda piece: piece != "")


def order_payment_followup(actions: DataFrame) -> DataFrame:
    """Every ordered product with the first time its user paid for it at or after the order.

    One row per order and different product; ``paid_time`` is NULL for open
    orders and for orders without a user.

    Orders and payments of a user and product are ordered in time, latest
    first, so that the earliest payment seen so far is the answer.  A user
    may hold a large share of all rows: their rows are spread by product and
    day, and a small table with each day's first payment answers the orders
    that find none on their own day.
    """
    ordered, paid = is_order("order_product_ids"), is_payment("pay_product_ids")
    rows = (
        actions.where(ordered | paid)
        .select(
            "action_id",
            "user_id",
            "action_time",
            F.when(ordered, listed_products("order_product_ids")).alias("_ordered"),
            F.when(paid, listed_products("pay_product_ids")).alias("_paid"),
        )
        .distinct()
    )
    count = lambda pieces, piece: F.size(F.filter(pieces, lambda x: x == piece)).cast("bigint")
    bought = rows.select(
        "action_id",
        "user_id",
        "action_time",
        F.explode(F.array_distinct(F.concat(*[F.coalesce(c, F.array()) for c in ("_ordered", "_paid")]))).alias("product_id"),
        "_ordered",
        "_paid",
    ).select(
        "action_id",
        "user_id",
        "action_time",
        "product_id",
        F.coalesce(count(F.col("_ordered"), F.col("product_id")), F.lit(0)).alias("quantity"),
        F.when(F.array_contains("_paid", F.col("product_id")), F.col("action_time")).alias("_paid_at"),
    )
    of_user = bought.where(F.col("user_id").isNotNull()).withColumn("_day", F.substring("action_time", 1, 10))
    keys = ["user_id", "product_id"]
    # the range takes in rows of the same time, whichever comes first
    later_that_day = (
        Window.partitionBy(*keys, "_day").orderBy(F.desc("action_time")).rangeBetween(Window.unboundedPreceding, 0)
    )
    orders = of_user.withColumn("_same_day", F.min("_paid_at").over(later_that_day)).where("quantity > 0")
    days = of_user.groupBy(*keys, "_day").agg(F.min("_paid_at").alias("_first"))
    later_days = Window.partitionBy(*keys).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_later", F.min("_first").over(later_days)).where("_later IS NOT NULL").drop("_first")
    columns = ["action_id", "product_id", "user_id", "quantity", F.col("action_time").alias("order_time")]
    answered = orders.join(days, [*keys, "_day"], "left").select(
        *columns, F.coalesce("_same_day", "_later").alias("paid_time")
    )
    unknown = bought.where("user_id IS NULL AND quantity > 0")
    return answered.unionByName(unknown.select(*columns, F.lit(None).cast("string").alias("paid_time")))


def _price(products: DataFrame, *keep: str) -> DataFrame:
    """``_product`` and ``_price``: prices by product id as text, NULL where there is none."""
    price = F.when(~F.isnan("unit_price"), F.col("unit_price")).alias("_price")
    return products.select(F.col("product_id").cast("string").alias("_product"), *keep, price)


def category_revenue_daily(actions: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per day and category of the paid products: units sold, those without a price, and the revenue.

    The category is that of the product, whatever the log names; units of
    unknown products form a group without a category.  Units are added up by
    day and product before the product table is joined.
    """
    paid = actions.where(is_payment("pay_product_ids")).select(
        "action_id", F.substring("action_time", 1, 10).alias("day"), "pay_product_ids"
    )
    pieces = paid.distinct().select("day", F.explode(listed_products("pay_product_ids")).alias("_product"))
    units = pieces.groupBy("day", "_product").agg(F.count(F.lit(1)).alias("_units"))
    known = _price(products, "category_id")
    sold = units.join(known, "_product", "left").groupBy("day", "category_id").agg(
        F.sum("_units").cast("bigint").alias("units"),
        F.coalesce(F.sum(F.when(F.col("_price").isNull(), F.col("_units"))), F.lit(0)).cast("bigint").alias("unpriced_units"),
        F.coalesce(F.sum(F.col("_units") * F.col("_price")), F.lit(0.0)).alias("revenue"),
    )
    named = sold.join(categories.select("category_id", "category_name"), "category_id", "left")
    return named.select("day", "category_id", "category_name", "units", "unpriced_units", "revenue")


def _fifth(users: DataFrame, total: int, value: str) -> Column:
    """Which fifth of the users ``value`` falls into, 1 to 5: 1 + floor(5 * users with less / all users).

    At least ``k`` users have less than a value exactly when it is above the
    k-th smallest.  So the four values at the fifths' edges, found in the
    distributed ranking, are all that the scores need.
    """
    edges = [-(-total * i // 5) for i in range(1, 5)]
    ranked = rank_all(users.select(value, "user_id"), [F.asc(value), F.asc("user_id")])
    at = {row["rank"]: row[value] for row in ranked.where(F.col("rank").isin(edges)).collect()}
    return sum([(F.col(value) > F.lit(at[k])).cast("bigint") for k in edges], F.lit(1).cast("bigint"))


def customer_value_segments(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Every paying user's last payment, payments and revenue, each with a score from 1 to 5 (best).

    Equal values score equally.  Units of unknown products and without a
    price add nothing to the revenue.
    """
    known = is_payment("pay_product_ids") & F.col("user_id").isNotNull()
    paid = actions.where(known).select("action_id", "user_id", "action_time", "pay_product_ids").distinct()
    payments = paid.groupBy("user_id").agg(F.max("action_time").alias("last_paid"), F.count(F.lit(1)).alias("payments"))
    units = paid.select("user_id", F.explode(listed_products("pay_product_ids")).alias("_product"))
    units = units.groupBy("user_id", "_product").agg(F.count(F.lit(1)).alias("_units"))
    revenue = units.join(_price(products), "_product").groupBy("user_id").agg(F.sum(F.col("_units") * F.col("_price")).alias("_revenue"))
    users = payments.join(revenue, "user_id", "left").select(
        *payments.columns, F.round(F.coalesce("_revenue", F.lit(0.0)), 2).alias("revenue")
    )
    path = run_dir(actions.sparkSession, "customer_value")
    users.write.parquet(path)
    users = actions.sparkSession.read.parquet(path)
    total = users.count()
    scores = {"recency_score": "last_paid", "frequency_score": "payments", "value_score": "revenue"}
    if not total:
        return users.withColumns({name: F.lit(1).cast("bigint") for name in scores})
    return users.withColumns({name: _fifth(users, total, value) for name, value in scores.items()})
