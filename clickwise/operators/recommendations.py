"""Products for users, learned from the clicks of users with similar tastes.

Users and products get a few numbers each that explain whose clicks go
together (alternating least squares), and users with similar numbers form a taste
group.  Every group ranks the whole catalogue by how well a product's numbers fit
the group's centre.  Of a ranking, a user with n clicked products needs the first n + 10: at most n of
them are their own.  So the work grows with the clicks, not with users times
products, and a user who clicked nearly everything still gets what is left.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.ranking import rank_all, top_n_per_group
from clickwise.session import run_dir

TASTE_GROUPS = 40
FACTORS = 24
_SEED = 7


def _written(df: DataFrame, name: str) -> DataFrame:
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _tastes(clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``taste`` group of each user, and how well each product fits each group, from ``(user, product, n)``."""
    als = ALS(
        userCol="user", itemCol="product", ratingCol="n", implicitPrefs=True, rank=FACTORS, alpha=10.0, regParam=0.1, seed=_SEED
    )
    model = als.fit(clicks)
    users = model.userFactors.select(F.col("id").alias("user"), array_to_vector("features").alias("_factors"))
    # the direction tells the taste, the length only how much a user clicks
    users = _written(Normalizer(inputCol="_factors", outputCol="_direction").transform(users), "taste_factors")
    # by rows, as the grouping by blocks fails where users have fewer different tastes than there are groups
    learner = KMeans(featuresCol="_direction", predictionCol="taste", k=TASTE_GROUPS, seed=_SEED, solver="row")
    groups = learner.fit(users)
    centres = [F.array(*[F.lit(float(x)) for x in centre]) for centre in groups.clusterCenters()]
    fits = model.itemFactors.select(F.col("id").alias("product"), "features", F.posexplode(F.array(*centres)).alias("taste", "_centre"))
    products = F.zip_with("features", "_centre", lambda x, y: x * y)
    fit = F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias("_fit")
    return groups.transform(users).select("user", "taste"), fits.select("taste", "product", fit)


def recommended_products(clicks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products every user is most likely to click next, of those they haven't clicked; all if fewer.

    ``clicks`` has a row for each click, with ``user_id`` and ``product_id``; rows with a NULL are
    left out.  Ties go to the smaller product id.  A user who has clicked
    every product gets no row.
    """
    counts = clicks.where("user_id IS NOT NULL AND product_id IS NOT NULL").groupBy("user_id", "product_id")
    counts = _written(counts.agg(F.count(F.lit(1)).alias("_clicks")), "user_clicks")
    if counts.isEmpty():
        return counts.select("user_id", F.lit(None).cast("bigint").alias("rank"), "product_id")
    # the factorisation takes ids of 32 bits only, so users and products are numbered
    users = counts.groupBy("user_id").agg(F.count(F.lit(1)).alias("_own"))
    users = _written(rank_all(users, [F.asc("user_id")], "user"), "users")
    products = _written(rank_all(counts.select("product_id").distinct(), [F.asc("product_id")], "product"), "products")
    numbered = counts.join(users, "user_id").join(products, "product_id")
    numbered = _written(numbered.select(F.col("user").cast("int"), F.col("product").cast("int"), F.log1p("_clicks").alias("n")), "numbered_clicks")
    tastes, fits = _tastes(numbered)

    catalogue = products.count()
    ranking = rank_all(fits, [F.asc("taste"), F.desc("_fit"), F.asc("product")]).join(products, "product")
    # all groups rank the same products, so each group's places begin after a whole number of catalogues
    ranking = ranking.select("taste", "product_id", (F.col("rank") - F.col("taste") * catalogue).alias("_place"))

    places = F.explode(F.sequence(F.lit(1).cast("bigint"), F.least(F.col("_own") + n, F.lit(catalogue)))).alias("_place")
    wanted = users.join(tastes, "user").select("user_id", "taste", places)
    new = wanted.join(ranking, ["taste", "_place"]).join(counts, ["user_id", "product_id"], "left_anti")
    return top_n_per_group(new, ["user_id"], [F.asc("_place")], n).select("user_id", "rank", "product_id")
