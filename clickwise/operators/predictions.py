"""Which users will pay in the coming week, learned from the weeks before it.

A past week serves as the example: what users did in the two weeks before it,
and whether they then paid.  A logistic regression of these examples is applied
to the two weeks before the week in question.  Users with equal activity and an
equal outcome are one weighted example, so the training data hardly grows with
the number of users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.behavior import is_payment
from clickwise.functions.sizing import deal
from clickwise.session import run_dir

# Days before a week in which activity counts.
LOOKBACKS = (7, 14)
EXAMPLE_WEEKS = 1
_FEATURES = [f"_{what}{days}" for days in LOOKBACKS for what in ("actions", "payments")]


def _between(start: dt.date, end: dt.date) -> Column:
    """Action times are texts that sort as time, and are compared as such."""
    return (F.col("action_time") >= str(start)) & (F.col("action_time") < str(end))


def _before(week: dt.date) -> Column:
    """What a user did before a week, and whether they paid in it; NULL for users unknown before it."""
    columns = []
    for days in LOOKBACKS:
        recent = _between(week - dt.timedelta(days=days), week)
        columns += [F.count_if(recent), F.count_if(recent & F.col("_pays"))]
    features = [F.log1p(c.cast("double")).alias(name) for c, name in zip(columns, _FEATURES)]
    paid = F.count_if(_between(week, week + dt.timedelta(days=7)) & F.col("_pays")) > 0
    return F.when(F.min("action_time") < str(week), F.struct(*features, paid.alias("paid")))


def payment_chances(actions: DataFrame, week_start: str, parts: int | None = None) -> DataFrame:
    """``pay_chance`` of every user known before the week from ``week_start`` on, and whether they ``paid``.

    Only actions before the week have a part in the chance.  Re-delivered
    copies count once; actions without a user are left out.  Two made-up users
    without activity, one of whom pays, keep the model defined where there are
    no examples or all agree.
    """
    spark = actions.sparkSession
    week = dt.date.fromisoformat(week_start)
    weeks = [week - dt.timedelta(days=7 * i) for i in range(EXAMPLE_WEEKS + 1)]
    known = actions.where(F.col("user_id").isNotNull())
    known = known.select("action_id", "user_id", "action_time", is_payment().alias("_pays"))
    known = deal(known, parts, "action_id").distinct()
    path = run_dir(spark, "payment_chances")
    known.groupBy("user_id").agg(*[_before(w).alias(f"_week{i}") for i, w in enumerate(weeks)]).write.parquet(path)
    users = spark.read.parquet(path)

    past = users.select(F.explode(F.array(*[f"_week{i}" for i in range(1, len(weeks))])).alias("_week"))
    past = past.where("_week IS NOT NULL").select("_week.*").groupBy(*_FEATURES, "paid").agg(F.count(F.lit(1)).alias("_users"))
    made_up = spark.createDataFrame([(0.0,) * len(_FEATURES) + (paid, 1) for paid in (False, True)], past.schema)
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="_vector")
    examples = vectors.transform(past.unionByName(made_up).withColumn("_label", F.col("paid").cast("double")))
    learner = LogisticRegression(
        featuresCol="_vector", labelCol="_label", weightCol="_users", probabilityCol="_chances", regParam=0.001, tol=1e-9
    )
    now = users.where("_week0 IS NOT NULL").select("user_id", "_week0.*")
    scored = learner.fit(examples).transform(vectors.transform(now))
    return scored.select("user_id", vector_to_array("_chances")[1].alias("pay_chance"), "paid")
