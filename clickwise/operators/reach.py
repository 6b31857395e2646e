"""Distinct users over any run of days, from one stored summary per day and category.

Counts of distinct users can't be added up: who comes on two days would count
twice.  A sketch can be merged, so a day's rows are read once and any run of
days is answered from the sketches alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.mentions import exclusive_mentions, from_actions
from clickwise.sinks.tables import replace_partitions

# 2**14 counters: about 0.7 % standard error, and exact for a few hundred users.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "category_id string, users binary, day date"


def _day():
    text = F.col("date")
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")).alias("day")


def write_daily_reach(actions: DataFrame, path: str, dates: Sequence[str] | None = None) -> None:
    """Store a sketch of each day's users per category they clicked, ordered or paid in.

    With ``dates`` only those days are read and written; a day written before
    is replaced, the others stay.  A row without a category marks that a day
    has actions, even if none names a category.  Rows whose date is no
    calendar date are left out, and a day without any row keeps what is stored.
    """
    if dates is not None:
        actions = actions.where(F.col("date").isin(list(dates)))
    days = actions.select(_day()).where("day IS NOT NULL").distinct()
    mentions = exclusive_mentions(from_actions(actions, [_day(), "user_id"])).where("day IS NOT NULL")
    sketches = mentions.groupBy("category_id", "day").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))
    replace_partitions(sketches.unionByName(days, allowMissingColumns=True), path, ["day"])


def category_reach(summaries: DataFrame, n_days: int = 7) -> DataFrame:
    """``(end_day, category_id, approx_users)`` for the ``n_days`` days ending on each stored day."""
    ends = summaries.where("category_id IS NULL").select(F.col("day").alias("end_day"))
    covered = F.explode(F.sequence(F.col("day"), F.date_add("day", n_days - 1))).alias("end_day")
    spread = summaries.where("category_id IS NOT NULL").select("category_id", "users", covered)
    merged = spread.join(ends, "end_day", "left_semi").groupBy("end_day", "category_id").agg(F.hll_union_agg("users").alias("users"))
    return merged.select(
        F.col("end_day").cast("string").alias("end_day"),
        "category_id",
        F.hll_sketch_estimate("users").cast("double").alias("approx_users"),
    )
