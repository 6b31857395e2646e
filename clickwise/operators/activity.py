"""Who is active when: users, sessions, searches and behaviours over time.

All counts here are over distinct actions: copies of a re-delivered action
are dropped by action id first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.behavior import behavior_of, is_search
from clickwise.functions.text import strip_space
from clickwise.operators.quality import dedupe_actions


def daily_active_users(actions: DataFrame) -> DataFrame:
    """Per day of the action time: distinct users, sessions and actions."""
    day = F.substring("action_time", 1, 10).alias("day")
    return (
        dedupe_actions(actions)
        .groupBy(day)
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("session_id").alias("sessions"),
            F.count(F.lit(1)).alias("actions"),
        )
    )


def hourly_behavior_counts(actions: DataFrame) -> DataFrame:
    """Per hour of the action time: actions of each behaviour and in total."""
    rows = dedupe_actions(actions).select(F.substring("action_time", 1, 13).alias("hour"), behavior_of().alias("b"))
    b = F.col("b")
    return rows.groupBy("hour").agg(
        F.count_if(b == "search").alias("searches"),
        F.count_if(b == "click").alias("clicks"),
        F.count_if(b == "order").alias("orders"),
        F.count_if(b == "payment").alias("payments"),
        F.count_if(b.isNull()).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def user_behavior_summary(actions: DataFrame) -> DataFrame:
    """One row per known user: sessions, actions by behaviour, first and last action time."""
    rows = dedupe_actions(actions.where(F.col("user_id").isNotNull())).withColumn("b", behavior_of())
    b = F.col("b")
    return rows.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(b == "search").alias("searches"),
        F.count_if(b == "click").alias("clicks"),
        F.count_if(b == "order").alias("orders"),
        F.count_if(b == "payment").alias("payments"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
    )


def normalized_keyword() -> F.Column:
    """The search text without surrounding white space, lower-cased by Unicode rules."""
    return F.lower(strip_space("search_keyword"))


def search_keyword_counts(actions: DataFrame) -> DataFrame:
    """Searches and distinct searching users per normalised keyword."""
    searches = dedupe_actions(actions.where(is_search())).select(normalized_keyword().alias("keyword"), "user_id")
    return (
        searches.where(F.col("keyword") != "")
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("search_count"), F.count_distinct("user_id").alias("user_count"))
    )


_DAYS = 64


def _bit(day: F.Column) -> F.Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(day, F.lit(_DAYS)))


def user_retention(actions: DataFrame) -> DataFrame:
    """Per first day of activity and days since: how many of that day's new users are active again.

    A user's active days are bits, 64 days to a word, so a user is a few
    numbers however active they are, and rows are only ever reduced.
    """
    text = F.substring("action_time", 1, 10)
    day = F.unix_date(F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")))
    days = actions.select("user_id", day.alias("_day")).where("user_id IS NOT NULL AND _day IS NOT NULL")
    words = days.groupBy("user_id", F.floor(F.col("_day") / _DAYS).cast("int").alias("_word")).agg(
        F.min("_day").alias("_first"), F.bit_or(_bit(F.col("_day"))).alias("_bits")
    )
    users = words.groupBy("user_id").agg(
        F.min("_first").alias("_first"), F.collect_list(F.struct("_word", "_bits")).alias("_words")
    )
    in_word = F.sequence(F.col("w._word") * _DAYS, F.col("w._word") * _DAYS + _DAYS - 1)
    active = users.select("_first", F.explode("_words").alias("w")).select(
        "_first", F.explode(F.filter(in_word, lambda d: F.col("w._bits").bitwiseAND(_bit(d)) != 0)).alias("_day")
    )
    counts = active.groupBy("_first", (F.col("_day") - F.col("_first")).cast("bigint").alias("days_since")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # every user is active on their first day, so that day's count is the cohort's size
    cohort = F.max("active_users").over(Window.partitionBy("_first"))
    return counts.select(
        F.date_from_unix_date("_first").cast("string").alias("cohort_day"),
        "days_since",
        "active_users",
        cohort.alias("cohort_users"),
        (F.col("active_users") / cohort).alias("retention"),
    )
