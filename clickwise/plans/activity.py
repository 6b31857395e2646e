"""Activity jobs: daily and hourly activity, users and search keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import activity as a
from clickwise.operators import predictions
from clickwise.functions.sizing import parts_of, spread
from clickwise.sources.tables import read_table


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    # these jobs first drop re-delivered copies by action id; spreading a
    # small input by that key also gives the de-duplication its partitioning
    return spread(read_table(spark, data_dir, "visit_actions"), "action_id")


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, sessions and actions per day."""
    return a.daily_active_users(_actions(spark, data_dir))


def hourly_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions per hour, split by behaviour."""
    return a.hourly_behavior_counts(_actions(spark, data_dir))


def user_behavior_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One activity row per user."""
    return a.user_behavior_summary(_actions(spark, data_dir))


def search_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses and users of each search keyword, ignoring case and surrounding space."""
    return a.search_keyword_counts(_actions(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's new users who are active again after so many days."""
    return a.user_retention(read_table(spark, data_dir, "visit_actions"))


def next_week_buyers(spark: SparkSession, data_dir: str, week_start: str = "2025-06-24") -> DataFrame:
    """Every known user's chance of a payment in the week from ``week_start`` on, and whether they paid."""
    actions = read_table(spark, data_dir, "visit_actions")
    return predictions.payment_chances(actions, week_start, parts_of(actions))
