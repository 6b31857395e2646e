"""Approximate jobs: distinct users and sessions, session-length quantiles, top clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.behavior import is_click
from clickwise.functions.ranking import top_n
from clickwise.operators import approx as ap
from clickwise.operators import mentions as m
from clickwise.operators import reach
from clickwise.operators.session_stats import session_lengths
from clickwise.session import run_dir
from clickwise.sinks.tables import read_written
from clickwise.sources.tables import read_table


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_actions")


def approx_distinct_users_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users who clicked, ordered or paid for each category."""
    mentions = m.exclusive_mentions(m.from_actions(_actions(spark, data_dir), keep=["user_id"]))
    return ap.approx_distinct(mentions, "category_id", "user_id", "approx_users")


def approx_distinct_sessions_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct sessions that viewed each page."""
    rows = _actions(spark, data_dir).where(F.col("page_id").isNotNull())
    return ap.approx_distinct(rows, "page_id", "session_id", "approx_sessions")


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distinct actions per session."""
    return ap.approx_quantiles(session_lengths(_actions(spark, data_dir)), "n_actions", [0.5, 0.9, 0.99], "n_actions")


def approx_top_clicked_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten most clicked categories, from a frequent-items summary."""
    clicks = _actions(spark, data_dir).where(is_click()).select(
        F.col("click_category_id").cast("string").alias("category_id")
    )
    est = ap.frequent_items(clicks, "category_id")
    return top_n(est, [F.desc("est"), F.asc("category_id")], 10).select(
        "rank", "category_id", F.col("est").alias("est_clicks")
    )


def weekly_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per category in the seven days ending on each day."""
    out = run_dir(spark, "daily_category_reach")
    reach.write_daily_reach(read_table(spark, data_dir, "visit_actions"), out)
    return reach.category_reach(read_written(spark, out, reach.SUMMARY_SCHEMA))
