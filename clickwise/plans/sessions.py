"""Session jobs: ordering, hops, paths and per-session statistics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import journeys
from clickwise.operators import session_stats as st
from clickwise.operators import sequences
from clickwise.operators import sessions as se
from clickwise.operators import visits
from clickwise.functions.sizing import parts_of, spread
from clickwise.sources.tables import read_table


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_actions")


def _sized(spark: SparkSession, data_dir: str) -> tuple[DataFrame, se.SessionOrder]:
    """The actions, and their session order with parts that suit the table's size."""
    actions = _actions(spark, data_dir)
    return actions, replace(se.ACTIONS, parts=parts_of(actions))


def session_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action numbered by its position in its session."""
    actions, order = _sized(spark, data_dir)
    return se.session_order(actions, order=order)


def session_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every adjacent pair of actions of every session."""
    actions, order = _sized(spark, data_dir)
    return se.session_hops(actions, order=order)


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's pages in time order."""
    actions, order = _sized(spark, data_dir)
    return se.session_paths(actions, order=order)


def _distinct_source(spark: SparkSession, data_dir: str) -> DataFrame:
    # statistics over distinct actions drop copies by action id first; spreading
    # a small input by that key also gives the de-duplication its partitioning
    return spread(_actions(spark, data_dir), "action_id")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per session."""
    return st.session_summary(_distinct_source(spark, data_dir))


def page_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and longest stay on each page before the session's next action."""
    return st.page_dwell_time(_distinct_source(spark, data_dir))


def entry_page_bounce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and single-action sessions per entry page."""
    return st.entry_page_bounce(_distinct_source(spark, data_dir))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sessions per session length."""
    return st.session_length_distribution(_distinct_source(spark, data_dir))


def page_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, sessions and distinct actions per page."""
    actions, order = _sized(spark, data_dir)
    return st.page_view_counts(actions, order=order)


def session_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that reach each step of every funnel path, in order."""
    actions, order = _sized(spark, data_dir)
    return journeys.conversion_funnel(actions, read_table(spark, data_dir, "funnel_paths"), order)


def search_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches per keyword that lead to a click, an order or a payment before the next search."""
    actions, order = _sized(spark, data_dir)
    return journeys.search_to_purchase(actions, order=order)


def frequent_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three to five pages that at least one in a hundred sessions follows."""
    actions, order = _sized(spark, data_dir)
    return sequences.frequent_page_sequences(actions, order=order)


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's visits: runs of actions with less than half an hour between them."""
    actions = _actions(spark, data_dir)
    return visits.user_visits(actions, parts_of(actions))
