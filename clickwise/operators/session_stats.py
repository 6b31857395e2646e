"""Per-session and per-page activity statistics.

Statistics "over distinct actions" count each re-delivered action once.
Copies of an action are identical rows, so they are dropped by action id
before aggregating.  Per-session aggregates use map-side partial
aggregation, which keeps a very large session from landing whole in one
task; only the ordering-dependent dwell time goes through
:func:`clickwise.operators.sessions.ordered_sessions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.behavior import behavior_of
from clickwise.functions.sizing import deal
from clickwise.functions.times import seconds_between, text_time
from clickwise.operators.sessions import ACTIONS, SessionOrder, first_and_last, ordered_sessions


def distinct_actions(df: DataFrame, row_id: str = "action_id") -> DataFrame:
    """One row per action id; re-delivered copies are identical, so any copy will do."""
    return df.dropDuplicates([row_id])


def session_summary(actions: DataFrame, order: SessionOrder = ACTIONS) -> DataFrame:
    """One row per session: user, time span, behaviour counts, pages, entry and exit page."""
    rows = distinct_actions(actions).withColumn("_b", behavior_of())
    entry, exit_ = first_and_last(order, "page_id")
    s = rows.groupBy(order.session).agg(
        F.min("user_id").alias("user_id"),
        F.min(order.time).alias("start_time"),
        F.max(order.time).alias("end_time"),
        F.count(F.lit(1)).alias("n_actions"),
        F.count_if(F.col("_b") == "search").alias("n_searches"),
        F.count_if(F.col("_b") == "click").alias("n_clicks"),
        F.count_if(F.col("_b") == "order").alias("n_orders"),
        F.count_if(F.col("_b") == "payment").alias("n_payments"),
        F.count_distinct("page_id").alias("n_pages"),
        entry.alias("entry_page"),
        exit_.alias("exit_page"),
    )
    return s.select(
        order.session,
        "user_id",
        "start_time",
        "end_time",
        seconds_between(text_time("start_time"), text_time("end_time")).alias("duration_seconds"),
        "n_actions",
        "n_searches",
        "n_clicks",
        "n_orders",
        "n_payments",
        "n_pages",
        "entry_page",
        "exit_page",
    )


def session_lengths(actions: DataFrame, order: SessionOrder = ACTIONS) -> DataFrame:
    """``(session_id, n_actions)``: distinct actions per session."""
    return (
        distinct_actions(actions)
        .groupBy(order.session)
        .agg(F.count(F.lit(1)).alias("n_actions"))
    )


def session_length_distribution(actions: DataFrame) -> DataFrame:
    """How many sessions have each number of distinct actions."""
    return session_lengths(actions).groupBy("n_actions").agg(F.count(F.lit(1)).alias("sessions"))


def entry_page_bounce(actions: DataFrame, order: SessionOrder = ACTIONS) -> DataFrame:
    """Per entry page: sessions starting there, single-action sessions among them, and their share."""
    entry, _ = first_and_last(order, "page_id")
    per_session = distinct_actions(actions).groupBy(order.session).agg(
        entry.alias("entry_page"), F.count(F.lit(1)).alias("_n")
    )
    per_page = per_session.groupBy("entry_page").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("_n") == 1).alias("bounces")
    )
    return per_page.select(
        "entry_page", "sessions", "bounces", (F.col("bounces") / F.col("sessions")).alias("bounce_rate")
    )


def page_dwell_time(actions: DataFrame, order: SessionOrder = ACTIONS) -> DataFrame:
    """Per page: how long users stay before their next action in the same session."""
    rows = actions.select(order.session, order.time, order.row_id, "page_id")
    ordered = ordered_sessions(rows, [order.time], order, dedupe=True)
    dwell = ordered.where(F.col("has_next") & F.col("page_id").isNotNull()).select(
        "page_id",
        seconds_between(text_time(order.time), text_time(f"next_{order.time}")).alias("dwell"),
    )
    return dwell.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("dwell_count"),
        F.avg("dwell").alias("avg_dwell_seconds"),
        F.max("dwell").alias("max_dwell_seconds"),
    )


def page_view_counts(actions: DataFrame, order: SessionOrder = ACTIONS) -> DataFrame:
    """Per page: views (all rows), distinct sessions and distinct actions.

    Hardly two rows share a page and an action or session, so rows are dealt
    out before they are made distinct.
    """
    rows = actions.where(F.col("page_id").isNotNull())
    held = lambda key: deal(rows.select("page_id", key), order.parts, "page_id", key).groupBy("page_id", key)
    views = held(order.row_id).agg(F.count(F.lit(1)).alias("_n")).groupBy("page_id").agg(
        F.sum("_n").alias("page_views"), F.count(order.row_id).alias("unique_actions")
    )
    sessions = held(order.session).agg(F.lit(1)).groupBy("page_id").agg(F.count(order.session).alias("sessions"))
    return views.join(sessions, "page_id").select("page_id", "page_views", "sessions", "unique_actions")
