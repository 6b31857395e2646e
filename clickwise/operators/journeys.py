"""What happens along a session: steps of a page path reached in order, and what follows a search.

Both need state that runs from a session's first action to its last, and one
session may hold a large share of all rows.  So, as in
:mod:`clickwise.operators.sessions`, rows are keyed by session and hour.
Every chunk is reduced to a small summary on its own, and only the summaries
of a session are brought together, in chunk order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.behavior import is_click, is_order, is_payment, is_search
from clickwise.operators.activity import normalized_keyword
from clickwise.operators.sessions import ACTIONS, MINUTE_CHUNK, SessionOrder, keyed_by_chunk


def path_steps(paths: DataFrame) -> DataFrame:
    """``(path_id, step, page_id)``: every step of every path, counted from 1."""
    steps = paths.select("path_id", F.posexplode("pages").alias("step", "page_id"))
    return steps.select("path_id", (F.col("step") + 1).cast("bigint").alias("step"), "page_id")


def _after(moves: Column, state: Column) -> Column:
    return F.get(moves, state.cast("int"))


def _compose(parts: Column, start: Column) -> Column:
    """The moves of consecutive parts, one after the other, from every state of ``start``."""
    follow = lambda states, part: F.transform(states, lambda s: _after(part["moves"], s))
    return F.aggregate(F.array_sort(parts), start, follow)


def steps_reached(actions: DataFrame, paths: DataFrame, order: SessionOrder = ACTIONS) -> DataFrame:
    """``(session, path_id, reached)``: how many steps of a path a session reaches in order.

    Step k is reached by an action on the path's k-th page after one that
    reached step k-1; other pages may lie between.  Sessions that reach no
    step may be missing.

    Taking each step as early as possible is enough, so a stretch of actions
    is a function from "steps reached before" to "steps reached after": an
    array with one entry per state.  Minutes are folded into such arrays
    first, then the minutes of an hour, then the hours of a session.  No list
    holds more than one minute's actions of a session.
    """
    steps = path_steps(paths)
    # actions on other pages change nothing, so they needn't be shuffled
    on_paths = steps.select("page_id").distinct()
    pages = actions.select(order.session, order.time, order.row_id, "page_id").join(on_paths, "page_id", "left_semi")
    keyed = keyed_by_chunk(pages, order).distinct()
    on_page = steps.groupBy("path_id", "page_id").agg(F.collect_list("step").alias("_steps"))
    lengths = steps.groupBy("path_id").agg(F.max("step").alias("_length"))
    hits = keyed.join(on_page.join(lengths, "path_id"), "page_id")

    minute = F.substring(F.col(order.time), 1, MINUTE_CHUNK).alias("_minute")
    hit = F.struct(F.col(order.time), F.col(order.row_id), F.col("_steps").alias("steps"))
    states = F.sequence(F.lit(0).cast("bigint"), F.first("_length"))
    step_on = lambda state, row: F.transform(
        state, lambda s: F.when(F.array_contains(row["steps"], s + 1), s + 1).otherwise(s)
    )
    minutes = hits.groupBy(order.session, "_chunk", "path_id", minute).agg(
        F.array_sort(F.collect_list(hit)).alias("_hits"), states.alias("_states")
    )
    minutes = minutes.select("*", F.aggregate("_hits", F.col("_states"), step_on).alias("moves"))
    part = lambda at: F.collect_list(F.struct(F.col(at), F.col("moves")))
    chunks = minutes.groupBy(order.session, "_chunk", "path_id").agg(
        part("_minute").alias("_parts"), F.first("_states").alias("_states")
    )
    chunks = chunks.select(order.session, "_chunk", "path_id", _compose(F.col("_parts"), F.col("_states")).alias("moves"))
    # an hour's paths travel together, so that its session and hour are sent once
    hours = chunks.groupBy(order.session, "_chunk").agg(F.collect_list(F.struct("path_id", "moves")).alias("_paths"))
    hours = hours.repartition(order.session)
    chunks = hours.select(order.session, "_chunk", F.inline("_paths"))
    sessions = chunks.groupBy(order.session, "path_id").agg(part("_chunk").alias("_parts"))
    none = F.array(F.lit(0).cast("bigint"))
    return sessions.select(order.session, "path_id", _compose(F.col("_parts"), none)[0].alias("reached"))


def conversion_funnel(actions: DataFrame, paths: DataFrame, order: SessionOrder = ACTIONS) -> DataFrame:
    """Per path and step: the sessions that reach it in order, and their share of those one step before.

    Every step has a row, also if no session gets there.  ``step_rate`` is
    NULL at a path's first step and after a step that no session reaches.
    """
    ends = steps_reached(actions, paths, order).groupBy("path_id", "reached").agg(F.count(F.lit(1)).alias("_n"))
    steps = path_steps(paths)
    beyond = steps.join(ends, "path_id").where(F.col("reached") >= F.col("step"))
    reached = beyond.groupBy("path_id", "step").agg(F.sum("_n").alias("_n"))
    counted = steps.join(reached, ["path_id", "step"], "left").select(
        "path_id", "step", "page_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("sessions")
    )
    before = F.lag("sessions").over(Window.partitionBy("path_id").orderBy("step"))
    return counted.select("*", F.try_divide(F.col("sessions").cast("double"), before).alias("step_rate"))


_OUTCOMES = ("clicked", "ordered", "paid")


def search_outcomes(actions: DataFrame, order: SessionOrder = ACTIONS) -> DataFrame:
    """Every search with whether a click, an order and a payment follow before the session's next search.

    The search's own row counts as well.  Inside a chunk every row belongs to
    the last search before it.  Rows ahead of a chunk's first search belong to
    the last search of an earlier chunk, which the table of chunks carries
    over; so a search may stay open for any number of chunks.
    """
    rows = actions.select(
        order.session,
        order.time,
        order.row_id,
        F.when(is_search(), normalized_keyword()).alias("_keyword"),
        is_click().alias("clicked"),
        is_order().alias("ordered"),
        is_payment().alias("paid"),
    )
    keyed = keyed_by_chunk(rows, order).distinct()
    so_far = Window.partitionBy(order.session, "_chunk").orderBy(*order.keys).rowsBetween(Window.unboundedPreceding, 0)
    search = F.struct(F.col(order.time), F.col(order.row_id), F.col("_keyword").alias("keyword"))
    owned = keyed.select("*", F.last(F.when(F.col("_keyword").isNotNull(), search), True).over(so_far).alias("search"))
    any_of = [F.max(c).alias(c) for c in _OUTCOMES]
    parts = owned.groupBy(order.session, "_chunk", "search").agg(*any_of)

    ahead = F.col("search").isNull()
    chunks = parts.groupBy(order.session, "_chunk").agg(
        F.max("search").alias("_last"), *[F.max(F.when(ahead, F.col(c))).alias(c) for c in _OUTCOMES]
    )
    earlier = Window.partitionBy(order.session).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(order.session, F.last("_last", True).over(earlier).alias("search"), *_OUTCOMES)
    carried = carried.where(F.col("search").isNotNull() & F.col("clicked").isNotNull())
    closed = parts.where(~ahead).select(order.session, "search", *_OUTCOMES)
    return closed.unionByName(carried).groupBy(order.session, "search").agg(*any_of)


def search_to_purchase(actions: DataFrame, order: SessionOrder = ACTIONS) -> DataFrame:
    """Per normalised keyword: its searches, and those followed by a click, an order and a payment."""
    found = search_outcomes(actions, order).select(F.col("search.keyword").alias("keyword"), *_OUTCOMES)
    counts = (
        found.where(F.col("keyword") != "")
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("searches"), *[F.count_if(F.col(c)).alias(c) for c in _OUTCOMES])
    )
    return counts.select("*", (F.col("paid") / F.col("searches")).alias("purchase_rate"))
