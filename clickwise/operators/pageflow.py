"""Page flow: how often one page is directly followed by another in a session.

Hops are adjacent rows of a session (see :mod:`clickwise.operators.sessions`),
formed over all rows and only then compared with a path, so a visit 1, 9, 2
holds no hop 1->2.  A hop's count is the number of times it occurs; a page's
views are all rows on it, of any behaviour.  The rate of a hop is its count
divided by the views of its source page.

Everything is reduced to one small table of *transitions*: the number of
rows per ``(page, next page)``, where the next page is NULL after a
session's last row.  Views and hop counts both come from it, so the rows
are aggregated once, with a map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.operators.sessions import ACTIONS, SessionOrder, ordered_sessions

DEFAULT_PATH = (1, 2, 3, 4, 5, 6, 7)


def path_hops(path: Sequence[int]) -> list[tuple[int, int]]:
    """Distinct consecutive page pairs of a path, in path order."""
    hops: list[tuple[int, int]] = []
    for a, b in zip(path, path[1:]):
        if (a, b) not in hops:
            hops.append((a, b))
    return hops


def hops_frame(spark: SparkSession, path: Sequence[int]) -> DataFrame:
    """A path's hops as a small ``(from_page, to_page)`` table."""
    return spark.createDataFrame(path_hops(path), "from_page bigint, to_page bigint")


def hop_places(spark: SparkSession, path: Sequence[int]) -> DataFrame:
    """A path's hops with their first place in it, ``(position, from_page, to_page)``, counted from 1."""
    pairs = list(zip(path, path[1:]))
    rows = [(pairs.index(hop) + 1, *hop) for hop in path_hops(path)]
    return spark.createDataFrame(rows, "position bigint, from_page bigint, to_page bigint")


def with_next_page(
    df: DataFrame, order: SessionOrder = ACTIONS, keep: Sequence[str] = (), dedupe: bool = False
) -> DataFrame:
    """Every row's ``page_id`` and the page of the following row (``next_page_id``)."""
    cols = list(dict.fromkeys([order.session, order.time, order.row_id, "page_id", *keep]))
    return ordered_sessions(df.select(*cols), ["page_id"], order, dedupe=dedupe)


def transitions(rows: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``(..groups, page_id, next_page_id, n, page_views)`` per page and following page.

    ``n`` counts rows on ``page_id`` followed by ``next_page_id`` (NULL after a
    session's last row); ``page_views`` is every row on ``page_id``, the sum
    of ``n`` over the page's transitions.  The views come from a window over
    this small table, so one aggregation of the rows feeds both numbers.
    """
    trans = rows.groupBy(*groups, "page_id", "next_page_id").agg(F.count(F.lit(1)).alias("n"))
    per_page = Window.partitionBy(*groups, "page_id")
    return trans.withColumn("page_views", F.sum("n").over(per_page).cast("bigint"))


def hop_counts_of(trans: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every observed hop between two known pages, with the source's views."""
    hops = trans.where(F.col("page_id").isNotNull() & F.col("next_page_id").isNotNull())
    return hops.select(
        *groups,
        F.col("page_id").alias("from_page"),
        F.col("next_page_id").alias("to_page"),
        F.col("n").cast("bigint").alias("hop_count"),
        "page_views",
    )


def with_rate(hops: DataFrame, groups: Sequence[str] = (), count_col: str = "hop_count", carry: Sequence[str] = ()) -> DataFrame:
    """Hop counts with their source page's views and the rate ``count / views``."""
    return hops.select(
        *carry,
        *groups,
        "from_page",
        "to_page",
        count_col,
        "page_views",
        (F.col(count_col) / F.col("page_views")).alias("conversion_rate"),
    )


def rates(
    hop_counts: DataFrame,
    views: DataFrame,
    groups: Sequence[str] = (),
    count_col: str = "hop_count",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Attach source-page views (from a separate views table) and the rate to hop counts.

    ``groups`` are keys shared by counts and views (day, area); ``carry`` are
    further columns of the counts passed through (a path id).  A hop whose
    source page has no views divides by 1.
    """
    cond = F.col("h.from_page") == F.col("v.page_id")
    for g in groups:
        cond = cond & F.col(f"h.{g}").eqNullSafe(F.col(f"v.{g}"))
    joined = hop_counts.alias("h").join(views.alias("v"), cond, "left")
    views_col = F.coalesce(F.col("v.page_views"), F.lit(1)).cast("bigint")
    return joined.select(
        *[F.col(f"h.{g}").alias(g) for g in [*carry, *groups]],
        F.col("h.from_page").alias("from_page"),
        F.col("h.to_page").alias("to_page"),
        F.col(f"h.{count_col}").alias(count_col),
        views_col.alias("page_views"),
        (F.col(f"h.{count_col}") / views_col).alias("conversion_rate"),
    )


def conversion_rates(rows: DataFrame, hops: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Rates of the given hops over rows carrying ``page_id`` and ``next_page_id``.

    ``hops`` is a small ``(from_page, to_page)`` table (a path's hops); only
    hops that occur at least once are reported.
    """
    counts = hop_counts_of(transitions(rows, groups), groups)
    on_path = counts.join(F.broadcast(hops), ["from_page", "to_page"], "left_semi")
    return with_rate(on_path, groups)


def transition_rates(rows: DataFrame) -> DataFrame:
    """Counts and rates of every observed hop between two known pages."""
    return with_rate(hop_counts_of(transitions(rows)))


def session_conversion_rates(rows: DataFrame, hops: DataFrame, order: SessionOrder = ACTIONS) -> DataFrame:
    """Rates of the given hops counting sessions that make the hop at least once.

    Rows are reduced to ``(page, next page, session)`` counts once; the
    sessions per hop and the views per page both come from that table.
    """
    per_session = rows.groupBy("page_id", "next_page_id", order.session).agg(F.count(F.lit(1)).alias("n"))
    trans = per_session.groupBy("page_id", "next_page_id").agg(
        F.count(F.lit(1)).alias("hop_sessions"), F.sum("n").alias("n")
    )
    trans = trans.withColumn("page_views", F.sum("n").over(Window.partitionBy("page_id")).cast("bigint"))
    counts = trans.where(F.col("page_id").isNotNull() & F.col("next_page_id").isNotNull()).select(
        F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page"), "hop_sessions", "page_views"
    )
    on_path = counts.join(F.broadcast(hops), ["from_page", "to_page"], "left_semi")
    return with_rate(on_path, count_col="hop_sessions")
