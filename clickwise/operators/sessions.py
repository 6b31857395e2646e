"""Actions in session order, without routing a whole session through one task.

A session is every row with one ``session_id``, ordered by ``action_time``
text and then by a unique row id.  One session may hold a large share of all
rows (a crawler), so nothing here windows over a whole session at once.
Rows are keyed by ``(session, chunk)``, where the chunk is a prefix of the
time text (the hour by default).  A prefix of the first sort key never
breaks the order: every row of an earlier chunk sorts before every row of a
later one.  Work then happens in two layers:

* a window over each chunk numbers its rows and finds each row's successor
  inside the chunk;
* a small table with one row per chunk (its size and first row) gives each
  chunk the number of rows before it and the row that follows its last row.

The rows are shuffled once, by ``(session, chunk)``; the per-chunk table is
the only other thing that moves, and it is keyed by session.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# One chunk per session and hour of 'yyyy-MM-dd HH:mm:ss' text.
HOUR_CHUNK = 13
MINUTE_CHUNK = 16


@dataclass(frozen=True)
class SessionOrder:
    """How rows form sessions and in what order they follow each other."""

    session: str = "session_id"
    time: str = "action_time"
    row_id: str = "action_id"
    chunk_chars: int = HOUR_CHUNK
    # Parts to shuffle the rows into, see clickwise.functions.sizing; Spark's choice if None.
    parts: int | None = None

    @property
    def keys(self) -> list[str]:
        return [self.time, self.row_id]

    def by_chunk(self, df: DataFrame) -> DataFrame:
        """Rows hash partitioned by session and chunk."""
        keys = [self.session, "_chunk"]
        return df.repartition(self.parts, *keys) if self.parts else df.repartition(*keys)


ACTIONS = SessionOrder()


def keyed_by_chunk(df: DataFrame, order: SessionOrder = ACTIONS, dedupe: bool = False) -> DataFrame:
    """Rows with a ``_chunk`` column, hash partitioned by ``(session, _chunk)``.

    Rows without a session id or a time belong to no session and are left
    out.  Stating that filter here, before the shuffle, also keeps every use
    of the keyed rows identical below the shuffle, so Spark runs the scan and
    the shuffle once however many times the keyed rows are used.

    With ``dedupe`` identical re-delivered copies (same row id) are dropped.
    Copies share session and time, hence chunk, so this needs no shuffle of
    its own.
    """
    present = F.col(order.session).isNotNull() & F.col(order.time).isNotNull()
    chunked = df.where(present).withColumn("_chunk", F.substring(F.col(order.time), 1, order.chunk_chars))
    keyed = order.by_chunk(chunked.where(F.col("_chunk").isNotNull()))
    if dedupe:
        keyed = keyed.dropDuplicates([order.session, "_chunk", order.row_id])
    return keyed


def ordered_sessions(
    df: DataFrame,
    carry: Sequence[str],
    order: SessionOrder = ACTIONS,
    dedupe: bool = False,
) -> DataFrame:
    """Every row with its 1-based ``step`` in its session and its successor.

    For each column ``c`` in ``carry`` the output holds ``c`` and ``next_c``
    (the value on the following row of the session, NULL after the last
    row), plus ``has_next``.  All input columns are kept.
    """
    keyed = keyed_by_chunk(df, order, dedupe)
    # The other columns never decide the order, as row ids are unique.  But so both uses of the rows
    # below need the same columns, and Spark scans and shuffles them once.
    others = [c for c in df.columns if c not in (order.session, *order.keys)]
    within = Window.partitionBy(order.session, "_chunk").orderBy(*order.keys, *others)
    whole_chunk = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = keyed.select(
        "*",
        F.row_number().over(within).alias("_pos"),
        F.count(F.lit(1)).over(whole_chunk).alias("_n"),
        *[F.lead(c).over(within).alias(f"_lead_{c}") for c in carry],
    )
    # one row per chunk: its size and first row, then the chunks of a session in order
    firsts = local.where(F.col("_pos") == 1).select(
        order.session, "_chunk", "_n", F.struct(*[F.col(c) for c in carry]).alias("_first")
    )
    by_chunk = Window.partitionBy(order.session).orderBy("_chunk")
    offsets = firsts.select(
        order.session,
        "_chunk",
        F.coalesce(F.sum("_n").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_offset"
        ),
        F.lead("_first").over(by_chunk).alias("_next_first"),
    )
    joined = local.join(order.by_chunk(offsets), [order.session, "_chunk"])
    inside = F.col("_pos") < F.col("_n")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_pos")).cast("bigint").alias("step"),
        (inside | F.col("_next_first").isNotNull()).alias("has_next"),
        *[
            F.when(inside, F.col(f"_lead_{c}")).otherwise(F.col(f"_next_first.{c}")).alias(f"next_{c}")
            for c in carry
        ],
    )


def session_order(df: DataFrame, order: SessionOrder = ACTIONS) -> DataFrame:
    """``(session_id, step, action_id, page_id, action_time)`` for every row."""
    steps = ordered_sessions(df.select(order.session, order.row_id, "page_id", order.time), carry=[], order=order)
    return steps.select(order.session, "step", order.row_id, "page_id", order.time)


def session_hops(df: DataFrame, order: SessionOrder = ACTIONS) -> DataFrame:
    """``(session_id, step, from_page, to_page)``: the k-th and (k+1)-th rows of each session."""
    steps = ordered_sessions(df.select(order.session, order.row_id, "page_id", order.time), ["page_id"], order)
    return steps.where("has_next").select(
        order.session, "step", F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page")
    )


def session_paths(df: DataFrame, order: SessionOrder = ACTIONS) -> DataFrame:
    """One row per session: its pages in order (NULL pages kept), size and time span.

    Pages are gathered and sorted per chunk first; the chunks' sorted lists
    are then concatenated in chunk order, so the sorting work of a large
    session is spread over many tasks.  The result row of a session still
    holds all of its pages.
    """
    keyed = keyed_by_chunk(df.select(order.session, order.time, order.row_id, "page_id"), order)
    entry = F.struct(F.col(order.time), F.col(order.row_id), F.col("page_id"))
    per_chunk = keyed.groupBy(order.session, "_chunk").agg(
        F.array_sort(F.collect_list(entry)).alias("_rows"),
        F.count(F.lit(1)).alias("_n"),
        F.min(order.time).alias("_first"),
        F.max(order.time).alias("_last"),
    )
    part = F.struct(F.col("_chunk"), F.transform("_rows", lambda r: r["page_id"]).alias("pages"))
    per_session = per_chunk.groupBy(order.session).agg(
        F.array_sort(F.collect_list(part)).alias("_parts"),
        F.sum("_n").alias("n_actions"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
    )
    return per_session.select(
        order.session,
        F.flatten(F.transform("_parts", lambda p: p["pages"])).alias("pages"),
        F.col("n_actions").cast("bigint"),
        "first_time",
        "last_time",
    )


def first_and_last(order: SessionOrder, value: str) -> tuple[Column, Column]:
    """Aggregates giving ``value`` on a session's first and last row in session order."""
    key = F.struct(*[F.col(k) for k in order.keys])
    return F.min_by(F.col(value), key), F.max_by(F.col(value), key)
