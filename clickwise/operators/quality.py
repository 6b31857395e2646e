"""Data-quality views of the typed action table.

The table is fed at least once: a re-delivered action is an exact copy of
its first row.  Rows may arrive late, hold several behaviours or none, and
mark absent values with sentinels or with real NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.behavior import behavior_of, is_click, is_order, is_payment, is_search
from clickwise.functions.times import seconds_between, text_time

TEXT_FIELDS = (
    "date",
    "session_id",
    "action_time",
    "search_keyword",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)
LOG_FIELDS = (
    "date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
)


def dedupe_actions(actions: DataFrame) -> DataFrame:
    """One row per ``action_id``; copies are identical, so any copy is kept."""
    return actions.dropDuplicates(["action_id"])


def is_late(lateness_seconds: int = 3600) -> Column:
    """Whether a row arrived more than ``lateness_seconds`` after its action."""
    return F.col("received_at") > text_time("action_time") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(lateness_seconds)
    )


def date_mismatch() -> Column:
    """Whether the logged date differs from the action time's day."""
    return F.col("date") != F.substring("action_time", 1, 10)


def late_arrivals(actions: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Distinct actions that arrived more than ``lateness_seconds`` after they happened.

    Copies are identical, so the lateness test runs before de-duplication
    and only late rows are shuffled.
    """
    late = dedupe_actions(actions.where(is_late(lateness_seconds)))
    return late.select(
        "action_id",
        "session_id",
        "action_time",
        "received_at",
        seconds_between(text_time("action_time"), F.col("received_at")).alias("delay_seconds"),
        date_mismatch().alias("date_mismatch"),
    )


def quality_summary(actions: DataFrame) -> DataFrame:
    """One row of data-quality counters.

    Rows are first reduced to one per action id with the number of copies,
    so the table is shuffled once by action id and every counter comes from
    a single aggregation over the distinct actions.
    """
    per_action = actions.groupBy("action_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.first(c).alias(c) for c in actions.columns if c != "action_id"],
    )
    flags = [is_click(), is_order(), is_payment()]
    n_behaviors = sum(f.cast("int") for f in flags)
    nulls = (
        F.col("search_keyword").isNull()
        | F.col("click_category_id").isNull()
        | F.col("order_category_ids").isNull()
        | F.col("pay_category_ids").isNull()
    )
    row = per_action.agg(
        F.sum("_copies").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_actions"),
        F.count_if(n_behaviors >= 2).alias("multi_behavior"),
        F.count_if((n_behaviors == 0) & ~is_search()).alias("no_behavior"),
        F.count_if(is_late(3600)).alias("late_rows"),
        F.count_if(nulls).alias("null_sentinels"),
        F.count_if(date_mismatch()).alias("date_mismatch"),
    )
    return row.select(
        "total_rows",
        "distinct_actions",
        (F.col("total_rows") - F.col("distinct_actions")).alias("replay_rows"),
        "multi_behavior",
        "no_behavior",
        "late_rows",
        "null_sentinels",
        "date_mismatch",
    )


def exportable(actions: DataFrame) -> Column:
    """Whether a row can be written as a log line: ids present, and no ``_`` or line end in its text."""
    ok = F.col("user_id").isNotNull() & F.col("page_id").isNotNull() & F.col("city_id").isNotNull()
    for c in TEXT_FIELDS:
        ok = ok & ~F.coalesce(F.col(c).rlike(r"[_\r\n]"), F.lit(False))
    return ok


def log_line() -> Column:
    """The row as a 13-field, ``_``-joined log line; NULL text -> ``null``, NULL click id -> -1."""
    parts = []
    for c in LOG_FIELDS:
        if c in ("click_category_id", "click_product_id"):
            parts.append(F.coalesce(F.col(c), F.lit(-1)).cast("string"))
        elif c in TEXT_FIELDS:
            parts.append(F.coalesce(F.col(c), F.lit("null")))
        else:
            parts.append(F.col(c).cast("string"))
    return F.concat_ws("_", *parts)


def behavior_or_none() -> Column:
    """The row's behaviour, ``none`` when it holds none (a folder name)."""
    return F.coalesce(behavior_of(), F.lit("none"))
