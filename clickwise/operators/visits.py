"""A user's visits: runs of actions with less than half an hour between one and the next.

Two actions in the same half hour of the clock are always part of one visit.
So actions are first summed up by user and half hour, partly before the
shuffle, and visits are formed from these sums: at most 48 rows a day for a
user, however many actions there are.  Sums of parts of the actions can be
added up in any order, which lets late actions join visits found before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.behavior import is_payment
from clickwise.functions.sizing import deal
from clickwise.functions.times import seconds_between, text_time

# Seconds without an action that end a visit; also the length of a slot of the clock.
VISIT_GAP = 1800

_EDGE = "struct<second:bigint,action_id:bigint,action_time:string,page_id:bigint>"
SLOTS_SCHEMA = f"user_id bigint, slot bigint, first {_EDGE}, last {_EDGE}, n_actions bigint, paid boolean"
VISITS_SCHEMA = (
    "user_id bigint, visit_start string, visit_end string, n_actions bigint, entry_page bigint, exit_page bigint, paid boolean"
)


def _sums(n: F.Column, paid: F.Column, first: F.Column, last: F.Column) -> list[F.Column]:
    return [
        F.min(first).alias("first"),
        F.max(last).alias("last"),
        F.sum(n).cast("bigint").alias("n_actions"),
        F.bool_or(paid).alias("paid"),
    ]


def visit_slots(actions: DataFrame) -> DataFrame:
    """Actions summed up by user and half hour.

    Every action must come once.  Actions without a user or a valid time are
    left out.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    rows = actions.where(F.col("user_id").isNotNull()).select(
        "user_id",
        F.struct(seconds_between(epoch, text_time("action_time")).alias("second"), "action_id", "action_time", "page_id").alias("row"),
        is_payment("pay_category_ids").alias("paid"),
    )
    slot = F.floor(F.col("row.second") / VISIT_GAP).cast("bigint")
    rows = rows.where(F.col("row.second").isNotNull())
    return rows.groupBy("user_id", slot.alias("slot")).agg(*_sums(F.lit(1), F.col("paid"), F.col("row"), F.col("row")))


def visits_of_slots(slots: DataFrame) -> DataFrame:
    """One row per visit, from sums by user and half hour; a half hour may have several."""
    sums = _sums(*(F.col(c) for c in ("n_actions", "paid", "first", "last")))
    whole = slots.groupBy("user_id", "slot").agg(*sums)
    by_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first.second") - F.lag("last.second").over(by_time)
    begins = whole.withColumn("begins", F.coalesce(pause >= VISIT_GAP, F.lit(True)).cast("int"))
    numbered = begins.withColumn("visit", F.sum("begins").over(by_time))
    return numbered.groupBy("user_id", "visit").agg(*sums).select(
        "user_id",
        F.col("first.action_time").alias("visit_start"),
        F.col("last.action_time").alias("visit_end"),
        "n_actions",
        F.col("first.page_id").alias("entry_page"),
        F.col("last.page_id").alias("exit_page"),
        "paid",
    )


def user_visits(actions: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per visit of every user; re-delivered copies of an action count once.

    ``parts`` says into how many parts the actions are shuffled to find copies.
    """
    columns = ["action_id", "user_id", "action_time", "page_id", "pay_category_ids"]
    return visits_of_slots(visit_slots(deal(actions.select(*columns), parts, "action_id").dropDuplicates(["action_id"])))
