"""Users' visits kept current while actions arrive late, out of order and more than once.

State, all below one folder; every write belongs to one batch and replaces
what the same batch wrote before a restart:

* ``actions`` - the actions seen so far, to know re-delivered copies by;
* ``slots``   - each batch's new actions, summed up by user and half hour;
* ``visits``  - all visits of the users that a batch has new actions of.

A late action may lengthen a visit or join two.  So a batch forms the visits of
its users again, from their sums alone; actions of earlier batches are read
only to find copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.operators import visits as v
from clickwise.session import path_exists
from clickwise.streaming.jobs import add_new_actions, start_with

_ACTIONS_SCHEMA = (
    "action_id bigint, user_id bigint, action_time string, page_id bigint, pay_category_ids string, "
    "received_at timestamp_ntz, arrival_hour string, batch bigint"
)
_COLUMNS = [c.split()[0] for c in _ACTIONS_SCHEMA.split(", ")][:-2]


def update_visits(batch: DataFrame, batch_id: int, root: str) -> None:
    """Fold one micro-batch of action rows into the visits under ``root``."""
    spark = batch.sparkSession
    known = batch.where(F.col("user_id").isNotNull()).select(*_COLUMNS)
    add_new_actions(f"{root}/actions")(known, batch_id)
    new = spark.read.schema(_ACTIONS_SCHEMA).parquet(f"{root}/actions").where(F.col("batch") == batch_id)
    v.visit_slots(new).write.mode("overwrite").parquet(f"{root}/slots/batch={batch_id}")

    slots = spark.read.schema(v.SLOTS_SCHEMA + ", batch bigint").parquet(f"{root}/slots")
    users = slots.where(F.col("batch") == batch_id).select("user_id").distinct()
    theirs = slots.where(F.col("batch") <= batch_id).join(users, "user_id", "left_semi")
    v.visits_of_slots(theirs).write.mode("overwrite").parquet(f"{root}/visits/batch={batch_id}")


def current_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every user's visits as of the last batch that had an action of theirs."""
    if not path_exists(spark, f"{root}/visits"):
        return spark.createDataFrame([], v.VISITS_SCHEMA)
    written = spark.read.schema(v.VISITS_SCHEMA + ", batch bigint").parquet(f"{root}/visits")
    newest = written.groupBy("user_id").agg(F.max("batch").alias("batch"))
    return written.join(newest, ["user_id", "batch"], "left_semi").drop("batch")


def start_user_visits(
    actions: DataFrame,
    state_root: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep users' visits current as action rows arrive; read them with :func:`current_visits`."""
    writer = actions.writeStream.foreachBatch(lambda b, i: update_visits(b, i, state_root))
    return start_with(actions.sparkSession, writer, checkpoint, available_now, interval, state_partitions)
