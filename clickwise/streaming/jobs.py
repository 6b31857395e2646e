"""Streaming jobs over arriving log lines and action rows.

Each ``start_*`` function wires a stream to its sinks and starts it; the
caller chooses the trigger (``available_now=True`` processes what has
arrived and stops, which suits scheduled runs; otherwise the query keeps
running with a micro-batch every ``interval``).  Progress lives in the
checkpoint folder, so starting again resumes where the last run stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.operators import categories as cat
from clickwise.operators import mentions as m
from clickwise.session import path_exists
from clickwise.sinks.tables import replace_partitions
from clickwise.sources.action_log import classify_lines, invalid_lines, valid_actions
from clickwise.streaming import versioned as vt
from clickwise.functions.times import text_time

COUNTS_SCHEMA = "category_id string, click_count bigint, order_count bigint, pay_count bigint"
HOURLY_SCHEMA = "window_start timestamp_ntz, " + COUNTS_SCHEMA
PROGRESS_SCHEMA = "latest timestamp_ntz, too_late bigint, missed bigint"
# Folder names of hours; they sort as the hours do.
_HOUR = "yyyy-MM-dd-HH"


def start_with(
    spark: SparkSession,
    writer,
    checkpoint: str,
    available_now: bool,
    interval: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream writer with its checkpoint and trigger.

    ``state_partitions`` sets how many partitions the query's state and
    shuffles use.  Spark fixes that number in the checkpoint when a query
    first starts, so it only matters for a new checkpoint; it applies to
    this query alone (the stream takes a copy of the session's settings when
    it starts).
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


# ------------------------------------------------------------------- ingest


def start_ingest(
    lines: DataFrame,
    typed_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append valid lines as typed rows and invalid lines, with a reason, to a quarantine.

    Each micro-batch writes its own folder in both tables, replacing it if
    the batch is replayed, so every line lands exactly once.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # parsed once for each table: kept lines would take many times the room of the files they come from
        classified = classify_lines(batch)
        valid_actions(classified).write.mode("overwrite").parquet(vt.batch_path(typed_path, batch_id))
        invalid_lines(classified).write.mode("overwrite").parquet(vt.batch_path(quarantine_path, batch_id))

    return start_with(lines.sparkSession, lines.writeStream.foreachBatch(write_batch), checkpoint, available_now, interval, state_partitions)


# ----------------------------------------------------------------- counters


def _merge_updates(counters_path: str, keys: list[str], schema: str, publish=None):
    """A foreachBatch function folding updated rows into a versioned table.

    The stream runs in update mode, so a batch holds the new full value of
    every key it changed; those rows replace the keys' previous values.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = vt.latest(spark, counters_path, before=batch_id, schema=schema)
        merged = batch if previous is None else previous.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        vt.write_version(merged, counters_path, batch_id)
        if publish is not None:
            publish(vt.latest(spark, counters_path, schema=schema), batch_id)

    return merge


def streaming_category_counts(actions: DataFrame) -> DataFrame:
    """Counters per category over a stream of action rows, exclusive counting."""
    return cat.category_counts(m.from_actions(actions), m.EXCLUSIVE)


def start_category_counters(
    actions: DataFrame, counters_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep a per-category counters table current as action rows arrive."""
    merge = _merge_updates(counters_path, ["category_id"], COUNTS_SCHEMA)
    writer = streaming_category_counts(actions).writeStream.outputMode("update").foreachBatch(merge)
    return start_with(actions.sparkSession, writer, checkpoint, available_now, interval, state_partitions)


def start_hot_categories(
    actions: DataFrame,
    counters_path: str,
    ranking_path: str,
    checkpoint: str,
    n: int = 10,
    available_now: bool = True,
    interval: str = "1 minute",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep counters current and publish the top ``n`` ranking after each batch."""

    def publish(counters: DataFrame, batch_id: int) -> None:
        vt.write_version(cat.top_categories(counters, n), ranking_path, batch_id)

    merge = _merge_updates(counters_path, ["category_id"], COUNTS_SCHEMA, publish)
    writer = streaming_category_counts(actions).writeStream.outputMode("update").foreachBatch(merge)
    return start_with(actions.sparkSession, writer, checkpoint, available_now, interval, state_partitions)


# ------------------------------------------------------------------ dedupe


def add_new_actions(out_path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing the actions that no earlier batch has written.

    A copy is an exact copy of its row, arrival time included, so it can only
    lie in the folder of its own arrival hour.  A batch reads the keys of the
    hours it touches, however old they are: a file that comes late loses
    nothing, and there is no state to forget.  A replayed batch replaces its
    own folders.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, key = batch.sparkSession, ["action_id", "received_at"]
        hour = F.coalesce(F.date_format("received_at", _HOUR), F.lit("none"))
        rows = batch.dropDuplicates(key).withColumn("arrival_hour", hour).withColumn("batch", F.lit(batch_id).cast("bigint"))
        if path_exists(spark, out_path):
            hours = [r.arrival_hour for r in batch.select(hour.alias("arrival_hour")).distinct().collect()]
            written = spark.read.schema(rows.schema).parquet(out_path)
            written = written.where(F.col("arrival_hour").isin(hours) & (F.col("batch") < batch_id))
            written = written.select(*[F.col(c).alias(f"_{c}") for c in key])
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
            rows = rows.join(written, same, "left_anti")
        replace_partitions(rows, out_path, ["arrival_hour", "batch"])

    return write_batch


def start_dedupe(
    actions: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each action once, dropping re-delivered copies.

    The table has the folder columns ``arrival_hour`` and ``batch`` beside
    the actions' own.
    """
    writer = actions.writeStream.foreachBatch(add_new_actions(out_path))
    return start_with(actions.sparkSession, writer, checkpoint, available_now, interval, state_partitions)


# ------------------------------------------------------------ hourly counts


def _last_closed(progress: DataFrame | None, lateness_hours: int) -> str:
    """Folder name of the last hour that can take no more rows; empty if there is none."""
    row = progress.first() if progress is not None else None
    if row is None or row.latest is None:
        return ""
    return (row.latest - dt.timedelta(hours=1 + lateness_hours)).strftime("%Y-%m-%d-%H")


def _sum_hours(spark: SparkSession, out_path: str, due) -> DataFrame:
    parts = spark.read.schema(HOURLY_SCHEMA + ", hour string, batch bigint").parquet(f"{out_path}/partial")
    return parts.where(due).groupBy("window_start", "category_id").agg(*[F.sum(c).alias(c) for c in cat.COUNT_COLUMNS])


def count_hours(out_path: str, lateness_hours: int = 2) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function counting rows by hour and writing the hours that close.

    Time is told by arrivals alone, so an action dated in the future opens its
    own hour and closes no other.  Every batch writes its partial counts by
    hour, the running totals of rows left out, and the sums of the hours that
    have closed since the batch before; a replay replaces all three.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, progress_path = batch.sparkSession, f"{out_path}/progress"
        before = vt.latest(spark, progress_path, before=batch_id, schema=PROGRESS_SCHEMA)
        closed = _last_closed(before, lateness_hours)
        start = F.date_trunc("hour", text_time("action_time")).cast("timestamp_ntz")
        rows = batch.withColumn("window_start", start).withColumn("hour", F.date_format("window_start", _HOUR))
        deadline = F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(1 + lateness_hours))
        on_time = F.coalesce(F.col("received_at") < deadline, F.lit(False))
        is_open = F.col("hour") > closed

        kept = m.from_actions(rows.where(on_time & is_open), keep=["window_start", "hour"])
        counts = cat.category_counts(kept, m.EXCLUSIVE, groups=["window_start", "hour"])
        counts = counts.select("window_start", "category_id", *cat.COUNT_COLUMNS, "hour", F.lit(batch_id).cast("bigint").alias("batch"))
        replace_partitions(counts, f"{out_path}/partial", ["hour", "batch"])

        seen = rows.select(
            F.col("received_at").alias("latest"),
            (~on_time).cast("bigint").alias("too_late"),
            (on_time & ~is_open).cast("bigint").alias("missed"),
        )
        seen = seen if before is None else seen.unionByName(before)
        totals = seen.agg(F.max("latest").alias("latest"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("too_late", "missed")])
        vt.write_version(totals, progress_path, batch_id)

        now = _last_closed(vt.latest(spark, progress_path, before=batch_id + 1, schema=PROGRESS_SCHEMA), lateness_hours)
        due = (F.col("batch") <= batch_id) & (F.col("hour") > closed) & (F.col("hour") <= now)
        _sum_hours(spark, out_path, due).write.mode("overwrite").parquet(vt.batch_path(f"{out_path}/closed", batch_id))

    return write_batch


def start_hourly_counts(
    actions: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness_hours: int = 2,
    available_now: bool = True,
    interval: str = "1 minute",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write each hour's category counters once, when the hour can take no more rows.

    A row counts if it arrived before its hour's end plus ``lateness_hours``.
    An hour closes when a row has arrived after that time.  Read the result
    with :func:`closed_hours`, the hours still open with :func:`open_hours`,
    and the rows left out with :func:`left_out`.
    """
    writer = actions.writeStream.foreachBatch(count_hours(out_path, lateness_hours))
    return start_with(actions.sparkSession, writer, checkpoint, available_now, interval, state_partitions)


def closed_hours(spark: SparkSession, out_path: str) -> DataFrame:
    """Final counters per hour and category."""
    return vt.read_batches(spark, f"{out_path}/closed", HOURLY_SCHEMA)


def open_hours(spark: SparkSession, out_path: str, lateness_hours: int = 2) -> DataFrame:
    """Counters so far of the hours that can still take rows."""
    closed = _last_closed(left_out(spark, out_path), lateness_hours)
    return _sum_hours(spark, out_path, F.col("hour") > closed)


def left_out(spark: SparkSession, out_path: str) -> DataFrame | None:
    """One row: the latest arrival, and how many rows are in no hour's counts.

    ``too_late`` rows arrived after their hour's deadline or have no valid
    time.  ``missed`` rows arrived in time, but their file came when the hour
    was closed already.
    """
    return vt.latest(spark, f"{out_path}/progress", schema=PROGRESS_SCHEMA)


def close_open_hours(spark: SparkSession, out_path: str, lateness_hours: int = 2) -> None:
    """Write the hours still open as closed, at the end of a stream.

    They are written in the next batch's place: if the stream goes on after
    all, its next batch takes them back.
    """
    last = vt.finished_versions(spark, f"{out_path}/progress")[-1]
    rest = open_hours(spark, out_path, lateness_hours)
    rest.write.mode("overwrite").parquet(vt.batch_path(f"{out_path}/closed", last + 1))
