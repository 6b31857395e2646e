"""Data-quality jobs: replays, late rows, exports and behaviour folders."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import quality as q
from clickwise.session import run_dir
from clickwise.sinks.tables import read_written, write_table
from clickwise.functions.sizing import spread
from clickwise.sources.tables import read_table

log = logging.getLogger(__name__)

ACTIONS_SCHEMA = (
    "action_id bigint, date string, user_id bigint, session_id string, page_id bigint, action_time string, "
    "search_keyword string, click_category_id bigint, click_product_id bigint, order_category_ids string, "
    "order_product_ids string, pay_category_ids string, pay_product_ids string, city_id bigint, "
    "received_at timestamp_ntz"
)


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    # these jobs first drop re-delivered copies by action id; spreading a
    # small input by that key also gives the de-duplication its partitioning
    return spread(read_table(spark, data_dir, "visit_actions"), "action_id")


def dedupe_visit_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed table with re-delivered copies removed, written and read back."""
    out = run_dir(spark, "dedupe_visit_actions")
    write_table(q.dedupe_actions(_actions(spark, data_dir)), out)
    return read_written(spark, out, ACTIONS_SCHEMA)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions that reached the table more than an hour after they happened."""
    return q.late_arrivals(_actions(spark, data_dir), 3600)


def action_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of data-quality counters over the typed table."""
    return q.quality_summary(_actions(spark, data_dir))


def run_export(actions: DataFrame, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write writable distinct actions as text log lines, and keep the rejected rows.

    Distinct actions are computed once and written as one table partitioned
    by ``writable``: ``rows/writable=true`` holds each writable action with
    its line, ``rows/writable=false`` the rejected rows.  The text files
    (``lines``) are cut from the writable part.  Returns ``(action_id, line)``
    of the written lines.
    """
    spark = actions.sparkSession
    staged = q.dedupe_actions(actions).select(
        "*", q.log_line().alias("line"), q.exportable(actions).alias("writable")
    )
    write_table(staged, f"{out_path}/rows", partition_by=["writable"], mode=mode)
    rows = spark.read.parquet(f"{out_path}/rows")
    writable = F.col("writable").cast("string") == "true"
    lines = rows.where(writable).select("action_id", "line")
    lines.select("line").write.mode(mode).text(f"{out_path}/lines")
    n_rejected = rows.where(~writable).count()
    log.info("rejected %d rows that cannot be written as log lines", n_rejected)
    return lines


def export_action_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed table as ``_``-joined log lines, one per writable distinct action.

    The lines are written as text files, with the rejected rows beside them;
    the returned table keeps each line's action id.
    """
    return run_export(_actions(spark, data_dir), run_dir(spark, "export_action_log_text"))


def run_partition_by_behavior(actions: DataFrame, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write every row into the folder of its behaviour and date; return rows per folder."""
    # folder names can't tell an empty date from none
    tagged = actions.withColumn("behavior", q.behavior_or_none()).withColumn("log_date", F.col("date"))
    write_table(tagged, out_path, partition_by=["behavior", "date"], cluster_by=["action_id"], mode=mode)
    written = read_written(actions.sparkSession, out_path, ACTIONS_SCHEMA.replace("date string, ", "") + ", log_date string, behavior string, date string")
    return written.groupBy("behavior", F.col("log_date").alias("date")).agg(F.count(F.lit(1)).alias("row_count"))


def partition_actions_by_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per behaviour and date folder."""
    return run_partition_by_behavior(_actions(spark, data_dir), run_dir(spark, "partition_actions_by_behavior"))
