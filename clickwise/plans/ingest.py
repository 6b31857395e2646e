"""Ingest jobs: raw log lines into the typed action table and a quarantine."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.sizing import spread
from clickwise.session import run_dir
from clickwise.sinks.tables import write_table
from clickwise.sources import action_log as al
from clickwise.sources.tables import read_table

log = logging.getLogger(__name__)

TYPED_SCHEMA = (
    "line_id bigint, file_name string, date string, user_id bigint, session_id string, page_id bigint, "
    "action_time string, search_keyword string, click_category_id bigint, click_product_id bigint, "
    "order_category_ids string, order_product_ids string, pay_category_ids string, pay_product_ids string, "
    "city_id bigint"
)
LANDED_SCHEMA = TYPED_SCHEMA + ", value string, reason string, outcome string"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "action_lines"), "line_id")


def run_ingest(lines: DataFrame, out_path: str, mode: str = "errorifexists") -> dict:
    """Land every line once: valid lines as typed rows, invalid ones in the quarantine.

    Lines are split, checked and typed once and written as one table
    partitioned by ``outcome``: ``outcome=valid`` is the typed action table
    and ``outcome=quarantine`` the quarantine.  Spark commits the table only
    when every task succeeded, and a rerun (``mode="overwrite"``) rewrites it
    whole from the same lines, so no line is lost or landed twice.
    """
    write_table(al.ingest_outcomes(al.classify_lines(lines)), out_path, partition_by=["outcome"], mode=mode)
    counts = {
        r.outcome: r["count"]
        for r in lines.sparkSession.read.parquet(out_path).groupBy("outcome").count().collect()
    }
    log.info("ingested %s lines, quarantined %s", counts.get(al.OUTCOME_VALID, 0), counts.get(al.OUTCOME_QUARANTINE, 0))
    return counts


def typed_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The typed action table of an ingest run."""
    landed = spark.read.schema(LANDED_SCHEMA).parquet(out_path)
    return landed.where(F.col("outcome") == al.OUTCOME_VALID).select(*[c.split()[0] for c in TYPED_SCHEMA.split(", ")])


def quarantine_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The quarantined lines of an ingest run, with the reason each was rejected."""
    landed = spark.read.schema(LANDED_SCHEMA).parquet(out_path)
    return landed.where(F.col("outcome") == al.OUTCOME_QUARANTINE).select("line_id", "file_name", "value", "reason")


def ingest_action_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed action rows of every valid log line, landed with the quarantine and read back."""
    out = run_dir(spark, "ingest_action_lines")
    run_ingest(_lines(spark, data_dir), out)
    return typed_table(spark, out)


def split_action_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 text fields of every log line that has exactly 13."""
    return al.split_action_fields(_lines(spark, data_dir))


def invalid_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines and the files holding them, per reason."""
    quarantine = al.invalid_lines(al.classify_lines(_lines(spark, data_dir)))
    return quarantine.groupBy("reason").agg(
        F.count(F.lit(1)).alias("line_count"), F.count_distinct("file_name").alias("file_count")
    )


def scan_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw log line as ``(line_id, file_name, value)``."""
    return _lines(spark, data_dir)


def parse_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the valid log lines, without writing them."""
    return al.valid_actions(al.classify_lines(_lines(spark, data_dir)))
