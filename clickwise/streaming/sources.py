"""Streaming sources: folders that receive new files as data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACTIONS_SCHEMA = (
    "action_id bigint, date string, user_id bigint, session_id string, page_id bigint, action_time string, "
    "search_keyword string, click_category_id bigint, click_product_id bigint, order_category_ids string, "
    "order_product_ids string, pay_category_ids string, pay_product_ids string, city_id bigint, "
    "received_at timestamp_ntz"
)
LINES_SCHEMA = "line_id bigint, file_name string, value string"


def _stream(spark: SparkSession, path: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def action_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Typed action rows arriving as Parquet files under ``path`` (a folder or glob)."""
    return _stream(spark, path, ACTIONS_SCHEMA, max_files)


def line_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Raw log lines ``(line_id, file_name, value)`` arriving as Parquet files."""
    return _stream(spark, path, LINES_SCHEMA, max_files)
