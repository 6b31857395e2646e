"""Report jobs: the ranking and the conversion rates as printed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.plans.categories import hot_categories_top10_pivoted
from clickwise.plans.pageflow import page_conversion_path
from clickwise.session import run_dir, work_dir
from clickwise.sinks.reports import conversion_lines, ranking_lines, write_report


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-ten ranking as tuple and record lines, also written as a text report.

    The report is a few lines; they are computed once (checkpointed) and both
    written and returned from there.
    """
    work_dir(spark)
    lines = ranking_lines(hot_categories_top10_pivoted(spark, data_dir)).checkpoint(eager=True)
    write_report(lines, run_dir(spark, "ranking_report"), ["rank", "style"])
    return lines


def conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The path 1..7 rates as sentence lines, also written as a text report.

    The report is a few lines; they are computed once (checkpointed) and both
    written and returned from there.
    """
    work_dir(spark)
    lines = conversion_lines(page_conversion_path(spark, data_dir)).checkpoint(eager=True)
    write_report(lines, run_dir(spark, "conversion_report"), ["from_page", "to_page"])
    return lines
