"""Both reports of a log kept as text files: the hot categories and the conversion along a page path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import mentions as m
from clickwise.operators import pageflow as pf
from clickwise.plans.categories import RANKING_SCHEMA, run_line_ranking
from clickwise.plans.pageflow import RATES_SCHEMA, run_line_conversion
from clickwise.sinks.tables import read_written
from clickwise.sources.action_log import read_log_folder

CONVERSION_SCHEMA = "position bigint, " + RATES_SCHEMA


def run_log_reports(
    spark: SparkSession,
    log_path: str | list[str],
    out_path: str,
    n: int = 10,
    mode: str = m.INDEPENDENT,
    path: Sequence[int] = pf.DEFAULT_PATH,
    write_mode: str = "errorifexists",
) -> dict:
    """Read the text files below ``log_path`` and write a report on categories and one on conversion.

    ``out_path/categories`` holds the first ``n`` categories of the ranking
    under the given counting mode (``independent`` or ``exclusive``).
    ``out_path/conversion`` holds the hops of the page path that occur, with
    their first place in the path, their counts and their rate.  Returns how
    many lines the log has and how many each report leaves out: the ranking
    those without 13 fields, the conversion also those with a broken number.
    """
    if n < 1:
        raise ValueError(f"the ranking needs a size of at least 1, not {n}")
    if mode not in (m.INDEPENDENT, m.EXCLUSIVE):
        raise ValueError(f"unknown counting mode {mode!r}; use {m.INDEPENDENT!r} or {m.EXCLUSIVE!r}")
    if len(path) < 2:
        raise ValueError("a page path needs at least two pages")
    lines = read_log_folder(spark, log_path)
    ranked = run_line_ranking(spark, lines, f"{out_path}/categories", mode, n, write_mode=write_mode)
    rated = run_line_conversion(spark, lines, f"{out_path}/conversion", path, write_mode, places=True)
    return {
        "lines": ranked["lines"],
        "left_out_of_categories": ranked["rejected_lines"],
        "left_out_of_conversion": rated["rejected_lines"],
    }


def read_log_reports(spark: SparkSession, out_path: str) -> tuple[DataFrame, DataFrame]:
    """The two reports that :func:`run_log_reports` wrote: categories and conversion."""
    return (
        read_written(spark, f"{out_path}/categories", RANKING_SCHEMA),
        read_written(spark, f"{out_path}/conversion", CONVERSION_SCHEMA),
    )


def stacked_reports(categories: DataFrame, conversion: DataFrame) -> DataFrame:
    """Both reports as one table, ``report`` and ``item`` naming a row; the other report's columns are NULL."""
    hop = F.concat_ws("-", F.col("from_page").cast("string"), F.col("to_page").cast("string"))
    ranked = categories.select(
        F.lit("categories").alias("report"),
        F.col("category_id").alias("item"),
        F.col("rank").alias("position"),
        "click_count",
        "order_count",
        "pay_count",
    )
    rated = conversion.select(
        F.lit("conversion").alias("report"),
        hop.alias("item"),
        "position",
        "hop_count",
        "page_views",
        "conversion_rate",
    )
    return ranked.unionByName(rated, allowMissingColumns=True)
