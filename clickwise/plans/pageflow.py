"""Page-flow jobs: page-to-page conversion along paths, per day, area or session."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.sizing import spread
from clickwise.operators import pageflow as pf
from clickwise.operators.sessions import SessionOrder
from clickwise.plans.categories import seen_counts, with_area
from clickwise.session import run_dir
from clickwise.sinks.tables import read_written, write_table
from clickwise.sources.action_log import classify_lines, valid_actions
from clickwise.sources.tables import read_table

log = logging.getLogger(__name__)

RATES_SCHEMA = "from_page bigint, to_page bigint, hop_count bigint, page_views bigint, conversion_rate double"

# Lines of the raw log form sessions by their text fields, ordered by time text then line id.
LINE_ORDER = SessionOrder(row_id="line_id")


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_actions")


def _valid_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reason").isNotNull()).alias("rejected_lines")]


def line_conversion_rates(spark: SparkSession, lines: DataFrame, path=pf.DEFAULT_PATH) -> tuple[DataFrame, Observation]:
    """Rates of a path's hops over the valid lines of the raw log.

    Invalid lines are left out and counted (by the same scan) in the returned
    observation.
    """
    seen = Observation("conversion-lines")
    classified = classify_lines(lines).observe(seen, *_valid_counts())
    rows = pf.with_next_page(valid_actions(classified), LINE_ORDER)
    return pf.conversion_rates(rows, pf.hops_frame(spark, path)), seen


def run_line_conversion(
    spark: SparkSession,
    lines: DataFrame,
    out_path: str,
    path=pf.DEFAULT_PATH,
    mode: str = "errorifexists",
    places: bool = False,
) -> dict:
    """Write the path's rates over the raw log at ``out_path``; return line counts.

    With ``places`` each hop also gets its first ``position`` in the path.
    """
    rates, seen = line_conversion_rates(spark, lines, path)
    if places:
        rates = rates.join(F.broadcast(pf.hop_places(spark, path)), ["from_page", "to_page"])
    write_table(rates, out_path, mode=mode)
    stats = seen_counts(seen, spark.read.parquet(out_path), classify_lines(lines), _valid_counts())
    log.info("rated %s lines, left out %s invalid", stats.get("lines"), stats.get("rejected_lines"))
    return stats


def page_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-hop rates of the path 1..7 over the raw text log, written and read back."""
    out = run_dir(spark, "page_conversion_rate")
    run_line_conversion(spark, spread(read_table(spark, data_dir, "action_lines"), "line_id"), out)
    return read_written(spark, out, RATES_SCHEMA)


def funnel_hops(paths: DataFrame) -> DataFrame:
    """``(path_id, from_page, to_page)``: the distinct consecutive page pairs of every path."""
    pages = F.col("pages")
    pairs = F.when(
        F.size(pages) >= 2,
        F.transform(
            F.sequence(F.lit(0), F.size(pages) - 2),
            lambda i: F.struct(F.get(pages, i).alias("from_page"), F.get(pages, i + 1).alias("to_page")),
        ),
    )
    return paths.select("path_id", F.inline(pairs)).distinct()


def page_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-hop rates of every path of the funnel table, in one pass over the actions."""
    rows = pf.with_next_page(_actions(spark, data_dir))
    hops = funnel_hops(read_table(spark, data_dir, "funnel_paths"))
    counts = pf.hop_counts_of(pf.transitions(rows)).join(hops, ["from_page", "to_page"])
    return pf.with_rate(counts, carry=["path_id"])


def page_conversion_path(spark: SparkSession, data_dir: str, path=pf.DEFAULT_PATH) -> DataFrame:
    """Single-hop rates of one path over the typed table."""
    rows = pf.with_next_page(_actions(spark, data_dir))
    return pf.conversion_rates(rows, pf.hops_frame(spark, path))


def page_conversion_daily(spark: SparkSession, data_dir: str, path=pf.DEFAULT_PATH) -> DataFrame:
    """Single-hop rates per day of the hop's source row."""
    actions = _actions(spark, data_dir).withColumn("day", F.substring("action_time", 1, 10))
    rows = pf.with_next_page(actions, keep=["day"])
    rated = pf.conversion_rates(rows, pf.hops_frame(spark, path), groups=["day"])
    return rated.select("day", "from_page", "to_page", "hop_count", "page_views", "conversion_rate")


def page_conversion_by_area(spark: SparkSession, data_dir: str, path=pf.DEFAULT_PATH) -> DataFrame:
    """Single-hop rates per city area of the hop's source row."""
    actions = with_area(spark, data_dir, _actions(spark, data_dir))
    rows = pf.with_next_page(actions, keep=["area"])
    rated = pf.conversion_rates(rows, pf.hops_frame(spark, path), groups=["area"])
    return rated.select("area", "from_page", "to_page", "hop_count", "page_views", "conversion_rate")


def page_conversion_by_sessions(spark: SparkSession, data_dir: str, path=pf.DEFAULT_PATH) -> DataFrame:
    """Rates of the path's hops with the numerator counted in sessions."""
    rows = pf.with_next_page(_actions(spark, data_dir))
    return pf.session_conversion_rates(rows, pf.hops_frame(spark, path))


def page_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and rates of every observed page-to-page hop."""
    return pf.transition_rates(pf.with_next_page(_actions(spark, data_dir)))


# ------------------------------------------------------------ building blocks


def path_page_visits(spark: SparkSession, data_dir: str, path=pf.DEFAULT_PATH) -> DataFrame:
    """Action rows on any page of the path but the last: the rows a path's views count."""
    return _actions(spark, data_dir).where(F.col("page_id").isin(list(path[:-1])))


def path_hops(spark: SparkSession, data_dir: str, path=pf.DEFAULT_PATH) -> DataFrame:
    """``(session_id, from_page, to_page)``: every occurrence of a path hop between adjacent rows."""
    rows = pf.with_next_page(_actions(spark, data_dir))
    pairs = rows.where("has_next").select(
        "session_id", F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page")
    )
    return pairs.join(F.broadcast(pf.hops_frame(spark, path)), ["from_page", "to_page"], "left_semi").select(
        "session_id", "from_page", "to_page"
    )


def hops_with_page_views(spark: SparkSession, data_dir: str, path=pf.DEFAULT_PATH) -> DataFrame:
    """Occurring path hops with their count and their source page's views, before dividing."""
    rates = page_conversion_path(spark, data_dir, path)
    return rates.select("from_page", "to_page", "hop_count", "page_views")


def hop_counts(spark: SparkSession, data_dir: str, path=pf.DEFAULT_PATH) -> DataFrame:
    """Occurrences of each path hop over all sessions."""
    return hops_with_page_views(spark, data_dir, path).select("from_page", "to_page", "hop_count")


def page_views(spark: SparkSession, data_dir: str, path=pf.DEFAULT_PATH) -> DataFrame:
    """Rows on each page of the path but the last: the conversion denominators."""
    visits = path_page_visits(spark, data_dir, path)
    return visits.groupBy("page_id").agg(F.count(F.lit(1)).alias("page_views"))
