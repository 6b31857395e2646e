"""Both log reports, kept up to date as the site's log arrives folder by folder.

A load reads its own folder alone and adds it to running counters, so a night
costs what that night's log costs.  Late lines may fall between lines loaded
before; the hops they change are found in the stored page flow.

State, all below one folder: ``loads`` lists the folders loaded, with the lines
left out; ``counters`` holds the category counts after each load; ``flow`` is the
page flow of :mod:`clickwise.streaming.pageflow`; ``reports`` holds what each load
published.  A load is listed last.  One that was stopped before is not listed,
and the next load writes over what it left.  Loads must run one at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators import categories as cat
from clickwise.operators import mentions as m
from clickwise.operators import pageflow as pf
from clickwise.plans.categories import COUNTS_SCHEMA
from clickwise.plans.log_reports import stacked_reports
from clickwise.sources.action_log import classify_lines, has_all_fields, valid_actions, well_formed_fields
from clickwise.streaming import pageflow
from clickwise.streaming import versioned as vt

log = logging.getLogger(__name__)

LOADS_SCHEMA = "folder string, lines bigint, left_out_of_categories bigint, left_out_of_conversion bigint"
REPORTS_SCHEMA = (
    "folder string, report string, item string, position bigint, click_count bigint, order_count bigint, "
    "pay_count bigint, hop_count bigint, page_views bigint, conversion_rate double"
)


def _read_all(spark: SparkSession, root: str, versions: Sequence[int], schema: str) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[vt.version_path(root, v) for v in versions])


def loaded_folders(spark: SparkSession, root: str) -> DataFrame:
    """The folders loaded so far, with their lines and how many each report leaves out."""
    return _read_all(spark, f"{root}/loads", vt.finished_versions(spark, f"{root}/loads"), LOADS_SCHEMA)


def published_reports(spark: SparkSession, root: str) -> DataFrame:
    """Both reports as published after each load, ``folder`` naming the load."""
    return _read_all(spark, f"{root}/reports", vt.finished_versions(spark, f"{root}/loads"), REPORTS_SCHEMA)


def load_folder(
    spark: SparkSession, lines: DataFrame, folder: str, root: str, n: int = 10, path: Sequence[int] = pf.DEFAULT_PATH
) -> bool:
    """Add a folder's lines to the log loaded below ``root`` and publish both reports over all of it.

    ``lines`` are ``(line_id, file_name, value)``; among lines of a session with
    the same time, the smaller ``line_id`` came first, whichever load brought it.
    Returns whether the folder was new; one loaded before changes nothing.
    """
    if not loaded_folders(spark, root).where(F.col("folder") == folder).isEmpty():
        log.info("folder %s was loaded before", folder)
        return False
    load = len(vt.finished_versions(spark, f"{root}/loads"))

    counts = cat.category_counts(m.from_fields(well_formed_fields(lines)), m.EXCLUSIVE)
    before = vt.latest(spark, f"{root}/counters", before=load, schema=COUNTS_SCHEMA)
    vt.write_version(counts if before is None else cat.merge_counts(before, counts), f"{root}/counters", load)
    counters = vt.latest(spark, f"{root}/counters", schema=COUNTS_SCHEMA)

    classified = classify_lines(lines)
    pageflow.update_page_flow(valid_actions(classified).withColumnRenamed("line_id", "action_id"), load, f"{root}/flow")
    rates = pageflow.current_rates(spark, f"{root}/flow", path).join(F.broadcast(pf.hop_places(spark, path)), ["from_page", "to_page"])
    reports = stacked_reports(cat.top_categories(counters, n), rates)
    vt.write_version(reports.select(F.lit(folder).alias("folder"), "*"), f"{root}/reports", load)

    done = classified.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~has_all_fields()).alias("left_out_of_categories"),
        F.count_if(F.col("reason").isNotNull()).alias("left_out_of_conversion"),
    )
    vt.write_version(done.select(F.lit(folder).alias("folder"), "*"), f"{root}/loads", load)
    return True
