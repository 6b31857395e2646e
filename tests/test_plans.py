"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import pytest
from jobs import job
from pyspark.sql import functions as F

from clickwise.operators import categories as cat
from clickwise.operators import mentions as m
from clickwise.plans.categories import write_daily_counts
from clickwise.sources.action_log import well_formed_fields
from clickwise.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
# Jobs that run a Python step on purpose: report number formatting and the frequent-items summary.
WITH_PYTHON = {"conversion_report", "approx_top_clicked_categories"}


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def _static_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_reads_the_log_once_and_only_its_text(spark, sf0001):
    lines = read_table(spark, sf0001, "action_lines")
    ranking = cat.top_categories(cat.category_counts(m.from_fields(well_formed_fields(lines))), 10)
    plan = _final_plan(ranking)
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<value:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_page_flow_scans_and_shuffles_rows_once(spark, sf0001):
    plan = _final_plan(job("page_conversion_paths")(spark, sf0001))
    assert plan.count("FileScan parquet") == 2  # the actions and the small path table
    assert "ReusedExchange" in plan
    assert "ReadSchema: struct<action_id:bigint,session_id:string,page_id:bigint,action_time:string>" in plan


@pytest.mark.parametrize(
    "name, lookups",
    [("session_order", 0), ("session_hops", 0), ("page_dwell_time", 0), ("page_conversion_daily", 0), ("page_conversion_by_area", 1)],
)
def test_session_jobs_scan_the_actions_once(spark, sf0001, name, lookups):
    plan = _final_plan(job(name)(spark, sf0001))
    reused = plan.count("ReusedExchange")
    assert reused >= 1
    assert plan.count("FileScan parquet") == 1 + lookups


def test_typed_ranking_prunes_columns(spark, sf0001):
    plan = _final_plan(job("hot_categories_top10_pivoted")(spark, sf0001))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<click_category_id:bigint,order_category_ids:string,pay_category_ids:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "hot_categories_top10_pivoted",
        "category_counts",
        "page_conversion_paths",
        "page_conversion_daily",
        "session_hops",
        "session_summary",
        "page_dwell_time",
        "search_keyword_counts",
        "ordered_category_pairs",
        "approx_distinct_users_per_category",
        "approx_session_length_quantiles",
    ],
)
def test_no_python_in_jvm_jobs(spark, sf0001, name):
    plan = _static_plan(job(name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_date_filter_reaches_the_scan(spark, sf0001, scratch):
    actions = read_table(spark, sf0001, "visit_actions")
    daily = actions.where(F.col("date").isin(["2025-06-03"]))
    plan = _static_plan(daily)
    assert "PushedFilters: [IsNotNull(date), In(date, [2025-06-03])]" in plan or "EqualTo(date,2025-06-03)" in plan
    write_daily_counts(actions, f"{scratch}/daily", dates=["2025-06-03"])
    assert spark.read.parquet(f"{scratch}/daily").select("date").distinct().count() == 1


def test_top_sessions_broadcast_only_the_top_ten(spark, sf0001):
    plan = _final_plan(job("hot_category_top_sessions")(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "LeftSemi" in plan
