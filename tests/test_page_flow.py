"""Page conversion on hand-written sessions, and the skew-safe ordering against a plain window."""

from __future__ import annotations

import random

import pytest
from logs import BASIC, lines_frame, visit
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickwise.operators import pageflow as pf
from clickwise.operators import sessions as se
from clickwise.plans.pageflow import LINE_ORDER, line_conversion_rates
from clickwise.sources import action_log as al


def _rates(spark, lines, path=pf.DEFAULT_PATH):
    rates, _ = line_conversion_rates(spark, lines_frame(spark, lines), path)
    return sorted((r.from_page, r.to_page, r.hop_count, r.page_views, r.conversion_rate) for r in rates.collect())


def test_basic_log_rates(spark):
    assert _rates(spark, BASIC) == [(1, 2, 3, 4, 0.75), (2, 3, 1, 4, 0.25), (3, 4, 1, 1, 1.0)]


@pytest.mark.parametrize(
    "pages, path, expected",
    [
        ([3, 5, 7, 9, 10, 21], [3, 5, 7, 9, 10, 21], [(3, 5, 1, 1, 1.0), (5, 7, 1, 1, 1.0), (7, 9, 1, 1, 1.0), (9, 10, 1, 1, 1.0), (10, 21, 1, 1, 1.0)]),
        ([3, 5, 7, 9, 10, 21], [1, 2, 3, 4, 5, 6, 7], []),
        ([1, 1, 2], [1, 2, 3, 4, 5, 6, 7], [(1, 2, 1, 2, 0.5)]),
        ([1, 9, 2], [1, 2, 3, 4, 5, 6, 7], []),
        ([1, 2, 1, 2], [1, 2, 3, 4, 5, 6, 7], [(1, 2, 2, 2, 1.0)]),
        ([2, 1], [1, 2, 3, 4, 5, 6, 7], []),
        ([6, 7, 8], [1, 2, 3, 4, 5, 6, 7], [(6, 7, 1, 1, 1.0)]),
        ([1], [1, 2, 3, 4, 5, 6, 7], []),
        ([1, 2, 1, 3], [1, 2, 1, 3], [(1, 2, 1, 2, 0.5), (1, 3, 1, 2, 0.5), (2, 1, 1, 1, 1.0)]),
    ],
)
def test_path_cases(spark, pages, path, expected):
    assert _rates(spark, visit(pages), path) == expected


def test_time_ties_follow_line_order(spark):
    same = ["2024-03-01 10:00:00", "2024-03-01 10:00:00"]
    assert _rates(spark, visit([2, 1], times=same)) == []
    assert _rates(spark, visit([1, 2], times=same)) == [(1, 2, 1, 1, 1.0)]


def test_large_page_id_is_not_narrowed(spark):
    assert _rates(spark, visit([4294967297, 2])) == []


def _random_actions(spark, seed: int, n: int = 3000):
    """A made-up action table with one very long session spanning days, ties and NULL pages."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        hot = rnd.random() < 0.4
        session = "hot" if hot else f"s{rnd.randrange(60)}"
        day = rnd.randrange(1, 4)
        t = f"2025-06-0{day} {rnd.randrange(24):02d}:{rnd.randrange(60):02d}:{rnd.randrange(3):02d}"
        page = None if rnd.random() < 0.03 else rnd.randrange(1, 9)
        rows.append((i // 2 if rnd.random() < 0.05 else i + 10_000, session, t, page))
    return spark.createDataFrame(rows, "action_id bigint, session_id string, action_time string, page_id bigint")


@pytest.mark.parametrize("chunk_chars", [se.HOUR_CHUNK, se.MINUTE_CHUNK, 10, 0])
def test_chunked_order_equals_plain_window(spark, chunk_chars):
    actions = _random_actions(spark, chunk_chars)
    order = se.SessionOrder(chunk_chars=chunk_chars)
    got = se.ordered_sessions(actions, ["page_id", "action_id"], order)
    w = Window.partitionBy("session_id").orderBy("action_time", "action_id")
    want = actions.select(
        "session_id",
        "action_time",
        "action_id",
        F.row_number().over(w).alias("step"),
        F.lead("page_id").over(w).alias("next_page_id"),
        F.lead("action_id").over(w).isNotNull().alias("has_next"),
    )
    g = sorted(((r.session_id, r.step, r.next_page_id, r.has_next) for r in got.collect()))
    h = sorted(((r.session_id, r.step, r.next_page_id, r.has_next) for r in want.collect()))
    assert g == h


def test_hops_number_rows_minus_sessions(spark):
    actions = _random_actions(spark, 7)
    hops = se.session_hops(actions)
    assert hops.count() == actions.count() - actions.select("session_id").distinct().count()


def test_session_paths_keep_nulls_and_order(spark):
    actions = _random_actions(spark, 11)
    paths = {r.session_id: r.pages for r in se.session_paths(actions).collect()}
    w = Window.partitionBy("session_id").orderBy("action_time", "action_id")
    ordered = actions.withColumn("k", F.row_number().over(w)).orderBy("session_id", "k").collect()
    want = {}
    for r in ordered:
        want.setdefault(r.session_id, []).append(r.page_id)
    assert paths == want


def test_rates_lie_in_unit_interval(spark, sf0001):
    from clickwise.plans.pageflow import page_transition_rates

    rates = page_transition_rates(spark, sf0001)
    bad = rates.where((F.col("conversion_rate") <= 0) | (F.col("conversion_rate") > 1)).count()
    assert bad == 0
    per_page = rates.groupBy("from_page").agg(F.sum("hop_count").alias("h"), F.first("page_views").alias("v"))
    assert per_page.where(F.col("h") > F.col("v")).count() == 0


def test_filtering_pages_before_pairing_would_change_counts(spark):
    lines = visit([1, 9, 2, 1, 2])
    rows = pf.with_next_page(al.valid_actions(al.classify_lines(lines_frame(spark, lines))), LINE_ORDER)
    hops = pf.hop_counts_of(pf.transitions(rows)).where("from_page = 1 and to_page = 2").first()
    assert hops.hop_count == 1
