"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickwise.functions.behavior import is_click
from clickwise.operators import approx as ap
from clickwise.operators import mentions as m
from clickwise.operators.session_stats import session_lengths
from clickwise.plans import approx as plans
from clickwise.sources.tables import read_table


def _within(approx: float, true: int) -> bool:
    return abs(approx - true) <= (1 if true < 20 else 0.05 * true)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_users_per_category(spark, data_root, tables):
    data = f"{data_root}/{tables}"
    if not os.path.isdir(data):
        pytest.skip(f"no {tables} tables")
    got = {r.category_id: r.approx_users for r in plans.approx_distinct_users_per_category(spark, data).collect()}
    mentions = m.exclusive_mentions(m.from_actions(read_table(spark, data, "visit_actions"), keep=["user_id"]))
    true = {r.category_id: r.n for r in mentions.groupBy("category_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert got.keys() == true.keys()
    assert all(_within(got[k], true[k]) for k in true)


def test_distinct_sessions_per_page(spark, sf001):
    got = {r.page_id: r.approx_sessions for r in plans.approx_distinct_sessions_per_page(spark, sf001).collect()}
    actions = read_table(spark, sf001, "visit_actions").where("page_id is not null")
    true = {r.page_id: r.n for r in actions.groupBy("page_id").agg(F.count_distinct("session_id").alias("n")).collect()}
    assert got.keys() == true.keys()
    assert all(_within(got[k], true[k]) for k in true)


def test_session_length_quantiles(spark, sf001):
    got = {r.q: r.n_actions for r in plans.approx_session_length_quantiles(spark, sf001).collect()}
    lengths = sorted(r.n_actions for r in session_lengths(read_table(spark, sf001, "visit_actions")).collect())
    s = len(lengths)
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
        assert ranks, f"{v} is no session's length"
        assert any(abs(r - q * s) <= 0.01 * s for r in ranks)


def _check_top(got, true: dict[str, int]):
    c = sum(true.values())
    tenth = sorted(true.values(), reverse=True)[min(9, len(true) - 1)]
    ids = {r.category_id for r in got}
    assert len(got) <= 10
    for r in got:
        assert abs(r.est_clicks - true[r.category_id]) <= 0.001 * c
        assert true[r.category_id] >= tenth - 0.002 * c
    for k, v in true.items():
        if v > tenth + 0.002 * c:
            assert k in ids
    ordered = sorted(got, key=lambda r: (-r.est_clicks, r.category_id))
    assert [r.rank for r in ordered] == list(range(1, len(got) + 1))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_top_clicked_categories(spark, data_root, tables):
    data = f"{data_root}/{tables}"
    if not os.path.isdir(data):
        pytest.skip(f"no {tables} tables")
    got = plans.approx_top_clicked_categories(spark, data).collect()
    clicks = read_table(spark, data, "visit_actions").where(is_click())
    true = {r.c: r.n for r in clicks.groupBy(F.col("click_category_id").cast("string").alias("c")).count().withColumnRenamed("count", "n").collect()}
    _check_top(got, true)


def test_frequent_items_with_many_items_and_small_capacity(spark):
    # made-up skewed items: a few heavy ones and a long tail, spread over many partitions
    items = [f"h{i}" for i in range(5) for _ in range(2000 - 300 * i)] + [f"t{i}" for i in range(20000)]
    df = spark.createDataFrame(pd.DataFrame({"category_id": items})).repartition(16)
    est = {r.category_id: r.est for r in ap.frequent_items(df, "category_id", capacity=200).collect()}
    n = len(items)
    for i in range(5):
        true = 2000 - 300 * i
        assert true - n / 201 <= est[f"h{i}"] <= true
    assert all(v <= 1 for k, v in est.items() if k.startswith("t"))
