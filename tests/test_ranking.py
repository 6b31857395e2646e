"""The distributed full ranking against a plain sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from clickwise.functions.ranking import rank_all, top_n, top_n_per_group
from clickwise.operators.categories import rank_categories, ranking_order


def _counts(spark, n: int, seed: int):
    rnd = random.Random(seed)
    rows = [(f"{rnd.choice(['', '0', ' '])}{i}", rnd.randrange(5), rnd.randrange(3), rnd.randrange(2)) for i in range(n)]
    df = spark.createDataFrame(rows, "category_id string, click_count bigint, order_count bigint, pay_count bigint")
    return rows, df.repartition(17)


def _expected(rows):
    ordered = sorted(rows, key=lambda r: (-r[1], -r[2], -r[3], r[0].encode()))
    return [(i + 1, *r) for i, r in enumerate(ordered)]


def test_rank_all_numbers_every_row_in_order(spark):
    rows, df = _counts(spark, 5000, 1)
    got = sorted(tuple(r) for r in rank_categories(df).collect())
    assert got == _expected(rows)


def test_rank_all_on_few_rows_and_none(spark):
    rows, df = _counts(spark, 3, 2)
    assert sorted(tuple(r) for r in rank_categories(df).collect()) == _expected(rows)
    assert rank_categories(df.limit(0)).count() == 0


def test_top_n_and_per_group(spark):
    rows, df = _counts(spark, 800, 3)
    top = sorted(tuple(r) for r in top_n(df, ranking_order(), 10).select("rank", *df.columns).collect())
    assert top == _expected(rows)[:10]
    grouped = df.withColumn("g", F.length("category_id") % 3)
    got = top_n_per_group(grouped, ["g"], ranking_order(), 4).collect()
    for g in range(3):
        members = [r for r in rows if len(r[0]) % 3 == g]
        want = [(i + 1, *r) for i, r in enumerate(sorted(members, key=lambda r: (-r[1], -r[2], -r[3], r[0].encode()))[:4])]
        assert sorted((r["rank"], r.category_id, r.click_count, r.order_count, r.pay_count) for r in got if r.g == g) == want


def test_rank_all_is_generic(spark):
    df = spark.range(0, 1000, 1, 9).withColumn("v", (F.col("id") * 7919) % 1000)
    ranked = rank_all(df, [F.desc("v"), F.asc("id")], "pos").collect()
    assert sorted((r.pos, r.v) for r in ranked) == [(i + 1, 999 - i) for i in range(1000)]
