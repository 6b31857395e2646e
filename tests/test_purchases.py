"""Open orders, revenue, products clicked together and returning users, with values worked out by hand."""

from __future__ import annotations

import itertools
from collections import Counter

from actions import actions_frame

from clickwise.operators import activity, products, purchases


def test_orders_find_the_first_payment_afterwards(spark):
    rows = [
        {"action_time": "2024-03-01 09:00:00", "pay_product_ids": "7"},
        {"action_time": "2024-03-01 10:00:00", "order_product_ids": "7,8,,7,07"},
        {"action_time": "2024-03-01 10:00:00", "pay_product_ids": "8", "session_id": "other"},
        {"action_time": "2024-03-03 11:00:00", "pay_product_ids": "7,"},
        {"action_time": "2024-03-05 11:00:00", "pay_product_ids": "7"},
        {"action_time": "2024-03-02 10:00:00", "order_product_ids": "7", "pay_product_ids": "7,9"},
        {"action_time": "2024-03-01 10:00:00", "order_product_ids": "7", "user_id": None},
        {"action_time": "2024-03-02 10:00:00", "pay_product_ids": "7", "user_id": None},
        {"action_time": "2024-03-06 10:00:00", "order_product_ids": "7", "user_id": 2},
        {"action_time": "2024-03-06 10:00:00", "order_product_ids": ",", "user_id": 2},
    ]
    rows += [{**rows[1], "action_id": 1}, {**rows[3], "action_id": 3}]
    found = purchases.order_payment_followup(actions_frame(spark, rows)).collect()
    assert sorted((r.action_id, r.product_id, r.user_id, r.quantity, r.order_time[5:13], r.paid_time and r.paid_time[5:13]) for r in found) == [
        (1, "07", 1, 1, "03-01 10", None),
        (1, "7", 1, 2, "03-01 10", "03-02 10"),
        (1, "8", 1, 1, "03-01 10", "03-01 10"),
        (5, "7", 1, 1, "03-02 10", "03-02 10"),
        (6, "7", None, 1, "03-01 10", None),
        (8, "7", 2, 1, "03-06 10", None),
    ]


def test_revenue_goes_to_the_products_own_category(spark):
    goods = [(7, 1, 2.5), (8, 1, None), (9, 2, float("nan")), (10, 3, 4.0)]
    goods = spark.createDataFrame(goods, "product_id bigint, category_id bigint, unit_price double")
    names = spark.createDataFrame([(1, "hats"), (2, "bags")], "category_id bigint, category_name string")
    rows = [
        {"pay_product_ids": "7,7,8, 7,,9", "pay_category_ids": "5", "click_category_id": 1},
        {"pay_product_ids": "10", "action_time": "2024-03-02 00:00:00"},
        {"pay_product_ids": None},
    ]
    found = purchases.category_revenue_daily(actions_frame(spark, [*rows, {**rows[0], "action_id": 0}]), goods, names)
    assert {tuple(r) for r in found.collect()} == {
        ("2024-03-01", 1, "hats", 3, 1, 5.0),
        ("2024-03-01", 2, "bags", 1, 1, 0.0),
        ("2024-03-01", None, None, 1, 1, 0.0),
        ("2024-03-02", 3, None, 1, 0, 4.0),
    }


def test_products_of_large_sessions_are_paired_whole(spark, monkeypatch):
    monkeypatch.setattr(products, "PAIR_BLOCK", 4)
    sessions = {"big": range(1, 24), "small": [3, 5, 3, 40], "one": [50], "pair": [5, 3]}
    rows = [{"session_id": s, "click_product_id": p} for s, ids in sessions.items() for p in ids]
    shared = Counter(pair for ids in sessions.values() for pair in itertools.permutations(set(ids), 2))
    expected = set()
    for product in {a for a, _ in shared}:
        best = sorted((-n, b) for (a, b), n in shared.items() if a == product)[:10]
        expected |= {(product, rank, b, -n) for rank, (n, b) in enumerate(best, 1)}
    found = products.also_clicked_products(actions_frame(spark, [*rows, rows[0], {"click_product_id": None}]))
    assert {tuple(r) for r in found.collect()} == expected


def test_retention_counts_each_user_once_a_day(spark):
    days = {1: ["2024-01-31", "2024-02-01", "2024-02-01", "2024-06-30"], 2: ["2024-01-31"], 3: ["2024-02-01", "1969-12-31"]}
    rows = [{"user_id": u, "action_time": f"{day} 10:00:00"} for u, texts in days.items() for day in texts]
    rows += [{"user_id": 1, "action_time": "2024-02-30 10:00:00"}, {"user_id": None}, {"user_id": 4, "action_time": "soon"}]
    assert {tuple(r) for r in activity.user_retention(actions_frame(spark, rows)).collect()} == {
        ("2024-01-31", 0, 2, 2, 1.0),
        ("2024-01-31", 1, 1, 2, 0.5),
        ("2024-01-31", 151, 1, 2, 0.5),
        ("1969-12-31", 0, 1, 1, 1.0),
        ("1969-12-31", 19755, 1, 1, 1.0),
    }


def test_equal_customers_score_equally(spark):
    goods = spark.createDataFrame([(7, 2.5), (8, None), (9, float("nan"))], "product_id bigint, unit_price double")
    rows = []
    for user, n in {1: 1, 2: 1, 3: 1, 4: 2, 5: 3, 6: 4, None: 9}.items():
        rows += [{"user_id": user, "pay_product_ids": "7,7", "action_time": f"2024-03-0{i + 1} 10:00:00"} for i in range(n)]
    rows += [{"user_id": 7, "pay_product_ids": "8,9,10,,"}, {"user_id": 8, "order_product_ids": "7"}]
    found = purchases.customer_value_segments(actions_frame(spark, [*rows, {**rows[0], "action_id": 0}]), goods)
    assert {r.user_id: tuple(r)[2:] for r in found.collect()} == {
        1: (1, 5.0, 1, 1, 1),
        2: (1, 5.0, 1, 1, 1),
        3: (1, 5.0, 1, 1, 1),
        4: (2, 10.0, 3, 3, 3),
        5: (3, 15.0, 4, 4, 4),
        6: (4, 20.0, 5, 5, 5),
        7: (1, 0.0, 1, 1, 1),
    }
    assert purchases.customer_value_segments(actions_frame(spark, rows[:1]).limit(0), goods).collect() == []
