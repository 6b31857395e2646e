"""Likely buyers and recommended products, on made-up users whose habits are plain."""

from __future__ import annotations

import pytest
from actions import actions_frame

from clickwise.operators.predictions import payment_chances
from clickwise.operators.recommendations import recommended_products

WEEK = "2024-03-15"


def _chances(spark, rows):
    return {r.user_id: (r.pay_chance, r.paid) for r in payment_chances(actions_frame(spark, rows), WEEK).collect()}


@pytest.fixture(scope="module")
def habits():
    """Users 0 to 19 pay every few days, 20 to 59 only look around."""
    rows = []
    for user in range(60):
        for day in range(1, 15, 3):
            pays = {"pay_category_ids": "5"} if user < 20 else {}
            rows.append({"user_id": user, "action_time": f"2024-03-{day:02} 10:00:00", **pays})
    return rows


def test_regular_buyers_are_expected_to_buy_again(spark, habits):
    found = _chances(spark, habits)
    assert set(found) == set(range(60))
    assert min(found[u][0] for u in range(20)) > 0.8 > 0.2 > max(found[u][0] for u in range(20, 60))
    assert not any(paid for _, paid in found.values())


def test_the_week_itself_and_copies_teach_nothing(spark, habits):
    later = [{"user_id": u, "action_time": f"{WEEK} 00:00:00", "pay_category_ids": "1"} for u in (3, 30, 99)]
    later += [{"user_id": 4, "action_time": "2024-03-22", "pay_category_ids": "1"}, {"user_id": None, "pay_category_ids": "1"}]
    copies = [{**row, "action_id": i} for i, row in enumerate(habits[:70])]
    before, after = _chances(spark, habits), _chances(spark, [*habits, *later, *copies])
    assert set(after) == set(before)
    assert {u for u, (_, paid) in after.items() if paid} == {3, 30}
    assert all(abs(after[u][0] - before[u][0]) < 1e-6 for u in before)


def test_chances_are_defined_without_examples(spark):
    assert payment_chances(actions_frame(spark, [{}]).limit(0), WEEK).collect() == []
    ((chance, paid),) = _chances(spark, [{"user_id": 1, "action_time": "2024-03-14 10:00:00"}]).values()
    assert 0 <= chance <= 1 and not paid


def _clicks(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, product_id bigint")


def test_users_get_what_users_like_them_click(spark):
    # users of even and odd number click products of their own kind, each leaving out some
    rows = [(u, p) for u in range(80) for p in range(40) if p % 2 == u % 2 and (u // 2 + p // 2) % 4]
    far = 2**40
    rows += [(far, p) for p in range(37)] + [(far + 1, p) for p in range(40)] + [(None, 1), (1, None), rows[0]]
    own = {}
    for user, product in rows:
        own.setdefault(user, set()).add(product)
    found = {}
    for r in recommended_products(_clicks(spark, rows), 5).orderBy("user_id", "rank").collect():
        found.setdefault(r.user_id, []).append(r.product_id)
        assert r.rank == len(found[r.user_id])
    assert set(found) == {*range(80), far}
    assert sorted(found[far]) == [37, 38, 39]
    for user in range(80):
        assert len(set(found[user])) == 5 and not own[user] & set(found[user])
        assert all(p % 2 == user % 2 for p in found[user])


def test_few_clicks_are_enough(spark):
    assert recommended_products(_clicks(spark, [(1, 2)]).limit(0)).collect() == []
    assert recommended_products(_clicks(spark, [(1, 2)])).collect() == []
    assert {tuple(r) for r in recommended_products(_clicks(spark, [(1, 2), (5, 3)])).collect()} == {(1, 1, 3), (5, 1, 2)}
