"""Distinct users over runs of days against exact counts, and rewriting single days."""

from __future__ import annotations

import random

from actions import actions_frame

from clickwise.operators import reach


def _exact(rows, n_days=7):
    day = lambda row: int(row["date"][-2:])
    ends = {day(r) for r in rows}
    users = {}
    for row in rows:
        if row["click_category_id"] != -1:
            for end in ends & set(range(day(row), day(row) + n_days)):
                users.setdefault((f"2024-03-{end:02}", str(row["click_category_id"])), set()).add(row["user_id"])
    return {key: len(ids - {None}) for key, ids in users.items()}


def test_any_run_of_days_comes_from_daily_summaries(spark, scratch):
    rng = random.Random(3)
    rows = [
        {"date": f"2024-03-{rng.choice([1, 2, 3, 9, 10, 20]):02}", "user_id": rng.choice([None, *range(3000)]), "click_category_id": rng.choice([1, 1, 1, 2, -1])}
        for _ in range(9000)
    ]
    rows += [{"date": "2024-03-25", "user_id": 1, "click_category_id": -1}, {"date": "2024-03-24", "user_id": None, "click_category_id": 7}]
    path = f"{scratch}/reach"
    reach.write_daily_reach(actions_frame(spark, [*rows, {"date": "2024-02-30"}, {"date": "soon"}]), path)
    stored = lambda: spark.read.schema(reach.SUMMARY_SCHEMA).parquet(path)

    def check(rows, n_days):
        exact = _exact(rows, n_days)
        found = {(r.end_day, r.category_id): r.approx_users for r in reach.category_reach(stored(), n_days).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[key] - n) <= max(0.05 * n, 1 if n < 20 else 0) for key, n in exact.items())

    check(rows, 7)
    check(rows, 2)
    # one day is loaded again with other rows; the rest stays
    new = [{"date": "2024-03-09", "user_id": u, "click_category_id": 5} for u in range(40)]
    reach.write_daily_reach(actions_frame(spark, new + rows[:50]), path, dates=["2024-03-09"])
    check([r for r in rows if r["date"] != "2024-03-09"] + new + [r for r in rows[:50] if r["date"] == "2024-03-09"], 7)
