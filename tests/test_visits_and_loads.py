"""Visits of users, in one go and from a stream of late rows; reports after each load of the log."""

from __future__ import annotations

from actions import actions_frame
from logs import lines_frame, visit
from pyspark.sql import functions as F

from clickwise.operators import visits as v
from clickwise.plans import nightly
from clickwise.streaming import visits as stream


def _at(time: str, **columns) -> dict:
    return {"action_time": f"2024-03-01 {time}", **columns}


def _rows(df) -> list[tuple]:
    return sorted((r.user_id, r.visit_start[11:], r.visit_end[11:], r.n_actions, r.entry_page, r.exit_page, r.paid) for r in df.collect())


def test_half_an_hour_without_an_action_ends_a_visit(spark):
    rows = [
        _at("10:29:59", page_id=1),
        _at("10:59:58", page_id=None, pay_category_ids="3"),  # 1799 seconds later
        _at("11:29:58", page_id=4),  # 1800 seconds later
        _at("11:29:58", page_id=5),  # the same second: the larger id comes later
        _at("10:00:00", user_id=None),
        _at("23:59:59", user_id=2, page_id=7),
        _at("00:00:10", user_id=2, page_id=8) | {"action_time": "2024-03-02 00:00:10"},
    ]
    actions = actions_frame(spark, rows)
    want = [
        (1, "10:29:59", "10:59:58", 2, 1, None, True),
        (1, "11:29:58", "11:29:58", 2, 4, 5, False),
        (2, "23:59:59", "00:00:10", 2, 7, 8, False),
    ]
    assert _rows(v.user_visits(actions.union(actions))) == want
    assert v.user_visits(actions.limit(0)).count() == 0


def test_a_late_action_joins_two_visits_and_copies_change_nothing(spark, scratch):
    actions = actions_frame(spark, [_at("10:00:00", page_id=1), _at("10:50:00", page_id=2), _at("10:25:00", page_id=3), _at("12:00:00", user_id=2)])
    actions = actions.withColumn("received_at", F.lit("2024-03-01 13:00:00").cast("timestamp_ntz"))
    first, late = actions.where("action_id <> 2"), actions.where("action_id IN (0, 2)")
    other = (2, "12:00:00", "12:00:00", 1, 1, 1, False)
    stream.update_visits(first.limit(0), 0, scratch)
    assert _rows(stream.current_visits(spark, scratch)) == []
    stream.update_visits(first, 1, scratch)
    assert _rows(stream.current_visits(spark, scratch)) == [
        (1, "10:00:00", "10:00:00", 1, 1, 1, False), (1, "10:50:00", "10:50:00", 1, 2, 2, False), other,
    ]
    for _ in range(2):  # the second time as after a restart
        stream.update_visits(late, 2, scratch)
        assert _rows(stream.current_visits(spark, scratch)) == [(1, "10:00:00", "10:50:00", 3, 1, 2, False), other]


def test_each_load_publishes_both_reports_over_all_lines_so_far(spark, scratch):
    lines = lines_frame(spark, [
        *visit([1, 2], times=["2024-03-01 10:00:00", "2024-03-01 10:00:09"]),
        "2024-03-01_1_s_1_2024-03-01 10:00:00_null_5_1_null_null_null_null_1",
        "broken",
        "2024-03-01_1_s_x_2024-03-01 10:00:00_null_5_1_null_null_null_null_1",
        *visit([9], times=["2024-03-01 10:00:05"]),  # late: between the first two
        *visit([1, 2], session="", times=["", ""]),
    ])
    first, second = lines.where("line_id <= 5"), lines.where("line_id > 5")
    assert nightly.load_folder(spark, first, "a", scratch)
    assert nightly.load_folder(spark, second, "b", scratch)
    assert not nightly.load_folder(spark, first, "a", scratch)
    got = sorted(tuple(r)[:5] + tuple(r)[7:9] for r in nightly.published_reports(spark, scratch).collect())
    assert got == [
        ("a", "categories", "5", 1, 2, None, None),
        ("a", "conversion", "1-2", 1, None, 1, 2),
        ("b", "categories", "5", 1, 2, None, None),
        ("b", "conversion", "1-2", 1, None, 1, 3),
    ]
    assert sorted(map(tuple, nightly.loaded_folders(spark, scratch).collect())) == [("a", 5, 1, 2), ("b", 3, 0, 0)]
