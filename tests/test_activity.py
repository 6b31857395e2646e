"""Activity per keyword, hour, day and user, with values worked out by hand."""

from __future__ import annotations

from actions import actions_frame

from clickwise.functions.times import text_time
from clickwise.operators import activity

ROWS = [
    {"search_keyword": " Hat\t", "user_id": 1},
    {"search_keyword": "hat", "user_id": 1, "action_time": "2024-03-01 11:00:00"},
    {"search_keyword": "HAT　", "user_id": 2, "session_id": "t", "action_time": "2024-03-02 11:00:00"},
    {"search_keyword": "ΟΔΟΣ", "user_id": None},
    {"search_keyword": "οδος", "user_id": 3, "session_id": "u"},
    {"search_keyword": "  ", "user_id": 3, "session_id": "u"},
    {"search_keyword": None, "click_category_id": 4, "pay_category_ids": "4", "user_id": 3, "session_id": "u"},
    {"order_category_ids": "1", "user_id": 3, "session_id": "v"},
    {"user_id": 3, "session_id": "v"},
]


def _actions(spark):
    return actions_frame(spark, [*ROWS, {**ROWS[0], "action_id": 0}])


def test_keywords_ignore_case_and_white_space(spark):
    found = {tuple(r) for r in activity.search_keyword_counts(_actions(spark)).collect()}
    # a capital sigma at a word's end becomes the final form, as the second spelling has it
    assert found == {("hat", 3, 2), ("οδος", 2, 1)}


def test_active_users_by_day(spark):
    found = {tuple(r) for r in activity.daily_active_users(_actions(spark)).collect()}
    assert found == {("2024-03-01", 2, 3, 8), ("2024-03-02", 1, 1, 1)}


def test_behaviours_by_hour(spark):
    found = {tuple(r) for r in activity.hourly_behavior_counts(_actions(spark)).collect()}
    assert found == {
        ("2024-03-01 10", 4, 1, 1, 0, 1, 7),
        ("2024-03-01 11", 1, 0, 0, 0, 0, 1),
        ("2024-03-02 11", 1, 0, 0, 0, 0, 1),
    }


def test_one_row_for_each_known_user(spark):
    found = {r.user_id: tuple(r)[1:] for r in activity.user_behavior_summary(_actions(spark)).collect()}
    assert found.keys() == {1, 2, 3}
    assert found[1] == (1, 2, 2, 0, 0, 0, "2024-03-01 10:00:00", "2024-03-01 11:00:00")
    assert found[3] == (2, 5, 2, 1, 1, 0, "2024-03-01 10:00:00", "2024-03-01 10:00:00")


def test_a_time_ends_with_its_seconds(spark):
    texts = ["2024-03-01 10:00:00", "2024-03-01 10:00:00\n", "2024-03-01 24:00:00", None]
    times = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", text_time("t").alias("t"))
    assert [r.t is not None for r in times.orderBy("i").collect()] == [True, False, False, False]
