"""Large tables are shuffled into parts of their own number before distinct keys are kept; made-up actions."""

from __future__ import annotations

from dataclasses import replace

import pytest
from actions import actions_frame

from clickwise.functions.sizing import parts_of
from clickwise.operators import journeys, predictions, sequences, session_stats, visits
from clickwise.operators.sessions import ACTIONS

JOBS = {
    "search_to_purchase": lambda actions, parts: journeys.search_to_purchase(actions, replace(ACTIONS, parts=parts)),
    "frequent_page_sequences": lambda actions, parts: sequences.frequent_page_sequences(actions, order=replace(ACTIONS, parts=parts)),
    "next_week_buyers": lambda actions, parts: predictions.payment_chances(actions, "2024-03-15", parts),
    "user_visits": lambda actions, parts: visits.user_visits(actions, parts),
    "page_view_counts": lambda actions, parts: session_stats.page_view_counts(actions, replace(ACTIONS, parts=parts)),
}


@pytest.fixture(scope="module")
def actions(spark):
    rows = [
        {"action_id": i % 110, "user_id": i % 110 % 7, "session_id": f"s{i % 110 % 9}", "page_id": i % 110 % 4,
         "action_time": f"2024-03-{1 + i % 110 // 8:02} 10:{i % 110 % 60:02}:00", "search_keyword": "tea" if i % 110 % 5 == 0 else None}
        for i in range(120)
    ]
    return actions_frame(spark, rows)


@pytest.mark.parametrize("job", JOBS)
def test_parts_change_no_row(actions, job):
    rounded = lambda rows: sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)
    found = rounded(JOBS[job](actions, 5).collect())
    assert found and found == rounded(JOBS[job](actions, None).collect())


def test_parts_follow_the_size_of_a_table(spark, scratch):
    spark.range(100).coalesce(1).write.parquet(f"{scratch}/small")
    assert parts_of(spark.read.parquet(f"{scratch}/small")) is None
    # Spark packs small files together, so these are read as several splits only if each is costly to open
    spark.range(100).repartition(32).write.parquet(f"{scratch}/large")
    table = spark.read.parquet(f"{scratch}/large")
    assert parts_of(table) == 16 * table.rdd.getNumPartitions() > 16
