"""Funnels and search follow-ups against a plain loop over each session."""

from __future__ import annotations

import random

import pytest
from actions import actions_frame

from clickwise.operators import journeys, sequences
from clickwise.operators.sessions import MINUTE_CHUNK, SessionOrder

PATHS = {1: [1, 2, 3], 2: [2, 2, 1, 2], 3: [], 4: [9, 1], 5: [3], 6: [1, None, 2]}


def _paths(spark):
    return spark.createDataFrame([(i, pages) for i, pages in PATHS.items()], "path_id bigint, pages array<bigint>")


def _rows(seed: int) -> list[dict]:
    """Random actions of a few sessions over several hours, with ties in time, delivered out of order and twice."""
    rng = random.Random(seed)
    rows = []
    for i in range(240):
        rows.append(
            {
                "action_id": i,
                "session_id": rng.choice(["a", "a", "a", "b", "c", f"only{i}"]),
                "page_id": rng.choice([1, 2, 3, 4, None]),
                "action_time": f"2024-03-{rng.choice('12')} {rng.randint(10, 13)}:{rng.randint(0, 3):02}:{rng.choice(['00', '30'])}",
                "search_keyword": rng.choice(["null", "null", "null", None, " Hat", "boot", "  "]),
                "click_category_id": rng.choice([-1, -1, -1, 5, None]),
                "order_category_ids": rng.choice(["null", "null", "null", "7", None]),
                "pay_category_ids": rng.choice(["null", "null", "null", "null", "7"]),
            }
        )
    rng.shuffle(rows)
    return rows + rows[:20]


def _sessions(rows: list[dict]) -> dict[str, list[dict]]:
    sessions: dict[str, dict[int, dict]] = {}
    for row in rows:
        sessions.setdefault(row["session_id"], {})[row["action_id"]] = row
    return {s: sorted(by_id.values(), key=lambda r: (r["action_time"], r["action_id"])) for s, by_id in sessions.items()}


@pytest.mark.parametrize("chunk", [13, MINUTE_CHUNK, 8])
def test_funnel_equals_a_loop_over_each_session(spark, chunk):
    rows = _rows(3)
    expected = []
    for path, pages in PATHS.items():
        reached = []
        for session in _sessions(rows).values():
            step = 0
            for row in session:
                if step < len(pages) and pages[step] is not None and row["page_id"] == pages[step]:
                    step += 1
            reached.append(step)
        counts = [sum(r >= k for r in reached) for k in range(1, len(pages) + 1)]
        rates = [None] + [b / a if a else None for a, b in zip(counts, counts[1:])]
        expected += [(path, k, page, n, rate) for k, (page, n, rate) in enumerate(zip(pages, counts, rates), 1)]
    found = journeys.conversion_funnel(actions_frame(spark, rows), _paths(spark), SessionOrder(chunk_chars=chunk))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_funnel_deals_out_only_actions_on_a_path(spark):
    found = journeys.steps_reached(actions_frame(spark, _rows(3)), _paths(spark))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    by_hour = next(i for i, line in enumerate(plan.splitlines()) if "RepartitionByExpression" in line and "_chunk#" in line)
    assert any("LeftSemi" in line for line in plan.splitlines()[by_hour:])


def test_funnel_by_hand(spark):
    pages = [1, 7, 2, 1, 3]
    rows = [{"page_id": p, "action_time": f"2024-03-01 1{i}:00:00"} for i, p in enumerate(pages)]
    rows += [{"session_id": "t", "page_id": p} for p in (3, 2, 1)]
    found = {(r.path_id, r.step): (r.sessions, r.step_rate) for r in journeys.conversion_funnel(actions_frame(spark, rows), _paths(spark)).collect()}
    assert [found[1, k] for k in (1, 2, 3)] == [(2, None), (1, 0.5), (1, 1.0)]
    assert [found[2, k] for k in (1, 2, 3, 4)] == [(2, None), (0, 0.0), (0, None), (0, None)]
    assert found[4, 1] == (0, None) and found[4, 2] == (0, None)


@pytest.mark.parametrize("chunk", [13, MINUTE_CHUNK, 8])
def test_search_outcomes_equal_a_loop_over_each_session(spark, chunk):
    rows, expected = _rows(4), {}
    for session in _sessions(rows).values():
        current = None
        for row in session:
            if row["search_keyword"] not in (None, "null"):
                current = [False, False, False]
                expected.setdefault(row["search_keyword"].strip().lower(), []).append(current)
            if current is not None:
                current[0] |= row["click_category_id"] not in (None, -1)
                current[1] |= row["order_category_ids"] not in (None, "null")
                current[2] |= row["pay_category_ids"] not in (None, "null")
    expected.pop("")
    sums = {k: (len(v), *[sum(s[i] for s in v) for i in range(3)]) for k, v in expected.items()}
    found = journeys.search_to_purchase(actions_frame(spark, rows), SessionOrder(chunk_chars=chunk)).collect()
    assert {r.keyword: (r.searches, r.clicked, r.ordered, r.paid) for r in found} == sums
    assert all(r.purchase_rate == r.paid / r.searches for r in found)


def test_a_search_stays_open_over_quiet_hours(spark):
    rows = [
        {"action_time": "2024-03-01 09:59:00", "pay_category_ids": "1"},
        {"action_time": "2024-03-01 10:00:00", "search_keyword": "Hat "},
        {"action_time": "2024-03-01 12:00:00", "page_id": 2},
        {"action_time": "2024-03-02 08:00:00", "pay_category_ids": "1"},
        {"action_time": "2024-03-02 08:00:01", "search_keyword": " "},
        {"action_time": "2024-03-02 08:00:02", "click_category_id": 3},
    ]
    assert [tuple(r) for r in journeys.search_to_purchase(actions_frame(spark, rows)).collect()] == [("hat", 1, 0, 0, 1, 1.0)]


@pytest.mark.parametrize("chunk", [13, MINUTE_CHUNK, 8])
def test_page_sequences_equal_a_loop_over_each_session(spark, chunk):
    rows, held, hits = _rows(5), {}, {}
    # some sessions share a run that crosses hours
    for s in range(12):
        times = [f"2024-03-01 1{i // 2}:5{i % 2}:00" for i in range(6)]
        rows += [{"action_id": 1000 + 10 * s + i, "session_id": f"x{s}", "page_id": i + 5, "action_time": t} for i, t in enumerate(times)]
    sessions = _sessions(rows)
    for name, session in sessions.items():
        pages = [row.get("page_id") for row in session]
        for n in (3, 4, 5):
            for run in (tuple(pages[i : i + n]) for i in range(len(pages) - n + 1)):
                if None not in run:
                    held.setdefault(run, set()).add(name)
                    hits[run] = hits.get(run, 0) + 1
    expected = {
        (",".join(map(str, run)), len(run), len(who), hits[run], len(who) / len(sessions))
        for run, who in held.items()
        if 100 * len(who) >= 2 * len(sessions)
    }
    order = SessionOrder(chunk_chars=chunk)
    found = sequences.frequent_page_sequences(actions_frame(spark, rows), percent=2, order=order)
    assert {tuple(r) for r in found.collect()} == expected
    assert len({n for _, n, *_ in expected}) == 3
