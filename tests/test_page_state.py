"""The stream's keyed page state against a plain recount, with made-up rows dealt into random batches."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Row

from clickwise.streaming import page_state


class _Kept:
    """One key's state, in memory."""

    value = None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class _Store:
    def __init__(self):
        self.kept = _Kept()

    def getValueState(self, name, schema):
        return self.kept


def _run(processor_type, stores, rows, columns):
    found = []
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[c] for c in columns), []).append(row)
    for key, mine in groups.items():
        processor = processor_type()
        processor.init(stores.setdefault(key, _Store()))
        found += processor.handleInputRows(key, iter(mine), None)
    return found


@pytest.mark.parametrize("seed", range(8))
def test_changes_add_up_to_a_recount(seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        time = f"2024-03-0{rnd.randrange(1, 3)} {rnd.randrange(9, 14):02}:0{rnd.randrange(3)}:00"
        row = Row(session_id=rnd.choice("abc"), hour=time[:13], action_time=time, action_id=i, page_id=rnd.choice([None, 1, 2, 3]))
        rows += [row] * rnd.choice([1, 1, 1, 2])
    rnd.shuffle(rows)
    hour_stores, session_stores, total, seen = {}, {}, Counter(), []
    while rows:
        batch, rows = rows[:90], rows[90:]
        seen += batch
        steps = _run(page_state._HourRows, hour_stores, batch, ["session_id", "hour"])
        for change in _run(page_state._SessionHours, session_stores, steps, ["session_id", "dealt"]):
            total[change.from_page, change.to_page] += change.n
        ordered = sorted(seen, key=lambda r: (r.session_id, r.action_time, r.action_id))
        expected = Counter((r.page_id, None) for r in ordered if r.page_id)
        for a, b in zip(ordered, ordered[1:]):
            if a.session_id == b.session_id and a.page_id and b.page_id:
                expected[a.page_id, b.page_id] += 1
        assert {hop: n for hop, n in total.items() if n} == expected
