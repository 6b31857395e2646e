"""Changes of page hops in a stream of actions, from state kept by session and hour.

The first step keeps the rows of each session's hour.  A late row that lands
between two others takes back their hop and adds two new ones; only that
hour's rows are read.  The second step keeps each session's hours, with the
first and last page of each, for the hops from one hour into the next.  So the
longest session's rows are spread over its hours, and what is read for a
batch doesn't grow with the log.

Changes of hops pass the second step as well, dealt by page rather than by
session, and are added up on the way.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from clickwise.operators.sessions import ACTIONS

CHANGES_SCHEMA = "from_page bigint, to_page bigint, n bigint"
# How many groups the changes are dealt to.
_DEALT = 64
_ROWS = "times array<string>, ids array<bigint>, pages array<bigint>"
_HOURS = "hours array<string>, firsts array<bigint>, lasts array<bigint>"
_STEP = "session_id string, dealt int, hour string, first bigint, last bigint, " + CHANGES_SCHEMA
_change, _step = (Row(*[column.split()[0] for column in schema.split(", ")]) for schema in (CHANGES_SCHEMA, _STEP))


def _sort_key(row: tuple) -> tuple:
    """Order by time, then action id, with missing values first."""
    return tuple((value is not None, value) if value is not None else (False,) for value in row[:2])


def _hops(pairs: Iterator[tuple]) -> Counter:
    return Counter((a, b) for a, b in pairs if a is not None and b is not None)


def _changes(before: Counter, after: Counter) -> Iterator[tuple]:
    for hop in before.keys() | after.keys():
        if n := after[hop] - before[hop]:
            yield *hop, n


class _HourRows(StatefulProcessor):
    """Keeps the rows of a session's hour; tells changed hops, new views (hops to NULL) and changed edges."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._rows = handle.getValueState("rows", _ROWS)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stored = self._rows.get()
        old = list(zip(*stored, strict=True)) if stored else []
        new = [(r.action_time, r.action_id, r.page_id) for r in rows]
        merged = sorted(old + new, key=_sort_key)
        self._rows.update(tuple(map(list, zip(*merged, strict=True))))
        before, after = [r[2] for r in old], [r[2] for r in merged]
        for a, b, n in _changes(_hops(zip(before, before[1:])), _hops(zip(after, after[1:]))):
            yield _step(None, (a * 31 + b) % _DEALT, None, None, None, a, b, n)
        for page, n in Counter(r[2] for r in new if r[2] is not None).items():
            yield _step(None, page % _DEALT, None, None, None, page, None, n)
        if not old or (before[0], before[-1]) != (after[0], after[-1]):
            yield _step(key[0], -1, key[1], after[0], after[-1], None, None, None)

    def close(self) -> None:
        pass


class _SessionHours(StatefulProcessor):
    """Keeps each session's hours; tells changed hops between them and adds up the other changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._hours = handle.getValueState("hours", _HOURS)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[1] >= 0:
            total = Counter()
            for r in rows:
                total[r.from_page, r.to_page] += r.n
            yield from (_change(*hop, n) for hop, n in total.items() if n)
            return
        stored = self._hours.get()
        hours = {hour: (first, last) for hour, first, last in zip(*stored, strict=True)} if stored else {}
        before = self._between(hours)
        hours |= {r.hour: (r.first, r.last) for r in rows}
        hours = dict(sorted(hours.items(), key=lambda item: (item[0] is not None, item[0] or "")))
        self._hours.update((list(hours), [first for first, _ in hours.values()], [last for _, last in hours.values()]))
        yield from (_change(*change) for change in _changes(before, self._between(hours)))

    @staticmethod
    def _between(hours: dict) -> Counter:
        edges = list(hours.values())
        return _hops((a[1], b[0]) for a, b in zip(edges, edges[1:]))

    def close(self) -> None:
        pass


def page_changes(actions: DataFrame) -> DataFrame:
    """How many more times each hop occurs, and each page is viewed (``to_page`` NULL), with a batch's rows."""
    hour = F.substring("action_time", 1, ACTIONS.chunk_chars).alias("hour")
    rows = actions.select("session_id", hour, "action_time", "action_id", "page_id")
    changes = rows.groupBy("session_id", "hour").transformWithState(_HourRows(), _STEP, "append", "none")
    return changes.groupBy("session_id", "dealt").transformWithState(_SessionHours(), CHANGES_SCHEMA, "append", "none")
