"""Streaming jobs end where the batch jobs are, across restarts and late rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from logs import BASIC, lines_frame
from pyspark.sql import functions as F

from clickwise.operators import categories as cat
from clickwise.operators import mentions as m
from clickwise.operators import pageflow as pf
from clickwise.session import path_exists
from clickwise.sources import action_log as al
from clickwise.streaming import jobs, pageflow
from clickwise.streaming import versioned as vt
from clickwise.streaming.sources import ACTIONS_SCHEMA, action_stream, line_stream


def _made_up_actions(spark, seed: int = 3, n: int = 600):
    """Made-up action rows: a long session, replays, several behaviours, late arrivals."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        session = "bot" if rnd.random() < 0.3 else f"s{rnd.randrange(25)}"
        minute = rnd.randrange(0, 3 * 24 * 60)
        t = f"2025-06-{1 + minute // 1440:02d} {minute // 60 % 24:02d}:{minute % 60:02d}:{rnd.randrange(60):02d}"
        late_h = rnd.choice([0, 0, 0, 1, 3, 30])
        kind = rnd.choice(["click", "order", "pay", "search"])
        click = rnd.randrange(1, 9) if kind == "click" else -1
        ids = ",".join(str(rnd.randrange(1, 9)) for _ in range(rnd.randrange(1, 3)))
        rows.append(
            (i, t[:10], rnd.randrange(5), session, rnd.choice([None, 1, 2, 3, 4, 5, 6, 7, 8]), t,
             "kw" if kind == "search" else "null", click, click,
             ids if kind == "order" else "null", ids if kind == "order" else "null",
             ids if kind == "pay" else "null", ids if kind == "pay" else "null", 1, late_h)
        )
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    df = spark.createDataFrame(rows, ACTIONS_SCHEMA.replace(", received_at timestamp_ntz", "") + ", late_h int")
    arrival = F.to_timestamp_ntz("action_time") + F.make_dt_interval(F.lit(0), F.col("late_h"))
    return df.withColumn("received_at", arrival).drop("late_h")


def _feed(actions, source: str, parts: int = 4):
    """Made-up arrivals: the rows cut by arrival time into ``parts`` files, written one by one."""
    spark = actions.sparkSession
    keyed = actions.withColumn("_k", F.unix_micros(F.col("received_at").cast("timestamp")))
    cuts = keyed.approxQuantile("_k", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *cuts, None]
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("_k") > lo
        if hi is not None:
            cond &= F.col("_k") <= hi
        keyed.where(cond).drop("_k").write.parquet(f"{source}/part-{i:03d}")
        yield spark


def test_counters_and_ranking_survive_restarts(spark, scratch):
    actions = _made_up_actions(spark)
    for _ in _feed(actions, f"{scratch}/src"):
        jobs.start_hot_categories(
            action_stream(spark, f"{scratch}/src/part-*"), f"{scratch}/counters", f"{scratch}/ranking", f"{scratch}/ck"
        ).awaitTermination()
    # a restart with nothing new must not change anything
    jobs.start_hot_categories(
        action_stream(spark, f"{scratch}/src/part-*"), f"{scratch}/counters", f"{scratch}/ranking", f"{scratch}/ck"
    ).awaitTermination()
    counters = vt.latest(spark, f"{scratch}/counters", schema=jobs.COUNTS_SCHEMA)
    want = cat.category_counts(m.from_actions(actions))
    assert sorted(counters.collect()) == sorted(want.select(*counters.columns).collect())
    ranking = vt.latest(spark, f"{scratch}/ranking")
    assert sorted(ranking.collect()) == sorted(cat.top_categories(want, 10).select(*ranking.columns).collect())


def test_dedupe_stream_writes_each_action_once(spark, scratch):
    actions = _made_up_actions(spark, seed=5)
    for _ in _feed(actions, f"{scratch}/src"):
        jobs.start_dedupe(action_stream(spark, f"{scratch}/src/part-*"), f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == actions.select("action_id").distinct().count()
    assert out.select("action_id").distinct().count() == out.count()


def test_page_flow_stream_handles_late_rows(spark, scratch):
    actions = _made_up_actions(spark, seed=9, n=900)
    for _ in _feed(actions, f"{scratch}/src", parts=5):
        pageflow.start_page_flow(
            action_stream(spark, f"{scratch}/src/part-*"), f"{scratch}/state", f"{scratch}/ck"
        ).awaitTermination()
    got = pageflow.current_rates(spark, f"{scratch}/state")
    rows = pf.with_next_page(actions)
    want = pf.conversion_rates(rows, pf.hops_frame(spark, pf.DEFAULT_PATH))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_page_flow_late_row_splits_a_hop(spark, scratch):
    schema = ACTIONS_SCHEMA

    def row(i, page, t, arrived):
        return (i, "2025-06-01", 1, "s", page, t, "null", -1, -1, "null", "null", "null", "null", 1, arrived)
    first = [row(1, 1, "2025-06-01 10:00:00", dt.datetime(2025, 6, 1, 10, 0, 1)),
             row(2, 3, "2025-06-01 10:00:10", dt.datetime(2025, 6, 1, 10, 0, 11))]
    late = [row(3, 2, "2025-06-01 10:00:05", dt.datetime(2025, 6, 2, 9, 0, 0))]
    for i, part in enumerate([first, late]):
        spark.createDataFrame(part, schema).write.parquet(f"{scratch}/src/part-{i:03d}")
        pageflow.start_page_flow(action_stream(spark, f"{scratch}/src/part-*"), f"{scratch}/state", f"{scratch}/ck").awaitTermination()
        hops = {(r.from_page, r.to_page): r.n for r in vt.latest(spark, f"{scratch}/state/hops").collect()}
        assert hops == ({(1, 3): 1} if i == 0 else {(1, 2): 1, (2, 3): 1})


def test_page_flow_reads_earlier_rows_only_for_late_ones(spark, scratch, monkeypatch):
    files = []
    step = pageflow._before_and_after

    def spied(*given):
        chunks = step(*given)
        files.append({f.split("/chunks/")[1].split("/")[0] for f in chunks.inputFiles() if "/chunks/" in f})
        return chunks

    monkeypatch.setattr(pageflow, "_before_and_after", spied)
    rows = [("s", "10:00:00", 1), ("s", "10:30:00", 3), ("s", "11:00:00", 4), (None, "11:00:00", 5), ("s", "10:15:00", 2), (None, "09:00:00", 4)]
    for i, (session, time, page) in enumerate(rows):
        row = (session, f"2025-06-01 {time}", i, page)
        batch = spark.createDataFrame([row], "session_id string, action_time string, action_id bigint, page_id bigint")
        pageflow.update_page_flow(batch, i, scratch)
    assert files == [{"batch=0"}, {"batch=0", "batch=1"}, {"batch=2"}, {"batch=3"}, {"batch=0", "batch=1", "batch=4"}, {"batch=5"}]
    hops = {(r.from_page, r.to_page): r.n for r in vt.latest(spark, f"{scratch}/hops").collect()}
    assert hops == {(1, 2): 1, (2, 3): 1, (3, 4): 1, (4, 5): 1}


@pytest.mark.parametrize("keyed", [False, True])
def test_page_flow_keeps_rows_in_keyed_state_only_if_asked(spark, scratch, keyed):
    _made_up_actions(spark, n=60).write.parquet(f"{scratch}/src/part-000")
    actions = action_stream(spark, f"{scratch}/src/part-*")
    pageflow.start_page_flow(actions, f"{scratch}/flow", f"{scratch}/ck", state_partitions=2, keyed_state=keyed).awaitTermination()
    assert path_exists(spark, f"{scratch}/ck/state") == keyed
    assert path_exists(spark, f"{scratch}/flow/chunks") != keyed
    assert vt.latest(spark, f"{scratch}/flow/hops").count() > 0


def test_ingest_stream_lands_every_line_once(spark, scratch):
    lines = lines_frame(spark, BASIC + ["", "bad_line"])
    for i in range(3):
        lines.where(F.col("line_id") % 3 == i).write.parquet(f"{scratch}/src/part-{i:03d}")
        jobs.start_ingest(line_stream(spark, f"{scratch}/src/part-*"), f"{scratch}/typed", f"{scratch}/quarantine", f"{scratch}/ck").awaitTermination()
    typed = spark.read.parquet(f"{scratch}/typed/batch-*")
    quarantine = spark.read.parquet(f"{scratch}/quarantine/batch-*")
    assert typed.count() == len(BASIC)
    assert sorted(r.reason for r in quarantine.collect()) == ["empty", "field_count"]
    want = al.valid_actions(al.classify_lines(lines))
    assert sorted(typed.collect()) == sorted(want.select(*typed.columns).collect())


def test_ingest_stream_keeps_no_lines_in_memory(spark, scratch, monkeypatch):
    lines = lines_frame(spark, BASIC + ["bad_line"])
    lines.write.parquet(f"{scratch}/src/part-000")
    kept = []
    monkeypatch.setattr(type(lines), "persist", lambda self, *level: kept.append(self) or self)
    jobs.start_ingest(line_stream(spark, f"{scratch}/src/part-*"), f"{scratch}/typed", f"{scratch}/quarantine", f"{scratch}/ck").awaitTermination()
    assert not kept
    assert spark.read.parquet(f"{scratch}/typed/batch-*").count() == len(BASIC)


def _hourly(actions):
    """Counts of the rows that arrived within two hours after their hour."""
    hour = F.date_trunc("hour", F.to_timestamp_ntz("action_time")).cast("timestamp_ntz")
    kept = actions.where(F.col("received_at") < hour + F.make_dt_interval(F.lit(0), F.lit(3)))
    counts = cat.count_mentions(
        m.exclusive_mentions(m.from_actions(kept.withColumn("window_start", hour), keep=["window_start"]), keep=["window_start"]),
        groups=["window_start"],
    )
    columns = ["window_start", "category_id", *cat.COUNT_COLUMNS]
    return {tuple(r) for r in counts.select(*columns).collect()}, actions.count() - kept.count()


def test_hours_are_written_once_when_closed(spark, scratch):
    actions = _made_up_actions(spark, seed=13)
    out = f"{scratch}/hourly"
    want, too_late = _hourly(actions)
    for _ in _feed(actions, f"{scratch}/src"):
        jobs.start_hourly_counts(action_stream(spark, f"{scratch}/src/part-*"), out, f"{scratch}/ck").awaitTermination()
        closed = [tuple(r) for r in jobs.closed_hours(spark, out).collect()]
        assert len(set(closed)) == len(closed) and set(closed) <= want
    assert 0 < len(closed)
    still_open = {tuple(r) for r in jobs.open_hours(spark, out).collect()}
    assert set(closed) | still_open == want and not set(closed) & still_open
    jobs.close_open_hours(spark, out)
    got = [tuple(r) for r in jobs.closed_hours(spark, out).collect()]
    assert sorted(got) == sorted(want)
    totals = jobs.left_out(spark, out).first()
    assert (totals.too_late, totals.missed) == (too_late, 0)


def _click(i: int, category: int, time: str, arrived: str):
    """A made-up click."""
    return (i, time[:10], 1, "s", 1, time, "null", category, 1, "null", "null", "null", "null", 1, dt.datetime.fromisoformat(arrived))


def test_future_clock_and_replayed_batch_change_no_other_hour(spark, scratch):
    out = f"{scratch}/hourly"
    batches = [
        [_click(1, 5, "2025-06-01 10:10:00", "2025-06-01 10:10:01"), _click(2, 5, "2031-01-01 00:00:00", "2025-06-01 10:11:00")],
        [_click(3, 5, "2025-06-01 10:20:00", "2025-06-01 10:20:01"), _click(4, 6, "2025-06-01 07:00:00", "2025-06-01 10:21:00")],
        [_click(5, 7, "2025-06-01 14:00:00", "2025-06-01 14:00:00")],
        # a file that comes after its hour was closed
        [_click(6, 5, "2025-06-01 10:30:00", "2025-06-01 10:30:01")],
    ]
    write = jobs.count_hours(out)
    ten = dt.datetime(2025, 6, 1, 10)
    for i, rows in enumerate(batches):
        write(spark.createDataFrame(rows, ACTIONS_SCHEMA), i)
        write(spark.createDataFrame(rows, ACTIONS_SCHEMA), i)
        closed = [tuple(r) for r in jobs.closed_hours(spark, out).collect()]
        assert closed == ([(ten, "5", 2, 0, 0)] if i >= 2 else [])
    totals = jobs.left_out(spark, out).first()
    assert (totals.latest, totals.too_late, totals.missed) == (dt.datetime(2025, 6, 1, 14), 1, 1)
    hours = sorted((r.window_start, r.click_count) for r in jobs.open_hours(spark, out).collect())
    assert hours == [(dt.datetime(2025, 6, 1, 14), 1), (dt.datetime(2031, 1, 1), 1)]


def test_hourly_counts_of_no_rows(spark, scratch):
    jobs.count_hours(f"{scratch}/hourly")(spark.createDataFrame([], ACTIONS_SCHEMA), 0)
    jobs.close_open_hours(spark, f"{scratch}/hourly")
    assert jobs.closed_hours(spark, f"{scratch}/hourly").count() == 0


def test_dedupe_keeps_late_files_and_replays(spark, scratch):
    out = f"{scratch}/out"
    old = _click(1, 5, "2025-06-01 10:10:00", "2025-06-01 10:10:01")
    new = _click(2, 5, "2025-06-03 10:10:00", "2025-06-03 10:10:01")
    late = _click(3, 5, "2025-06-01 10:12:00", "2025-06-01 10:12:01")
    write = jobs.add_new_actions(out)
    for i, rows in enumerate([[old, old], [new], [late, old, new]]):
        write(spark.createDataFrame(rows, ACTIONS_SCHEMA), i)
        write(spark.createDataFrame(rows, ACTIONS_SCHEMA), i)
    assert sorted(r.action_id for r in spark.read.parquet(out).collect()) == [1, 2, 3]
