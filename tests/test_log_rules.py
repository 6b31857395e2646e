"""The log's rules on hand-written lines: counting modes, ties, id lists and bad lines."""

from __future__ import annotations

import pytest
from logs import BASIC, MIXED, lines_frame
from pyspark.sql import functions as F

from clickwise.functions.text import canonical_id, split_ids, strict_bigint
from clickwise.operators import categories as cat
from clickwise.operators import mentions as m
from clickwise.plans.categories import joined_counts, ranking_from_lines
from clickwise.sources import action_log as al


def _counts(rows):
    return [(r.category_id, r.click_count, r.order_count, r.pay_count) for r in rows]


def test_basic_ranking_both_modes(spark):
    lines = lines_frame(spark, BASIC)
    expected = [("2", 2, 2, 1), ("1", 2, 1, 1), ("3", 1, 0, 0), ("4", 0, 1, 0), ("5", 0, 0, 1)]
    for mode in (m.EXCLUSIVE, m.INDEPENDENT):
        got = ranking_from_lines(lines, mode).orderBy("rank").collect()
        assert _counts(got) == expected
        assert [r.rank for r in got] == [1, 2, 3, 4, 5]


def test_several_behaviours_split_the_modes(spark):
    inp = m.from_fields(al.well_formed_fields(lines_frame(spark, MIXED)))
    independent = sorted(_counts(cat.category_counts(inp, m.INDEPENDENT).collect()))
    exclusive = sorted(_counts(cat.category_counts(inp, m.EXCLUSIVE).collect()))
    assert independent == [("1", 1, 0, 0), ("2", 0, 2, 0), ("3", 0, 0, 2)]
    assert exclusive == [("1", 1, 0, 0), ("2", 0, 1, 0)]
    assert sorted(_counts(joined_counts(inp, m.INDEPENDENT).collect())) == independent
    assert sorted(_counts(cat.pivoted_counts(m.exclusive_mentions(inp, keep=[])).collect())) == exclusive


def test_ties_break_by_id_text(spark):
    lines = [f"2024-03-01_1_t_{i}_2024-03-01 10:00:{i:02d}_null_{i}_{i}_null_null_null_null_1" for i in range(1, 13)]
    lines.append("2024-03-01_1_t_1_2024-03-01 10:01:00_null_-1_-1_12,11_1,2_null_null_1")
    lines.append("2024-03-01_1_t_1_2024-03-01 10:02:00_null_-1_-1_null_null_12_1_1")
    top = ranking_from_lines(lines_frame(spark, lines)).orderBy("rank").collect()
    assert [r.category_id for r in top] == ["12", "11", "1", "10", "2", "3", "4", "5", "6", "7"]


@pytest.mark.parametrize(
    "text, ids",
    [
        ("1,1", ["1", "1"]),
        ("1,2,", ["1", "2"]),
        ("1,,2", ["1", "", "2"]),
        (",1", ["", "1"]),
        (",", []),
        (",,,", []),
        ("", [""]),
        (" 7,07", [" 7", "07"]),
        (None, None),
    ],
)
def test_split_ids(spark, text, ids):
    got = spark.createDataFrame([(text,)], "s string").select(split_ids("s").alias("ids")).first().ids
    assert got == ids


@pytest.mark.parametrize(
    "text, value",
    [
        ("12", 12),
        (" 12", 12),
        ("12\r", 12),
        ("+5", 5),
        ("-3", -3),
        ("u123", None),
        ("1.5", None),
        ("", None),
        ("9223372036854775807", 9223372036854775807),
        ("9223372036854775808", None),
    ],
)
def test_strict_bigint(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(strict_bigint("s").alias("v")).first().v
    assert got == value


@pytest.mark.parametrize("text, value", [("07", 7), (" 12", 12), ("00", 0), ("", None), ("-1", None), ("x", None)])
def test_canonical_id(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(canonical_id("s").alias("v")).first().v
    assert got == value


def test_malformed_lines(spark):
    # made-up lines, each broken in one way
    good = "2024-03-01_1_s1_2_2024-03-01 10:00:05_null_1_11_null_null_null_null_11"
    lines = [
        good,
        "",  # blank
        "2024-03-01_1_s1",  # too short
        "2024-03-01_1_s1_2_2024-03-01 10:00:05_null_1_11_null_null_null_null",  # 12 fields
        good + "_extra",  # 14 fields
        "2024-03-01_1_s1_2_2024-03-01 10:00:05_red_hat_1_11_null_null_null_null_11",  # keyword holding '_'
        "2024-03-01_abc_s1_2_2024-03-01 10:00:05_null_1_11_null_null_null_null_11",  # user id not a number
        "2024-03-01_1_s1_ 2_2024-03-01 10:00:05_null_1_11_null_null_null_null_11\r",  # space and carriage return
    ]
    classified = al.classify_lines(lines_frame(spark, lines)).orderBy("line_id").collect()
    assert [r.reason for r in classified] == [
        None, "empty", "field_count", "field_count", "field_count", "field_count", "bad_integer", None,
    ]
    typed, quarantined = al.parse_actions(lines_frame(spark, lines))
    assert typed.count() + quarantined.count() == len(lines)
    last = typed.where("line_id = 8").first()
    assert (last.page_id, last.city_id, last.user_id) == (2, 11, 1)
    split = al.split_action_fields(lines_frame(spark, lines)).orderBy("line_id").collect()
    assert [r.line_id for r in split] == [1, 7, 8]
    assert split[2].f12 == "11\r"


def test_empty_log_gives_empty_results(spark):
    lines = lines_frame(spark, [])
    assert ranking_from_lines(lines).count() == 0


def test_read_log_text(spark, scratch):
    folder = f"{scratch}/logs"
    import os

    os.makedirs(folder)
    with open(f"{folder}/a.log", "w") as f:
        f.write("\n".join(BASIC[:6]) + "\n")
    with open(f"{folder}/b.log", "w") as f:
        f.write("\n".join(BASIC[6:]) + "\n")
    lines = al.read_log_text(spark, folder)
    assert lines.count() == len(BASIC)
    assert lines.select("line_id").distinct().count() == len(BASIC)
    assert {r.file_name.rsplit("/", 1)[-1] for r in lines.select("file_name").collect()} == {"a.log", "b.log"}
    top = ranking_from_lines(lines, m.EXCLUSIVE).orderBy("rank").collect()
    assert _counts(top)[0] == ("2", 2, 2, 1)
    assert lines.where(F.col("value") == "").count() == 0
