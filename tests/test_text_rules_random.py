"""Id-list splitting and integer parsing against plain-Python statements of the rules."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from logs import lines_frame

from clickwise.functions.text import split_ids, strict_bigint
from clickwise.sources import action_log as al


def plain_split(text: str) -> list[str]:
    """Split on ',' and drop trailing empty pieces; an all-comma text gives nothing."""
    pieces = text.split(",")
    while len(pieces) > 1 and pieces[-1] == "":
        pieces.pop()
    if text and all(c == "," for c in text):
        return []
    return pieces


def plain_int(text: str) -> int | None:
    s = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    v = int(s)
    return v if -(2**63) <= v < 2**63 else None


id_text = st.text(alphabet=st.sampled_from(list("0127, ")), max_size=12)
int_text = st.one_of(
    st.text(alphabet=st.sampled_from(list("0123456789+- \r\tx.")), max_size=22),
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.integers(min_value=-(2**63), max_value=2**63 - 1).map(lambda v: f" {v}\r"),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(id_text, min_size=1, max_size=40))
def test_split_ids_matches_plain_rule(spark, texts):
    got = [r.ids for r in spark.createDataFrame([(t,) for t in texts], "s string").select(split_ids("s").alias("ids")).collect()]
    assert got == [plain_split(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(int_text, min_size=1, max_size=40))
def test_strict_bigint_matches_plain_rule(spark, texts):
    got = [r.v for r in spark.createDataFrame([(t,) for t in texts], "s string").select(strict_bigint("s").alias("v")).collect()]
    assert got == [plain_int(t) for t in texts]


def test_on_error_modes(spark):
    lines = lines_frame(
        spark,
        [
            "2024-03-01_1_s1_2_2024-03-01 10:00:05_null_1_11_null_null_null_null_11",
            "2024-03-01_abc_s1_2_2024-03-01 10:00:05_null_1_11_null_null_null_null_11",  # made-up bad user id
        ],
    )
    typed, quarantined = al.parse_actions(lines, "quarantine")
    assert (typed.count(), quarantined.count()) == (1, 1)
    typed, quarantined = al.parse_actions(lines, "drop")
    assert (typed.count(), quarantined.count()) == (1, 0)
    typed, _ = al.parse_actions(lines, "fail")
    with pytest.raises(Exception, match="invalid log line 2"):
        typed.collect()
    with pytest.raises(ValueError):
        al.parse_actions(lines, "ignore")
