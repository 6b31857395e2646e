"""The trie of conversation beginnings against one built in plain Python, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clickwise.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def _expected(rows, more=()):
    turns = {}
    for conv, turn, role, text in rows:
        turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: [t[2:] for t in sorted(found)] for conv, found in turns.items()} | {conv: [] for conv in more}
    members, ends = {}, {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
        ends.setdefault(tuple(path), []).append(conv)
    children = {node: 0 for node in members}
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest())
        for node, convs in members.items()
    )


def _found(df):
    return sorted(tuple(-1 if v is None else v for v in row) for row in df.collect())


@pytest.mark.parametrize("band", [2, 3, 32])
def test_trie_equals_one_built_in_python(spark, monkeypatch, band):
    monkeypatch.setattr(trie, "BAND", band)
    monkeypatch.setattr(trie, "ID_RANGE", 7)
    rng = random.Random(6)
    rows = []
    for conv in range(90):
        for turn in range(rng.randint(1, 4) if conv % 9 else 11):
            rows.append((conv * 3, turn if turn else None, rng.choice(["user", "user", None]), rng.choice(["hi", "hi", "hé😀", "", None])))
    rows += [(conv, turn, "user", "same") for conv in range(1000, 1060) for turn in range(5)]
    rows += rows[:4]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    more = spark.createDataFrame([(5000,), (5001,), (5001,), (0,)], "conv_id long")
    assert _found(trie.prefix_trie(df)) == _expected(rows)
    if band == 2:
        assert _found(trie.prefix_trie(df, more)) == _expected(rows, {5000, 5001})


def test_empty_table_and_rows_without_conversation(spark):
    df = spark.createDataFrame([(None, 1, "user", "lost", "")], SCHEMA)
    assert trie.prefix_trie(df).collect() == []
    assert trie.prefix_trie(df.limit(0)).collect() == []
    top = trie.prefix_trie(df, df.select(F.lit(4).alias("conv_id"))).collect()
    assert [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves) for r in top] == [(4, 0, None, 1, 0, 1)]
