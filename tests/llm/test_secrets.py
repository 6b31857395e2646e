"""Credentials by pattern against plain regular expressions, and inferred formats on held-out ones.

Every credential here is made up for the tests.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from clickwise.llm import secrets

PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def _expected(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in pattern.finditer(text):
            if len(m.group(2 if kind == "assign" else 0)) >= LEAST[kind]:
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def _random(rng, alphabet: str, n: int) -> str:
    return "".join(rng.choice(alphabet) for _ in range(n))


def test_patterns_equal_regular_expressions(spark):
    rng = random.Random(2)
    pieces = ["password", "Token", "API_KEY", "toKen", "ſecret", "=", ":", " ", '"', "'", "é", "漢😀", "abc", "AKIA", "AKIA" * 6, "AB12" * 4]
    pieces += ["0123456789abcdef" * 2, "passwd: token = abcdefg", "secret=short", "\n", "x"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 30))) for _ in range(400)]
    texts += [None, "", "a" * 23 + "A" + "a" * 24, "é" * 5000 + " token=" + "k" * 9000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"row": F.lit(1), "secrets": F.lit(2)})
    found = secrets.find_secrets(df)
    assert sorted(found.columns) == ["doc_id", "row", "secrets"]
    for row in found.collect():
        base = [tuple(s) for s in row.secrets if s.kind in PATTERNS]
        assert base == _expected(texts[row.doc_id] or ""), texts[row.doc_id]
    assert secrets.find_secrets(df.limit(0)).collect() == []


def test_formats_are_recognised_without_their_keyword(spark):
    rng = random.Random(7)
    upper, hexadecimal = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "0123456789abcdef"
    word = lambda: _random(rng, "etaoinshrdlu", rng.randint(2, 9))
    rows, hidden = [], {}
    for i in range(900):
        words = [word() for _ in range(12)]
        words[3] = _random(rng, "0123456789", 16)
        words[5] = "-".join(word() for _ in range(6))
        if i % 3 == 0:
            words[8] = f"password={_random(rng, hexadecimal, 18)} AKIA{_random(rng, upper, 16)}"
        if i % 9 == 1:
            words[8] = hidden[i] = _random(rng, hexadecimal, 18) if i % 2 else "ASIA" + _random(rng, upper, 16)
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    inferred = {}
    for row in secrets.find_secrets(df).collect():
        text = rows[row.doc_id][1]
        inferred |= {row.doc_id: text[s.begin : s.end] for s in row.secrets if s.kind.endswith("_like")}
    right = sum(inferred.get(i) == token for i, token in hidden.items())
    assert right >= 0.9 * len(hidden)
    assert len(inferred) - right <= 0.01 * len(rows)


def test_states_merge_into_one_chain():
    rng = random.Random(1)
    automaton = secrets.Automaton(_random(rng, "0123456789abcdef", 18).encode() for _ in range(1000))
    states, layer = 0, {id(automaton.root): automaton.root}
    while layer:
        states += len(layer)
        layer = {id(s): s for state in layer.values() for s in state.next.values()}
    assert states <= 2 * 19
    assert automaton.score(b"0a1b2c3d4e5f607182") > automaton.score(b"0a1b2c3d4e5f60718") + 3
