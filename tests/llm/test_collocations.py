"""Collocations against plain Python counts, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clickwise.llm import collocations as co

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def _expected(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    result = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {
            p[i : i + n] for p, b in candidates.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
            if 100 * b >= 80 * f[p[i : i + n]]
        }
        scored = []
        for p, a in candidates.items():
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return result


def _rows():
    rng = random.Random(9)
    phrases = ["New York", "the", "of the", "in spite of", "a", "once upon a time", "é漢", "x\x01y", "to be", "b"]
    rows = []
    for i in range(300):
        words = [rng.choice(phrases) for _ in range(rng.randint(0, 40))]
        rows.append((rng.choice(["en", "en", "de", None]), "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b"]) for w in words)))
    return [*rows, ("en", None), ("xx", ""), ("xx", " .. "), ("de", "of the " * 500), ("en", rows[0][1])]


@pytest.mark.parametrize("block", [100, 8_000_000])
def test_collocations_equal_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(co, "BLOCK_BYTES", block)
    monkeypatch.setattr(co, "PART_BYTES", 5000)
    rows = _rows()
    df = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(5)
    for least, top in ((3, 25), (30, 1000)):
        found = co.collocations(df, least=least, top=top)
        assert {tuple(r) for r in found.collect()} == _expected(rows, least, top)
    assert co.collocations(df.limit(0)).collect() == []
