"""Counts over whole texts that quality rules judge, computed per Arrow batch with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm import wordhash

COUNTS = (
    "n_words",
    "word_chars",  # code points inside words
    "n_symbols",  # characters of #*$%&|<>
    "n_marks",  # characters of .,;:!?
    "n_capitals",  # A to Z
    "n_lines",  # lines with a word
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words inside a 5-word window that the text holds twice or more
)
REPEAT_WINDOW = 5


def _flags(characters: str) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(characters.encode())] = True
    return flags


_SYMBOLS, _MARKS, _CAPITALS = _flags("#*$%&|<>"), _flags(".,;:!?"), _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _totals(flags: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many flags are set in each range."""
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[end] - sums[begin]


def _repeated(keys: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its group holds it twice or more, and whether it came earlier in the group."""
    both = wordhash.mix(keys + wordhash.mix(group.astype(np.uint64)))
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    repeated, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    repeated[order[1:]] = same
    repeated[order[:-1]] |= same
    return repeated, later


def count(texts: wordhash.Texts) -> dict[str, np.ndarray]:
    """The counts of every text."""
    data, edges = texts.data, texts.offsets
    begin, end = edges[:-1], edges[1:]
    words = texts.words()
    width, of = np.diff(words.offsets), words.text_of()

    space = wordhash.is_space(data)
    lines = np.union1d(np.flatnonzero(data == 10) + 1, begin)
    lines = lines[lines < len(data)]
    line_end = np.append(lines[1:], len(data))
    # the newline itself is no part of its line
    line_end = line_end - ((line_end > lines) & (data[line_end - 1] == 10)) if len(lines) else line_end
    with_word = _totals(~space, lines, line_end) > 0
    lines, line_end = lines[with_word], line_end[with_word]
    line_of = np.searchsorted(end, lines, side="right")
    _, later = _repeated(wordhash.byte_ranges(data, lines, line_end), line_of)

    windows = wordhash.word_windows(words.hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(wordhash.whole_windows(words.offsets, REPEAT_WINDOW, len(windows)))
    repeated, _ = _repeated(windows[starts], of[starts])
    covered = wordhash.covered(starts[repeated], REPEAT_WINDOW, len(words.hashes))

    n = len(texts)
    return {
        "n_words": width,
        "word_chars": _totals(~space & ((data & 0xC0) != 0x80), begin, end),
        "n_symbols": _totals(_SYMBOLS[data], begin, end),
        "n_marks": _totals(_MARKS[data], begin, end),
        "n_capitals": _totals(_CAPITALS[data], begin, end),
        "n_lines": np.bincount(line_of, minlength=n),
        "n_dup_lines": np.bincount(line_of[later], minlength=n),
        "n_repeat_words": np.bincount(of[covered], minlength=n),
    }


def with_counts(df: DataFrame, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """``df`` with ``COUNTS`` as longs, and without its text unless told to keep it.

    A null text counts as empty.  Columns of ``df`` that bear the name of a count are replaced.
    """
    rest = [c for c in df.columns if (keep_text or c != text_col) and c not in COUNTS]
    source = df.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text_col}`").cast("string").alias("_text"))
    types = source.drop("_text").withColumns({name: F.lit(0).cast("bigint") for name in COUNTS}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = batch.select(rest)
            for texts in wordhash.slices(batch.column(len(rest))):
                counts = count(texts)
                arrays = [pa.array(counts[name], pa.int64()) for name in COUNTS]
                part = keep.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, *arrays], names=[*rest, *COUNTS])

    return source.mapInArrow(run, types)
