"""Phrases whose words belong together, from counts kept as sorted streams.

Texts are cut into pieces at punctuation, and phrases never cross one.  Counting comes first:
a task adds up the phrases of some texts at a time, and phrases meet in parts that are dealt
by what they say, so a phrase that every text holds arrives as a few numbers.  What is frequent
enough is then kept in two orders, by its words from the first on and by its words from the last
on.  In the first a phrase comes right after its own beginnings, in the second after its own
endings.  One walk along each stream therefore knows the counts of all left and right parts, and
the two streams are merged into one table of phrases with both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.ranking import top_n_per_group
from clickwise.llm import wordhash
from clickwise.session import run_dir, work_dir

MOST_WORDS = 4
# A phrase counts from so many occurrences on.
LEAST_COUNT = 30
# A longer phrase with this share of a part's occurrences, in percent, makes the part superfluous.
COVERING = 80
UNKNOWN_LANGUAGE = "und"
# Bytes of text whose phrases are added up at once, and bytes of text for each part that phrases are dealt to.
BLOCK_BYTES, PART_BYTES = 8_000_000, 24_000_000

_KIND = np.zeros(256, dtype=np.uint8)  # 0: part of a word, 1: between words, 2: between pieces
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_STEPS = [np.uint64(0xD1342543DE82EF95 * (2 * i + 1) % (1 << 64) | 1) for i in range(MOST_WORDS)]


class _Groups:
    """Equal numbers brought together: one ``member`` of each group, every number's ``group``, and sums."""

    def __init__(self, keys: np.ndarray) -> None:
        self.order = np.argsort(keys)
        new = np.ones(len(keys), dtype=bool)
        new[1:] = keys[self.order[1:]] != keys[self.order[:-1]]
        self.starts = np.flatnonzero(new)
        self.member = self.order[self.starts]
        self.group = np.empty(len(keys), dtype=np.int64)
        self.group[self.order] = np.cumsum(new) - 1

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[self.order], self.starts) if len(values) else values


def _words(text: bytes) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Every word's number in the sorted list of different words, that list, and how many words its piece has from it on."""
    data = np.frombuffer(text, dtype=np.uint8)
    kind = _KIND[data]
    edges = np.diff(np.concatenate([[False], kind == 0, [False]]).astype(np.int8))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    offsets = np.zeros(len(begin) + 1, dtype=np.int32)
    np.cumsum(end - begin, out=offsets[1:])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[kind == 0])]
    encoded = pa.Array.from_buffers(pa.binary(), len(begin), buffers).dictionary_encode()
    piece = np.cumsum(kind == 2, dtype=np.int32)[begin]
    last = np.append(np.flatnonzero(piece[1:] != piece[:-1]), len(begin) - 1)
    left = np.repeat(last, np.diff(np.append(-1, last))) - np.arange(len(begin)) + 1
    in_order = pc.array_sort_indices(encoded.dictionary)
    number = np.empty(len(in_order), dtype=np.int64)
    number[in_order.to_numpy()] = np.arange(len(in_order))
    return number[encoded.indices.to_numpy()], encoded.dictionary.take(in_order), left


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers compressed by their first bytes, then their second bytes, and so on: high bytes hardly vary."""
    return pa.compress(np.ascontiguousarray(numbers.ravel().view(np.uint8).reshape(-1, numbers.itemsize).T), "zstd", asbytes=True)


def _unpack(packed: bytes, kind: np.dtype, count: int) -> np.ndarray:
    plain = pa.decompress(packed, count * kind.itemsize, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, dtype=np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def _counted(text: bytes, parts: int) -> Iterator[tuple[int, int, int, int, int, bytes, bytes, bytes]]:
    """``size, part, width, length, letters, words, codes, counts`` of the text's phrases.

    Codes number the part's own words in ``width`` bytes; ``length`` phrases are in the part,
    and its words take ``letters`` bytes.  Sorted words compress well.
    """
    ids, words, left = _words(text)
    if not len(ids):
        return
    ends = np.frombuffer(words.buffers()[1], dtype=np.int32)[words.offset : words.offset + len(words) + 1]
    hashes = wordhash.byte_ranges(np.frombuffer(words.buffers()[2], dtype=np.uint8), ends[:-1], ends[1:])
    known = np.array(words.to_pylist(), dtype=object)
    at, key = np.arange(len(ids)), ids
    for size in range(1, MOST_WORDS + 1):
        if size > 1:
            longer = left[at] >= size
            at, key = at[longer], groups.group[longer] * len(words) + ids[at[longer] + size - 1]
        if not len(at):
            return
        groups = _Groups(key)
        codes = ids[at[groups.member][:, None] + np.arange(size)]
        counts = np.diff(np.append(groups.starts, len(key))).astype(np.int32)
        part = wordhash.mix(sum(hashes[codes[:, j]] * _STEPS[j] for j in range(size))) % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
        for number in range(parts):
            chosen = order[cuts[number] : cuts[number + 1]]
            if len(chosen):
                own, local = np.unique(codes[chosen], return_inverse=True)
                local = local.reshape(-1, size).T.astype(np.uint16 if len(own) <= 1 << 16 else np.uint32)
                spelled = b" ".join(known[own])
                packed = pa.compress(spelled, "zstd", asbytes=True), _pack(local), _pack(counts[chosen])
                yield size, number, local.itemsize, len(chosen), len(spelled), *packed


def _blocks(texts: Iterator[bytes]) -> Iterator[bytes]:
    """Texts joined into blocks; a text that is longer than a block is cut between two pieces."""
    held, size = [], 0
    for text in texts:
        while len(text) > BLOCK_BYTES:
            marks = np.flatnonzero(_KIND[np.frombuffer(text, dtype=np.uint8)] == 2)
            cut = int(marks[max(np.searchsorted(marks, BLOCK_BYTES) - 1, 0)]) + 1 if len(marks) else len(text)
            yield text[:cut]
            text = text[cut:]
        held.append(text)
        size += len(text)
        if size > BLOCK_BYTES:
            yield b"\n".join(held)
            held, size = [], 0
    yield b"\n".join(held)


_PACKED = pa.schema(
    [("lang", pa.string()), *[(c, pa.int32()) for c in ("size", "part", "width", "length", "letters")], *[(c, pa.binary()) for c in ("words", "codes", "counts")]]
)
_COUNTED = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("n", pa.int64())])


def phrase_counts(df: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT) -> DataFrame:
    """``lang, words, n``: the phrases of up to ``MOST_WORDS`` words with ``least`` occurrences, and each language's words in all.

    The row without words holds the language's number of words.
    """
    rows = df.select(
        F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.col(f"`{text_col}`").cast("string").alias("text"),
    ).where("text != ''")
    parts = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0

        def packed() -> Iterator[pa.RecordBatch]:
            for lang, texts in held.items():
                for block in _blocks(iter(texts)):
                    found = [(lang, *row) for row in _counted(block.lower(), parts)]
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), _PACKED.types)], schema=_PACKED)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                held.setdefault(lang, []).append(text)
                size += len(text)
                if size > BLOCK_BYTES:
                    yield from packed()
                    held, size = {}, 0
        yield from packed()

    def merge(table: pa.Table) -> pa.Table:
        size, lang = table["size"][0].as_py(), table["lang"][0].as_py()
        words, codes, counts = [], [], []
        for width, length, letters, own, code, count in zip(*[table[c].to_pylist() for c in _PACKED.names[3:]]):
            counts.append(_unpack(count, np.dtype(np.int32), length))
            codes.append(_unpack(code, np.dtype(f"u{width}"), size * length).reshape(size, -1).astype(np.int32) + len(words))
            words += pa.decompress(own, letters, "zstd", asbytes=True).split(b" ")
        encoded = pa.array(words, pa.binary()).dictionary_encode()
        ids = encoded.indices.to_numpy()[np.concatenate(codes, axis=1)]
        key = ids[0].astype(np.int64)
        for column in ids[1:]:
            key = _Groups(key).group * len(encoded.dictionary) + column
        groups, counts = _Groups(key), np.concatenate(counts).astype(np.int64)
        sums = groups.sums(counts)
        often = np.flatnonzero(sums >= least)
        text = encoded.dictionary.cast(pa.string())
        phrases = text.take(pa.array(ids[:, groups.member[often]].T.ravel()))
        lists = pa.ListArray.from_arrays(np.arange(len(often) + 1, dtype=np.int32) * size, phrases)
        found = pa.table([pa.array([lang] * len(often), pa.string()), lists, pa.array(sums[often])], schema=_COUNTED)
        total = pa.table([[lang], pa.array([[]], _COUNTED.types[1]), [int(counts.sum())]], schema=_COUNTED)
        return pa.concat_tables([found, total]) if size == 1 else found

    packed = rows.mapInArrow(count, "lang string, size int, part int, width int, length int, letters int, words binary, codes binary, counts binary")
    merged = packed.groupBy("lang", "size", "part").applyInArrow(merge, "lang string, words array<string>, n bigint")
    # only the totals have more than one row
    return merged.groupBy("lang", "words").agg(F.sum("n").alias("n"))


def _with_parts(phrases: DataFrame, order, name: str) -> DataFrame:
    """Phrases with the counts of their first 1, 2, ... words in ``order``, as columns ``name1``, ``name2``, ...

    In order, the last phrase of d words before a longer one is its own beginning: whatever
    begins like a frequent phrase comes right after it, and all beginnings of a frequent phrase
    are frequent.  So each size's latest count is all that a walk along the stream must hold.
    Walks begin with the latest counts of the earlier parts of the stream.
    """
    work_dir(phrases.sparkSession)
    keyed = phrases.select("lang", order.alias("order"), F.size("words").alias("size"), "n")
    # a checkpoint keeps the parts of the stream as they are, also when a task runs again
    stream = keyed.repartitionByRange("lang", "order").sortWithinPartitions("lang", "order").checkpoint()
    depths = range(1, MOST_WORDS)
    latest = [F.max(F.when(F.col("size") == d, F.struct("lang", "order", "n")))["n"].alias(f"n{d}") for d in depths]
    begins: dict[int, list[int]] = {}
    so_far = [0 for _ in depths]
    ends = {row[0]: row[1:] for row in stream.groupBy(F.spark_partition_id()).agg(*latest).collect()}  # a row for each part
    for part in range(max(ends, default=-1) + 1):
        begins[part] = so_far
        so_far = [new or old for new, old in zip(ends.get(part, so_far), so_far)]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(begins.get(TaskContext.get().partitionId(), so_far))
        for batch in batches:
            size, n = (batch.column(i).to_numpy() for i in (2, 3))
            columns = []
            for i, depth in enumerate(depths):
                at = np.maximum.accumulate(np.where(size == depth, np.arange(len(n)), -1))
                counts = np.where(at >= 0, n[at], held[i])
                held[i] = int(counts[-1]) if len(counts) else held[i]
                columns.append(pa.array(counts, pa.int64(), mask=size <= depth))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], batch.column(3), *columns], names=["lang", "order", "n", *names])

    names = [f"{name}{d}" for d in depths]
    return stream.mapInArrow(walk, "lang string, order array<string>, n bigint, " + ", ".join(f"{c} bigint" for c in names))


def collocations(df: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``MOST_WORDS`` words by how seldom their parts occur without each other.

    A to Z are folded.  Cutting a phrase with ``a`` occurrences into parts with ``l`` and ``r``
    gives 2000000 * a / (l + r), rounded down; the lowest-scoring cut counts, the first of equal
    ones.  Phrases that mostly occur within a longer one are left out.  Ties go to more
    occurrences, then to the text's bytes.  ``n`` is the language's number of words.  Null
    languages are ``und``; null and empty texts have no words; other columns are ignored.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, "phrase_counts")
    phrase_counts(df, text_col, lang_col, least).write.parquet(path)
    counted = spark.read.parquet(path)
    phrases, totals = counted.where(F.size("words") > 0), counted.where(F.size("words") == 0)

    forward = _with_parts(phrases, F.col("words"), "l").withColumnRenamed("order", "words")
    backward = _with_parts(phrases, F.reverse("words"), "r").select("lang", F.reverse("order").alias("words"), *[f"r{d}" for d in range(1, MOST_WORDS)])
    both = forward.where(F.size("words") > 1).join(backward.hint("merge"), ["lang", "words"])
    part = lambda name, size: F.get(F.array(*[F.col(f"{name}{d}") for d in range(1, MOST_WORDS)]), size - 1)
    exact = lambda c: c.cast("decimal(20,0)")

    def cut(k):
        left, right = part("l", k), part("r", F.size("words") - k)
        score = F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * exact(F.col("n")), exact(left) + exact(right))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    cuts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut)
    path = run_dir(spark, "phrase_parts")
    whole = F.size("words") - 1
    both.select("lang", "words", F.col("n").alias("a"), F.array_min(cuts).alias("cut"), part("l", whole).alias("l"), part("r", whole).alias("r")).write.parquet(path)
    scored = spark.read.parquet(path)

    # a phrase within a much longer one is also within one that is a word longer
    often = lambda c: exact(F.col("a")) * 100 >= exact(F.col(c)) * COVERING
    inner = F.array(
        F.when(often("l"), F.slice("words", F.lit(1), F.size("words") - 1)), F.when(often("r"), F.slice("words", F.lit(2), F.size("words") - 1))
    )
    covered = scored.where(F.size("words") > 2).select("lang", F.explode(F.array_compact(inner)).alias("words")).distinct()
    kept = scored.join(covered, ["lang", "words"], "left_anti").select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"
    )
    best = top_n_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.join(totals.select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
