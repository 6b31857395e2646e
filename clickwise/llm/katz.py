"""A Katz backoff model of word pairs, learned from a corpus and applied to it.

The probability of a word after another comes from the pair's Good-Turing discounted count;
a pair never seen falls back to the word's own probability, times a weight that gives the
words not seen after the first one exactly what the discounts left over.

Texts travel as blocks: the distinct words of some megabytes of text, and the texts as numbers
of these words.  A block asks the table partition that owns a word, or a first word's pairs,
once for each distinct word or pair, so no partition gets more than one request a block for
any of them.  The answers are counts, which compress well; the block makes them probabilities once
the discounts are known, which come from the counts of all pairs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm import wordhash
from clickwise.session import run_dir

# Counts up to this are discounted.
MOST_DISCOUNTED = 5
BLOCK_BYTES = 12_000_000
# Bytes of text for each partition of the tables.
PARTITION_BYTES = 16_000_000

# Bytes of its hash that tell a word apart from others after the same word.
_SECOND_BYTES = 6
_COUNT_BYTES = 5

_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def _planes(values: np.ndarray, width: int = 8) -> bytes:
    """The lowest ``width`` bytes of numbers, all first bytes first: small numbers compress well so."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]).tobytes()


def _from_planes(data: bytes, width: int = 8) -> np.ndarray:
    values = np.zeros((len(data) // width, 8), dtype=np.uint8)
    values[:, :width] = np.frombuffer(data, dtype=np.uint8).reshape(width, -1).T
    return values.view("<i8").ravel()


def _falls(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Numbers that fall from each start on, as first value and steps down."""
    steps = np.append(0, values[:-1]) - values
    steps[starts] = values[starts]
    return steps


def _from_falls(steps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    starts = np.cumsum(sizes) - sizes
    signed = -steps
    signed[starts] = steps[starts]
    sums = np.cumsum(signed)
    return sums - np.repeat(sums[starts] - steps[starts], sizes)


def _partition(hashes: np.ndarray, partitions: int) -> np.ndarray:
    return (hashes % np.uint64(partitions)).astype(np.int64)


@dataclass
class _Block:
    """Texts as numbers of distinct words; one of these is the start before each text."""

    words: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray
    train: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table) -> _Block:
        row = {name: rows[name][0].as_py() for name in ("words", "tokens", "sizes", "train")}
        kinds = {"words": np.uint64, "sizes": np.int32, "train": np.bool_}
        arrays = {name: np.frombuffer(row[name], dtype=kind) for name, kind in kinds.items()}
        return cls(tokens=_from_planes(row["tokens"], 4), **arrays)

    def by_count(self, own: np.ndarray) -> tuple[_Block, np.ndarray]:
        """The same texts with words numbered by falling count, and the counts."""
        order = np.lexsort((self.words, -own))
        number = np.empty(len(order), dtype=np.int64)
        number[order] = np.arange(len(order))
        return _Block(self.words[order], number[self.tokens], self.sizes, self.train), own[order]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct pairs as first and second word, which pair each token ends, and the pairs' training counts."""
        first = np.append(0, self.tokens[:-1])
        first[np.cumsum(self.sizes) - self.sizes] = np.flatnonzero(self.words == _START)[0]
        pairs, which = np.unique(first * len(self.words) + self.tokens, return_inverse=True)
        counts = np.bincount(which, weights=np.repeat(self.train, self.sizes), minlength=len(pairs)).astype(np.int64)
        return pairs // len(self.words), pairs % len(self.words), which, counts


def _make_block(tokens: list[np.ndarray], sizes: list[np.ndarray], ids: list[int | None], train: list[np.ndarray]) -> dict:
    distinct, which, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")  # frequent words get small numbers
    number = np.empty(len(order), dtype=np.int32)
    number[order] = np.arange(1, len(order) + 1)
    return {
        "ids": ids,
        "words": np.append(_START, distinct[order]).tobytes(),
        "tokens": _planes(number[which], 4),
        "sizes": np.concatenate(sizes).astype(np.int32).tobytes(),
        "train": np.concatenate(train).astype(np.bool_).tobytes(),
    }


def count_of_counts(counts: np.ndarray) -> np.ndarray:
    """How many pairs were seen once, twice and so on, up to one more than ``MOST_DISCOUNTED``."""
    return np.bincount(np.minimum(counts, MOST_DISCOUNTED + 2), minlength=MOST_DISCOUNTED + 3)[1:-1]


def discounts(found: np.ndarray) -> np.ndarray:
    """What is left of one occurrence of a pair seen 1, 2, ... times, up to ``MOST_DISCOUNTED``.

    ``found`` is the :func:`count_of_counts` of all pairs.  Good-Turing estimates hold if they rise
    with the count and lie between 0 and 1.  Else they come from a straight line through the
    logarithms of ``found``; where none falls steeply enough, half an occurrence is taken off.
    """
    r = np.arange(1.0, len(found) + 1)

    def estimate(of: np.ndarray) -> np.ndarray | None:
        with np.errstate(divide="ignore", invalid="ignore"):
            beyond = r[-1] * of[-1] / of[0]
            left = (r[1:] * of[1:] / (r[:-1] * of[:-1]) - beyond) / (1 - beyond)
        return left if np.all((left > 0) & (left < 1)) and np.all(np.diff(left) > 0) else None

    left, some = estimate(np.asarray(found, dtype=float)), np.asarray(found) > 0
    if left is None and some.sum() > 1:
        slope = np.polyfit(np.log(r[some]), np.log(np.asarray(found)[some]), 1)[0]
        left = estimate(r**slope)
    return (r[:-1] - 0.5) / r[:-1] if left is None else left


def context_sums(context: np.ndarray, counts: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What all distinct pairs of each first word add up to.

    ``context`` numbers the pairs' first words without gaps, ``counts`` may be 0, and ``own`` is the
    second word's own probability.  Returns for each context the occurrences that its pairs share; what
    an unseen word's own probability is divided by; and the occurrences of pairs seen once, twice and so on.
    """
    k = MOST_DISCOUNTED
    total = np.bincount(context, weights=counts)
    rare = np.bincount(context * (k + 2) + np.minimum(counts, k + 1), weights=counts, minlength=len(total) * (k + 2))
    rare = rare.reshape(-1, k + 2)[:, 1 : k + 1].astype(np.int64)
    # Without any discount one more occurrence is assumed, and left to the unseen words.
    space = np.maximum(total + ((rare.sum(axis=1) == 0) & (total > 0)), 1).astype(np.int64)
    unseen = 1 - np.minimum(np.bincount(context, weights=np.where(counts > 0, own, 0.0)), 1 - 1e-12)
    return space, np.where(total > 0, unseen * space, 1.0), rare


def pair_terms(
    context: np.ndarray, counts: np.ndarray, own: np.ndarray, sums: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What is known of each distinct pair's probability before the discounts are.

    ``sums`` are the :func:`context_sums`, whose parameters the others are; without them, these pairs
    are all there are.  Returns log10 probabilities without discounts; what each still needs (0: the
    context's backoff, 1 and more: the discount of that count, one above the last: nothing); and for
    each context the occurrences of its pairs seen once, twice and so on.
    """
    most = MOST_DISCOUNTED + 1
    space, share, rare = context_sums(context, counts, own) if sums is None else sums
    whole = rare.sum(axis=1) == 0
    needs = np.where(counts > 0, np.minimum(counts, most), np.where(whole[context], most, 0))
    return np.log10(np.where(counts > 0, counts / space[context], own / share[context])), needs, rare


def _pack_answer(context: np.ndarray, counts: np.ndarray, sums: tuple[np.ndarray, np.ndarray, np.ndarray]) -> dict:
    """Pairs' counts, and of their contexts' sums what these pairs need: most only the first."""
    space, share, rare = sums
    backed = np.unique(context[counts == 0])
    return {
        "data": _planes(counts, _COUNT_BYTES),
        "space": _planes(space, _COUNT_BYTES),
        "share": _planes(share[backed].astype(np.float32).view(np.uint32), 4),
        "rare": _planes(rare[backed].T.ravel(), _COUNT_BYTES),
    }


def _read_answer(context: np.ndarray, answer: dict) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    counts, space = _from_planes(answer["data"], _COUNT_BYTES), _from_planes(answer["space"], _COUNT_BYTES)
    backed = np.unique(context[counts == 0])
    share, rare = np.ones(len(space)), np.zeros((len(space), MOST_DISCOUNTED), dtype=np.int64)
    share[backed] = _from_planes(answer["share"], 4).astype(np.uint32).view(np.float32)
    rare[backed] = _from_planes(answer["rare"], _COUNT_BYTES).reshape(MOST_DISCOUNTED, -1).T
    return counts, (space, share, rare)


def finish_terms(logs: np.ndarray, needs: np.ndarray, rare: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Log10 probabilities from :func:`pair_terms` and the :func:`discounts`; ``rare`` has a row for each pair that needs 0."""
    logs = logs + np.log10(np.concatenate([[1.0], left, [1.0]]))[needs]
    logs[needs == 0] += np.log10(rare @ (1 - left))
    return logs


def score_texts(df: DataFrame, is_train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id>, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every text.

    The model learns from the rows of ``is_train``.  Tokens are the words, A to Z in lower case, and
    one end for each text; null texts have only the end.  ``base_score`` adds one to all counts
    of single words, and so leaves room for one unknown word; ``score`` is the pair model's.  Both
    are log10 probabilities of the whole text.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "katz")
    source = df.select(
        F.col(f"`{id_col}`").cast("bigint").alias("id"),
        F.col(f"`{text_col}`").cast("string").alias("text"),
        F.coalesce(is_train, F.lit(True)).alias("train"),
    )
    total = source.agg(F.coalesce(F.sum(F.octet_length("text").cast("bigint")), F.lit(0))).first()[0]
    partitions = 1 + total // PARTITION_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [("ids", pa.list_(pa.int64()))] + [(name, pa.binary()) for name in ("words", "tokens", "sizes", "train")]
        parts, held = ([], [], [], []), 0
        for batch in batches:
            train = batch.column(2).to_numpy(zero_copy_only=False)
            for texts in wordhash.slices(batch.column(1)):
                mine, words = slice(texts.first, texts.first + len(texts)), texts.words(lower=True)
                parts[0].append(np.insert(words.hashes, words.offsets[1:], _END))
                parts[1].append(np.diff(words.offsets) + 1)
                parts[2].extend(batch.column(0)[mine].to_pylist())
                parts[3].append(train[mine])
                held += len(texts.data)
                if held >= BLOCK_BYTES:
                    yield from pa.Table.from_pylist([_make_block(*parts)], schema=pa.schema(types)).to_batches()
                    parts, held = ([], [], [], []), 0
        if parts[0]:
            yield from pa.Table.from_pylist([_make_block(*parts)], schema=pa.schema(types)).to_batches()

    columns = "ids array<long>, words binary, tokens binary, sizes binary, train binary"
    blocks = source.mapInArrow(cut, columns).withColumn("block", F.monotonically_increasing_id())
    blocks.write.option("compression", "zstd").parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = _Block.read(pa.Table.from_batches([batch.slice(i, 1)]))
                weights = np.repeat(block.train, block.sizes)
                counts = np.bincount(block.tokens, weights=weights, minlength=len(block.words)).astype(np.int64)
                owner = _partition(block.words, partitions)
                rows = []
                for p in range(partitions):
                    mine = np.flatnonzero(owner == p)
                    rows.append({"part": p, "block": batch["block"][i].as_py(), "words": block.words[mine].tobytes(), "counts": _planes(counts[mine])})
                types = [("part", pa.int64()), ("block", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())]
                yield from pa.Table.from_pylist(rows, schema=pa.schema(types)).to_batches()

    answer = [("part", pa.int64()), ("block", pa.int64()), ("kind", pa.int32()), ("data", pa.binary()), ("types", pa.int64()), ("tokens", pa.int64())]
    answer_types = "part long, block long, kind int, data binary, types long, tokens long"

    def count_words(group: pa.Table) -> pa.Table:
        asked = [np.frombuffer(x, dtype=np.uint64) for x in group["words"].to_pylist()]
        counts = np.concatenate([_from_planes(x) for x in group["counts"].to_pylist()])
        _, which = np.unique(np.concatenate(asked), return_inverse=True)
        sums = np.bincount(which, weights=counts).astype(np.int64)
        edges = np.append(0, np.cumsum([len(x) for x in asked]))
        part = group["part"][0].as_py()
        rows = [{"part": part, "types": int((sums > 0).sum()), "tokens": int(sums.sum())}]
        for block, a, b in zip(group["block"].to_pylist(), edges[:-1], edges[1:], strict=True):
            rows.append({"part": part, "block": block, "kind": 0, "data": _planes(sums[which[a:b]])})
        return pa.Table.from_pylist(rows, schema=pa.schema(answer))

    asked = blocks.mapInArrow(ask_words, "part long, block long, words binary, counts binary")
    asked.groupBy("part").applyInArrow(count_words, answer_types).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    types, tokens = words.agg(F.coalesce(F.sum("types"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    space = tokens + types + 1
    words = words.where("block IS NOT NULL")

    def word_counts(block: _Block, answers: pa.Table) -> np.ndarray:
        counts, owner = np.zeros(len(block.words), dtype=np.int64), _partition(block.words, partitions)
        for part, kind, data in zip(*(answers[c].to_pylist() for c in ("part", "kind", "data")), strict=True):
            if kind == 0:
                counts[owner == part] = _from_planes(data)
        return counts

    pair_answer = [*answer[:4], *[(c, pa.binary()) for c in ("space", "share", "rare")], ("found", pa.list_(pa.int64()))]
    pair_types = [("part", pa.int64()), ("block", pa.int64()), *[(c, pa.binary()) for c in ("first", "sizes", "second", "own", "counts")]]

    def ask_pairs(rows: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.Table.from_pylist([], schema=pa.schema(pair_types))
        block = _Block.read(rows)
        block, own = block.by_count(word_counts(block, answers))
        first, second, _, counts = block.pairs()
        owner = _partition(block.words, partitions)[first]
        asked = []
        for p in range(partitions):
            mine = np.flatnonzero(owner == p)
            if len(mine):
                new = np.flatnonzero(np.append(True, first[mine][1:] != first[mine][:-1]))
                asked.append(
                    {
                        "part": p,
                        "block": rows["block"][0].as_py(),
                        "first": block.words[first[mine][new]].tobytes(),
                        "sizes": _planes(np.diff(np.append(new, len(mine)))),
                        "second": _planes(block.words[second[mine]], _SECOND_BYTES),
                        "own": _planes(_falls(own[second[mine]], new)),
                        "counts": _planes(counts[mine]),
                    }
                )
        return pa.Table.from_pylist(asked, schema=pa.schema(pair_types))

    def evaluate_pairs(group: pa.Table) -> pa.Table:
        column = lambda name, read: [read(x) for x in group[name].to_pylist()]
        hashes = lambda data: np.frombuffer(data, dtype=np.uint64)
        sizes = np.concatenate(column("sizes", _from_planes))
        firsts = column("first", hashes)
        _, contexts = np.unique(np.concatenate(firsts), return_inverse=True)
        context = np.repeat(contexts, sizes)
        second = np.concatenate(column("second", lambda data: _from_planes(data, _SECOND_BYTES)))
        own = _from_falls(np.concatenate(column("own", _from_planes)), sizes)
        counts = column("counts", _from_planes)
        edges = np.append(0, np.cumsum([len(x) for x in counts]))
        order = np.lexsort((second, context))
        new = np.append(True, (np.diff(context[order]) != 0) | (second[order][1:] != second[order][:-1]))
        which = np.empty(len(order), dtype=np.int64)
        which[order] = np.cumsum(new) - 1
        sums = np.bincount(which, weights=np.concatenate(counts)).astype(np.int64)
        of_contexts = context_sums(context[order][new], sums, (own[order][new] + 1) / space)
        rows = [{"part": group["part"][0].as_py(), "found": count_of_counts(sums)}]
        begin = np.append(0, np.cumsum([len(x) for x in firsts]))
        for i, block in enumerate(group["block"].to_pylist()):
            asked, mine = slice(*begin[i : i + 2]), slice(*edges[i : i + 2])
            local = np.repeat(np.arange(len(firsts[i])), sizes[asked])
            data = _pack_answer(local, sums[which[mine]], tuple(x[contexts[asked]] for x in of_contexts))
            rows.append({"part": rows[0]["part"], "block": block, "kind": 1, **data})
        return pa.Table.from_pylist(rows, schema=pa.schema(pair_answer))

    def add_up(rows: pa.Table, answers: pa.Table) -> pa.Table:
        names = ["id", "train", "n_tokens", "n_known", "base_score", "score"]
        if not len(rows):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())], names=names)
        block = _Block.read(rows)
        block, own = block.by_count(word_counts(block, answers))
        first, second, which, _ = block.pairs()
        owner, logs = _partition(block.words, partitions)[first], np.zeros(len(first))
        for answer in answers.filter(pc.equal(answers["kind"], 1)).to_pylist():
            mine = np.flatnonzero(owner == answer["part"])
            context = np.cumsum(np.append(False, first[mine][1:] != first[mine][:-1]))
            counts, sums = _read_answer(context, answer)
            known, needs, rare = pair_terms(context, counts, (own[second[mine]] + 1) / space, sums)
            logs[mine] = finish_terms(known, needs, rare[context[needs == 0]], left)
        begin = np.cumsum(block.sizes) - block.sizes  # every text has its end, so none is empty
        add = lambda values: np.add.reduceat(values, begin)
        ids = rows["ids"][0].values
        base = np.log10((own + 1) / space)[block.tokens]
        return pa.table([ids, pa.array(block.train), pa.array(block.sizes, pa.int64()), add((own > 0)[block.tokens].astype(np.int64)), add(base), add(logs[which])], names=names)

    asked = blocks.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(
        ask_pairs, "part long, block long, first binary, sizes binary, second binary, own binary, counts binary"
    )
    pair_answer_types = "part long, block long, kind int, data binary, space binary, share binary, rare binary, found array<long>"
    pairs = asked.groupBy("part").applyInArrow(evaluate_pairs, pair_answer_types)
    pairs.write.option("compression", "zstd").parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    found = pairs.agg(*[F.coalesce(F.sum(F.get("found", F.lit(i))), F.lit(0)) for i in range(MOST_DISCOUNTED + 1)]).first()
    left = discounts(np.array(found))
    answers = words.drop("types", "tokens").unionByName(pairs.where("block IS NOT NULL").drop("found"), allowMissingColumns=True)
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up, "id long, train boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        F.col("id").alias(id_col),
        (~F.col("train")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
