"""Joins texts whose sets of word n-grams are similar, and names the groups they form.

All sets keep their n-grams in one global order, that of the hashes.  Equal sets are one
node.  Two similar sets differ in few n-grams, so if the order is cut into more slices than
that, at least one slice is the same in both: only sets that share a whole slice can be
linked.  N-grams of very many texts are left out of all slices, which takes no difference
away and keeps a common notice from tying strangers together.  The sets that hang together by shared slices are stored in a prefix tree, in which
all sets with the same beginning are compared with a query at once, and a subtree is
left when its sets differ too much already or are too short or too long to match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm import wordhash
from clickwise.llm.components import components
from clickwise.session import run_dir

WORDS = 3
SIMILARITY = 90  # per cent of the union
# Sets compared in one task; larger groups are compared block by block.
BLOCK_SETS = 400
# N-grams in more than this share of the texts are left out of the slices.  There can't be more
# of them than n-grams per text divided by it, so every task can hold them.
COMMON_SHARE = 0.001
# Slices compared in one task.
BUCKET_SLICES = 2_000_000
# Bytes kept of a slice's hash.  Only slices of one bucket are compared, so one in a million meets a
# stranger, which costs a comparison and changes no result.
SLICE_BYTES = 5
# Bits of the map of texts that share slices with others: 8 MB at most.
MAP_BITS = 1 << 26

_SHORT = np.uint64(0xA0761D6478BD642F)


def _sizes(percent: int) -> np.ndarray:
    """Where size classes begin: similar sets lie in the same class or in neighbouring ones."""
    begin = [1]
    while begin[-1] < 1 << 40:
        begin.append(max(begin[-1] + 1, -(-begin[-1] * 100 // percent)))
    return np.array(begin, dtype=np.int64)


def ngram_sets(texts: wordhash.Texts, words: int) -> list[np.ndarray]:
    """Each text's distinct word n-grams in global order; a shorter text is one n-gram."""
    found = texts.words(lower=True)
    grams = wordhash.word_windows(found.hashes, words)
    sets = []
    for begin, end in zip(found.offsets[:-1].tolist(), found.offsets[1:].tolist(), strict=True):
        if end - begin >= words:
            sets.append(np.unique(grams[begin : end - words + 1]))
        elif end > begin:
            sets.append(wordhash.word_windows(found.hashes[begin:end], end - begin) ^ _SHORT)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def _common(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that may be common, seen from one batch of texts, and how many of its texts hold them."""
    sets = [s for part in wordhash.slices(texts) for s in ngram_sets(part, words)]
    grams, count = np.unique(np.concatenate(sets), return_counts=True)
    often = count > max(1, COMMON_SHARE * len(sets))
    return grams[often], count[often]


def _slices(grams: np.ndarray, size_class: int, most_changes: int, percent: int) -> np.ndarray:
    """Hashes of the set's slices under the rules of one size class."""
    # A slice holds this many n-grams on average, at least; so many slices may be empty.
    mean = percent * percent / (100 * (100 - percent))
    spare = 2 + int(2.5 * most_changes * math.exp(-mean))
    parts = most_changes + 1 + spare
    part = ((grams >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, dtype=np.int64)
    sums = np.add.reduceat(wordhash.mix(grams), starts) if len(part) else np.zeros(0, dtype=np.uint64)
    if len(starts) + spare < parts:  # too many are empty: they count as slices too
        filled = np.zeros(parts, dtype=np.uint64)
        filled[part[starts].astype(np.int64)] = sums
        sums, numbers = filled, np.arange(parts, dtype=np.uint64)
    else:
        numbers = part[starts]
    return wordhash.mix(sums + wordhash.mix((numbers << np.uint64(16)) + np.uint64(size_class)))


def _describe(grams: np.ndarray, sizes: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Hashes of which two similar, different sets share at least one."""
    own = int(np.searchsorted(sizes, len(grams), side="right")) - 1
    if len(common):
        grams = grams[common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] != grams]
    found = []
    for size_class in (own - 1, own):
        if size_class >= 0:
            # the smaller of two similar sets is in this class
            most = int(sizes[size_class + 1] - 1) * (100 - percent) // percent
            if most:
                found.append(_slices(grams, size_class, most, percent))
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    flat = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.uint64)
    return pa.ListArray.from_arrays(offsets, pa.array(flat.view(np.int64), pa.int64()))


def _to_smallest(ids: np.ndarray, slices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct links from each id to the smallest one that shares a slice with it."""
    if not len(ids):
        return ids, ids
    order = np.lexsort((ids, slices))
    ids, slices = ids[order], slices[order]
    starts = np.flatnonzero(np.append(True, slices[1:] != slices[:-1]))
    least = np.repeat(ids[starts], np.diff(np.append(starts, len(ids))))
    links = np.unique(np.stack([ids, least])[:, ids != least], axis=1)
    return links[0], links[1]


def _items(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which sets hold each item, and its weight.

    N-grams that lie in the same sets always count together, so they are one item.  Items
    in many sets come first, which makes long common beginnings.
    """
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    mark = wordhash.mix(np.arange(1, len(sets) + 1, dtype=np.uint64))
    pattern, holders = np.zeros(len(grams), dtype=np.uint64), np.bincount(column, minlength=len(grams))
    np.add.at(pattern, column, mark[row])
    _, first, item, weight = np.unique(pattern, return_index=True, return_inverse=True, return_counts=True)
    order = np.lexsort((pattern[first], -holders[first]))
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    holds = np.zeros((len(sets), len(order)), dtype=bool)
    holds[row, place[item[column]]] = True
    return holds, weight[order]


def _tree(holds: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The prefix tree's levels, each as (item, parent) of its nodes, and the node where each set ends."""
    members = [np.flatnonzero(row) for row in holds]
    levels: list[np.ndarray] = []
    ends = np.zeros((len(members), 2), dtype=np.int64)
    at = np.zeros(len(members), dtype=np.int64)
    alive = np.arange(len(members))
    depth = 0
    while len(alive):
        item = np.array([members[i][depth] for i in alive])
        nodes, node = np.unique(np.stack([at[alive], item]), axis=1, return_inverse=True)
        levels.append(nodes)
        at[alive] = node.ravel()
        depth += 1
        done = np.array([len(members[i]) == depth for i in alive])
        ends[alive[done], 0], ends[alive[done], 1] = depth - 1, at[alive[done]]
        alive = alive[~done]
    return levels, ends


def links(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sets whose intersection is at least ``percent`` of their union, as two index arrays."""
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        linked = 100 * common >= percent * (len(sets[0]) + len(sets[1]) - common)
        return np.zeros(int(linked), dtype=np.int64), np.ones(int(linked), dtype=np.int64)
    holds, weight = _items(sets)
    size = np.array([len(s) for s in sets])
    upto = np.cumsum(holds * weight, axis=1)
    levels, ends = _tree(holds)
    by_level = [np.flatnonzero(ends[:, 0] == depth) for depth in range(len(levels))]
    # the shortest and longest set that goes on below each node
    bounds = [(np.full(n.shape[1], np.iinfo(np.int64).max), np.zeros(n.shape[1], dtype=np.int64)) for n in levels]
    for depth in range(len(levels) - 1, -1, -1):
        least, most = bounds[depth]
        done = by_level[depth]
        np.minimum.at(least, ends[done, 1], size[done])
        np.maximum.at(most, ends[done, 1], size[done])
        if depth:
            np.minimum.at(bounds[depth - 1][0], levels[depth][0], least)
            np.maximum.at(bounds[depth - 1][1], levels[depth][0], most)
    pairs = []
    for first in range(0, len(sets), 64):
        queries = np.arange(first, min(first + 64, len(sets)))
        query, node = queries, np.zeros(len(queries), dtype=np.int64)
        common = length = np.zeros(len(queries), dtype=np.int64)
        for depth, (parent, item) in enumerate(levels):
            # children of a parent lie together, for nodes are sorted by parent
            begin, end = np.searchsorted(parent, node), np.searchsorted(parent, node, side="right")
            count = end - begin
            if depth == 0:
                begin, count = np.zeros_like(begin), np.full_like(count, len(parent))
            again = np.repeat(np.arange(len(query)), count)
            child = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + begin[again]
            query, common, length = query[again], common[again], length[again]
            common = common + np.where(holds[query, item[child]], weight[item[child]], 0)
            length = length + weight[item[child]]
            least, most = bounds[depth][0][child], bounds[depth][1][child]
            passed = upto[query, item[child]]
            reach = common + np.minimum(size[query] - passed, most - length)
            union = np.maximum(size[query] + np.maximum(least, length) - reach, np.maximum(size[query], least))
            near = 100 * reach >= percent * union
            query, node, common, length = query[near], child[near], common[near], length[near]
            if not len(query):
                break
            done = by_level[depth]
            if len(done):
                done = done[np.argsort(ends[done, 1], kind="stable")]
                low = np.searchsorted(ends[done, 1], node)
                high = np.searchsorted(ends[done, 1], node, side="right")
                which = np.repeat(np.arange(len(node)), high - low)
                other = done[np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[which]]
                q, c = query[which], common[which]
                linked = (100 * c >= percent * (size[q] + size[other] - c)) & (q < other)
                pairs.append(np.stack([q[linked], other[linked]]))
    found = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), dtype=np.int64)
    return found[0], found[1]


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest member of each set's group under the given links."""
    label = np.arange(n)
    while True:
        least = label.copy()
        np.minimum.at(least, a, label[b])
        np.minimum.at(least, b, label[a])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _pack(numbers: np.ndarray, slices: np.ndarray) -> tuple[bytes, bytes]:
    """One bucket's slices and the sets that have them, sorted by set, in bytes that compress well.

    Differences of sorted numbers are small, so with equal places together most bytes are zero.
    """
    steps = np.diff(numbers, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8)
    return steps.T.tobytes(), slices.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SLICE_BYTES].tobytes()


def _unpack(numbers: bytes, slices: bytes) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`_pack` was given, of each slice the last ``SLICE_BYTES`` bytes."""
    steps = np.ascontiguousarray(np.frombuffer(numbers, dtype=np.uint8).reshape(8, -1).T)
    whole = np.zeros((len(steps), 8), dtype=np.uint8)
    whole[:, :SLICE_BYTES] = np.frombuffer(slices, dtype=np.uint8).reshape(-1, SLICE_BYTES)
    return np.cumsum(steps.view("<i8").ravel()), whole.view("<u8").ravel()


def _likely(df: DataFrame, column: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose ``column`` is in ``keys``, and a few others; with ``left_anti`` all the rest.

    Each key marks one bit of a map of ``MAP_BITS`` bits, whose size doesn't depend on the
    number of keys.  It keeps most other rows out of the shuffle of the join that follows.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(MAP_BITS)) + 1
    bits = keys.select(F.xxhash64(keys.columns[0]).alias("_key")).select((F.pmod("_key", F.lit(MAP_BITS)) + 1).alias("_bit"))
    marks = bits.groupBy(F.bitmap_bucket_number("_bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_marks")
    )
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.pmod(F.floor(byte / F.pow(F.lit(2), place % 8)), F.lit(2)) == 1
    return df.join(F.broadcast(marks), (F.bitmap_bucket_number(bit) == F.col("_bucket")) & marked, how)


def _one_of_each(sets: DataFrame, equal: DataFrame) -> DataFrame:
    """``number, slices`` of one set of each group of equal ones; only sets that may have equals are shuffled."""
    known = sets.where("id IS NOT NULL AND n > 0").select("number", "whole", "slices")
    repeated = equal.where("times > 1")
    alone = _likely(known, "whole", repeated.select("whole"), "left_anti")
    others = _likely(known, "whole", repeated.select("whole"))
    kept = others.join(equal.select(F.col("first.number").alias("number")), "number", "left_semi")
    return alone.unionByName(kept).select("number", "slices")


def similar_groups(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = SIMILARITY
) -> DataFrame:
    """``<id>, n_shingles, component_id`` of every row: the smallest id reachable over similar texts.

    Texts are similar if their sets of word n-grams, A to Z in lower case, share at least
    ``percent`` per cent of their union.  A text with fewer words is one n-gram; null texts and
    texts without words have none and are similar to nothing.  Rows that share an id count as
    one text in the graph; a null id has no component.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "similar_sets")
    sizes = _sizes(percent)
    source = df.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    # Texts of one task have close numbers, which take less room than ids.  They are written with the sets.
    numbered = source.select("id", "text", F.monotonically_increasing_id().alias("number"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                grams, texts = _common(batch.column(0), words)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(texts)], names=["gram", "texts"])

    seen = source.select("text").mapInArrow(count, "gram long, texts long").groupBy("gram").agg(F.sum("texts").alias("texts"))
    frequent = seen.where(F.col("texts") > COMMON_SHARE * source.count()).select("gram").toPandas()["gram"]
    common = np.sort(frequent.to_numpy(dtype=np.int64).view(np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in wordhash.slices(batch.column(1)):
                sets = ngram_sets(texts, words)
                whole = np.array([wordhash.mix(s).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)
                length = np.array([len(s) for s in sets], dtype=np.int64)
                slices = _lists([_describe(s, sizes, percent, common) if len(s) else s for s in sets])
                ids, numbers = (batch.column(c).slice(texts.first, len(texts)) for c in (0, 2))
                columns = {"id": ids, "number": numbers, "n": pa.array(length), "whole": pa.array(whole), "slices": slices}
                yield pa.RecordBatch.from_pydict(columns)

    numbered.mapInArrow(describe, "id long, number long, n long, whole long, slices array<long>").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    equal = sets.where("id IS NOT NULL AND n > 0").groupBy("n", "whole").agg(
        F.min(F.struct("id", "number")).alias("first"), F.count(F.lit(1)).alias("times")
    )
    equal.write.parquet(f"{folder}/equal")
    equal = spark.read.parquet(f"{folder}/equal")

    # Sets that share slices hang together; a slice's sets are linked to its smallest one.
    slices = _one_of_each(sets, equal)
    buckets = 1 + sets.agg(F.coalesce(F.sum(F.size("slices")), F.lit(0))).first()[0] // BUCKET_SLICES

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("bucket", pa.int64()), ("numbers", pa.binary()), ("slices", pa.binary())])
        for batch in batches:
            numbers = np.repeat(batch.column(0).to_numpy(), np.diff(batch.column(1).offsets.to_numpy()))
            found = batch.column(1).flatten().to_numpy().view(np.uint64)
            a, b = _to_smallest(numbers, found)
            # links found here only pass through, in buckets of their own
            own = -1 - int(wordhash.mix(numbers[:1].view(np.uint64))[0]) % buckets if len(a) else 0
            rows = [{"bucket": own, "numbers": a.tobytes(), "slices": b.tobytes()}] if len(a) else []
            # each slice is sent once, with the smallest number that has it here
            order = np.lexsort((numbers, found))
            once = order[np.append(True, found[order][1:] != found[order][:-1])] if len(order) else order
            bucket = found[once] % np.uint64(buckets)
            once = once[np.lexsort((numbers[once], bucket))]
            ends = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets)).tolist()
            for n, (begin, end) in enumerate(zip([0, *ends], ends)):
                if begin < end:
                    packed = _pack(numbers[once[begin:end]], found[once[begin:end]] // np.uint64(buckets))
                    rows.append({"bucket": n, "numbers": packed[0], "slices": packed[1]})
            yield from pa.Table.from_pylist(rows, schema=schema).to_batches()

    def meet(group: pa.Table) -> pa.Table:
        parts = zip(group["numbers"].to_pylist(), group["slices"].to_pylist(), strict=True)
        if group["bucket"][0].as_py() >= 0:
            numbers, found = zip(*(_unpack(*part) for part in parts), strict=True)
            a, b = _to_smallest(np.concatenate(numbers), np.concatenate(found))
        else:
            a, b = (np.frombuffer(b"".join(side), dtype=np.int64) for side in zip(*parts, strict=True))
        return pa.table({"a": a, "b": b})

    near = slices.mapInArrow(deal, "bucket long, numbers binary, slices binary").groupBy("bucket").applyInArrow(meet, "a long, b long")
    numbers = equal.select(F.col("first.number").alias("_number"), F.col("first.id").alias("_id"))
    groups = components(near).join(numbers, F.col("node") == F.col("_number"))
    groups = groups.select(F.col("_id").alias("node"), "component").distinct()
    count = groups.groupBy("component").agg(F.count(F.lit(1)).alias("_sets"))
    blocks = F.ceil(F.col("_sets") / BLOCK_SETS)
    own = F.pmod(F.xxhash64("node"), blocks)
    # each block meets itself and every other block once
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
    places = groups.join(count, "component").select("node", "component", own.alias("_own"), other.alias("_other"))
    places = places.groupBy("node").agg(
        F.collect_list(F.struct("component", F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j"))).alias("places")
    )

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in wordhash.slices(batch.column(2)):
                rest = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([rest.column(0), rest.column(1), _lists(ngram_sets(texts, words))], names=["id", "places", "grams"])

    texts = _likely(source, "id", groups.select("node"))
    members = texts.join(places, F.col("id") == F.col("node")).select("id", "places", "text")
    types = members.withColumn("grams", F.array(F.lit(0).cast("bigint"))).drop("text").schema
    members = members.mapInArrow(grams, types).select("id", "grams", F.inline("places"))

    def link(group: pa.Table) -> pa.Table:
        lists = group["grams"].combine_chunks()
        flat, offsets = lists.flatten().to_numpy().view(np.uint64), lists.offsets.to_numpy()
        ids = group["id"].to_numpy()
        offsets = offsets - offsets[0]
        filled = np.flatnonzero(np.diff(offsets))
        held = [flat[offsets[i] : offsets[i + 1]] for i in filled]
        ids = ids[filled]
        order = np.argsort(ids, kind="stable")
        ids, held = ids[order], [held[i] for i in order]
        label = _forest(*links(held, percent), len(held)) if len(held) > 1 else np.arange(len(held))
        tied = np.flatnonzero(label != np.arange(len(held)))
        return pa.table({"a": ids[tied], "b": ids[label[tied]]})

    linked = members.groupBy("component", "i", "j").applyInArrow(link, "a long, b long")
    found = components(linked)
    named = equal.join(found, F.col("first.id") == F.col("node"), "left").select(
        F.col("n").alias("_n"), F.col("whole").alias("_whole"), F.coalesce("component", "first.id").alias("_component")
    )
    rows = sets.select("id", "n", "whole").join(named, (F.col("n") == F.col("_n")) & (F.col("whole") == F.col("_whole")), "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("_component", "id"))
    return rows.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))
