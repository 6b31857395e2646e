"""Finds passages of words that repeat anywhere in a corpus, and removes the later copies.

Every window stands for the block with the lowest hash among the blocks of half its length that
lie in it.  Equal windows have equal lowest blocks, and neighbouring windows mostly share theirs,
so few hashes tell where a window may repeat: where its lowest block is that of another place
too.  Only these windows are then compared in full.

Hashes travel packed: a row holds what one slice of texts sends to one bucket of hashes.  A
slice settles repeats inside itself and sends each hash once, so a passage that millions of
texts share reaches a bucket only once a slice.  What a bucket finds goes back as one row for
each hit, so the number of these rows does not depend on the number of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm import wordhash
from clickwise.session import run_dir

WINDOW = 20
# Bytes of text for each bucket of hashes; sets the number of buckets.
BUCKET_BYTES = 64_000_000
_SLICE_BYTES = 6_000_000
_KEY_BYTES = 5  # of a block's hash; a rare false hit only costs a comparison

_KEY_MASK = np.uint64((1 << 8 * _KEY_BYTES) - 1)


def _pack(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    short = np.frombuffer(data, dtype=np.uint8).reshape(-1, _KEY_BYTES)
    keys = np.zeros((len(short), 8), dtype=np.uint8)
    keys[:, :_KEY_BYTES] = short
    return keys.view("<u8").ravel()


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)


def _by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts hashes of one bucket together, else as they were, and where each bucket begins."""
    bucket = _bucket(hashes, buckets)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values without their direct repeats, and how often each came."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, dtype=np.int64)
    return values[starts], np.diff(np.append(starts, len(values))).astype(np.int32)


def _lowest(hashes: np.ndarray, count: int) -> np.ndarray:
    """Place of the lowest of each ``count`` hashes in a row; of equal ones, the first."""
    at, covers = np.arange(len(hashes)), 1
    while covers < count:
        step = min(covers, count - covers)
        left, right = at[:-step], at[step:]
        at = np.where(hashes[right] < hashes[left], right, left)
        covers += step
    return at


def _windows(words: wordhash.Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each window that lies inside one text, place of its lowest block, and all blocks' hashes."""
    blocks = wordhash.word_windows(words.hashes, window // 2)
    lowest = _lowest(blocks, window - window // 2 + 1)
    starts = np.flatnonzero(wordhash.whole_windows(words.offsets, window, len(lowest)))
    return starts, lowest[starts], blocks


def _keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Short hashes, made of the bucket and what is sent to it."""
    return ((hashes & _KEY_MASK) * np.uint64(buckets) + _bucket(hashes, buckets).astype(np.uint64)).astype(np.int64)


def _probes(texts: wordhash.Texts, ids: np.ndarray, window: int, buckets: int) -> Iterator[dict]:
    """Rows of each bucket's lowest blocks, and of each text's hits inside the slice."""
    words = texts.words()
    _, places, blocks = _windows(words, window)
    places, _ = _runs(places)
    if not len(places):
        return
    of, hashes = words.text_of()[places], blocks[places]
    distinct, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    again = times[which] > 1
    text, counts = _runs(of[again])
    edges = np.append(0, np.cumsum(counts))
    keys = _keys(hashes[again], buckets)
    for t, a, b in zip(text, edges[:-1], edges[1:], strict=True):
        yield {"bucket": -1, "id": ids[t], "hits": np.unique(keys[a:b])}
    once, once_edges = _by_bucket(hashes[~again], buckets)
    repeated, repeated_edges = _by_bucket(distinct[times > 1], buckets)
    of, once, repeated = of[~again][once], hashes[~again][once], distinct[times > 1][repeated]
    for b in range(buckets):
        mine, others = slice(*once_edges[b : b + 2]), slice(*repeated_edges[b : b + 2])
        text, counts = _runs(of[mine])
        yield {"bucket": b, "ids": ids[text], "counts": counts, "once": _pack(once[mine]), "repeated": _pack(repeated[others])}


_PROBES = "bucket int, id long, hits array<long>, ids array<long>, counts array<int>, once binary, repeated binary"
_PROBE_TYPES = pa.schema(
    [("bucket", pa.int32()), ("id", pa.int64()), ("hits", pa.list_(pa.int64()))]
    + [("ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("once", pa.binary()), ("repeated", pa.binary())]
)


def _find_hits(group: pa.Table, buckets: int) -> pa.Table:
    """Blocks of one bucket that come once in their slice, and in other slices too: ``id, hit``."""
    ids, counts = (np.concatenate([x.values.to_numpy() for x in group[name]]) for name in ("ids", "counts"))
    once, repeated = (_unpack(b"".join(group[name].to_pylist())) for name in ("once", "repeated"))
    _, which, times = np.unique(np.concatenate([once, repeated]), return_inverse=True, return_counts=True)
    hit = times[which[: len(once)]] > 1
    keys = once[hit] * np.uint64(buckets) + np.uint64(group["bucket"][0].as_py())
    return pa.table({"id": np.repeat(ids, counts)[hit], "hit": keys.astype(np.int64)})


def _compare(group: pa.Table) -> pa.Table:
    """Windows of one bucket that start earlier elsewhere: ``id, version, starts``."""
    ids, versions = (np.concatenate([x.values.to_numpy() for x in group[name]]) for name in ("ids", "versions"))
    counts = np.concatenate([x.values.to_numpy() for x in group["counts"]])
    starts = np.frombuffer(b"".join(group["starts"].to_pylist()), dtype=np.int32)
    rank, member = _rank(ids, versions)
    place = np.repeat(rank << 32, counts) + starts
    _, later = _first_and_later(np.frombuffer(b"".join(group["hashes"].to_pylist()), dtype=np.uint64), place)
    of = member[place[later] >> 32]
    return _removals(ids[of], versions[of], place[later] & 0xFFFFFFFF)


def _rank(ids: np.ndarray, versions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's place in the order of ids and versions, and a text for each place; equal texts share one."""
    order = np.lexsort((versions, ids))
    new = np.append(True, (np.diff(ids[order]) != 0) | (np.diff(versions[order]) != 0))
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.cumsum(new) - 1
    return rank, order[new]


def _first_and_later(hashes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that come first with their hash, and those that come later; the first's equal is neither."""
    order = np.lexsort((place, hashes))
    hashes, place = hashes[order], place[order]
    new = np.append(True, hashes[1:] != hashes[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[new], order[place != place[first]]


def _removals(ids: np.ndarray, versions: np.ndarray, starts: np.ndarray) -> pa.Table:
    order = np.lexsort((starts, versions, ids))
    ids, versions, starts = ids[order], versions[order], starts[order].astype(np.int32)
    new = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1]))) if len(ids) else np.zeros(0, dtype=np.int64)
    edges = np.append(new, len(ids))
    data = [starts[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.table({"id": ids[new], "version": versions[new], "starts": pa.array(data, pa.binary())})


def _full_windows(
    texts: wordhash.Texts,
    ids: np.ndarray,
    versions: np.ndarray,
    hits: np.ndarray,
    window: int,
    buckets: int,
) -> Iterator[dict]:
    """Rows of each bucket's windows, first of their slice, and of windows that the slice itself repeats."""
    words = texts.words()
    starts, places, blocks = _windows(words, window)
    starts = starts[np.isin(_keys(blocks[places], buckets), hits)]
    if not len(starts):
        return
    hashes = wordhash.word_windows(words.hashes, window)[starts]
    of = words.text_of()[starts]
    place = (starts - words.offsets[of]).astype(np.int32)
    rank, _ = _rank(ids, versions)
    first, later = _first_and_later(hashes, (rank[of] << 32) + place)
    rest = {"ids": [], "versions": [], "counts": [], "starts": b"", "hashes": b""}
    again = _removals(ids[of[later]], versions[of[later]], place[later])
    for id_, version, data in zip(again["id"].to_pylist(), again["version"].to_pylist(), again["starts"].to_pylist(), strict=True):
        yield {"bucket": -1, "id": id_, "version": version, "removed": data, **rest}
    first = np.sort(first)
    order, edges = _by_bucket(hashes[first], buckets)
    first = first[order]
    for b in np.flatnonzero(np.diff(edges)):
        mine = first[edges[b] : edges[b + 1]]
        text, counts = _runs(of[mine])
        yield {
            "bucket": int(b), "id": None, "version": None, "removed": None,
            "ids": ids[text], "versions": versions[text], "counts": counts,
            "starts": place[mine].tobytes(), "hashes": hashes[mine].tobytes(),
        }


_FULL = (
    "bucket int, id long, version long, removed binary, "
    "ids array<long>, versions array<long>, counts array<int>, starts binary, hashes binary"
)
_FULL_TYPES = pa.schema(
    [("bucket", pa.int32()), ("id", pa.int64()), ("version", pa.int64()), ("removed", pa.binary())]
    + [("ids", pa.list_(pa.int64())), ("versions", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32()))]
    + [("starts", pa.binary()), ("hashes", pa.binary())]
)


def _join_words(texts: wordhash.Texts, words: wordhash.Words, keep: np.ndarray) -> list[bytes]:
    """Each text's kept words, joined by single spaces."""
    size = len(texts.data)
    edges = np.zeros(size + 2, dtype=np.int8)
    edges[words.begin[keep]] += 1
    # with the byte after the word, which becomes the space, unless the text ends there
    edges[np.minimum(words.end + 1, texts.offsets[1:][words.text_of()])[keep]] -= 1
    shown = np.cumsum(edges[: size + 1], dtype=np.int32) > 0
    data = np.append(texts.data, np.uint8(32))
    joined = []
    for i in range(len(texts)):
        a, b = int(texts.offsets[i]), int(texts.offsets[i + 1])
        part = data[a:b][shown[a:b]]
        part = np.where(wordhash.is_space(part), np.uint8(32), part)
        joined.append(part.tobytes().strip(b" "))
    return joined


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``<id>, n_words, n_removed, kept``: the words left of every text, joined by spaces, as bytes.

    A word goes if it lies in a run of ``window`` words that also starts earlier: in a text with
    a smaller id, or before in the same text.  Words are compared as they are; all runs are judged
    on the input.  Null and empty texts have no words.  Null ids come last; texts that share an id
    come in the order of their hashes, and equal rows are one text.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "repeats")
    text = F.col(f"`{text_col}`").cast("string")
    source = df.select(
        F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(2**63 - 1)).alias("id"),
        text.alias("text"),
    )
    total = source.agg(F.coalesce(F.sum(F.octet_length("text").cast("bigint")), F.lit(0))).first()[0]
    buckets = 1 + total // BUCKET_BYTES

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for texts in wordhash.slices(batch.column(1), _SLICE_BYTES):
                rows = list(_probes(texts, ids[texts.first : texts.first + len(texts)], window, buckets))
                yield from pa.Table.from_pylist(rows, schema=_PROBE_TYPES).to_batches()

    def find_hits(group: pa.Table) -> pa.Table:
        return _find_hits(group, buckets)

    source.mapInArrow(probe, _PROBES).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    across = blocks.where("bucket >= 0").groupBy("bucket").applyInArrow(find_hits, "id long, hit long")
    hits = across.select("id", F.array("hit").alias("hits")).unionByName(blocks.where("bucket < 0").select("id", "hits"))
    hits = hits.groupBy("id").agg(F.flatten(F.collect_list("hits")).alias("hits"))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for texts in wordhash.slices(batch.column(1), _SLICE_BYTES):
                mine = slice(texts.first, texts.first + len(texts))
                found = batch.column(3).slice(texts.first, len(texts)).flatten().to_numpy()
                rows = list(_full_windows(texts, ids[mine], versions[mine], found, window, buckets))
                yield from pa.Table.from_pylist(rows, schema=_FULL_TYPES).to_batches()

    near = source.join(hits, "id").select("id", "text", F.xxhash64("text").alias("version"), "hits")
    near.mapInArrow(full, _FULL).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    across = windows.where("bucket >= 0").groupBy("bucket").applyInArrow(_compare, "id long, version long, starts binary")
    removed = across.unionByName(windows.where("bucket < 0").select("id", "version", F.col("removed").alias("starts")))
    removed = removed.groupBy("id").agg(F.collect_list(F.struct("version", "starts")).alias("removed"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            versions = batch.column(2).to_numpy()
            for texts in wordhash.slices(batch.column(1), _SLICE_BYTES):
                words = texts.words()
                starts = []
                for i, found in enumerate(batch.column(3).slice(texts.first, len(texts)).to_pylist()):
                    for x in found or ():
                        if x["version"] == versions[texts.first + i]:
                            starts.append(np.frombuffer(x["starts"], dtype=np.int32) + words.offsets[i])
                starts = np.unique(np.concatenate(starts)) if starts else np.zeros(0, dtype=np.int64)
                gone = wordhash.covered(starts, window, len(words.hashes))
                counts = np.diff(np.append(0, np.cumsum(gone))[words.offsets])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.array(np.diff(words.offsets), pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(_join_words(texts, words, ~gone), pa.binary()),
                    ],
                    names=["id", "n_words", "n_removed", "kept"],
                )

    rows = source.join(removed, "id", "left").select("id", "text", F.xxhash64("text").alias("version"), "removed")
    result = rows.mapInArrow(keep, "id long, n_words long, n_removed long, kept binary")
    own = F.when(F.col("id") != 2**63 - 1, F.col("id"))
    return result.select(own.alias(id_col), "n_words", "n_removed", "kept")
