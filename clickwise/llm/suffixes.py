"""Finds byte strings that repeat anywhere in a corpus by suffix order, and removes them.

Suffixes whose first ``length`` bytes are equal have the same rank in suffix order.  Whether a
string repeats needs no more than that, so the lengths of longer matches aren't computed.

Sorting all suffixes of a corpus in one place is impossible, so they are dealt out by content.
Every string of ``length`` bytes has one anchor: of the half-length strings in it the one with
the smallest hash.  Equal strings have equal anchors, and one anchor serves a run of
neighbouring strings, whose bytes together are its context.  Contexts that are equal as a
whole need no sorting; only anchors that occur in different contexts go through suffix order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm import wordhash
from clickwise.session import run_dir

LENGTH = 200
# Bytes of text for each bucket of anchors.
BUCKET_BYTES = 64_000_000
_SLICE_BYTES = 1_000_000
# Bytes whose suffixes are sorted at once, if one anchor doesn't have more.
_SORT_BYTES = 1_000_000

_PLACE_BITS = np.uint64(28)
_ANCHOR = np.dtype([("anchor", "<u8"), ("context", "<u8"), ("start", "<i4"), ("more", "<u2")])
_OPEN = np.dtype([("anchor", "<u8"), ("start", "<i4"), ("more", "<u2")])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    have = 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(texts: wordhash.Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Each anchor's text, and its hash, context hash, first string's start in the text and number of further strings."""
    data, half = texts.data, length // 2
    count = len(data) - length + 1
    whole = np.flatnonzero(wordhash.whole_windows(texts.offsets, length, count)) if count > 0 else np.zeros(0, dtype=np.int64)
    if not len(whole):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=_ANCHOR)
    hashes = wordhash.byte_windows(data, half)
    placed = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    anchor = (_least(placed, length - half + 1)[whole] & np.uint64((1 << 28) - 1)).astype(np.int64)
    new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    last = np.append(new[1:], len(whole)) - 1
    anchor, start, end = anchor[new], whole[new], whole[last]
    of = np.searchsorted(texts.offsets, start, side="right") - 1
    found = np.zeros(len(new), dtype=_ANCHOR)
    found["anchor"] = hashes[anchor]
    found["context"] = wordhash.mix(wordhash.byte_ranges(data, start, end + length) + (anchor - start).astype(np.uint64))
    found["start"], found["more"] = start - texts.offsets[of], end - start
    return of, found


def settle(keys: np.ndarray, place: np.ndarray, keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """The first place with each key, and the places to remove: later ones, or all of a repeated key."""
    if not len(keys):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    order = np.lexsort((place, keys))
    keys, place = keys[order], place[order]
    new = np.append(True, keys[1:] != keys[:-1])
    starts = np.flatnonzero(new)
    later = place != np.repeat(place[starts], np.diff(np.append(starts, len(keys))))
    if not keep_first:
        later = np.repeat(np.logical_or.reduceat(later, starts), np.diff(np.append(starts, len(keys))))
    return order[new], order[later]


def suffix_ranks(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Places in suffix order of the suffixes at ``starts``, compared by their first ``length`` bytes.

    Order by eight bytes gives order by sixteen, and so on by prefix doubling.
    """
    wide = np.append(data, np.zeros(length, dtype=np.uint8))
    rank = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        rank |= wide[i : i + len(data)].astype(np.uint64) << np.uint64(56 - 8 * i)
    have = 8
    while True:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        step = have if 2 * have <= length else length - have
        follow = np.append(rank, np.zeros(step, dtype=np.uint64))[step:]
        if 2 * have > length:
            return (rank[starts] << np.uint64(32)) | follow[starts]
        rank = (rank << np.uint64(32)) | follow
        have *= 2


def _rank_texts(ids: np.ndarray, versions: np.ndarray) -> np.ndarray:
    """Each text's place in the order of ids and versions; equal texts share one."""
    order = np.lexsort((versions, ids))
    rank = np.zeros(len(order), dtype=np.int64)
    rank[order[1:]] = np.cumsum((np.diff(ids[order]) != 0) | (np.diff(versions[order]) != 0))
    return rank


def _by_text(of: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(of, kind="stable")
    of, values = of[order], values[order]
    edges = np.flatnonzero(np.append(of[1:] != of[:-1], True)) + 1 if len(of) else []
    for a, b in zip([0, *edges], edges, strict=False):
        yield int(of[a]), values[a:b]


def _spans(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return np.stack([start, end], axis=1).astype("<i4")


def _flat(group: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([x.values.to_numpy() for x in group[name]])


class _Sent:
    """Rows from a slice to the buckets: its texts' ids and versions, and data for some of them."""

    def __init__(self, ids: np.ndarray, versions: np.ndarray) -> None:
        self.ids, self.versions = ids, versions

    def rows(self, of: np.ndarray, anchor: np.ndarray, data: np.ndarray, buckets: int) -> Iterator[dict]:
        bucket = ((anchor >> np.uint64(8)) % np.uint64(buckets)).astype(np.int64)
        for b, mine in _by_text(bucket, np.arange(len(of))):
            edges = np.flatnonzero(np.append(True, of[mine][1:] != of[mine][:-1]))
            text = of[mine][edges]
            counts = np.diff(np.append(edges, len(mine))).astype(np.int32)
            yield {"bucket": b, "ids": self.ids[text], "versions": self.versions[text], "counts": counts, "data": data[mine].tobytes()}


_SENT = "bucket int, ids array<long>, versions array<long>, counts array<int>, data binary"
_SENT_TYPES = [
    ("bucket", pa.int32()), ("ids", pa.list_(pa.int64())), ("versions", pa.list_(pa.int64())),
    ("counts", pa.list_(pa.int32())), ("data", pa.binary()),
]
_FOUND = "id long, version long, removed binary, open binary"
_FOUND_TYPES = [("id", pa.int64()), ("version", pa.int64()), ("removed", pa.binary()), ("open", pa.binary())]


def remove_repeated_bytes(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, keep_first: bool = True
) -> DataFrame:
    """``<id>, n_bytes, n_removed, n_spans, kept``: what is left of every text's UTF-8 bytes.

    Bytes go if they lie in a string of ``length`` bytes that also starts earlier: in a text with a
    smaller id, or before in the same text.  Without ``keep_first`` the first copy goes as well.
    Strings are judged on the input and never cross texts.  ``n_spans`` counts the removed runs.
    Null texts are empty.  Null ids come last; texts that share an id come in the order of their
    hashes, and equal rows are one text.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "suffixes")
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    source = df.select(F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(2**63 - 1)).alias("id"), text.alias("text"))
    total = source.agg(F.coalesce(F.sum(F.octet_length("text").cast("bigint")), F.lit(0))).first()[0]
    buckets = 1 + total // BUCKET_BYTES
    versioned = lambda rows, *more: rows.select("id", "text", F.xxhash64("text").alias("version"), *more)

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*_SENT_TYPES, *_FOUND_TYPES])
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for texts in wordhash.slices(batch.column(1), _SLICE_BYTES):
                mine = slice(texts.first, texts.first + len(texts))
                sent = _Sent(ids[mine], versions[mine])
                of, found = anchors(texts, length)
                place = (_rank_texts(sent.ids, sent.versions)[of] << 32) + found["start"]
                first, gone = settle(found["context"], place, keep_first)
                first = np.sort(first)
                rows = list(sent.rows(of[first], found["anchor"][first], found[first], buckets))
                start = found["start"][gone].astype(np.int64)
                for t, spans in _by_text(of[gone], _spans(start, start + found["more"][gone] + length)):
                    rows.append({"id": sent.ids[t], "version": sent.versions[t], "removed": spans.tobytes()})
                yield from pa.Table.from_pylist(rows, schema=schema).to_batches()

    def match_contexts(group: pa.Table) -> pa.Table:
        """Removes equal contexts, and opens the anchors that have several."""
        ids, versions, counts = _flat(group, "ids"), _flat(group, "versions"), _flat(group, "counts")
        found = np.frombuffer(b"".join(group["data"].to_pylist()), dtype=_ANCHOR)
        of = np.repeat(np.arange(len(ids)), counts)
        place = (_rank_texts(ids, versions)[of] << 32) + found["start"]
        first, gone = settle(found["context"], place, keep_first)
        _, which, times = np.unique(found["anchor"][first], return_inverse=True, return_counts=True)
        several = first[times[which] > 1]
        start = found["start"][gone].astype(np.int64)
        rows = []
        for t, spans in _by_text(of[gone], _spans(start, start + found["more"][gone] + length)):
            rows.append({"id": ids[t], "version": versions[t], "removed": spans.tobytes()})
        opened = np.zeros(len(several), dtype=_OPEN)
        for name in _OPEN.names:
            opened[name] = found[name][several]
        for t, data in _by_text(of[several], opened):
            rows.append({"id": ids[t], "version": versions[t], "open": data.tobytes()})
        return pa.Table.from_pylist(rows, schema=pa.schema(_FOUND_TYPES))

    def cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*_SENT_TYPES, ("bytes", pa.binary())])
        for batch in batches:
            ids, versions = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            for texts in wordhash.slices(batch.column(1), _SLICE_BYTES):
                mine = slice(texts.first, texts.first + len(texts))
                sent, of, opened = _Sent(ids[mine], versions[mine]), [], []
                for i, found in enumerate(batch.column(3).slice(texts.first, len(texts)).to_pylist()):
                    for x in found:
                        if x["version"] == sent.versions[i]:
                            opened.append(np.frombuffer(x["open"], dtype=_OPEN))
                            of.append(np.full(len(opened[-1]), i))
                if not of:
                    continue
                of, opened = np.concatenate(of), np.concatenate(opened)
                rows = []
                for row in sent.rows(of, opened["anchor"], np.arange(len(of)), buckets):
                    chosen = np.frombuffer(row["data"], dtype=np.int64)
                    begin = texts.offsets[of[chosen]] + opened["start"][chosen]
                    size = opened["more"][chosen].astype(np.int64) + length
                    shift = np.repeat(begin - (np.cumsum(size) - size), size)
                    row |= {"data": opened[chosen].tobytes(), "bytes": texts.data[np.arange(size.sum()) + shift].tobytes()}
                    rows.append(row)
                yield from pa.Table.from_pylist(rows, schema=schema).to_batches()

    def sort_suffixes(group: pa.Table) -> pa.Table:
        """Strings with an equal neighbour in suffix order, among the contexts of each anchor."""
        ids, versions, counts = _flat(group, "ids"), _flat(group, "versions"), _flat(group, "counts")
        opened = np.frombuffer(b"".join(group["data"].to_pylist()), dtype=_OPEN)
        data = np.frombuffer(b"".join(group["bytes"].to_pylist()), dtype=np.uint8)
        of = np.repeat(np.arange(len(ids)), counts)
        text_rank = _rank_texts(ids, versions)
        size = opened["more"].astype(np.int64) + length
        begin = np.cumsum(size) - size
        order = np.argsort(opened["anchor"], kind="stable")
        upto = np.cumsum(size[order])
        anchor = opened["anchor"][order]
        borders = np.append(np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])), len(order))
        removed_of, removed_start, at = [], [], 0
        while at < len(order):
            limit = (upto[at - 1] if at else 0) + _SORT_BYTES
            end = borders[np.searchsorted(borders, np.searchsorted(upto, limit), side="right") - 1]
            end = end if end > at else borders[np.searchsorted(borders, at, side="right")]
            part = order[at:end]
            sizes = size[part]
            local = np.cumsum(sizes) - sizes
            piece = data[np.arange(sizes.sum()) + np.repeat(begin[part] - local, sizes)]
            strings = sizes - length + 1
            inside = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
            context = np.repeat(np.arange(len(part)), strings)
            start = opened["start"][part][context] + inside
            rank = suffix_ranks(piece, local[context] + inside, length)
            _, gone = settle(rank, (text_rank[of[part]][context] << 32) + start, keep_first)
            removed_of.append(of[part][context[gone]])
            removed_start.append(start[gone])
            at = end
        rows = []
        for t, start in _by_text(np.concatenate(removed_of), np.concatenate(removed_start)):
            start = np.unique(start)
            new = np.flatnonzero(np.append(True, np.diff(start) > length))
            spans = _spans(start[new], start[np.append(new[1:], len(start)) - 1] + length)
            rows.append({"id": ids[t], "version": versions[t], "removed": spans.tobytes()})
        return pa.Table.from_pylist(rows, schema=pa.schema(_FOUND_TYPES))

    versioned(source).mapInArrow(find_anchors, f"{_SENT}, {_FOUND}").write.parquet(f"{folder}/anchors")
    sent = spark.read.parquet(f"{folder}/anchors")
    contexts = sent.where("bucket IS NOT NULL").select("bucket", "ids", "versions", "counts", "data")
    contexts.groupBy("bucket").applyInArrow(match_contexts, _FOUND).write.parquet(f"{folder}/contexts")
    matched = spark.read.parquet(f"{folder}/contexts")
    opened = matched.where("open IS NOT NULL").groupBy("id").agg(F.collect_list(F.struct("version", "open")).alias("open"))
    pieces = versioned(source.join(opened, "id"), "open").mapInArrow(cut_contexts, f"{_SENT}, bytes binary")
    pieces.groupBy("bucket").applyInArrow(sort_suffixes, _FOUND).write.parquet(f"{folder}/suffixes")
    removed = sent.where("bucket IS NULL").select("id", "version", "removed")
    for rows in (matched, spark.read.parquet(f"{folder}/suffixes")):
        removed = removed.unionByName(rows.where("removed IS NOT NULL").select("id", "version", "removed"))
    removed = removed.groupBy("id").agg(F.collect_list(F.struct("version", "removed")).alias("removed"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
        for batch in batches:
            versions = batch.column(2).to_numpy()
            for texts in wordhash.slices(batch.column(1), _SLICE_BYTES):
                edges = np.zeros(len(texts.data) + 1, dtype=np.int64)
                for i, found in enumerate(batch.column(3).slice(texts.first, len(texts)).to_pylist()):
                    for x in found or ():
                        if x["version"] == versions[texts.first + i]:
                            spans = np.frombuffer(x["removed"], dtype="<i4").reshape(-1, 2) + texts.offsets[i]
                            np.add.at(edges, spans[:, 0], 1)
                            np.add.at(edges, spans[:, 1], -1)
                gone = np.cumsum(edges)[:-1] > 0
                begins = gone & ~np.append(False, gone[:-1])
                inner = texts.offsets[:-1][texts.offsets[:-1] < len(gone)]
                begins[inner] = gone[inner]  # a run ends with its text
                upto = lambda flags: np.append(0, np.cumsum(flags))[texts.offsets]
                kept = [texts.data[a:b][~gone[a:b]].tobytes() for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]
                ids = batch.column(0).slice(texts.first, len(texts))
                counts = [pa.array(np.diff(x), pa.int64()) for x in (texts.offsets, upto(gone), upto(begins))]
                yield pa.RecordBatch.from_arrays([ids, *counts, pa.array(kept, pa.binary())], names=names)

    result = versioned(source.join(removed, "id", "left"), "removed").mapInArrow(
        keep, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    own = F.when(F.col("id") != 2**63 - 1, F.col("id"))
    return result.select(own.alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
