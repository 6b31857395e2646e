"""Byte-level BPE encoding and decoding of whole texts.

``encode`` turns every text into token ids with the tokenizers library, ``decode`` turns
ids back into bytes and text.  Each byte of a text stands as one printable character in
the vocabulary; tokens cover a text without gaps, so their places follow from their lengths.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm import wordhash

# Pieces that are merged separately: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Chunks whose ids a worker remembers; it starts afresh when they are more.
REMEMBERED_CHUNKS = 400_000
# Bytes of text cut into chunks at once.
_SLICE_BYTES = 1_000_000

# First bytes of characters beyond ASCII that may be white space.
_MAYBE_SPACE = np.zeros(256, dtype=bool)
_MAYBE_SPACE[[32, *range(9, 14), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file: a line per token with its base64 bytes and its id."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte) if byte in printable else chr(next(others)) for byte in range(256)]


@lru_cache(maxsize=2)
def _tokenizer(content: bytes):
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    ranks, characters = parse_ranks(content), byte_characters()
    name = {token: "".join(characters[byte] for byte in token) for token in ranks}
    merges = [
        (name[token[:cut]], name[token[cut:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(vocab={name[token]: rank for token, rank in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


@lru_cache(maxsize=2)
def _token_bytes(content: bytes) -> tuple[list[bytes], np.ndarray]:
    """Each id's bytes, and their lengths."""
    ranks = parse_ranks(content)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table, np.array([len(token) for token in table], dtype=np.int64)


class _Chunks:
    """Ids of the chunks met so far, by the chunk's hash."""

    def __init__(self, content: bytes) -> None:
        self.tokenizer = _tokenizer(content)
        self.character = dict(enumerate(byte_characters()))
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.length = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def learn(self, keys: np.ndarray, texts: list[str]) -> None:
        found: list = [None] * len(texts)
        other = []
        merge = self.tokenizer.model.tokenize
        for i, text in enumerate(texts):
            # A space and Latin letters are one piece, which needs no splitting.
            if text[0] == " " and text[1:].isalpha() and max(text) < "\u0250":
                found[i] = [token.id for token in merge(text.encode().decode("latin-1").translate(self.character))]
            else:
                other.append(i)
        split = self.tokenizer.encode_batch_fast([texts[i] for i in other], add_special_tokens=False)
        for i, encoding in zip(other, split, strict=True):
            found[i] = encoding.ids
        length = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter((i for chunk in found for i in chunk), dtype=np.int32, count=int(length.sum()))
        first = len(self.ids) + np.cumsum(length) - length
        order = np.argsort(all_keys := np.concatenate([self.keys, keys]), kind="stable")
        self.keys = all_keys[order]
        self.first = np.concatenate([self.first, first])[order]
        self.length = np.concatenate([self.length, length])[order]
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: wordhash.Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's ids begin."""
        data, edges = texts.data, texts.offsets
        if not len(data):
            return np.zeros(0, dtype=np.int32), np.zeros(len(edges), dtype=np.int64)
        # White space before a visible character always begins a piece, so a text can be
        # cut there and each different chunk needs merging only once.
        cut = np.flatnonzero(wordhash.is_space(data[:-1]) & ~_MAYBE_SPACE[data[1:]])
        starts = np.union1d(cut, edges[:-1][edges[:-1] < len(data)])
        ends = np.append(starts[1:], len(data))
        hashes = wordhash.byte_ranges(data, starts, ends)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED_CHUNKS:
            self.clear()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if not known.all():
            new = first[~known]
            raw = data.tobytes()
            self.learn(keys[~known], [raw[a:b].decode() for a, b in zip(starts[new], ends[new], strict=True)])
            at = np.searchsorted(self.keys, keys)
        at = at[which]
        length = self.length[at]
        ends_at = np.cumsum(length)
        shift = self.first[at] - (ends_at - length)
        ids = self.ids[np.arange(ends_at[-1]) + np.repeat(shift, length)]
        before = np.append(0, ends_at)
        return ids, before[np.searchsorted(starts, edges)]


@lru_cache(maxsize=2)
def _chunks(content: bytes) -> _Chunks:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return _Chunks(content)


def _char_starts(texts: wordhash.Texts, ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The character of its text in which each token begins."""
    size = lengths[ids]
    byte = np.cumsum(size) - size
    leads = np.cumsum((texts.data & 0xC0) != 0x80)
    of = np.repeat(np.arange(len(texts)), np.diff(begins))
    before = np.append(0, leads)[texts.offsets[:-1]]
    return (leads[byte] - 1 - before[of]).astype(np.int32)


def encode(df: DataFrame, ranks: bytes, text_col: str = "text", offsets: bool = False) -> DataFrame:
    """``df`` without its text, with the text's token ids in ``ids``.

    ``offsets`` adds ``starts``: the character in which each token begins; the parts of a
    character that is split over tokens all begin in it.  A null or empty text has no tokens.
    Special tokens are ordinary text.  The result's new columns replace columns of their names.
    """
    new = ["ids", "starts"][: 1 + offsets]
    rest = [c for c in df.columns if c not in (text_col, *new)]
    source = df.select(*[F.col(f"`{c}`") for c in rest], F.col(f"`{text_col}`").cast("string").alias("_text"))
    schema = source.drop("_text")
    for name in new:
        schema = schema.withColumn(name, F.array(F.lit(0)))
    types = schema.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _chunks(ranks)
        _, lengths = _token_bytes(ranks)
        for batch in batches:
            keep = batch.select(rest)
            for texts in wordhash.slices(batch.column(len(rest)), _SLICE_BYTES):
                ids, begins = chunks.encode(texts)
                arrays = [ids, _char_starts(texts, ids, begins, lengths)] if offsets else [ids]
                lists = [pa.ListArray.from_arrays(begins.astype(np.int32), pa.array(a, pa.int32())) for a in arrays]
                part = keep.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, *lists], names=[*rest, *new])

    return source.mapInArrow(run, types)


def decode(df: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """``df`` with ``decoded``, the bytes that its token ids stand for.

    A cut inside a character is no error: the bytes come back as they were split, and
    ``decode(decoded, 'UTF-8')`` reads whole texts.  Null ids give empty bytes; an id
    outside the vocabulary stands for no bytes.
    """
    rest = [c for c in df.columns if c != "decoded"]
    source = df.select(*[F.col(f"`{c}`") for c in rest])
    types = source.withColumn("decoded", F.lit(b"")).schema
    place = rest.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, _ = _token_bytes(ranks)
        for batch in batches:
            column = batch.column(place)
            decoded = []
            for row in range(len(column)):
                ids = column[row].values if column[row].is_valid else None
                ids = np.zeros(0, dtype=np.int32) if ids is None else ids.drop_null().to_numpy(zero_copy_only=False)
                ids = ids[(ids >= 0) & (ids < len(table))]
                decoded.append(b"".join(map(table.__getitem__, ids.tolist())))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=[*rest, "decoded"])

    return source.mapInArrow(run, types)
