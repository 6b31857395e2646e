"""Finds credentials in texts: by fixed patterns, and by formats inferred from what the patterns find.

The values that the patterns find are labelled examples.  A prefix tree of each label's
values, read as classes of characters, is merged layer by layer: two states go together when
what may follow them is statistically the same.  The result is an acyclic probabilistic
automaton that knows how long a credential is, where its separators are and which characters
it mixes.  Every other long token is then a candidate.  It counts as a credential when an
automaton explains it far better than one learned from ordinary tokens does.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import run_dir

KINDS = ("assign", "access", "hex")
# Distinct values of each label, and ordinary tokens, that an automaton is learned from at most.
SAMPLE = 2000
# Candidates are runs of so many characters at least; automata are learned from values up to the longer size.
LEAST_TOKEN, MOST_SYMBOLS = 16, 200
# How sure a test must be that two states differ, to keep them apart.
ALPHA = 0.01
# How many times likelier a credential must be than an ordinary token.
LEAST_RATIO = 1000.0
# The share of a label's own examples that is left out at either end of the scores that count as typical.
TAIL = 0.01

# Patterns over bytes with A-Z folded.  Only the assignment may consume text that it then drops,
# so only it has to match short values as well.
_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(rb"(?<![0-9a-f])[0-9a-f]{24,}")
_TOKEN = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}={0,2}" % LEAST_TOKEN)
_LEAST_VALUE = 6
_CONTINUED = bytes(range(0x80, 0xC0))

# Classes of characters: digits, letters that are hexadecimal digits and others; the rest stand for themselves.
_CLASSES = bytes.maketrans(
    b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0" * 10 + b"f" * 6 + b"z" * 20 + b"F" * 6 + b"Z" * 20
)
_N_SYMBOLS = 12
_END = -1


def base_matches(text: bytes) -> list[tuple[str, int, int, int]]:
    """``kind, start, end, value start`` of each fixed pattern's matches, in bytes."""
    found = [("assign", m.start(), m.end(), m.start(1)) for m in _ASSIGN.finditer(text.lower()) if m.end() - m.start(1) >= _LEAST_VALUE]
    for kind, pattern in (("access", _ACCESS), ("hex", _HEX)):
        found += [(kind, m.start(), m.end(), m.start()) for m in pattern.finditer(text)]
    return found


def _tokens(text: bytes, taken: list[tuple[str, int, int, int]]) -> list[tuple[int, int]]:
    """Long tokens that touch none of the matches and aren't plain words."""
    spans, at, out = sorted((begin, end) for _, begin, end, _ in taken), 0, []
    for m in _TOKEN.finditer(text):
        while at < len(spans) and spans[at][1] <= m.start():
            at += 1
        if at == len(spans) or spans[at][0] >= m.end():
            out.append(m.span())
    return out


def _characters(text: bytes, places: Iterable[int]) -> dict[int, int]:
    """The number of characters before each byte place."""
    out, last, count = {}, 0, 0
    for place in sorted(set(places)):
        count += len(text[last:place].translate(None, _CONTINUED))
        out[place], last = count, place
    return out


class _State:
    """A state with how many values pass through it, end in it and go on by each symbol."""

    __slots__ = ("count", "end", "next")

    def __init__(self) -> None:
        self.count = self.end = 0
        self.next: dict[int, _State] = {}

    def share(self, symbol: int) -> float:
        if symbol == _END:
            return self.end / self.count
        after = self.next.get(symbol)
        return after.count / self.count if after else 0.0


def _add(root: _State, symbols: bytes) -> None:
    state = root
    state.count += 1
    for symbol in symbols:
        state = state.next.setdefault(symbol, _State())
        state.count += 1
    state.end += 1


def _compatible(a: _State, b: _State) -> bool:
    """Whether what follows both states may have one distribution, by Hoeffding's bound at every step."""
    room = math.sqrt(0.5 * math.log(2 / ALPHA)) * (a.count**-0.5 + b.count**-0.5)
    if room < 1 and any(abs(a.share(s) - b.share(s)) > room for s in {_END, *a.next, *b.next}):
        return False
    return all(_compatible(a.next[s], b.next[s]) for s in a.next.keys() & b.next.keys())


def _fold(into: _State, other: _State) -> None:
    into.count += other.count
    into.end += other.end
    for symbol, after in other.next.items():
        if symbol in into.next:
            _fold(into.next[symbol], after)
        else:
            into.next[symbol] = after


class Automaton:
    """An acyclic probabilistic automaton over classes of characters, learned from example values."""

    def __init__(self, values: Iterable[bytes]) -> None:
        root = _State()
        values = [v for v in values if len(v) <= MOST_SYMBOLS]
        for value in values:
            _add(root, value.translate(_CLASSES))
        layer = [root]
        while layer:
            kept: list[_State] = []
            below = [(parent, symbol, after) for parent in layer for symbol, after in parent.next.items()]
            for parent, symbol, state in sorted(below, key=lambda x: (-x[2].count, x[1])):
                same = next((other for other in kept if _compatible(other, state)), None)
                if same is None:
                    kept.append(state)
                else:
                    _fold(same, state)
                    parent.next[symbol] = same
            layer = kept
        self.root = root
        scores = sorted(self.score(v) for v in values)
        edge = int(TAIL * len(scores))
        self.typical = (scores[edge], scores[-1 - edge]) if scores else (math.inf, math.inf)

    def score(self, value: bytes) -> float:
        """The natural logarithm of the value's probability; what was never seen gets a small share."""
        state, total = self.root, 0.0
        for symbol in [*value.translate(_CLASSES), _END]:
            if state is None or not state.count:
                total -= math.log(_N_SYMBOLS)
                continue
            total += math.log((state.share(symbol) * state.count + 0.1) / (state.count + 0.1 * _N_SYMBOLS))
            state = state.next.get(symbol)
        return total


class Formats:
    """The automata of all labels and that of ordinary tokens.

    A token is typical of a label when its score is neither too low nor too high: a number
    scores too high for a hexadecimal key.  Unlabelled credentials are among the tokens, so
    those typical of a label teach nothing about ordinary ones.
    """

    def __init__(self, examples: dict[str, list[bytes]], tokens: list[bytes]) -> None:
        self.labels = {kind: Automaton(examples[kind]) for kind in KINDS if examples.get(kind)}
        self.ordinary = Automaton(t for t in tokens if not self._typical(t))

    def _typical(self, token: bytes) -> list[tuple[float, str]]:
        scores = ((a.score(token), kind) for kind, a in self.labels.items())
        return [(x, kind) for x, kind in scores if self.labels[kind].typical[0] <= x <= self.labels[kind].typical[1]]

    def label(self, token: bytes) -> str | None:
        """The label whose format the token has, or None."""
        score, kind = max(self._typical(token), default=(-math.inf, None))
        return kind if kind and score - self.ordinary.score(token) > math.log(LEAST_RATIO) else None


_SPAN = pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64())])
_VALUE = pa.struct([*_SPAN, ("value", pa.binary())])
_SPANS = "array<struct<kind:string,begin:bigint,end:bigint>>"
_VALUES = "array<struct<kind:string,begin:bigint,end:bigint,value:binary>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with its matches and candidates; a candidate has no kind."""
    for batch in batches:
        found = []
        for text in batch.column(1).cast(pa.binary()).to_pylist():
            text = text or b""
            base = base_matches(text)
            spans = [*base, *((None, begin, end, begin) for begin, end in _tokens(text, base))]
            place = _characters(text, [p for span in spans for p in span[1:3]])
            found.append([{"kind": k, "begin": place[b], "end": place[e], "value": text[v:e]} for k, b, e, v in spans])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(_VALUE))], names=["row", "found"])


def learn_formats(found: DataFrame) -> Formats:
    """Automata from at most ``SAMPLE`` distinct values of each label, chosen by hash, and as many ordinary tokens."""
    values = found.select(F.explode("found").alias("f")).select(F.coalesce("f.kind", F.lit("")).alias("kind"), "f.value")
    values = values.where(F.length("value") <= MOST_SYMBOLS).distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    sample: dict[str, list[bytes]] = {}
    for kind, value in values.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= SAMPLE).drop("_n").collect():
        sample.setdefault(kind, []).append(bytes(value))
    return Formats(sample, sample.get("", []))


def find_secrets(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` without its text, and with the ``secrets`` found in it: ``kind``, ``begin`` and ``end`` in characters.

    Kinds are those of ``KINDS`` for the fixed patterns, and ``<kind>_like`` for tokens that only
    have the inferred format.  They come by their beginning, then by kind as listed.  A null or
    empty text has none.  A column of ``df`` that is called ``secrets`` is replaced.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c not in (text_col, "secrets")]
    # one struct holds the row's own columns, so that no name can clash
    source = df.select(F.struct(F.lit(0).alias("_"), *rest).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))
    types = source.select("row", F.lit(None).cast(_VALUES).alias("found")).schema
    path = run_dir(df.sparkSession, "secrets")
    source.mapInArrow(_scan, types).write.parquet(path)
    found = df.sparkSession.read.schema(types).parquet(path)
    formats = learn_formats(found)
    order = {kind: i for i, kind in enumerate([*KINDS, *(f"{k}_like" for k in KINDS)])}

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for spans in batch.column(1).to_pylist():
                for span in spans:
                    kind = span["kind"] or formats.label(span["value"])
                    span["kind"] = kind if span["kind"] or not kind else f"{kind}_like"
                rows.append(sorted((s for s in spans if s["kind"]), key=lambda s: (s["begin"], order[s["kind"]])))
            secrets = [[{k: s[k] for k in ("kind", "begin", "end")} for s in spans] for spans in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(secrets, pa.list_(_SPAN))], names=["row", "secrets"])

    judged = found.mapInArrow(judge, found.select("row", F.lit(None).cast(_SPANS).alias("secrets")).schema)
    return judged.select(*[F.col(f"row.`{c}`") for c in df.columns if c not in (text_col, "secrets")], "secrets")
