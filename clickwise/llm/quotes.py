"""Links quoted passages to the messages that wrote them, and builds conversations without quotes.

A line's quote level is its number of leading ``>`` marks.  Lines of one level up to a
blank line or a change of level are a passage; its hash ignores line breaks, white space and
case, so a passage that was wrapped anew still matches.

Many messages may have written the same passage.  A reply mostly quotes what its original quoted
too, one level deeper, so passages are looked up together with the levels below them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.ranking import rank_all
from clickwise.session import run_dir

_MARKS = re.compile(r"[ \t]?(?:>[ \t]?)+")


def _line(line: str) -> tuple[int, str]:
    marks = _MARKS.match(line)
    return (marks[0].count(">"), line[marks.end() :]) if marks else (0, line)


def passage_hash(text: str) -> int:
    return int.from_bytes(blake2b(" ".join(text.lower().split()).encode(), digest_size=8).digest(), "big", signed=True)


def parse(text: str | None) -> tuple[str, list[tuple[int, int]]]:
    """The text without its quotes, and level and hash of every passage."""
    lines = [_line(line) for line in (text or "").split("\n")]
    runs = groupby(lines, key=lambda x: (x[0], not x[1].strip()))
    passages = [(level, passage_hash("\n".join(x[1] for x in run))) for (level, blank), run in runs if not blank]
    own = "\n".join(line for level, line in lines if level == 0)
    return re.sub(r"\n{3,}", "\n\n", own).strip("\n"), list(dict.fromkeys(passages))


def _digest(*values: int) -> int:
    return passage_hash(" ".join(map(str, values)))


def surroundings(passages: list[tuple[int, int]]) -> tuple[list[dict], list[dict]]:
    """What a message's passages can be looked up by: ``level, hash, whole`` and ``level, depth, context``.

    A level's passages also count together, as its ``whole``.  A level's contexts are hashes of the
    next ``depth`` levels of deeper quotes; the last one also says that there are no more.
    """
    levels: dict[int, list[int]] = {}
    for level, value in passages:
        levels.setdefault(level, []).append(value)
    together = {level: found[0] if len(found) == 1 else _digest(*sorted(found)) for level, found in levels.items()}
    keys = [{"level": level, "hash": value, "whole": value == together[level]} for level, value in passages]
    keys += [{"level": level, "hash": together[level], "whole": True} for level, found in levels.items() if len(found) > 1]
    contexts, order = [], sorted(levels)
    for i, level in enumerate(order):
        context = 0
        contexts.append({"level": level, "depth": 0, "context": context})
        for depth, deeper in enumerate(order[i + 1 :], 1):
            context = _digest(context, deeper - level, together[deeper])
            contexts.append({"level": level, "depth": depth, "context": context})
        contexts.append({"level": level, "depth": len(order) - i, "context": _digest(context)})
    return keys, contexts


def _parse_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parsed = [parse(text) for text in batch["text"]]
        found = [surroundings(passages) for _, passages in parsed]
        nearest = [min((level for level, _ in passages if level), default=0) for _, passages in parsed]
        yield batch.drop(columns="text").assign(
            text=[own for own, _ in parsed], nearest=nearest, passages=[p for p, _ in found], contexts=[c for _, c in found]
        )


def _lookups(parsed: DataFrame) -> DataFrame:
    """``id, sent, nearest, level, hash, whole, depth, context``: every passage with every context of its level."""
    rows = parsed.select("id", "sent", "nearest", "contexts", F.inline("passages"))
    same = F.filter("contexts", lambda c: c["level"] == F.col("level"))
    same = F.transform(same, lambda c: F.struct(c["depth"].alias("depth"), c["context"].alias("context")))
    return rows.select("id", "sent", "nearest", "level", "hash", "whole", F.inline(same))


def _originals(quotes: DataFrame, written: DataFrame) -> DataFrame:
    """``id, parent`` of the messages with a quote that an earlier message wrote."""
    first = written.groupBy("hash", "context").agg(F.min(F.struct("sent", "id")).alias("original"))
    found = quotes.join(first, ["hash", "context"]).where(F.col("original") < F.struct("sent", "id"))
    best = F.struct(-F.col("level"), "depth", "whole", F.col("original.sent"), F.col("original.id").alias("parent"))
    return found.groupBy("id").agg(F.max(best)["parent"].alias("parent"))


def conversations(df: DataFrame, id_col: str = "message_id", order_col: str = "sent", text_col: str = "text") -> DataFrame:
    """``conversation_id, position, depth, message_id, parent_id, sent, text`` of every message.

    A message replies to an earlier one that wrote what it quotes at the lowest level that anyone
    wrote.  Of several writers those count whose own quotes agree with the reply's deeper ones over
    the most levels, then those that wrote all of the level's passages.  Writers that agree alike
    can't be told apart by a passage: the first, by ``order_col`` then id, is its original, and the
    latest original of the passages is answered.  Without any a message begins a conversation, which bears its id.
    Replies come after what they answer.  Of messages that share an id the first by order
    and text counts; null ids are left out, for nothing can refer to them; a null order comes first.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "quotes")
    messages = df.select(
        F.col(f"`{id_col}`").cast("string").alias("id"),
        F.coalesce(F.col(f"`{order_col}`").cast("bigint"), F.lit(-(2**63))).alias("sent"),
        F.col(f"`{text_col}`").cast("string").alias("text"),
    ).where("id IS NOT NULL")
    messages = messages.groupBy("id").agg(F.min(F.struct("sent", "text")).alias("m")).select("id", "m.sent", "m.text")
    schema = (
        "id string, sent long, text string, nearest long, passages array<struct<level: long, hash: long, whole: boolean>>, "
        "contexts array<struct<level: long, depth: long, context: long>>"
    )
    messages.mapInPandas(_parse_all, schema).write.parquet(f"{folder}/parsed")
    parsed = spark.read.parquet(f"{folder}/parsed")

    # Most replies quote a whole message and what that one quoted; only the others need single passages.
    lookups = _lookups(parsed)
    whole = _lookups(parsed.withColumn("passages", F.filter("passages", lambda p: p["whole"]))).where("depth > 0")
    _originals(whole.where("level > 0 AND level = nearest"), whole.where("level = 0")).write.parquet(f"{folder}/whole")
    settled = spark.read.parquet(f"{folder}/whole")
    others = parsed.where("nearest > 0").join(settled, "id", "left_anti")
    parents = settled.unionByName(_originals(_lookups(others).where("level > 0"), lookups.where("level = 0")))

    # Every message points at an ancestor; following pointers of pointers doubles their reach.
    # Only messages that don't point at a conversation's first one yet go on to the next turn.
    links = parsed.select("id").join(parents, "id", "left")
    first = F.col("parent").isNull()
    moving = links.select("id", "parent", F.coalesce("parent", "id").alias("top"), (~first).cast("long").alias("depth"), first.alias("done"))
    up, turn = None, 0
    while True:
        moving.write.parquet(f"{folder}/up{turn}")
        written = spark.read.parquet(f"{folder}/up{turn}")
        moving, done = written.where("NOT done"), written.where("done")
        up = done if up is None else up.unionByName(done)
        if moving.isEmpty():
            break
        above = up.unionByName(moving).select(
            F.col("id").alias("top"), F.col("top").alias("_top"), F.col("depth").alias("_depth"), F.col("done").alias("_done")
        )
        moving = moving.drop("done").join(above, "top").select(
            "id", "parent", F.col("_top").alias("top"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_done").alias("done")
        )
        turn += 1
    up = up.drop("done")

    ranked = rank_all(up.join(parsed.select("id", "sent"), "id"), [F.col("top"), F.col("sent"), F.col("id")], "place")
    first = ranked.groupBy("top").agg(F.min("place").alias("_first"))
    placed = ranked.join(first, "top").join(parsed.select("id", "text"), "id")
    return placed.select(
        F.col("top").alias("conversation_id"),
        (F.col("place") - F.col("_first") + 1).alias("position"),
        "depth",
        F.col("id").alias("message_id"),
        F.col("parent").alias("parent_id"),
        "sent",
        "text",
    )
