"""Category mentions: which categories a row names, and under which behaviour.

A click names one category (its id written as decimal text); an order or a
payment names one category per piece of its comma-joined list.  Ids stay
text, so ``07`` and ``7`` are different categories, exactly as the log's
counters key them.

Two counting rules exist:

* exclusive - a row counts under its first behaviour only, in the order
  click, order, payment;
* independent - a row counts under every behaviour it holds.

Both work on a *mention input*: any DataFrame with the text columns
``click_text``, ``order_text`` and ``pay_text``, each NULL when the row does
not hold that behaviour.  :func:`from_actions` and :func:`from_fields` build
one from the typed table and from split log lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.functions.behavior import is_click, is_order, is_payment
from clickwise.functions.text import split_ids

EXCLUSIVE = "exclusive"
INDEPENDENT = "independent"

_MENTION = "array<struct<category_id:string,behavior:string>>"


def from_actions(
    actions: DataFrame,
    keep: Sequence[str | Column] = (),
    click: str = "click_category_id",
    order: str = "order_category_ids",
    payment: str = "pay_category_ids",
) -> DataFrame:
    """Mention input from the typed table: absent when NULL or a sentinel."""
    return actions.select(
        *keep,
        F.when(is_click(click), F.col(click).cast("string")).alias("click_text"),
        F.when(is_order(order), F.col(order)).alias("order_text"),
        F.when(is_payment(payment), F.col(payment)).alias("pay_text"),
    )


def from_fields(fields: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Mention input from split log lines: the click field is text, ``-1`` means none."""
    return fields.select(
        *keep,
        F.when(F.col("click_category_id") != "-1", F.col("click_category_id")).alias("click_text"),
        F.when(F.col("order_category_ids") != "null", F.col("order_category_ids")).alias("order_text"),
        F.when(F.col("pay_category_ids") != "null", F.col("pay_category_ids")).alias("pay_text"),
    )


def exclusive_behavior() -> Column:
    """The behaviour an exclusive count assigns to a mention-input row."""
    return (
        F.when(F.col("click_text").isNotNull(), F.lit("click"))
        .when(F.col("order_text").isNotNull(), F.lit("order"))
        .when(F.col("pay_text").isNotNull(), F.lit("payment"))
    )


def _carry(mentions_input: DataFrame, keep: Sequence[str] | None) -> list[str]:
    if keep is not None:
        return list(keep)
    return [c for c in mentions_input.columns if c not in ("click_text", "order_text", "pay_text")]


def exclusive_mentions(inp: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """One row ``(..keep, category_id, behavior)`` per category the row's first behaviour names."""
    ids = (
        F.when(F.col("click_text").isNotNull(), F.array(F.col("click_text")))
        .when(F.col("order_text").isNotNull(), split_ids("order_text"))
        .when(F.col("pay_text").isNotNull(), split_ids("pay_text"))
    )
    return inp.select(*_carry(inp, keep), exclusive_behavior().alias("behavior"), F.explode(ids).alias("category_id"))


def _tagged(ids: Column, present: Column, behavior: str) -> Column:
    tagged = F.transform(ids, lambda x: F.struct(x.alias("category_id"), F.lit(behavior).alias("behavior")))
    return F.when(present, tagged).otherwise(F.array().cast(_MENTION))


def independent_mentions(inp: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """One row ``(..keep, category_id, behavior)`` per category under every behaviour the row holds."""
    click, order, pay = F.col("click_text"), F.col("order_text"), F.col("pay_text")
    tagged = F.concat(
        _tagged(F.array(click), click.isNotNull(), "click"),
        _tagged(split_ids(order), order.isNotNull(), "order"),
        _tagged(split_ids(pay), pay.isNotNull(), "payment"),
    )
    return inp.select(*_carry(inp, keep), F.inline(tagged))


def mentions(inp: DataFrame, mode: str = EXCLUSIVE, keep: Sequence[str] | None = None) -> DataFrame:
    """Category mentions under the given counting rule."""
    if mode == EXCLUSIVE:
        return exclusive_mentions(inp, keep)
    if mode == INDEPENDENT:
        return independent_mentions(inp, keep)
    raise ValueError(f"unknown counting mode {mode!r}; use {EXCLUSIVE!r} or {INDEPENDENT!r}")


def indicators(mentions_df: DataFrame) -> DataFrame:
    """Mentions as one-hot ``click_count, order_count, pay_count`` triples (0 or 1)."""
    b = F.col("behavior")
    keep = [c for c in mentions_df.columns if c != "behavior"]
    return mentions_df.select(
        *keep,
        (b == "click").cast("bigint").alias("click_count"),
        (b == "order").cast("bigint").alias("order_count"),
        (b == "payment").cast("bigint").alias("pay_count"),
    )
