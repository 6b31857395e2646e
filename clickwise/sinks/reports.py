"""Printed report lines of the rankings and conversion rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.formatting import double_text

TUPLE = "tuple"
RECORD = "record"


def ranking_lines(ranking: DataFrame) -> DataFrame:
    """``(rank, style, line)``: each ranked category as a tuple line and a record line.

    ``tuple`` prints ``(7,(3,2,1))``; ``record`` prints ``BehaviorCnt(7,3,2,1)``.
    """
    c = [F.col("category_id"), F.col("click_count"), F.col("order_count"), F.col("pay_count")]
    as_tuple = F.format_string("(%s,(%d,%d,%d))", *c)
    as_record = F.format_string("BehaviorCnt(%s,%d,%d,%d)", *c)
    styles = F.array(
        F.struct(F.lit(TUPLE).alias("style"), as_tuple.alias("line")),
        F.struct(F.lit(RECORD).alias("style"), as_record.alias("line")),
    )
    return ranking.select("rank", F.inline(styles))


def conversion_lines(rates: DataFrame) -> DataFrame:
    """``(from_page, to_page, line)``: ``Page 1 - 2 Conversion Rate is:0.75`` per hop."""
    line = F.concat(
        F.lit("Page "),
        F.col("from_page").cast("string"),
        F.lit(" - "),
        F.col("to_page").cast("string"),
        F.lit(" Conversion Rate is:"),
        double_text("conversion_rate"),
    )
    return rates.select("from_page", "to_page", line.alias("line"))


def write_report(lines: DataFrame, path: str, order_by: list[str], mode: str = "errorifexists") -> str:
    """Write report lines as one ordered text file at ``path``.

    Report tables are small (one line per ranked category or per hop), so
    they are sorted into a single file.  An existing ``path`` is refused
    unless ``mode="overwrite"`` is passed.
    """
    lines.orderBy(*order_by).select("line").coalesce(1).write.mode(mode).text(path)
    return path
