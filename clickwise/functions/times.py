"""Reading the log's text times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def text_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp without zone; NULL when malformed."""
    s = F.col(c) if isinstance(c, str) else c

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).cast("int")

    return F.when(
        s.rlike(_TIME_SHAPE),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (both without zone), rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
