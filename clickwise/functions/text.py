"""Text rules of the action log: id lists, white space and integer fields.

Patterns end in ``\\z``, the very end of the text; ``$`` would also match before a last line end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four ASCII separators U+001C..U+001F.
_SPACE = r"[\s\x{1c}-\x{1f}]"
_EDGE_SPACE = rf"(?U)^{_SPACE}+|{_SPACE}+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


# ASCII white space, the separators U+001C..U+001F included.
_ASCII_SPACE = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"
_INTEGER = r"^[+-]?[0-9]+\z"


def strict_bigint(c: Column | str) -> Column:
    """A log integer field as bigint, or NULL when it is not one.

    The field may carry surrounding white space; what remains must be an
    optional sign followed by ASCII digits and fit in 64 bits.  Spark's own
    cast would also accept ``1.5``, so the shape is checked first.  Trimming
    ASCII white space is a cheap character-set trim; only a field that does
    not read after it goes through the full Unicode white-space strip.
    """
    col = _col(c)
    fast = F.trim(col, F.lit(_ASCII_SPACE))
    full = strip_space(col)
    return F.when(fast.rlike(_INTEGER), fast.try_cast("bigint")).when(full.rlike(_INTEGER), full.try_cast("bigint"))


def split_ids(c: Column | str) -> Column:
    """Split a comma-joined id list the way the log's writers read it.

    Trailing empty pieces are dropped, inner ones kept, pieces stay
    untrimmed: ``1,2,`` -> [1, 2]; ``1,,2`` -> [1, '', 2]; ``,`` -> [];
    the empty string -> ['']; NULL -> NULL.
    """
    col = _col(c)
    head = F.regexp_replace(col, r",+\z", "")
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when((head == "") & (col != ""), F.array().cast("array<string>"))
        .otherwise(F.split(head, ",", -1))
    )


def is_canonical_id(c: Column | str) -> Column:
    """True when the text is a plain decimal integer: no sign, space or leading zero."""
    return _col(c).rlike(r"^(0|[1-9][0-9]*)\z")


def canonical_id(c: Column | str) -> Column:
    """The integer an id text reads as after trimming white space and leading zeros.

    NULL when what is left is not all digits (the empty piece, a sign, letters)
    or does not fit in 64 bits.
    """
    s = strip_space(c)
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint"))
