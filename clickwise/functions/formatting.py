"""Number formatting as the report lines print it."""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def java_double_text(x: float) -> str:
    """A double as the JVM prints it, with the shortest round-trip digits.

    Plain notation with at least one digit after the point for magnitudes in
    [1e-3, 1e7); otherwise ``d.dddE±n`` with at least one digit after the point.
    """
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return "NaN" if x is not None else None
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    digits, exp = _shortest_digits(abs(x))
    # value = 0.d1d2d3... * 10**exp
    if 1e-3 <= abs(x) < 1e7:
        if exp <= 0:
            body = "0." + "0" * (-exp) + digits
        elif exp >= len(digits):
            body = digits + "0" * (exp - len(digits)) + ".0"
        else:
            body = digits[:exp] + "." + digits[exp:]
        return sign + body
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mantissa}E{exp - 1}"


def _shortest_digits(x: float) -> tuple[str, int]:
    """Shortest round-trip significant digits of ``x`` and the decimal exponent."""
    text = repr(x)  # Python's repr is the shortest text that reads back the same
    mant, _, e = text.partition("e")
    exp = int(e) if e else 0
    whole, _, frac = mant.partition(".")
    raw = whole + frac
    stripped = raw.lstrip("0")
    lead_zeros = len(raw) - len(stripped)
    point = len(whole) + exp - lead_zeros
    return (stripped.rstrip("0") or "0"), point


# Ship this module's code with the UDF so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def _double_text_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if pd.isna(v) else java_double_text(float(v)))


def double_text(c: Column | str) -> Column:
    """Column form of :func:`java_double_text`, used on small report tables only."""
    return _double_text_udf(F.col(c) if isinstance(c, str) else c)
