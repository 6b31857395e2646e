"""Compare a job's DataFrame with its result SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("action_lines", "visit_actions", "categories", "cities", "products", "funnel_paths", "category_totals")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def rows_of_df(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())


def compare(df, con, sql: str) -> str | None:
    """None when equal, else a short description of the difference."""
    scols, srows = rows_of_df(df)
    ocols, orows = rows_of_sql(con, sql)
    if scols != ocols:
        return f"columns differ: spark {scols} vs sql {ocols}"
    if srows != orows:
        extra = list((srows - orows).elements())[:5]
        missing = list((orows - srows).elements())[:5]
        return (
            f"rows differ: spark {sum(srows.values())} vs sql {sum(orows.values())}; "
            f"only in spark {extra}; only in sql {missing}"
        )
    return None
