"""Drops lines that a large share of a site's pages repeat: menus, notices, footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.session import run_dir

# A line on more than this share of a site's pages is boilerplate ...
MAX_RATIO = 0.03
# ... if it is on so many pages at least; else a small site's every line would go.
LEAST_PAGES = 5


def html_lines(html: Column) -> Column:
    """A page's visible text, with a line for each block of the page."""
    text = F.regexp_replace(html, r"(?is)<(script|style|title)\b.*?</\1\s*>|<!--.*?-->", "")
    text = F.regexp_replace(text, r"(?i)</?(p|div|li|ul|ol|h[1-6]|br|tr|td|table|article|nav|footer|header|section)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    return F.btrim(F.regexp_replace(text, r"\s*\n\s*", "\n"), F.lit("\n"))


def url_host(url: Column) -> Column:
    """The lower-case host name of a URL; null where it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def _key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r\x0b\x0c")))


def _blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\x0c")) == ""


def boilerplate(
    df: DataFrame, site_col: str, text_col: str, max_ratio: float = MAX_RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """Per site its number of ``_pages`` and the keys of its ``_boilerplate`` lines.

    A page counts once for a line that it repeats, and pages with the same lines count as one:
    copies of a page don't make its text boilerplate.  A site can't have more boilerplate lines
    than lines per page divided by ``max_ratio``, so the keys fit in a row.
    """
    site, text = F.col(f"`{site_col}`").alias("_site"), F.col(f"`{text_col}`")
    lines = F.filter(F.split(text, "\n"), lambda line: ~_blank(line))
    # null stands for the page itself: one aggregation counts pages and lines
    keys = F.concat(F.array(F.lit(None).cast("bigint")), F.coalesce(F.array_distinct(F.transform(lines, _key)), F.array()))
    counts = (
        df.where(site.isNotNull())
        .select(site, keys.alias("_keys"))
        .distinct()
        .select("_site", F.explode("_keys").alias("_line"))
        .groupBy("_site", "_line")
        .agg(F.count(F.lit(1)).alias("_on"))
        .where(F.col("_line").isNull() | (F.col("_on") >= least_pages))
    )
    # Written, so that both uses below share one pass over the texts.
    path = run_dir(df.sparkSession, "site_line_counts")
    counts.write.parquet(path)
    counts = df.sparkSession.read.parquet(path)
    pages = counts.where("_line IS NULL").select("_site", F.col("_on").alias("_pages"))
    frequent = counts.where("_line IS NOT NULL").join(pages, "_site")
    return (
        frequent.where(F.col("_on") > F.lit(max_ratio) * F.col("_pages"))
        .groupBy("_site")
        .agg(F.first("_pages").alias("_pages"), F.collect_list("_line").alias("_boilerplate"))
    )


def drop_boilerplate(
    df: DataFrame,
    site_col: str,
    text_col: str = "text",
    max_ratio: float = MAX_RATIO,
    least_pages: int = LEAST_PAGES,
) -> DataFrame:
    """``df`` with its site's boilerplate lines taken out of every text, and the number of ``lines_dropped``.

    Lines are compared without white space around them; blank lines stay.  Texts without a
    site, and null texts, stay as they are.
    """
    # Written, so that Spark knows its size before it chooses how to join it.
    path = run_dir(df.sparkSession, "site_boilerplate")
    boilerplate(df, site_col, text_col, max_ratio, least_pages).write.parquet(path)
    found = df.sparkSession.read.parquet(path).select(F.col("_site"), F.col("_boilerplate"))
    names = [c for c in df.columns if c != "lines_dropped"]
    rows = df.join(found, F.col(f"`{site_col}`") == F.col("_site"), "left")
    lines = F.split(F.col(f"`{text_col}`"), "\n")
    kept = F.filter(lines, lambda line: _blank(line) | ~F.array_contains("_boilerplate", _key(line)))
    touched = F.col("_boilerplate").isNotNull() & F.col(f"`{text_col}`").isNotNull()
    rows = rows.withColumn("_kept", F.when(touched, kept))
    text = F.when(touched, F.array_join("_kept", "\n")).otherwise(F.col(f"`{text_col}`"))
    dropped = F.when(touched, F.size(lines) - F.size("_kept")).otherwise(0).cast("bigint")
    return rows.select(
        *[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in names], dropped.alias("lines_dropped")
    )
