"""Hot-category jobs: counters and rankings of product categories."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickwise.functions.behavior import behavior_of, is_click, is_order, is_payment
from clickwise.functions.sizing import spread
from clickwise.functions.text import canonical_id, is_canonical_id, split_ids
from clickwise.functions.times import text_time
from clickwise.operators import categories as cat
from clickwise.operators import mentions as m
from clickwise.session import path_exists, run_dir
from clickwise.sinks.tables import read_written, replace_partitions, write_table
from clickwise.sources.action_log import has_all_fields, split_lines, well_formed_fields, well_formed_of_split
from clickwise.sources.tables import read_table

log = logging.getLogger(__name__)

COUNTS_SCHEMA = "category_id string, click_count bigint, order_count bigint, pay_count bigint"
RANKING_SCHEMA = "rank bigint, " + COUNTS_SCHEMA


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_actions")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "action_lines"), "line_id")


# ---------------------------------------------------------------- raw log jobs


def seen_counts(seen: Observation, result: DataFrame, lines: DataFrame, counts: list[Column]) -> dict:
    """The ``counts`` that ``seen`` gathered over ``lines`` while ``result`` was made.

    Spark drops a plan's observed counts when its result turns out to be
    empty; the lines are then counted on their own.
    """
    return lines.agg(*counts).first().asDict() if result.isEmpty() else dict(seen.get)


def _field_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("lines"), F.count_if(~has_all_fields()).alias("rejected_lines")]


def observed_fields(lines: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Well-formed lines as named text fields, counting all and rejected lines on the way.

    The counts are gathered by the same scan that feeds the analysis and can
    be read from the returned observation once an action has run.
    """
    seen = Observation(name)
    return well_formed_of_split(split_lines(lines).observe(seen, *_field_counts())), seen


def ranking_from_lines(lines: DataFrame, mode: str = m.EXCLUSIVE, n: int = 10, joined: bool = False) -> DataFrame:
    """Top ``n`` categories of raw log lines with exactly 13 fields."""
    inp = m.from_fields(well_formed_fields(lines))
    if joined:
        return cat.top_categories(joined_counts(inp, mode), n)
    return cat.top_categories(cat.category_counts(inp, mode), n)


def joined_counts(inp: DataFrame, mode: str = m.INDEPENDENT) -> DataFrame:
    """The click, order and payment counts of every category side by side.

    One aggregation gives all three, which equals joining three single
    counts by category without their extra scans and shuffles.
    """
    return cat.count_mentions(m.mentions(inp, mode, keep=[]))


def run_line_ranking(
    spark: SparkSession,
    lines: DataFrame,
    out_path: str,
    mode: str = m.EXCLUSIVE,
    n: int = 10,
    joined: bool = False,
    write_mode: str = "errorifexists",
) -> dict:
    """Rank categories of raw log lines, write the ranking at ``out_path``.

    Returns the line counts seen by the scan: all lines and those left out for
    not having exactly 13 fields.
    """
    fields, seen = observed_fields(lines, f"lines-{mode}")
    inp = m.from_fields(fields)
    counts = joined_counts(inp, mode) if joined else cat.category_counts(inp, mode)
    write_table(cat.top_categories(counts, n), out_path, mode=write_mode)
    stats = seen_counts(seen, lines.sparkSession.read.parquet(out_path), split_lines(lines), _field_counts())
    log.info("ranked %s lines, left out %s without 13 fields", stats.get("lines"), stats.get("rejected_lines"))
    return stats


def hot_categories_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories of the raw log, each line counted under its first behaviour only."""
    out = run_dir(spark, "hot_categories_top10")
    run_line_ranking(spark, _lines(spark, data_dir), out, m.EXCLUSIVE)
    return read_written(spark, out, RANKING_SCHEMA)


def hot_categories_top10_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories of the raw log, behaviours counted independently and joined by category."""
    out = run_dir(spark, "hot_categories_top10_joined")
    run_line_ranking(spark, _lines(spark, data_dir), out, m.INDEPENDENT, joined=True)
    return read_written(spark, out, RANKING_SCHEMA)


# ------------------------------------------------------------ typed table jobs


def hot_categories_top10_unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories, independent counting, from stacked single counts."""
    inp = m.from_actions(_actions(spark, data_dir))
    stacked = cat.stacked_counts(cat.count_mentions(m.independent_mentions(inp, keep=[])))
    return cat.top_categories(cat.merge_counts(stacked), 10)


def hot_categories_top10_pivoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories, exclusive counting, by pivoting behaviour-tagged mentions."""
    inp = m.from_actions(_actions(spark, data_dir))
    return cat.top_categories(cat.pivoted_counts(m.exclusive_mentions(inp, keep=[])), 10)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of every category named in the typed table, exclusive counting."""
    return cat.category_counts(m.from_actions(_actions(spark, data_dir)), m.EXCLUSIVE)


def rank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category with its rank, exclusive counting."""
    return cat.rank_categories(category_counts(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` categories of the full ranking."""
    return cat.top_categories(category_counts(spark, data_dir), n)


def top_categories_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three categories of the full ranking."""
    return top_categories(spark, data_dir, 3)


def hot_categories_top10_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories with every re-delivered action counted once."""
    actions = _actions(spark, data_dir).dropDuplicates(["action_id"])
    return cat.top_categories(cat.category_counts(m.from_actions(actions), m.EXCLUSIVE), 10)


def hot_categories_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories of every log date."""
    inp = m.from_actions(_actions(spark, data_dir), keep=["date"])
    counts = cat.category_counts(inp, m.EXCLUSIVE, groups=["date"])
    return cat.top_categories_per_group(counts, ["date"], 10)


def with_area(spark: SparkSession, data_dir: str, actions: DataFrame) -> DataFrame:
    """Actions with the ``area`` of their city; NULL for an unknown or missing city."""
    cities = read_table(spark, data_dir, "cities").select("city_id", "area")
    return actions.join(cities, "city_id", "left")


def hot_categories_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories within every city area."""
    actions = with_area(spark, data_dir, _actions(spark, data_dir))
    counts = cat.category_counts(m.from_actions(actions, keep=["area"]), m.EXCLUSIVE, groups=["area"])
    return cat.top_categories_per_group(counts, ["area"], 10)


def hot_categories_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top ten categories with their names and departments."""
    top = hot_categories_top10_pivoted(spark, data_dir)
    names = read_table(spark, data_dir, "categories").select(
        F.col("category_id").cast("string").alias("category_id"), "category_name", "department"
    )
    named = top.join(names, "category_id", "left")
    return named.select(
        "rank", "category_id", "category_name", "department", "click_count", "order_count", "pay_count"
    )


def city_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters per city and category, with city names."""
    inp = m.from_actions(_actions(spark, data_dir), keep=["city_id"])
    counts = cat.category_counts(inp, m.EXCLUSIVE, groups=["city_id"])
    cities = read_table(spark, data_dir, "cities").select("city_id", "city_name")
    return counts.join(cities, "city_id", "left").select(
        "city_id", "city_name", "category_id", "click_count", "order_count", "pay_count"
    )


def category_step_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per click and payments per order of every category, independent counting."""
    counts = cat.category_counts(m.from_actions(_actions(spark, data_dir)), m.INDEPENDENT)
    return counts.select(
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
        F.try_divide(F.col("order_count").cast("double"), F.nullif(F.col("click_count"), F.lit(0))).alias(
            "order_per_click"
        ),
        F.try_divide(F.col("pay_count").cast("double"), F.nullif(F.col("order_count"), F.lit(0))).alias(
            "pay_per_order"
        ),
    )


def noncanonical_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category texts that are not plain decimal integers, with the id they read as."""
    mentions = m.exclusive_mentions(m.from_actions(_actions(spark, data_dir)), keep=[])
    odd = mentions.where(~is_canonical_id("category_id"))
    return odd.groupBy(F.col("category_id").alias("category_text")).agg(
        F.count(F.lit(1)).alias("mentions")
    ).select("category_text", "mentions", canonical_id("category_text").alias("canonical_id"))


def category_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per category mention, tagged with the behaviour that names it."""
    inp = m.from_actions(_actions(spark, data_dir), keep=["action_id"])
    return m.exclusive_mentions(inp).select("action_id", "category_id", "behavior")


def classify_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action row with its single behaviour."""
    return _actions(spark, data_dir).select("action_id", "session_id", behavior_of().alias("behavior"))


# ------------------------------------------------------------ persisted counters


def write_daily_counts(actions: DataFrame, out_path: str, dates: list[str] | None = None) -> str:
    """Write per-date counters, one folder per log date.

    Without ``dates`` every date is written to a new table at ``out_path``.
    With ``dates`` only those dates are recomputed and only their folders
    replaced, the rest of the table is left as it is; the date filter
    reaches the Parquet scan.  A requested date without rows loses its old
    counters.  Folder names can't tell an empty date from none, so the
    column ``log_date`` has the date as stored.
    """
    if dates is not None:
        actions = actions.where(F.col("date").isin(dates))
    counts = cat.category_counts(m.from_actions(actions, keep=["date"]), m.EXCLUSIVE, groups=["date"])
    # a date's counters are a few rows: one file per date folder
    counts = counts.withColumn("log_date", F.col("date")).repartition("date")
    if dates is None:
        return write_table(counts, out_path, partition_by=["date"])
    replace_partitions(counts, out_path, ["date"])
    spark, held = actions.sparkSession, {r.date for r in counts.select("date").distinct().collect()}
    for date in set(dates) - held:
        if path_exists(spark, f"{out_path}/date={date}"):
            counts.drop("date").limit(0).write.mode("overwrite").parquet(f"{out_path}/date={date}")
    return out_path


def category_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date counters, written one folder per date and read back."""
    out = run_dir(spark, "category_counts_daily")
    write_daily_counts(_actions(spark, data_dir), out)
    daily = read_written(spark, out, COUNTS_SCHEMA + ", log_date string, date string")
    return daily.select(F.col("log_date").alias("date"), "category_id", "click_count", "order_count", "pay_count")


def upsert_totals(previous: DataFrame, additions: DataFrame, out_path: str, mode: str = "errorifexists") -> str:
    """Write ``previous + additions`` as the new totals table at ``out_path``.

    The new totals are a function of the previous snapshot and the month's
    counters only, never of ``out_path``'s current content.  A finished run
    is never applied again (the table exists, the write is refused); a rerun
    that may replace a stopped run's output passes ``mode="overwrite"`` and
    writes the same table: the month is applied once.
    """
    return write_table(cat.merge_counts(previous, additions), out_path, mode=mode)


def upsert_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals plus this month's counters, written as the new totals."""
    previous = read_table(spark, data_dir, "category_totals")
    month = category_counts(spark, data_dir)
    out = run_dir(spark, "category_totals")
    upsert_totals(previous, month, out)
    return read_written(spark, out, COUNTS_SCHEMA)


# ------------------------------------------------------------ building blocks


def click_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action rows that hold a click."""
    return _actions(spark, data_dir).where(is_click())


def order_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action rows that hold an order."""
    return _actions(spark, data_dir).where(is_order())


def payment_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action rows that hold a payment."""
    return _actions(spark, data_dir).where(is_payment())


def _list_pieces(spark: SparkSession, data_dir: str, column: str, present) -> DataFrame:
    rows = _actions(spark, data_dir).where(present(column))
    return rows.select("action_id", F.explode(split_ids(column)).alias("category_id"))


def order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(action_id, category_id)``: one row per piece of every order's category list."""
    return _list_pieces(spark, data_dir, "order_category_ids", is_order)


def payment_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(action_id, category_id)``: one row per piece of every payment's category list."""
    return _list_pieces(spark, data_dir, "pay_category_ids", is_payment)


def category_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exclusive category mention as a one-hot click, order, payment triple."""
    inp = m.from_actions(_actions(spark, data_dir), keep=["action_id"])
    return m.indicators(m.exclusive_mentions(inp))


def click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per category."""
    return cat.click_counts(m.from_actions(_actions(spark, data_dir)))


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order mentions per category, one per list piece."""
    return cat.order_counts(m.from_actions(_actions(spark, data_dir)))


def payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment mentions per category, one per list piece."""
    return cat.payment_counts(m.from_actions(_actions(spark, data_dir)))


def category_counts_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of every category, independent counting, as three counts joined by category."""
    return joined_counts(m.from_actions(_actions(spark, data_dir)), m.INDEPENDENT)


def category_counts_unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three single counts padded with zeros and stacked: up to three rows per category."""
    mentions = m.independent_mentions(m.from_actions(_actions(spark, data_dir)), keep=[])
    return cat.stacked_counts(cat.count_mentions(mentions))


def category_counts_pivoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of every category, exclusive counting, by pivoting tagged mentions."""
    return cat.pivoted_counts(m.exclusive_mentions(m.from_actions(_actions(spark, data_dir)), keep=[]))


def merge_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date partial counters merged into one table; equals the counters of the whole table."""
    daily = cat.category_counts(m.from_actions(_actions(spark, data_dir), keep=["date"]), m.EXCLUSIVE, groups=["date"])
    return cat.merge_counts(daily.drop("date"))


def hourly_category_counts(spark: SparkSession, data_dir: str, lateness_hours: int = 2) -> DataFrame:
    """Counters per event-time hour and category, leaving out rows that arrived too late.

    A row counts only if it was received before its hour's end plus
    ``lateness_hours``: the batch form of the hourly streaming counters.
    """
    actions = _actions(spark, data_dir)
    hour = F.date_trunc("hour", text_time("action_time")).cast("timestamp_ntz")
    deadline = hour + F.make_dt_interval(F.lit(0), F.lit(1 + lateness_hours))
    kept = actions.withColumn("window_start", hour).where(F.col("received_at") < deadline)
    counts = cat.category_counts(m.from_actions(kept, keep=["window_start"]), m.EXCLUSIVE, groups=["window_start"])
    return counts.select("window_start", "category_id", *cat.COUNT_COLUMNS)


def category_counts_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters rolled up from categories to their departments, exclusive counting.

    A category text joins the categories table on its exact decimal form;
    texts naming no category, and categories without a department, fall in
    the NULL department.  ``categories`` is the number of category texts
    counted in each department.
    """
    counts = category_counts(spark, data_dir)
    departments = read_table(spark, data_dir, "categories").select(
        F.col("category_id").cast("string").alias("category_id"), "department"
    )
    rolled = counts.join(departments, "category_id", "left").groupBy("department")
    return rolled.agg(
        F.count(F.lit(1)).alias("categories"),
        *[F.sum(c).cast("bigint").alias(c) for c in cat.COUNT_COLUMNS],
    )
