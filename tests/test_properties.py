"""Laws that tie the jobs together."""

from __future__ import annotations

import random

from jobs import job
from logs import lines_frame
from pyspark.sql import functions as F

from clickwise.operators import categories as cat
from clickwise.operators import mentions as m
from clickwise.plans.categories import joined_counts, ranking_from_lines, write_daily_counts
from clickwise.plans.ingest import quarantine_table, run_ingest, typed_table
from clickwise.plans.quality import run_export, run_partition_by_behavior
from clickwise.sources.action_log import well_formed_fields
from clickwise.sources.tables import read_table


def _one_behaviour_log(seed: int, n: int = 400) -> list[str]:
    """A made-up log where every line holds at most one behaviour."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        kind = rnd.choice(["search", "click", "order", "pay", "none"])
        ids = ",".join(str(rnd.randrange(1, 12)) for _ in range(rnd.randrange(1, 4)))
        if rnd.random() < 0.1:
            ids += ","
        click = str(rnd.randrange(1, 12)) if kind == "click" else "-1"
        orders = ids if kind == "order" else "null"
        pays = ids if kind == "pay" else "null"
        kw = "kw" if kind == "search" else "null"
        out.append(f"2024-03-01_{i % 7}_s{i % 9}_{rnd.randrange(1, 8)}_2024-03-01 10:{i // 60 % 60:02d}:{i % 60:02d}_{kw}_{click}_{click}_{orders}_{orders}_{pays}_{pays}_3")
    return out


def test_four_rankings_agree_on_one_behaviour_logs(spark):
    for seed in range(3):
        lines = lines_frame(spark, _one_behaviour_log(seed))
        inp = m.from_fields(well_formed_fields(lines))
        results = [
            ranking_from_lines(lines, m.EXCLUSIVE).collect(),
            ranking_from_lines(lines, m.INDEPENDENT, joined=True).collect(),
            cat.top_categories(cat.merge_counts(joined_counts(inp)), 10).collect(),
            cat.top_categories(cat.pivoted_counts(m.exclusive_mentions(inp, keep=[])), 10).collect(),
        ]
        as_sets = [sorted(tuple(r) for r in res) for res in results]
        assert all(s == as_sets[0] for s in as_sets)


def test_repartitioning_changes_nothing(spark, sf0001):
    actions = read_table(spark, sf0001, "visit_actions")
    a = sorted(tuple(r) for r in cat.category_counts(m.from_actions(actions)).collect())
    b = sorted(tuple(r) for r in cat.category_counts(m.from_actions(actions.repartition(13))).collect())
    assert a == b


def test_daily_partials_merge_to_the_total(spark, sf0001, scratch):
    actions = read_table(spark, sf0001, "visit_actions")
    out = write_daily_counts(actions, f"{scratch}/daily")
    daily = spark.read.parquet(out)
    merged = cat.merge_counts(daily.drop("date"))
    total = cat.category_counts(m.from_actions(actions))
    assert sorted(tuple(r) for r in merged.collect()) == sorted(tuple(r) for r in total.select(*merged.columns).collect())


def test_rerunning_dates_replaces_only_them(spark, sf0001, scratch):
    actions = read_table(spark, sf0001, "visit_actions")
    out = f"{scratch}/daily"

    def clicks():
        rows = spark.read.parquet(out).groupBy(F.col("date").cast("string").alias("date")).agg(F.sum("click_count").alias("n"))
        return {r.date: r.n for r in rows.collect()}

    write_daily_counts(actions, out)
    before = clicks()
    # one date has every row twice now, another has none left
    changed = actions.where("date != '2025-06-04'").unionByName(actions.where("date = '2025-06-03'"))
    write_daily_counts(changed, out, dates=["2025-06-03", "2025-06-04"])
    want = before | {"2025-06-03": 2 * before["2025-06-03"]}
    del want["2025-06-04"]
    assert clicks() == want


def test_empty_and_missing_dates_stay_apart(spark, sf0001, scratch):
    date = F.when(F.col("action_id") % 3 == 0, "").when(F.col("action_id") % 3 == 1, F.col("date"))
    actions = read_table(spark, sf0001, "visit_actions").withColumn("date", date)
    folders = run_partition_by_behavior(actions, f"{scratch}/folders").groupBy("date").agg(F.sum("row_count").alias("n"))
    assert {r.date: r.n for r in folders.collect()} == {r.date: r["count"] for r in actions.groupBy("date").count().collect()}


def test_texts_with_line_ends_are_not_exported(spark, sf0001, scratch):
    # made-up keywords that would break a log line in two
    keyword = F.when(F.col("action_id") % 3 == 0, "a\nb").when(F.col("action_id") % 3 == 1, "a\rb").otherwise("ab")
    actions = read_table(spark, sf0001, "visit_actions").limit(300).withColumn("search_keyword", keyword)
    lines = run_export(actions, f"{scratch}/export")
    assert lines.count() > 0 and lines.where("action_id % 3 < 2").count() == 0
    assert spark.read.text(f"{scratch}/export/lines").count() == lines.count()


def test_merge_order_does_not_matter(spark, sf0001):
    totals = read_table(spark, sf0001, "category_totals")
    month = job("category_counts")(spark, sf0001)
    a = sorted(tuple(r) for r in cat.merge_counts(totals, month).collect())
    b = sorted(tuple(r) for r in cat.merge_counts(month, cat.merge_counts(totals)).collect())
    assert a == b


def test_export_then_ingest_round_trips(spark, sf0001, scratch):
    actions = read_table(spark, sf0001, "visit_actions")
    lines = run_export(actions, f"{scratch}/export")
    text = spark.read.text(f"{scratch}/export/lines")
    assert text.count() == lines.count()
    frame = text.select(F.monotonically_increasing_id().alias("line_id"), F.lit("x").alias("file_name"), "value")
    stats = run_ingest(frame, f"{scratch}/landed")
    assert stats.get("quarantine", 0) == 0
    typed = typed_table(spark, f"{scratch}/landed").drop("line_id", "file_name")
    expected = (
        actions.dropDuplicates(["action_id"])
        .join(lines.select("action_id"), "action_id", "left_semi")
        .select(
            *[
                F.coalesce(F.col(c), F.lit(-1)).alias(c) if c in ("click_category_id", "click_product_id")
                else F.coalesce(F.col(c), F.lit("null")).alias(c) if c in ("search_keyword", "order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")
                else F.col(c)
                for c in typed.columns
            ]
        )
    )
    assert sorted(typed.collect()) == sorted(expected.select(*typed.columns).collect())


def test_dedupe_is_idempotent(spark, sf0001):
    once = job("dedupe_visit_actions")(spark, sf0001)
    assert once.count() == once.select("action_id").distinct().count()
    assert once.dropDuplicates(["action_id"]).count() == once.count()


def test_line_and_partition_counts_add_up(spark, sf0001):
    lines = read_table(spark, sf0001, "action_lines").count()
    valid = job("ingest_action_lines")(spark, sf0001).count()
    rejected = job("invalid_line_summary")(spark, sf0001).agg(F.sum("line_count")).first()[0]
    assert valid + rejected == lines
    rows = read_table(spark, sf0001, "visit_actions").count()
    assert job("partition_actions_by_behavior")(spark, sf0001).agg(F.sum("row_count")).first()[0] == rows


def test_ingest_lands_every_line_once(spark, sf0001, scratch):
    lines = read_table(spark, sf0001, "action_lines")
    counts = run_ingest(lines, f"{scratch}/landed")
    typed = typed_table(spark, f"{scratch}/landed")
    quarantined = quarantine_table(spark, f"{scratch}/landed")
    assert typed.count() + quarantined.count() == lines.count()
    assert typed.count() == counts["valid"]
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    ids = typed.select("line_id").unionByName(quarantined.select("line_id"))
    assert ids.distinct().count() == lines.count()


def test_summed_indicators_equal_counts(spark, sf0001):
    inp = m.from_actions(read_table(spark, sf0001, "visit_actions"))
    summed = cat.summed_indicators(m.indicators(m.exclusive_mentions(inp, keep=[])))
    counts = cat.category_counts(inp)
    assert sorted(summed.collect()) == sorted(counts.select(*summed.columns).collect())
