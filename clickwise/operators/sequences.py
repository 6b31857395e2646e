"""The runs of pages that visitors follow most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.sizing import deal
from clickwise.operators.sessions import ACTIONS, SessionOrder, keyed_by_chunk
from clickwise.session import run_dir


def page_windows(actions: DataFrame, width: int, order: SessionOrder = ACTIONS) -> DataFrame:
    """``(session, pages)``: every action's page and those of the next ``width - 1`` actions of its session.

    Pages stand in structs, as lists leave out NULL.  A window near the end
    of a chunk goes on with the first rows of the next chunks; only these few
    windows meet the small table of chunk beginnings.
    """
    rows = keyed_by_chunk(actions.select(order.session, order.time, order.row_id, "page_id"), order).distinct()
    within = Window.partitionBy(order.session, "_chunk").orderBy(*order.keys)
    local = rows.select(
        order.session,
        "_chunk",
        F.row_number().over(within).alias("_pos"),
        F.collect_list(F.struct("page_id")).over(within.rowsBetween(0, width - 1)).alias("pages"),
    )
    # every chunk has a row, so the next width - 1 chunks are enough
    later = Window.partitionBy(order.session).orderBy("_chunk").rowsBetween(1, width - 1)
    begins = local.where("_pos = 1").select(order.session, "_chunk", F.flatten(F.collect_list("pages").over(later)).alias("_later"))
    whole = F.size("pages") == width
    tails = local.where(~whole).join(begins, [order.session, "_chunk"])
    return local.where(whole).select(order.session, "pages").unionByName(
        tails.select(order.session, F.slice(F.concat("pages", "_later"), 1, width).alias("pages"))
    )


def frequent_page_sequences(
    actions: DataFrame, shortest: int = 3, longest: int = 5, percent: int = 1, order: SessionOrder = ACTIONS
) -> DataFrame:
    """Runs of ``shortest`` to ``longest`` directly following pages that ``percent`` of all sessions hold.

    A longer run is no more frequent than the runs within it.  So runs are
    counted size by size, and a run is only counted where both of its parts
    that are one page shorter were frequent; rare runs, which are most, never
    reach the larger sizes.  A page may repeat; a run with a NULL page counts
    nowhere.
    """
    spark, folder = actions.sparkSession, run_dir(actions.sparkSession, "page_sequences")
    page_windows(actions, longest, order).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    total = windows.select(F.count_distinct(order.session)).first()[0]
    text = lambda first, size: F.array_join(F.transform(F.slice("pages", first, size), lambda p: p["page_id"].cast("string")), ",")
    for size in range(shortest, longest + 1):
        whole = (F.size("pages") >= size) & ~F.exists(F.slice("pages", 1, size), lambda p: p["page_id"].isNull())
        runs = windows.where(whole).select(
            order.session, text(1, size).alias("run"), text(1, size - 1).alias("_begin"), text(2, size - 1).alias("_end")
        )
        if size > shortest:
            shorter = spark.read.parquet(f"{folder}/runs-{size - 1}")
            for part in ("_begin", "_end"):
                runs = runs.join(shorter.select(F.col("pages").alias(part)), part, "left_semi")
        held = deal(runs.select("run", order.session), order.parts, "run", order.session).groupBy("run", order.session).agg(F.count(F.lit(1)).alias("_n"))
        counts = held.groupBy("run").agg(F.count(F.lit(1)).alias("sessions"), F.sum("_n").alias("hits"))
        counts.where(F.col("sessions") * 100 >= total * percent).select(
            F.col("run").alias("pages"),
            F.lit(size).cast("bigint").alias("n_pages"),
            "sessions",
            "hits",
            (F.col("sessions") / F.lit(total)).alias("session_share"),
        ).write.parquet(f"{folder}/runs-{size}")
    return spark.read.parquet(*[f"{folder}/runs-{size}" for size in range(shortest, longest + 1)])
