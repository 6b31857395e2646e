"""Page conversion kept current while rows arrive late and out of order.

A late row that lands between two stored rows of its session replaces
their hop with two new hops.  The rows are kept in files, gathered by session
and hour, and each batch reads only what its own rows can change:

* hops within an hour change only where late rows join an hour that has rows
  already, so of earlier rows only those of such hours are read;
* hops from one hour into the next follow from each hour's first and last page.

The differences are added to running hop and view counters.  Below one folder lie:

* ``hops``    - running ``(from_page, to_page, n)`` counters, one version per batch;
* ``views``   - running ``(page_id, n)`` counters, one version per batch;
* ``chunks``  - every row received: one list for each session and hour of a batch;
* ``ends``    - first and last page of each session's hour, as of the last batch that touched it.

Every write belongs to one batch and is replaced if that batch is replayed,
and each batch reads only state written by earlier batches.

A stream of many small batches can keep the rows in its own keyed state instead,
see :mod:`clickwise.streaming.page_state`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickwise.operators import pageflow as pf
from clickwise.operators.sessions import ACTIONS
from clickwise.session import path_exists
from clickwise.streaming import versioned as vt
from clickwise.streaming.jobs import start_with
from clickwise.streaming.page_state import page_changes

_ROW = "struct<action_time:string,action_id:bigint,page_id:bigint>"
CHUNKS_SCHEMA = f"session_id string, hour string, rows array<{_ROW}>"
ENDS_SCHEMA = "session_id string, hour string, first bigint, last bigint, batch bigint"
HOPS_SCHEMA = "from_page bigint, to_page bigint, n bigint"
VIEWS_SCHEMA = "page_id bigint, n bigint"
_CHUNK = ("session_id", "hour")
_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _add(previous: DataFrame | None, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    both = delta if previous is None else previous.unionByName(delta)
    return both.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n")).where(F.col("n") != 0)


def _chunks(rows: DataFrame) -> DataFrame:
    """The rows of each session and hour as one list, in order."""
    hour = F.coalesce(F.substring("action_time", 1, ACTIONS.chunk_chars), F.lit(""))
    keyed = rows.select("session_id", hour.alias("hour"), F.struct("action_time", "action_id", "page_id").alias("row"))
    # dealt out first, so that lists are built once and not by every reader of the batch
    return keyed.repartition(*_CHUNK).groupBy(*_CHUNK).agg(F.sort_array(F.collect_list("row")).alias("rows"))


def _with_keys_of(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Rows whose session and hour are among others' (``left_semi``) or are not (``left_anti``)."""
    keys = others.select(F.col("session_id").alias("_session"), F.col("hour").alias("_hour"))
    return rows.join(keys, F.col("session_id").eqNullSafe(F.col("_session")) & (F.col("hour") == F.col("_hour")), how)


def _stored_ends(new: DataFrame, batch_id: int, root: str) -> DataFrame:
    """The hours that earlier batches stored for a batch's sessions, and whether the batch has rows of them (``late``)."""
    spark = new.sparkSession
    if not path_exists(spark, f"{root}/ends"):
        return spark.createDataFrame([], ENDS_SCHEMA + ", late boolean")
    sessions = new.groupBy(F.col("session_id").alias("_session")).agg(F.collect_list("hour").alias("_hours"))
    stored = spark.read.schema(ENDS_SCHEMA).parquet(f"{root}/ends").where(F.col("batch") < batch_id)
    known = stored.join(sessions, F.col("session_id").eqNullSafe(F.col("_session")))
    return known.select(*stored.columns, F.array_contains("_hours", F.col("hour")).alias("late"))


def _before_and_after(new: DataFrame, late: DataFrame, root: str) -> DataFrame:
    """Each session's hour that a batch has rows of, with all its pages ``before`` and ``after`` the batch."""
    spark = new.sparkSession
    batches = [r.batch for r in late.select("batch").distinct().collect()]
    none = F.array().cast(f"array<{_ROW}>")
    first_seen = _with_keys_of(new, late, "left_anti").select(*_CHUNK, none.alias("before"), F.col("rows").alias("after"))
    if batches:
        stored = spark.read.schema(CHUNKS_SCHEMA).parquet(*[f"{root}/chunks/batch={b}" for b in batches])
        old = _with_keys_of(stored, late, "left_semi").select(*_CHUNK, F.col("rows").alias("before"), F.col("rows").alias("after"))
        joined = _with_keys_of(new, late, "left_semi").select(*_CHUNK, none.alias("before"), F.col("rows").alias("after"))
        in_order = lambda c: F.sort_array(F.flatten(F.collect_list(c))).alias(c)
        changed = old.unionByName(joined).groupBy(*_CHUNK).agg(in_order("before"), in_order("after"))
        first_seen = first_seen.unionByName(changed)
    return first_seen.select(*_CHUNK, F.col("before.page_id").alias("before"), F.col("after.page_id").alias("after"))


def _changes_within(chunks: DataFrame) -> DataFrame:
    """Changed hops inside the hours, and changed views as hops to NULL."""
    follow = lambda pages, n: F.zip_with(
        pages, F.slice(pages, 2, F.size(pages)), lambda a, b: F.struct(a.alias("page"), b.alias("next"), F.lit(n).cast("bigint").alias("n"))
    )
    pairs = chunks.select(F.inline(F.concat(follow(F.col("after"), 1), follow(F.col("before"), -1))))
    counts = pairs.where(F.col("page").isNotNull()).groupBy("page", "next").agg(F.sum("n").alias("n"))
    view = F.struct(F.col("page").alias("from_page"), F.lit(None).cast("bigint").alias("to_page"), "n")
    hop = F.struct(F.col("page").alias("from_page"), F.col("next").alias("to_page"), "n")
    return counts.select(F.inline(F.when(F.col("next").isNull(), F.array(view)).otherwise(F.array(view, hop))))


def _changes_between(stored: DataFrame, now: DataFrame) -> DataFrame:
    """Changed hops from the last page of an hour to the first of the session's next one."""
    side = lambda ends, n: ends.select(*now.columns, F.lit(n).cast("bigint").alias("n"))
    sides = side(stored, -1).unionByName(side(stored, 1)).unionByName(side(now, 1)).repartition("session_id", "n")
    newest = sides.groupBy(*_CHUNK, "n").agg(F.max_by(F.struct("first", "last"), "batch").alias("ends"))
    following = F.lead("ends.first").over(Window.partitionBy("session_id", "n").orderBy("hour"))
    hops = newest.select(F.col("ends.last").alias("from_page"), following.alias("to_page"), "n")
    return hops.where("from_page IS NOT NULL AND to_page IS NOT NULL").groupBy("from_page", "to_page").agg(F.sum("n").alias("n"))


def update_page_flow(batch: DataFrame, batch_id: int, root: str) -> None:
    """Fold one micro-batch of action rows into the page-flow state under ``root``."""
    spark = batch.sparkSession
    _chunks(batch).write.mode("overwrite").parquet(f"{root}/chunks/batch={batch_id}")
    new = spark.read.schema(CHUNKS_SCHEMA).parquet(f"{root}/chunks/batch={batch_id}")
    # few sessions go on from one batch to the next, and fewer hours
    stored = _stored_ends(new, batch_id, root).persist()
    late = stored.where("late").select(*_CHUNK, "batch").persist()

    chunks = _before_and_after(new, late, root)
    ends = chunks.select(*_CHUNK, F.get("after", F.lit(0)).alias("first"), F.element_at("after", -1).alias("last"))
    ends.write.mode("overwrite").parquet(f"{root}/ends/batch={batch_id}")
    now = spark.read.schema(ENDS_SCHEMA.rsplit(", ", 1)[0]).parquet(f"{root}/ends/batch={batch_id}")
    between = _changes_between(stored, now.withColumn("batch", F.lit(batch_id).cast("bigint")))
    add_changes(_changes_within(chunks).unionByName(between), batch_id, root)
    late.unpersist()
    stored.unpersist()


def current_rates(spark: SparkSession, root: str, path: Sequence[int] = pf.DEFAULT_PATH) -> DataFrame:
    """Rates of a path's hops from the latest finished counters."""
    hops = vt.latest(spark, f"{root}/hops", schema=HOPS_SCHEMA)
    views = vt.latest(spark, f"{root}/views", schema=VIEWS_SCHEMA)
    if hops is None or views is None:
        return spark.createDataFrame(
            [], "from_page bigint, to_page bigint, hop_count bigint, page_views bigint, conversion_rate double"
        )
    counts = hops.select("from_page", "to_page", F.col("n").alias("hop_count")).join(
        F.broadcast(pf.hops_frame(spark, path)), ["from_page", "to_page"], "left_semi"
    )
    return pf.rates(counts, views.select("page_id", F.col("n").alias("page_views")))


def add_changes(changes: DataFrame, batch_id: int, root: str) -> None:
    """Add one micro-batch's changes of hops and views to the running counters under ``root``."""
    spark = changes.sparkSession
    changes = changes.persist()
    hops = vt.latest(spark, f"{root}/hops", before=batch_id, schema=HOPS_SCHEMA)
    vt.write_version(_add(hops, changes.where("to_page IS NOT NULL"), ["from_page", "to_page"]), f"{root}/hops", batch_id)
    seen = changes.where("to_page IS NULL").select(F.col("from_page").alias("page_id"), "n")
    views = vt.latest(spark, f"{root}/views", before=batch_id, schema=VIEWS_SCHEMA)
    vt.write_version(_add(views, seen, ["page_id"]), f"{root}/views", batch_id)
    changes.unpersist()


def start_page_flow(
    actions: DataFrame,
    state_root: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    state_partitions: int | None = None,
    keyed_state: bool = False,
) -> StreamingQuery:
    """Keep hop and view counters current as action rows arrive, late ones included.

    The rows are kept in files below ``state_root``.  With ``keyed_state`` they
    are kept in the stream's own state, by session and hour, and looked up one
    by one: that suits many small batches, not a few large ones.
    """
    spark = actions.sparkSession
    if not keyed_state:
        writer = actions.writeStream.foreachBatch(lambda b, i: update_page_flow(b, i, state_root))
        return start_with(spark, writer, checkpoint, available_now, interval, state_partitions)
    writer = page_changes(actions).writeStream.foreachBatch(lambda b, i: add_changes(b, i, state_root))
    previous = spark.conf.get(_STORE_SETTING)
    # the only state store that keeps more than one value a key; the query takes a copy of the setting
    spark.conf.set(_STORE_SETTING, _ROCKSDB)
    try:
        return start_with(spark, writer, checkpoint, available_now, interval, state_partitions)
    finally:
        spark.conf.set(_STORE_SETTING, previous)
