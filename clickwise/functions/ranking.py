"""Ordering and ranking helpers.

Top-k results use Spark's TakeOrderedAndProject (a bounded heap per task),
per-group top-k uses ``row_number`` with a limit that Spark pushes below the
shuffle, and a full ranking of an unbounded table never routes all rows
through one task: rows are range partitioned, each partition is numbered
locally and shifted by the sizes of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``; all rows if fewer."""
    head = df.orderBy(*order).limit(n)
    # at most n rows reach this window, so one partition is fine
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of every group, ranked 1..n within the group."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(F.col(rank_col) <= n)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row with its 1-based position in ``order`` (which must be total).

    Spark sorts by range partitioning; ``monotonically_increasing_id`` then
    numbers rows inside each sorted partition and keeps the partition index
    in its high bits.  The sorted rows are checkpointed so that the partition
    sizes and the row numbers come from the same materialised data, then
    each row adds the number of rows in the partitions before its own.  The
    offsets table has one row per partition, a bound known in advance, so it
    is broadcast.
    """
    work_dir(df.sparkSession)
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_rank_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rank_id"), _LOCAL_BITS)
    local = F.col("_rank_id").bitwiseAND((1 << _LOCAL_BITS) - 1)
    sizes = numbered.groupBy(part.alias("_rank_part")).agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_rank_part", F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset")
    )
    ranked = numbered.join(F.broadcast(offsets), part == F.col("_rank_part"))
    return ranked.withColumn(
        rank_col, (F.col("_rank_offset") + local + 1).cast("bigint")
    ).drop("_rank_id", "_rank_part", "_rank_offset")
