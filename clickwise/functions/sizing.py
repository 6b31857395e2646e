"""Spreading small inputs over the cores."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Parts that the rows of one file split are dealt to.
_PARTS_OF_SPLIT = 16


def parts_of(table: DataFrame) -> int | None:
    """Into how many parts to shuffle a stored table's rows; None, for Spark's own choice, if it is small.

    Log rows compress well: a file split, or the shuffled data that Spark
    gives to one task, may hold millions of them, too many for a task that
    keeps a table of distinct keys.
    """
    try:
        splits = table.rdd.getNumPartitions()
    except Exception:
        # sessions without the RDD API (Spark Connect)
        return None
    return splits * _PARTS_OF_SPLIT if splits > 1 else None


def deal(df: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """Rows hash partitioned by ``keys`` into ``parts``; as they are if that is None."""
    return df.repartition(parts, *keys) if parts else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows read from few file splits over all cores before heavy per-row work.

    A table stored as one small file is read by one task, so everything up
    to the first shuffle would run on one core.  When the frame has fewer
    partitions than the session's default parallelism it is hash
    partitioned on ``keys`` (deterministic, so a retried task sees the same
    rows); a large input, already read by many tasks, is returned as is.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # sessions without the RDD API (Spark Connect) keep the frame as it is
        return df
    if partitions >= target:
        return df
    return df.repartition(target, *keys)
