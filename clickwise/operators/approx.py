"""Approximate answers in one pass and small memory.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) with
  a 1% relative standard deviation; partial sketches merge across tasks.
* Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary).
* Heavy hitters use the Misra-Gries frequent-items summary: each partition
  keeps at most ``capacity`` counters, summaries merge by adding counters,
  and every estimate undercounts its item by at most ``N / (capacity + 1)``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the tasks so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
FREQUENT_CAPACITY = 2_000


def approx_distinct(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``(key, name)``: approximate number of distinct non-null ``value`` per ``key``."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, DISTINCT_RSD).cast("double").alias(name))


def approx_quantiles(df: DataFrame, value: str, qs: list[float], name: str) -> DataFrame:
    """``(q, name)``: approximate ``q``-quantiles of ``value``; each is a value of the column."""
    summary = df.agg(F.percentile_approx(value, qs, QUANTILE_ACCURACY).alias("_v"))
    return summary.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias(name)))
    ).select(F.col("q").cast("double").alias("q"), F.col(name).cast("bigint").alias(name))


def _prune(counters: pd.Series, capacity: int) -> pd.Series:
    """Keep at most ``capacity`` counters: subtract the (capacity+1)-th largest from all."""
    if len(counters) <= capacity:
        return counters
    cut = counters.nlargest(capacity + 1).iloc[-1]
    counters = counters - cut
    return counters[counters > 0]


def _summaries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["item"].value_counts()
            counters = _prune(counters.add(counts, fill_value=0).astype("int64"), capacity)
        yield pd.DataFrame({"item": counters.index.astype(str), "count": counters.values.astype("int64")})

    return summarize


def frequent_items(items: DataFrame, item: str, capacity: int = FREQUENT_CAPACITY) -> DataFrame:
    """``(item, est)``: Misra-Gries estimates of the most frequent values of ``item``.

    Every partition reduces its rows to at most ``capacity`` counters; the
    per-partition summaries are then added item by item.  For any item,
    ``true - N/(capacity+1) <= est <= true`` with N the number of rows.
    """
    local = items.select(F.col(item).alias("item")).mapInPandas(
        _summaries(capacity), "item string, count bigint"
    )
    return local.groupBy(F.col("item").alias(item)).agg(F.sum("count").cast("double").alias("est"))
