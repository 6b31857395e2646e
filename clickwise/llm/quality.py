"""Quality rules: fixed limits, and robust outliers among the texts of a language and source.

The second rule estimates where the bulk of a group's statistic vectors lies with the
minimum covariance determinant: start from medians, then repeatedly take mean and
covariance of the ``CORE`` share of documents nearest to the last estimate.  One step is one
aggregation: sums per group and distance band, from which the nearest bands are added up.
A text far from its group's bulk, by Mahalanobis distance, is an outlier.

A group with few texts is judged by the estimate of its language over all sources, and a
language with few texts by that of all texts.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm import text_stats
from clickwise.session import run_dir

# Each statistic of the vector with the least spread it is taken to have, so that a group
# made of copies of one text doesn't turn its neighbours into outliers.
SPREAD = {"word_length": 0.45, "symbols": 0.04, "marks": 0.07, "capitals": 0.025, "repeats": 0.06}
# Words that every text is taken to have beside its own, which steadies the shares of short texts.
PRIOR_WORDS = 30
CORE = 0.75
STEPS = 4
# Texts further out than all but one in a million of normally distributed vectors are outliers.
NORMAL_TAIL = 4.753
# A group or language with fewer texts has no estimate of its own.
LEAST_GROUP = 50
_BANDS = 12  # distance bands per factor of e

# Estimates are made for a language and source (width 0), a language (1) and all texts (2).
_GROUP = ("_width", "_lang", "_source")
_WIDTHS = (("_lang", "_source"), ("_lang",), ())


def _chi2(z: float) -> float:
    """The squared distance that a normal vector keeps to with the probability of ``z`` standard deviations."""
    part = 2 / (9 * len(SPREAD))
    return len(SPREAD) * (1 - part + z * math.sqrt(part)) ** 3


def _vector() -> list[Column]:
    words = F.col("n_words") + PRIOR_WORDS
    return [
        (F.col("word_chars") + 5 * PRIOR_WORDS) / words,
        F.log1p(F.col("n_symbols") / words),
        F.log1p(F.col("n_marks") / words),
        F.col("n_capitals") / (F.col("word_chars") + 5 * PRIOR_WORDS),
        F.col("n_repeat_words") / words,
    ]


def _distance() -> Column:
    """Squared Mahalanobis distance of ``_x`` from the group's estimate."""
    n = len(SPREAD)
    away = [F.col("_x")[i] - F.col("_mean")[i] for i in range(n)]
    rows = [sum((F.col("_root")[i * n + j] * away[j] for j in range(i + 1)), F.lit(0.0)) for i in range(n)]
    return sum((row * row for row in rows), F.lit(0.0))


def _with_estimate(df: DataFrame, estimate: DataFrame) -> DataFrame:
    """``df`` with the narrowest estimate that there is for each row's language and source."""
    names = df.columns
    for width, group in enumerate(_WIDTHS):
        found = estimate.where(F.col("_width") == width).select(
            *[F.col(c).alias(f"{c}{width}") for c in group], F.struct("_mean", "_root").alias(f"_found{width}")
        )
        same = [F.col(c).eqNullSafe(F.col(f"{c}{width}")) for c in group]
        df = df.join(found, reduce(and_, same, F.lit(True)), "left")
    narrowest = F.coalesce(*[F.col(f"_found{width}") for width in range(len(_WIDTHS))])
    return df.select(*[F.col(f"`{c}`") for c in names], narrowest["_mean"].alias("_mean"), narrowest["_root"].alias("_root"))


def _root(cov: np.ndarray) -> list[float]:
    """Flat lower triangle that turns a deviation into independent unit deviations."""
    cov = cov + np.diag(np.square(list(SPREAD.values())))
    return np.linalg.inv(np.linalg.cholesky(cov)).ravel().tolist()


_ESTIMATE = "_width int, _lang string, _source string, _mean array<double>, _root array<double>"


def _first(group: pd.DataFrame) -> pd.DataFrame:
    """Medians, and spreads from the quartiles."""
    quartiles = np.array(group["_quartiles"].iloc[0].tolist(), dtype=float)
    spread = (quartiles[:, 2] - quartiles[:, 0]) / 1.349
    return group[list(_GROUP)].assign(_mean=[quartiles[:, 1].tolist()], _root=[_root(np.diag(spread**2))])


def _next(bands: pd.DataFrame) -> pd.DataFrame:
    """Mean and covariance of the nearest bands that hold the core share of the group."""
    n = len(SPREAD)
    bands = bands.sort_values("_band")
    count = bands["_n"].to_numpy(dtype=float)
    inside = np.searchsorted(np.cumsum(count), CORE * count.sum()) + 1
    sums = np.array(bands["_sums"].iloc[:inside].tolist(), dtype=float).sum(axis=0) / count[:inside].sum()
    mean, products = sums[:n], np.zeros((n, n))
    products[np.tril_indices(n)] = sums[n:]
    products += np.tril(products, -1).T
    # A core is narrower than its group; normal vectors tell by how much.
    share = count[:inside].sum() / count.sum()
    cov = (products - np.outer(mean, mean)) * (1 + 1.5 * min(share, 0.99) * (1 - share) / CORE)
    values, axes = np.linalg.eigh(cov)
    cov = (axes * np.maximum(values, 0)) @ axes.T
    return bands[list(_GROUP)].iloc[:1].assign(_mean=[mean.tolist()], _root=[_root(cov)])


def _grouped(df: DataFrame, lang_col: str, source_col: str) -> DataFrame:
    return df.withColumns(
        {
            "_lang": F.col(f"`{lang_col}`").cast("string"),
            "_source": F.col(f"`{source_col}`").cast("string"),
            "_x": F.array(*_vector()),
        }
    )


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words in repeated 5-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def fit(df: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """The estimates of every language and source, every language and all texts, from those that pass the fixed limits."""
    spark = df.sparkSession
    folder = run_dir(spark, "quality_fit")
    rows = text_stats.with_counts(df.select(*{text_col, lang_col, source_col}), text_col)
    _grouped(rows.where(~base_failed()), lang_col, source_col).select(*_GROUP[1:], "_x").write.parquet(f"{folder}/vectors")
    groups = [
        F.struct(F.lit(width).alias("_width"), *[(F.col(c) if c in group else F.lit(None).cast("string")).alias(c) for c in _GROUP[1:]])
        for width, group in enumerate(_WIDTHS)
    ]
    vectors = spark.read.parquet(f"{folder}/vectors").select(F.inline(F.array(*groups)), "_x")

    n = len(SPREAD)
    quartiles = F.array(*[F.percentile_approx(F.col("_x")[i], [0.25, 0.5, 0.75], 1000) for i in range(n)])
    groups = vectors.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("_n"), quartiles.alias("_quartiles"))
    estimate = groups.where((F.col("_n") >= LEAST_GROUP) | (F.col("_width") == len(_WIDTHS) - 1)).groupBy(*_GROUP).applyInPandas(_first, _ESTIMATE)
    for step in range(STEPS):
        estimate.write.parquet(f"{folder}/estimate{step}")
        last = spark.read.parquet(f"{folder}/estimate{step}")
        x = [F.col("_x")[i] for i in range(n)]
        sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i in range(n) for j in range(i + 1)]
        band = F.floor(_BANDS * F.log(_distance() + 0.01)).alias("_band")
        same = [F.col(f"t.{c}").eqNullSafe(F.col(f"e.{c}")) for c in _GROUP]
        bands = (
            vectors.alias("t")
            .join(last.alias("e"), reduce(and_, same))
            .select("t.*", "e._mean", "e._root")
            .groupBy(*_GROUP, band)
            .agg(F.count(F.lit(1)).alias("_n"), F.array(*sums).alias("_sums"))
        )
        estimate = bands.groupBy(*_GROUP).applyInPandas(_next, _ESTIMATE)
    estimate.write.parquet(f"{folder}/estimate")
    return spark.read.parquet(f"{folder}/estimate")


def judge(
    df: DataFrame, estimate: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """``df`` with the counts of ``text_stats``, ``base_failed``, the ``outlyingness`` and ``kept``.

    ``outlyingness`` is the squared distance from the bulk of the group, or of its language or
    all texts where it is small; null languages and sources form groups of their own.  Null and empty texts
    fail the fixed limits.
    """
    names = df.columns
    counted = text_stats.with_counts(df, text_col, keep_text=True)
    rows = _with_estimate(_grouped(counted, lang_col, source_col), estimate)
    outlyingness = _distance()
    kept = ~base_failed() & F.coalesce(outlyingness <= _chi2(NORMAL_TAIL), F.lit(True))
    new = {"base_failed": base_failed(), "outlyingness": outlyingness, "kept": kept}
    keep = [c for c in names if c not in new and c not in text_stats.COUNTS]
    return rows.select(*[F.col(f"`{c}`") for c in [*keep, *text_stats.COUNTS]], *[v.alias(k) for k, v in new.items()])
