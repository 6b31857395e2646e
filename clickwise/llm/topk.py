"""Exact top-k inner products by blocks of queries and stripes of candidates.

Vectors are rotated onto the singular axes of the whole table, so that few leading
components carry most of a product.  Within a stripe the candidates come by descending
length.  A candidate is left out once an upper bound of its product, the partial sum plus
the Cauchy-Schwarz bound of the rest, is below the k-th best of every query of the block;
what remains is multiplied exactly, as one matrix.  Every query meets every candidate's bound, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import run_dir

QUERY_BLOCK = 1024
STRIPE = 8192
# Leading rotated components in the partial sums, in turn.
LEADING = (8, 24)
# Rotated sums are floating point; bounds get this much room, relative to both lengths.
SLACK = 1e-9


def valid_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is not null and has only finite components."""
    v = F.col(f"`{vector_col}`")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return df.where(v.isNotNull() & ~bad)


def _axes(vectors: DataFrame) -> np.ndarray:
    """Singular axes of all vectors, strongest first, as columns; summed by Spark."""
    width = vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]

    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            total += rows.T @ rows
        i, j = np.indices(total.shape)
        arrays = [pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())]
        yield pa.RecordBatch.from_arrays(arrays, names=["i", "j", "v"])

    sums = vectors.select("vector").mapInArrow(products, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v"))
    total = np.zeros((width, width))
    for i, j, value in sums.collect():  # one row for each pair of components
        total[i, j] = value
    return np.linalg.eigh(total)[1][:, ::-1]


def _matrix(lists, width: int) -> np.ndarray:
    """Vectors as rows; a shorter vector is followed by zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(sizes) and (sizes == width).all():
        return values.reshape(len(sizes), width)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


class _Best:
    """The k best candidates of every query so far: highest scores, ties to smaller ids."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.query = np.zeros(0, dtype=np.int64)
        self.score = np.zeros(0)
        self.id = np.zeros(0, dtype=np.int64)
        self.least = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query = np.concatenate([self.query, query])
        score, ids = np.concatenate([self.score, score]), np.concatenate([self.id, ids])
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        full = rank == self.k - 1
        self.least[query[full]] = score[full]
        keep = rank < self.k
        self.query, self.score, self.id = query[keep], score[keep], ids[keep]


def _search(queries: pa.Table, candidates: pa.Table, axes: np.ndarray, k: int) -> _Best:
    width = len(axes)
    q, c = _matrix(queries["vector"], width), _matrix(candidates["vector"], width)
    q_row, c_row = queries["row"].to_numpy(), candidates["row"].to_numpy()
    ids = candidates["id"].to_numpy()
    length = np.linalg.norm(c, axis=1)
    order = np.lexsort((ids, -length))
    c, c_row, ids, length = c[order], c_row[order], ids[order], length[order]
    q_length = np.linalg.norm(q, axis=1)
    q_turned, c_turned = q @ axes, c @ axes
    q_rest, c_rest = ([np.linalg.norm(v[:, lead:], axis=1) for lead in LEADING] for v in (q_turned, c_turned))
    best = _Best(len(q), k)
    at, step = 0, 4 * k
    while at < len(c):
        room = SLACK * (q_length * length[at] + 1)
        query = np.flatnonzero(q_length * length[at] + room >= best.least)
        if not len(query):
            break  # all later candidates are shorter still
        other = np.arange(at, min(at + step, len(c)))
        sums, begin = np.zeros((len(query), len(other))), 0
        for lead, rest_q, rest_c in zip(LEADING, q_rest, c_rest, strict=True):
            sums += q_turned[query, begin:lead] @ c_turned[other, begin:lead].T
            bound = sums + np.outer(rest_q[query], rest_c[other]) + room[query, None]
            near = bound >= best.least[query, None]
            some_q, some_c = near.any(axis=1), near.any(axis=0)
            sums, query, other, begin = sums[np.ix_(some_q, some_c)], query[some_q], other[some_c], lead
        exact = q[query] @ c[other].T
        i, j = np.nonzero((exact >= best.least[query, None]) & (q_row[query, None] != c_row[other]))
        best.add(query[i], exact[i, j], ids[other[j]])
        at += step
        step = min(2 * step, 1024)
    return best


def top_inner_products(df: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``query_id, rank, <id>, score``: the ``k`` rows with the highest inner product for each query row.

    Components must be whole numbers, whose products are then exact.  A query row is no
    candidate of its own; a repeated row is.  Ties go to the smaller id.  Null vectors, and
    vectors with null or non-finite components, take no part; null ids neither.
    """
    spark = df.sparkSession
    path = run_dir(spark, "top_inner_products")
    rows = valid_vectors(df, vector_col).where(F.col(f"`{id_col}`").isNotNull())
    rows.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{id_col}`").cast("bigint").alias("id"),
        F.col(f"`{vector_col}`").cast("array<double>").alias("vector"),
        is_query.alias("is_query"),
    ).write.parquet(path)
    vectors = spark.read.parquet(path)
    axes = _axes(vectors)
    count = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("is_query").cast("long")), F.lit(0))).first()
    stripes, blocks = 1 + count[0] // STRIPE, 1 + count[1] // QUERY_BLOCK
    stripe = F.pmod(F.xxhash64("row"), F.lit(stripes)).alias("stripe")
    block = F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)).alias("block")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    candidates = vectors.select("row", "id", "vector", stripe, every(blocks).alias("block"))
    # names of its own for the query side: with one identity on both sides Spark could prune a column of only one
    own = [F.col(c).alias(c) for c in ("row", "id", "vector")]
    queries = vectors.where("is_query").select(*own, block, every(stripes).alias("stripe"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"query_row": pa.array([], pa.int64()), "query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        best = _search(left, right, axes, k)
        return pa.table(
            {
                "query_row": left["row"].to_numpy()[best.query],
                "query_id": left["id"].to_numpy()[best.query],
                "id": best.id,
                "score": best.score.astype(np.int64),
            }
        )

    found = (
        queries.groupBy("block", "stripe")
        .cogroup(candidates.groupBy("block", "stripe"))
        .applyInArrow(search, "query_row long, query_id long, id long, score long")
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
