"""Exact top-k inner-product search that skips blocks of vectors which cannot matter.

Vectors hold integers, and every component is a term. A block of neighbouring
vectors keeps the largest and the smallest value of each term, and so a bound for
the score of any query. Blocks are scored in order of falling bounds until the
next bound is below the query's k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that meet in one task.
PART_ROWS, QUERY_ROWS = 8192, 4096
#: Vectors in a block.
BLOCK_ROWS = 64
#: Vectors of a part that the others are grouped around, so that blocks hold similar ones.
PIVOTS = 32


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, vector)`` with components ``floor(scale * x)``; vectors that are null or hold a null,
    NaN or infinite component are left out, and so are rows without an id, which no result could name."""
    x = F.col(vector_col)
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & x.isNotNull() & ~bad).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the largest inner products for each query.

    Both tables are ``(id, vector array<long>)``. Vectors with the query's own id are no
    candidates. Ties go to the smaller id; repeated candidates count each. A repeated query is
    answered once; queries of one id with different vectors are ranked apart. A shorter
    vector counts as if filled up with zeros. Scores beyond the range of a long are cut to it.

    Vectors are dealt to parts and queries to chunks, both of bounded size, and each task
    compares one part with one chunk; only its ``k`` best per query leave it.
    """
    queries = queries.distinct()
    parts = max(1, -(-vectors.count() // PART_ROWS))
    chunks = max(1, -(-queries.count() // QUERY_ROWS))

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    mark = F.xxhash64("vector")
    dealt = vectors.select(
        F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int").alias("part"), numbers(chunks).alias("chunk"),
        F.lit(False).alias("asks"), "id", mark.alias("mark"), "vector",
    ).union(queries.select(
        numbers(parts).alias("part"), F.pmod(F.xxhash64("id", "vector"), F.lit(chunks)).cast("int").alias("chunk"),
        F.lit(True).alias("asks"), "id", mark.alias("mark"), "vector"))
    best = dealt.groupBy("part", "chunk").applyInArrow(
        lambda table: _search(table, k), "query_id long, mark long, vec_id long, score long")
    order = Window.partitionBy("query_id", "mark").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _matrix(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    lists = rows.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _exact(queries: np.ndarray, vectors: np.ndarray) -> type:
    """A number type in which all inner products are exact."""
    most = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0))
    most *= max(1, queries.shape[1])
    return np.float32 if most < 2**24 else np.float64 if most < 2**53 else object


def _search(table: pa.Table, k: int) -> pa.Table:
    asks = table["asks"].to_numpy()
    ids, width = table["id"].to_numpy(), int(np.max([len(v) for v in table["vector"]], initial=0))
    every = _matrix(table["vector"], width)
    kind = _exact(every[asks], every[~asks])
    queries, query_ids = every[asks].astype(kind), ids[asks]
    vectors, vector_ids = every[~asks].astype(kind), ids[~asks]
    if len(queries) and len(vectors):
        near = np.argmax(vectors @ vectors[:: -(-len(vectors) // PIVOTS)].T, axis=1)
        order = np.lexsort((vector_ids, near))
        scores, found = _best(queries, query_ids, vectors[order], vector_ids[order], k)
        row, column = np.nonzero(found >= 0)
        values, picked = scores[row, column], vector_ids[order][found[row, column]]
    else:
        row, values, picked = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    if kind is object:
        values = [min(max(int(v), -(2**63)), 2**63 - 1) for v in values]
    else:
        values = values.astype(np.int64)
    return pa.table({
        "query_id": pa.array(query_ids[row], pa.int64()), "mark": table["mark"].filter(table["asks"]).take(row),
        "vec_id": pa.array(picked, pa.int64()), "score": pa.array(values, pa.int64())})


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, vector_ids: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and positions of each query's ``k`` best vectors, best first; position -1 where there are fewer."""
    lowest = -np.inf if queries.dtype != object else -(10**60)
    starts = np.arange(0, len(vectors), BLOCK_ROWS)
    top, bottom = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ top.T + np.minimum(queries, 0) @ bottom.T
    turns = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), lowest, queries.dtype)
    found = np.full((len(queries), k), -1, np.int64)
    for turn in turns.T:
        active = np.flatnonzero(bounds[np.arange(len(queries)), turn] >= scores[:, -1])
        if not len(active):
            break
        active = active[np.argsort(turn[active], kind="stable")]
        for group in np.split(active, np.flatnonzero(np.diff(turn[active])) + 1):
            at = np.arange(starts[turn[group[0]]], min(starts[turn[group[0]]] + BLOCK_ROWS, len(vectors)))
            now = queries[group] @ vectors[at].T
            own = vector_ids[at] == query_ids[group, None]
            now[own] = lowest
            now = np.concatenate((scores[group], now), axis=1)
            where = np.concatenate((found[group], np.where(own, -1, at)), axis=1)
            order = np.lexsort((np.where(where < 0, np.iinfo(np.int64).max, vector_ids[where]), -now))[:, :k]
            scores[group], found[group] = np.take_along_axis(now, order, 1), np.take_along_axis(where, order, 1)
    return scores, found
