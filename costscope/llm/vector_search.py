"""Exact inner-product search with block pruning.

Vectors lie in blocks of neighbouring ids. The largest and smallest value of
each component bound every score that a block can reach for a query. Each query
visits blocks from the highest bound down, scores whole blocks through their
forward index, and stops when no bound reaches its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 512             # vectors that share bounds
CANDIDATES = 65_536     # candidate vectors that meet a group of queries in one task
QUERIES = 4_096


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["vec_id"].to_numpy()
    values = table["vector"].combine_chunks()
    values = (values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values).flatten().to_numpy()
    return ids, values.reshape(len(ids), -1)


def _highest(scores: np.ndarray, k: int, nothing: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of each row's k highest scores, the first of equal ones; overwrites ``scores``."""
    rows, places, values = np.arange(len(scores)), [], []
    for _ in range(min(k, scores.shape[1])):
        places.append(scores.argmax(axis=1))
        values.append(scores[rows, places[-1]])
        scores[rows, places[-1]] = nothing
    return np.stack(places, 1), np.stack(values, 1)


def top_in_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vec_id, score) of each query's k best vectors other than itself; ties go to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    largest = max(np.abs(queries).max(initial=0), np.abs(vectors).max(initial=0))
    if queries.shape[1] * float(largest) ** 2 < 2**53:   # then sums of doubles are exact, and faster
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    starts = np.arange(0, len(ids), BLOCK)
    bounds = np.maximum(queries, 0) @ np.maximum.reduceat(vectors, starts).T \
        + np.minimum(queries, 0) @ np.minimum.reduceat(vectors, starts).T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    nothing = -np.inf if queries.dtype == np.float64 else -np.iinfo(np.int64).max   # below every score
    best = np.full((len(query_ids), k), nothing, queries.dtype)
    found = np.full((len(query_ids), k), np.iinfo(np.int64).max)
    active = np.arange(len(query_ids))
    for turn in range(len(starts)):
        block = visits[active, turn]
        open_ = bounds[active, block] >= best[active, -1]
        active, block = active[open_], block[open_]
        for b in np.unique(block):
            asking = active[block == b]
            part = slice(starts[b], starts[b] + BLOCK)
            scores = queries[asking] @ vectors[part].T
            scores[query_ids[asking, None] == ids[part]] = nothing
            better = scores.max(axis=1) >= best[asking, -1]
            asking, scores = asking[better], scores[better]
            top, highest = _highest(scores, k, nothing)
            scores = np.hstack([best[asking], highest])
            holders = np.hstack([found[asking], ids[part][top]])
            order = np.lexsort((holders, -scores))[:, :k]
            best[asking] = np.take_along_axis(scores, order, 1)
            found[asking] = np.take_along_axis(holders, order, 1)
    rows, ranks = np.nonzero(best > nothing)
    return rows, found[rows, ranks], best[rows, ranks].astype(np.int64)


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query
    with all other vectors; ties go to the smaller vec_id.

    Both frames have (vec_id, vector array<bigint>) without nulls. Vectors are
    compared with those of equal length. A query that meets fewer than k others
    gets them all. Repeated rows are found repeatedly.
    """
    groups = max(1, -(-vectors.count() // CANDIDATES), vectors.sparkSession.sparkContext.defaultParallelism)
    parts = max(1, -(-queries.count() // QUERIES))
    key = ["size", "part", "group"]
    asked = queries.select(F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"),
                           F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), "vec_id", "vector")
    found = vectors.select(F.size("vector").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                           F.pmod(F.floor(F.col("vec_id") / BLOCK), F.lit(groups)).cast("int").alias("group"), "vec_id", "vector")

    def score(asking: pa.Table, held: pa.Table) -> pa.Table:
        if asking.num_rows and held.num_rows:
            query_ids, matrix = _matrix(asking)
            rows, ids, scores = top_in_blocks(query_ids, matrix, *_matrix(held), k)
        else:
            query_ids = rows = ids = scores = np.empty(0, np.int64)
        return pa.table({"query_id": query_ids[rows], "vec_id": ids, "score": scores})

    partial = asked.groupBy(*key).cogroup(found.groupBy(*key)).applyInArrow(score, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector): each component x as floor(256 * x); vectors that are
    null or hold a null or non-finite component are left out."""
    finite = "embedding is not null and vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return embeddings.where(finite).selectExpr("cast(vec_id as bigint) vec_id", "transform(embedding, x -> floor(256 * double(x))) vector")
