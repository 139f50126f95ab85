"""Exact top-k inner-product search by MaxScore over shards of vectors."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors of a shard, queries of a block, and vectors scored at once.
SHARD, BLOCK, STEP = 8192, 4096, 1024


def max_score(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) positions and scores of each query's k best vectors, its own id left out, ties to the smaller id.

    A query's terms are its components. The largest product that a component can
    reach in the shard bounds its term; the terms whose bounds together stay below
    the query's k-th best score are not essential. Scores are summed over the
    essential terms, and the others are looked up only where the sum and the
    bounds still beat that score. ``ids`` ascend, so later ties never win.
    """
    bounds = np.maximum(queries * vectors.max(0), queries * vectors.min(0))
    order = np.argsort(bounds, axis=1)
    rising = np.cumsum(np.maximum(np.take_along_axis(bounds, order, 1), 0), 1)
    floor = np.full(len(queries), -np.inf)
    best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, queries.dtype))
    start, step = 0, min(64, STEP)
    while start < len(vectors):
        part, part_ids = vectors[start:start + step], ids[start:start + step]
        essential = np.empty(queries.shape, bool)
        np.put_along_axis(essential, order, rising >= floor[:, None], 1)
        rest = np.where(essential, 0, bounds).sum(1)
        scores = np.where(essential, queries, 0) @ part.T
        q, v = np.nonzero((scores + rest[:, None] > floor[:, None]) & (query_ids[:, None] != part_ids[None, :]))
        probed = np.where(essential, 0, queries)
        exact = scores[q, v]
        for at in range(0, len(q), 1 << 16):
            some = slice(at, at + (1 << 16))
            exact[some] += np.einsum("ij,ij->i", probed[q[some]], part[v[some]])
        keep = exact > floor[q]
        q, v, exact = (np.concatenate(pair) for pair in zip(best, (q[keep], v[keep] + start, exact[keep])))
        by = np.lexsort((v, -exact, q))
        q, v, exact = q[by], v[by], exact[by]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        best = q[rank < k], v[rank < k], exact[rank < k]
        floor[q[rank == k - 1]] = exact[rank == k - 1]
        start, step = start + step, STEP
    return best


def _matrix(arrays: pd.Series) -> np.ndarray:
    width = max(map(len, arrays))
    rows = np.zeros((len(arrays), width), np.int64)
    for i, a in enumerate(arrays):
        rows[i, :len(a)] = a
    return rows


def _once(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows by id without repeated ones; equal rows always come to the same task."""
    rows = rows.sort_values("vec_id", kind="stable")
    if rows["vec_id"].is_unique:
        return rows
    return rows[~pd.Series([(i, bytes(v)) for i, v in zip(rows["vec_id"], rows["vector"])], index=rows.index).duplicated()]


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k best vectors: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both inputs have (vec_id, vector array<bigint>). The score is the exact inner
    product, shorter vectors count as filled up with zeros, and scores must fit
    64 bits. Ties go to the smaller id. A query isn't matched with rows of its own
    id; fewer candidates give fewer rows. Repeated rows count once. Every block of queries meets every
    shard of vectors in a task of its own, and the shards' best are merged.
    """
    shards, blocks = math.ceil(max(1, vectors.count()) / SHARD), math.ceil(max(1, queries.count()) / BLOCK)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    slot = lambda n, name: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int").alias(name)
    left = queries.select("vec_id", "vector", slot(blocks, "block"), every(shards, "shard"))
    right = vectors.select("vec_id", "vector", slot(shards, "shard"), every(blocks, "block"))

    def run(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(known):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        asked, known = _once(asked), _once(known)
        both = _matrix(pd.concat([asked["vector"], known["vector"]]))
        q, v = both[:len(asked)], both[len(asked):]
        if float(np.abs(q).max()) * float(np.abs(v).max()) * both.shape[1] < 2**52:  # doubles are exact then, and faster
            q, v = q.astype(float), v.astype(float)
        query_ids, ids = asked["vec_id"].to_numpy(), known["vec_id"].to_numpy()
        at, found, score = max_score(q, query_ids, v, ids, k)
        return pd.DataFrame({"query_id": query_ids[at], "vec_id": ids[found], "score": score.astype(np.int64)})

    best = left.groupBy("block", "shard").cogroup(right.groupBy("block", "shard")).applyInPandas(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x); rows that are null or hold null or non-finite components are left out."""
    value = F.col(vector_col)
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.where(F.col(id_col).isNotNull() & value.isNotNull() & ~F.exists(value, odd))
    return rows.select(F.col(id_col).alias("vec_id"), F.transform(value, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
