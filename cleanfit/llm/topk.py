"""Exact top-k search by inner product, with pruning of document ranges.

Vector components are small integers, the weights of terms. Vectors lie in blocks of
consecutive keys; a block's forward index holds its vectors, and its summary the largest
and smallest weight of each term. Summed over a query's terms these bound every score in
the block. Each query takes the blocks in the order of their bounds and stops when the
next bound lies below its k-th best score so far.

Queries and vectors meet in a grid: vectors are dealt to shards by key and queries to
groups, and each pair of shard and group is one task's work. No side is held whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = 128
SHARD_VECTORS = 16_384
GROUP_QUERIES = 8_192


def quantised(vectors: DataFrame, is_query: Column, key: str, vector: str, scale: int, *columns: Column) -> DataFrame:
    """Vectors as integers floor(scale * x): `key`, `weights`, `wanted` for queries, and `columns`.
    Null keys and vectors, and vectors that hold a null or a number that isn't finite,
    are left out."""
    exact = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull()).where(usable)
    weights = F.transform(exact, lambda x: F.floor(x * scale).cast("long"))
    return rows.select(F.col(key).alias("key"), weights.alias("weights"), F.coalesce(is_query, F.lit(False)).alias("wanted"), *columns)


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Rows of weights, short ones filled with zeros."""
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer a @ b.T, by floating point where no sum can lose a digit."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class BlockIndex:
    """Vectors of one shard in key order, cut into blocks with their summaries."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.keys, self.weights = keys[order], weights[order]
        starts = np.arange(0, len(keys), BLOCK)
        self.high = np.maximum.reduceat(self.weights, starts)
        self.low = np.minimum.reduceat(self.weights, starts)

    def search(self, query_keys: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, keys) of each query, ties to smaller keys; empty places have
        the lowest score."""
        bounds = product(np.maximum(queries, 0), self.high) + product(np.minimum(queries, 0), self.low)
        turns = np.argsort(-bounds, axis=1, kind="stable")
        lowest = np.iinfo(np.int64).min
        scores = np.full((len(queries), k), lowest)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        active = np.arange(len(queries))
        for turn in range(turns.shape[1]):
            block = turns[active, turn]
            # A bound equal to the k-th score may still bring a smaller key.
            going = bounds[active, block] >= scores[active, -1]
            active, block = active[going], block[going]
            if not len(active):
                break
            order = np.argsort(block, kind="stable")
            edges = np.flatnonzero(np.diff(block[order], prepend=-1))
            for rows in np.split(active[order], edges[1:]):
                at = slice(turns[rows[0], turn] * BLOCK, (turns[rows[0], turn] + 1) * BLOCK)
                new = product(queries[rows], self.weights[at])
                names = np.broadcast_to(self.keys[at], new.shape)
                new = np.where(names == query_keys[rows, None], lowest, new)
                new, names = np.concatenate([scores[rows], new], 1), np.concatenate([found[rows], names], 1)
                best = np.lexsort((names, ~new), axis=1)[:, :k]
                scores[rows], found[rows] = np.take_along_axis(new, best, 1), np.take_along_axis(names, best, 1)
        return scores, found


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """For every row that fulfils `is_query`, the k rows with the highest integer inner
    products, itself excluded: `query_id`, `rank` from 1, the key and `score`.

    Ties go to the smaller key. With fewer than k others, all are returned. Vectors of
    different lengths are compared as if the shorter ended in zeros. Keys are integers and
    tell rows apart; rows with a null key take no part. Repeated keys count as rows of
    their own, except that a query never finds its own key.
    """
    rows = quantised(vectors, is_query, key, vector, scale).checkpoint()
    total = rows.agg(F.count("*"), F.count_if("wanted"), F.max(F.size("weights"))).first()
    shards, groups, width = 1 + total[0] // SHARD_VECTORS, 1 + total[1] // GROUP_QUERIES, total[2] or 0

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        place = F.pmod(F.xxhash64("key"), F.lit(own_count)).cast("int").alias(own)
        return df.select("key", "weights", place, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other))

    data = dealt(rows, "shard", shards, "query_group", groups)
    queries = dealt(rows.where("wanted"), "query_group", groups, "shard", shards)

    def search(queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(data):
            return pd.DataFrame({"query_id": [], "found": [], "score": []}, dtype="int64")
        index = BlockIndex(data["key"].to_numpy(), matrix(data["weights"], width))
        names = queries["key"].to_numpy()
        scores, found = index.search(names, matrix(queries["weights"], width), k)
        real = scores > np.iinfo(np.int64).min
        return pd.DataFrame({"query_id": np.repeat(names, k)[real.ravel()], "found": found[real], "score": scores[real]})

    place = ["shard", "query_group"]
    best = queries.groupBy(*place).cogroup(data.groupBy(*place)).applyInPandas(search, "query_id long, found long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("found").alias(key), "score")
