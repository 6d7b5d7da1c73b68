"""Exact top-k search by inner product over integer vectors.

Queries and candidates are dealt into a grid of bounded tiles, so no task and no broadcast ever holds
a whole side. Inside a tile, each vector is summarised at several resolutions: the mean and deviation
of each of its segments. By the Cauchy-Schwarz inequality the summaries bound every distance from
below, and with it every inner product from above. The search goes from coarse to fine segments,
drops candidates that cannot reach the query's k best any more, and computes exact products for the rest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsync.llm.common import read_corpus

CANDIDATES_PER_TILE = 16_384
QUERIES_PER_TILE = 2_048
SEGMENTS = (1, 4, 16)


class Summary:
    """Segment means and deviations of the rows of ``x``, scaled so that their products are segment sums."""

    def __init__(self, x: np.ndarray, segments: int):
        parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
        width = np.sqrt([p.shape[1] for p in parts])
        means = np.stack([p.mean(axis=1) for p in parts], axis=1) * width
        self.values = np.hstack([means, np.stack([p.std(axis=1) for p in parts], axis=1) * width])


def squared_distance_bound(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Of each row, at most its squared distance from ``query``; both are summaries of one resolution."""
    return ((rows - query) ** 2).sum(axis=1)


def search_tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` best (query_id, vec_id, score) of each query among ``rows``; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    norms, query_norms = (rows**2).sum(axis=1), (queries**2).sum(axis=1)
    levels = [(Summary(queries, s).values, Summary(rows, s).values) for s in SEGMENTS]
    found = []
    for q, (query, own) in enumerate(zip(queries, query_ids)):
        alive = np.flatnonzero(ids != own)
        enough = -np.inf
        for of_queries, of_rows in levels:
            if len(alive) <= k:
                break
            most = (norms[alive] + query_norms[q] - squared_distance_bound(of_queries[q], of_rows[alive])) / 2
            likely = alive[np.argpartition(most, -k)[-k:]]
            enough = max(enough, (rows[likely] @ query).min())  # k rows reach this score, so the k best do
            alive = alive[most >= enough - 1e-6 * (1 + abs(enough))]
        scores = rows[alive] @ query
        best = np.argsort(-scores, kind="stable")[:k]
        found.append((np.full(len(best), own), ids[alive[best]], scores[best]))
    return [np.concatenate(part) for part in zip(*found)]


def quantised(vector: Column, scale: int = 256) -> Column:
    """Each component as the integer ``floor(scale * x)``; null for a vector that has a null or non-finite one."""
    whole = F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, whole)


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``candidates`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``vector`` (whole numbers, one length); a query is never its own result.
    Rows with a null id or vector take no part, and repeated rows count once. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; with fewer than ``k`` other rows, all of them.
    """
    candidates, queries = [df.select("vec_id", "vector").dropna().dropDuplicates(["vec_id"]) for df in (candidates, queries)]
    across = max(1, -(-candidates.count() // CANDIDATES_PER_TILE))
    down = max(1, -(-queries.count() // QUERIES_PER_TILE))
    tile = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("down", tile(down)).withColumn("across", every(across))
    right = candidates.withColumn("across", tile(across)).withColumn("down", every(down))

    def search(asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or given.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        query_ids, vec_ids, scores = search_tile(
            np.stack(asked["vector"]).astype(float), asked["vec_id"].to_numpy(),
            np.stack(given["vector"]).astype(float), given["vec_id"].to_numpy(), k)
        return pd.DataFrame({"query_id": query_ids, "vec_id": vec_ids, "score": scores.astype("int64")})

    found = (left.groupBy("across", "down").cogroup(right.groupBy("across", "down"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five most similar vectors for every fiftieth embedding."""
    vectors = read_corpus(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
