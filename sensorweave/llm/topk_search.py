"""Exact top-k search by inner product, with columnar branch and bound.

Vectors are stored dimension by dimension. Scores grow block of dimensions by
block, and a candidate is dropped as soon as its score so far plus the most that
the remaining dimensions can add stays below the k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sensorweave.llm.common import read_corpus

#: Dimensions added between two rounds of pruning.
STEP = 8

FOUND = "query_id bigint, vec_id bigint, score bigint"


def scaled_vector(vector: str, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null when the vector or a component is null, NaN or infinite."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_candidates(query: np.ndarray, planes: np.ndarray, tails: np.ndarray, k: int, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of all candidates at ``live`` that can be among the k best of one query.

    ``planes[d]`` holds dimension d of all candidates, ``tails[b]`` the norm of what
    they have left after block b. By Cauchy-Schwarz the rest of a score is at most the
    product of both remaining norms. After the first block the k most promising
    candidates are scored in full, which gives the bound to prune by.
    """
    dims, n = planes.shape
    score, least = np.zeros(len(live), planes.dtype), -np.inf
    for block, low in enumerate(range(0, dims, STEP)):
        part = planes[low : low + STEP]
        score = score + query[low : low + STEP] @ (part if len(live) == n else part[:, live])
        if low + STEP >= dims:
            break
        if block == 0 and len(live) > k:
            first = live[np.argpartition(-score, k - 1)[:k]]
            least = float((query @ planes[:, first]).min())
        rest = float(np.sqrt((query[low + STEP :].astype(float) ** 2).sum()))
        keep = score + rest * tails[block][live] * (1 + 1e-9) + 1e-6 >= least
        live, score = live[keep], score[keep]
    return live, score


def _search(k: int):
    """Search one block of candidates for one block of queries."""

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(candidates):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        q, x = np.stack(queries["vector"].to_numpy()), np.stack(candidates["vector"].to_numpy())
        most = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * max(q.shape[1], 1)
        # Doubles hold every score exactly below 2^53; larger ones need integers.
        kind = np.float64 if most < 2**53 else np.int64
        q, planes = q.astype(kind), np.ascontiguousarray(x.T.astype(kind))
        squares = np.cumsum(planes[::-1].astype(float) ** 2, axis=0)[::-1]
        tails = np.sqrt(squares[STEP::STEP])
        ids, out = candidates["vec_id"].to_numpy(), []
        for query_id, vector in zip(queries["query_id"].to_numpy(), q):
            # No row with the query's own id may set the bound, however many there are.
            live, score = best_candidates(vector, planes, tails, k, np.flatnonzero(ids != query_id))
            score = score.astype(np.int64)
            best = np.lexsort((ids[live], -score))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[live][best], "score": score[best]}))
        return pd.concat(out)

    return search


def nearest_by_inner_product(
    vectors: DataFrame, queries: DataFrame, k: int = 10, query_rows: int = 2048, candidate_rows: int = 16384
) -> DataFrame:
    """The k highest inner products of every query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Candidates and queries are
    dealt into blocks of bounded size, and every pair of blocks is one group with k
    results per query, so memory stays the same at any input size. Ties go to the
    smaller id. Rows without id or vector take no part, vectors are only compared with
    vectors of equal length, a repeated query id is answered once, and fewer than k
    candidates give fewer rows.
    """
    vectors = vectors.where("vec_id is not null and vector is not null")
    queries = queries.where("vec_id is not null and vector is not null")
    queries = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    across = max(1, math.ceil(queries.count() / query_rows))
    down = max(1, math.ceil(vectors.count() / candidate_rows))

    def blocks(df: DataFrame, row_id: str, own: str, many: int, other: str, others: int) -> DataFrame:
        return df.select(
            row_id,
            "vector",
            F.size("vector").alias("dims"),
            F.pmod(F.xxhash64(row_id), F.lit(many)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))).alias(other),
        )

    cell = ["dims", "query_block", "vector_block"]
    asked = blocks(queries, "query_id", "query_block", across, "vector_block", down).groupBy(*cell)
    among = blocks(vectors, "vec_id", "vector_block", down, "query_block", across).groupBy(*cell)
    found = asked.cogroup(among).applyInPandas(_search(k), FOUND)
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every embedding whose id is divisible by 100, among all embeddings."""
    table = read_corpus(spark, folder, "embeddings").select("vec_id", scaled_vector("embedding").alias("vector"))
    return nearest_by_inner_product(table, table.where("vec_id % 100 = 0"))
