"""Exact top-k inner-product search over an impact-ordered index, one score at a time.

Vectors are whole numbers.  For every dimension the index lists vectors in segments
of similar value, and keeps a segment's mean in place of its values.  A query adds
segments to its scores in descending order of what they can contribute.  What a score
still lacks is bounded by two parts: the segments to come, none of which contributes
more than the next one, and the rounding to means, at most the length of a vector's
rounding error times the length of the query.  The search stops when these bounds prove that
few vectors can still belong to the result, and those are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratiform.session import new_workspace_path

SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
SEGMENTS = 64
SEGMENTS_A_STEP = 256  # read between two attempts at a proof


class ImpactIndex:
    """Per dimension, vectors sorted by value and cut into segments; ``mean`` and ``reach`` hold each segment's mean and largest size."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[order], values[order]
        n = len(ids)
        self.postings = np.argsort(self.values, axis=0, kind="stable").T.astype(np.int32)
        self.cuts = np.unique(np.linspace(0, n, min(SEGMENTS, n) + 1).astype(np.int64))
        sizes = np.diff(self.cuts)
        ranked = np.take_along_axis(self.values.T, self.postings, axis=1).astype(np.float64)
        self.mean = np.add.reduceat(ranked, self.cuts[:-1], axis=1) / sizes
        self.reach = np.maximum(np.abs(ranked[:, self.cuts[:-1]]), np.abs(ranked[:, self.cuts[1:] - 1]))
        lost = np.zeros(n)
        for posting, row, mean in zip(self.postings, ranked, self.mean):
            lost[posting] += (row - np.repeat(mean, sizes)) ** 2
        self.error = np.sqrt(lost)

    def candidates(self, query: np.ndarray, k: int) -> tuple[np.ndarray, int]:
        """Positions of all vectors that can be among the ``k`` best, and how many segments were read to prove it."""
        n, width = self.values.shape
        few = max(4 * k, n // 50)
        if n <= few:
            return np.arange(n), 0
        reach = (self.reach * np.abs(query)[:, None]).ravel()
        order = np.argsort(-reach, kind="stable")
        reach, impact = np.append(reach[order], 0.0), (self.mean * query[:, None]).ravel()[order]
        dimension, segment = np.divmod(order, len(self.cuts) - 1)
        first, last = self.cuts[segment], self.cuts[segment + 1]
        rounding = self.error * np.linalg.norm(query) + 1  # scores are whole numbers, so 1 covers float arithmetic
        score, seen = np.zeros(n), np.zeros(n, np.int64)
        for start in range(0, len(order), SEGMENTS_A_STEP):
            step = slice(start, min(start + SEGMENTS_A_STEP, len(order)))
            listed = np.concatenate([self.postings[d, a:b] for d, a, b in zip(dimension[step], first[step], last[step])])
            score += np.bincount(listed, np.repeat(impact[step], last[step] - first[step]), n)
            seen += np.bincount(listed, minlength=n)
            # One more than k, since the query's own vector may lead.
            leaders = np.argpartition(score, n - k - 1)[n - k - 1:]
            sure = (self.values[leaders] @ query).min()
            member = np.flatnonzero(score + (width - seen) * reach[step.stop] + rounding >= sure)
            if len(member) <= few:
                break
        return member, step.stop

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best vectors other than ``own``; equal scores go to the smaller id."""
        member, _ = self.candidates(query, k)
        member = member[self.ids[member] != own]
        exact = self.values[member] @ query
        best = np.lexsort((self.ids[member], -exact))[:k]
        return self.ids[member][best], exact[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
          scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` rows of ``vectors`` with the largest inner product.

    Parts become ``floor(scale * x)``.  A query's own key is no candidate, and equal
    scores go to the smaller key.  Rows without a key, and vectors that are NULL,
    empty or hold NULL or non-finite parts, take no part; vectors meet only those
    of their own length.  Rows that repeat a key and vector count once.  Queries and vectors
    are compared in blocks of bounded size.
    """
    spark, folder = vectors.sparkSession, new_workspace_path(vectors.sparkSession, "search")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    def whole(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.where(F.col(key).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad))
        parts = F.transform(vector, lambda x: F.floor(scale * x.cast("double")))
        rows.select(F.col(key).cast("long").alias("id"), parts.alias("v")).distinct().write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows, asked = whole(vectors, "vectors"), whole(queries, "queries")
    shards, blocks = -(-rows.count() // SHARD_ROWS) or 1, -(-asked.count() // QUERY_ROWS) or 1
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("id", "v", F.size("v").alias("width"), part(shards).alias("shard"), every(blocks).alias("block"))
    asked = asked.select("id", "v", F.size("v").alias("width"), part(blocks).alias("block"), every(shards).alias("shard"))

    def search(mine: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        if len(mine) and len(wanted):
            index = ImpactIndex(mine["id"].to_numpy(), np.stack(mine["v"].to_numpy()).astype(np.int64))
            for own, query in zip(wanted["id"], wanted["v"]):
                found += [(own, i, s) for i, s in zip(*index.search(np.asarray(query, np.int64), own, k))]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["width", "shard", "block"]
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
