"""Approximate nearest neighbours by counting collisions of single projections.

Each vector is projected on many random lines, and the projections on a line
are kept in a sorted array.  A query opens a window around its own place on
every line.  The windows grow step by step, which has the effect of hashing
anew with wider buckets, and vectors that are in the windows of enough lines
are compared with the query.  A query ends when its worst result is closer than
the windows have reached.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LINES = 64
# A vector is compared once it is in the windows of this share of the lines.
COLLISIONS = 0.6
# First half width of a window, and how much each further one is wider (unit vectors).
FIRST, GROWTH = 0.1, 1.4
# Windows are wide enough when they are this many times the distance of the worst result.
REACH = 1.0
BLOCK, QUERY_BLOCK = 8192, 4096


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, seed: int = 5) -> Iterator[tuple]:
    """(query id, vector id, cosine) of the ``k`` nearest found in one block for each query."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    lines = np.random.default_rng(seed).normal(size=(vectors.shape[1], LINES))
    places = (vectors / norms[:, None]) @ lines
    order = np.argsort(places, axis=0, kind="stable").T
    places = np.take_along_axis(places.T, order, axis=1)
    need = int(np.ceil(COLLISIONS * LINES))
    repeated = len(np.unique(ids)) < len(ids)
    for query_id, query in zip(query_ids, queries, strict=True):
        norm = np.sqrt((query * query).sum())
        centre, half = (query / norm) @ lines, FIRST
        counts, seen = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
        seen[ids == query_id] = True
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        low = high = None
        while True:
            new_low = np.array([np.searchsorted(p, c - half) for p, c in zip(places, centre, strict=True)])
            new_high = np.array([np.searchsorted(p, c + half, "right") for p, c in zip(places, centre, strict=True)])
            if low is None:
                fresh = [o[a:b] for o, a, b in zip(order, new_low, new_high, strict=True)]
            else:
                fresh = [x for o, a, b, c, d in zip(order, new_low, low, high, new_high, strict=True) for x in (o[a:b], o[c:d])]
            low, high = new_low, new_high
            counts += np.bincount(np.concatenate(fresh), minlength=len(ids))
            now = np.flatnonzero((counts >= need) & ~seen)
            if len(now):
                seen[now] = True
                found = np.concatenate([found, now])
                scores = np.concatenate([scores, (vectors[now] * query).sum(axis=1) / (norms[now] * norm)])
                best = np.lexsort((ids[found], -scores))
                if repeated:
                    best = best[np.sort(np.unique(ids[found[best]], return_index=True)[1])]
                best = best[:k]
                found, scores = found[best], scores[best]
            if seen.all() or len(found) == k and half >= REACH * np.sqrt(max(0.0, 2 - 2 * scores[-1])):
                break
            half *= GROWTH
        yield from ((query_id, i, s) for i, s in zip(ids[found], scores, strict=True))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``.  Scores are cosines of the
    original vectors in double precision; equal ones go by smaller ``vec_id``.
    A query's own id is no candidate.  Vectors that are null, zero, or hold a
    null or a number that isn't finite take no part; the others are compared
    with those of their own length.  Where an id has several vectors, the
    largest cosine counts, so that no id takes two ranks.  Every block of vectors meets every block of queries
    in a task of its own, so neither side is ever held whole.
    """
    def valid(df: DataFrame) -> DataFrame:
        numbers = F.col("embedding").cast("array<double>")
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("v"))
                .where(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0)))

    vectors, queries = (df.withColumn("length", F.size("v")) for df in (valid(vectors), valid(queries).distinct()))
    blocks, query_blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, BLOCK), (queries, QUERY_BLOCK)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = vectors.withColumn("block", own(blocks)).withColumn("queries", every(query_blocks))
    right = queries.withColumn("queries", own(query_blocks)).withColumn("block", every(blocks))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            found = _search(rows.vec_id.to_numpy(), np.stack(rows.v), asked.vec_id.to_numpy(), np.stack(asked.v), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    task = ["length", "block", "queries"]
    found = (left.groupBy(*task).cogroup(right.groupBy(*task)).applyInPandas(search, "query_id long, vec_id long, score double")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
