"""Approximate nearest neighbours by largest inner product, by collision counting.

Vectors are scaled and given one more component so that the largest inner
product is the smallest distance.  Each of many random projections keeps its
vectors sorted.  A query opens a window around its own place in every
projection; a vector that lies in enough of the windows is verified by its
exact inner product.  Until enough near vectors are found the windows widen
in place, which stands for hashing anew with wider buckets.  Windows are ranges
of ranks, so each widening is counted by comparing whole arrays of small numbers.

The vectors are dealt into blocks of bounded size, each with its own sorted
projections, and every query visits every block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stored, table

PROJECTIONS = 32
COLLISIONS = 24  # windows that must hold a vector before it is verified
WINDOW = 1.4  # half a window's width, in radii
WIDEN = 1.4  # from one radius to the next
NEAR = 0.9  # radii within which a vector is found 99 times in 100: there a window holds it with a chance of 0.88
FIRST_RADIUS = 0.3


class Block:
    """Sorted projections of one block of vectors; ``longest`` is the largest norm of all vectors anywhere."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, seed: int = 7):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        scaled = vectors / longest
        self.rough = scaled.astype(np.float32)  # tells which vectors are worth an exact product
        rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        places = (np.column_stack([scaled, rest]) @ self.lines).T
        order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, order, axis=1)
        # by vector, so that one comparison tells whether a window holds it
        self.ranks = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self.ranks, order, np.arange(len(ids))[None, :], axis=1)
        apart = 2 * np.linalg.norm(self.lines, axis=0).max()  # no two places are further apart
        self.radii = [FIRST_RADIUS]
        while WINDOW * self.radii[-1] <= apart:
            self.radii.append(self.radii[-1] * WIDEN)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best k ids found and their inner products, best first."""
        norm = np.linalg.norm(query)
        unit = query / norm
        centre, rough_unit = unit @ self.lines[:-1], unit.astype(np.float32)
        slack = 4e-7 * len(query)  # more than single precision can be wrong by
        waiting = self.ids != query_id  # neither verified nor the query's own row
        reach = WINDOW * np.outer(self.radii, [-1, 1])
        windows = np.array([p.searchsorted(c + reach) for p, c in zip(self.places, centre)], self.ranks.dtype)
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for step, radius in enumerate(self.radii):
            low, high = windows[:, step, :1], windows[:, step, 1:]
            hits = ((self.ranks >= low) & (self.ranks < high)).sum(axis=0, dtype=np.uint8)
            new = np.flatnonzero((hits >= COLLISIONS) & waiting)
            if len(new):
                waiting[new] = False
                if len(new) > k:
                    # a large part of the rows is multiplied in place, which costs less than copying it
                    many = len(new) > len(waiting) // 4
                    rough = (self.rough @ rough_unit)[new] if many else self.rough[new] @ rough_unit
                    new = new[rough >= np.partition(rough, -k)[-k] - slack]
                ids = np.concatenate([ids, self.ids[new]])
                # row by row, as a matrix product may round equal rows differently
                scores = np.concatenate([scores, (self.vectors[new] * query).sum(axis=1)])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
            # The distance at which an inner product lies, after scaling.
            if len(ids) == k and 2 - 2 * scores[-1] / (norm * self.longest) <= (NEAR * radius) ** 2:
                break
        return ids, scores


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (doubles) of the rows that can take part.

    Left out are null and zero vectors, those with a null or non-finite
    component, null ids, and lengths other than the commonest.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    return rows.join(F.broadcast(common), F.size("vector") == F.col("n"), "left_semi")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 16384, block_queries: int = 2048) -> DataFrame:
    """For each vec_id of ``queries``, the ``k`` rows of ``vectors`` found nearest, its own left out.

    Both have vec_id and embedding.  Returns query_id, rank (from 1), vec_id
    and score, the inner product in double precision; ties go to the smaller
    vec_id.  See ``usable`` for rows that take no part; of repeated query ids
    one is asked.  No usable rows give no result.
    """
    items = stored(usable(vectors), "neighbours", "vectors")
    asked = stored(usable(queries).dropDuplicates(["vec_id"]), "neighbours", "queries")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    size, longest = items.agg(F.count("*"), F.max(norm)).first()
    blocks, groups = -(-size // block_rows) or 1, -(-asked.count() // block_queries) or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # Each group holds one block and one share of the queries, both of bounded size.
    left = items.withColumn("block", deal(blocks)).withColumn("share", every(groups))
    right = asked.withColumn("share", deal(groups)).withColumn("block", every(blocks))

    def search(block: pd.DataFrame, share: pd.DataFrame) -> pd.DataFrame:
        if block.empty or share.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = Block(block.vec_id.to_numpy(), np.stack(block.vector.to_numpy()), longest)
        ids, scores = zip(*[index.search(query_id, query, k) for query_id, query in zip(share.vec_id, share.vector)])
        return pd.DataFrame({"query_id": np.repeat(share.vec_id.to_numpy(), [len(found) for found in ids]),
                             "vec_id": np.concatenate(ids), "score": np.concatenate(scores)})

    found = (left.groupBy("block", "share").cogroup(right.groupBy("block", "share"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every one whose vec_id is divisible by 20."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
