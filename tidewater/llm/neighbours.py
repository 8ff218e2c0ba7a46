"""Approximate nearest neighbours by cosine, with forests of random-projection trees.

The index is dealt into shards of bounded size.  Each shard has a forest of trees
whose nodes split their vectors at the median of a random direction.  A query
walks all trees of a shard through one priority queue, ordered by how far it lies
on the wrong side of the splits, until it has met a share of the shard; the
candidates found are then ranked by exact cosine.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Forest:
    """Random-projection trees over the rows of a matrix of unit vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, leaf: int, seed: int):
        rng, directions, self.cuts, self.children, self.leaves, self.roots = np.random.default_rng(seed), [], [], [], {}, []

        def grow(rows: np.ndarray) -> int:
            node = len(self.cuts)
            self.cuts.append(0.0), self.children.append(None), directions.append(None)
            if len(rows) <= leaf:
                self.leaves[node], directions[node] = rows, np.zeros(vectors.shape[1])
                return node
            a, b = vectors[rng.choice(rows, 2, replace=False)]
            direction = a - b if (a != b).any() else rng.standard_normal(vectors.shape[1])
            directions[node] = direction / np.linalg.norm(direction)
            side = vectors[rows] @ directions[node]
            order = np.argsort(side, kind="stable")  # ties are split too, so that equal vectors can't make an endless tree
            half = len(rows) // 2
            self.cuts[node] = float(side[order[half]])
            self.children[node] = grow(rows[order[:half]]), grow(rows[order[half:]])
            return node

        self.roots = [grow(np.arange(len(vectors))) for _ in range(trees)]
        self.size, self.directions, self.cuts = len(vectors), np.array(directions), np.array(self.cuts)

    def search(self, queries: np.ndarray, most: int):
        """For each query, the rows of the leaves nearest to it until ``most`` distinct rows are met."""
        for query in queries:
            side = (self.directions @ query - self.cuts).tolist()
            queue, met, n = [(0.0, root) for root in self.roots], np.zeros(self.size, bool), 0
            while queue and n < most:
                wrong, node = heapq.heappop(queue)
                if node in self.leaves:
                    met[self.leaves[node]] = True
                    n = int(np.count_nonzero(met))
                    continue
                low, high = self.children[node]
                over = side[node]
                heapq.heappush(queue, (wrong + max(over, 0.0) ** 2, low))
                heapq.heappush(queue, (wrong + min(over, 0.0) ** 2, high))
            yield np.flatnonzero(met)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null, infinite or NaN components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 5, trees: int = 16, leaf: int = 32, share: float = 0.6, shard_rows: int = 20_000
) -> DataFrame:
    """The k nearest rows of every query row: query_id, rank, vec_id, score (cosine in double precision).

    ``queries`` says which rows of vectors (vec_id, embedding) are searched for,
    each against all rows but those with its own id; ties go to the smaller vec_id.
    ``share`` is the part of a shard that a query meets; recall hangs on it and on
    nothing that grows with the data.  Rows with a null id or an unusable vector
    take no part, vectors of another length than the query are no candidates, a
    repeated row counts once, and fewer than k candidates are all returned.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).withColumn("width", F.size("embedding"))
    # Of equal vectors only the k + 1 smallest ids can be among the nearest; salting keeps a very common vector out of one task.
    asks, index = rows.where("asks").drop("asks"), rows.drop("asks")
    for by in (["width", F.xxhash64("embedding"), F.pmod("vec_id", F.lit(256))], ["width", F.xxhash64("embedding")]):
        index = index.withColumn("copy", F.dense_rank().over(Window.partitionBy(*by, "embedding").orderBy("vec_id"))).where(F.col("copy") <= k + 1).drop("copy")

    sizes = {r.width: r["count"] for r in rows.groupBy("width").count().collect()}
    asked = asks.count()
    shards = {w: -(-n // shard_rows) for w, n in sizes.items()}
    blocks = max(1, -(-asked // shard_rows))
    if not shards:
        shards = {0: 1}
    count = F.element_at(F.create_map(*(F.lit(x) for p in shards.items() for x in p)), F.col("width"))
    index = index.withColumn("shard", F.pmod(F.xxhash64("vec_id"), count)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asks = asks.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), count.cast("long") - 1)))

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(points) and len(asked):
            points = points.drop_duplicates("vec_id").sort_values("vec_id")
            ids, x = points["vec_id"].to_numpy(), np.stack(points["embedding"].to_numpy())
            asked = asked.drop_duplicates("vec_id")
            q = np.stack(asked["embedding"].to_numpy())
            unit = lambda m: m / np.linalg.norm(m / (s := np.abs(m).max(axis=1, keepdims=True)), axis=1, keepdims=True) / s
            x, q = unit(x), unit(q)
            forest = Forest(x, trees, leaf, seed=7)
            for query, vector, met in zip(asked["vec_id"], q, forest.search(q, max(int(share * len(ids)), 4 * k)), strict=True):
                met = met[ids[met] != query]
                scores = np.einsum("ij,j->i", x[met], vector)
                best = np.lexsort((ids[met], -scores))[:k]
                out += [(query, ids[met[i]], scores[i]) for i in best]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["width", "shard", "block"]
    found = index.groupBy(*keys).cogroup(asks.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
