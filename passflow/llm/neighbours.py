"""Approximate nearest neighbours by a forest of random-projection trees.

A tree halves the vectors at the median of their projections on the line
between two random ones, again and again. Trees are fitted on a bounded
sample; every vector is then put into its leaf of every tree. A query walks
all trees through one priority queue, which always opens the branch whose
splits the query misses by least, until it has seen enough of the sample. The
vectors of the leaves it has opened are then ranked by exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.llm.shared import stored


class Tree:
    """Splits of one tree. A node under 0 is a leaf: -1 - leaf number."""

    def __init__(self, sample: np.ndarray, leaf_size: int, rng: np.random.Generator):
        self.normals, self.cuts, self.children, self.sizes = [], [], [], []
        self.root = self._grow(sample, leaf_size, rng)
        self.normals = np.array(self.normals, np.float64).reshape(-1, sample.shape[1])

    def _grow(self, rows: np.ndarray, leaf_size: int, rng: np.random.Generator) -> int:
        if len(rows) > leaf_size:
            for _ in range(5):
                a, b = rows[rng.choice(len(rows), 2, replace=False)]
                normal = a - b
                length = np.linalg.norm(normal)
                if length > 0:
                    normal = normal / length
                    heights = rows @ normal
                    cut = float(np.median(heights))
                    left = heights < cut
                    if 0 < left.sum() < len(rows):
                        node = len(self.normals)
                        self.normals.append(normal)
                        self.cuts.append(cut)
                        self.children.append((0, 0))
                        self.children[node] = (self._grow(rows[left], leaf_size, rng), self._grow(rows[~left], leaf_size, rng))
                        return node
        self.sizes.append(len(rows))
        return -len(self.sizes)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        out = np.empty(len(vectors), np.int32)
        open_nodes = [(self.root, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if node < 0:
                out[rows] = -1 - node
            elif len(rows):
                left = vectors[rows] @ self.normals[node] < self.cuts[node]
                a, b = self.children[node]
                open_nodes += [(a, rows[left]), (b, rows[~left])]
        return out


def search(forest: list[Tree], query: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs nearest to the query that together hold ``enough`` sampled vectors."""
    heights = [tree.normals @ query for tree in forest]
    queue = [(0.0, t, tree.root) for t, tree in enumerate(forest)]
    found, seen = [], 0
    while queue and seen < enough:
        missed, t, node = heapq.heappop(queue)
        while node >= 0:
            gap = heights[t][node] - forest[t].cuts[node]
            near, far = forest[t].children[node][:: -1 if gap >= 0 else 1]
            heapq.heappush(queue, (max(missed, abs(gap)), t, far))
            node = near
        found.append((t, -1 - node))
        seen += forest[t].sizes[-1 - node]
    return found


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column])


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    trees: int = 12,
    sample_size: int = 20_000,
    leaf_size: int = 200,
    searched: float = 1.5,
    most_per_task: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1),
    vec_id and score (the distance, in double precision); ties go to the
    smaller vec_id, and a query is never its own neighbour. Null and zero
    vectors and those with a null, NaN or infinite component take no part, and
    neither do vectors whose length isn't the most common one. Of rows that
    repeat a vec_id, the nearest counts; a repeated query is searched once.
    If there are no more vectors than ``searched`` covers, the result is exact.

    ``sample_size`` bounds the vectors that trees are fitted on. ``searched``
    is how much of the sample a query looks through, over all trees, as a
    multiple of its size. A leaf with more than ``most_per_task`` vectors is
    searched in several tasks.
    """
    usable = (
        "embedding is not null and size(embedding) > 0 and exists(embedding, x -> x != 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    spark = vectors.sparkSession
    base = vectors.select("vec_id", "embedding").where("vec_id is not null").where(usable)
    asked = queries.where("vec_id is not null").where(usable).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    result = "query_id long, rank int, vec_id long, score double"
    width = base.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], result)
    base, asked = (t.where(F.size("embedding") == width.width) for t in (base, asked))
    by_hash = base.select("embedding", F.xxhash64(F.lit(seed), "vec_id").alias("h")).orderBy("h").limit(sample_size)
    sample = _matrix(by_hash.toPandas()["embedding"])
    rng = np.random.default_rng(seed)
    forest = spark.sparkContext.broadcast([Tree(sample, leaf_size, rng) for _ in range(trees)])
    enough = int(searched * len(sample)) + 1

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                m = _matrix(b["embedding"])
                for t, tree in enumerate(forest.value):
                    yield pd.DataFrame({"tree": t, "leaf": tree.leaves(m), "vec_id": b["vec_id"], "embedding": b["embedding"]})

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for vec_id, vector in zip(b["vec_id"], b["embedding"]):
                tree, leaf = zip(*search(forest.value, np.asarray(vector, np.float64), enough))
                yield pd.DataFrame({"tree": tree, "leaf": leaf, "query_id": vec_id, "query": [vector] * len(tree)})

    def rank(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(members) and len(asking):
            members = members.sort_values("vec_id")
            m = _matrix(members["embedding"])
            ids, starts = np.unique(members["vec_id"].to_numpy(), return_index=True)
            for query_id, query in zip(asking["query_id"], asking["query"]):
                others = ids != query_id
                # The nearest row of each vec_id counts, so that repeats take no other's place.
                score = np.minimum.reduceat(np.sqrt(np.square(m - np.asarray(query, np.float64)).sum(1)), starts)
                edge = np.partition(score[others], k - 1)[k - 1] if others.sum() > k else np.inf
                near = np.flatnonzero(others & (score <= edge))
                best = near[np.lexsort((ids[near], score[near]))][:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    placed = stored(base.mapInPandas(place, "tree int, leaf int, vec_id long, embedding array<double>"), "leaves")
    routed = asked.mapInPandas(route, "tree int, leaf int, query_id long, query array<double>")
    # Leaves above the size that one task takes are dealt out over several, and their queries go to all of them.
    parts = placed.groupBy("tree", "leaf").agg(F.ceil(F.count(F.lit(1)) / most_per_task).cast("int").alias("parts"))
    placed = placed.join(parts, ["tree", "leaf"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).drop("parts")
    # A merge join: Spark takes the routes for as small as the queries, and would broadcast them.
    routed = routed.hint("merge").join(parts.toDF("tree", "leaf", "copies"), ["tree", "leaf"])
    routed = routed.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")
    keys = ["tree", "leaf", "part"]
    found = placed.groupBy(*keys).cogroup(routed.groupBy(*keys)).applyInPandas(rank, "query_id long, vec_id long, score double")
    # A leaf gives at most k rows for a query, so a query's rows are few.
    distinct = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    best = distinct.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )
