"""Approximate nearest neighbours by inner product: a hierarchical k-means tree searched best bin first."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immunolytics.llm.common import read_table
from immunolytics.llm.vectors import block_join, matrix, usable
from immunolytics.session import ship_package

# The tree is fitted to at most this many vectors; every vector is indexed.
SAMPLE_VECTORS = 16_384
BRANCHES, LEAF_VECTORS = 8, 128
# Queries compared with every vector to find how many leaves a search must visit, and the recall asked for there.
CALIBRATION_QUERIES, RECALL = 256, 0.96


@dataclass
class Node:
    """A cluster of the tree: its centre, and either children or the number of its leaf."""

    centre: np.ndarray
    children: list["Node"] = field(default_factory=list)
    leaf: int = -1


class KMeansTree:
    """k-means applied again inside every cluster until clusters are small."""

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        self.rng, self.leaves = np.random.default_rng(seed), 0
        self.root = self._grow(vectors)

    def _grow(self, vectors: np.ndarray) -> Node:
        node = Node(vectors.mean(axis=0))
        if len(vectors) > LEAF_VECTORS:
            centres = vectors[self.rng.choice(len(vectors), BRANCHES, replace=False)]
            for _ in range(12):
                nearest = self._nearest(vectors, centres)
                centres = np.stack([vectors[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(BRANCHES)])
            nearest = self._nearest(vectors, centres)
            parts = [vectors[nearest == k] for k in range(BRANCHES) if (nearest == k).any()]
            # Vectors that are all alike cannot be parted.
            if len(parts) > 1:
                node.children = [self._grow(part) for part in parts]
                return node
        node.leaf, self.leaves = self.leaves, self.leaves + 1
        return node

    @staticmethod
    def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return (vectors @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, following the nearest centre downwards."""
        leaves = np.empty(len(vectors), np.int32)
        work = [(self.root, np.arange(len(vectors)))]
        while work:
            node, rows = work.pop()
            if node.leaf >= 0:
                leaves[rows] = node.leaf
            elif len(rows):
                nearest = self._nearest(vectors[rows], np.stack([c.centre for c in node.children]))
                work += [(child, rows[nearest == k]) for k, child in enumerate(node.children)]
        return leaves

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first search: the open cluster with the largest inner product is next."""
        heap, ties = [(0.0, 0, self.root)], 0
        while heap:
            _, _, node = heapq.heappop(heap)
            if node.leaf >= 0:
                yield node.leaf
            for child in node.children:
                ties += 1
                heapq.heappush(heap, (-float(query @ child.centre), ties, child))


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` candidates of each query with the largest inner products among some vectors, ties to the smaller id."""
    a, b = matrix(queries["embedding"]), matrix(vectors["embedding"])
    ids, own = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
    near = a @ b.T
    near[own[:, None] == ids] = -np.inf
    # The product's last bits depend on its blocks: take all that may be among the best, then score each alike.
    limit = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
    limit = np.where(np.isfinite(limit), limit - 1e-9 * (1 + np.abs(limit)), -np.finfo(float).max)
    row, column = np.nonzero(near >= limit[:, None])
    found = pd.DataFrame({"query_id": own[row], "vec_id": ids[column], "score": (a[row] * b[column]).sum(axis=1)})
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query its ``k`` nearest found: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (inner product, double).

    Both tables have ``vec_id`` and ``embedding``. Vectors that are null, zero
    or hold null or non-finite components, and rows without an id, take no
    part. A vector is no neighbour of the query with its own id. With ``k``
    candidates or fewer in the table, all are returned.

    The number of leaves to visit is calibrated: some queries are compared with
    every vector, and visits widen until they would find ``RECALL`` of the true
    neighbours.
    """
    ship_package(vectors.sparkSession)
    usable_row = F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    vectors = vectors.select("vec_id", "embedding").filter(usable_row)
    queries = queries.select(F.col("vec_id").alias("query_id"), "embedding", "vec_id").filter(usable_row).drop("vec_id")
    schema = "query_id long, rank int, vec_id long, score double"
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], schema)
    tree = KMeansTree(matrix(sample["embedding"]))
    trial = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(CALIBRATION_QUERIES).toPandas().drop_duplicates("query_id")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.assign(matrix(batch["embedding"])))[["leaf", "vec_id", "embedding"]]

    placed = vectors.mapInPandas(place, "leaf int, vec_id long, embedding array<float>").checkpoint()

    def true_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch) and len(trial):
                yield _best(trial, batch, k).merge(batch[["vec_id", "leaf"]].drop_duplicates("vec_id"), on="vec_id")

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = (placed.mapInPandas(true_neighbours, "query_id long, vec_id long, score double, leaf int")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).toPandas())
    sizes = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}
    position = {q: {leaf: n for n, leaf in enumerate(tree.visit(np.asarray(e, float)), 1)} for q, e in zip(trial["query_id"], trial["embedding"])}
    visits = np.sort([position[q][leaf] for q, leaf in zip(true["query_id"], true["leaf"])]) if len(true) else np.array([1])
    needed = int(visits[min(len(visits) - 1, int(np.ceil(RECALL * len(visits))))])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for query, vector in zip(batch["query_id"], batch["embedding"]):
                held = 0
                for n, leaf in enumerate(tree.visit(np.asarray(vector, float))):
                    if n >= needed and held > k:
                        break
                    held += sizes.get(leaf, 0)
                    rows.append((leaf, query, vector))
            yield pd.DataFrame(rows, columns=["leaf", "query_id", "embedding"])

    visited = queries.mapInPandas(search, "leaf int, query_id long, embedding array<float>")
    found = block_join(visited, placed, "leaf", lambda a, b: _best(a, b, k) if len(a) and len(b) else pd.DataFrame(columns=["query_id", "vec_id", "score"]),
                       "query_id long, vec_id long, score double")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every vector whose id is divisible by 20, among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
