"""Nearest vectors by a hierarchical k-means tree.

The tree is fitted on a bounded sample and splits the space into leaves; every
vector is then filed under its leaf. A query visits leaves best-bin-first: a
priority queue holds the branches not taken, and the nearest one is opened next.
How many leaves a query visits is calibrated on sampled queries, against their
true neighbours, until enough of these are found. Queries and vectors meet by
leaf, large leaves in parts, so that no task holds more than one part. The
sampled vectors in a query's leaves bound how far its neighbours there can be,
so a leaf only returns what lies within that distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.llm.shared import prepare_python, stored

#: Vectors the tree is fitted on, branches per node, and the share of the sample below which a node stays a leaf.
SAMPLE, BRANCHES, LEAF_SHARE = 40_000, 8, 0.02
#: The share of true neighbours that sampled queries must find, and how many queries are sampled.
RECALL, SAMPLED_QUERIES = 0.97, 300
#: Vectors of a leaf that one task compares at once.
PART = 4000


class MeansTree:
    """Nodes of k-means centres; a child is a node's index, or ``-1 - leaf``."""

    def __init__(self, vectors: np.ndarray, seed: int = 3):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self._rng = np.random.default_rng(seed)
        self._least = max(BRANCHES, LEAF_SHARE * len(vectors))
        self.root = self._grow(vectors)

    def _grow(self, vectors: np.ndarray) -> int:
        groups = self._split(vectors) if len(vectors) > self._least else None
        if groups is None:
            self.leaves += 1
            return -self.leaves
        centres, nearest = groups
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        self.children[node] = [self._grow(vectors[nearest == k]) for k in range(len(centres))]
        return node

    def _split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
        centres = vectors[self._rng.choice(len(vectors), BRANCHES, replace=False)]
        for _ in range(12):
            nearest = distances(vectors, centres).argmin(axis=1)
            used = np.unique(nearest)
            centres = np.stack([vectors[nearest == k].mean(axis=0) for k in used])
        nearest = distances(vectors, centres).argmin(axis=1)
        used, nearest = np.unique(nearest, return_inverse=True)
        return (centres[used], nearest) if len(used) > 1 else None

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        at = np.full(len(vectors), self.root)
        while (at >= 0).any():
            for node in np.unique(at[at >= 0]):
                here = np.flatnonzero(at == node)
                at[here] = np.array(self.children[node])[distances(vectors[here], self.centres[node]).argmin(axis=1)]
        return -1 - at

    def visit(self, query: np.ndarray, most: int) -> list[int]:
        """Up to ``most`` leaves, the most promising first."""
        queue, found = [(0.0, self.root)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(-1 - node)
                continue
            for distance, child in zip(distances(query[None], self.centres[node])[0], self.children[node]):
                heapq.heappush(queue, (float(distance), child))
        return found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, fast and nearly exact."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def reach(query: np.ndarray, sample: np.ndarray, nearest: int) -> float:
    """A distance within which ``query`` has ``nearest`` neighbours for certain, as so many sampled ones lie there."""
    if len(sample) < nearest:
        return np.inf
    # Squared distances are nearly exact only in relation to the vectors' own length.
    slack = 1e-9 * (query @ query + (sample * sample).sum(axis=1).max())
    return float(np.sqrt(np.partition(distances(query[None], sample)[0], nearest - 1)[nearest - 1] + slack))


def leaves_to_visit(tree: MeansTree, sample: np.ndarray, nearest: int, recall: float) -> int:
    """How many leaves sampled queries must visit to find the share ``recall`` of their true neighbours."""
    leaf = tree.file(sample)
    needed = []
    for i in range(0, len(sample), max(1, len(sample) // SAMPLED_QUERIES)):
        gap = distances(sample[i][None], sample)[0]
        gap[i] = np.inf
        best = np.argsort(gap, kind="stable")[:nearest]
        place = {x: k for k, x in enumerate(tree.visit(sample[i], tree.leaves), 1)}
        needed += [place[x] for x in leaf[best[np.isfinite(gap[best])]]]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``nearest`` vectors of each query: ``query_id``, ``rank``, ``vec_id``, ``score`` (the distance).

    Both tables have ``vec_id`` and ``embedding``; a query never finds its own id.
    Ties go to the smaller id. Vectors that are NULL, empty, all zero, or hold a
    NULL or non-finite number take no part, nor do those of another length than
    most. Of rows that share a ``vec_id`` the one with the smallest numbers counts. Without vectors the result is empty.
    """
    spark = vectors.sparkSession
    prepare_python(spark)

    def usable(df: DataFrame) -> DataFrame:
        numbers = F.transform("embedding", lambda x: x.cast("double"))
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding")).where(
            F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
                "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    def once(df: DataFrame) -> DataFrame:
        return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    points = once(usable(vectors))
    sizes = points.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").head()
    found = "query_id long, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = points.where(F.size("embedding") == sizes["size"])
    share = 1.2 * SAMPLE / sizes["count"]
    sample = points.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1 << 20)) < share * (1 << 20)).limit(SAMPLE)
    sample = sample.toPandas()
    known = np.array(sample["embedding"].tolist(), np.float64).reshape(-1, sizes["size"])
    known_ids = sample["vec_id"].to_numpy()
    tree = MeansTree(known)
    known_leaves = tree.file(known)
    most = leaves_to_visit(tree, known, nearest, recall)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.file(rows), pa.int64())],
                                                 names=["vec_id", "embedding", "leaf"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("embedding").flatten().to_numpy().reshape(batch.num_rows, -1)
                leaves = [tree.visit(row, most) for row in rows]
                within = [reach(row, known[np.isin(known_leaves, own) & (known_ids != i)], nearest)
                          for i, row, own in zip(batch.column("vec_id").to_pylist(), rows, leaves)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(leaves, pa.list_(pa.int64())), pa.array(within, pa.float64())],
                    names=["vec_id", "embedding", "leaves", "reach"])

    row = "vec_id long, embedding array<double>"
    filed = stored(points.mapInArrow(file, f"{row}, leaf long"), "filed-vectors")
    parts = F.ceil(F.col("count") / PART).cast("int")
    leaves = stored(filed.groupBy("leaf").count().select("leaf", parts.alias("parts")), "leaf-parts")
    placed = filed.join(leaves, "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
    placed = placed.drop("parts")
    asked = (once(usable(queries).where(F.size("embedding") == sizes["size"]))
             .mapInArrow(visit, f"{row}, leaves array<long>, reach double")
             .select("vec_id", "embedding", "reach", F.explode("leaves").alias("leaf")).join(leaves, "leaf")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))

    def compare(own: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(queries):
            own = own.sort_values("vec_id")
            ids, rows = own["vec_id"].to_numpy(), np.stack(own["embedding"].to_list())
            for query, vector, reach in zip(queries["vec_id"], queries["embedding"], queries["reach"]):
                gap = np.sqrt(((rows - np.asarray(vector)) ** 2).sum(axis=1))
                gap[ids == query] = np.inf
                best = np.argsort(gap, kind="stable")[:nearest]
                out += [(query, ids[k], gap[k]) for k in best if np.isfinite(gap[k]) and gap[k] <= reach]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    near = (placed.groupBy("leaf", "part").cogroup(asked.groupBy("leaf", "part")).applyInPandas(compare, found))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
