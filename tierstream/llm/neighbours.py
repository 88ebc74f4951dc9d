"""Nearest vectors by a forest of random-projection trees."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 2
#: Splits from root to leaf, of which the cheapest number is chosen. Deeper trees save comparisons where vectors lie in clusters.
DEPTHS = (5, 7, 9)
#: Sending the results of one visited leaf costs about as much as so many comparisons.
LEAF_COST = 1000
#: Sampled queries that tell how many leaves a search has to visit.
TRIALS = 100
#: Vectors that the splits are fitted on. Every vector is indexed.
SAMPLE_ROWS = 20_000
#: Most rows of either side that one group of a leaf compares; larger leaves are cut into several groups.
PART_ROWS = 2048


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), -1)


@dataclass
class Forest:
    """Trees that halve space by one random direction per level; a node's threshold is its median in the sample."""

    depth: int
    directions: np.ndarray  # trees x levels x dimensions
    levels: np.ndarray  # trees x levels: median of all projections, for nodes the sample doesn't reach
    nodes: np.ndarray  # trees x nodes, numbered from 1 at the root with children 2n and 2n + 1
    sizes: dict[int, int]  # per leaf, as search names them: different vectors of the sample, so at least as many in all

    @classmethod
    def fit(cls, ids: np.ndarray, sample: np.ndarray, depth: int, seed: int) -> Forest:
        """Directions are differences of random pairs of the sample, at right angles within a tree."""
        rng = np.random.default_rng(seed)
        used = max(1, min(depth, sample.shape[1]))
        pairs = rng.integers(0, len(sample), (2, TREES, used))
        noise = rng.normal(scale=1e-3, size=(TREES, used, sample.shape[1]))
        directions = np.stack([np.linalg.qr(d.T)[0].T for d in sample[pairs[0]] - sample[pairs[1]] + noise])
        fitted = min(depth, max(1, len(sample) // 16).bit_length())
        levels = np.median(np.einsum("tld,nd->tln", directions, sample), axis=2)
        nodes = np.full((TREES, 1 << fitted), np.nan)
        forest = cls(depth, directions, levels, nodes, {})
        for level in range(fitted):
            at = forest.leaves(sample, level)
            for tree in range(TREES):
                projected = sample @ directions[tree, level % used]
                order = np.argsort(at[:, tree], kind="stable")
                found, first = np.unique(at[order, tree], return_index=True)
                for node, rows in zip(found, np.split(order, first[1:])):
                    nodes[tree, node] = np.median(projected[rows])
        once = np.unique(ids, return_index=True)[1]
        forest.sizes.update(zip(*(a.tolist() for a in np.unique(forest.named_leaves(sample[once]), return_counts=True))))
        return forest

    def threshold(self, tree: int, level: int, node: np.ndarray) -> np.ndarray:
        known = self.nodes[tree][np.minimum(node, self.nodes.shape[1] - 1)]
        reached = (node < self.nodes.shape[1]) & ~np.isnan(known)
        return np.where(reached, known, self.levels[tree, level % self.levels.shape[1]])

    def leaves(self, vectors: np.ndarray, depth: int | None = None) -> np.ndarray:
        """Per vector and tree, the node it reaches at ``depth``."""
        at = np.ones((len(vectors), TREES), np.int64)
        for level in range(self.depth if depth is None else depth):
            for tree in range(TREES):
                right = vectors @ self.directions[tree, level % self.directions.shape[1]] > self.threshold(tree, level, at[:, tree])
                at[:, tree] = 2 * at[:, tree] + right
        return at

    def named_leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector and tree, its leaf as node * TREES + tree."""
        return self.leaves(vectors) * TREES + np.arange(TREES)

    def search(self, vector: np.ndarray, visits: int, least: int) -> list[int]:
        """The ``visits`` leaves that lie nearest to ``vector`` over all trees; more, until one tree has shown ``least`` vectors.

        One queue serves all trees. Turning to the far side of a split costs the
        squared distance to it.
        """
        projected = self.directions @ vector
        queue, found, met = [(0.0, tree, 0, 1) for tree in range(TREES)], [], [0] * TREES
        while queue and (len(found) < visits or max(met) < least):
            cost, tree, level, node = heapq.heappop(queue)
            if level == self.depth:
                found.append(node * TREES + tree)
                met[tree] += self.sizes.get(found[-1], 0)
                continue
            margin = float(projected[tree, level % projected.shape[1]] - self.threshold(tree, level, node))
            heapq.heappush(queue, (cost, tree, level + 1, 2 * node + (margin > 0)))
            heapq.heappush(queue, (cost + margin * margin, tree, level + 1, 2 * node + (margin <= 0)))
        return found


def _needed_visits(forest: Forest, sample: np.ndarray, count: int, recall: float) -> int:
    """Leaves that searches have to visit to find the share ``recall`` of the nearest vectors within the sample.

    Among more vectors the nearest ones lie nearer, so no more leaves are needed.
    """
    leaves, every = forest.named_leaves(sample), TREES << forest.depth
    needed = []
    for row in range(min(TRIALS, len(sample))):
        scores = sample @ sample[row]
        scores[row] = -np.inf
        nearest = np.argsort(-scores, kind="stable")[: min(count, len(sample) - 1)]
        order = np.full((2 << forest.depth) * TREES, every)
        found = forest.search(sample[row], every, 0)
        order[found] = np.arange(len(found))
        needed.append(order[leaves[nearest]].min(1))
    needed = np.sort(np.concatenate(needed))
    return int(needed[math.ceil(recall * len(needed)) - 1]) + 1 if len(needed) else every


def fit_forest(ids: np.ndarray, sample: np.ndarray, rows: int, count: int, recall: float, seed: int) -> tuple[Forest, int]:
    """The forest that searches ``rows`` vectors most cheaply, and the leaves to visit in it."""
    plans = []
    for depth in DEPTHS:
        forest = Forest.fit(ids, sample, depth, seed)
        visits = _needed_visits(forest, sample, count, recall) if recall < 1 else TREES << depth
        plans.append((visits * (rows / 2**depth + LEAF_COST), depth, forest, visits))
    _, _, forest, visits = min(plans, key=lambda p: p[:2])
    return forest, visits


def _leaf_rows(leaves: Callable[[np.ndarray], list[list[int]]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeats each (id, vector) row for each of the leaves that ``leaves`` gives for its vector."""

    def repeat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                found = leaves(_matrix(part.column(1)))
                rows = part.take(pa.array(np.repeat(np.arange(len(part)), [len(f) for f in found])))
                leaf = pa.array(np.concatenate([np.asarray(f, np.int64) for f in found]))
                yield pa.RecordBatch.from_arrays([*rows.columns, leaf], names=["id", "vector", "leaf"])

    return repeat


def _compare(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each query of a group, its ``count`` nearest members; ties go to the smaller id."""

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        if not len(queries) or not len(members):
            return pa.table({"query": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        members = members.sort_by("id")
        ids, sought, held = np.asarray(members["id"]), _matrix(queries["vector"]), _matrix(members["vector"])
        scores = np.zeros((len(sought), len(held)))
        for q, m in zip(sought.T, np.ascontiguousarray(held.T)):  # in one order, so that equal vectors score alike
            scores += q[:, None] * m
        best = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        return pa.table(
            {
                "query": np.repeat(np.asarray(queries["id"]), best.shape[1]),
                "id": ids[best].ravel(),
                "score": np.take_along_axis(scores, best, 1).ravel(),
            }
        )

    return compare


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    return finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, id_col: str, vector: str, is_query: Column, count: int = 20, seed: int = 0, recall: float = 0.95) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the ``count`` nearest vectors found for each query row.

    Nearness is the inner product in double precision; ties go to the smaller
    id. Rows with ``is_query`` are searched for among all rows but their own id.
    Leaves are visited in the order of their distance from the query over all
    trees, and every vector in them is scored exactly. How many are visited is
    measured on a bounded sample, so that searches find the share ``recall`` of
    the nearest vectors; with 1, every leaf is visited. A row whose vector is
    null, empty, zero, holds null or non-finite numbers or has another length
    than most takes no part, nor does one with a null id. A repeated row is one
    candidate. Equal query vectors are searched once.
    """
    rows = vectors.where(_usable(F.col(vector)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("sought")
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    if lengths is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score"))
    rows = rows.where(F.size("vector") == lengths["length"])
    sample = rows.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(SAMPLE_ROWS).select("id", "vector").toArrow()
    forest, visits = fit_forest(np.asarray(sample["id"]), _matrix(sample["vector"]), lengths["n"], count, recall, seed)

    queries = rows.where("sought")
    searched = queries.groupBy("vector").agg(F.min("id").alias("id")).select("id", "vector")
    shape = "id long, vector array<double>, leaf long"
    probes = searched.mapInArrow(_leaf_rows(lambda m: [forest.search(v, visits, count + 1) for v in m]), shape)
    members = rows.select("id", "vector").mapInArrow(
        _leaf_rows(forest.named_leaves), shape
    )
    split = lambda side, name: side.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ROWS).alias(name))
    parts = split(members, "member_parts").join(split(probes, "probe_parts"), "leaf").where("member_parts > 1 OR probe_parts > 1")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Gives each row its part of its side, once for every part of the other side."""
        number = {own: F.pmod(F.xxhash64("id"), F.coalesce(own, F.lit(1).cast("long")))}
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(other, F.lit(1).cast("long")) - 1)).alias("_other")
        cut = side.join(parts, "leaf", "left").select("id", "vector", "leaf", number[own].alias("_own"), others)
        return cut.select("id", "vector", "leaf", F.col("_own").alias(own), F.col("_other").alias(other))

    keys = ["leaf", "member_parts", "probe_parts"]
    found = (
        dealt(probes, "probe_parts", "member_parts")
        .groupBy(*keys)
        .cogroup(dealt(members, "member_parts", "probe_parts").groupBy(*keys))
        .applyInArrow(_compare(count + 1), "query long, id long, score double")
    )
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.repartition("query").dropDuplicates(["query", "id"]).withColumn("n", F.row_number().over(nearest))
    found = found.where(F.col("n") <= count + 1).drop("n")
    asked = queries.select(F.col("id").alias("query_id"), "vector").distinct().join(searched.withColumnRenamed("id", "query"), "vector")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        asked.select("query_id", "query")
        .join(found, "query")
        .where("id != query_id")
        .select("query_id", F.row_number().over(own).alias("rank"), "id", "score")
        .where(F.col("rank") <= count)
    )
