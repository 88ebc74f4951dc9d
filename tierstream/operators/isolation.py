"""Isolation forest: rows that random cuts separate early are unusual.

Trees are grown from a bounded sample; every row of the table is scored. No
label is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that each tree is grown from, and number of trees. The driver holds their product at most.
TREE_ROWS, TREES = 256, 200


def _usual_depth(rows: np.ndarray) -> np.ndarray:
    """Mean depth at which a search in a random binary tree of so many rows ends."""
    n = np.maximum(rows, 2).astype(float)
    depth = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(rows > 2, depth, np.where(rows == 2, 1.0, 0.0))


@dataclass
class Forest:
    """Trees as arrays over (tree, node); node n has the children 2n + 1 and 2n + 2."""

    feature: np.ndarray  # -1 in a leaf
    cut: np.ndarray
    depth: np.ndarray  # of a leaf, with what its rows would add

    def scores(self, values: np.ndarray) -> np.ndarray:
        """1 for rows isolated at once, towards 0 for those deep in every tree."""
        total = np.zeros(len(values))
        rows = np.arange(len(values))
        for feature, cut, depth in zip(self.feature, self.cut, self.depth):
            node = np.zeros(len(values), np.int64)
            open_ = rows[feature[node] >= 0]
            while len(open_):
                at = node[open_]
                node[open_] = 2 * at + 1 + (values[open_, feature[at]] >= cut[at])
                open_ = open_[feature[node[open_]] >= 0]
            total += depth[node]
        return 2.0 ** (-total / len(self.depth) / _usual_depth(np.array([TREE_ROWS]))[0])


def grow_forest(sample: np.ndarray, trees: int = TREES, seed: int = 42) -> Forest:
    """Grow trees on random parts of ``sample`` by cutting random features at random values."""
    rng = np.random.default_rng(seed)
    deepest = int(np.ceil(np.log2(TREE_ROWS)))
    nodes = 2 ** (deepest + 1) - 1
    forest = Forest(np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes)))
    for t in range(trees if len(sample) else 0):
        part = sample[rng.choice(len(sample), min(TREE_ROWS, len(sample)), replace=False)]
        waiting = [(0, 0, part)]
        while waiting:
            node, depth, rows = waiting.pop()
            low, high = (rows.min(0), rows.max(0)) if len(rows) else (np.zeros(1), np.zeros(1))
            varied = np.flatnonzero(high > low)
            if depth == deepest or not len(varied):
                forest.depth[t, node] = depth + _usual_depth(np.array([len(rows)]))[0]
                continue
            feature = rng.choice(varied)
            cut = rng.uniform(low[feature], high[feature])
            forest.feature[t, node], forest.cut[t, node] = feature, cut
            right = rows[:, feature] >= cut
            waiting += [(2 * node + 1, depth + 1, rows[~right]), (2 * node + 2, depth + 1, rows[right])]
    return forest


def _filled(features: Sequence[str]) -> list[Column]:
    """The features as numbers: a missing or undefined one counts as 0, the centre of standardised features."""
    return [F.coalesce(F.when(~F.isnan(c), F.col(c).cast("double")), F.lit(0.0)).alias(f"_f{i}") for i, c in enumerate(features)]


def bounded_sample(df: DataFrame, features: Sequence[str], rows: int = TREE_ROWS * TREES, seed: int = 42) -> np.ndarray:
    """At most ``rows`` rows, chosen by a hash of their features, so that the choice depends on the content alone."""
    filled = df.select(*_filled(features))
    order = F.xxhash64(F.lit(seed), *filled.columns)
    picked = filled.withColumn("_h", order).orderBy("_h", *filled.columns).limit(rows).drop("_h")
    return picked.toPandas().to_numpy(float).reshape(-1, len(features))


def isolation_score(features: Sequence[str], forest: Forest) -> Column:
    """Score of each row between 0 and 1, the higher the more unusual; never null."""

    @F.pandas_udf("double")
    def score(values: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.scores(values.to_numpy(float)))

    return score(F.struct(*_filled(features)))
