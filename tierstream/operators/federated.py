"""Federated averaging (McMahan et al., 2017) of per-node logistic-regression anomaly models.

Each fog node trains on its own readings only; the cloud combines the node
models into a global one weighted by each node's sample count, and sends it
back as the next round's starting point. On Spark a node's local gradient step
is one grouped aggregation over the readings (``groupBy(node)``), so all nodes
train in the same distributed pass and no node's data leaves its group. The
model tables (one row per node) are tiny and are carried between steps as
plain values; the readings are persisted once.

Features are scaled with fixed constants from the producer's ranges rather
than with statistics of the pooled data, which a federated node could not see.
"""

from __future__ import annotations

import numpy as np

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Feature scaling from the producer's ranges: temperature 60-90 degC, vibration 0.01-0.1 g.
TEMPERATURE_CENTER, TEMPERATURE_SCALE = 75.0, 15.0
VIBRATION_CENTER, VIBRATION_SCALE = 0.055, 0.045

FEATURES = ("x_t", "x_v")


def scaled_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "x_t": (F.col("temperature") - TEMPERATURE_CENTER) / TEMPERATURE_SCALE,
            "x_v": (F.col("vibration") - VIBRATION_CENTER) / VIBRATION_SCALE,
        }
    )


def _newton_terms(data: DataFrame, weights: DataFrame) -> DataFrame:
    """Per node: mean gradient and Hessian of the log-loss at the node's weights (one aggregation pass)."""
    joined = data.join(weights, "node_id")
    z = F.col("b") + F.col("wt") * F.col("x_t") + F.col("wv") * F.col("x_v")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    err, curv = p - F.col("y"), p * (F.lit(1.0) - p)
    xs = {"b": F.lit(1.0), "t": F.col("x_t"), "v": F.col("x_v")}
    grads = [F.avg(err * x).alias(f"g_{k}") for k, x in xs.items()]
    keys = list(xs)
    hess = [F.avg(curv * xs[a] * xs[b]).alias(f"h_{a}{b}") for i, a in enumerate(keys) for b in keys[i:]]
    return joined.groupBy("node_id").agg(*grads, *hess)


def _newton_step(w: dict[str, float], row, ridge: float) -> dict[str, float]:
    keys = ["b", "t", "v"]
    g = np.array([row[f"g_{k}"] for k in keys])
    h = np.zeros((3, 3))
    for i, a in enumerate(keys):
        for j in range(i, 3):
            h[i, j] = h[j, i] = row[f"h_{a}{keys[j]}"]
    # L2-regularised log-loss (the bias is not penalised): strictly convex, so Newton converges.
    penalty = np.diag([0.0, ridge, ridge])
    current = np.array([w["b"], w["wt"], w["wv"]])
    step = np.linalg.solve(h + penalty + 1e-9 * np.eye(3), g + penalty @ current)
    return {"b": float(w["b"] - step[0]), "wt": float(w["wt"] - step[1]), "wv": float(w["wv"] - step[2])}


def federated_logistic(
    data: DataFrame,
    rounds: int = 3,
    local_steps: int = 2,
    ridge: float = 1e-2,
) -> tuple[dict[str, float], dict[str, dict[str, float]], dict[str, int]]:
    """Train with federated averaging; ``data`` has ``node_id, x_t, x_v, y``.

    Each round every node starts from the global model and takes
    ``local_steps`` Newton steps on its own data (gradient and Hessian come
    from one grouped aggregation per step); the global model is then the
    sample-weighted mean of the node models. Returns the global weights, the
    last local weights of every node and the node sample counts.
    """
    spark = data.sparkSession
    data = data.select("node_id", "x_t", "x_v", F.col("y").cast("double").alias("y")).persist()
    counts = {r["node_id"]: r["n"] for r in data.groupBy("node_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    global_w = {"b": 0.0, "wt": 0.0, "wv": 0.0}
    local: dict[str, dict[str, float]] = {}
    for _ in range(rounds):
        local = {n: dict(global_w) for n in counts}
        for _ in range(local_steps):
            weights = spark.createDataFrame(
                [(n, w["b"], w["wt"], w["wv"]) for n, w in local.items()], "node_id string, b double, wt double, wv double"
            )
            for row in _newton_terms(data, weights).collect():
                local[row["node_id"]] = _newton_step(local[row["node_id"]], row, ridge)
        total = sum(counts.values())
        global_w = {k: sum(local[n][k] * counts[n] for n in counts) / total for k in global_w}
    data.unpersist()
    return global_w, local, counts


def score(df: DataFrame, w: dict[str, float]) -> F.Column:
    """Anomaly probability under weights ``w``."""
    z = F.lit(w["b"]) + F.lit(w["wt"]) * F.col("x_t") + F.lit(w["wv"]) * F.col("x_v")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
