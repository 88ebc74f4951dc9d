"""Learning jobs over the sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierstream.operators import federated as FL
from tierstream.operators.sensors import fog_node_of_topic, rule_label
from tierstream.plans.sensors import readings


def federated_anomaly_classifier(spark: SparkSession, data_dir: str, rounds: int = 3, local_steps: int = 2) -> DataFrame:
    """Per-node anomaly classifiers combined into one global model by federated averaging.

    Nodes train on their own readings that carry a valid producer label (0 or 1)
    and both measures. One row per node and one ``global`` row: sample count,
    model weights (bias, temperature, vibration on the scaled features), and the
    accuracy of that row's model against the anomaly rule on the node's own
    readings (all readings for the global row).
    """
    r = readings(spark, data_dir).withColumn("node_id", fog_node_of_topic("topic"))
    r = r.filter(F.col("node_id").isNotNull() & F.col("temperature").isNotNull() & F.col("vibration").isNotNull())
    r = FL.scaled_features(r).withColumn("rule", rule_label())
    train = r.filter(F.col("label").isin(0, 1)).withColumnRenamed("label", "y")
    global_w, local, counts = FL.federated_logistic(train, rounds, local_steps)

    models = spark.createDataFrame(
        [(n, counts[n], w["b"], w["wt"], w["wv"]) for n, w in local.items()]
        + [("global", sum(counts.values()), global_w["b"], global_w["wt"], global_w["wv"])],
        "node_id string, samples bigint, bias double, w_temperature double, w_vibration double",
    )
    g = FL.score(r, global_w)
    node_acc = r.withColumn("_p", g).groupBy("node_id").agg(
        F.avg(((F.col("_p") >= 0.5).cast("int") == F.col("rule")).cast("double")).alias("global_model_accuracy")
    )
    all_acc = r.withColumn("_p", g).agg(
        F.avg(((F.col("_p") >= 0.5).cast("int") == F.col("rule")).cast("double")).alias("global_model_accuracy")
    ).withColumn("node_id", F.lit("global"))
    acc = node_acc.unionByName(all_acc)
    return models.join(acc, "node_id", "left").withColumn("rounds", F.lit(rounds))
