"""Sensor readings: rounding, anomaly labels, routing and local model weights.

A fog node ``fog-K`` serves the topic ``sensor-data-node-K``; its local model
is the pair of means (temperature, vibration) over everything it received and
its published weight is ``(avg_temp + 100 * avg_vib) / 2`` rounded to 4 digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierstream.functions.numeric import exact_mean, py_round, weight_of
from tierstream.operators.decode import encode_messages
from tierstream.sources.feeds import node_of_topic

TOPIC_PREFIX = "sensor-data-"
NODE_TOPIC_PREFIX = "sensor-data-node-"
MAX_TEMPERATURE = 85.0
MAX_VIBRATION = 0.08
# The producer's ranges: temperature 60-90 degC, vibration 0.01-0.1 g.
TEMPERATURE_RANGE = (60.0, 90.0)
VIBRATION_RANGE = (0.01, 0.1)


def round_measures(df: DataFrame, digits: dict[str, int] | None = None) -> DataFrame:
    """Fix precision: temperature to 2 digits and vibration to 3 by default."""
    digits = digits or {"temperature": 2, "vibration": 3}
    return df.withColumns({c: py_round(c, d) for c, d in digits.items()})


def _above(measure: Column, limit: float) -> Column:
    return F.coalesce((measure > F.lit(limit)) & ~F.isnan(measure), F.lit(False))


def anomaly(temperature="temperature", vibration="vibration", max_temp=MAX_TEMPERATURE, max_vib=MAX_VIBRATION) -> Column:
    """1 when temperature > max_temp or vibration > max_vib (strict), else 0; a NULL or NaN measure is no anomaly."""
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    v = F.col(vibration) if isinstance(vibration, str) else vibration
    hot = _above(t, max_temp) | _above(v, max_vib)
    return F.when(hot, 1).otherwise(0)


def label_anomalies(df: DataFrame, max_temp=MAX_TEMPERATURE, max_vib=MAX_VIBRATION) -> DataFrame:
    return df.withColumn("label", anomaly(max_temp=max_temp, max_vib=max_vib))


def rule_label() -> Column:
    """The anomaly rule applied to measures rounded to the producer's precision."""
    return anomaly(py_round("temperature", 2), py_round("vibration", 3))


def route_by_node(df: DataFrame, key: str = "sensor_id", prefix: str = TOPIC_PREFIX) -> Column:
    """Each reading's own topic: ``prefix`` followed by its sensor id, exactly as given."""
    return F.concat(F.lit(prefix), F.col(key))


def fog_node_of_topic(topic="topic") -> Column:
    """``fog-K`` for the topic ``sensor-data-node-K``; NULL for other topics."""
    t = F.col(topic) if isinstance(topic, str) else topic
    return F.when(t.startswith(NODE_TOPIC_PREFIX), F.concat(F.lit("fog-"), F.substring(t, len(NODE_TOPIC_PREFIX) + 1, 1 << 30)))


def node_of(topic="topic") -> Column:
    return node_of_topic(topic, TOPIC_PREFIX)


def local_means(df: DataFrame, by: str = "node_id") -> DataFrame:
    """Per group: readings (all messages), anomalies (raw measures), mean temperature and vibration."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(anomaly()).cast("bigint").alias("anomalies"),
        exact_mean("temperature").alias("avg_temp"),
        exact_mean("vibration").alias("avg_vib"),
    )


def local_weight(means: DataFrame) -> DataFrame:
    """Add ``weight``; a missing mean counts as 0."""
    return means.withColumn("weight", weight_of("avg_temp", "avg_vib"))


def local_weight_strict(means: DataFrame, by: str = "node_id") -> DataFrame:
    """Add ``weight``; a missing mean stops the job with an error naming the node."""
    missing = F.col("avg_temp").isNull() | F.col("avg_vib").isNull()
    err = F.raise_error(F.concat(F.lit("no usable mean yet for node "), F.coalesce(F.col(by), F.lit("NULL"))))
    return means.withColumn("weight", F.when(missing, err.cast("double")).otherwise(weight_of("avg_temp", "avg_vib", strict=True)))


def weight_messages(weights: DataFrame, samples: str = "one") -> DataFrame:
    """Weight messages ``(node_id, weight, samples)`` as JSON ``value``.

    ``samples="one"`` writes 1 (what a one-row aggregate counts); ``"rows"``
    writes the number of readings behind the weight.
    """
    n = F.lit(1).cast("bigint") if samples == "one" else F.col("readings").cast("bigint")
    out = weights.select("node_id", py_round("weight", 4).alias("weight"), n.alias("samples"))
    return out.withColumn("value", encode_messages(out, ["node_id", "weight", "samples"]))
