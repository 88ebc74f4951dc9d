"""Alerts about fog nodes that receive readings but publish no weight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierstream.functions.timeparts import utc_hour_start
from tierstream.operators.decode import decode_sensors, decode_weights, ensure_decoded
from tierstream.operators.sensors import fog_node_of_topic
from tierstream.streaming.sinks import write_batch, writer_of

#: Messages may arrive this many hours after later ones.
DISORDER_HOURS = 24
_NONE = "array<struct<node_id string, hour timestamp>>"


def _marked(stream: DataFrame, node: Column, hours: Column, mark: str, patience_hours: int) -> DataFrame:
    """One row per message and hour that it speaks for, and one without a node, which only moves the clock.

    ``due`` is the end of the hour's wait. It lies up to ``patience_hours`` + 1
    ahead of the broker time, so the watermark follows at that distance more.
    """
    wait = F.expr(f"INTERVAL {patience_hours + 1} HOURS")
    clock = F.struct(F.lit(None).cast("string").alias("node_id"), utc_hour_start("ts").alias("hour"))
    spoken = F.transform(hours, lambda h: F.struct(node.alias("node_id"), h.alias("hour")))
    rows = stream.select(F.explode(F.concat(F.array(clock), F.coalesce(spoken, F.array().cast(_NONE)))).alias("_e"))
    return rows.select("_e.node_id", (F.col("_e.hour") + wait).alias("due"), *[
        (F.lit(1) if m == mark else F.lit(0)).alias(m) for m in ("reading", "weight")
    ]).withWatermark("due", f"{DISORDER_HOURS + patience_hours + 1} hours")


def silent_nodes(
    sensor_stream: DataFrame, weight_stream: DataFrame, target: str, checkpoint: str, patience_hours: int = 6, available_now: bool = False
) -> StreamingQuery:
    """Report every node and UTC hour with readings for which no weight came until ``patience_hours`` after the hour.

    Both streams hold each message once, raw or decoded. An hour is decided when
    both have moved a day past its wait; then it is reported once, or forgotten.
    State is one row per node and undecided hour.
    """
    readings = ensure_decoded(sensor_stream, decode_sensors)
    measured = F.col("temperature").isNotNull() | F.col("vibration").isNotNull()
    node = fog_node_of_topic()
    own_hour = F.when(measured & node.isNotNull(), F.array(utc_hour_start("ts")))

    weights = ensure_decoded(weight_stream, decode_weights)
    usable = F.col("node_id").isNotNull() & F.col("weight").isNotNull()
    # A weight speaks for its own hour and for those whose wait it ends.
    hours = F.transform(F.sequence(F.lit(0), F.lit(patience_hours)), lambda back: F.timestamp_micros(F.unix_micros(utc_hour_start("ts")) - back.cast("bigint") * 3_600_000_000))

    events = _marked(readings, node, own_hour, "reading", patience_hours).unionByName(
        _marked(weights, F.col("node_id"), F.when(usable, hours), "weight", patience_hours)
    )
    heard = events.groupBy("node_id", "due").agg(F.sum("reading").alias("readings"), F.sum("weight").alias("weights"))
    silent = heard.where("node_id IS NOT NULL AND readings > 0 AND weights = 0")
    alerts = silent.select("node_id", (F.col("due") - F.expr(f"INTERVAL {patience_hours + 1} HOURS")).alias("hour_start"), "readings")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, target, writer_of(checkpoint), ["node_id", "hour_start"])

    w = alerts.writeStream.outputMode("append").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()
