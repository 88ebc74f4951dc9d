"""The federated model as streams: fog nodes publish local weights, the cloud averages them.

Fog job: one grouped query serves every node. Its input is the exactly-once
landed feed (each message once, raw or decoded, see ``landing.dedupe_messages``), so the only
streaming state is one row per node. Readings are grouped by the node that owns
the topic and emitted in ``update`` mode, so each micro-batch
publishes one weight for every node that received rows in it and none for idle
nodes (republishing idle nodes would move the cloud's mean). Publication and the
node table are keyed by batch id, so a replayed batch publishes nothing twice.

Cloud job: an ungrouped running aggregate of every weight message, emitted
complete after each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierstream.functions import json as J
from tierstream.functions.numeric import exact_mean, exact_sum, joined_sum, large_sum, nan_to_null
from tierstream.operators import sensors as S
from tierstream.operators.decode import decode_sensors, decode_weights, encode_messages, ensure_decoded
from tierstream.sources.feeds import MESSAGE_KEY
from tierstream.sources.transport import FileTopics, write_topic
from tierstream.streaming.sinks import batch_folder, last_batch, write_batch, writer_of

WEIGHTS_TOPIC = "model-weights"


def dedupe_stream(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Optionally drop repeated landings inside the stream itself.

    With ``lateness`` (for sources whose broker times arrive nearly in order)
    duplicates are dropped with state kept for that much broker time; a message
    older than the watermark would be dropped too, so the default is no
    in-stream dedupe and an exactly-once landed feed as input.
    """
    if lateness is None:
        return stream
    return stream.withWatermark("ts", lateness).dropDuplicates([*MESSAGE_KEY, "ts"])


def _running_sums(readings: DataFrame, by: str) -> DataFrame:
    t, v = nan_to_null(F.col("temperature")), nan_to_null(F.col("vibration"))
    return readings.groupBy(by).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(S.anomaly()).cast("bigint").alias("anomalies"),
        exact_sum(t).alias("_st"), large_sum(t).alias("_lt"), F.count(t).alias("_ct"),
        exact_sum(v).alias("_sv"), large_sum(v).alias("_lv"), F.count(v).alias("_cv"),
    )


def _means(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "avg_temp": F.when(F.col("_ct") > 0, joined_sum("_st", "_lt") / F.col("_ct")),
            "avg_vib": F.when(F.col("_cv") > 0, joined_sum("_sv", "_lv") / F.col("_cv")),
        }
    ).drop("_st", "_lt", "_ct", "_sv", "_lv", "_cv")


def stream_local_means(
    sensor_stream: DataFrame, target: str, checkpoint: str, lateness: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Running means per node (topic text after ``sensor-data-``), updated rows written per micro-batch."""
    readings = ensure_decoded(dedupe_stream(sensor_stream, lateness), decode_sensors).withColumn("node", S.node_of("topic"))
    sums = _running_sums(readings.filter(F.col("node").isNotNull()), "node")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(_means(batch).select("node", "readings", "avg_temp", "avg_vib"), batch_id, target, writer_of(checkpoint), ["node"])

    w = sums.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def fog_local_model(
    sensor_stream: DataFrame,
    topics: FileTopics,
    model_table: str,
    checkpoint: str,
    strict: bool = False,
    samples: str = "one",
    lateness: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Per node fog-K (topic ``sensor-data-node-K``): cumulative means and the weight it publishes.

    After each micro-batch every node with new rows publishes ``{node_id,
    weight, samples}`` to ``model-weights``. A missing mean counts as 0, or with
    ``strict`` stops the query with an error naming the node (and publishes
    nothing for that batch).
    """
    readings = ensure_decoded(dedupe_stream(sensor_stream, lateness), decode_sensors).withColumn("node_id", S.fog_node_of_topic("topic"))
    sums = _running_sums(readings.filter(F.col("node_id").isNotNull()), "node_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        means = _means(batch)
        model = S.local_weight_strict(means) if strict else S.local_weight(means)
        # The node table is written first (raising for a missing mean in strict mode),
        # and the messages are published from what was written.
        model = model.select("node_id", "readings", "anomalies", "avg_temp", "avg_vib", "weight")
        write_batch(model, batch_id, model_table, writer_of(checkpoint), ["node_id"])
        written = batch.sparkSession.read.parquet(batch_folder(model_table, writer_of(checkpoint), batch_id))
        write_topic(S.weight_messages(written, samples).select("value"), topics, WEIGHTS_TOPIC, batch_id, checkpoint)

    w = sums.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def job_of(topic="topic", jobs: int = 1) -> Column:
    """Number (0 to ``jobs`` - 1) of the fog job that serves a node's topic; every topic belongs to one job."""
    return F.crc32(F.col(topic) if isinstance(topic, str) else topic) % jobs


def fog_jobs(
    sensor_stream: DataFrame, topics: FileTopics, root: str, jobs: int = 2, available_now: bool = False
) -> list[StreamingQuery]:
    """Start ``jobs`` independent fog jobs that share the nodes and publish to one ``model-weights`` topic.

    Each job has its own checkpoint and node table below ``root`` and can be
    stopped and started again on its own: it goes on where it stopped and
    publishes no weight twice. Give ``jobs`` the same value at every start.
    """
    return [
        fog_local_model(
            sensor_stream.filter(job_of("topic", jobs) == job), topics, f"{root}/model-{job}", f"{root}/checkpoint-fog-{job}",
            available_now=available_now,
        )
        for job in range(jobs)
    ]


def published_weights(weight_messages: DataFrame) -> DataFrame:
    """Per node: the weight messages in the topic, their mean and the weight published last.

    A node belongs to one fog job, whose batch numbers tell the order of its
    messages. ``weight_messages`` are rows of :class:`FileTopics`.
    """
    w = weight_messages.select("batch_id", J.decode_object(F.col("value").cast("binary"), {"node_id": "string", "weight": "double"}).alias("_d"))
    return w.select("batch_id", "_d.node_id", "_d.weight").groupBy("node_id").agg(
        F.count("weight").alias("weights"), exact_mean("weight").alias("mean_weight"), F.max_by("weight", "batch_id").alias("last_weight")
    )


def cloud_global_model(
    weight_stream: DataFrame, target: str, checkpoint: str, lateness: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Unweighted mean of every weight message so far; the one-row result is written after every batch."""
    w = ensure_decoded(dedupe_stream(weight_stream, lateness), decode_weights)
    agg = w.agg(F.count("weight").alias("messages"), exact_sum("weight").alias("_s"), large_sum("weight").alias("_l"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "messages", F.when(F.col("messages") > 0, joined_sum("_s", "_l") / F.col("messages")).alias("global_weight")
        )
        write_batch(out, batch_id, target, writer_of(checkpoint))

    q = agg.writeStream.outputMode("complete").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (q.trigger(availableNow=True) if available_now else q).start()


def cloud_from_topics(spark, topics: FileTopics, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """The cloud job reading the weights the fog jobs published to file topics."""
    stream = topics.read_stream(spark, [WEIGHTS_TOPIC])
    return cloud_global_model(stream.withColumn("value", F.col("value").cast("binary")), target, checkpoint, available_now=available_now)


def federated_model(spark, readings: DataFrame, topics: FileTopics, root: str, strict: bool = False) -> DataFrame:
    """Edge to cloud: route readings to their node topics, run the fog job on those topics, average in the cloud.

    ``readings`` has ``sensor_id, temperature, vibration`` (one row per reading,
    in a column ``seq`` order if given). Readings are rounded, relabelled and
    published to ``sensor-data-<sensor_id>``; the fog job streams every node
    topic and publishes one weight per node and micro-batch to
    ``model-weights``; the cloud job averages every weight. Returns the cloud's
    one-row result after the last micro-batch.
    """
    routed = S.label_anomalies(S.round_measures(readings)).withColumn("topic", S.route_by_node(readings))
    write_topic(routed.select("topic", encode_messages(routed, ["sensor_id", "temperature", "vibration", "label"])), topics)
    node_topics = topics.read_stream(spark).filter(F.col("topic").startswith(S.NODE_TOPIC_PREFIX))
    sensor_stream = node_topics.select(
        F.col("value").cast("binary").alias("value"), "topic",
        F.lit(0).alias("partition"), F.lit(None).cast("bigint").alias("offset"), F.current_timestamp().alias("ts"),
    )
    fog_local_model(sensor_stream, topics, f"{root}/model", f"{root}/checkpoint-fog", strict=strict, available_now=True).awaitTermination()
    cloud_from_topics(spark, topics, f"{root}/global", f"{root}/checkpoint-cloud", available_now=True).awaitTermination()
    return last_batch(spark, f"{root}/global")
