"""Topics as a transport between jobs.

``FileTopics`` keeps messages as Parquet rows, in one folder per publication
(``writer=<name>/batch_id=<n>``) and topic. Jobs that publish at the same time
never share a folder, and looking for what a replayed batch has already
published opens that batch's folder alone. It serves offline runs and tests.
``KafkaTopics`` sets the options of Spark's Kafka connector for the same calls;
the connector jar must be on the cluster's class path.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierstream.streaming.sinks import batch_folder, read_if_exists, writer_of

TOPIC_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("batch_id", T.LongType()), T.StructField("topic", T.StringType()), T.StructField("writer", T.StringType())]
)


class FileTopics:
    """Topics stored as Parquet under ``root`` (a shared folder)."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, topic: str | None = None, batch_id: int | None = None, writer: str | None = None) -> None:
        """Publish each row's ``value`` (no key) to ``topic`` or to the row's ``topic`` column.

        With a ``batch_id`` the publication happens once: messages of that batch
        of that ``writer`` that are already in the topics are not written again,
        so a replay adds only what a stopped run left out. Jobs that share a topic
        each have a name of their own, such as their checkpoint's path.
        """
        out = df.select(F.col("value").cast("string").alias("value"), (F.lit(topic) if topic is not None else F.col("topic")).alias("topic"))
        name = writer_of(writer or "") if batch_id is not None else uuid.uuid4().hex
        folder = batch_folder(self.root, name, batch_id or 0)
        published = read_if_exists(df.sparkSession, folder, out.schema) if batch_id is not None else None
        if published is not None:
            out = out.exceptAll(published)
        out.write.mode("append").partitionBy("topic").parquet(folder)

    def read(self, spark: SparkSession, topics: Sequence[str] | None = None) -> DataFrame:
        df = spark.read.schema(TOPIC_SCHEMA).parquet(self.root)
        return df.filter(F.col("topic").isin(*topics)) if topics else df

    def read_stream(self, spark: SparkSession, topics: Sequence[str] | None = None) -> DataFrame:
        df = spark.readStream.schema(TOPIC_SCHEMA).parquet(self.root)
        return df.filter(F.col("topic").isin(*topics)) if topics else df


def with_publication(messages: DataFrame, writer: str, batch_id: int) -> DataFrame:
    """Kafka ``headers`` that name the publication each message belongs to and the message within it.

    A replayed batch gives its messages the same headers again. Equal values in
    one batch are told apart by their number among each other.
    """
    place = [c for c in ("topic", "value") if c in messages.columns]
    number = F.row_number().over(Window.partitionBy(*place).orderBy(F.lit(1)))
    name = F.concat_ws(":", F.lit(writer_of(writer)), F.lit(batch_id), F.sha2(F.concat_ws("\0", *place), 256), number)
    header = F.struct(F.lit("publication").alias("key"), name.cast("binary").alias("value"))
    return messages.withColumn("headers", F.array(header))


def without_republished(messages: DataFrame) -> DataFrame:
    """Keeps one of the messages with the same publication header, and every message without one.

    On a stream, a message is recognised for as long as its watermark on ``ts``
    keeps it; set one with ``withWatermark`` to bound the state.
    """
    name = F.filter("headers", lambda h: h["key"] == "publication")
    own = F.struct("topic", "partition", "offset")
    named = messages.withColumn("_publication", F.coalesce(F.get(name, F.lit(0))["value"], F.to_json(own).cast("binary")))
    distinct = named.dropDuplicatesWithinWatermark if messages.isStreaming else named.dropDuplicates
    return distinct(["_publication"]).drop("_publication", "headers")


class KafkaTopics:
    """Spark's Kafka connector with the given bootstrap servers.

    Kafka may hold a batch twice when a job was stopped between publishing and
    its next checkpoint. Messages therefore carry their publication in a header,
    and ``read_stream`` drops those that come again within ``lateness``.
    """

    def __init__(self, bootstrap_servers: str, lateness: str = "1 hour", **options: str):
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **options}
        self.lateness = lateness

    def write(self, df: DataFrame, topic: str | None = None, batch_id: int | None = None, writer: str | None = None) -> None:
        out = df.select(F.col("value").cast("string").alias("value"), *(["topic"] if topic is None else []))
        if batch_id is not None:
            out = with_publication(out, writer or "", batch_id)
        w = out.write.format("kafka").options(**self.options)
        if topic is not None:
            w = w.option("topic", topic)
        w.save()

    def read_stream(self, spark: SparkSession, topics: Sequence[str], start: str = "latest") -> DataFrame:
        messages = (
            spark.readStream.format("kafka")
            .options(**self.options)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", start)
            .option("includeHeaders", "true")
            .load()
            .withColumnRenamed("timestamp", "ts")
        )
        return without_republished(messages.withWatermark("ts", self.lateness))


def read_topic(spark: SparkSession, transport, topics: Sequence[str], start: str | None = None) -> DataFrame:
    """Subscribe to ``topics`` as an unbounded table.

    ``start`` is where a new subscriber begins: ``earliest``, ``latest`` or
    offsets as Kafka takes them (its default: ``latest``). File topics always
    replay from their first message and refuse another start.
    """
    if isinstance(transport, KafkaTopics):
        return transport.read_stream(spark, topics, start or "latest")
    if start not in (None, "earliest"):
        raise ValueError("file topics can only be read from the earliest message")
    return transport.read_stream(spark, topics)


def write_topic(df: DataFrame, transport, topic: str | None = None, batch_id: int | None = None, writer: str | None = None) -> None:
    """Publish each row's JSON ``value`` without a key, to ``topic`` or to each row's ``topic`` column."""
    transport.write(df, topic=topic, batch_id=batch_id, writer=writer)
