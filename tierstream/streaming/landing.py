"""Landing jobs: topic streams into typed tables, quarantine, raw archives and histories.

Each job reads a feed as a stream, decodes every micro-batch once and lands it
with :func:`tierstream.streaming.sinks.land_once`, so a message is stored once
even when the broker log landed it twice or a batch is replayed. Tables are
partitioned by the UTC ``broker_day`` of the broker time and ``batch_id``; the
exactly-once anti-join reads only the days present in the batch. The folder
layout is ``<partition columns>/batch_id=<n>``, so the archive keeps one folder
per topic and UTC day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tierstream.functions.timeparts import utc_date
from tierstream.operators import monitor as M
from tierstream.operators.decode import (
    decode_card_transactions,
    decode_sensors,
    decode_transactions,
    decode_weights,
    usable_transaction,
)
from tierstream.operators.keys import extra_object, only_declared_keys
from tierstream.functions import json as J
from tierstream.operators.decode import TRANSACTION_FIELDS
from tierstream.operators.recovery import decode_recoverable
from tierstream.operators.sensors import node_of
from tierstream.sources.feeds import MESSAGE_KEY, spread_by_message
from tierstream.streaming.sinks import land_once

DAY = "broker_day"
LANDED_TRANSACTION = ["topic", "partition", "offset", "ts", *TRANSACTION_FIELDS, "extra"]


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def _with_day(df: DataFrame, name: str = DAY) -> DataFrame:
    return df.withColumn(name, utc_date("ts"))


def _reason(rules: list[tuple[Column, str]]) -> Column:
    out = None
    for cond, text in rules:
        out = F.when(cond, F.lit(text)) if out is None else out.when(cond, F.lit(text))
    return out


def land_typed(
    stream: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    usable: Column,
    reason: Column,
    columns: list,
    target: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = False,
    marks: dict[str, bool] | None = None,
) -> StreamingQuery:
    """Decode a feed stream; land usable messages typed and the rest raw with a reason.

    Both tables are written from one decoded and deduplicated copy of the batch,
    which holds payloads only where they go to quarantine. ``marks`` are columns
    of ``target`` with one value for everything that this job lands.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(spread_by_message(batch)).withColumn("_usable", F.coalesce(usable, F.lit(False)))
        held = {c: F.when(~F.col("_usable"), v) for c, v in (("value", F.col("value")), ("reason", reason))}
        rows = decoded.withColumns(held).select(*columns, *held, "_usable").dropDuplicates([*MESSAGE_KEY, "_usable"])
        rows = _with_day(rows).persist()
        good = rows.filter("_usable").select(*columns, *[F.lit(v).alias(c) for c, v in (marks or {}).items()], DAY)
        land_once(good, batch_id, target, MESSAGE_KEY, [DAY], distinct=True)
        bad = rows.filter(~F.col("_usable")).select(*MESSAGE_KEY, "ts", "value", "reason", DAY)
        land_once(bad, batch_id, quarantine, MESSAGE_KEY, [DAY], distinct=True)
        rows.unpersist()

    return _start(stream, handle, checkpoint, available_now)


def land_transactions(stream: DataFrame, target: str, quarantine: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Typed transactions with unknown keys kept as a JSON ``extra``; unusable messages quarantined."""

    def decode(batch: DataFrame) -> DataFrame:
        # The key-level parse runs only on usable messages that have unknown keys.
        unknown = usable & ~only_declared_keys(F.col("value"), TRANSACTION_FIELDS)
        rows = decode_transactions(batch, keep_value=True).withColumn("_keys", F.when(unknown, J.parse_map("value")))
        return rows.withColumn("extra", extra_object(F.col("_keys"), TRANSACTION_FIELDS))

    usable = F.col("is_object") & usable_transaction(None)
    reason = _reason(
        [
            (F.col("value").isNull(), "null value"),
            (~F.col("is_object"), "not a JSON object"),
            (F.col("transaction_id").isNull(), "no integer transaction_id"),
            (F.col("amount").isNull(), "no numeric amount"),
            (F.col("fraud").isNull(), "no integer fraud"),
            (F.col("timestamp").isNull(), "no numeric timestamp"),
        ]
    )
    return land_typed(stream, decode, usable, reason, LANDED_TRANSACTION, target, quarantine, checkpoint, available_now, {"card_schema": False, "recovered": False})


QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, ts timestamp, value binary"


def read_quarantine_stream(spark: SparkSession, quarantine: str) -> DataFrame:
    """Stream the messages of a quarantine table, in the form that the recovery job takes."""
    return spark.readStream.schema(QUARANTINE_SCHEMA).parquet(quarantine)


def recover_transactions(stream: DataFrame, target: str, unreadable: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Land quarantined messages that can still be read with certainty in the transactions table ``target``.

    They are marked ``recovered`` there. The others stay in quarantine, in the
    table ``unreadable``, each with its reason. Every message is landed once, so running the job again recovers
    nothing twice. Run it when the landing job is not writing to ``target``.
    """
    usable = F.col("amount").isNotNull() & F.col("fraud").isNotNull() & F.col("timestamp").isNotNull()
    reason = _reason(
        [
            (F.col("value").isNull(), "null value"),
            (~F.col("is_object"), "not a JSON object"),
            (F.col("amount").isNull(), "no readable amount"),
            (F.col("fraud").isNull(), "no readable fraud class"),
            (F.col("timestamp").isNull(), "no readable event time"),
        ]
    )
    return land_typed(stream, decode_recoverable, usable, reason, [*LANDED_TRANSACTION, "card_schema"], target, unreadable, checkpoint, available_now, {"recovered": True})


def land_sensor_readings(stream: DataFrame, target: str, quarantine: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Typed readings (node from the topic, sensor id as given); unusable messages quarantined."""

    def decode(batch: DataFrame) -> DataFrame:
        return decode_sensors(batch, keep_value=True).withColumn("node", node_of("topic"))

    measured = F.col("temperature").isNotNull() | F.col("vibration").isNotNull()
    usable = F.col("is_object") & F.col("sensor_id").isNotNull() & measured
    reason = _reason(
        [
            (F.col("value").isNull(), "null value"),
            (~F.col("is_object"), "not a JSON object"),
            (F.col("sensor_id").isNull(), "no string sensor_id"),
            (~measured, "no numeric temperature or vibration"),
        ]
    )
    columns = ["topic", "partition", "offset", "ts", "node", "sensor_id", "temperature", "vibration", "label"]
    return land_typed(stream, decode, usable, reason, columns, target, quarantine, checkpoint, available_now)


def land_weight_messages(stream: DataFrame, target: str, quarantine: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Typed weight messages (node id from ``node_id``, else ``fog_id``); unusable ones quarantined."""

    def decode(batch: DataFrame) -> DataFrame:
        return decode_weights(batch, keep_value=True)

    usable = F.col("is_object") & F.col("node_id").isNotNull() & F.col("weight").isNotNull()
    reason = _reason(
        [
            (F.col("value").isNull(), "null value"),
            (~F.col("is_object"), "not a JSON object"),
            (F.col("node_id").isNull(), "no string node_id or fog_id"),
            (F.col("weight").isNull(), "no numeric weight"),
        ]
    )
    columns = ["topic", "partition", "offset", "ts", "node_id", "weight", "samples"]
    return land_typed(stream, decode, usable, reason, columns, target, quarantine, checkpoint, available_now)


LANDED_SCHEMA = T.StructType(
    [
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField(DAY, T.DateType()),
    ]
)


Decoder = Callable[[DataFrame], DataFrame]


def landed_schema(spark: SparkSession, decode: Decoder | None = None) -> T.StructType:
    """Columns of a feed that ``dedupe_messages`` landed with the same ``decode``."""
    if decode is None:
        return LANDED_SCHEMA
    typed = decode(spark.createDataFrame([], LANDED_SCHEMA)).schema
    return T.StructType([*typed.fields, LANDED_SCHEMA["batch_id"], LANDED_SCHEMA[DAY]])


def read_landed_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, decode: Decoder | None = None
) -> DataFrame:
    """Stream the files of an exactly-once landed feed as they are committed."""
    reader = spark.readStream.schema(landed_schema(spark, decode))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def dedupe_messages(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = False, decode: Decoder | None = None
) -> StreamingQuery:
    """Land messages exactly once per (topic, partition, offset).

    This is the input of the stateful jobs: they then need no dedupe state.
    Payloads are landed byte for byte or, with ``decode``, as typed columns
    alone. Any number of jobs can stream one typed landing; none of them parses
    or copies payloads again.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = spread_by_message(batch)
        land_once(_with_day(rows if decode is None else decode(rows)), batch_id, target, MESSAGE_KEY, [DAY])

    return _start(stream, handle, checkpoint, available_now)


def archive_by_day(stream: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Archive raw messages into folders per topic and UTC day, each message once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_once(_with_day(spread_by_message(batch), "day"), batch_id, target, MESSAGE_KEY, ["topic", "day"])

    return _start(stream, handle, checkpoint, available_now)


def enriched_history(stream: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append every arriving transaction, enriched, to a durable history (before any filter)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = M.enrich(decode_transactions(spread_by_message(batch))).select("topic", "partition", "offset", "ts", *M.ENRICHED_COLUMNS)
        land_once(_with_day(rows), batch_id, target, MESSAGE_KEY, [DAY])

    return _start(stream, handle, checkpoint, available_now)


def card_consumer(stream: DataFrame, target: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Decode every message with the card schema and append it once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_once(_with_day(decode_card_transactions(spread_by_message(batch))), batch_id, target, MESSAGE_KEY, [DAY])

    return _start(stream, handle, checkpoint, available_now)
