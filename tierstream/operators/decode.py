"""Typed decoding of the three topics and JSON encoding of outgoing messages.

Each decoder keeps the message key ``(topic, partition, offset)`` and the
broker time ``ts``, adds ``is_object`` (the payload was a UTF-8 JSON object)
and one typed column per declared field. Undecodable payloads keep their row
with NULL fields; jobs that need only usable messages filter on the flags.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierstream.functions import json as J

KEY_COLUMNS = ["topic", "partition", "offset", "ts"]

# The declared transaction payload, in message order.
TRANSACTION_FIELDS = ["transaction_id", "amount", "edge_node", "fraud", "score", "timestamp"]


def _key(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in KEY_COLUMNS if c in df.columns]


TRANSACTION_KINDS = {
    "transaction_id": "long", "amount": "double", "edge_node": "string",
    "fraud": "int", "score": "double", "timestamp": "double",
}
CARD_KINDS = {"Time": "double_nan", "Amount": "double_nan", "Class": "int", "edge_node": "string"}
SENSOR_KINDS = {"sensor_id": "string", "temperature": "double", "vibration": "double", "label": "int"}
WEIGHT_KINDS = {"node_id": "string", "fog_id": "string", "weight": "double", "samples": "long"}


def _decoded(messages: DataFrame, kinds: dict[str, str], keep_value: bool) -> DataFrame:
    # A generator of one element keeps the optimizer from repeating the parse in filters on decoded columns.
    parsed = messages.select("*", F.explode(F.array(J.parse_typed("value", kinds))).alias("_parsed"))
    d = parsed.withColumn("_d", J.typed_object("_parsed", "value", kinds))
    return d.select(
        *_key(messages),
        *([F.col("value")] if keep_value else []),
        F.col("_d._object").alias("is_object"),
        *[F.col(f"_d.{k}").alias(k) for k in kinds],
    )


def decode_transactions(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Transactions with ``transaction_id, amount, edge_node, fraud, score, timestamp``.

    A wrong JSON type or NaN gives NULL; ``edge_node`` is kept exactly as sent.
    """
    return _decoded(messages, TRANSACTION_KINDS, keep_value)


def usable_transaction(df: DataFrame | None = None) -> Column:
    """The monitor can use a transaction when its id, amount, fraud class and event time are known."""
    return (
        F.col("transaction_id").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("fraud").isNotNull()
        & F.col("timestamp").isNotNull()
    )


def decode_card_transactions(messages: DataFrame) -> DataFrame:
    """Messages read with the card schema ``Time, Amount, Class, edge_node``.

    Current-schema messages (lower-case keys) give NULL ``Time, Amount, Class``
    and keep ``edge_node``; undecodable payloads give four NULLs.
    """
    return _decoded(messages, CARD_KINDS, False).drop("is_object")


def decode_sensors(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Sensor readings with ``sensor_id, temperature, vibration, label`` (NaN and wrong types NULL)."""
    return _decoded(messages, SENSOR_KINDS, keep_value)


def decode_weights(messages: DataFrame, id_field: str = "node_id", keep_value: bool = False) -> DataFrame:
    """Weight messages with ``node_id, weight, samples``.

    ``node_id`` falls back to ``fog_id`` (older writers) when absent, NULL or
    not a string. With ``id_field="fog_id"`` only ``fog_id`` is read, which is
    what a reader expecting the old key sees. ``weight`` counts only as a JSON
    number that is not NaN.
    """
    d = _decoded(messages, WEIGHT_KINDS, keep_value)
    node = F.coalesce(F.col("node_id"), F.col("fog_id")) if id_field == "node_id" else F.col(id_field)
    return d.withColumn("node_id", node).drop("fog_id")


def ensure_decoded(messages: DataFrame, decode: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``messages`` through ``decode``, or as they are if they were landed decoded and carry no payload."""
    return decode(messages) if "value" in messages.columns else messages


def encode_messages(df: DataFrame, columns: list[str], alias: str = "value") -> Column:
    """One JSON object per row, keys in ``columns`` order, NULLs written as ``null``."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}).alias(alias)
